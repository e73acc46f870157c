"""Versioned output directories with atomic commits.

A job writes its tables to a new version and commits by writing the manifest last. Readers use the latest version
that has a manifest, so they never see partial output, and replacing an output deletes nothing.
"""

from __future__ import annotations

import posixpath
import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tacitrec.core import files
from tacitrec.core.session import run_concurrently

MANIFEST_FILENAME = "manifest.json"

_VERSION_NAME = re.compile(r"v([0-9]{10})")


@dataclass(frozen=True)
class Version:
    """One version of an output, stored as a directory of named parts."""

    spark: SparkSession
    folder: str
    number: int

    def path(self, part: str) -> str:
        """Return the path of the named part."""
        return posixpath.join(self.folder, f"v{self.number:010d}", part)

    def write(self, **tables: DataFrame) -> dict[str, DataFrame]:
        """Write the tables concurrently as Parquet parts, and return DataFrames backed by the written files."""
        write_tasks = [
            partial(df.write.parquet, self.path(part)) for part, df in tables.items()
        ]
        run_concurrently(self.spark, *write_tasks)
        return {
            part: self.spark.read.schema(df.schema).parquet(self.path(part))
            for part, df in tables.items()
        }

    def read(self, part: str) -> DataFrame:
        """Read the named Parquet part."""
        return self.spark.read.parquet(self.path(part))

    def commit(self, manifest: Mapping) -> None:
        """Write the manifest, making the version visible to readers."""
        files.write_json_lines(self.spark, self.path(MANIFEST_FILENAME), [manifest])

    def manifest(self) -> dict:
        """Read the manifest written at commit time."""
        return files.read_json(self.spark, self.path(MANIFEST_FILENAME))

    def part_sizes(self, *parts: str) -> dict[str, int | None]:
        """Return each part's size in bytes, or None if it is missing. Caches compare sizes to detect lost files."""
        return {
            part: files.get_directory_size(self.spark, self.path(part))
            for part in parts
        }


class VersionStore:
    """Manages the versions in an output directory. Supports only one writer at a time."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self._last_seen = 0

    def numbered(self, number: int) -> Version:
        """Return the version with the given number."""
        return Version(self._spark, self._folder, number)

    def begin(self) -> Version:
        """Return a new version numbered after all existing ones, committed or not."""
        return self.numbered(self._last_number() + 1)

    def finished(self) -> Iterator[Version]:
        """Iterate over the committed versions, newest first."""
        versions = map(self.numbered, range(self._last_number(), 0, -1))
        return (
            version
            for version in versions
            if files.exists(self._spark, version.path(MANIFEST_FILENAME))
        )

    def latest(self) -> Version | None:
        """Return the latest committed version, if any."""
        return next(self.finished(), None)

    def current(self) -> Version:
        """Return the latest committed version, or raise ``FileNotFoundError`` if there is none."""
        version = self.latest()
        if version is None:
            raise FileNotFoundError(f"{self._folder} holds no finished output")
        return version

    def _last_number(self) -> int:
        """Return the highest version number. Streams add versions indefinitely, so list once, then probe for new ones."""
        if not self._last_seen:
            matches = map(
                _VERSION_NAME.fullmatch, files.list_directory(self._spark, self._folder)
            )
            self._last_seen = max(
                (int(match[1]) for match in matches if match), default=0
            )
        number = self._last_seen
        while files.exists(self._spark, self.numbered(number + 1).path("")):
            number += 1
        self._last_seen = number
        return number


def replace_table(df: DataFrame, folder: str) -> DataFrame:
    """Commit ``df`` as the latest version in ``folder``, and return a DataFrame backed by the written files."""
    version = VersionStore(df.sparkSession, folder).begin()
    written = version.write(table=df)
    version.commit({"columns": df.columns})
    return written["table"]


def read_latest_version(
    spark: SparkSession, folder: str, part: str = "table"
) -> DataFrame:
    """Read a part of the latest committed version in ``folder``."""
    return VersionStore(spark, folder).current().read(part)
