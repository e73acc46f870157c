"""Helpers for small files and directories on any Hadoop file system available to the Spark session."""

from __future__ import annotations

import json
import posixpath
import uuid
from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified absolute path, including the file system scheme."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a regular file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def list_directory(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names of a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(entry.getPath().getName() for entry in fs.listStatus(hadoop_path))


def get_directory_size(spark: SparkSession, folder: str) -> int | None:
    """Return the total size in bytes of all files under a directory, or None if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    return (
        fs.getContentSummary(hadoop_path).getLength()
        if fs.exists(hadoop_path)
        else None
    )


def publish(spark: SparkSession, draft: str, path: str) -> None:
    """Commit a fully written file or directory by renaming it to ``path``, which must not already exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    if not fs.rename(_resolve_hadoop_path(spark, draft)[1], hadoop_path):
        raise OSError(f"could not rename {draft} to {path}")


def write_json_lines(
    spark: SparkSession, path: str, records: Iterable[Mapping]
) -> None:
    """Atomically write a new, small JSON Lines file."""
    temp_path = posixpath.join(posixpath.dirname(path), f"_draft-{uuid.uuid4().hex}")
    fs, hadoop_path = _resolve_hadoop_path(spark, temp_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write("".join(json.dumps(record) + "\n" for record in records).encode())
    finally:
        stream.close()
    publish(spark, temp_path, path)


def read_json(spark: SparkSession, path: str) -> dict:
    """Read a small file containing a single JSON record."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


class ManagedDirectory:
    """A uniquely named directory. These are the only paths this library ever deletes."""

    def __init__(self, spark: SparkSession, parent: str, purpose: str):
        self.name = f"{purpose}-{uuid.uuid4().hex}"
        self.path = posixpath.join(parent, self.name)
        self._spark = spark

    def remove(self) -> None:
        """Recursively delete the directory."""
        fs, hadoop_path = _resolve_hadoop_path(self._spark, self.path)
        fs.delete(hadoop_path, True)

    def remove_at_exit(self) -> None:
        """Create the directory and register it for deletion when the application exits."""
        fs, hadoop_path = _resolve_hadoop_path(self._spark, self.path)
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)
