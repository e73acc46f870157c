"""Plain Parquet tables that support batch upserts and deletes, or batch appends."""

from __future__ import annotations

import posixpath
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by, struct
from pyspark.sql.types import StructType

from tacitrec.core import files
from tacitrec.core.frames import small_table
from tacitrec.sources.clustered import (
    clustered_writer,
    build_pushdown_filter,
    key_bucket,
)
from tacitrec.sources.versions import VersionStore


class KeyedTable:
    """A merge-on-read table with one row per key, stored as layers of changes. Keys must not be null.

    An upsert writes only the changed rows. When the layer count exceeds ``most_layers``, the newest layers are
    compacted to keep reads cheap; an older layer is rewritten only once the later ones total a quarter of its size.
    Superseded layers written by this instance are not deleted until the next compaction, so that in-flight reads
    of the previous snapshot can finish.

    If ``lookup_keys`` (a subset of the keys) is given, layers are clustered by them for :meth:`read_around`.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        keys: Sequence[str],
        most_layers: int = 16,
        lookup_keys: Sequence[str] = (),
    ):
        self._spark = spark
        self._versions = VersionStore(spark, folder)
        self._schema = schema
        self._keys = list(keys)
        self._most_layers = most_layers
        self._lookup_keys = list(lookup_keys)
        self._own_layers: dict[int, files.ManagedDirectory] = {}
        self._replaced: list[files.ManagedDirectory] = []

    def read(self) -> DataFrame:
        """Read the current snapshot."""
        return self._read(lit(True))

    def read_around(self, lookup_df: DataFrame) -> DataFrame:
        """Read the current rows for the lookup keys in ``lookup_df``, plus other rows in the same hash buckets."""
        return self._read(
            build_pushdown_filter(
                "_bucket",
                lookup_df.select(key_bucket(self._lookup_keys).alias("_bucket")),
            )
        )

    def _read(self, condition: Column) -> DataFrame:
        layers = self._layers()
        if not layers:
            return small_table(self._spark, [], self._schema)
        return self._merge(layers, condition).filter("NOT _deleted").drop("_deleted")

    def upsert(self, changes: DataFrame, delete_if: str = "false") -> None:
        """Upsert ``changes`` (one row per key), deleting the keys whose row matches the SQL predicate ``delete_if``.

        The operation is atomic and idempotent.
        """
        fields = StructType.fromDDL(self._schema)
        cast_exprs = [
            f"CAST(`{field.name}` AS {field.dataType.simpleString()})"
            for field in fields
        ]
        layers = self._add_layer(
            self._layers(), changes.selectExpr(*cast_exprs, f"{delete_if} AS _deleted")
        )
        if len(layers) > self._most_layers:
            sizes, compact_from = [layer["bytes"] for layer in layers], len(layers) - 2
            while compact_from and sizes[compact_from - 1] <= 4 * sum(
                sizes[compact_from:]
            ):
                compact_from -= 1
            self._add_layer(
                layers[:compact_from], self._merge(layers[compact_from:], lit(True))
            )
            for layer_dir in self._replaced:
                layer_dir.remove()
            replaced_dirs = (
                self._own_layers.pop(layer["version"], None)
                for layer in layers[compact_from:]
            )
            self._replaced = list(filter(None, replaced_dirs))

    def _layers(self) -> list[dict]:
        """Return the manifest entries of the current layers, including their sizes, oldest first."""
        latest = self._versions.latest()
        return latest.manifest()["layers"] if latest else []

    def _add_layer(self, older_layers: list[dict], df: DataFrame) -> list[dict]:
        version = self._versions.begin()
        layer_dir = self._own_layers[version.number] = files.ManagedDirectory(
            self._spark, version.path(""), "rows"
        )
        df = df if older_layers else df.filter("NOT _deleted")
        if self._lookup_keys:
            clustered_writer(
                df.withColumn("_bucket", key_bucket(self._lookup_keys)), "_bucket"
            ).parquet(layer_dir.path)
        else:
            df.write.parquet(layer_dir.path)
        size_bytes = files.get_directory_size(self._spark, layer_dir.path)
        layers = [
            *older_layers,
            {"version": version.number, "part": layer_dir.name, "bytes": size_bytes},
        ]
        version.commit({"schema": self._schema, "keys": self._keys, "layers": layers})
        return layers

    def _merge(self, layers: Sequence[dict], condition: Column) -> DataFrame:
        """Return the latest row per key matching ``condition``. The large base layer is filtered, not aggregated."""
        reader = self._spark.read.schema(
            f"{self._schema}, _deleted boolean, _bucket int"
        )
        paths = (
            self._versions.numbered(layer["version"]).path(layer["part"])
            for layer in layers
        )
        base, *deltas = (
            reader.parquet(path).filter(condition).drop("_bucket") for path in paths
        )
        if not deltas:
            return base
        changes = reduce(
            DataFrame.union,
            [df.selectExpr("*", f"{i} AS _order") for i, df in enumerate(deltas)],
        )
        latest_changes = changes.groupBy(self._keys).agg(
            max_by(struct(*base.columns), "_order").alias("row")
        )
        return latest_changes.select("row.*").unionByName(
            base.join(changes, self._keys, "left_anti")
        )


def read_keyed_table(spark: SparkSession, folder: str) -> DataFrame:
    """Read the current snapshot of a :class:`KeyedTable` maintained by another job."""
    manifest = VersionStore(spark, folder).current().manifest()
    return KeyedTable(spark, folder, manifest["schema"], manifest["keys"]).read()


@dataclass(frozen=True)
class BatchLog:
    """An append-only table partitioned by batch id. Appends are idempotent per batch."""

    spark: SparkSession
    folder: str
    schema: str

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append the rows atomically, unless this batch has already been written."""
        path = posixpath.join(self.folder, f"batch_id={batch_id}")
        if not files.exists(self.spark, path):
            staging_dir = files.ManagedDirectory(self.spark, self.folder, "_draft")
            df.select(StructType.fromDDL(self.schema).fieldNames()).write.parquet(
                staging_dir.path
            )
            files.publish(self.spark, staging_dir.path, path)

    def read(self) -> DataFrame:
        """Read the rows of all batches."""
        if not files.exists(self.spark, self.folder):
            return small_table(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(self.folder).drop("batch_id")
