"""Distribute a model's embeddings to the rows that reference them by index.

A side (users or items) within the broadcast limit is broadcast to every executor. A larger side is routed: rows are
hash-partitioned into tiles of bounded size, and each tile receives only the distinct embeddings it references. Each
user or item is therefore joined at most once per tile regardless of its frequency, which avoids join key skew.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tacitrec.core.partitions import compute_num_partitions
from tacitrec.core.session import ResourceLimits
from tacitrec.functions.arithmetic import ceil_div
from tacitrec.functions.arrow import rechunk, to_array, to_matrix
from tacitrec.model.network import ITEM, SIDES, Network
from tacitrec.model.weights import (
    Model,
    ModelSize,
    network_from_tensors,
    split_by_tensor,
)

# Approximate input size per kernel call: enough rows to combine, while keeping intermediate arrays small.
_KERNEL_BYTES = 1 << 22

# Tiles are hash-partitioned across tasks, so the load is balanced only if each task gets several.
_MIN_TILES_PER_TASK = 8


class EmbeddingBlock(NamedTuple):
    """Task-local embeddings for one side: ascending indexes and a matrix with one row per index."""

    ixs: np.ndarray
    values: np.ndarray

    @classmethod
    def of(
        cls, weight_rows: pa.Table | None, width: int, precision: str = "float64"
    ) -> EmbeddingBlock:
        """Build a block from sorted weight rows."""
        if weight_rows is None:
            return cls(np.empty(0, np.int64), np.empty((0, width), precision))
        return cls(
            to_array(weight_rows["row_no"]), to_matrix(weight_rows["vec"], precision)
        )

    def locate(self, ixs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the row offset of each index and a mask of the indexes that were found."""
        count = len(self.ixs)
        if count == 0 or (self.ixs[0] == 0 and self.ixs[-1] == count - 1):
            return ixs, (ixs >= 0) & (ixs < count)
        offsets = np.minimum(np.searchsorted(self.ixs, ixs), count - 1)
        return offsets, self.ixs[offsets] == ixs

    def narrow(self, offsets: np.ndarray) -> tuple[EmbeddingBlock, np.ndarray]:
        """Return a block of the distinct rows at ``offsets``, and the offsets remapped to that block."""
        is_used = np.zeros(len(self.ixs), bool)
        is_used[offsets] = True
        return (
            EmbeddingBlock(self.ixs[is_used], self.values[is_used]),
            (np.cumsum(is_used) - 1)[offsets],
        )


Kernel = Callable[[pa.Table, Network, Mapping[str, EmbeddingBlock]], pa.Table]
"""Maps input rows to result rows, given at least the embeddings those rows reference, keyed by side."""


@dataclass(frozen=True)
class ModelPlacement:
    """A model distributed for kernels: broadcast sides are in ``shared``, and ``routed_sides`` are in ``weights``."""

    network: Network
    shared: Broadcast
    precision: str
    routed_sides: Sequence[str] = ()
    weights: DataFrame | None = None

    @classmethod
    def of(cls, model: Model) -> ModelPlacement:
        """Create a placement from a model."""
        return cls.of_weights(model.weights(), model.size)

    @classmethod
    def of_weights(
        cls,
        weights: DataFrame,
        size: ModelSize,
        precision: str = "float64",
        may_share: Sequence[str] = SIDES,
    ) -> ModelPlacement:
        """Create a placement from a DataFrame of weight rows.

        The driver collects only the layers and the sides in ``may_share`` that together fit the broadcast limit.
        """
        spark = weights.sparkSession
        limit = ResourceLimits.of(spark).broadcast_values
        by_size = sorted(may_share, key=size.rows)
        broadcast_sides = [
            side
            for count, side in enumerate(by_size, 1)
            if size.values(*by_size[:count]) <= limit
        ]
        routed = [side for side in SIDES if side not in broadcast_sides]
        weights = weights.select("tensor", "row_no", "vec")
        tensors = split_by_tensor(
            weights.filter(~col("tensor").isin(routed)).toArrow().sort_by("row_no")
        )
        blocks = {
            side: EmbeddingBlock.of(tensors.get(side), size.shape.width)
            for side in SIDES
            if side not in routed
        }
        return cls(
            network_from_tensors(tensors),
            broadcast_embeddings(spark, blocks, precision),
            precision,
            routed,
            weights,
        )

    def map(
        self, df: DataFrame, kernel: Kernel, schema: str, num_lookups: int | None = None
    ) -> DataFrame:
        """Apply a kernel to rows that have a ``user_ix`` and either an ``item_ix`` or an ``item_ixs`` array.

        Rows with the same ``bundle`` go to the same tile, so bundles must be small. ``num_lookups`` is an upper bound
        on the number of item indexes across all rows, including duplicates; if omitted, it is counted when needed.
        Rows already bucketed by a ``tile`` of bounded size are not shuffled unless the items are routed.
        """
        network = self.network.astype(self.precision)
        broadcast = self.shared
        precision = self.precision
        width = network.shape.width

        def run_kernel(
            table: pa.Table, routed_weights: Mapping[str, pa.Table]
        ) -> pa.Table:
            routed = {
                side: EmbeddingBlock.of(routed_weights.get(side), width, precision)
                for side in SIDES
            }
            return kernel(
                table,
                network,
                routed
                | {
                    side: EmbeddingBlock(*block)
                    for side, block in broadcast.value.items()
                },
            )

        def run_on_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for table in rechunk(batches, _KERNEL_BYTES):
                yield from run_kernel(table, {}).to_batches()

        def run_on_tile(table: pa.Table, weights: pa.Table) -> pa.Table:
            return run_kernel(table, split_by_tensor(weights.sort_by("row_no")))

        if not self.routed_sides:
            return df.drop("bundle", "tile").mapInArrow(run_on_partition, schema)
        if "tile" in df.columns and ITEM not in self.routed_sides:
            left, right = (
                side.groupBy("tile") for side in (df.drop("bundle"), self._route(df))
            )
            return left.cogroup(right).applyInArrow(run_on_tile, schema)
        if num_lookups is None:
            num_lookups = df.selectExpr(_index_column_expr(df, ITEM)).count()
        lookups_per_tile = max(
            ResourceLimits.of(df.sparkSession).group_rows * 4 // width, 1
        )
        num_tasks = compute_num_partitions(df.sparkSession, num_lookups)
        num_tiles = max(
            ceil_div(num_lookups, lookups_per_tile), _MIN_TILES_PER_TASK * num_tasks
        )
        tiled = df.drop("tile").selectExpr(
            "* EXCEPT (bundle)", f"pmod(xxhash64(bundle), {num_tiles}) AS tile"
        )
        left, right = (
            side.repartition(num_tasks, "tile").groupBy("tile")
            for side in (tiled, self._route(tiled))
        )
        return left.cogroup(right).applyInArrow(run_on_tile, schema)

    def release(self) -> None:
        """Destroy the broadcast variable. Any unmaterialized results of :meth:`map` become unusable."""
        self.shared.destroy()

    def _route(self, tiled: DataFrame) -> DataFrame:
        keys_per_side = [
            tiled.selectExpr(
                "tile AS destination",
                f"'{side}' AS tensor",
                f"{_index_column_expr(tiled, side)} AS row_no",
            )
            for side in self.routed_sides
        ]
        lookup_keys = reduce(DataFrame.union, keys_per_side).distinct()
        embeddings = self.weights.filter(col("tensor").isin(list(self.routed_sides)))
        return lookup_keys.join(embeddings, ["tensor", "row_no"]).withColumnRenamed(
            "destination", "tile"
        )


def broadcast_embeddings(
    spark: SparkSession, blocks: Mapping[str, EmbeddingBlock], precision: str
) -> Broadcast:
    """Broadcast already size-checked embeddings as plain tuples, which executors can read without this package."""
    payload = {
        side: (block.ixs, block.values.astype(precision, copy=False))
        for side, block in blocks.items()
    }
    return spark.sparkContext.broadcast(payload)


def _index_column_expr(df: DataFrame, side: str) -> str:
    return f"{side}_ix" if f"{side}_ix" in df.columns else f"explode({side}_ixs)"
