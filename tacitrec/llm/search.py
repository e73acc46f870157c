"""Exact top-k inner product search over sharded M-trees.

Vectors are hash-partitioned by id into shards of bounded size, and each shard is indexed as a tree with one table row
per page. Queries are hash-partitioned into bounded blocks. Each task searches one tree for one block and returns k rows
per query, which a window function merges. Partitioning by id spreads identical vectors across shards, avoiding skew.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    expr,
    floor,
    lit,
    pmod,
    row_number,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tacitrec.core.scratch import StagedTable, stage_table
from tacitrec.functions.arithmetic import ceil_div
from tacitrec.functions.arrow import get_flattened_indices, to_array
from tacitrec.llm.mtree import PAGE_SCHEMA, BestFirstSearch, build_pages

# Up to this squared norm, no inner product can overflow 64 bits.
_MAX_SQUARED_NORM = float(1 << 62)


def quantize(vector: Column | str, scale: int) -> Column:
    """Quantize each component x to floor(scale * x), or null if the result is null, non-finite or exceeds 64 bits."""

    def quantize_component(x: Column) -> Column:
        scaled = x.cast("double") * scale
        return when(F.abs(scaled) < float(1 << 63), floor(scaled))

    return transform(vector, quantize_component)


def _stage_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> StagedTable:
    vectors = df.select(
        col(id_column).cast("bigint").alias("id"),
        col(vector_column).cast("array<bigint>").alias("vector"),
    )
    squared_norm = aggregate(
        "vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    valid_vectors = vectors.where(
        col("id").isNotNull() & (squared_norm <= _MAX_SQUARED_NORM)
    ).distinct()
    return stage_table(valid_vectors, "vectors", width="coalesce(max(size(vector)), 0)")


def _to_padded_matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    row_indices, col_indices, _ = get_flattened_indices(
        to_array(pc.list_value_length(vectors))
    )
    matrix = np.zeros(
        (len(vectors), max(width, col_indices.max(initial=0) + 1)), np.int64
    )
    matrix[row_indices, col_indices] = to_array(pc.list_flatten(vectors))
    return matrix[:, :width]


@dataclass(frozen=True)
class VectorIndex:
    """A sharded M-tree index, stored as a table of pages keyed by ``shard``.

    For both indexed vectors and queries, a row is dropped if its id, vector or any component is null, or if its norm
    is large enough to overflow a score. Identical rows are deduplicated and shorter vectors are zero-padded. Empty
    input produces empty results. Other columns are not read.
    """

    pages: DataFrame
    shards: int
    width: int

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        id_column: str = "vec_id",
        vector_column: str = "vector",
        shard_rows: int = 1 << 14,
        page_size: int = 128,
    ) -> VectorIndex:
        """Index integer vectors in trees of about ``shard_rows`` rows, with at most ``page_size`` entries per page."""
        if page_size < 2:
            raise ValueError("a page must hold at least two entries")
        staged = _stage_valid_vectors(vectors, id_column, vector_column)
        num_shards = ceil_div(max(staged.rows, 1), shard_rows)
        width = staged.measures["width"]

        def build_tree(key: tuple, rows: pa.Table) -> pa.Table:
            pages = build_pages(
                to_array(rows["id"]),
                _to_padded_matrix(rows["vector"], width),
                page_size,
            )
            return pages.append_column("shard", pa.repeat(key[0], len(pages)))

        sharded = staged.table.withColumn(
            "shard", pmod(xxhash64("id"), lit(num_shards))
        ).groupBy("shard")
        pages = stage_table(
            sharded.applyInArrow(
                build_tree, from_arrow_schema(PAGE_SCHEMA).add("shard", "long")
            ),
            "pages",
        )
        staged.folder.remove()
        return cls(pages.table, num_shards, width)

    def search(
        self,
        queries: DataFrame,
        k: int,
        id_column: str = "vec_id",
        vector_column: str = "vector",
        exclude_own_id: bool = False,
        block_rows: int = 1 << 12,
    ) -> DataFrame:
        """Return the top ``k`` matches per query as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

        Ties are broken by ascending id. Queries with the same id share a single ranking.
        """
        if k < 1:
            raise ValueError("k must be at least 1")
        staged = _stage_valid_vectors(queries, id_column, vector_column)
        width = self.width
        num_blocks = ceil_div(max(staged.rows, 1), block_rows)
        result_schema = pa.schema(
            {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.int64()}
        )

        def search_tree(pages: pa.Table, block: pa.Table) -> pa.Table:
            if not len(pages) or not len(block):
                return result_schema.empty_table()
            query_ids = to_array(block["id"])
            search = BestFirstSearch(
                pages,
                _to_padded_matrix(block["vector"], width),
                k,
                query_ids if exclude_own_id else None,
            )
            query_indices, ids, scores = search.run()
            return pa.table([query_ids[query_indices], ids, scores], result_schema)

        query_blocks = staged.table.withColumn(
            "block", pmod(xxhash64("id", lit("block")), lit(num_blocks))
        )
        num_partitions = min(
            self.shards * num_blocks,
            int(queries.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        )
        trees, query_blocks = (
            df.withColumn(column, expr(f"explode(sequence(0L, {count - 1}))"))
            .repartition(num_partitions, "shard", "block")
            .groupBy("shard", "block")
            for df, column, count in (
                (self.pages, "block", num_blocks),
                (query_blocks, "shard", self.shards),
            )
        )
        candidates = trees.cogroup(query_blocks).applyInArrow(
            search_tree, from_arrow_schema(result_schema)
        )
        rank = row_number().over(
            Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        )
        return candidates.select(
            "query_id", rank.alias("rank"), "vec_id", "score"
        ).where(col("rank") <= k)
