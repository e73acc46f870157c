"""Clustered Parquet files that support row group pruning for key lookups.

Rows are sorted by a coarse integer column, such as a hash bucket of the key, and written in small row groups. A lookup
filters on a few values of that column, and the reader skips row groups whose dictionary contains none of them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, pmod

from tacitrec.core.session import ResourceLimits

_NUM_BUCKETS = 1 << 16
# Skip the filter above this many values, since the lookup would scan much of the data anyway.
_MAX_FILTER_VALUES = 1 << 13
_BLOCKS_PER_ROW_GROUP = 16


def key_bucket(keys: Sequence[str]) -> Column:
    """Return the key's hash bucket. Columns are cast to string so that integers of any width hash the same."""
    return pmod(F.hash(*[col(key).cast("string") for key in keys]), lit(_NUM_BUCKETS))


def clustered_writer(
    df: DataFrame, cluster_col: str, partition_cols: Sequence[str] = ()
) -> DataFrameWriter:
    """Return a writer that partitions by ``partition_cols`` and sorts each file by ``cluster_col``."""
    sorted_df = df.hint(
        "rebalance", *partition_cols or [cluster_col]
    ).sortWithinPartitions(*partition_cols, cluster_col)
    rows_per_group = (
        _BLOCKS_PER_ROW_GROUP * ResourceLimits.of(df.sparkSession).block_rows
    )
    return sorted_df.write.partitionBy(*partition_cols).option(
        "parquet.block.row.count.limit", rows_per_group
    )


def build_pushdown_filter(column: str, lookup_df: DataFrame) -> Column:
    """Build a pushdown predicate that matches at least the rows whose ``column`` value appears in ``lookup_df``."""
    values = [
        value
        for (value,) in lookup_df.select(column).distinct().take(_MAX_FILTER_VALUES + 1)
    ]
    if not 0 < len(values) <= _MAX_FILTER_VALUES:
        return lit(bool(values))
    return expr(f"{column} IN ({', '.join(map(str, values))})")
