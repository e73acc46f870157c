"""Row indexes and running totals over whole tables or groups of any size, without a single-partition bottleneck."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import replace
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, get, shiftright

from tacitrec.core.joins import join_lookup, refine_row_bound
from tacitrec.core.scratch import StagedTable, stage_table
from tacitrec.core.session import ResourceLimits
from tacitrec.functions.arithmetic import int_div
from tacitrec.functions.lists import long_array_literal

# monotonically_increasing_id() stores the row's position within its partition in this many low bits.
_ROW_BITS = 33


def add_row_index(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str, **metrics: str
) -> StagedTable:
    """Add a contiguous, zero-based row index. ``order_by`` must not produce ties between distinct rows.

    Rows are range-partitioned, sorted and staged with their position in each partition, so the index is stable
    under recomputation. Only one count per partition is collected to the driver.
    """
    sorted_df = df.orderBy(*order_by).selectExpr(
        "*", "monotonically_increasing_id() AS _seat"
    )
    staged = stage_table(sorted_df, "numbered", last_seat="max(_seat)", **metrics)
    if not staged.rows or staged.measures["last_seat"] == staged.rows - 1:
        return replace(
            staged, table=staged.table.withColumnRenamed("_seat", output_col)
        )
    row_index = _bucket_prefix_sum(
        staged.table, shiftright("_seat", _ROW_BITS), "1"
    ) + expr(f"_seat % {1 << _ROW_BITS}")
    return replace(
        staged, table=staged.table.withColumn(output_col, row_index).drop("_seat")
    )


def add_group_row_index(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
    largest_group: int | None = None,
) -> DataFrame:
    """Add a zero-based row index within each group. Keys must not be null.

    Uses a window function if ``largest_group`` shows that every group fits in one task. Otherwise computes a global
    index, which lets a large group span many partitions, and subtracts each group's minimum index.
    """
    if (
        largest_group is not None
        and largest_group <= ResourceLimits.of(df.sparkSession).group_rows
    ):
        row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        return df.withColumn(output_col, row_number.cast("bigint") - 1)
    indexed = add_row_index(df, [*keys, *order_by], output_col)
    offsets_df, max_groups = refine_row_bound(
        indexed.table.groupBy(*keys).agg(F.min(output_col).alias("_first")),
        indexed.rows,
    )
    joined_df = join_lookup(indexed.table, offsets_df, keys, lookup_rows=max_groups)
    return joined_df.selectExpr(*df.columns, f"{output_col} - _first AS {output_col}")


def add_running_total(
    df: DataFrame, index_col: str, index_size: int, value_col: str, output_col: str
) -> DataFrame:
    """Add the inclusive cumulative sum of ``value_col``, ordered by a dense ``index_col`` below ``index_size``."""
    bucket_size = max(
        ResourceLimits.of(df.sparkSession).block_rows, math.isqrt(index_size)
    )
    bucket = int_div(index_col, bucket_size)
    window = (
        Window.partitionBy(bucket)
        .orderBy(index_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_sum = F.sum(value_col).over(window)
    return df.withColumn(
        output_col,
        (
            running_sum + _bucket_prefix_sum(df, bucket, value_col)
            if index_size > bucket_size
            else running_sum
        ),
    )


def _bucket_prefix_sum(df: DataFrame, bucket: Column, value_expr: str) -> Column:
    """Return a column summing ``value_expr`` over all preceding buckets. Assumes few buckets, numbered from 0."""
    totals = dict(df.groupBy(bucket).agg(expr(f"sum({value_expr})")).collect())
    prefix_sums = accumulate(
        (totals.get(bucket_id, 0) for bucket_id in range(max(totals, default=0))),
        initial=0,
    )
    return get(long_array_literal(list(prefix_sums)), bucket.cast("int"))
