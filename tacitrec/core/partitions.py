"""Partitioning for transformations whose output is far larger than their input."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tacitrec.core.frames import get_leaf_columns
from tacitrec.core.session import ResourceLimits
from tacitrec.functions.arithmetic import ceil_div, round_up_to_multiple

# Below the minimum row count, task overhead outweighs the added parallelism. The maximum is the target task size.
_MIN_ROWS_PER_TASK = 1 << 17
_MAX_ROWS_PER_TASK = 1 << 22
_MAX_TASKS = 1 << 17


def compute_num_partitions(
    spark: SparkSession,
    total_work: int,
    least: int = _MIN_ROWS_PER_TASK,
    most: int = _MAX_ROWS_PER_TASK,
) -> int:
    """Return a partition count targeting between ``least`` and ``most`` units of work per task.

    Given enough work, the count is a multiple of the default parallelism so that tasks run in full waves.
    """
    parallelism = spark.sparkContext.defaultParallelism
    rounded_partitions = round_up_to_multiple(
        min(ceil_div(total_work, most), _MAX_TASKS), parallelism
    )
    return max(1, min(ceil_div(total_work, least), rounded_partitions))


def repartition_for_expansion(
    df: DataFrame, keys: Sequence[str], work_rows: int
) -> DataFrame:
    """Repartition by ``keys`` ahead of an expansion to ``work_rows`` rows, which Spark cannot estimate."""
    return df.repartition(compute_num_partitions(df.sparkSession, work_rows), *keys)


def explode_range(
    df: DataFrame,
    output_col: str,
    start: int | str,
    stop: int | str,
    work_rows: int = 0,
) -> DataFrame:
    """Explode each row into one row per integer in ``[start, stop)``, without materializing the range as one array.

    Both bounds may be SQL expressions. If the expected output size ``work_rows`` exceeds the per-task row limit,
    the range chunks are repartitioned before they are exploded.
    """
    limits = ResourceLimits.of(df.sparkSession)
    chunk_size = limits.block_rows
    chunk_starts_expr = f"sequence(bigint({start}), ({stop}) - 1, {chunk_size})"
    chunks_df = df.filter(f"({start}) < ({stop})").selectExpr(
        "*", f"explode({chunk_starts_expr}) AS _first"
    )
    if work_rows > limits.group_rows:
        chunks_df = repartition_for_expansion(
            chunks_df, get_leaf_columns(chunks_df), work_rows
        )
    chunk_values_expr = f"sequence(_first, least(_first + {chunk_size}, {stop}) - 1)"
    return chunks_df.selectExpr(
        "* EXCEPT (_first)", f"explode({chunk_values_expr}) AS {output_col}"
    )
