"""Joins that handle key skew by broadcasting or salting."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    desc,
    expr,
    monotonically_increasing_id,
    xxhash64,
)

from tacitrec.core.frames import get_leaf_columns
from tacitrec.core.scratch import StagedTable, stage_table
from tacitrec.core.session import ResourceLimits

# Estimated size of a narrow row in a broadcast table, measured in numeric values.
DEFAULT_VALUES_PER_ROW = 8

# Only this many of the most frequent keys are salted; any other key has too small a share of rows to slow the join.
_MAX_SALTED_KEYS = 100_000

# Skew detection samples at a rate that yields about this many rows for a key at the per-task row limit.
_SAMPLED_ROWS_PER_TASK = 64


def join_lookup(
    facts_df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    lookup_rows: int,
    row_values: int = DEFAULT_VALUES_PER_ROW,
    raw_facts: bool = False,
) -> DataFrame:
    """Join a large, possibly skewed fact table to a lookup table with few rows per key.

    The lookup table is broadcast if it fits within the broadcast limit. Otherwise both sides are shuffled, and skewed
    keys are salted across several tasks. Detecting those keys takes an extra pass over the fact table.

    Args:
        how: ``inner``, ``left``, ``left_semi`` or ``left_anti``.
        lookup_rows: the lookup table's row count, or an upper bound on it.
        row_values: the size of one lookup row, measured in numeric values.
        raw_facts: set if the fact table is expensive to compute or may contain many duplicate rows. It is then
            staged to scratch once for both passes, with a unique row id so that duplicates can get different salts.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    limits = ResourceLimits.of(facts_df.sparkSession)
    if lookup_rows * row_values <= limits.broadcast_values:
        return facts_df.join(broadcast(lookup_df), join_keys, how)
    if raw_facts:
        facts_df = stage_table(
            facts_df.withColumn("_fact_no", monotonically_increasing_id()), "facts"
        ).table
    skewed_keys = _find_skewed_keys(facts_df.select(join_keys), limits.group_rows)
    joined_df = (
        _join_salted(facts_df, lookup_df, join_keys, how, skewed_keys.table)
        if skewed_keys.rows
        else facts_df.join(lookup_df, join_keys, how)
    )
    return joined_df.drop("_fact_no")


def refine_row_bound(
    lookup_df: DataFrame, max_rows: int, row_values: int = DEFAULT_VALUES_PER_ROW
) -> tuple[DataFrame, int]:
    """Return the lookup table and an upper bound on its row count.

    If ``max_rows`` is too large to allow a broadcast, the table is staged and its exact count is returned instead.
    """
    if (
        max_rows * row_values
        <= ResourceLimits.of(lookup_df.sparkSession).broadcast_values
    ):
        return lookup_df, max_rows
    staged = stage_table(lookup_df, "lookup")
    return staged.table, staged.rows


def _find_skewed_keys(keys_df: DataFrame, max_group_rows: int) -> StagedTable:
    """Return the hash and salt bucket count of each key estimated to exceed the per-task row limit."""
    samples_per_task = min(max_group_rows, _SAMPLED_ROWS_PER_TASK)
    sample_df = keys_df.sample(samples_per_task / max_group_rows, seed=0).selectExpr(
        "xxhash64(*) AS _key_hash"
    )
    salt_counts_df = sample_df.groupBy("_key_hash").agg(
        expr(f"ceil(count(*) / {samples_per_task}) AS _ways")
    )
    return stage_table(
        salt_counts_df.filter("_ways > 1")
        .orderBy(desc("_ways"))
        .limit(_MAX_SALTED_KEYS),
        "frequent-keys",
    )


def _join_salted(
    facts_df: DataFrame,
    lookup_df: DataFrame,
    join_keys: list[str],
    how: str,
    skewed_keys_df: DataFrame,
) -> DataFrame:
    dtypes = dict(facts_df.dtypes)
    key_hash = xxhash64(*[expr(f"CAST(`{key}` AS {dtypes[key]})") for key in join_keys])

    def add_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        with_salt_counts_df = df.withColumn("_key_hash", key_hash).join(
            broadcast(skewed_keys_df), "_key_hash", "left"
        )
        return with_salt_counts_df.selectExpr(
            "* EXCEPT (_key_hash, _ways)", f"{salt_expr} AS _salt"
        )

    # The salt is a deterministic hash of the row, so a retried task sends every row to the same partition.
    salted_facts_df = add_salt(
        facts_df,
        f"if(_ways IS NULL, 0, pmod(xxhash64({', '.join(get_leaf_columns(facts_df))}), _ways))",
    )
    replicated_lookup_df = add_salt(
        lookup_df, "explode(sequence(0, coalesce(_ways, 1) - 1))"
    )
    return salted_facts_df.join(replicated_lookup_df, [*join_keys, "_salt"], how).drop(
        "_salt"
    )
