"""Validate, explode, rebatch and union pre-batched training records and stored evaluation lists."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import xor

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, get, lit, when, xxhash64

from tacitrec.core.joins import join_lookup
from tacitrec.core.numbering import add_row_index, add_group_row_index
from tacitrec.core.partitions import explode_range
from tacitrec.core.scratch import stage_table
from tacitrec.functions.lists import (
    collect_ordered_list,
    duplicate_mask,
    has_null_element,
    is_complete_array,
    canonical_positions,
)
from tacitrec.model.weights import EmbeddingTable
from tacitrec.operators.sampling import LIST_LENGTH

RECORD_ARRAY_COLUMNS = ("user_ixs", "item_ixs", "is_positive", "is_valid")

# In order of precedence: an invalid record is reported with the first error that applies.
VALIDATION_ERRORS = (
    "missing_list",
    "wrong_length",
    "null_entry",
    "unknown_user",
    "unknown_item",
)

_TRAIN_SOURCE = ("'train' AS source", "record_id AS source_id")
_EVAL_SOURCE = ("'eval' AS source", "list_id AS source_id")


def is_complete_record(record_size: int) -> Column:
    """Check that all four arrays of a training record have ``record_size`` elements and no nulls."""
    return is_complete_array(record_size, *RECORD_ARRAY_COLUMNS)


def filter_complete_lists(eval_lists: DataFrame) -> DataFrame:
    """Return the evaluation lists with exactly ``LIST_LENGTH`` items and no nulls."""
    return eval_lists.filter(is_complete_array(LIST_LENGTH, "item_ixs"))


def explode_record_slots(records: DataFrame, record_size: int) -> DataFrame:
    """Explode each complete record into one row per position, including padding."""
    return (
        records.filter(is_complete_record(record_size))
        .selectExpr(
            "record_id",
            "cycle",
            f"posexplode(arrays_zip({', '.join(RECORD_ARRAY_COLUMNS)})) AS (pos, slot)",
        )
        .selectExpr(
            "record_id",
            "cycle",
            "pos",
            "slot.user_ixs AS user_ix",
            "slot.item_ixs AS item_ix",
            "slot.is_positive AS label",
            "slot.is_valid",
        )
    )


def extract_examples(records: DataFrame, record_size: int) -> DataFrame:
    """Return the non-padding examples of complete records. Each record forms one training ``bundle``."""
    return (
        explode_record_slots(records, record_size)
        .filter("is_valid")
        .selectExpr("* EXCEPT (is_valid)", "record_id AS bundle")
    )


@dataclass(frozen=True)
class StoredCycles:
    """Examples extracted from training records, accessible by cycle.

    Attributes:
        sizes: the example count of each non-empty cycle, in ascending cycle order.
        skipped_records: the number of incomplete records.
        fingerprint: a hash of all records, used to check whether a job's input matches an earlier attempt.
    """

    examples: DataFrame
    sizes: dict[int, int]
    skipped_records: int
    fingerprint: int

    @classmethod
    def of(cls, records: DataFrame, record_size: int) -> StoredCycles:
        """Compute the counts and fingerprint in one pass, collecting one row per cycle to the driver."""
        flagged = records.withColumns(
            {
                "is_whole": is_complete_record(record_size),
                "hash": xxhash64(*records.columns),
            }
        )
        cycle_stats = flagged.groupBy("cycle").agg(
            expr(
                "sum(IF(is_whole, size(array_remove(is_valid, false)), 0)) AS examples"
            ),
            expr("count_if(NOT is_whole) AS skipped"),
            expr("bit_xor(hash) AS hash"),
        )
        cycle_rows = sorted(cycle_stats.collect())
        return cls(
            examples=extract_examples(records, record_size),
            sizes={
                row["cycle"]: row["examples"] for row in cycle_rows if row["examples"]
            },
            skipped_records=sum(row["skipped"] for row in cycle_rows),
            fingerprint=reduce(xor, (row["hash"] for row in cycle_rows), 0),
        )

    def batch(self, cycle: int) -> tuple[DataFrame, int]:
        """Return a cycle's examples and their count."""
        return self.examples.filter(f"cycle = {cycle}"), self.sizes[cycle]


def find_duplicate_slots(eval_lists: DataFrame) -> DataFrame:
    """Return negatives in complete lists that duplicate the positive or an earlier slot, with their canonical slot."""
    # A plain explode would make Spark compute the arrays a second time, to filter out empty ones.
    return (
        filter_complete_lists(eval_lists)
        .withColumn("kept_slots", canonical_positions("item_ixs"))
        .selectExpr("*", "posexplode_outer(kept_slots) AS (slot, kept_slot)")
        .filter("slot != kept_slot")
        .selectExpr("list_id", "slot", "item_ixs[slot] AS item_ix", "kept_slot")
    )


def unify_records(
    records: DataFrame, eval_lists: DataFrame, record_size: int
) -> DataFrame:
    """Union complete training records and evaluation lists into one schema, filling missing masks with false."""
    train_df = records.filter(is_complete_record(record_size)).selectExpr(
        *_TRAIN_SOURCE,
        *RECORD_ARRAY_COLUMNS,
        f"array_repeat(false, {record_size}) AS is_duplicate",
    )
    eval_df = filter_complete_lists(eval_lists).selectExpr(
        *_EVAL_SOURCE,
        f"array_repeat(user_ix, {LIST_LENGTH}) AS user_ixs",
        "item_ixs",
        f"array_repeat(false, {LIST_LENGTH}) AS is_positive",
        f"array_repeat(false, {LIST_LENGTH}) AS is_valid",
    )
    return train_df.unionByName(
        eval_df.withColumn("is_duplicate", duplicate_mask("item_ixs"))
    )


def find_invalid_records(
    records: DataFrame,
    eval_lists: DataFrame,
    users: EmbeddingTable,
    items: EmbeddingTable,
    record_size: int,
) -> DataFrame:
    """Return the first validation error of each record or list that is malformed or has an index unknown to the model."""
    train_df = records.withColumn(
        "problem_no", _shape_error_code(RECORD_ARRAY_COLUMNS, record_size)
    )
    eval_df = eval_lists.withColumn(
        "problem_no", _shape_error_code(["item_ixs"], LIST_LENGTH)
    )
    checked = train_df.selectExpr(
        *_TRAIN_SOURCE, "problem_no", "user_ixs", "item_ixs"
    ).unionByName(
        eval_df.selectExpr(
            *_EVAL_SOURCE, "problem_no", "array(user_ix) AS user_ixs", "item_ixs"
        )
    )

    def find_unknown_indexes(side: EmbeddingTable) -> DataFrame:
        indexes = checked.selectExpr(
            "source", "source_id", f"explode(array_distinct({side.ix}s)) AS {side.ix}"
        )
        unmatched = join_lookup(
            indexes,
            side.table.select(side.ix),
            side.ix,
            "left_anti",
            lookup_rows=side.rows,
        )
        return unmatched.select(
            "source", "source_id", lit(VALIDATION_ERRORS.index(f"unknown_{side.name}"))
        )

    shape_errors = checked.filter("problem_no IS NOT NULL").select(
        "source", "source_id", "problem_no"
    )
    errors = shape_errors.union(find_unknown_indexes(users)).union(
        find_unknown_indexes(items)
    )
    first_error = get(lit(list(VALIDATION_ERRORS)), F.min("problem_no"))
    return errors.groupBy("source", "source_id").agg(first_error.alias("problem"))


def _shape_error_code(array_columns: Sequence[str], expected_length: int) -> Column:
    def any_column_matches(condition: str) -> Column:
        return expr(" OR ".join(map(condition.format, array_columns)))

    return (
        when(any_column_matches("{} IS NULL"), VALIDATION_ERRORS.index("missing_list"))
        .when(
            any_column_matches(f"size({{}}) != {expected_length}"),
            VALIDATION_ERRORS.index("wrong_length"),
        )
        .when(has_null_element(*array_columns), VALIDATION_ERRORS.index("null_entry"))
    )


def rebatch(
    records: DataFrame, record_size: int, batch_size: int, devices: int = 1
) -> DataFrame:
    """Regroup each shard's complete records, in ``(cycle, record_id)`` order, into batches of ``batch_size``.

    Batches are assigned to steps in ``(batch_no, shard)`` order, ``devices`` per step. A shard's incomplete last
    batch and an incomplete last step are dropped, since every step must have the same shape. The batch layout
    is computed from the record ids alone, then the arrays are sliced to match.
    """
    ids = stage_table(
        records.filter(is_complete_record(record_size)).select(
            "shard", "cycle", "record_id"
        ),
        "record-ids",
    )
    indexed_records = add_group_row_index(
        ids.table, ["shard"], ["cycle", "record_id"], "place", largest_group=ids.rows
    )
    offsets = indexed_records.selectExpr(
        "shard", "record_id", f"place * {record_size} AS start"
    )
    full_batches = explode_range(
        offsets,
        "batch_no",
        f"start DIV {batch_size}",
        f"(start + {record_size}) DIV {batch_size}",
    )
    indexed_batches = add_row_index(
        full_batches.select("batch_no", "shard"), ["batch_no", "shard"], "turn"
    )
    steps = indexed_batches.table.filter(
        f"turn < {indexed_batches.rows - indexed_batches.rows % devices}"
    ).selectExpr("shard", "batch_no", f"turn DIV {devices} AS step")

    batch_range_expr = f"sequence(start DIV {batch_size}, (start + {record_size} - 1) DIV {batch_size})"
    slices = (
        records.join(offsets, ["shard", "record_id"])
        .selectExpr("*", f"explode({batch_range_expr}) AS batch_no")
        .selectExpr(
            "*",
            f"int(greatest(batch_no * {batch_size} - start, 0)) AS first",
            f"int(least((batch_no + 1) * {batch_size} - start, {record_size})) AS stop",
        )
    )
    slice_expr = ", ".join(
        f"slice({column}, first + 1, stop - first) AS {column}"
        for column in RECORD_ARRAY_COLUMNS
    )
    batches = slices.groupBy("shard", "batch_no").agg(
        collect_ordered_list("start", f"struct({slice_expr})").alias("pieces")
    )
    return batches.join(steps, ["shard", "batch_no"]).selectExpr(
        "shard",
        "batch_no",
        "step",
        *[f"flatten(pieces.{column}) AS {column}" for column in RECORD_ARRAY_COLUMNS],
    )
