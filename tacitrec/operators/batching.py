"""Split examples and evaluation lists into fixed-size padded batches, and tables into evenly sized shards."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import transform

from tacitrec.core.numbering import add_row_index
from tacitrec.core.parcels import pack_rows_by_key, pack_column, unpack
from tacitrec.core.partitions import (
    explode_range,
    repartition_for_expansion,
    compute_num_partitions,
)
from tacitrec.functions.arithmetic import ceil_div, round_up_to_multiple
from tacitrec.functions.arrow import to_array, matrix_to_list_array, to_matrix
from tacitrec.functions.draws import random_below
from tacitrec.functions.lists import long_array_literal
from tacitrec.operators.sampling import (
    EVAL_NEGATIVES,
    LIST_LENGTH,
    TRAIN_NEGATIVES,
    epoch_size,
)

SYNTHETIC_BATCHES = 2000

_PACKED_LISTS_SCHEMA = "batch_id bigint, real_lists int, user_ixs array<bigint>, item_ixs array<bigint>, is_duplicate array<boolean>"

# Every task has rows for every batch, so it buffers this many bytes before packing them by key.
_MAX_COLLECT_BYTES = 1 << 24


@dataclass(frozen=True)
class EpochPlan:
    """Batch sizes and counts for one epoch, where each step processes one batch per device."""

    devices: int
    train_elements: int
    eval_elements: int
    train_batch_size: int
    eval_batch_size: int
    train_batches: int
    eval_batches: int
    train_steps: int
    eval_steps: int


def plan_epoch(
    users: int,
    positives: int,
    batch_size: int,
    devices: int = 1,
    negatives: int = TRAIN_NEGATIVES,
) -> EpochPlan:
    """Split the global batch size across devices, rounding evaluation batches up to hold whole lists."""
    train_elements = epoch_size(positives, negatives)
    eval_elements = users * LIST_LENGTH
    train_batch_size = ceil_div(batch_size, devices)
    eval_batch_size = round_up_to_multiple(train_batch_size, LIST_LENGTH)
    train_steps = ceil_div(train_elements, train_batch_size * devices)
    eval_steps = ceil_div(eval_elements, eval_batch_size * devices)
    return EpochPlan(
        devices=devices,
        train_elements=train_elements,
        eval_elements=eval_elements,
        train_batch_size=train_batch_size,
        eval_batch_size=eval_batch_size,
        train_batches=train_steps * devices,
        eval_batches=eval_steps * devices,
        train_steps=train_steps,
        eval_steps=eval_steps,
    )


def batch_examples(
    examples: DataFrame,
    epochs: Sequence[int],
    *,
    examples_per_epoch: int,
    batch_size: int,
    user_count: int,
    item_count: int,
    devices: int = 1,
) -> DataFrame:
    """Assign shuffled examples to batches by ``position``, and pad each epoch to a whole number of steps.

    Padding rows have ``is_valid`` set to false. Within a batch they cycle through the user and item indexes,
    so their embedding lookups stay in range and do not create a hot key.
    """
    padded_size = round_up_to_multiple(examples_per_epoch, batch_size * devices)
    pad_index_expr = f"least(id - {examples_per_epoch}, id % {batch_size})"
    padding = examples.sparkSession.range(
        examples_per_epoch, padded_size, numPartitions=1
    ).selectExpr(
        f"explode(array({', '.join(map(str, epochs))})) AS epoch",
        "id AS position",
        f"{pad_index_expr} % {max(user_count, 1)} AS user_ix",
        f"{pad_index_expr} % {max(item_count, 1)} AS item_ix",
        "false AS label",
    )
    padded = examples.select(padding.columns).union(padding)
    return padded.selectExpr(
        "epoch",
        f"position DIV {batch_size} AS batch_id",
        f"int(position % {batch_size}) AS pos",
        "user_ix",
        "item_ix",
        "label",
        f"position < {examples_per_epoch} AS is_valid",
    )


def pack_examples(
    batched: DataFrame, batches_per_epoch: int, row_count: int
) -> DataFrame:
    """Pack the ``row_count`` rows from :func:`batch_examples` into one record of parallel arrays per batch.

    ``record_id`` numbers the batches sequentially across epochs.
    """
    source_cols = {
        "user_ixs": "user_ix",
        "item_ixs": "item_ix",
        "is_positive": "label",
        "is_valid": "is_valid",
    }

    def pack_batch(packed_rows: pa.Table) -> pa.Table:
        positions = unpack(packed_rows["pos"])
        record = {"record_id": packed_rows["record_id"][:1]}
        for name, source in source_cols.items():
            values = np.empty(
                len(positions), np.int64 if name.endswith("_ixs") else bool
            )
            values[positions] = unpack(packed_rows[source])
            record[name] = matrix_to_list_array(values[None, :])
        return pa.table(record)

    keyed = batched.selectExpr(
        f"epoch * {batches_per_epoch}L + batch_id AS record_id",
        "pos",
        *source_cols.values(),
    )
    grouped = repartition_for_expansion(
        pack_rows_by_key(keyed, "record_id", _MAX_COLLECT_BYTES),
        ["record_id"],
        row_count,
    ).groupBy("record_id")
    return grouped.applyInArrow(
        pack_batch,
        "record_id bigint, user_ixs array<bigint>, item_ixs array<bigint>, is_positive array<boolean>, "
        "is_valid array<boolean>",
    )


def lists_per_batch(batch_size: int) -> int:
    """Return the number of evaluation lists per batch. Raises ``ValueError`` unless the batch holds whole lists."""
    if batch_size <= 0 or batch_size % LIST_LENGTH:
        raise ValueError(
            f"the evaluation batch size {batch_size} is not a positive multiple of {LIST_LENGTH}"
        )
    return batch_size // LIST_LENGTH


def batch_eval_lists(lists: DataFrame, user_count: int, batch_size: int) -> DataFrame:
    """Assign evaluation lists to batches by ``user_ix``, and pad the last batch with all-zero lists.

    Lists whose negatives are all duplicates, including the padding lists, get ``weight`` 0.
    """
    batch_capacity = lists_per_batch(batch_size)
    padding = lists.sparkSession.range(
        user_count, round_up_to_multiple(user_count, batch_capacity), numPartitions=1
    ).selectExpr(
        "id AS list_no",
        "0L AS user_ix",
        "0L AS positive_ix",
        f"array_repeat(0L, {LIST_LENGTH}) AS item_ixs",
        f"array_append(array_repeat(true, {EVAL_NEGATIVES}), false) AS is_duplicate",
    )
    padded = lists.selectExpr("*", "user_ix AS list_no").unionByName(padding)
    return padded.selectExpr(
        f"list_no DIV {batch_capacity} AS batch_id",
        f"int(list_no % {batch_capacity}) AS seat",
        *lists.columns,
        f"list_no >= {user_count} AS is_padding",
        "size(array_remove(is_duplicate, false)) AS duplicates",
    ).selectExpr("*", f"int(duplicates < {EVAL_NEGATIVES}) AS weight")


def pack_eval_lists(batched: DataFrame, element_count: int) -> DataFrame:
    """Pack :func:`batch_eval_lists` output into one row per batch. Lists after the first ``real_lists`` are padding."""

    def pack_batch(lists: pa.Table) -> pa.Table:
        lists = lists.sort_by("seat")
        return pa.table(
            {
                "batch_id": lists["batch_id"][:1],
                "real_lists": pa.array(
                    [np.count_nonzero(~to_array(lists["is_padding"]))], pa.int32()
                ),
                "user_ixs": matrix_to_list_array(
                    np.repeat(to_array(lists["user_ix"]), LIST_LENGTH)[None, :]
                ),
                "item_ixs": matrix_to_list_array(unpack(lists["item_ixs"])[None, :]),
                "is_duplicate": matrix_to_list_array(
                    to_matrix(lists["is_duplicate"], bool).reshape(1, -1)
                ),
            }
        )

    item_ixs = pack_column("item_ixs").alias("item_ixs")
    lists = batched.select(
        "batch_id", "seat", "is_padding", "user_ix", item_ixs, "is_duplicate"
    )
    return (
        repartition_for_expansion(lists, ["batch_id"], element_count)
        .groupBy("batch_id")
        .applyInArrow(pack_batch, _PACKED_LISTS_SCHEMA)
    )


def unpack_eval_lists(batches: DataFrame) -> DataFrame:
    """Unpack :func:`pack_eval_lists` output into ``list_id``, ``user_ix`` and ``item_ixs``, dropping the padding."""
    return batches.selectExpr(
        f"""inline(transform(sequence(0, real_lists - 1), seat -> named_struct(
            'list_id', batch_id * (size(item_ixs) DIV {LIST_LENGTH}) + seat,
            'user_ix', user_ixs[seat * {LIST_LENGTH}],
            'item_ixs', slice(item_ixs, seat * {LIST_LENGTH} + 1, {LIST_LENGTH}))))"""
    )


def assign_shards(
    df: DataFrame, order_by: Sequence[str], shards: int, rows_per_shard: int
) -> DataFrame:
    """Split the ordered rows into blocks of ``shards * rows_per_shard``, and each ``block`` evenly into shards.

    In a block of ``m`` rows, ``shard`` ``j`` starts at offset ``floor(j * m / shards)``. A table with fewer
    rows than shards gets one shard per row.
    """
    indexed = add_row_index(df, order_by, "_row")
    shards = max(min(shards, indexed.rows), 1)
    block_size = shards * rows_per_shard
    rows_in_block = (
        f"least({block_size}, {indexed.rows} - _row DIV {block_size} * {block_size})"
    )
    return indexed.table.selectExpr(
        "* EXCEPT (_row)",
        f"_row DIV {block_size} AS block",
        f"int(((_row % {block_size} + 1) * {shards} - 1) DIV {rows_in_block}) AS shard",
    )


def generate_synthetic_batches(
    spark: SparkSession,
    user_count: int,
    item_count: int,
    *,
    batch_size: int,
    batches: int = SYNTHETIC_BATCHES,
    masks: Sequence[str] = ("is_positive", "is_valid"),
    seed: int = 0,
) -> DataFrame:
    """Generate cheap load test input by repeating one batch of uniformly sampled users, items and ``masks``.

    For evaluation batches, pass ``is_duplicate`` as the mask.
    """

    def random_array(name: str, bound: int) -> Column:
        return transform(
            long_array_literal(range(batch_size)),
            lambda pos: random_below(bound, seed, name, pos),
        )

    # Each task generates the same batch independently and repeats it over its own range of batch ids.
    num_tasks = min(compute_num_partitions(spark, batches * batch_size), batches)
    batch = spark.range(
        num_tasks if user_count and item_count else 0, numPartitions=max(num_tasks, 1)
    ).select(
        "id",
        random_array("user_ixs", max(user_count, 1)).alias("user_ixs"),
        random_array("item_ixs", max(item_count, 1)).alias("item_ixs"),
        *[random_array(mask, 2).cast("array<boolean>").alias(mask) for mask in masks],
    )
    repeated = explode_range(
        batch,
        "batch_id",
        f"id * {batches} DIV {num_tasks}",
        f"(id + 1) * {batches} DIV {num_tasks}",
    )
    return repeated.select("batch_id", "user_ixs", "item_ixs", *masks)
