"""Tests for batching, sharding, stored records and the offline dataset."""

import json
from dataclasses import replace
from pathlib import Path

import pytest

from tacitrec.core import files
from tacitrec.model.weights import EmbeddingTable
from tacitrec.operators import batching, records
from tacitrec.operators.negatives import create_negative_sampler
from tacitrec.operators.positives import PositivePages
from tacitrec.operators.ratings import build_ratings
from tacitrec.operators.sampling import sample_eval_lists, shuffled_epochs
from tacitrec.plans.dataset import DatasetSettings, write_dataset
from tacitrec.sources import schemas
from tests.builders import at_minute, collect_sorted_rows, measure_shuffle_bytes, table


def make_record(record_id, users, cycle=0, shard=0, items=(0, 0, 0)):
    return (
        record_id,
        cycle,
        shard,
        users,
        list(items),
        [True, False, False],
        [True, True, False],
    )


def test_epoch_plan_rounds_up_to_whole_steps():
    plan = batching.plan_epoch(users=5, positives=300, batch_size=1024, devices=3)
    assert (plan.train_batch_size, plan.train_batches, plan.train_steps) == (342, 6, 2)
    assert (plan.eval_batch_size, plan.eval_batches, plan.eval_steps) == (1000, 6, 2)
    assert (
        batching.plan_epoch(
            users=0, positives=0, batch_size=1024, devices=8
        ).train_steps
        == 0
    )


@pytest.mark.parametrize("size", [0, 999, 1500])
def test_eval_batch_size_must_be_multiple_of_list_length(size):
    with pytest.raises(ValueError, match="multiple of 1000"):
        DatasetSettings(eval_batch_size=size)


@pytest.mark.parametrize(
    ("rows", "shards"), [(0, 4), (1, 4), (10, 1), (10, 4), (21, 4), (10, 8), (40, 8)]
)
def test_shards_are_balanced(spark, rows, shards, tight_limits):
    shard_count, expected = min(rows, shards), []
    for block, block_start in enumerate(range(0, rows, max(4 * shard_count, 1))):
        block_size = min(4 * shard_count, rows - block_start)
        for shard in range(shard_count):
            offsets = range(
                shard * block_size // shard_count,
                (shard + 1) * block_size // shard_count,
            )
            expected += [(block_start + offset, block, shard) for offset in offsets]
    assert (
        collect_sorted_rows(
            batching.assign_shards(spark.range(rows), ["id"], shards, rows_per_shard=4)
        )
        == expected
    )


@pytest.mark.parametrize(
    ("batch_size", "devices", "expected"),
    [
        (4, 2, [(0, 0, 0, [1, 2, 3, 4]), (1, 0, 0, [11, 12, 13, 14])]),
        (7, 1, [(0, 0, 0, [1, 2, 3, 4, 5, 6, 7])]),
    ],
)
def test_rebatches_records_and_drops_remainders(
    spark, batch_size, devices, expected, tight_limits
):
    train_records = [
        make_record(9, [1, 2, 3]),
        make_record(1, [4, 5, 6], cycle=1),
        make_record(2, [0, None, 0], cycle=1),
        make_record(3, [7, 8, 9], cycle=1),
        make_record(4, [11, 12, 13], shard=1),
        make_record(5, [14, 15, 16], shard=1),
    ]
    batches_df = records.rebatch(
        table(spark, train_records, schemas.TRAIN_RECORDS_SCHEMA),
        3,
        batch_size,
        devices,
    )
    assert (
        collect_sorted_rows(batches_df, "shard", "batch_no", "step", "user_ixs")
        == expected
    )


def test_invalid_records_report_first_validation_error(spark, tight_limits):
    train_records = [
        make_record(1, [0, 1, 1]),
        make_record(2, None, items=[]),
        make_record(3, [None, 9]),
        make_record(4, [0, None, 9]),
        make_record(5, [0, 0, 9], items=[9, 0, 0]),
        make_record(6, [0, 0, 0], items=[0, 0, -1]),
    ]
    eval_lists = [(1, 0, [0] * 1000), (2, 9, [0] * 1000), (3, 0, []), (4, 0, None)]
    users, items = (
        EmbeddingTable(entity, spark.range(2).toDF(f"{entity}_ix"), 2)
        for entity in ("user", "item")
    )
    invalid_df = records.find_invalid_records(
        table(spark, train_records, schemas.TRAIN_RECORDS_SCHEMA),
        table(spark, eval_lists, schemas.EVAL_RECORDS_SCHEMA),
        users,
        items,
        3,
    )
    assert collect_sorted_rows(invalid_df) == [
        ("eval", 2, "unknown_user"),
        ("eval", 3, "wrong_length"),
        ("eval", 4, "missing_list"),
        *[
            ("train", record_id, error)
            for record_id, error in enumerate(records.VALIDATION_ERRORS, 2)
        ],
    ]


def test_positive_item_is_never_flagged_as_duplicate(spark):
    items = [7, 2**62, 2**62, *range(1000, 1996), 7]
    eval_lists_df = table(
        spark,
        [(1, 0, items), (2, 0, items[1:]), (3, 0, None)],
        schemas.EVAL_RECORDS_SCHEMA,
    )
    assert collect_sorted_rows(records.find_duplicate_slots(eval_lists_df)) == [
        (1, 0, 7, 999),
        (1, 2, 2**62, 1),
    ]


def test_batching_shuffles_under_eight_bytes_per_example(spark):
    count, packed_rows = 200_000, []
    columns = (
        "id DIV 50 AS user_ix",
        "pmod(xxhash64(id), 3000) AS item_ix",
        "id % 5 = 0 AS label",
    )
    position_expr = f"id * 7919 % {count} AS position"
    examples_df = spark.range(count, numPartitions=2).selectExpr(
        "0 AS epoch", position_expr, *columns
    )
    sizes = {
        "examples_per_epoch": count,
        "batch_size": 50_000,
        "user_count": 4000,
        "item_count": 3000,
    }
    packed_df = batching.pack_examples(
        batching.batch_examples(examples_df, [0], **sizes), 4, count
    )
    assert (
        0
        < measure_shuffle_bytes(
            spark, lambda: packed_rows.extend(collect_sorted_rows(packed_df))
        )
        < 8 * count
    )
    slots = [slot for _, *arrays in packed_rows for slot in zip(*arrays, strict=True)]
    assert slots == [
        (*example, True) for _, _, *example in collect_sorted_rows(examples_df)
    ]


def test_publishes_each_cycle_before_computing_the_next(
    spark, folder, monkeypatch, tight_limits
):
    purchases = [
        (user, (user * step) % 9, at_minute(step))
        for user in range(1, 6)
        for step in range(4)
    ]
    ratings = build_ratings(
        table(spark, purchases, "user_id bigint, item_id bigint, ts timestamp_ntz")
    )

    def interrupt_second_cycle_sampling(sampler, cycles, *args):
        if 1 in cycles:
            raise KeyboardInterrupt
        return shuffled_epochs(sampler, cycles, *args)

    monkeypatch.setattr(
        "tacitrec.plans.dataset.shuffled_epochs", interrupt_second_cycle_sampling
    )
    with pytest.raises(KeyboardInterrupt):
        write_dataset(
            ratings,
            folder,
            f"{folder}.json",
            DatasetSettings(2, train_batch_size=40, eval_batch_size=5000),
        )
    assert [path.name for path in Path(folder).glob("training_cycle_*")] == [
        "training_cycle_0"
    ]


def test_interrupted_dataset_write_resumes_and_round_trips(
    spark, tmp_path, folder, monkeypatch
):
    purchases = [
        (user, (user * step) % 9, at_minute(step))
        for user in range(1, 6)
        for step in range(4)
    ]
    ratings = build_ratings(
        table(spark, purchases, "user_id bigint, item_id bigint, ts timestamp_ntz")
    )
    settings = DatasetSettings(
        cycles=2, negatives=2, train_batch_size=8, eval_batch_size=2000, shards=2
    )
    metadata_path = tmp_path / "metadata.json"
    original_publish = files.publish

    def interrupt_second_cycle_publish(session, staging_path, path):
        if path.endswith("training_cycle_1"):
            raise KeyboardInterrupt
        original_publish(session, staging_path, path)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(files, "publish", interrupt_second_cycle_publish)
        write_dataset(ratings, folder, str(metadata_path), settings)
    assert not metadata_path.exists()
    first_cycle_files = set(Path(folder, "training_cycle_0").rglob("*.parquet"))

    dataset = write_dataset(ratings, folder, str(metadata_path), settings)
    assert (
        first_cycle_files
        and set(Path(folder, "training_cycle_0").rglob("*.parquet"))
        == first_cycle_files
    )
    metadata = json.loads(metadata_path.read_text())
    assert (
        metadata["num_train_elements"],
        metadata["num_train_steps"],
        metadata["num_eval_steps"],
    ) == (42, 6, 3)

    sampler = create_negative_sampler(PositivePages.of(ratings))
    examples_df = records.extract_examples(dataset.records(), 8)
    examples_df = examples_df.selectExpr(
        "cycle", "record_id % 6 * 8 + pos", "user_ix", "item_ix", "label"
    )
    assert collect_sorted_rows(examples_df) == collect_sorted_rows(
        shuffled_epochs(sampler, [0, 1], negatives=2).drop("bundle", "seat")
    )
    eval_lists_df = sample_eval_lists(sampler, ratings.holdouts)
    assert collect_sorted_rows(dataset.eval_lists()) == collect_sorted_rows(
        eval_lists_df, "user_ix", "user_ix", "item_ixs"
    )
    with pytest.raises(FileExistsError, match="other ratings or settings"):
        write_dataset(ratings, folder, str(metadata_path), replace(settings, seed=1))
