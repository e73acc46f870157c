"""Tests for trainers and training jobs: logging, early stopping, checkpointing and publishing."""

import json
from dataclasses import replace

import numpy as np
import pytest
from tacitrec.core.scratch import stage_table
from tacitrec.functions.measures import meets_threshold
from tacitrec.model.gradients import (
    TOTALS,
    collect_gradients,
    compute_partial_gradients,
)
from tacitrec.model.placement import ModelPlacement
from tacitrec.operators.batching import generate_synthetic_batches
from tacitrec.operators.evaluation import rank_lists, stage_lists
from tacitrec.operators.negatives import create_negative_sampler
from tacitrec.operators.positives import PositivePages
from tacitrec.operators.ratings import build_ratings, index_and_split
from tacitrec.operators.records import extract_examples
from tacitrec.operators.sampling import shuffled_epochs
from tacitrec.plans.run_records import build_run_report, write_compliance_log
from tests.builders import (
    ITEM_BASE,
    USER_BASE,
    at_minute,
    event_table,
    make_model,
    make_random_weights,
    collect_sorted_rows,
    measure_shuffle_bytes,
    table,
)

INTERACTIONS_SCHEMA = "user_id bigint, item_id bigint, ts timestamp_ntz"


@pytest.fixture(scope="module")
def ratings(spark):
    """Skewed ratings for five users, one of whom accounts for half of the rows."""
    purchases = [
        (user, (3 * user + step) % 14, at_minute(step))
        for user in range(5)
        for step in range(3 if user else 12)
    ]
    rows = [(USER_BASE + user, ITEM_BASE + item, ts) for user, item, ts in purchases]
    return build_ratings(table(spark, rows, INTERACTIONS_SCHEMA))


def test_collect_gradients_returns_one_matrix_per_tensor_and_preserves_dtype(spark):
    model = make_model(spark, make_random_weights(users=50, items=20))
    columns = (
        "id AS bundle",
        "id % 50 AS user_ix",
        "id % 7 * 2 AS item_ix",
        "id % 3 = 0 AS label",
    )
    examples = spark.range(200, numPartitions=1).selectExpr(*columns)
    placement = ModelPlacement.of_weights(model.weights(), model.size, "float32")
    gradients = collect_gradients(placement, examples, 200)
    expected = collect_sorted_rows(compute_partial_gradients(placement, examples, 200))
    assert sorted(grad.tensor for grad in gradients) == sorted(
        {tensor for tensor, *_ in expected}
    )
    assert {grad.values.dtype.name for grad in gradients if grad.tensor != TOTALS} == {
        "float32"
    }
    actual = [
        (name, *row)
        for name, row_nos, values in gradients
        for row in zip(row_nos, values.tolist(), strict=True)
    ]
    assert sorted(actual) == expected


def run_epoch(schedule, model, examples):
    """Train for one epoch on the examples in input order and return the trainer and step reports."""
    rows = [
        (n, n, *example)
        for n, example in enumerate(
            zip(*(column.tolist() for column in examples), strict=True)
        )
    ]
    schema = (
        "position bigint, bundle bigint, user_ix bigint, item_ix bigint, label boolean"
    )
    batches = schedule.stage_batches(table(schedule.spark, rows, schema), len(rows))
    reports = []
    trainer = schedule.train(
        schedule.start(model.weights()), batches, [], reports.extend
    )
    return trainer, reports


def split_into_batches(examples, batch_size):
    return [
        examples._make(column[n : n + batch_size] for column in examples)
        for n in range(0, len(examples.labels), batch_size)
    ]


@pytest.mark.parametrize("routed", [["user"], ["user", "item"]])
def test_staged_lists_preserve_ranks_and_stay_packed_in_large_model_shuffle(
    spark, tight_limits, routed
):
    model = make_model(spark, make_random_weights(users=200, items=150))
    sampled_items = np.random.default_rng(0).integers(0, 150, (200, 1000)).tolist()
    rows = [(user, user, items) for user, items in enumerate(sampled_items)]
    lists = table(spark, rows, "list_id bigint, user_ix bigint, item_ixs array<bigint>")
    spark.conf.set(
        "spark.tacitrec.broadcast_values",
        0 if "item" in routed else model.size.values("item"),
    )
    spark.conf.set("spark.tacitrec.group_rows", 50_000)
    placement = ModelPlacement.of(model)
    staged = stage_lists(lists)
    actual = []
    assert list(placement.routed_sides) == routed
    columns = "list_id", "position", "position_deduped"
    shuffle_bytes = measure_shuffle_bytes(
        spark,
        lambda: actual.extend(
            collect_sorted_rows(rank_lists(staged.table, placement, 200), *columns)
        ),
    )
    assert len(actual) == 200 and actual == collect_sorted_rows(
        rank_lists(lists, placement, 200), *columns
    )
    if routed == ["user"]:
        assert 0 < shuffle_bytes < 1.5 * 200 * 1000


def test_sampled_examples_are_sorted_by_user_within_partitions_for_locality(spark):
    positives = spark.range(900).selectExpr("id % 300 AS user_ix", "id % 7 AS item_ix")
    examples = shuffled_epochs(
        create_negative_sampler(PositivePages.build(positives, 300, 20)), [0]
    )
    actual = [
        tuple(row)
        for row in examples.selectExpr("spark_partition_id()", "user_ix").collect()
    ]
    assert len(actual) == 4500 and actual == sorted(actual)


def test_holdout_item_rated_twice_is_excluded_from_training(spark):
    interactions = [
        (1, 10, at_minute(0)),
        (1, 20, at_minute(1)),
        (1, 30, at_minute(2)),
        (1, 10, at_minute(3)),
        (2, 10, at_minute(0)),
        (2, 20, at_minute(1)),
    ]
    split = index_and_split(
        table(spark, interactions, INTERACTIONS_SCHEMA), 2, "ts", ["ts", "item_id"]
    )
    assert collect_sorted_rows(split.holdouts, "user_id", "item_id") == [
        (1, 10),
        (2, 20),
    ]
    assert collect_sorted_rows(split.positives, "user_id", "item_id") == [
        (1, 20),
        (1, 30),
        (2, 10),
    ]


@pytest.mark.parametrize(
    ("value", "threshold", "stops"),
    [
        (0.7, 0.68, True),
        (0.68, 0.68, True),
        (0.1, 0.68, False),
        (0, -1, True),
        (1, None, False),
        (None, 0, False),
    ],
)
def test_early_stopping_threshold(value, threshold, stops):
    assert meets_threshold(value, threshold) is stops


def test_rejects_non_numeric_threshold():
    with pytest.raises(ValueError, match="must be numbers"):
        meets_threshold(0.5, "high")
