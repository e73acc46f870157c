"""Tests for rank-based negative lookup and deterministic sampling given the same seed and data."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext

from tacitrec.core.scratch import stage_table
from tacitrec.functions.draws import permute
from tacitrec.operators.negatives import create_negative_sampler
from tacitrec.operators.positives import PositivePages
from tacitrec.operators.sampling import sample_eval_lists, shuffled_epochs
from tacitrec.operators.sampling_reports import (
    summarize_cycle_quality,
    compute_repeat_histogram,
)
from tests.builders import collect_sorted_rows, table

ITEMS = 20
POSITIVES = {
    0: [1, 3],
    1: [0],
    2: [0, 1, 2, 3, 4, 13, 14, 15, 18],
    3: range(ITEMS),
    4: [],
    5: [9, 10, 11, 12, 19],
}
NEGATIVES = {
    user: [item for item in range(ITEMS) if item not in items]
    for user, items in POSITIVES.items()
}
POSITIVE_PAIRS = [(user, item) for user, items in POSITIVES.items() for item in items]
PAIR_SCHEMA = "user_ix bigint, item_ix bigint"
EXAMPLE_SCHEMA = "cycle int, user_ix bigint, item_ix bigint, label boolean"


def build_pages(spark, pairs=POSITIVE_PAIRS):
    return PositivePages.build(table(spark, pairs, PAIR_SCHEMA), len(POSITIVES), ITEMS)


def eval_lists(spark, sampler):
    return collect_sorted_rows(
        sample_eval_lists(
            sampler,
            table(spark, [(user, 7) for user in POSITIVES], PAIR_SCHEMA),
            seed=3,
        )
    )


@pytest.fixture(scope="module")
def sampler(spark):
    return create_negative_sampler(build_pages(spark))


@pytest.fixture(scope="module")
def drawn(spark, sampler):
    return collect_sorted_rows(shuffled_epochs(sampler, [0, 1], seed=3)), eval_lists(
        spark, sampler
    )


def test_pages_return_negative_counts_and_all_negatives_by_rank(spark, any_limits):
    pages = build_pages(spark)
    ranked_negatives = [
        (user, rank, item)
        for user, items in NEGATIVES.items()
        for rank, item in enumerate(items)
    ]
    ranks_df = pages.with_negative_counts(
        table(spark, ranked_negatives, "user_ix bigint, rank bigint")
    )
    assert (
        collect_sorted_rows(
            create_negative_sampler(pages).lookup(ranks_df).drop("negatives")
        )
        == ranked_negatives
    )
    assert collect_sorted_rows(pages.list_negatives()) == [
        (*row, len(NEGATIVES[row[0]])) for row in ranked_negatives if POSITIVES[row[0]]
    ]
    expected_counts = [
        (
            user,
            item,
            item - previous - 1,
            sum(negative < item for negative in NEGATIVES[user]),
        )
        for user, items in POSITIVES.items()
        for previous, item in zip([-1, *items], items, strict=False)
    ]
    assert collect_sorted_rows(pages.tallies()) == expected_counts


def test_negative_sampling_covers_all_negatives_and_excludes_positives(drawn):
    examples, candidate_lists = drawn
    assert all((item in POSITIVES[user]) == label for *_, user, item, label in examples)
    assert len(examples) == 2 * (5 * len(POSITIVE_PAIRS) - 4 * ITEMS)
    assert {
        user: sorted(set(items[:-1])) for user, _, items, _ in candidate_lists
    } == NEGATIVES | {3: [7]}


@pytest.mark.parametrize("strategy", ["rank", "table"])
def test_samples_are_independent_of_strategy_input_order_and_page_splits(
    spark, drawn, strategy, tight_limits
):
    split_sampler = create_negative_sampler(
        build_pages(spark, POSITIVE_PAIRS[::-1] + POSITIVE_PAIRS[:3]), strategy
    )
    assert split_sampler.pages.split_pages > 0
    examples, candidate_lists = drawn
    expected_examples = [
        (epoch, position, *example) for epoch, position, _, *example in examples
    ]
    assert (
        collect_sorted_rows(
            shuffled_epochs(split_sampler, [0, 1], seed=3).drop("bundle")
        )
        == expected_examples
    )
    assert eval_lists(spark, split_sampler) == candidate_lists


def test_different_seed_produces_different_samples(sampler, drawn):
    assert collect_sorted_rows(shuffled_epochs(sampler, [0, 1], seed=4)) != drawn[0]


def test_task_retries_preserve_samples_and_row_count(sampler, drawn):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("the executor was lost")

    examples_df = shuffled_epochs(sampler, [0, 1], seed=3)
    staged = stage_table(
        examples_df.mapInArrow(fail_first_attempt, examples_df.schema), "retried"
    )
    assert (collect_sorted_rows(staged.table), staged.rows) == (drawn[0], len(drawn[0]))


def test_rejects_unknown_sampling_strategy(sampler):
    with pytest.raises(ValueError, match="unknown sampling strategy"):
        create_negative_sampler(sampler.pages, "guess")


@settings(deadline=None, database=None)
@given(size=st.integers(1, 3000), key=st.integers(-(2**63), 2**63 - 1))
def test_permute_returns_valid_permutation(size, key):
    assert sorted(permute(np.arange(size), np.full(size, key), size)) == list(
        range(size)
    )


def test_small_epoch_permutations_are_uniformly_distributed():
    keys = np.random.default_rng(0).integers(-(2**63), 2**63, 24_000)
    permutations = permute(
        np.tile(np.arange(4), len(keys)), np.repeat(keys, 4), 4
    ).reshape(-1, 4)
    _, counts = np.unique(permutations, axis=0, return_counts=True)
    assert len(counts) == 24 and np.abs(counts - 1000).max() < 150


def test_cycle_without_positives_fails_quality_check(spark):
    examples_df = table(
        spark,
        [(0, 1, 1, False), (1, 1, 1, True), (1, 1, 1, False), (1, 1, 2, False)],
        EXAMPLE_SCHEMA,
    )
    expected = [
        (0, 0, 1, 0, 1, 0, None, 1.0, False),
        (1, 1, 2, 1, 2, 1, 0.5, 1.5, False),
    ]
    assert collect_sorted_rows(summarize_cycle_quality(examples_df)) == expected


@pytest.mark.parametrize(
    ("examples", "histogram"),
    [
        ([], []),
        ([(0, 1, 1, True), (0, 1, 1, False)], [(0, 0, None, None), (1, 0, None, None)]),
        ([(0, 1, 1, False)] * 3, [(0, 0, 0.0, 0.0), (1, 1, 1.0, 1.0)]),
    ],
)
def test_repeat_histogram_edge_cases(spark, examples, histogram):
    assert (
        collect_sorted_rows(
            compute_repeat_histogram(table(spark, examples, EXAMPLE_SCHEMA))
        )
        == histogram
    )
