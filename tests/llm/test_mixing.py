"""Tests that source mixing meets its targets, is unbiased and does not depend on partitioning."""

import random
from collections import Counter

import numpy as np
import pytest

from tacitrec.llm.mixing import (
    MixConfig,
    mix_documents,
    pivot,
    pivot_to_the_end,
    plan_mix,
    weights_by_name,
    round_robin_weights,
)
from tests.builders import collect_sorted_rows
from tests.llm.corpus import make_documents

MIX = MixConfig(round_robin_weights([5, 2, 1]), volume=1.5, fan_in=8)


def test_pivotal_sampling_preserves_total_and_expected_values():
    fractions = [0.3, 0.9, 0.0, 0.5, 0.1]
    sizes = [40, 7, 5, 20, 1]
    rng = np.random.default_rng(0)
    outcomes = np.array(
        [pivot(fractions, sizes, rng.random(5).tolist()) for _ in range(20_000)]
    )
    np.testing.assert_allclose(outcomes @ sizes, np.dot(fractions, sizes))
    np.testing.assert_allclose(outcomes.mean(axis=0), fractions, atol=0.015)
    assert ((outcomes % 1 > 0).sum(axis=1) <= 1).all()


def test_small_documents_offset_rounding_error_of_large_document():
    sizes = [300] + [10] * 60
    rng = np.random.default_rng(0)
    outcomes = np.array(
        [
            pivot_to_the_end([0.43] * 61, sizes, rng.random(61).tolist())
            for _ in range(200)
        ]
    )
    assert (
        np.isin(outcomes, [0, 1]).all()
        and np.abs(outcomes @ sizes - 0.43 * 900).max() <= 5
    )


def test_excess_quota_of_small_sources_is_redistributed_by_weight(spark, tight_limits):
    sizes = {"B": 10, "a": 60, "é": 400, None: 530}
    rows = [
        (n, "w " * size, None, name) for n, (name, size) in enumerate(sizes.items())
    ]
    plan = plan_mix(make_documents(spark, rows), MIX)
    assert dict(collect_sorted_rows(plan, "source", "target")) == pytest.approx(
        {"B": 20, "a": 120, "é": 300, None: 1060}
    )


def test_tree_sampling_meets_skewed_source_target_regardless_of_partitioning(spark):
    rng = random.Random(0)
    rows = [
        (n, "w " * rng.randint(1, 30), None, "hot" if n % 3 else f"s{n % 4}")
        for n in range(600)
    ]
    plan = collect_sorted_rows(plan_mix(make_documents(spark, rows), MIX))
    assert (
        collect_sorted_rows(
            plan_mix(make_documents(spark, rows[::-1]).repartition(5), MIX)
        )
        == plan
    )
    sampled_sizes, targets = Counter(), {}
    for _, source, size, _, targets[source], copies in plan:
        sampled_sizes[source] += size * copies
    assert all(
        abs(sampled_sizes[source] - target) <= 15 for source, target in targets.items()
    )
    assert {copies for _, source, *_, copies in plan if source == "hot"} == {1, 2}


def test_edge_case_rows_are_planned_and_replicated_with_all_columns(spark):
    rows = [
        (1, None, None, "a"),
        (2, " \n", None, "a"),
        (3, "x y", None, "a"),
        (3, "x y", None, "a"),
    ]
    rows += [(None, "w " * 100_000, None, None), (4, "unwanted", None, "b")]
    docs = make_documents(spark, rows)
    config = MixConfig(weights_by_name({"a": 1, None: 1}), volume=9)
    expected_plan = [
        (None, 100_000, 2),
        (1, 0, 0),
        (2, 0, 0),
        (3, 2, 2),
        (3, 2, 2),
        (4, 1, 0),
    ]
    assert (
        collect_sorted_rows(plan_mix(docs, config), "doc_id", "size", "copies")
        == expected_plan
    )
    mixed = mix_documents(docs, config)
    selected = docs.filter("doc_id IS NULL OR doc_id = 3")
    assert mixed.columns == docs.columns and collect_sorted_rows(
        mixed
    ) == collect_sorted_rows(selected.union(selected))


def test_empty_input_returns_empty_plan(spark):
    assert plan_mix(make_documents(spark, []), MIX).collect() == []
