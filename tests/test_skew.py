"""Tests that joins, row indexing and range explosion stay correct and balanced under data skew."""

from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql.functions import desc, spark_partition_id

from tacitrec.core.joins import join_lookup
from tacitrec.core.numbering import (
    add_row_index,
    add_group_row_index,
    add_running_total,
)
from tacitrec.core.partitions import explode_range
from tacitrec.operators.negatives import create_negative_sampler
from tacitrec.operators.positives import PositivePages
from tests.builders import collect_sorted_rows, table


@pytest.fixture
def facts(spark):
    """Return 600 skewed rows: one third have key 0 and some have a null key."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 50 != 1 THEN 1 + id % 100 END"
    return spark.range(600).selectExpr("id", f"{key_expr} AS key")


@pytest.fixture
def lookup(spark):
    return spark.range(0, 100, 2).selectExpr("int(id) AS key", "id * 10 AS value")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(facts, lookup, how, tight_limits):
    salted_df = join_lookup(
        facts, lookup, "key", how, lookup_rows=50, raw_facts=how == "left"
    )
    assert collect_sorted_rows(salted_df) == collect_sorted_rows(
        facts.join(lookup, "key", how)
    )


@pytest.mark.parametrize("are_copies", [False, True])
def test_hot_key_is_distributed_across_partitions(
    facts, lookup, are_copies, tight_limits
):
    joined_df = join_lookup(
        facts.drop("id") if are_copies else facts,
        lookup,
        "key",
        lookup_rows=50,
        raw_facts=are_copies,
    )
    rows_per_partition = Counter(
        partition_id
        for key, partition_id in joined_df.select("key", spark_partition_id()).collect()
        if key == 0
    )
    assert rows_per_partition.total() == 200 and max(rows_per_partition.values()) < 160


def test_rows_differing_only_in_nested_fields_are_distributed_across_partitions(
    facts, lookup, tight_limits
):
    nested_df = facts.selectExpr(
        "key",
        "struct(map(1, 2) AS m, parse_json('1') AS v, struct(id AS `a.``b`) AS s) AS row",
    )
    joined_df = join_lookup(nested_df, lookup, "key", lookup_rows=50)
    rows_per_partition = Counter(
        partition_id
        for key, partition_id in joined_df.select("key", spark_partition_id()).collect()
        if key == 0
    )
    assert rows_per_partition.total() == 200 and max(rows_per_partition.values()) < 160


@pytest.mark.parametrize(("lookup_rows", "is_broadcast"), [(50, True), (10**9, False)])
def test_lookup_gets_broadcast_hint_only_within_threshold(
    facts, lookup, capsys, lookup_rows, is_broadcast
):
    join_lookup(facts, lookup, "key", lookup_rows=lookup_rows).explain("extended")
    assert ("strategy=broadcast" in capsys.readouterr().out) == is_broadcast


def test_samples_for_user_with_single_negative_are_distributed_across_partitions(
    spark, tight_limits
):
    pages = PositivePages.build(
        spark.range(200)
        .filter("id != 77")
        .selectExpr("0L AS user_ix", "id AS item_ix"),
        1,
        200,
    )
    ranks_df = spark.range(800).selectExpr(
        "id", "id * 0 AS user_ix", "id * 0 + 1 AS negatives", "id * 0 AS rank"
    )
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        sample_counts = Counter(
            create_negative_sampler(pages)
            .lookup(ranks_df)
            .select("item_ix", spark_partition_id())
            .collect()
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert (
        sample_counts.keys() == {(77, 0), (77, 1)}
        and sample_counts.total() == 800
        and max(sample_counts.values()) < 500
    )


def test_row_index_is_consecutive_across_partitions(facts, any_limits):
    indexed = add_row_index(facts, [desc("id")], "number")
    assert indexed.rows == 600
    assert collect_sorted_rows(indexed.table, "id", "number") == [
        (row_id, 599 - row_id) for row_id in range(600)
    ]


def test_row_index_handles_empty_input(facts):
    indexed = add_row_index(facts.filter("id < 0"), ["id"], "number")
    assert (indexed.rows, indexed.table.columns, indexed.table.count()) == (
        0,
        ["id", "key", "number"],
        0,
    )


def test_group_row_index_handles_any_group_size(facts, any_limits):
    indexed_rows = collect_sorted_rows(
        add_group_row_index(
            facts.dropna(), ["key"], ["id"], "place", largest_group=200
        ),
        "key",
        "id",
        "place",
    )
    rows_per_key = Counter()
    for key, _, row_index in indexed_rows:
        assert row_index == rows_per_key[key]
        rows_per_key[key] += 1
    assert rows_per_key[0] >= 200


def test_running_total_accumulates_across_buckets(spark, any_limits):
    totals_df = add_running_total(
        spark.range(50).selectExpr("id", "id % 7 AS value"), "id", 50, "value", "total"
    )
    assert collect_sorted_rows(totals_df, "id", "total") == list(
        enumerate(accumulate(row_id % 7 for row_id in range(50)))
    )


def test_ranges_are_exploded_in_chunks(spark, tight_limits):
    ranges_df = table(spark, [(3, 14), (5, 5), (7, 2), (None, 4)], "low int, high int")
    assert collect_sorted_rows(explode_range(ranges_df, "number", "low", "high")) == [
        (3, 14, number) for number in range(3, 14)
    ]
