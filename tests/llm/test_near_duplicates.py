"""Tests that near-duplicate groups match a brute-force pairwise comparison."""

import random
from itertools import combinations

import pytest

from tacitrec.llm import near_duplicates
from tacitrec.llm.components import connected_components
from tacitrec.llm.minhash import MinHashConfig
from tacitrec.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.builders import collect_sorted_rows, table
from tests.llm.corpus import make_documents, prose


def reference_connected_components(nodes, edges):
    roots = {node: node for node in nodes}
    while any(roots[src] != roots[dst] for src, dst in edges):
        for src, dst in edges:
            roots[src] = roots[dst] = min(roots[src], roots[dst])
    return roots


def brute_force_near_duplicates(texts, width, percent):
    tokenized = [(text or "").encode().lower().split() for text in texts]
    shingles = [
        {
            tuple(words[n : n + width])
            for n in range(max(len(words) - width + 1, bool(words)))
        }
        for words in tokenized
    ]
    pairs = combinations(range(len(texts)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if shingles[a]
        and 100 * len(shingles[a] & shingles[b])
        >= percent * len(shingles[a] | shingles[b])
    ]
    return [
        (n, len(shingles[n]), root, n == root)
        for n, root in reference_connected_components(range(len(texts)), edges).items()
    ]


def make_near_duplicate_texts(seed, num_texts, num_words):
    """Generate texts by mutating a few words of earlier ones, so many pairs fall near any similarity threshold."""
    rng = random.Random(seed)
    texts = [prose(seed, num_words).split()]
    while len(texts) < num_texts:
        texts.append(list(rng.choice(texts)))
        for position in rng.sample(range(num_words), rng.randint(0, 3)):
            texts[-1][position] = f"w{rng.randint(0, 3)}"
    rng.shuffle(texts)
    return [" ".join(text) for text in texts]


@pytest.mark.parametrize(("width", "percent"), [(3, 85), (5, 80)])
def test_groups_match_brute_force(spark, width, percent):
    long_text = prose(9, 30_000)
    edge_cases = [
        None,
        "",
        " \n",
        "One",
        "oNE",
        "one two",
        "É",
        "é",
        "a\xa0b c d",
        "a b\tc\x0bd",
        long_text,
        f"{long_text} more",
    ]
    texts = (
        make_near_duplicate_texts(0, 150, 70)
        + make_near_duplicate_texts(1, 30, 40)
        + edge_cases
    )
    actual = find_near_duplicate_groups(
        make_documents(spark, enumerate(texts)), MinHashConfig(width, percent / 100)
    )
    assert collect_sorted_rows(actual) == brute_force_near_duplicates(
        texts, width, percent
    )


def test_groups_match_brute_force_with_small_tiles_and_quota(
    spark, tight_limits, monkeypatch
):
    spark.conf.set("spark.tacitrec.group_rows", 64)
    monkeypatch.setattr(near_duplicates, "_FIRST_QUOTA", 1)
    texts = make_near_duplicate_texts(2, 70, 60)
    actual = find_near_duplicate_groups(
        make_documents(spark, enumerate(texts)), MinHashConfig(3, 0.85)
    )
    assert collect_sorted_rows(actual) == brute_force_near_duplicates(texts, 3, 85)


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{n}" for n in range(20)]
    pairs = table(
        spark,
        [(n, " ".join(words), " ".join(words[:n])) for n in (16, 17)],
        "n int, a string, b string",
    )
    assert collect_sorted_rows(
        pairs.select("n", MinHashConfig(1, 0.85).holds("a", "b"))
    ) == [(16, False), (17, True)]


def test_deduplication_keeps_one_row_per_group_with_all_columns(spark):
    text, other_text = prose(0, 200), prose(1)
    expected_rows = [
        (-5, f"{text} end"),
        (4, other_text),
        (6, None),
        (7, None),
        (None, text),
    ]
    docs = make_documents(
        spark, [(3, text), (4, other_text), (9, text), *expected_rows]
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns and collect_sorted_rows(
        deduplicated
    ) == collect_sorted_rows(make_documents(spark, expected_rows))


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(make_documents(spark, [])).collect() == []


def test_lsh_meets_false_negative_bound_with_fewer_minhashes_than_tables():
    config = MinHashConfig()
    collision_probability = (
        1 - (1 - 0.8**config.half_key_hashes) ** config.half_keys
    ) ** 2
    assert 1 - collision_probability <= config.miss_chance
    assert 2 * config.half_keys * config.half_key_hashes < config.half_keys**2


def test_connected_components_resolves_chains_and_stars_across_partitions(
    spark, tight_limits
):
    spark.conf.set("spark.tacitrec.group_rows", 25)
    chain = random.Random(0).sample(range(100), 40)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *[(200, leaf) for leaf in range(170, 199)],
        (300, 300),
    ]
    roots = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    actual = connected_components(table(spark, edges, "a bigint, b bigint"), len(edges))
    assert collect_sorted_rows(actual.table) == sorted(
        (node, root) for node, root in roots.items() if node != root
    )
