"""Tests that M-tree search is exact and prunes most dot products on clustered vectors."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tacitrec.llm.mtree import BestFirstSearch, build_pages
from tacitrec.llm.search import VectorIndex, quantize
from tests.builders import collect_sorted_rows, table
from tests.llm.corpus import with_conflicting_columns

VECTORS_SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force_top_k(vectors, query, k, without=None):
    scores = [
        (-sum(a * b for a, b in zip(query, vector, strict=False)), vec_id)
        for vec_id, vector in vectors
        if vec_id != without
    ]
    return [(vec_id, -score) for score, vec_id in sorted(scores)[:k]]


def search_tree(vectors, queries, k, page_size):
    search = BestFirstSearch(
        build_pages(np.arange(len(vectors)), vectors, page_size), queries, k
    )
    query_ixs, ids, scores = search.run()
    for query_ix, query in enumerate(queries.tolist()):
        actual = list(
            zip(ids[query_ixs == query_ix], scores[query_ixs == query_ix], strict=True)
        )
        assert actual == brute_force_top_k(enumerate(vectors.tolist()), query, k)
    return search


@settings(deadline=None, max_examples=60)
@given(
    count=st.integers(1, 150),
    width=st.integers(1, 4),
    largest=st.sampled_from([1, 3, 200, 10**9]),
    page_size=st.integers(2, 9),
    k=st.integers(1, 7),
)
def test_tree_returns_top_k_with_ties_broken_by_lowest_id(
    count, width, largest, page_size, k
):
    vectors = np.random.default_rng(count).integers(
        -largest, largest, (count + 4, width)
    )
    search_tree(vectors[4:], vectors[:4], k, page_size)


def test_bounds_prune_most_dot_products_on_clustered_vectors():
    rng = np.random.default_rng(0)
    vectors = rng.integers(-500, 500, (40, 16)).repeat(100, axis=0) + rng.integers(
        -9, 9, (4000, 16)
    )
    assert search_tree(vectors, vectors[::400], 5, 32).products < 0.2 * 10 * len(
        vectors
    )


def test_search_across_shards_and_blocks_matches_brute_force(spark):
    valid_rows = [
        *enumerate(np.random.default_rng(0).integers(-3, 4, (90, 3)).tolist()),
        (90, []),
        (91, [9]),
    ]
    valid_rows += [(n, [3, 3, 3]) for n in range(100, 145)]
    invalid_rows = [
        (None, [9, 9, 9]),
        (200, None),
        (203, [9, None, 9]),
        (210, [2**40, 0, 0]),
    ]
    vectors_df = with_conflicting_columns(
        table(spark, [*valid_rows, valid_rows[7], *invalid_rows], VECTORS_SCHEMA)
    )
    index = VectorIndex.build(vectors_df, shard_rows=40, page_size=4)
    hits_df = index.search(
        vectors_df.filter("vec_id % 7 = 0"), 5, exclude_own_id=True, block_rows=6
    )
    expected_hits = [
        (n, brute_force_top_k(valid_rows, query, 5, without=n))
        for n, query in valid_rows
        if n % 7 == 0
    ]
    assert collect_sorted_rows(hits_df) == [
        (n, rank, *hit) for n, hits in expected_hits for rank, hit in enumerate(hits, 1)
    ]


@pytest.mark.parametrize(
    ("indexed", "asked", "found"), [(0, 1, 0), (2, 0, 0), (2, 1, 2)]
)
def test_returns_all_vectors_when_index_is_smaller_than_k(spark, indexed, asked, found):
    index = VectorIndex.build(
        table(spark, [(n, [n]) for n in range(indexed)], VECTORS_SCHEMA)
    )
    assert (
        index.search(table(spark, [(0, [1, 1])] * asked, VECTORS_SCHEMA), 5).count()
        == found
    )


def test_quantize_floors_components_and_nulls_non_finite_values(spark):
    floats_df = table(
        spark,
        [([0.5, -0.001, None, float("nan"), float("inf"), 1e30],)],
        "vector array<float>",
    )
    assert floats_df.select(quantize("vector", 256)).first()[0] == [
        128,
        -1,
        None,
        None,
        None,
        None,
    ]
