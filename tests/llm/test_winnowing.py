"""Tests that winnowing matches a reference implementation and meets its detection guarantee."""

import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, nullif

from tacitrec.llm.winnowing import (
    Winnowing,
    resemblance,
    rightmost_minima,
    rolling_hashes,
    shared_positions,
)
from tests.builders import collect_sorted_rows, table
from tests.llm.corpus import make_documents, prose


def rightmost_min_indexes(values, window):
    starts = range(max(len(values) - window + 1, bool(values)))
    return [
        max(
            range(start, min(start + window, len(values))),
            key=lambda n: (-values[n], n),
        )
        for start in starts
    ]


def reference_fingerprints(text, gram, window):
    indexed_symbols = [
        (n, ord(c.lower() if c.isascii() else c) + 1)
        for n, c in enumerate(text or "")
        if c not in " \t\n\v\f\r"
    ]
    symbols = np.array(
        [symbol for _, symbol in indexed_symbols] + [0] * gram, np.uint64
    )
    gram_starts = range(max(len(indexed_symbols) - gram + 1, bool(indexed_symbols)))
    hashes = [
        int(rolling_hashes(symbols[start : start + gram], gram)[0])
        for start in gram_starts
    ]
    selected_ixs = sorted(set(rightmost_min_indexes(hashes, window)))
    return [hashes[n] for n in selected_ixs], [
        indexed_symbols[n][0] for n in selected_ixs
    ]


def compare_fingerprints(spark, pairs, compare_fn):
    fingerprints_df = table(
        spark,
        [(n, *pair) for n, pair in enumerate(pairs)],
        "id int, one string, other string",
    ).select(
        "id",
        *[Winnowing().fingerprint(column).alias(column) for column in ("one", "other")],
    )
    return [
        value
        for _, value in collect_sorted_rows(
            fingerprints_df.select("id", compare_fn(col("one"), col("other")))
        )
    ]


@given(st.lists(st.integers(0, 3), min_size=9), st.integers(1, 9))
def test_ties_select_rightmost_minimum(values, window):
    assert rightmost_minima(np.array(values), window).tolist() == rightmost_min_indexes(
        values, window
    )


@pytest.mark.parametrize(("gram", "window"), [(1, 1), (5, 4), (16, 35)])
def test_fingerprints_match_reference_regardless_of_adjacent_rows(spark, gram, window):
    texts = [
        None,
        "",
        " \n",
        "Ab",
        "a" * 200,
        "É😀 x" * 30,
        prose(0, 8),
        prose(1, 7000),
        prose(2),
        prose(2).upper(),
    ]
    fingerprints_df = make_documents(spark, enumerate(texts)).select(
        "doc_id", Winnowing(gram, window).fingerprint("text")
    )
    assert [tuple(actual) for _, actual in collect_sorted_rows(fingerprints_df)] == [
        reference_fingerprints(text, gram, window) for text in texts
    ]


def test_locates_all_shared_passages_of_guaranteed_length(spark):
    rng, winnowing = random.Random(0), Winnowing()

    def make_random_text(length):
        return "".join(rng.choices("abcdefghij", k=length))

    passages = [make_random_text(winnowing.guarantee) for _ in range(200)]
    pairs = [
        [
            make_random_text(rng.randint(0, 99)) + passage + make_random_text(40)
            for _ in range(2)
        ]
        for passage in passages
    ]
    for (left, right), matches in zip(
        pairs, compare_fingerprints(spark, pairs, shared_positions), strict=True
    ):
        assert matches and all(
            left[a : a + winnowing.gram] == right[b : b + winnowing.gram]
            for a, b in matches
        )


def test_shared_positions_handles_long_empty_and_null_texts(spark):
    text = "".join(random.Random(0).choices("abcdefghij", k=2_000_000))
    shifted, empty, missing = compare_fingerprints(
        spark,
        [(text, f"moved {text}"), ("", None), (text[:99], None)],
        shared_positions,
    )
    assert (
        len(shifted) > 100_000
        and shifted == sorted(shifted)
        and {b - a for a, b in shifted} == {len("moved ")}
    )
    assert empty == missing == []
    assert compare_fingerprints(
        spark,
        [("a", "a")],
        lambda left, right: shared_positions(left, nullif(right, right)),
    ) == [None]


def test_resemblance_decreases_as_more_text_changes(spark):
    text, other_text = prose(0, 600), prose(1, 600)
    pairs = [
        (text, text),
        (None, ""),
        (text, text[:2000] + other_text[:1500]),
        (text, other_text),
        (text, None),
    ]
    identical, empty, edited, unrelated, missing = compare_fingerprints(
        spark, pairs, resemblance
    )
    assert (
        (identical, empty, missing) == (1, 1, 0)
        and 0.3 < edited < 0.6
        and unrelated < 0.02
    )


def test_empty_input_returns_no_fingerprints(spark):
    assert (
        make_documents(spark, []).select(Winnowing().fingerprint("text")).collect()
        == []
    )
