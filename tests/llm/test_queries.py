"""Tests for the corpus queries against the provided dataset."""

import hashlib
import os
import re

import numpy as np
import pytest
import tiktoken

from tacitrec.llm import queries, queries_sql
from tacitrec.llm.bpe import SPLIT_PATTERN, read_ranks
from tests.comparison import assert_same_rows, with_query_result, run_sql, fetch_sql_row

SQL_BY_QUERY = {
    queries.archive_round_trip: queries_sql.ARCHIVE_ROUND_TRIP_SQL,
    queries.near_duplicate_documents: queries_sql.NEAR_DUPLICATE_DOCUMENTS_SQL,
    queries.nearest_embeddings: queries_sql.NEAREST_EMBEDDINGS_SQL,
}


@pytest.fixture(scope="module")
def texts(data_dir):
    return dict(
        zip(
            *run_sql("SELECT doc_id, text FROM documents", data_dir)
            .to_pydict()
            .values(),
            strict=True
        )
    )


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(query, result, data_dir):
    assert result.num_rows > 0
    assert_same_rows(result, run_sql(SQL_BY_QUERY[query], data_dir))


@with_query_result(queries.quality_scores)
def test_quality_recall_on_held_out_documents(result, data_dir, texts):
    recall_sql = """
        SELECT avg(predicted) FILTER (quality = 1), 1 - avg(predicted) FILTER (quality = 0)
        FROM scored JOIN labels USING (doc_id) WHERE held_out"""
    assert (
        result.num_rows == len(texts)
        and min(fetch_sql_row(recall_sql, data_dir, scored=result)) >= 0.9
    )


@with_query_result(queries.corpus_languages)
def test_detected_languages_match_labels_and_html_lang(result, data_dir):
    accuracy_sql = """
        SELECT avg((language = lang)::INT), avg((language = regexp_extract(html, 'lang="(..)', 1))::INT),
               count(*) = (SELECT count(*) FROM documents) + (SELECT count(*) FROM pages)
        FROM found LEFT JOIN documents USING (doc_id) LEFT JOIN pages USING (page_id)"""
    assert min(fetch_sql_row(accuracy_sql, data_dir, found=result)) > 0.99


@with_query_result(queries.source_mix)
def test_source_mix_is_within_tolerance_of_targets(result):
    sources = (
        result.to_pandas()
        .groupby("source")
        .agg({"size": "sum", "taken": "sum", "target": "max"})
    )
    assert sources.target.sum() == pytest.approx(1.5 * sources["size"].sum())
    np.testing.assert_allclose(sources.taken, sources.target, rtol=0.1)
    assert sources.taken.sum() == pytest.approx(sources.target.sum(), rel=0.01)


@with_query_result(queries.token_round_trip)
def test_tokens_match_tiktoken(result, texts):
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], queries.RANK_FILE))
    encoding = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    assert result.num_rows == len(texts)
    for doc_id, *actual in zip(*result.to_pydict().values(), strict=True):
        token_ids = np.array(encoding.encode_ordinary(texts[doc_id]), "<u4")
        assert actual == [
            len(token_ids),
            hashlib.sha256(token_ids).hexdigest(),
            hashlib.sha256(texts[doc_id].encode()).hexdigest(),
        ]


@with_query_result(queries.secret_findings)
def test_detects_all_secrets_without_false_positives(result, texts):
    secret_pattern = re.compile(r'(?i)\bAKIA\w{16}|(?<=password=)\w+|(?<=token = ")\w+')
    expected = [
        (doc_id, match.start())
        for doc_id, text in texts.items()
        for match in secret_pattern.finditer(text)
    ]
    assert expected and sorted(
        (row["doc_id"], row["start"]) for row in result.to_pylist()
    ) == sorted(expected)
