"""Tests for language identification: long texts are classified by content; markup, TLD and host resolve ambiguity."""

from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from tacitrec.llm.language import (
    TrigramModel,
    identify_languages,
    filter_identified_languages,
    extract_language_evidence,
)
from tacitrec.llm.queries import SCHEMAS
from tests.builders import collect_sorted_rows, table
from tests.llm.corpus import SYLLABLES, make_documents, prose, with_conflicting_columns

LANGUAGE_SIGNALS_SCHEMA = "id string, text string, declared string, host string"
# A word that is equally frequent in every synthetic language.
AMBIGUOUS_WORD = "taxi"


@pytest.fixture(scope="module")
def model(spark):
    equal_length_texts = {
        name: prose(0, 3000, name).encode()[:9000].decode(errors="ignore")
        for name in SYLLABLES
    }
    rows = [
        (0, text + f" {AMBIGUOUS_WORD}" * 50, language)
        for language, text in equal_length_texts.items()
    ]
    return TrigramModel.fit(
        make_documents(spark, [*rows, (1, "unlabelled"), (2, None, "en")])
    )


def test_context_determines_language_only_for_short_texts(spark, model, any_limits):
    context_rows = [
        (f"n{n}", prose(n, 30, "fr"), None, "www.paris.com") for n in range(12)
    ]
    context_rows += [
        (f"m{n}", prose(n, 30, "en"), None, f"site{n}.com") for n in range(40)
    ]
    cases = {
        "by the corpus": ("en", AMBIGUOUS_WORD, None, None),
        "by markup": ("de", AMBIGUOUS_WORD, "DE-at", "new.org"),
        "by suffix": ("de", AMBIGUOUS_WORD, None, "new.de"),
        "by host": ("fr", AMBIGUOUS_WORD, "xx", "www.paris.com"),
        "by domain": ("fr", AMBIGUOUS_WORD, None, "shop.paris.com"),
        "by text": ("de", prose(0, 30, "de"), "fr", "www.paris.com"),
        "very long": ("fr", prose(0, 100_000, "fr"), "en", None),
        "null": ("und", None, "en", "www.paris.com"),
        "no letters": ("und", "12 34 !?", "en", None),
        "other script": ("und", "это совсем другой язык", "en", None),
    }
    context_rows += [
        (f"k{n}", prose(n, 30, "de"), None, f"other{n}.net") for n in range(8)
    ]
    rows = context_rows + [(name, *evidence) for name, (_, *evidence) in cases.items()]
    actual = {
        row["id"]: row
        for row in identify_languages(
            table(spark, rows, LANGUAGE_SIGNALS_SCHEMA), model
        ).collect()
    }
    assert {name: actual[name]["language"] for name in cases} == {
        name: case[0] for name, case in cases.items()
    }
    assert all(
        row["accepted"] == (row["language"] != "und") and 0 <= row["confidence"] <= 1
        for row in actual.values()
    )
    assert actual["by host"]["confidence"] > actual["by domain"]["confidence"]


def test_extracts_visible_text_declared_language_and_host(spark):
    html = """<HTML class=a LANG='fr-CA'><style>p{}</style><script>x = "</p>"</script><!-- no -->a < b<br>c&amp;"""
    pages = [
        (1, "HTTPS://me@Shop.Example.co.uk:8080/x", html),
        (2, "example.org", "<p>x"),
        (3, None, None),
    ]
    actual = collect_sorted_rows(
        extract_language_evidence(
            with_conflicting_columns(table(spark, pages, SCHEMAS["pages"]))
        )
    )
    assert [(text and text.split(), *rest) for _, text, *rest in actual] == [
        (["a", "<", "b", "c"], "fr", "shop.example.co.uk"),
        (["x"], "", "example.org"),
        (None, None, None),
    ]


def test_filter_preserves_accepted_rows(spark, model):
    accepted_rows = [
        (1, prose(1), "en", "a"),
        (1, prose(1), "en", "a"),
        (None, prose(2, 9, "de"), None, None),
    ]
    docs = make_documents(
        spark,
        [*accepted_rows, (1, "", "en", "a"), (None, None), (3, "12345", "en", "a")],
    )
    filtered = filter_identified_languages(docs, model)
    assert filtered.columns == docs.columns and collect_sorted_rows(
        filtered
    ) == collect_sorted_rows(make_documents(spark, accepted_rows))


def test_duplicates_on_skewed_host_are_spread_across_partitions(
    spark, model, tight_limits
):
    identified = identify_languages(
        table(spark, [("same", prose(1), "en", "a")] * 200, LANGUAGE_SIGNALS_SCHEMA),
        model,
    )
    filtered = filter_identified_languages(
        make_documents(
            spark, [*((n, prose(1), "en", "a") for n in range(200)), (200, "")]
        ),
        model,
    )
    for result in (identified, filtered):
        rows_per_partition = Counter(
            row["task"]
            for row in result.withColumn("task", spark_partition_id()).collect()
        )
        assert (
            rows_per_partition.total() == 200 and max(rows_per_partition.values()) < 160
        )


def test_empty_input_or_training_data_returns_no_rows(spark, model):
    assert filter_identified_languages(make_documents(spark, []), model).collect() == []
    assert (
        filter_identified_languages(
            make_documents(spark, [(1, prose(1))]),
            TrigramModel.fit(make_documents(spark, [])),
        ).collect()
        == []
    )
