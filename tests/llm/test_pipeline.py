"""End-to-end tests of the corpus pipeline stages, using synthetic documents and a fake credential."""

import pytest

import corpus_pipeline
from tacitrec.core.scratch import stage_table
from tacitrec.llm.queries import load_multilingual_tokenizer
from tests.builders import collect_sorted_rows
from tests.llm.corpus import make_documents, prose


def test_each_stage_processes_previous_stage_output(spark):
    clean = [
        (
            n,
            prose(n, 100, "de" if n % 2 else "en"),
            "de" if n % 2 else "en",
            f"s{n % 3}",
        )
        for n in range(30)
    ]
    clean += [(30, prose(30, 20_000), None, None), (None, prose(31), "en", "s0")]
    row_with_secret = 40, f"{prose(40)} password=9f3b6c01d7e24a85bc", "en", "s0"
    invalid = [(50, None), (51, "", "en", "s0"), (52, "1 2 3", "en", "s0")]
    duplicates = [
        clean[0],
        (60, clean[0][1], "en", "s1"),
        (61, f"{clean[2][1]} the", "en", "s1"),
    ]
    docs = make_documents(spark, [*clean, row_with_secret, *invalid, *duplicates])
    outputs = {"input": docs}
    for name, run_stage in corpus_pipeline.STAGES:
        outputs[name] = docs = stage_table(run_stage(spark, docs, ""), name).table

    def collect_doc_ids(rows):
        return collect_sorted_rows(make_documents(spark, rows), "doc_id")

    assert all(
        df.columns == outputs["input"].columns for df in list(outputs.values())[:-1]
    )
    assert collect_sorted_rows(outputs["language_id"], "doc_id") == collect_doc_ids(
        [*clean, row_with_secret, *duplicates]
    )
    assert collect_sorted_rows(outputs["near_dedup"], "doc_id") == collect_doc_ids(
        [*clean, row_with_secret]
    )
    redacted = [*clean, (40, f"{prose(40)} password=[REDACTED]")]
    expected = {(doc_id, text, len(text)) for doc_id, text, *_ in redacted}
    assert (
        set(collect_sorted_rows(outputs["secret_scan"], "doc_id", "text", "n_chars"))
        == expected
    )
    mixed = collect_sorted_rows(outputs["source_mix"], "doc_id", "text")
    assert mixed.count(clean[0][:2]) == 2
    decoded = docs.select(
        "doc_id", load_multilingual_tokenizer(spark).decode("ids").cast("string")
    )
    assert collect_sorted_rows(decoded) == mixed


@pytest.mark.parametrize("rows", [[], [(1, prose(1), "en", "a")]])
def test_run_reads_empty_and_non_empty_datasets(spark, folder, rows):
    make_documents(spark, rows).write.parquet(f"{folder}/documents.parquet")
    result = corpus_pipeline.run(spark, folder)
    assert result.columns == ["doc_id", "lang", "source", "ids", "n_tokens"]
    assert set(collect_sorted_rows(result, "doc_id")) == {row[:1] for row in rows}
