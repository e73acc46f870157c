"""Pipeline that converts raw documents into a tokenized training mix.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <data folder> <output folder>

Each stage takes the Spark session, the previous stage's output, and the data directory. All stages except the last
preserve their input columns, including any extra ones, and every stage returns an empty DataFrame for empty input.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, size

from tacitrec.core.scratch import create_scratch_dir, scratch_scope
from tacitrec.core.session import build_session
from tacitrec.llm.language import TrigramModel, filter_identified_languages
from tacitrec.llm.minhash import MinHashConfig
from tacitrec.llm.mixing import mix_documents
from tacitrec.llm.near_duplicates import drop_near_duplicates
from tacitrec.llm.queries import (
    TRAINING_MIX,
    load_multilingual_tokenizer,
    read_corpus_table,
)
from tacitrec.llm.secrets import SecretScanner
from tacitrec.llm.starter_findings import generate_synthetic_findings
from tacitrec.llm.texts import use_small_batches


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents identified as one of the languages in the corpus's ``lang`` column.

    Rows with null or empty text are dropped. A null ``lang`` or ``source`` is treated as missing evidence and does
    not by itself exclude a row. Duplicate rows get the same result.
    """
    use_small_batches(spark)
    return filter_identified_languages(docs, TrigramModel.fit(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping the smallest id per cluster.

    Rows with the same id are reduced to one. Rows with no words or a null id are not clustered and are kept.
    """
    use_small_batches(spark)
    return drop_near_duplicates(docs, MinHashConfig(shingle_words=5, threshold=0.8))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder and recompute ``n_chars``. No rows are dropped; null text stays null."""
    redacted_df = SecretScanner.fit(generate_synthetic_findings(spark)).redact(
        docs, path_column="source"
    )
    return redacted_df.withColumn("n_chars", length("text").cast("bigint"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row zero, one or two times to match the target source weights.

    A null source is treated as its own source. Documents with no words are dropped.
    """
    return mix_documents(docs, TRAINING_MIX)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates.

    Returns ``doc_id``, ``lang``, ``source``, ``ids`` and ``n_tokens`` (0 for null text).
    """
    use_small_batches(spark)
    encoded_df = docs.select(
        "doc_id",
        "lang",
        "source",
        load_multilingual_tokenizer(spark).encode("text").alias("ids"),
    )
    return encoded_df.withColumn("n_tokens", size("ids").cast("bigint"))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each_group),
    ("secret_scan", redact_secrets),
    ("source_mix", mix_sources),
    ("tokenize", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``.

    Each stage's output is materialized in the shared scratch directory and read back. Any other scratch data that a
    stage writes is deleted when the stage finishes.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    previous_dir = None
    for stage_name, stage_fn in STAGES:
        stage_dir = create_scratch_dir(spark, stage_name)
        with scratch_scope(spark):
            result_df = stage_fn(spark, docs, sf_dir)
            result_df.write.parquet(stage_dir.path)
        if previous_dir:
            previous_dir.remove()
        docs = spark.read.schema(result_df.schema).parquet(stage_dir.path)
        previous_dir = stage_dir
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn a folder's documents into the token ids of a training mix."
    )
    parser.add_argument("data_folder")
    parser.add_argument("output_folder")
    arguments = parser.parse_args()
    run(build_session("corpus-pipeline"), arguments.data_folder).write.parquet(
        arguments.output_folder
    )
