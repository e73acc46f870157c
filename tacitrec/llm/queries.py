"""Queries that run the corpus operators on a directory of tables. Each takes a SparkSession and the directory."""

from __future__ import annotations

import hashlib
import os
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, crc32, expr, lit

from tacitrec.core.scratch import create_scratch_dir
from tacitrec.functions.arrow import to_array
from tacitrec.llm import warc
from tacitrec.llm.bpe import Tokenizer, Vocabulary, read_ranks
from tacitrec.llm.language import (
    TrigramModel,
    identify_languages,
    extract_language_evidence,
)
from tacitrec.llm.minhash import MinHashConfig
from tacitrec.llm.mixing import MixConfig, plan_mix, round_robin_weights
from tacitrec.llm.near_duplicates import find_near_duplicate_groups
from tacitrec.llm.quality import score_quality
from tacitrec.llm.search import VectorIndex, quantize
from tacitrec.llm.secrets import SecretScanner
from tacitrec.llm.starter_findings import generate_synthetic_findings
from tacitrec.llm.texts import sanitize_text
from tacitrec.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>",
}
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
TRAINING_MIX = MixConfig(round_robin_weights([5, 2, 1]), volume=1.5, most_copies=2)


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table with its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def load_multilingual_tokenizer(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> Tokenizer:
    """Load the multilingual byte-level BPE tokenizer from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return Tokenizer(
        spark,
        _vocabulary(
            os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)
        ),
    )


@cache
def _vocabulary(path: str) -> Vocabulary:
    return Vocabulary.of(read_ranks(path))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of every document, training on an 80% split and flagging the other 20% as ``held_out``."""
    held_out = coalesce(crc32(col("doc_id").cast("string")) % 5 == 0, lit(False))
    labels = read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    scored = score_quality(read_corpus_table(spark, data_dir, "documents"), labels)
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        expr("int(score >= 0.3D) AS predicted"),
    )


def corpus_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of every web page and document. Each row has either a ``page_id`` or a ``doc_id``.

    The text model is trained on the document labels. Documents have no markup, and their source is used as the host.
    """
    documents = read_corpus_table(spark, data_dir, "documents")
    pages = extract_language_evidence(read_corpus_table(spark, data_dir, "pages"))
    evidence = pages.withColumn(
        "id", expr("struct(bigint(NULL) AS doc_id, id AS page_id)")
    ).unionByName(
        documents.selectExpr(
            "struct(doc_id, bigint(NULL) AS page_id) AS id",
            "text",
            "NULL declared",
            "source AS host",
        )
    )
    return identify_languages(evidence, TrigramModel.fit(documents)).select(
        "id.*", "language", "confidence", "accepted"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the number of words that each document contributes to the training mix."""
    plan = plan_mix(read_corpus_table(spark, data_dir, "documents"), TRAINING_MIX)
    return plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded bytes."""
    tokenizer = load_multilingual_tokenizer(spark)

    @arrow_udf("struct<n_tokens: bigint, ids_sha256: string, decoded_sha256: string>")
    def round_trip(texts: pa.Array) -> pa.Array:
        encoded = tokenizer.encode_batch(texts)
        fields = {
            "n_tokens": encoded.value_lengths().cast(pa.int64()),
            "ids_sha256": [
                hashlib.sha256(to_array(ids.values).astype("<u4")).hexdigest()
                for ids in encoded
            ],
            "decoded_sha256": [
                hashlib.sha256(text.as_py()).hexdigest()
                for text in tokenizer.decode_batch(encoded)
            ],
        }
        return pa.record_batch(fields).to_struct_array()

    documents = read_corpus_table(spark, data_dir, "documents")
    return documents.select(
        "doc_id", round_trip(sanitize_text("text")).alias("digests")
    ).select("doc_id", "digests.*")


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a WARC archive, then read it back and resolve revisit records."""
    archive_dir = create_scratch_dir(spark, "archive").path
    warc.write_archive(read_corpus_table(spark, data_dir, "pages"), archive_dir)
    return warc.resolve_revisits(warc.read_records(spark, archive_dir))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents, linking pairs whose three-word shingles have Jaccard similarity >= 0.85."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return find_near_duplicate_groups(
        documents, MinHashConfig(shingle_words=3, threshold=0.85)
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate credentials in the documents, using each document's source as its path."""
    scanner = SecretScanner.fit(generate_synthetic_findings(spark))
    return scanner.find(
        read_corpus_table(spark, data_dir, "documents"), path_column="source"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five neighbours of every 50th embedding by inner product, excluding self-matches.

    Components are quantized in steps of 1/256.
    """
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantize("embedding", 256).alias("vector"))
    return VectorIndex.build(vectors).search(
        vectors.filter("vec_id % 50 = 0"), k=5, exclude_own_id=True
    )
