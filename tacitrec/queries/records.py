"""Queries on stored training records, evaluation lists and buffers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tacitrec.model.network import ITEM, ModelShape
from tacitrec.operators import records, sampling_reports
from tacitrec.operators.scoring import masked_lookup
from tacitrec.queries import shop
from tacitrec.sources.buffers import ensure_buffer
from tacitrec.sources.tables import read_table
from tacitrec.sources.versions import replace_table


def _examples(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.extract_examples(
        shop.read_stored_records(spark, data_dir), shop.RECORD_SIZE
    )


def mask_duplicate_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate negatives in the stored evaluation lists, each with the slot of the retained occurrence."""
    return records.find_duplicate_slots(shop.read_stored_lists(spark, data_dir))


def sampling_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each stored cycle has enough distinct negatives and a low rate of duplicate examples."""
    return sampling_reports.summarize_cycle_quality(_examples(spark, data_dir))


def negative_repeat_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare how often negative pairs repeat across stored cycles with the expectation under independent sampling."""
    return sampling_reports.compute_repeat_histogram(_examples(spark, data_dir))


def rebatch_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebatch the stored records to a batch size of 1,024, grouped into steps for two devices."""
    return records.rebatch(
        shop.read_stored_records(spark, data_dir),
        shop.RECORD_SIZE,
        shop.BATCH_SIZE,
        devices=2,
    )


def unify_record_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the training records and evaluation lists under the model's input schema."""
    train_records = shop.read_stored_records(spark, data_dir)
    eval_lists = shop.read_stored_lists(spark, data_dir)
    return records.unify_records(train_records, eval_lists, shop.RECORD_SIZE)


def validate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the stored records and lists that would fail a run, each with its first validation error."""
    train_records = shop.read_stored_records(spark, data_dir)
    eval_lists = shop.read_stored_lists(spark, data_dir)
    users, items = shop.read_stored_vector_tables(spark, data_dir)
    invalid_records = records.find_invalid_records(
        train_records, eval_lists, users, items, shop.RECORD_SIZE
    )
    return replace_table(invalid_records, shop.output_folder(spark))


def decode_record_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the model indexes in the stored examples back to raw ids, using null for unknown indexes."""
    users, items = shop.read_stored_vector_tables(spark, data_dir)
    decoded = items.with_ids(users.with_ids(_examples(spark, data_dir)))
    return decoded.select("record_id", "pos", "user_id", "item_id", "label")


def masked_embedding_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the item embedding at every position of the stored records, using zero vectors for padding."""
    slots = records.explode_record_slots(
        shop.read_stored_records(spark, data_dir), shop.RECORD_SIZE
    )
    embeddings = masked_lookup(
        slots,
        shop.stored_side(spark, data_dir, ITEM),
        ModelShape().width,
        "int(is_valid)",
    )
    return embeddings.select("record_id", "pos", "item_ix", "vec")


def write_numeric_buffer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the labelled vectors to a validated training buffer, and read it back."""
    vectors = read_table(spark, data_dir, "embeddings")
    return ensure_buffer(
        spark,
        shop.output_folder(spark),
        vectors,
        vectors.columns,
        lengths={"embedding": 64},
    )
