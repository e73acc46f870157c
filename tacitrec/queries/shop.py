"""Ticket shop constants and input readers shared across queries."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tacitrec.core.scratch import create_scratch_dir
from tacitrec.core.session import run_concurrently
from tacitrec.model.network import SIDES
from tacitrec.model.weights import Model, EmbeddingTable
from tacitrec.operators.events import PurchaseRule, find_purchases
from tacitrec.operators.ratings import Ratings, build_ratings
from tacitrec.sources import schemas
from tacitrec.sources.tables import read_array_parquet, read_table, table_path

TICKETS = PurchaseRule("tickets")
SNACKS = PurchaseRule("snacks")
REQUIRED_PROPERTIES = ("category", "price")
RECORD_SIZE = 500
BATCH_SIZE = 1024


def events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the event store."""
    return read_table(spark, data_dir, "app_events")


def read_purchases(
    spark: SparkSession, data_dir: str, rule: PurchaseRule = TICKETS
) -> DataFrame:
    """Read an app's purchases without deduplicating them."""
    return find_purchases(events(spark, data_dir), rule)


def ratings(
    spark: SparkSession, data_dir: str, rule: PurchaseRule = TICKETS
) -> Ratings:
    """Build an app's indexed ratings, split into training and holdout sets."""
    return build_ratings(read_purchases(spark, data_dir, rule))


def read_stored_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the pre-batched training records."""
    return read_array_parquet(
        spark, table_path(data_dir, "train_records"), schemas.TRAIN_RECORDS_SCHEMA
    )


def read_stored_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the evaluation lists that correspond to the training records."""
    return read_array_parquet(
        spark, table_path(data_dir, "eval_records"), schemas.EVAL_RECORDS_SCHEMA
    )


def stored_model(spark: SparkSession, data_dir: str) -> Model:
    """Load the deployed model and validate its shapes."""
    return Model.load(
        *[
            read_table(spark, data_dir, f"model_{part}")
            for part in ("users", "items", "layers")
        ]
    )


def stored_side(spark: SparkSession, data_dir: str, side: str) -> EmbeddingTable:
    """Read the deployed model's user or item embedding table."""
    embeddings = read_table(spark, data_dir, f"model_{side}s")
    return EmbeddingTable(side, embeddings, embeddings.count())


def read_stored_vector_tables(
    spark: SparkSession, data_dir: str
) -> list[EmbeddingTable]:
    """Read the deployed model's user and item embedding tables without loading its layers."""
    return run_concurrently(
        spark, *[partial(stored_side, spark, data_dir, side) for side in SIDES]
    )


def output_folder(spark: SparkSession) -> str:
    """Create a scratch directory for query output and return its path."""
    return create_scratch_dir(spark, "output").path
