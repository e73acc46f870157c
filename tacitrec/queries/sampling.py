"""Queries for negative lookup, negative sampling and batching."""

from __future__ import annotations

import posixpath
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tacitrec.core.frames import small_table
from tacitrec.functions.arithmetic import int_div
from tacitrec.operators import batching, sampling
from tacitrec.operators.negatives import NegativeSampler, create_negative_sampler
from tacitrec.operators.positives import PositivePages, compute_segment_bounds
from tacitrec.operators.ratings import Ratings
from tacitrec.operators.sampling_reports import summarize_user_exposure
from tacitrec.plans.dataset import DatasetSettings, write_dataset
from tacitrec.queries import shop
from tacitrec.sources.tables import read_table
from tacitrec.sources.versions import replace_table


def _sampler(ratings: Ratings) -> NegativeSampler:
    return create_negative_sampler(PositivePages.of(ratings))


def user_segment_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's offset range in the globally sorted training positives, and their negative count."""
    ratings = shop.ratings(spark, data_dir)
    return compute_segment_bounds(ratings.users, ratings.user_count, ratings.item_count)


def negative_tally(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each training positive, count the user's negatives with a lower item index."""
    return PositivePages.of(shop.ratings(spark, data_dir)).tallies()


def negative_rank_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each training positive, look up the user's negative at a rank derived from the user and item IDs."""
    ratings = shop.ratings(spark, data_dir)
    sampler = _sampler(ratings)
    ranks_df = sampler.pages.with_negative_counts(ratings.positives).selectExpr(
        "user_ix",
        "item_ix AS positive_ix",
        "negatives",
        "(user_id + item_id) % negatives AS rank",
    )
    return (
        sampler.lookup(ranks_df)
        .drop("negatives")
        .withColumnRenamed("item_ix", "negative_ix")
    )


def negative_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sampling table of every user's negatives by rank for the snacks app, which has a small catalog."""
    return PositivePages.of(shop.ratings(spark, data_dir, shop.SNACKS)).list_negatives()


def sample_training_epoch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample one epoch in which each training positive is followed by four negatives."""
    return sampling.sample_epochs(_sampler(shop.ratings(spark, data_dir)), [0]).drop(
        "epoch"
    )


def fresh_epoch_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each user's training examples across five independently sampled epochs."""
    return summarize_user_exposure(
        sampling.sample_epochs(_sampler(shop.ratings(spark, data_dir)), range(5))
    )


def build_eval_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each user's 999 sampled negatives, held-out item and duplicate mask to a table for reuse."""
    ratings = shop.ratings(spark, data_dir)
    return replace_table(
        sampling.sample_eval_lists(_sampler(ratings), ratings.holdouts),
        shop.output_folder(spark),
    )


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the prepared dataset's size, and batch and step counts per epoch for one, two and eight devices."""
    ratings = shop.ratings(spark, data_dir)
    counts = {
        "users": ratings.user_count,
        "items": ratings.item_count,
        "train_positives": ratings.positive_count,
    }
    plans = [
        batching.plan_epoch(
            ratings.user_count, ratings.positive_count, shop.BATCH_SIZE, n
        )
        for n in (1, 2, 8)
    ]
    return small_table(
        spark,
        [counts | asdict(plan) for plan in plans],
        "devices int, users bigint, items bigint, train_positives bigint, train_elements bigint, "
        "eval_elements bigint, train_batch_size int, eval_batch_size int, train_batches bigint, "
        "eval_batches bigint, train_steps bigint, eval_steps bigint",
    )


def shuffle_epoch_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shuffled position and batch ID of every element in the first two epochs."""
    elements = sampling.shuffled_elements(
        PositivePages.of(shop.ratings(spark, data_dir)), [0, 1]
    )
    return elements.withColumn("batch_id", int_div("position", shop.BATCH_SIZE))


def pad_training_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split a shuffled epoch into fixed-size batches, padded to divide evenly across eight devices."""
    ratings = shop.ratings(spark, data_dir)
    return batching.batch_examples(
        sampling.shuffled_epochs(_sampler(ratings), [0]),
        [0],
        examples_per_epoch=sampling.epoch_size(ratings.positive_count),
        batch_size=shop.BATCH_SIZE,
        user_count=ratings.user_count,
        item_count=ratings.item_count,
        devices=8,
    ).drop("epoch")


def pad_eval_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the batch position and weight of each evaluation list in batches of 99, including padding."""
    ratings = shop.ratings(spark, data_dir)
    eval_lists = sampling.sample_eval_lists(_sampler(ratings), ratings.holdouts)
    batched_df = batching.batch_eval_lists(
        eval_lists, ratings.user_count, DatasetSettings().eval_batch_size
    )
    return batched_df.drop("item_ixs", "is_duplicate")


def write_training_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the offline dataset (14 training cycles and the evaluation lists) and return counts for its shards."""
    out_dir = shop.output_folder(spark)
    return write_dataset(
        shop.ratings(spark, data_dir), out_dir, posixpath.join(out_dir, "metadata.json")
    ).inventory()


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the rating lines into blocks of eight balanced shards and return each shard's row count and ID range."""
    lines = read_table(spark, data_dir, "rating_lines").select("line_id")
    return (
        batching.assign_shards(lines, ["line_id"], shards=8, rows_per_shard=1000)
        .groupBy("block", "shard")
        .agg(
            count("*").alias("row_count"),
            F.min("line_id").alias("first_line_id"),
            F.max("line_id").alias("last_line_id"),
        )
    )


def synthetic_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate an epoch of random batches over the stored model's users and items, for load tests."""
    users, items = shop.read_stored_vector_tables(spark, data_dir)
    return batching.generate_synthetic_batches(
        spark, users.rows, items.rows, batch_size=shop.BATCH_SIZE
    )
