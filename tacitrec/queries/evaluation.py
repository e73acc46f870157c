"""Scoring and evaluation queries for the deployed model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tacitrec.core.scratch import stage_table
from tacitrec.operators import scoring
from tacitrec.operators.evaluation import (
    compute_ranking_metrics,
    compute_record_losses,
    with_hit_and_ndcg,
)
from tacitrec.operators.events import PAIR_KEYS
from tacitrec.operators.popularity import build_popularity_model
from tacitrec.operators.ranking import rank_in_catalog
from tacitrec.operators.ratings import get_latest_per_pair, get_user_holdouts
from tacitrec.plans import evaluation
from tacitrec.queries import shop
from tacitrec.sources.metric_log import MetricLog


def _purchased_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return shop.read_purchases(spark, data_dir).select(PAIR_KEYS).distinct()


def _stored_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.rank_stored_lists(
        shop.stored_model(spark, data_dir), shop.read_stored_lists(spark, data_dir)
    )


def embedding_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the input vectors of the model's MF and MLP branches for every purchased user-item pair."""
    return scoring.with_branch_inputs(
        _purchased_pairs(spark, data_dir), shop.stored_model(spark, data_dir)
    )


def score_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logit, probability and predicted class for every purchased user-item pair."""
    return scoring.score(
        _purchased_pairs(spark, data_dir), shop.stored_model(spark, data_dir)
    )


def record_training_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the loss per stored record, averaged both over its examples and over all of its slots."""
    records = shop.read_stored_records(spark, data_dir)
    return compute_record_losses(
        shop.stored_model(spark, data_dir), records, shop.RECORD_SIZE
    )


def positive_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rank of the held-out item in each valid stored evaluation list."""
    return with_hit_and_ndcg(
        _stored_ranks(spark, data_dir).drop("positive_loss", "negative_loss")
    )


def hit_rate_by_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute HR@k and NDCG@k on the stored evaluation lists for k from 1 to 20."""
    return compute_ranking_metrics(_stored_ranks(spark, data_dir), range(1, 21)).drop(
        "lists", "loss"
    )


def evaluate_stored_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hit rate, NDCG and loss on the stored evaluation lists, and append them to a metric log."""
    eval_lists = shop.read_stored_lists(spark, data_dir)
    log = MetricLog(spark, shop.output_folder(spark))
    return evaluation.evaluate_stored_lists(
        shop.stored_model(spark, data_dir), eval_lists, log
    )


def full_catalog_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each user's latest purchase against all of the model's items that the user has not purchased."""
    pairs = stage_table(
        get_latest_per_pair(shop.read_purchases(spark, data_dir)), "pairs"
    ).table
    return with_hit_and_ndcg(
        rank_in_catalog(
            shop.stored_model(spark, data_dir), get_user_holdouts(pairs), pairs
        )
    )


def sampled_holdout_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hit rate and NDCG by ranking each user's latest purchase against newly sampled negatives."""
    return evaluation.evaluate_holdouts(
        shop.stored_model(spark, data_dir), shop.ratings(spark, data_dir)
    )


def popularity_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hit rate and NDCG for the popularity baseline, which a trained model should outperform."""
    ratings = shop.ratings(spark, data_dir)
    return evaluation.evaluate_holdouts(build_popularity_model(ratings), ratings)


def model_coverage_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the purchases per day whose user or item is missing from the deployed model."""
    users, items = shop.read_stored_vector_tables(spark, data_dir)
    return scoring.compute_daily_coverage(
        shop.read_purchases(spark, data_dir), users, items
    )
