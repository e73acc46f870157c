"""Jobs that evaluate a trained model on stored evaluation lists or the current holdouts."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tacitrec.core.frames import small_table
from tacitrec.core.session import run_concurrently
from tacitrec.model.placement import ModelPlacement
from tacitrec.model.weights import Model
from tacitrec.operators.evaluation import rank_lists, compute_ranking_metrics
from tacitrec.operators.events import PAIR_KEYS
from tacitrec.operators.negatives import RankSampler
from tacitrec.operators.ratings import Ratings
from tacitrec.operators.records import filter_complete_lists
from tacitrec.operators.runs import HR, LOSS, NDCG
from tacitrec.operators.sampling import sample_eval_lists
from tacitrec.plans.training import get_known_positives
from tacitrec.sources.metric_log import MetricLog


def rank_stored_lists(
    model: Model, eval_lists: DataFrame, list_count: int | None = None
) -> DataFrame:
    """Return the rank of the held-out item in each complete stored list."""
    return rank_lists(
        filter_complete_lists(eval_lists), ModelPlacement.of(model), list_count
    )


def evaluate_stored_lists(
    model: Model, eval_lists: DataFrame, log: MetricLog
) -> DataFrame:
    """Compute hit rate, NDCG and loss on stored lists, with and without duplicate negatives.

    The metrics that include duplicates are appended to the metric log, with the number of skipped lists
    recorded in ``extras``.
    """
    list_count = eval_lists.count()
    metric_rows = [
        row.asDict()
        for row in compute_ranking_metrics(
            rank_stored_lists(model, eval_lists, list_count)
        ).collect()
    ]
    with_duplicates = next(row for row in metric_rows if not row["drop_duplicates"])
    log.append_values(
        {
            HR: with_duplicates["hr"],
            NDCG: with_duplicates["ndcg"],
            LOSS: with_duplicates["loss"],
        },
        extras={
            "lists": with_duplicates["lists"],
            "skipped_lists": list_count - with_duplicates["lists"],
        },
    )
    return small_table(
        model.spark,
        metric_rows,
        "drop_duplicates boolean, lists bigint, hr double, ndcg double, loss double",
    )


def evaluate_holdouts(model: Model, ratings: Ratings, seed: int = 0) -> DataFrame:
    """Compute hit rate and NDCG, ranking each holdout known to the model against 999 negatives sampled from its items.

    Ratings are joined to the model on raw ids. Users who have purchased all of the model's items are excluded.
    """
    dense_model = model.densely_indexed()
    holdouts = dense_model.index_pairs(ratings.users.select(PAIR_KEYS))
    pages, placement = run_concurrently(
        model.spark,
        lambda: get_known_positives(dense_model, ratings),
        lambda: ModelPlacement.of(dense_model),
    )
    eval_lists = sample_eval_lists(RankSampler(pages), holdouts, seed).selectExpr(
        "*", "user_ix AS list_id"
    )
    ranks = rank_lists(eval_lists, placement, dense_model.users.rows)
    return (
        compute_ranking_metrics(ranks)
        .filter("NOT drop_duplicates")
        .selectExpr("lists AS users", "hr", "ndcg")
    )
