"""Ticket ratings as dense arrays, computed without Spark, used as ground truth for validating randomized results."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from tacitrec.queries.events_sql import PREPARE_RATINGS
from tests.comparison import run_sql


@dataclass(frozen=True)
class TicketGroundTruth:
    """User-item mask of training positives, each user's holdout item index, and index-to-raw-ID mappings."""

    is_positive: np.ndarray
    holdouts: np.ndarray
    user_ids: np.ndarray
    item_ids: np.ndarray

    @classmethod
    def of(cls, data_dir: str) -> TicketGroundTruth:
        """Build the ground truth from a data directory."""
        ratings = run_sql(PREPARE_RATINGS, data_dir).to_pandas()
        user_ids, item_ids = (
            ratings.groupby(f"{side}_ix")[f"{side}_id"].min().to_numpy()
            for side in ("user", "item")
        )
        is_positive = np.zeros((len(user_ids), len(item_ids)), bool)
        is_positive[ratings.user_ix, ratings.item_ix] = ~ratings.is_holdout
        holdouts = ratings[ratings.is_holdout].sort_values("user_ix").item_ix.to_numpy()
        return cls(is_positive, holdouts, user_ids, item_ids)

    @property
    def users(self) -> int:
        """The number of users."""
        return len(self.user_ids)

    @property
    def items(self) -> int:
        """The number of items."""
        return len(self.item_ids)

    @property
    def positives(self) -> int:
        """The number of training positives."""
        return int(self.is_positive.sum())

    def assert_are_the_positives(self, users, items) -> None:
        """Assert that the user-item pairs match the training positives exactly, with no duplicates."""
        assert sorted(zip(users, items, strict=True)) == list(
            zip(*np.nonzero(self.is_positive), strict=True)
        )

    def assert_are_uniform_negatives(self, users, items) -> None:
        """Assert that no pair is a positive and that item ranks are uniform over each user's negatives."""
        assert not self.is_positive[users, items].any()
        ranks = (~self.is_positive).cumsum(axis=1)
        normalized_ranks = (ranks[users, items] - 0.5) / ranks[users, -1]
        assert abs(normalized_ranks.mean() - 1 / 2) < 2 / math.sqrt(
            len(normalized_ranks)
        )
        assert abs(normalized_ranks.var() - 1 / 12) < 1 / math.sqrt(
            len(normalized_ranks)
        )

    def as_popular_as_holdout(self) -> np.ndarray:
        """Count each user's negative items that have at least as many training positives as their holdout item."""
        item_popularity = self.is_positive.sum(axis=0)
        return (
            (item_popularity >= item_popularity[self.holdouts, None])
            & ~self.is_positive
        ).sum(axis=1)

    def popularity_measures(self) -> list[float]:
        """Return the expected hit rate and NDCG when sampled lists are ranked by training-set popularity."""
        return expected_sampled_metrics(
            self.as_popular_as_holdout() / (~self.is_positive).sum(axis=1)
        )


def expected_sampled_metrics(probs: np.ndarray) -> list[float]:
    """Return expected HR@10 and NDCG@10, given the per-user probability of each of 999 negatives outranking the holdout."""
    rank_probs = [
        (math.comb(999, k) * 1.0 * probs**k * (1 - probs) ** (999 - k)).mean()
        for k in range(10)
    ]
    return [
        sum(rank_probs),
        sum(prob / math.log2(k + 2) for k, prob in enumerate(rank_probs)),
    ]
