"""Popularity baseline that can be evaluated and served like a trained model."""

from __future__ import annotations

import numpy as np
from pyspark.sql.functions import expr

from tacitrec.core.scratch import stage_table
from tacitrec.model.network import ITEM, USER, Network
from tacitrec.model.weights import Model, EmbeddingTable
from tacitrec.operators.ratings import Ratings


def build_popularity_model(ratings: Ratings) -> Model:
    """Build a model whose logit is the item's count of training positives, regardless of the user.

    That count is the item's only latent factor, each user's factor is 1, and the hidden branch is all zeros.
    """
    users = ratings.user_map.selectExpr("*", "array(1D, 0D) AS vec")
    item_embedding = expr("array(double(count_if(NOT is_holdout)), 0D) AS vec")
    items = stage_table(
        ratings.table.groupBy("item_id", "item_ix").agg(item_embedding), "best-sellers"
    ).table
    return Model(
        EmbeddingTable(USER, users, ratings.user_count, is_dense=True),
        EmbeddingTable(ITEM, items, ratings.item_count, is_dense=True),
        Network(
            kernels=(np.zeros((2, 1)), np.array([[1.0], [0.0]])),
            biases=(np.zeros(1), np.zeros(1)),
        ),
    )
