"""Queries that route and serve requests and precompute recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tacitrec.model.network import ITEM, USER
from tacitrec.operators import requests
from tacitrec.operators.approximate import recommend_approximately
from tacitrec.operators.ranking import recommend
from tacitrec.plans import serving
from tacitrec.queries import shop
from tacitrec.sources.tables import read_table
from tacitrec.sources.versions import replace_table


def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "rec_requests")


def seen_targets_for_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the items purchased by each requested user and the buyers of each requested item."""
    seen_df = requests.get_seen_targets(
        _requests(spark, data_dir), shop.read_purchases(spark, data_dir)
    )
    return seen_df.withColumnRenamed("subject", "subject_id")


def route_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's direction, status, candidate count and result count."""
    users, items = shop.read_stored_vector_tables(spark, data_dir)
    routed = requests.route(_requests(spark, data_dir), users, items)
    direction = f"CASE subject_type WHEN '{USER}' THEN 'user_to_items' WHEN '{ITEM}' THEN 'item_to_users' END"
    counts_df = requests.count_candidates(
        routed, shop.read_purchases(spark, data_dir), users, items
    )
    return counts_df.selectExpr(
        "request_id", f"{direction} AS direction", "status", "candidates", "answers"
    )


def answer_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top unpurchased items for each requested user and the top new buyers for each requested item."""
    model = shop.stored_model(spark, data_dir)
    purchases = shop.read_purchases(spark, data_dir)
    return serving.serve_requests(
        _requests(spark, data_dir), purchases, model, shop.output_folder(spark)
    )


def replay_requests_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay past requests against point-in-time purchases, flagging recommendations that were purchased later."""
    model = shop.stored_model(spark, data_dir)
    routed = requests.RoutedRequests.of(_requests(spark, data_dir), model)
    return requests.answer_requests_as_of(
        routed, shop.read_purchases(spark, data_dir), model
    )


def events_to_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare data from the raw events, train and publish a model, then use it to serve the requests."""
    events = shop.events(spark, data_dir)
    rule = shop.TICKETS
    out_dir = shop.output_folder(spark)
    return serving.recommend_from_events(
        events, _requests(spark, data_dir), rule.app_name, rule.event_name, out_dir
    )


def recommend_items_for_all_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the recommendations table with every user's top ten unpurchased items."""
    recommendations = recommend(
        shop.stored_model(spark, data_dir), shop.read_purchases(spark, data_dir), USER
    )
    return replace_table(recommendations, shop.output_folder(spark))


def recommend_users_for_all_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most likely new buyers of every item."""
    return recommend(
        shop.stored_model(spark, data_dir), shop.read_purchases(spark, data_dir), ITEM
    )


def recommend_listed_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every user's top ten unpurchased items among those listed for sale, with category and price."""
    events = shop.events(spark, data_dir)
    model = shop.stored_model(spark, data_dir)
    return serving.recommend_listed(
        events, shop.TICKETS, model, shop.REQUIRED_PROPERTIES
    )


def approx_recommend_all_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten unpurchased items per user, searching only that user's top-ranked item clusters."""
    return recommend_approximately(
        shop.stored_model(spark, data_dir), shop.read_purchases(spark, data_dir)
    )
