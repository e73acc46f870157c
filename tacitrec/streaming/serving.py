"""Streaming jobs that serve recommendations from request and purchase streams."""

from __future__ import annotations

import posixpath
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, isnotnull

from tacitrec.core.arrivals import deduplicate_rows
from tacitrec.core.joins import join_lookup
from tacitrec.core.scratch import stage_table
from tacitrec.core.session import run_concurrently
from tacitrec.functions.lists import long_array_literal
from tacitrec.functions.measures import TOP_K
from tacitrec.model.network import USER
from tacitrec.model.weights import Model, EmbeddingTable
from tacitrec.operators.events import PAIR_KEYS, PurchaseRule, find_purchases
from tacitrec.operators.ranking import recommend
from tacitrec.operators.requests import (
    ANSWERS_SCHEMA,
    REJECTED_SCHEMA,
    RoutedRequests,
    answer_requests,
)
from tacitrec.sources.keyed_table import BatchLog, KeyedTable
from tacitrec.sources.purchase_links import PurchaseLinks
from tacitrec.streaming.runner import StreamJob, start, with_materialized_batch

RECOMMENDATIONS_SCHEMA = "user_id bigint, position int, item_id bigint, score double"


def get_response_log(spark: SparkSession, folder: str) -> BatchLog:
    """Return the log of responses that a serving stream writes under ``folder``."""
    return BatchLog(spark, posixpath.join(folder, "answers"), ANSWERS_SCHEMA)


def get_quarantine_log(spark: SparkSession, folder: str) -> BatchLog:
    """Return the log of a serving stream's rejected requests and their rejection reasons."""
    return BatchLog(spark, posixpath.join(folder, "quarantine"), REJECTED_SCHEMA)


def start_serving_stream(
    requests: DataFrame,
    purchase_store: PurchaseLinks,
    model: Model,
    folder: str,
    interval: str | None = None,
) -> StreamJob:
    """Start a stream that serves each request once, dropping duplicates however late they arrive.

    Another job may write to ``purchase_store`` concurrently. Each micro-batch re-reads the purchases for its request
    subjects, so responses exclude every purchase stored up to that point.
    """

    def process_batch(batch: DataFrame, _: int, batch_id: int) -> None:
        _append_responses(batch, purchase_store, model, folder, batch_id)

    query = start(
        deduplicate_rows(requests),
        folder,
        with_materialized_batch(model.spark, process_batch),
        interval,
    )
    return StreamJob(query, get_response_log(model.spark, folder).read)


def start_serving_stream_with_purchases(
    requests: DataFrame,
    events: DataFrame,
    rule: PurchaseRule,
    model: Model,
    folder: str,
    interval: str | None = None,
) -> StreamJob:
    """Start a stream that both ingests purchases and serves requests.

    A single query reads both inputs, and each micro-batch stores its purchases before serving its requests. A
    purchased item is therefore excluded from responses starting with the batch that contains the purchase.
    """
    purchase_store = _get_purchase_store(model.spark, folder)

    def process_batch(batch: DataFrame, _: int, batch_id: int) -> None:
        is_request = isnotnull("request_id")
        purchase_store.add(batch.filter(~is_request))
        _append_responses(
            batch.filter(is_request), purchase_store, model, folder, batch_id
        )

    combined = requests.unionByName(
        find_purchases(events, rule).select(PAIR_KEYS), allowMissingColumns=True
    )
    query = start(
        deduplicate_rows(combined),
        folder,
        with_materialized_batch(model.spark, process_batch),
        interval,
    )
    return StreamJob(query, get_response_log(model.spark, folder).read)


def start_recommendations_stream(
    events: DataFrame,
    rule: PurchaseRule,
    model: Model,
    folder: str,
    num: int = TOP_K,
    interval: str | None = None,
) -> StreamJob:
    """Maintain the ``recommendations`` table, refreshing a known user's rows when they purchase a new item."""
    purchase_store = _get_purchase_store(model.spark, folder)
    keys = ["user_id", "position"]
    table = KeyedTable(
        model.spark,
        posixpath.join(folder, "recommendations"),
        RECOMMENDATIONS_SCHEMA,
        keys,
    )

    def refresh_recommendations(new_pairs: DataFrame, row_count: int, _: int) -> None:
        purchase_store.add(new_pairs)
        buyer_ids = new_pairs.select("user_id").distinct()
        buyers = stage_table(
            join_lookup(
                model.users.table,
                buyer_ids,
                "user_id",
                "left_semi",
                lookup_rows=row_count,
            ),
            "buyers",
        )
        purchases = purchase_store.around(
            buyers.table.selectExpr(f"'{USER}' AS subject_type", "user_id AS subject")
        )
        top_items = recommend(
            replace(model, users=EmbeddingTable(USER, buyers.table, buyers.rows)),
            purchases,
            num=num,
        )
        positions = buyers.table.select(
            "user_id", explode(long_array_literal(range(1, num + 1))).alias("position")
        )
        table.upsert(
            positions.join(top_items, keys, "left"), delete_if="item_id IS NULL"
        )

    new_pairs = deduplicate_rows(find_purchases(events, rule).select(PAIR_KEYS))
    return StreamJob(
        start(
            new_pairs,
            folder,
            with_materialized_batch(model.spark, refresh_recommendations),
            interval,
        ),
        table.read,
    )


def _get_purchase_store(spark: SparkSession, folder: str) -> PurchaseLinks:
    return PurchaseLinks(spark, posixpath.join(folder, "purchases"))


def _append_responses(
    requests: DataFrame,
    purchase_store: PurchaseLinks,
    model: Model,
    folder: str,
    batch_id: int,
) -> None:
    routed = RoutedRequests.of(requests, model)
    purchases = purchase_store.around(routed.subjects)
    run_concurrently(
        model.spark,
        lambda: get_quarantine_log(model.spark, folder).append(
            routed.rejected, batch_id
        ),
        lambda: get_response_log(model.spark, folder).append(
            answer_requests(routed, purchases, model), batch_id
        ),
    )
