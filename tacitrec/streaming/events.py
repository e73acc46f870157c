"""Tables maintained from the event stream: raw events, user holdouts and entity properties."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, struct

from tacitrec.core.arrivals import deduplicate_rows
from tacitrec.operators.events import (
    PAIR_KEYS,
    PurchaseRule,
    find_events,
    find_purchases,
)
from tacitrec.operators.properties import (
    EDIT_KEYS,
    EDIT_SCHEMA,
    ENTITY_KEYS,
    join_entities,
    flag_live_keys,
    get_latest_edits,
)
from tacitrec.operators.ratings import MIN_ITEMS
from tacitrec.sources.event_table import append_new_events, read_event_table
from tacitrec.sources.keyed_table import KeyedTable
from tacitrec.streaming.runner import (
    StreamJob,
    start_upsert_stream,
    start,
    with_materialized_batch,
)

PROPERTIES_SCHEMA = "entity_type string, entity_id string, name string, value string"


def land_events(
    events: DataFrame, folder: str, interval: str | None = None
) -> StreamJob:
    """Ingest each event exactly once, unmodified, partitioned by app and event date.

    Each batch is deduplicated against a small set of stored candidates. This handles both arbitrarily late
    redeliveries and replayed batches without keeping event ids in the state store.
    """
    spark = events.sparkSession
    append_batch = with_materialized_batch(
        spark,
        lambda batch_df, row_count, _: append_new_events(batch_df, folder, row_count),
    )
    return StreamJob(
        start(events, folder, append_batch, interval),
        lambda: read_event_table(spark, folder),
    )


def keep_holdouts(
    events: DataFrame, rule: PurchaseRule, folder: str, interval: str | None = None
) -> StreamJob:
    """Maintain the ``holdouts`` table: each active user's latest purchase and number of training items.

    State has one entry per user-item pair and one per user, so a user's history is never held in a single value.
    """
    purchases = find_purchases(events, rule).select(*PAIR_KEYS, "ts")
    distinct_pairs = deduplicate_rows(purchases.select(PAIR_KEYS)).withColumn(
        "is_new_item", lit(True)
    )
    holdouts = (
        purchases.withColumn("is_new_item", lit(False))
        .unionByName(distinct_pairs, allowMissingColumns=True)
        .groupBy("user_id")
        .agg(
            F.max(struct("ts", "item_id")).alias("last"),
            count_if("is_new_item").alias("items"),
        )
        .filter(col("items") >= MIN_ITEMS)
        .selectExpr("user_id", "last.item_id", "last.ts", "items - 1 AS train_items")
    )
    return start_upsert_stream(holdouts, folder, "holdouts", ["user_id"], interval)


def keep_properties(
    events: DataFrame, app_name: str, folder: str, interval: str | None = None
) -> StreamJob:
    """Maintain the ``properties`` table: one row per entity and currently set key. Edits may arrive out of order.

    The ``edits`` table retains unsets and deletes as tombstones, so a late, older ``$set`` cannot restore a property.
    """
    spark = events.sparkSession
    edits = KeyedTable(
        spark,
        posixpath.join(folder, "edits"),
        EDIT_SCHEMA,
        EDIT_KEYS,
        lookup_keys=ENTITY_KEYS,
    )
    properties = KeyedTable(
        spark,
        posixpath.join(folder, "properties"),
        PROPERTIES_SCHEMA,
        [*ENTITY_KEYS, "name"],
    )

    def apply_edits(batch_df: DataFrame, row_count: int, _: int) -> None:
        edits.upsert(batch_df)
        entity_edits = join_entities(
            edits.read_around(batch_df),
            batch_df.select(ENTITY_KEYS).distinct(),
            "left_semi",
            row_count,
        )
        properties.upsert(
            flag_live_keys(entity_edits, row_count), delete_if="NOT is_live"
        )

    changes = get_latest_edits(find_events(events, app_name))
    return StreamJob(
        start(changes, folder, with_materialized_batch(spark, apply_edits), interval),
        properties.read,
    )
