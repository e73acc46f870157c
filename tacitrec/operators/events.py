"""Query the event store and extract purchase events."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    isnotnull,
    isnull,
    nullif,
    struct,
    when,
    xxhash64,
)

from tacitrec.functions.ids import parse_id, is_valid_id
from tacitrec.functions.times import timestamp_literal

PAIR_KEYS = ["user_id", "item_id"]

# HyperLogLog sketches with 2^15 registers have about 0.5% relative error and are exact for small counts.
_SKETCH_BITS = 15


class _Absent:
    """Sentinel type for :data:`ABSENT`."""


ABSENT = _Absent()
"""Filter value that matches null, selecting the default channel or events without a target."""


def find_events(
    events: DataFrame,
    app_name: str,
    *,
    channel: str | _Absent | None = None,
    start: datetime | str | None = None,
    until: datetime | str | None = None,
    entity_type: str | None = None,
    entity_id: str | None = None,
    event_names: Sequence[str] | None = None,
    target_entity_type: str | _Absent | None = None,
    target_entity_id: str | _Absent | None = None,
) -> DataFrame:
    """Return an app's events that exactly match all of the given filters.

    ``start`` (inclusive) and ``until`` (exclusive) apply to the event time. All filters are pushed down to the scan.
    Redelivered rows are kept, so callers that count events should select the columns they need and deduplicate first.
    """
    if app_name is None:
        raise ValueError("an app name is required")
    equality_filters = {
        "app_name": app_name,
        "channel": channel,
        "entity_type": entity_type,
        "entity_id": entity_id,
        "target_entity_type": target_entity_type,
        "target_entity_id": target_entity_id,
    }
    for column, value in equality_filters.items():
        if value is not None:
            events = events.filter(
                isnull(column) if value is ABSENT else col(column) == value
            )
    if event_names is not None:
        events = events.filter(col("event").isin(list(event_names)))
    if start is not None:
        events = events.filter(col("event_time") >= timestamp_literal(start))
    if until is not None:
        events = events.filter(col("event_time") < timestamp_literal(until))
    return events


def preview_apps(events: DataFrame) -> DataFrame:
    """Return each app's row count, distinct event count and up to two sample event ids."""
    rows_per_event = events.groupBy("app_name", "event_id").count()
    min_id = F.min("event_id")
    max_id = F.max("event_id")
    return rows_per_event.groupBy("app_name").agg(
        F.sum("count").alias("stored_rows"),
        count("*").alias("events"),
        min_id.alias("sample_a"),
        nullif(max_id, min_id).alias("sample_b"),
    )


@dataclass(frozen=True)
class PurchaseRule:
    """Defines which events count as purchases. Applies to all apps if ``app_name`` is None."""

    app_name: str | None
    event_name: str = "purchased-event"
    user_prefix: str = "User-"
    item_prefix: str = "Event-"

    def matches(self) -> Column:
        """Return a predicate that matches purchase events without validating their ids."""
        predicate = expr("entity_type = 'user' AND target_entity_type = 'item'") & (
            col("event") == self.event_name
        )
        return (
            predicate
            if self.app_name is None
            else predicate & (col("app_name") == self.app_name)
        )


def find_purchases(events: DataFrame, rule: PurchaseRule) -> DataFrame:
    """Return purchases with valid ids, including duplicates. Supports streaming DataFrames."""
    has_valid_ids = is_valid_id("entity_id", rule.user_prefix) & is_valid_id(
        "target_entity_id", rule.item_prefix
    )
    return events.filter(rule.matches() & has_valid_ids).select(
        parse_id("entity_id", rule.user_prefix).alias("user_id"),
        parse_id("target_entity_id", rule.item_prefix).alias("item_id"),
        col("event_time").alias("ts"),
        "event_id",
        "creation_time",
        "app_name",
    )


def find_malformed_purchases(events: DataFrame, rule: PurchaseRule) -> DataFrame:
    """Return the distinct events that :func:`find_purchases` rejects for invalid ids, with the first failure reason."""
    reason = (
        when(~is_valid_id("entity_id", rule.user_prefix).eqNullSafe(True), "bad_user")
        .when(isnull("target_entity_id"), "missing_item")
        .when(~is_valid_id("target_entity_id", rule.item_prefix), "bad_item")
    )
    checked = events.filter(rule.matches()).select(
        "event_id", "entity_id", "target_entity_id", reason.alias("reason")
    )
    return checked.filter(isnotnull("reason")).distinct()


def count_entities(purchases: DataFrame) -> DataFrame:
    """Count each app's distinct users, items and pairs, and its maximum items per user and users per item."""
    pairs = purchases.select("app_name", *PAIR_KEYS).distinct()
    unpivoted = pairs.selectExpr(
        "app_name", "stack(2, true, user_id, false, item_id) AS (is_user, id)"
    )
    pairs_per_entity = unpivoted.groupBy("app_name", "is_user", "id").count()
    return pairs_per_entity.groupBy("app_name").agg(
        expr("count_if(is_user) AS users"),
        expr("count_if(NOT is_user) AS items"),
        expr("sum(count) FILTER (WHERE is_user) AS pairs"),
        expr("max(count) FILTER (WHERE is_user) AS most_items_per_user"),
        expr("max(count) FILTER (WHERE NOT is_user) AS most_users_per_item"),
    )


def estimate_entity_counts(purchases: DataFrame) -> DataFrame:
    """Count each app's purchase rows and estimate its distinct users, items and pairs. Only sketches are shuffled."""

    def approx_distinct(column: Column | str) -> Column:
        return hll_sketch_estimate(hll_sketch_agg(column, _SKETCH_BITS))

    return purchases.groupBy("app_name").agg(
        count("*").alias("purchase_rows"),
        approx_distinct("user_id").alias("users"),
        approx_distinct("item_id").alias("items"),
        approx_distinct(xxhash64(*PAIR_KEYS)).alias("pairs"),
    )


def get_purchase_changes(current: DataFrame, purchases: DataFrame) -> DataFrame:
    """Return the rows to upsert from ``purchases`` into a table of the latest purchase per user-item pair.

    The latest purchase has the greatest ``(ts, event_id)``. ``change`` marks each pair as inserted or updated.
    """
    version = struct("ts", "event_id")
    incoming = purchases.groupBy(*PAIR_KEYS).agg(F.max(version).alias("arrived"))
    is_new = isnull("stored")
    return (
        incoming.join(
            current.select(*PAIR_KEYS, version.alias("stored")), PAIR_KEYS, "left"
        )
        .filter(is_new | (col("arrived") > col("stored")))
        .withColumn("change", when(is_new, "inserted").otherwise("updated"))
        .select(*PAIR_KEYS, "arrived.event_id", "arrived.ts", "change")
    )
