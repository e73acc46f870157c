"""Queries on the event store and on other sources of interactions."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tacitrec.functions.times import timestamp_literal
from tacitrec.operators import events as event_store
from tacitrec.operators.events import PAIR_KEYS, PurchaseRule
from tacitrec.operators.properties import aggregate_entities, aggregate_properties
from tacitrec.operators.ratings import get_user_holdouts
from tacitrec.plans import preparation
from tacitrec.queries import shop
from tacitrec.sources import schemas
from tacitrec.sources.event_table import append_new_events, lookup_events
from tacitrec.sources.tables import read_validated_parquet, read_table, table_path
from tacitrec.sources.versions import replace_table

FEBRUARY = {"start": "2025-02-01", "until": "2025-03-01"}
SECOND_LOAD_START = "2025-03-01"

_PURCHASE_FILTERS = {
    "event_names": ["purchased-event"],
    "entity_type": "user",
    "target_entity_type": "item",
}
LOOKUPS = {
    "day": {"app_name": "tickets", "start": "2025-02-14", "until": "2025-02-15"},
    "period": {
        "app_name": "snacks",
        "channel": "mobile",
        "start": "2025-01-30 18:00",
        "until": "2025-03-02 06:00",
    },
    "entity": {"app_name": "tickets", "entity_id": "User-7", **_PURCHASE_FILTERS},
    "target": {
        "app_name": "snacks",
        "target_entity_id": "Event-1",
        **_PURCHASE_FILTERS,
    },
}


def find_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return February's deduplicated ticket purchases and views on the mobile channel, with their prices."""
    matching_events = event_store.find_events(
        shop.events(spark, data_dir),
        shop.TICKETS.app_name,
        channel="mobile",
        entity_type="user",
        event_names=["purchased-event", "viewed-event"],
        target_entity_type="item",
        **FEBRUARY,
    )
    columns = [
        "event_id",
        "event",
        "entity_id",
        "target_entity_id",
        "event_time",
        "creation_time",
    ]
    return matching_events.select(
        *columns, col("properties")["price"].alias("price")
    ).distinct()


def lookup_landed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all events into a table partitioned by app and day, then query it by day, period, entity and target."""
    folder = shop.output_folder(spark)
    append_new_events(shop.events(spark, data_dir), folder)
    columns = (
        "event_id",
        "app_name",
        "channel",
        "event",
        "entity_id",
        "target_entity_id",
        "event_time",
        "creation_time",
    )
    lookup_results = (
        lookup_events(spark, folder, **filters).select(
            lit(name).alias("lookup"), *columns
        )
        for name, filters in LOOKUPS.items()
    )
    return reduce(DataFrame.union, lookup_results)


def app_event_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event count and two sample events for each app."""
    return event_store.preview_apps(shop.events(spark, data_dir))


def fold_item_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current properties of the ticket items that have both a category and a price."""
    item_events = event_store.find_events(
        shop.events(spark, data_dir), shop.TICKETS.app_name, entity_type="item"
    )
    return aggregate_properties(item_events, shop.REQUIRED_PROPERTIES).drop(
        "entity_type"
    )


def fold_user_properties_in_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each ticket user's profile from February's property updates only."""
    user_events = event_store.find_events(
        shop.events(spark, data_dir),
        shop.TICKETS.app_name,
        entity_type="user",
        **FEBRUARY,
    )
    return aggregate_entities(user_events, ["city", "tier"]).select(
        "entity_id",
        "property_count",
        "properties.city",
        "properties.tier",
        "last_updated",
    )


def rejected_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine ticket purchases with missing or malformed ids so they can be fixed upstream."""
    rejected = event_store.find_malformed_purchases(
        shop.events(spark, data_dir), shop.TICKETS
    )
    return replace_table(rejected, shop.output_folder(spark))


def merge_new_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each pair's latest purchase ingested before March, upsert the rest, and label each row's change type."""
    purchases = shop.read_purchases(spark, data_dir)
    in_first_load = col("creation_time") < timestamp_literal(SECOND_LOAD_START)
    table = preparation.open_latest_purchases(spark, shop.output_folder(spark))
    preparation.merge_purchases(table, purchases.filter(in_first_load))
    changes = preparation.merge_purchases(table, purchases.filter(~in_first_load))
    return (
        table.read()
        .join(changes.select(*PAIR_KEYS, "change"), PAIR_KEYS, "left")
        .fillna({"change": "kept"})
    )


def entity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact user, item and pair counts per app, with the maximum items per user and users per item."""
    return event_store.count_entities(
        shop.read_purchases(spark, data_dir, PurchaseRule(app_name=None))
    )


def approx_entity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct user, item and pair counts per app, to size a model before preparing any data."""
    return event_store.estimate_entity_counts(
        shop.read_purchases(spark, data_dir, PurchaseRule(app_name=None))
    )


def prepare_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build densely indexed ticket ratings, one row per user-item pair, holding out each user's last purchase."""
    events = read_validated_parquet(
        spark, table_path(data_dir, "app_events"), schemas.EVENTS_SCHEMA
    )
    rule = shop.TICKETS
    return preparation.prepare_event_ratings(
        events, rule.app_name, rule.event_name, shop.output_folder(spark)
    ).table


def prepare_rating_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse, index, split and cache the ratings files, keeping users with at least 20 valid lines."""
    read_lines = partial(read_table, spark, data_dir, "rating_lines")
    return preparation.prepare_file_ratings(
        spark, read_lines, shop.output_folder(spark)
    ).table


def order_history_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the leave-one-out holdouts for the order history: the last part that each customer ordered."""
    line_items = read_table(spark, data_dir, "lineitem")
    order_lines = line_items.join(
        read_table(spark, data_dir, "orders"), col("l_orderkey") == col("o_orderkey")
    )
    return get_user_holdouts(
        order_lines.selectExpr(
            "o_custkey AS user_id", "l_partkey AS item_id", "o_orderdate AS ts"
        )
    )
