"""The event landing table, partitioned by app and event date, with each file sorted by ingestion time."""

from __future__ import annotations

import posixpath
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, expr, lit, sha2, to_date, when

from tacitrec.core import files
from tacitrec.core.frames import small_table
from tacitrec.core.joins import join_lookup
from tacitrec.functions.times import timestamp_literal
from tacitrec.operators.events import find_events
from tacitrec.sources import schemas
from tacitrec.sources.clustered import clustered_writer, build_pushdown_filter

EVENT_PARTITION_COLUMNS = ["app", "event_date"]

# The directory name Spark uses for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def app_partition_value(app_name: Column) -> Column:
    """Return an app's partition value: its name if that is a simple lowercase identifier, otherwise its SHA-256.

    App names can be arbitrary text. No two names share a partition, even on a case-insensitive file system.
    """
    hashed = concat(lit("sha256-"), sha2(app_name, 256))
    return when(app_name.rlike(r"\A[a-z][a-z0-9_]{0,63}\z"), app_name).otherwise(hashed)


def read_event_table(spark: SparkSession, folder: str) -> DataFrame:
    """Read all stored events, including the ``app`` and ``event_date`` partition columns."""
    return _read(spark, folder, _events_path(folder))


def lookup_events(
    spark: SparkSession,
    folder: str,
    app_name: str,
    *,
    start: datetime | str | None = None,
    until: datetime | str | None = None,
    **filters: object,
) -> DataFrame:
    """Run :func:`find_events` on the stored table, listing only this app's partitions and pruning them by date."""
    if app_name is None:
        raise ValueError("an app name is required")
    (app,) = (
        small_table(spark, [{"name": app_name}], "name string")
        .select(app_partition_value(col("name")))
        .first()
    )
    events = _read(spark, folder, posixpath.join(_events_path(folder), f"app={app}"))
    if start is not None:
        events = events.filter(
            col("event_date") >= timestamp_literal(start).cast("date")
        )
    if until is not None:
        events = events.filter(
            col("event_date")
            <= (timestamp_literal(until) - expr("INTERVAL 1 MICROSECOND")).cast("date")
        )
    return find_events(events, app_name, start=start, until=until, **filters).drop(
        *EVENT_PARTITION_COLUMNS
    )


def append_new_events(
    events: DataFrame, folder: str, max_rows: int | None = None
) -> None:
    """Deduplicate events by id and append those not yet stored. ``max_rows`` is a known upper bound on their count."""
    with_partitions = _with_partition_columns(events)
    new_events = with_partitions.dropDuplicates(["event_id"])
    if files.exists(events.sparkSession, _events_path(folder)):
        row_count = events.count() if max_rows is None else max_rows
        stored_ids = join_lookup(
            find_duplicate_candidates(events, folder),
            events,
            "event_id",
            "left_semi",
            lookup_rows=row_count,
        )
        new_events = new_events.join(stored_ids, "event_id", "left_anti")
    clustered_writer(new_events, "stored_minute", EVENT_PARTITION_COLUMNS).parquet(
        _events_path(folder), mode="append"
    )


def find_duplicate_candidates(events: DataFrame, folder: str) -> DataFrame:
    """Return the stored event ids that ``events`` could duplicate.

    A redelivered event is an exact duplicate, so it has the same app, date and ingestion minute. Even late events have
    a recent ingestion time, so little of their old partitions is scanned. Collects one row per partition to the driver.
    """
    spark = events.sparkSession
    with_partitions = _with_partition_columns(events)
    partitions = with_partitions.select(
        [
            coalesce(col(name).cast("string"), lit(_NULL_PARTITION))
            for name in EVENT_PARTITION_COLUMNS
        ]
    )
    paths = (
        posixpath.join(_events_path(folder), f"app={app}", f"event_date={day}")
        for app, day in partitions.distinct().collect()
    )
    if not (existing_paths := [path for path in paths if files.exists(spark, path)]):
        return small_table(spark, [], "event_id bigint")
    stored_events = spark.read.schema("event_id bigint, stored_minute int").parquet(
        *existing_paths
    )
    return stored_events.filter(
        build_pushdown_filter("stored_minute", with_partitions)
    ).select("event_id")


def _with_partition_columns(events: DataFrame) -> DataFrame:
    minute = expr(
        "coalesce(try_cast(timestampdiff(MINUTE, TIMESTAMP_NTZ '1970-01-01', creation_time) AS int), 0)"
    )
    layout_cols = {
        "app": app_partition_value(col("app_name")),
        "event_date": to_date("event_time"),
        "stored_minute": minute,
    }
    return events.withColumns(layout_cols)


def _events_path(folder: str) -> str:
    return posixpath.join(folder, "events")


def _read(spark: SparkSession, folder: str, path: str) -> DataFrame:
    schema = f"{schemas.EVENTS_SCHEMA}, app string, event_date date"
    if not files.exists(spark, path):
        return small_table(spark, [], schema)
    return (
        spark.read.schema(schema).option("basePath", _events_path(folder)).parquet(path)
    )
