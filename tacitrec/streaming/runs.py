"""Streaming jobs that maintain the throughput, alert and status tables for training runs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnotnull, struct

from tacitrec.core.arrivals import deduplicate_rows
from tacitrec.operators.runs import FAILURE, HR, TARGET_HIT_RATE, filter_numeric_metrics
from tacitrec.operators.throughput import compute_windowed_throughput
from tacitrec.streaming.runner import StreamJob, start_upsert_stream


def keep_throughput(
    steps: DataFrame, folder: str, seconds: int = 60, interval: str | None = None
) -> StreamJob:
    """Upsert examples per second for each run and window into ``throughput``; late data updates earlier windows."""
    return start_upsert_stream(
        compute_windowed_throughput(steps, seconds),
        folder,
        "throughput",
        ["run_id", "window_start"],
        interval,
    )


def keep_alerts(
    metrics: DataFrame,
    folder: str,
    target: float = TARGET_HIT_RATE,
    interval: str | None = None,
) -> StreamJob:
    """Upsert each run's first evaluation, by step, that reached the target hit rate into ``alerts``."""
    hit_rates = filter_numeric_metrics(
        metrics.filter((col("name") == HR) & isnotnull("global_step"))
    )
    alerts = (
        hit_rates.filter(col("value") >= target)
        .groupBy("run_id")
        .agg(
            F.min(struct("global_step", "logged_at", "metric_id", "value")).alias(
                "first"
            )
        )
        .selectExpr(
            "run_id", "first.global_step", "first.value AS hr", "first.logged_at"
        )
    )
    return start_upsert_stream(alerts, folder, "alerts", ["run_id"], interval)


def keep_status(
    updates: DataFrame, folder: str, interval: str | None = None
) -> StreamJob:
    """Upsert each run's latest status, start time and failure count into ``status``."""
    runs = (
        deduplicate_rows(updates.drop("params", "dataset_name"))
        .groupBy("run_id")
        .agg(
            F.max(struct("updated_at", "update_id", "status", "test_id")).alias(
                "latest"
            ),
            F.min("updated_at").alias("started_at"),
            count_if(col("status") == FAILURE).alias("failures"),
        )
        .select(
            "run_id",
            "latest.status",
            "latest.updated_at",
            "latest.test_id",
            "started_at",
            "failures",
        )
    )
    return start_upsert_stream(runs, folder, "status", ["run_id"], interval)
