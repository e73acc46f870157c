"""Summaries of the status, parameters, steps and metrics logged by training runs.

All operations are aggregations, so even a skewed run with a third of all rows is partially aggregated before the shuffle.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    expr,
    isnotnull,
    max_by,
    min_by,
    struct,
    when,
)

from tacitrec.core.joins import join_lookup
from tacitrec.core.scratch import stage_table
from tacitrec.functions.json_values import (
    json_number,
    extract_json_members,
    typed_members,
    cast_variant,
)
from tacitrec.functions.measures import finite_or_null, rate_per_second
from tacitrec.functions.times import format_iso_timestamp, seconds_between

RUNNING = "running"
SUCCESS = "success"
FAILURE = "failure"
HR, NDCG, LOSS = "HR", "NDCG", "loss"
LOG_EVERY_STEPS = 100


class Band(NamedTuple):
    """An inclusive range of accepted values."""

    low: float
    high: float


# The benchmark's target hit rate, and its accepted bands with and without early stopping.
TARGET_HIT_RATE = 0.635
EARLY_STOP_BAND = Band(0.63, 0.64)
FIXED_EPOCHS_BAND = Band(0.61, 0.64)


def get_current_runs(updates: DataFrame, *param_names: str) -> DataFrame:
    """Return each run's latest update, ``started_at`` and ``parameters`` (those named, or a list of all by default).

    ``parameters`` is null if the update's ``params`` is not a JSON object.
    """
    latest = F.max(
        struct("updated_at", "update_id", "status", "test_id", "dataset_name", "params")
    )
    runs = updates.groupBy("run_id").agg(
        latest.alias("latest"), F.min("updated_at").alias("started_at")
    )
    parsed_params = (
        extract_json_members("params", *param_names)
        if param_names
        else typed_members("params")
    )
    return runs.select("run_id", "started_at", "latest.*").withColumn(
        "parameters", parsed_params
    )


def run_records(updates: DataFrame) -> DataFrame:
    """Build one nested metadata record per run; ``run_parameters`` is null if the parameters cannot be parsed."""
    return get_current_runs(updates).select(
        "run_id",
        struct(col("dataset_name").alias("name")).alias("dataset"),
        "test_id",
        format_iso_timestamp("started_at").alias("run_date"),
        col("parameters").alias("run_parameters"),
    )


def deduplicate_step_reports(steps: DataFrame) -> DataFrame:
    """Keep the earliest report for each run and step."""
    earliest_values = [
        min_by(column, "finished_at").alias(column)
        for column in ("epoch", "batch_size", "loss")
    ]
    return steps.groupBy("run_id", "global_step").agg(
        *earliest_values, F.min("finished_at").alias("finished_at")
    )


def filter_numeric_metrics(metrics: DataFrame) -> DataFrame:
    """Parse ``value`` and keep only rows where it is a finite JSON number. Supports streaming DataFrames."""
    return metrics.withColumn("value", json_number("value")).filter(isnotnull("value"))


def get_latest_evaluations(metrics: DataFrame) -> DataFrame:
    """Return the latest numeric ``hr``, ``ndcg`` and ``eval_loss`` per run and step, or null if none was logged."""
    metric_columns = {HR: "hr", NDCG: "ndcg", LOSS: "eval_loss"}
    eval_metrics = filter_numeric_metrics(
        metrics.filter(col("name").isin(*metric_columns) & isnotnull("global_step"))
    )
    entry = struct("logged_at", "metric_id", "value")
    return eval_metrics.groupBy("run_id", "global_step").agg(
        *[
            F.max(when(col("name") == name, entry))["value"].alias(column)
            for name, column in metric_columns.items()
        ]
    )


def _at_last_step(metric: str) -> Column:
    return max_by(metric, when(isnotnull(metric), col("global_step")))


def summarize_epochs(steps: DataFrame, metrics: DataFrame) -> DataFrame:
    """Return the step count, mean finite loss and last-step evaluation metrics for each run and epoch."""
    epochs = (
        deduplicate_step_reports(steps)
        .groupBy("run_id", "epoch")
        .agg(
            count("*").alias("steps"),
            F.max("global_step").alias("last_step"),
            avg(finite_or_null(col("loss"))).alias("train_loss"),
        )
    )
    evaluations = get_latest_evaluations(metrics).withColumnRenamed(
        "global_step", "last_step"
    )
    return epochs.join(evaluations, ["run_id", "last_step"], "left").select(
        *epochs.columns, "hr", "ndcg", "eval_loss"
    )


def final_stats(
    steps: DataFrame, metrics: DataFrame, every: int = LOG_EVERY_STEPS
) -> DataFrame:
    """Return each run's last-epoch loss, latest evaluation, finish time and average throughput.

    Throughput is measured between the first and last logging steps. Logging steps are step 1 and multiples of ``every``.
    """
    is_log_step = expr(
        f"global_step = 1 OR (global_step > 0 AND global_step % {every} = 0)"
    )
    log_step = when(is_log_step, struct("global_step", "finished_at", "batch_size"))
    epochs = (
        deduplicate_step_reports(steps)
        .groupBy("run_id", "epoch")
        .agg(
            avg(finite_or_null(col("loss"))).alias("loss"),
            F.max("finished_at").alias("finish_time"),
            count_if(is_log_step).alias("marks"),
            F.min(log_step).alias("lowest"),
            F.max(log_step).alias("highest"),
        )
    )
    runs = epochs.groupBy("run_id").agg(
        max_by("loss", "epoch").alias("loss"),
        F.max("finish_time").alias("finish_time"),
        F.sum("marks").alias("marks"),
        F.min("lowest").alias("lowest"),
        F.max("highest").alias("highest"),
    )
    evaluations = (
        get_latest_evaluations(metrics)
        .groupBy("run_id")
        .agg(
            _at_last_step("eval_loss").alias("eval_loss"),
            _at_last_step("hr").alias("eval_hit_rate"),
        )
    )
    example_count = (
        col("highest.batch_size").cast("double") * every * (col("marks") - 1)
    )
    throughput = rate_per_second(
        example_count, seconds_between("lowest.finished_at", "highest.finished_at")
    )
    return runs.join(evaluations, "run_id", "left").select(
        "run_id",
        "loss",
        "eval_loss",
        "eval_hit_rate",
        "finish_time",
        throughput.alias("avg_exp_per_second"),
    )


def early_stops(updates: DataFrame, metrics: DataFrame) -> DataFrame:
    """Return each run's ``hr_threshold`` and the first evaluation that reaches it."""
    threshold = cast_variant("parameters.hr_threshold", "double").alias("threshold")
    runs = stage_table(
        get_current_runs(updates, "hr_threshold").select("run_id", threshold),
        "thresholds",
    )
    evaluations = get_latest_evaluations(metrics.filter(col("name") == HR)).select(
        "run_id", "global_step", "hr"
    )
    stop_steps = (
        join_lookup(evaluations, runs.table, "run_id", lookup_rows=runs.rows)
        .filter("hr >= threshold")
        .groupBy("run_id")
        .agg(
            F.min("global_step").alias("stop_step"),
            min_by("hr", "global_step").alias("stop_hr"),
        )
    )
    eval_counts = (
        join_lookup(evaluations, stop_steps, "run_id", "left", lookup_rows=runs.rows)
        .groupBy("run_id", "stop_step", "stop_hr")
        .agg(
            count("*").alias("evaluations"),
            expr("sum(bigint(global_step <= stop_step)) AS stop_evaluation"),
        )
    )
    return runs.table.join(eval_counts, "run_id", "left").selectExpr(
        "run_id",
        "threshold",
        "coalesce(evaluations, 0) AS evaluations",
        "stop_evaluation",
        "stop_step",
        "stop_hr",
    )


def judge_benchmarks(updates: DataFrame, metrics: DataFrame) -> DataFrame:
    """Count each benchmark's successful runs below, within and above their band, and average their final hit rates."""
    early_stopping = cast_variant("parameters.early_stopping", "boolean")
    low, high = (
        when(early_stopping, a).otherwise(b)
        for a, b in zip(EARLY_STOP_BAND, FIXED_EPOCHS_BAND, strict=True)
    )
    successful_runs = get_current_runs(updates, "early_stopping").filter(
        (col("status") == SUCCESS) & isnotnull("test_id")
    )
    hit_rates = get_latest_evaluations(metrics.filter(col("name") == HR))
    final_hit_rates = hit_rates.groupBy("run_id").agg(_at_last_step("hr").alias("hr"))
    return (
        successful_runs.select(
            "run_id", "test_id", low.alias("low"), high.alias("high")
        )
        .join(final_hit_rates, "run_id")
        .groupBy("test_id")
        .agg(
            count("*").alias("runs"),
            expr("count_if(hr < low) AS below_band"),
            expr("count_if(hr BETWEEN low AND high) AS in_band"),
            expr("count_if(hr > high) AS above_band"),
            avg("hr").alias("mean_hr"),
        )
    )
