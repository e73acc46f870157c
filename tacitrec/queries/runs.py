"""Queries on training run logs and metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import posexplode

from tacitrec.operators import runs
from tacitrec.operators.marks import parse_marks, time_to_target
from tacitrec.operators.throughput import rates_by_mark, compute_windowed_throughput
from tacitrec.plans import run_records
from tacitrec.queries import shop
from tacitrec.sources.metric_log import MetricLog
from tacitrec.sources.tables import read_table


def write_metric_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the numeric metrics to a JSON-lines log, and read it back."""
    log = MetricLog(spark, shop.output_folder(spark))
    log.append_reported(read_table(spark, data_dir, "run_metrics"))
    return log.read().withColumnRenamed("timestamp", "logged_text")


def write_run_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each run's metadata record, and return one row per typed parameter in the written records."""
    run_info = run_records.write_run_records(
        read_table(spark, data_dir, "run_updates"), shop.output_folder(spark)
    )
    value_columns = [
        f"entry.{value_type}_value"
        for value_type in ("string", "long", "float", "bool")
    ]
    parameters = run_info.select(
        "run_id", posexplode("run_parameters").alias("place", "entry")
    )
    return parameters.selectExpr(
        "run_id", "entry.name", "place + 1 AS position", *value_columns
    )


def parse_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the compliance log entries in the runs' console output into columns."""
    return run_records.extract_marks(read_table(spark, data_dir, "run_log_lines")).marks


def rewrite_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a normalized compliance log for each run, and return its lines."""
    return run_records.write_clean_logs(
        read_table(spark, data_dir, "run_log_lines"), shop.output_folder(spark)
    )


def logged_time_to_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's time to target accuracy from its compliance log entries."""
    return time_to_target(parse_marks(read_table(spark, data_dir, "run_log_lines")))


def step_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's current and average examples per second, every 100 steps after warm-up."""
    return rates_by_mark(
        read_table(spark, data_dir, "run_steps"), every_steps=runs.LOG_EVERY_STEPS
    ).drop("finished_at")


def timed_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's current and average examples per second, every five seconds after warm-up."""
    return rates_by_mark(read_table(spark, data_dir, "run_steps"), every_seconds=5)


def minute_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's examples per second in one-minute windows of stored steps, to backfill streaming output."""
    return compute_windowed_throughput(
        read_table(spark, data_dir, "run_steps")
    ).withColumnRenamed("window_start", "minute_start")


def epoch_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each epoch's mean training loss and end-of-epoch evaluation metrics."""
    return runs.summarize_epochs(
        read_table(spark, data_dir, "run_steps"),
        read_table(spark, data_dir, "run_metrics"),
    )


def run_final_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's final loss, evaluation metrics, finish time and average throughput."""
    return runs.final_stats(
        read_table(spark, data_dir, "run_steps"),
        read_table(spark, data_dir, "run_metrics"),
    )


def first_epoch_over_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the first epoch at which each run met its hit-rate threshold for early stopping."""
    return runs.early_stops(
        read_table(spark, data_dir, "run_updates"),
        read_table(spark, data_dir, "run_metrics"),
    )


def benchmark_band_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the hit rates of each benchmark's successful runs with the accepted range."""
    return runs.judge_benchmarks(
        read_table(spark, data_dir, "run_updates"),
        read_table(spark, data_dir, "run_metrics"),
    )
