"""Queries that read a table as a stream, process all available data, and return the streaming job's output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from tacitrec.queries import shop
from tacitrec.sources.purchase_links import PurchaseLinks
from tacitrec.sources.tables import stream_table
from tacitrec.streaming import events, runs, serving


def _event_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "app_events")


def ingest_event_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the event stream by app and date, and count each day's events and those stored over 24 hours late."""
    ingested_df = events.land_events(
        _event_stream(spark, data_dir), shop.output_folder(spark)
    ).finish()
    return ingested_df.groupBy("app_name", "event_date").agg(
        count("*").alias("events"),
        expr("count_if(creation_time - event_time > INTERVAL 24 HOURS) AS late_events"),
        F.min("event_id").alias("first_event_id"),
        F.max("event_id").alias("last_event_id"),
    )


def stream_user_holdouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each ticket buyer's held-out purchase and training item count from the event stream."""
    return events.keep_holdouts(
        _event_stream(spark, data_dir), shop.TICKETS, shop.output_folder(spark)
    ).finish()


def stream_entity_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the ticket app's user and item properties from updates that may arrive out of order."""
    app_name = shop.TICKETS.app_name
    return events.keep_properties(
        _event_stream(spark, data_dir), app_name, shop.output_folder(spark)
    ).finish()


def stream_recommendation_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh each buyer's top ten recommendations whenever they purchase a new item."""
    model = shop.stored_model(spark, data_dir)
    out_dir = shop.output_folder(spark)
    return serving.start_recommendations_stream(
        _event_stream(spark, data_dir), shop.TICKETS, model, out_dir
    ).finish()


def serve_request_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve each request in the stream once, using the deployed model and the stored purchases."""
    requests = stream_table(spark, data_dir, "rec_requests")
    model = shop.stored_model(spark, data_dir)
    purchase_links = PurchaseLinks(spark, shop.output_folder(spark))
    purchase_links.add(shop.read_purchases(spark, data_dir))
    return serving.start_serving_stream(
        requests, purchase_links, model, shop.output_folder(spark)
    ).finish()


def serve_with_live_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve the request stream, excluding user-item pairs already seen in the purchase stream."""
    requests = stream_table(spark, data_dir, "rec_requests")
    model = shop.stored_model(spark, data_dir)
    job = serving.start_serving_stream_with_purchases(
        requests,
        _event_stream(spark, data_dir),
        shop.TICKETS,
        model,
        shop.output_folder(spark),
    )
    return job.finish()


def stream_throughput_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's examples per second in one-minute windows over the stream of completed steps."""
    job = runs.keep_throughput(
        stream_table(spark, data_dir, "run_steps"), shop.output_folder(spark)
    )
    return job.finish().withColumnRenamed("window_start", "minute_start")


def stream_threshold_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each run's first evaluation in the metric stream that reached the target hit rate."""
    return runs.keep_alerts(
        stream_table(spark, data_dir, "run_metrics"), shop.output_folder(spark)
    ).finish()


def stream_run_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each run's latest status from a stream that may contain late or duplicate updates."""
    return runs.keep_status(
        stream_table(spark, data_dir, "run_updates"), shop.output_folder(spark)
    ).finish()
