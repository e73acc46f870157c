"""CLI command handlers. Each reads its inputs, runs one job, and optionally returns a report to display."""

from __future__ import annotations

from argparse import Namespace
from collections.abc import Callable
from dataclasses import replace
from functools import partial
from itertools import product
from pkgutil import resolve_name

from pyspark.sql import DataFrame, SparkSession

from tacitrec.cli.options import (
    DATASET_OPTIONS,
    FILTER_OPTIONS,
    PURCHASE_OPTIONS,
    SAMPLING_OPTIONS,
    MODEL_SHAPE_OPTIONS,
    STREAMING_OPTIONS,
    TRAINING_OPTIONS,
    apply_cli_overrides,
)
from tacitrec.model.network import USER
from tacitrec.model.weights import Model
from tacitrec.operators import ranking
from tacitrec.operators.approximate import recommend_approximately
from tacitrec.operators.events import PurchaseRule, find_purchases
from tacitrec.operators.throughput import WARM_UP_STEPS, rates_by_mark
from tacitrec.plans import (
    dataset,
    evaluation,
    preparation,
    run_records,
    serving,
    training,
)
from tacitrec.plans.benchmark import BENCHMARK, run_benchmark, run_load_test
from tacitrec.plans.epochs import TrainingSettings
from tacitrec.sources import run_log, schemas
from tacitrec.sources.event_table import lookup_events
from tacitrec.sources.model_store import ModelStore
from tacitrec.sources.tables import (
    read_validated_parquet,
    read_array_parquet,
    read_stream,
)
from tacitrec.sources.text_files import read_lines
from tacitrec.sources.versions import replace_table
from tacitrec.streaming import events as event_streams
from tacitrec.streaming import runs as run_streams
from tacitrec.streaming import serving as serving_streams

CommandHandler = Callable[[SparkSession, Namespace], DataFrame | None]

COMMANDS: dict[CommandHandler, tuple[str, ...]] = {}


def command(*option_names: str) -> Callable[[CommandHandler], CommandHandler]:
    """Register the decorated function as a subcommand of the same name, with the given options."""

    def register(handler: CommandHandler) -> CommandHandler:
        COMMANDS[handler] = option_names
        return handler

    return register


@command(*PURCHASE_OPTIONS, "--output")
def prepare_events(spark: SparkSession, options: Namespace) -> None:
    """Convert an app's purchase events into indexed, split ratings."""
    preparation.prepare_event_ratings(
        _read_events(spark, options), options.app, options.event_name, options.output
    )


@command("--files", "--min-ratings", "--output")
def prepare_files(spark: SparkSession, options: Namespace) -> None:
    """Convert ratings CSV files into indexed, split ratings, unless the output already contains them."""
    load_lines = partial(read_lines, spark, *options.files)
    preparation.prepare_file_ratings(
        spark, load_lines, options.output, options.min_ratings
    )


@command("--ratings", "--dataset", "--metadata", *DATASET_OPTIONS, *SAMPLING_OPTIONS)
def write_dataset(spark: SparkSession, options: Namespace) -> None:
    """Write sampled, shuffled training cycles and evaluation lists as sharded batches."""
    settings = apply_cli_overrides(dataset.DatasetSettings(), options)
    dataset.write_dataset(
        preparation.read_ratings(spark, options.ratings),
        options.dataset,
        options.metadata,
        settings,
    )


@command(
    "--ratings",
    "--model-folder",
    *MODEL_SHAPE_OPTIONS,
    *TRAINING_OPTIONS,
    *SAMPLING_OPTIONS,
)
def train(spark: SparkSession, options: Namespace) -> DataFrame:
    """Train a model on ratings and publish it, resuming from the latest checkpoint if one exists."""
    ratings_df = preparation.read_ratings(spark, options.ratings)
    settings = apply_cli_overrides(TrainingSettings(), options)
    return training.train_on_ratings(
        ratings_df, options.model_folder, settings, dataset_name=options.ratings
    ).report()


@command(
    "--ratings",
    "--model-folder",
    "--try-factors",
    "--try-negatives",
    "--layers",
    *TRAINING_OPTIONS,
    "--seed",
)
def tune(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run a grid search over factor and negative sample counts, and publish only the best model."""
    base_settings = apply_cli_overrides(TrainingSettings(), options)
    param_grid = [
        replace(
            base_settings,
            shape=replace(base_settings.shape, factors=factors),
            negatives=negatives,
        )
        for factors, negatives in product(options.try_factors, options.try_negatives)
    ]
    ratings_df = preparation.read_ratings(spark, options.ratings)
    return training.publish_best(
        ratings_df, param_grid, options.model_folder, base_settings.seed
    )


@command("--records", "--record-size", "--lists", "--model-folder", *TRAINING_OPTIONS)
def replay(spark: SparkSession, options: Namespace) -> DataFrame:
    """Continue training the latest model on stored records, in the order they were written."""
    records_df = read_array_parquet(
        spark, options.records, schemas.TRAIN_RECORDS_SCHEMA
    )
    eval_df = read_array_parquet(spark, options.lists, schemas.EVAL_RECORDS_SCHEMA)
    model = _load_model(spark, options)
    settings = apply_cli_overrides(training.REPLAY_SETTINGS, options)
    return training.replay_records(
        model, records_df, eval_df, options.record_size, options.model_folder, settings
    ).report()


@command(
    "--dataset",
    "--metadata",
    "--model-folder",
    *MODEL_SHAPE_OPTIONS,
    *TRAINING_OPTIONS,
    "--seed",
)
def train_offline(spark: SparkSession, options: Namespace) -> DataFrame:
    """Train a model on an offline dataset and publish it."""
    offline_dataset = dataset.Dataset.open(spark, options.dataset, options.metadata)
    settings = apply_cli_overrides(training.RECORD_SETTINGS, options)
    return training.train_on_dataset(
        offline_dataset, options.model_folder, settings
    ).report()


@command("--ratings", "--model-folder", *TRAINING_OPTIONS, *SAMPLING_OPTIONS)
def fine_tune(spark: SparkSession, options: Namespace) -> DataFrame:
    """Fine-tune the latest model and publish the result as a new model."""
    ratings_df = preparation.read_ratings(spark, options.ratings)
    settings = apply_cli_overrides(training.FINE_TUNING, options)
    return training.fine_tune(
        _load_model(spark, options), ratings_df, options.model_folder, settings
    ).report()


@command(
    "--ratings",
    "--model-folder",
    *MODEL_SHAPE_OPTIONS,
    *TRAINING_OPTIONS,
    *SAMPLING_OPTIONS,
)
def benchmark(spark: SparkSession, options: Namespace) -> DataFrame:
    """Train the wide benchmark model and report its hit rate against the accepted range."""
    ratings_df = preparation.read_ratings(spark, options.ratings)
    return run_benchmark(
        ratings_df, options.model_folder, apply_cli_overrides(BENCHMARK, options)
    ).summary


@command("--size", "--model-folder", *MODEL_SHAPE_OPTIONS, *TRAINING_OPTIONS, "--seed")
def load_test(spark: SparkSession, options: Namespace) -> DataFrame:
    """Measure the training throughput on random batches."""
    num_users, num_items, num_batches = options.size
    return run_load_test(
        spark,
        num_users,
        num_items,
        options.model_folder,
        apply_cli_overrides(BENCHMARK, options),
        num_batches,
    )


@command("--tables", "--model-folder")
def publish(spark: SparkSession, options: Namespace) -> DataFrame:
    """Validate an externally trained model and save it to the model store."""
    store = ModelStore(spark, options.model_folder)
    store.save(Model.load(*map(spark.read.parquet, options.tables)))
    return models(spark, options)


@command("--model-folder")
def models(spark: SparkSession, options: Namespace) -> DataFrame:
    """List the models in the model store, newest first."""
    return (
        ModelStore(spark, options.model_folder)
        .registry()
        .orderBy("model_id", ascending=False)
    )


@command("--model-folder", "--lists")
def evaluate(spark: SparkSession, options: Namespace) -> DataFrame:
    """Evaluate the latest model on stored evaluation lists and append the results to the metric log."""
    eval_df = read_array_parquet(spark, options.lists, schemas.EVAL_RECORDS_SCHEMA)
    metric_log = run_log.metric_log(spark, run_log.log_folder(options.model_folder))
    return evaluation.evaluate_stored_lists(
        _load_model(spark, options), eval_df, metric_log
    )


@command("--requests", *PURCHASE_OPTIONS, "--model-folder", "--output")
def answer(spark: SparkSession, options: Namespace) -> None:
    """Serve a batch of requests with the latest model."""
    requests_df = read_validated_parquet(
        spark, options.requests, schemas.REQUESTS_SCHEMA
    )
    serving.serve_requests(
        requests_df,
        _read_purchases(spark, options),
        _load_model(spark, options),
        options.output,
    )


@command(
    *PURCHASE_OPTIONS, "--model-folder", "--subjects", "--num", "--recall", "--output"
)
def recommend(spark: SparkSession, options: Namespace) -> None:
    """Replace the output table with the top unpurchased items per user, or the top new buyers per item."""
    model = _load_model(spark, options)
    purchases_df = _read_purchases(spark, options)
    if options.recall is None:
        recommendations_df = ranking.recommend(
            model, purchases_df, options.subjects, options.num
        )
    elif options.subjects == USER:
        recommendations_df = recommend_approximately(
            model, purchases_df, options.num, options.recall
        )
    else:
        raise ValueError("the approximate search ranks items for users only")
    replace_table(recommendations_df, options.output)


@command(
    *PURCHASE_OPTIONS,
    "--requests",
    "--output",
    *MODEL_SHAPE_OPTIONS,
    *TRAINING_OPTIONS,
    *SAMPLING_OPTIONS,
)
def end_to_end(spark: SparkSession, options: Namespace) -> None:
    """Prepare ratings, train and publish a model, and serve requests in one run."""
    events_df = _read_events(spark, options)
    requests_df = read_validated_parquet(
        spark, options.requests, schemas.REQUESTS_SCHEMA
    )
    settings = apply_cli_overrides(TrainingSettings(), options)
    serving.recommend_from_events(
        events_df,
        requests_df,
        options.app,
        options.event_name,
        options.output,
        settings,
    )


@command("event_table", *PURCHASE_OPTIONS, "--output", *STREAMING_OPTIONS)
def stream_events(spark: SparkSession, options: Namespace) -> None:
    """Consume the event stream to ingest all apps' events, or to maintain one app's holdouts or properties."""
    start_stream = {
        "events": event_streams.land_events,
        "holdouts": partial(
            event_streams.keep_holdouts, rule=_build_purchase_rule(options)
        ),
        "properties": partial(event_streams.keep_properties, app_name=options.app),
    }[options.event_table]
    start_stream(
        _read_event_stream(spark, options),
        folder=options.output,
        interval=options.interval,
    ).finish()


@command("--landed", "--app", *FILTER_OPTIONS, "--output")
def lookup(spark: SparkSession, options: Namespace) -> DataFrame:
    """Look up ingested events, scanning only the partitions for the requested app and dates."""
    filter_names = (
        option.removeprefix("--").replace("-", "_") for option in FILTER_OPTIONS
    )
    events_df = lookup_events(
        spark,
        options.landed,
        options.app,
        **{name: getattr(options, name) for name in filter_names},
    )
    return replace_table(events_df, options.output)


@command(
    "--requests", *PURCHASE_OPTIONS, "--model-folder", "--output", *STREAMING_OPTIONS
)
def stream_answers(spark: SparkSession, options: Namespace) -> None:
    """Serve a request stream, excluding purchases seen so far in the event stream."""
    requests_df = read_stream(
        spark, options.requests, schemas.REQUESTS_SCHEMA, options.files_per_batch
    )
    events_df = _read_event_stream(spark, options)
    serving_streams.start_serving_stream_with_purchases(
        requests_df,
        events_df,
        _build_purchase_rule(options),
        _load_model(spark, options),
        options.output,
        options.interval,
    ).finish()


@command(*PURCHASE_OPTIONS, "--model-folder", "--num", "--output", *STREAMING_OPTIONS)
def stream_recommendations(spark: SparkSession, options: Namespace) -> None:
    """Replace each buyer's stored recommendations as their purchases stream in."""
    events_df = _read_event_stream(spark, options)
    model = _load_model(spark, options)
    serving_streams.start_recommendations_stream(
        events_df,
        _build_purchase_rule(options),
        model,
        options.output,
        options.num,
        options.interval,
    ).finish()


@command("run_table", "--reports", "--output", *STREAMING_OPTIONS)
def stream_runs(spark: SparkSession, options: Namespace) -> None:
    """Stream training run reports into a throughput, alerts or status table."""
    start_stream, schema = {
        "throughput": (run_streams.keep_throughput, schemas.RUN_STEPS_SCHEMA),
        "alerts": (run_streams.keep_alerts, schemas.RUN_METRICS_SCHEMA),
        "status": (run_streams.keep_status, schemas.RUN_UPDATES_SCHEMA),
    }[options.run_table]
    reports_df = read_stream(spark, options.reports, schema, options.files_per_batch)
    start_stream(reports_df, options.output, interval=options.interval).finish()


@command("report", "--model-folder")
def report(spark: SparkSession, options: Namespace) -> DataFrame:
    """Report on the training runs in a model folder, newest first."""
    report_df = run_records.build_run_report(
        spark, options.model_folder, options.report
    )
    return report_df.orderBy(report_df.columns[:2], ascending=[False, True])


@command("--reports", "--every-steps", "--every-seconds", "--warm-up-steps", "--output")
def throughput(spark: SparkSession, options: Namespace) -> DataFrame:
    """Compute each run's examples per second from its reported steps, every N steps or seconds."""
    steps_df = read_validated_parquet(spark, options.reports, schemas.RUN_STEPS_SCHEMA)
    warm_up_steps = (
        WARM_UP_STEPS if options.warm_up_steps is None else options.warm_up_steps
    )
    rates_df = rates_by_mark(
        steps_df,
        every_steps=options.every_steps,
        every_seconds=options.every_seconds,
        warm_up=warm_up_steps,
    )
    return replace_table(rates_df, options.output)


@command("--files", "--output")
def clean_logs(spark: SparkSession, options: Namespace) -> None:
    """Extract one normalized compliance log per run from console output in directories named like run_id=7."""
    run_records.write_clean_logs(read_lines(spark, *options.files), options.output)


@command("name", "--data-dir", "--output")
def query(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run one of the ticket shop's queries and store its result."""
    query_fn = resolve_name(f"tacitrec.queries.{options.name}")
    return replace_table(query_fn(spark, options.data_dir), options.output)


def _read_events(spark: SparkSession, options: Namespace) -> DataFrame:
    return read_validated_parquet(spark, options.events, schemas.EVENTS_SCHEMA)


def _read_event_stream(spark: SparkSession, options: Namespace) -> DataFrame:
    return read_stream(
        spark, options.events, schemas.EVENTS_SCHEMA, options.files_per_batch
    )


def _build_purchase_rule(options: Namespace) -> PurchaseRule:
    return PurchaseRule(options.app, options.event_name)


def _read_purchases(spark: SparkSession, options: Namespace) -> DataFrame:
    return find_purchases(_read_events(spark, options), _build_purchase_rule(options))


def _load_model(spark: SparkSession, options: Namespace) -> Model:
    return ModelStore(spark, options.model_folder).load()
