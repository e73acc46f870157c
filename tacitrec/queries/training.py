"""Queries that train, tune and publish models."""

from __future__ import annotations

import posixpath
from functools import partial

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import FeatureHasher, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import get, lit

from tacitrec.core.frames import small_table
from tacitrec.core.session import background
from tacitrec.model.gradients import compute_dense_gradients
from tacitrec.model.initial import draw_weights
from tacitrec.model.network import ModelShape
from tacitrec.model.optimizer import Penalties, UpdateRule
from tacitrec.model.weights import Model, explode_weights
from tacitrec.operators.events import PAIR_KEYS
from tacitrec.operators.ranking import recommend
from tacitrec.operators.records import StoredCycles, extract_examples
from tacitrec.plans import full_batch, preparation, run_records, training
from tacitrec.plans.benchmark import BENCHMARK_ADAM, FIXED_EPOCHS, run_benchmark
from tacitrec.plans.dataset import DatasetSettings, InputMetadata, write_dataset
from tacitrec.plans.epochs import TrainingSettings
from tacitrec.queries import shop
from tacitrec.sources.model_store import ModelStore
from tacitrec.sources.tables import read_table

EXACT_UPDATE_RULE = UpdateRule(BENCHMARK_ADAM)
L2_UPDATE_RULE = UpdateRule(
    BENCHMARK_ADAM, Penalties(vectors=0.000001, hidden_layers=(0.001, 0.001, 0.001))
)


def _stored_model_and_cycles(
    spark: SparkSession, data_dir: str
) -> tuple[Model, StoredCycles]:
    with background(spark) as submit:
        model_future = submit(shop.stored_model, spark, data_dir)
        cycles = StoredCycles.of(
            shop.read_stored_records(spark, data_dir), shop.RECORD_SIZE
        )
    return model_future.result(), cycles


def initial_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a new model's initial weights and their initialization bounds for the prepared users and items."""
    weights = draw_weights(
        *training.build_index_maps(shop.ratings(spark, data_dir)), ModelShape()
    )
    return explode_weights(weights, "bound", weight="vec")


def loss_gradients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the gradient of the mean loss over all stored examples for every weight of the deployed model."""
    examples = extract_examples(
        shop.read_stored_records(spark, data_dir), shop.RECORD_SIZE
    )
    return explode_weights(
        compute_dense_gradients(shop.stored_model(spark, data_dir), examples),
        gradient="gradient",
    )


def adam_training_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deployed model's weights after one full-batch Adam step per stored cycle."""
    trainer = full_batch.train_one_pass(
        *_stored_model_and_cycles(spark, data_dir), EXACT_UPDATE_RULE
    )
    return explode_weights(trainer.state(["vec"]), weight="vec")


def l2_penalized_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loss and penalty per full-batch Adam step, with L2 regularization on embeddings and hidden layers."""
    model, cycles = _stored_model_and_cycles(spark, data_dir)
    history = full_batch.run_passes(
        model, cycles, L2_UPDATE_RULE, shop.output_folder(spark)
    )
    return (
        small_table(spark, history, full_batch.STEP_REPORT_SCHEMA)
        .drop("resumed")
        .withColumnRenamed("global_step", "step")
    )


def resume_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train for one pass over the cycles, resume in a new run for a second pass, and return the step history."""
    (model, cycles), output_dir = _stored_model_and_cycles(
        spark, data_dir
    ), shop.output_folder(spark)
    full_batch.run_passes(model, cycles, EXACT_UPDATE_RULE, output_dir, passes=1)
    history = full_batch.run_passes(
        model, cycles, EXACT_UPDATE_RULE, output_dir, passes=2
    )
    return small_table(spark, history, full_batch.STEP_REPORT_SCHEMA).drop(
        "examples", "penalty_after"
    )


def train_and_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and publish a new model on the ticket purchases, and return one row of metrics per epoch."""
    ratings = shop.ratings(spark, data_dir)
    return training.train_on_ratings(
        ratings, shop.output_folder(spark), dataset_name=shop.TICKETS.app_name
    ).report()


def train_with_compliance_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model and return its parsed compliance log entries: hyperparameters, evaluations and timestamps."""
    output_dir = shop.output_folder(spark)
    run = training.train_on_ratings(
        shop.ratings(spark, data_dir), output_dir, dataset_name=shop.TICKETS.app_name
    )
    log_entries = run_records.write_compliance_log(spark, output_dir, run.run_id)
    return log_entries.selectExpr(
        "tag",
        "int(occurrence) AS occurrence",
        "line_no",
        "double(time_text) AS seconds",
        "value",
    )


def train_with_metric_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the deployed model on the stored records, one update per minibatch, and return one row per logged step."""
    records = shop.read_stored_records(spark, data_dir)
    eval_lists = shop.read_stored_lists(spark, data_dir)
    output_dir = shop.output_folder(spark)
    run = training.replay_records(
        shop.stored_model(spark, data_dir),
        records,
        eval_lists,
        shop.RECORD_SIZE,
        output_dir,
    )
    steps = run_records.read_logged_steps(spark, output_dir, run.run_id).drop(
        "run_id", "finished_at"
    )
    return steps.withColumnsRenamed({"epoch": "cycle", "batch_size": "examples"})


def tune_and_publish_best(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid-search two model sizes and two negative sampling ratios on the same evaluation lists, and publish the best."""
    grid = [
        TrainingSettings(ModelShape(factors), negatives=negatives)
        for factors in (8, 64)
        for negatives in (4, 8)
    ]
    return training.publish_best(
        shop.ratings(spark, data_dir), grid, shop.output_folder(spark)
    )


def train_and_rank_holdouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a new model and return each user's top 10 items, flagging the one held out from training."""
    ratings = shop.ratings(spark, data_dir)
    model = training.train_on_ratings(ratings, shop.output_folder(spark)).model()
    top_items = recommend(model, ratings.positives)
    flagged = top_items.join(
        ratings.users.selectExpr(*PAIR_KEYS, "true AS is_holdout"), PAIR_KEYS, "left"
    )
    return flagged.selectExpr(*top_items.columns, "is_holdout <=> true AS is_holdout")


def train_from_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a new model using only the stored records, and return its weights."""
    records = shop.read_stored_records(spark, data_dir)
    eval_lists = shop.read_stored_lists(spark, data_dir)
    metadata = InputMetadata(
        *shop.read_stored_vector_tables(spark, data_dir), shop.RECORD_SIZE
    )
    run = training.train_on_records(
        records, eval_lists, metadata, shop.output_folder(spark)
    )
    return explode_weights(run.model().weights(), weight="vec")


def train_from_written_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a three-cycle offline dataset, train using only its files, and return one row per epoch."""
    output_dir = shop.output_folder(spark)
    dataset_dir, metadata_path, model_dir = (
        posixpath.join(output_dir, name) for name in ("data", "meta.json", "model")
    )
    dataset = write_dataset(
        shop.ratings(spark, data_dir),
        dataset_dir,
        metadata_path,
        DatasetSettings(cycles=3),
    )
    return training.train_on_dataset(dataset, model_dir).report()


def train_from_rating_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preprocess the ratings files, train and publish a model on them, and return one row per epoch."""
    read_lines = partial(read_table, spark, data_dir, "rating_lines")
    ratings = preparation.prepare_file_ratings(
        spark, read_lines, shop.output_folder(spark)
    )
    return training.train_on_ratings(
        ratings, shop.output_folder(spark), dataset_name="rating files"
    ).report()


def fine_tune_stored_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deployed model's weights before and after two epochs of fine-tuning on the newer purchases."""
    base_model = shop.stored_model(spark, data_dir)
    tuned_model = training.fine_tune(
        base_model, shop.ratings(spark, data_dir), shop.output_folder(spark)
    ).model()
    joined = (
        base_model.weights()
        .withColumnRenamed("vec", "stored")
        .join(tuned_model.weights(), ["tensor", "row_no"])
    )
    return explode_weights(joined, stored="stored", weight="vec")


def accuracy_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the wide benchmark model and report its hit rate (with the accepted range), loss and throughput."""
    return run_benchmark(
        shop.ratings(spark, data_dir), shop.output_folder(spark)
    ).summary


def fixed_epoch_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the wide benchmark model for seven epochs without early stopping, so that runs are comparable."""
    ratings = shop.ratings(spark, data_dir)
    return run_benchmark(
        ratings, shop.output_folder(spark), FIXED_EPOCHS, test_id="fixed-epochs"
    ).epochs()


def publish_stored_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the deployed model to a model store, reload it, and describe each of its tensors."""
    store = ModelStore(spark, shop.output_folder(spark))
    store.save(shop.stored_model(spark, data_dir), ["logit", "score"])
    entry = store.latest()
    metadata = {
        "status": entry.status,
        "predict_columns": ",".join(entry.predict_columns),
        "model_id": entry.model_id,
    }
    return (
        store.load(entry)
        .describe()
        .withColumns({name: lit(value) for name, value in metadata.items()})
    )


def fit_and_save_user_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a custom Spark ML pipeline on the ticket events, save it, and predict with the saved model.

    The pipeline predicts whether an item event is a purchase, using the item, channel and hour as features.
    """
    item_events_sql = f"""
        SELECT DISTINCT event_id, target_entity_id, channel, string(hour(event_time)) AS hour,
               double(event = '{shop.TICKETS.event_name}') AS label
        FROM __THIS__ WHERE target_entity_type = 'item'"""
    hasher = FeatureHasher(
        inputCols=["target_entity_id", "channel", "hour"],
        outputCol="features",
        numFeatures=1 << 14,
    )
    pipeline = Pipeline(
        stages=[SQLTransformer(statement=item_events_sql), hasher, NaiveBayes()]
    )
    store = ModelStore(spark, shop.output_folder(spark))
    predictions = training.fit_on_app_events(
        shop.events(spark, data_dir),
        shop.TICKETS.app_name,
        pipeline,
        ["prediction", "probability"],
        store,
    )
    purchase_probability = get(vector_to_array("probability"), 1).alias(
        "purchase_probability"
    )
    return predictions.select("event_id", "prediction", purchase_probability)
