"""Training jobs. Each logs its run, can resume after an interruption, and publishes its model to the model store."""

from __future__ import annotations

import posixpath
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, replace
from functools import partial
from itertools import accumulate

from pyspark.ml import Estimator, Pipeline
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tacitrec.core import files
from tacitrec.core.frames import small_table
from tacitrec.core.numbering import add_row_index
from tacitrec.core.partitions import repartition_for_expansion
from tacitrec.core.scratch import StagedTable, stage_table
from tacitrec.core.session import run_concurrently
from tacitrec.functions.draws import random_key
from tacitrec.model.initial import draw_weights
from tacitrec.model.network import ITEM, USER
from tacitrec.model.optimizer import Adam, UpdateRule
from tacitrec.model.weights import Model, ModelSize, EmbeddingTable
from tacitrec.operators.evaluation import stage_lists
from tacitrec.operators.events import PAIR_KEYS, find_events
from tacitrec.operators.negatives import NegativeSampler, create_negative_sampler
from tacitrec.operators.positives import PositivePages
from tacitrec.operators.ratings import Ratings
from tacitrec.operators.records import StoredCycles, filter_complete_lists
from tacitrec.operators.sampling import (
    LIST_LENGTH,
    sample_eval_lists,
    epoch_size,
    shuffled_epochs,
)
from tacitrec.plans.dataset import Dataset, InputMetadata
from tacitrec.plans.epochs import (
    EPOCH_REPORT,
    TrainingData,
    TrainingSettings,
    final_statistics,
    run_epochs,
)
from tacitrec.sources.checkpoints import recipe_digest
from tacitrec.sources.model_store import Entry, ModelStore
from tacitrec.sources.run_log import RunLog

# There are few stored cycles, so use a smaller batch size and a higher learning rate.
RECORD_SETTINGS = TrainingSettings(
    hr_threshold=None, batch_size=256, block_batches=512, rule=UpdateRule(Adam(0.015))
)
FINE_TUNING = TrainingSettings(
    epochs=2, hr_threshold=None, rule=UpdateRule(Adam(0.002))
)
REPLAY_SETTINGS = TrainingSettings(
    hr_threshold=None, in_order=True, rule=UpdateRule(Adam(0.00001))
)

COMPARISON_SCHEMA = "factors int, negatives int, weights bigint, examples bigint, epochs int, hr double, ndcg double, published boolean"


@dataclass(frozen=True)
class TrainingResult:
    """The model store entry and per-epoch metrics of a completed training run."""

    store: ModelStore
    entry: Entry
    history: list[dict]

    def model(self) -> Model:
        """Load the published model."""
        return self.store.load(self.entry)

    def report(self, schema: str = EPOCH_REPORT) -> DataFrame:
        """Return one row per epoch, by default with its example count, losses, hit rate and NDCG."""
        return small_table(self.store.spark, self.history, schema)

    @property
    def run_id(self) -> int:
        """The run's id in the model folder's logs."""
        return int(self.entry.tags["run_id"])


def build_index_maps(ratings: Ratings) -> tuple[EmbeddingTable, EmbeddingTable]:
    """Build the user and item embedding tables for these ratings, with id-to-index mappings but no vectors yet."""
    return (
        EmbeddingTable(USER, ratings.user_map, ratings.user_count, is_dense=True),
        EmbeddingTable(ITEM, ratings.items, ratings.item_count, is_dense=True),
    )


def train_on_ratings(
    ratings: Ratings,
    model_folder: str,
    settings: TrainingSettings = TrainingSettings(),
    dataset_name: str | None = None,
    test_id: str | None = None,
) -> TrainingResult:
    """Train a new model, resampling negatives each epoch and evaluating on holdout lists that are sampled once."""
    with settings.open_log(
        ratings.table.sparkSession, model_folder, dataset_name, test_id
    ) as log:
        sampler = create_negative_sampler(PositivePages.of(ratings), settings.strategy)
        eval_lists = _sample_holdout_lists(sampler, ratings, settings.seed)
        data = _build_sampled_training_data(
            sampler, settings, eval_lists, {"ratings": ratings.fingerprint}
        )
        model, history = _train_new(
            *build_index_maps(ratings), data, settings, model_folder, log
        )
        return _publish(
            model, history, model_folder, log, recipe=_run_digest(ratings, settings)
        )


def publish_best(
    ratings: Ratings,
    candidates: Sequence[TrainingSettings],
    model_folder: str,
    seed: int = 0,
    parallelism: int = 4,
) -> DataFrame:
    """Train a model per candidate configuration, evaluate all on the same lists, and publish only the best.

    Each candidate is logged as a separate run, and up to ``parallelism`` train concurrently. Models are ranked by
    final hit rate, then NDCG; ties go to fewer factors, then fewer negatives. Return one row per model, or an empty
    DataFrame if there are no positives or no candidates.
    """
    spark, (users, items) = ratings.table.sparkSession, build_index_maps(ratings)
    candidates = list(
        dict.fromkeys(replace(settings, seed=seed) for settings in candidates)
    )
    pages = PositivePages.of(ratings)
    if not pages.positive_count or not candidates:
        return small_table(spark, [], COMPARISON_SCHEMA)
    eval_lists = stage_lists(
        _sample_holdout_lists(create_negative_sampler(pages), ratings, seed), users.rows
    )

    def train_candidate(
        settings: TrainingSettings,
    ) -> tuple[dict, Callable[[], TrainingResult]]:
        with settings.open_log(spark, model_folder) as log:
            identity = {
                "ratings": ratings.fingerprint,
                "candidate": _run_digest(ratings, settings),
            }
            data = _build_sampled_training_data(
                create_negative_sampler(pages, settings.strategy),
                settings,
                eval_lists,
                identity,
            )
            model, history = _train_new(users, items, data, settings, model_folder, log)
        sizes = {
            "factors": settings.shape.factors,
            "negatives": settings.negatives,
            "weights": model.size.weights,
        }
        publish = partial(
            _publish,
            model,
            history,
            model_folder,
            log,
            recipe=_run_digest(ratings, settings),
        )
        return {**history[-1], **sizes, "epochs": len(history)}, publish

    def ranking_key(row: dict) -> tuple:
        return row["hr"] or 0.0, row["ndcg"] or 0.0, -row["factors"], -row["negatives"]

    runs = run_concurrently(
        spark,
        *[partial(train_candidate, settings) for settings in candidates],
        at_once=parallelism,
    )
    eval_lists.folder.remove()
    best_row, publish = max(runs, key=lambda run: ranking_key(run[0]))
    publish()
    return small_table(
        spark,
        [{**row, "published": row is best_row} for row, _ in runs],
        COMPARISON_SCHEMA,
    )


def load_or_train(
    ratings: Ratings, model_folder: str, settings: TrainingSettings = TrainingSettings()
) -> Model:
    """Load the latest published model if it was trained with the same ratings and settings, else train a new one."""
    store = ModelStore(ratings.table.sparkSession, model_folder)
    entry = store.latest()
    if entry is not None and entry.tags.get("recipe") == _run_digest(ratings, settings):
        return store.load(entry)
    return train_on_ratings(ratings, model_folder, settings).model()


def train_on_records(
    records: DataFrame,
    eval_lists: DataFrame | StagedTable | None,
    metadata: InputMetadata,
    model_folder: str,
    settings: TrainingSettings = RECORD_SETTINGS,
) -> TrainingResult:
    """Train a new model on pre-batched records, one epoch per stored cycle, and evaluate on stored lists, if any.

    Nothing is resampled, and the cycle count rather than ``settings.epochs`` sets the number of epochs. Incomplete
    records are skipped and counted in the metric ``skipped_records``.
    """
    users, items = metadata.users, metadata.items
    with settings.open_log(records.sparkSession, model_folder) as log:
        shuffle_key = random_key(settings.seed, "order", "record_id", "pos")
        data = _build_stored_training_data(
            records, eval_lists, metadata, shuffle_key, settings.in_order, log
        )
        return _publish(
            *_train_new(users, items, data, settings, model_folder, log),
            model_folder,
            log,
        )


def replay_records(
    model: Model,
    records: DataFrame,
    eval_lists: DataFrame | None,
    record_size: int,
    model_folder: str,
    settings: TrainingSettings = REPLAY_SETTINGS,
) -> TrainingResult:
    """Continue training a model on pre-batched records, reading each cycle's valid examples in write order.

    Training is deterministic: the same model and records always give the same loss at every step.
    """
    settings = replace(settings, shape=model.network.shape)
    with settings.open_log(model.spark, model_folder) as log:
        metadata = InputMetadata(model.users, model.items, record_size)
        data = _build_stored_training_data(
            records, eval_lists, metadata, col("record_id"), True, log
        )
        data = replace(data, identity={**data.identity, "model": model.fingerprint()})
        trainer, history = run_epochs(
            model.weights(), model.size, data, settings, model_folder, log
        )
        return _publish(
            trainer.model(model.users, model.items), history, model_folder, log
        )


def train_on_dataset(
    dataset: Dataset, model_folder: str, settings: TrainingSettings = RECORD_SETTINGS
) -> TrainingResult:
    """Train a new model on the cycles of an offline dataset, and evaluate on its evaluation lists."""
    metadata = dataset.input_metadata()
    eval_lists = stage_lists(
        filter_complete_lists(dataset.eval_lists()), metadata.users.rows
    )
    result = train_on_records(
        dataset.records(), eval_lists, metadata, model_folder, settings
    )
    eval_lists.folder.remove()
    return result


def fine_tune(
    model: Model,
    ratings: Ratings,
    model_folder: str,
    settings: TrainingSettings = FINE_TUNING,
) -> TrainingResult:
    """Fine-tune a model on the training positives with known ids, and publish it with its original indexes.

    Positives with unknown ids are counted in the metric ``skipped_positives``. Negatives come from the model's items.
    """
    settings = replace(settings, shape=model.network.shape)
    with settings.open_log(model.spark, model_folder) as log:
        dense_model, fingerprint = run_concurrently(
            model.spark, model.densely_indexed, model.fingerprint
        )
        pages = get_known_positives(dense_model, ratings)
        log.record_metrics(
            {"skipped_positives": ratings.positive_count - pages.positive_count}
        )
        identity = {"ratings": ratings.fingerprint, "model": fingerprint}
        data = _build_sampled_training_data(
            create_negative_sampler(pages, settings.strategy), settings, None, identity
        )
        trainer, history = run_epochs(
            dense_model.weights(), dense_model.size, data, settings, model_folder, log
        )
        tuned = trainer.model(dense_model.users, dense_model.items)
        tuned = replace(
            tuned,
            users=tuned.users.indexed_like(model.users),
            items=tuned.items.indexed_like(model.items),
        )
        return _publish(tuned, history, model_folder, log)


def fit_on_app_events(
    events: DataFrame,
    app_name: str,
    estimator: Estimator,
    predict_columns: Sequence[str],
    store: ModelStore,
) -> DataFrame:
    """Fit a Spark ML estimator on all of an app's events, save the model, and score them with the saved model."""
    app_events = find_events(events, app_name)
    if app_events.isEmpty():
        raise ValueError(f"the app {app_name!r} has no events to fit on")
    pipeline = (
        estimator if isinstance(estimator, Pipeline) else Pipeline(stages=[estimator])
    )
    return store.predict(
        store.save(pipeline.fit(app_events), predict_columns), app_events, ["event_id"]
    )


def get_known_positives(dense_model: Model, ratings: Ratings) -> PositivePages:
    """Return the training positives whose user and item are in a densely indexed model, mapped to its indexes."""
    positives = dense_model.index_pairs(ratings.positives.select(PAIR_KEYS))
    return PositivePages.build(
        positives,
        dense_model.users.rows,
        dense_model.items.rows,
        ratings.most_positives,
    )


def _sample_holdout_lists(
    sampler: NegativeSampler, ratings: Ratings, seed: int
) -> DataFrame:
    return sample_eval_lists(sampler, ratings.holdouts, seed).selectExpr(
        "user_ix AS list_id", "user_ix", "item_ixs"
    )


def _build_stored_training_data(
    records: DataFrame,
    eval_lists: DataFrame | StagedTable | None,
    metadata: InputMetadata,
    sort_key: Column,
    use_row_numbers: bool,
    log: RunLog,
) -> TrainingData:
    """Build one epoch per cycle from the examples with known indexes, ordered by the integer ``sort_key``.

    With ``use_row_numbers``, positions count from 0 and ties keep write order, which requires a global sort.
    Otherwise ``sort_key`` itself is the position, which is sufficient for block training.
    """
    users, items = metadata.users, metadata.items
    cycles = StoredCycles.of(records, metadata.record_size)
    log.record_metrics({"skipped_records": cycles.skipped_records})
    if use_row_numbers:
        known_df = items.with_ids(
            users.with_ids(cycles.examples, "left_semi"), "left_semi"
        )
        valid_df = add_row_index(
            known_df,
            ["cycle", sort_key, "record_id", "pos", "user_ix", "item_ix", "label"],
            "number",
        ).table
    else:
        valid_df = stage_table(
            items.only_known(users.only_known(cycles.examples)), "examples"
        ).table
    cycle_sizes = dict(sorted(valid_df.groupBy("cycle").count().collect()))
    cycle_offsets = dict(
        zip(cycle_sizes, accumulate(cycle_sizes.values(), initial=0), strict=False)
    )

    def get_cycle_examples(cycle: int) -> DataFrame:
        position = col("number") - cycle_offsets[cycle] if use_row_numbers else sort_key
        return valid_df.filter(f"cycle = {cycle}").withColumn("position", position)

    if isinstance(eval_lists, DataFrame):
        eval_lists = repartition_for_expansion(
            filter_complete_lists(eval_lists), ["list_id"], users.rows * LIST_LENGTH
        )
    identity = {"records": cycles.fingerprint, "users": users.rows, "items": items.rows}
    return TrainingData(cycle_sizes, get_cycle_examples, eval_lists, identity)


def _build_sampled_training_data(
    sampler: NegativeSampler,
    settings: TrainingSettings,
    eval_lists: DataFrame | StagedTable | None,
    identity: dict,
) -> TrainingData:
    size = epoch_size(sampler.pages.positive_count, settings.negatives)
    return TrainingData(
        epoch_sizes=dict.fromkeys(range(settings.epochs if size else 0), size),
        examples=lambda epoch: shuffled_epochs(
            sampler, [epoch], settings.negatives, settings.seed
        ),
        eval_lists=eval_lists,
        identity=identity,
    )


def _train_new(
    users: EmbeddingTable,
    items: EmbeddingTable,
    data: TrainingData,
    settings: TrainingSettings,
    folder: str,
    log: RunLog,
) -> tuple[Model, list[dict]]:
    weights = draw_weights(users, items, settings.shape, settings.seed)
    size = ModelSize(settings.shape, users.rows, items.rows)
    trainer, history = run_epochs(weights, size, data, settings, folder, log)
    return trainer.model(users, items), history


def _run_digest(ratings: Ratings, settings: TrainingSettings) -> str:
    return recipe_digest({"ratings": ratings.fingerprint, **asdict(settings)})


def _publish(
    model: Model, history: list[dict], model_folder: str, log: RunLog, **tags: str
) -> TrainingResult:
    path = posixpath.join(model_folder, "statistics", f"{log.run_id}.json")
    files.write_json_lines(
        model.spark, path, [{"run_id": log.run_id, **final_statistics(history)}]
    )
    store = ModelStore(model.spark, model_folder)
    return TrainingResult(
        store, store.save(model, tags={"run_id": str(log.run_id), **tags}), history
    )
