"""Helpers for building small test DataFrames and models."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import datetime, timedelta

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tacitrec.core.frames import small_table
from tacitrec.model.network import ModelShape
from tacitrec.model.weights import LAYERS, Model
from tacitrec.sources import schemas

SMALL_SHAPE = ModelShape(factors=2, layers=(4, 3, 2))

# Offsets added to a model's indexes to produce its raw IDs.
USER_BASE, ITEM_BASE = 100, 500


def at_minute(minute: float) -> datetime:
    """Return the timestamp ``minute`` minutes after 2025-01-01 00:00."""
    return datetime(2025, 1, 1) + timedelta(minutes=minute)


def table(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Create a DataFrame from tuples, filling missing trailing columns with nulls."""
    columns = StructType.fromDDL(schema).fieldNames()
    return small_table(
        spark, [dict(zip(columns, row, strict=False)) for row in rows], schema
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as a sorted list of tuples, with nulls first."""
    rows = [tuple(row) for row in df.select(*columns or ["*"]).collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def measure_shuffle_bytes(spark: SparkSession, job: Callable[[], object]) -> int:
    """Run a job and return its total shuffle write size in bytes."""
    context = spark.sparkContext
    job_group = uuid.uuid4().hex
    context.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        job()
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    context._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = context.statusTracker()
    store = context._jsc.sc().statusStore()
    stages = {
        stage
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job_id).stageIds
    }
    return sum(
        store.lastStageAttempt(stage).shuffleWriteBytes()
        for stage in stages
        if tracker.getStageInfo(stage)
    )


def make_event(event_id: int, minute: float = 0, **overrides: object) -> dict:
    """Build an event by applying ``overrides`` to a default ticket purchase of item 1 by user 1."""
    defaults = {
        "app_name": "tickets",
        "event": "purchased-event",
        "entity_type": "user",
        "entity_id": "User-1",
        "target_entity_type": "item",
        "target_entity_id": "Event-1",
    }
    return {
        "event_id": event_id,
        "event_time": at_minute(minute),
        "creation_time": at_minute(minute),
        **defaults,
        **overrides,
    }


def make_purchase(event_id: int, user_id: int, item_id: int, minute: float = 0) -> dict:
    """Build a purchase event for the given user and item."""
    return make_event(
        event_id,
        minute,
        entity_id=f"User-{user_id}",
        target_entity_id=f"Event-{item_id}",
    )


def edit(
    event_id: int,
    minute: float,
    event_type: str,
    entity_id: str,
    properties: Mapping | None = None,
) -> dict:
    """Build an event that sets, unsets or deletes properties."""
    return make_event(
        event_id, minute, event=event_type, entity_id=entity_id, properties=properties
    )


def event_table(spark: SparkSession, events: Iterable[Mapping]) -> DataFrame:
    """Create a DataFrame from event records."""
    return small_table(spark, events, schemas.EVENTS_SCHEMA)


def make_random_weights(
    users: int, items: int, shape: ModelShape = SMALL_SHAPE, seed: int = 0
) -> dict[str, np.ndarray]:
    """Generate a matrix of normally distributed weights for each tensor."""
    sizes = {"user": (users, shape.width), "item": (items, shape.width)}
    for layer, (inputs, outputs) in enumerate(shape.kernel_shapes, 1):
        sizes |= {f"kernel_{layer}": (inputs, outputs), f"bias_{layer}": (1, outputs)}
    rng = np.random.default_rng(seed)
    return {name: rng.normal(size=size) for name, size in sizes.items()}


def make_model_tables(
    spark: SparkSession, weights: Mapping[str, np.ndarray], exclude: Sequence[int] = ()
) -> list:
    """Build user, item and layer tables from ``weights``, omitting the user and item indexes in ``exclude``."""

    def make_embeddings(name: str, id_offset: int) -> DataFrame:
        rows = [
            (id_offset + ix, ix, vec)
            for ix, vec in enumerate(weights[name].tolist())
            if ix not in exclude
        ]
        return table(
            spark, rows, f"{name}_id bigint, {name}_ix bigint, vec array<double>"
        )

    layer_numbers = range(1, len(weights) // 2)
    layers = [
        (n, weights[f"kernel_{n}"].tolist(), weights[f"bias_{n}"][0].tolist())
        for n in layer_numbers
    ]
    return [
        make_embeddings("user", USER_BASE),
        make_embeddings("item", ITEM_BASE),
        table(spark, layers, LAYERS),
    ]


def make_model(
    spark: SparkSession, weights: Mapping[str, np.ndarray], exclude: Sequence[int] = ()
) -> Model:
    """Load a model from the tables built by :func:`make_model_tables`."""
    return Model.load(*make_model_tables(spark, weights, exclude))
