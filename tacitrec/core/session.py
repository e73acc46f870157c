"""Spark session setup, configurable resource limits and concurrent job execution."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from dataclasses import dataclass, fields
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Training and streaming rerun the same small plans, so keep plan construction cheap and cache generated code.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}

ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
_SMALL_BATCH_BYTES = 1 << 21

# Acts as a reference count: a session appears once per job currently using small Arrow batches.
_small_batch_sessions: list[SparkSession] = []
_small_batch_lock = threading.Lock()


def build_session(
    app_name: str = "tacitrec",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the value passed to ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**SESSION_DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark runs in local mode, with all tasks in a single process."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


@dataclass(frozen=True)
class ResourceLimits:
    """Size limits that bound memory use. They affect the choice of execution plan but never the result.

    Each is read from the session config ``spark.tacitrec.<name>``.

    Attributes:
        broadcast_values: maximum number of numeric values in a broadcast table or model.
        group_rows: maximum number of rows per key sent to one task; larger groups are split.
        block_rows: length of a collected list, and side length of a scoring tile.
    """

    broadcast_values: int = 1 << 24
    group_rows: int = 1 << 20
    block_rows: int = 1 << 12

    @classmethod
    def of(cls, spark: SparkSession) -> ResourceLimits:
        """Read the limits from the session config, falling back to the defaults."""
        return cls(
            *(
                int(spark.conf.get(f"spark.tacitrec.{f.name}", str(f.default)))
                for f in fields(cls)
            )
        )


@contextmanager
def small_arrow_batches(spark: SparkSession) -> Iterator[None]:
    """Temporarily lower the Arrow batch size unless the session sets its own limit. Safe for concurrent jobs.

    Spark's default suits narrow rows. With long array columns, each Python worker of a task would use up to 64 MB.
    """
    with _small_batch_lock:
        should_override = (
            spark in _small_batch_sessions
            or spark.conf.get(ARROW_BATCH_BYTES, None) is None
        )
        if should_override:
            spark.conf.set(ARROW_BATCH_BYTES, _SMALL_BATCH_BYTES)
            _small_batch_sessions.append(spark)
    try:
        yield
    finally:
        if should_override:
            with _small_batch_lock:
                _small_batch_sessions.remove(spark)
                if spark not in _small_batch_sessions:
                    spark.conf.unset(ARROW_BATCH_BYTES)


@contextmanager
def background(
    spark: SparkSession, at_once: int | None = None
) -> Iterator[Callable[..., Future]]:
    """Yield a ``submit(job, *args)`` function that runs Spark actions in a thread pool; wait for all jobs on exit."""
    with ThreadPoolExecutor(at_once) as pool:
        yield lambda job, *args: pool.submit(
            copy_context().run, inheritable_thread_target(spark)(job), *args
        )


def run_concurrently(
    spark: SparkSession, *jobs: Callable[[], Any], at_once: int | None = None
) -> list[Any]:
    """Run independent Spark actions concurrently, at most ``at_once`` at a time, and return their results in order."""
    if len(jobs) == 1:
        return [jobs[0]()]
    with background(spark, at_once) as submit:
        futures = [submit(job) for job in jobs]
    return [future.result() for future in futures]
