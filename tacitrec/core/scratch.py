"""Intermediate tables in the shared folder that ``spark.checkpoint.dir`` names.

Writing a result there cuts its lineage and lets it outlive any executor. The write also counts the
rows, which later steps need to decide what may be broadcast. All of it is removed when the application ends.
"""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tacitrec.core.files import ManagedDirectory, qualify_path
from tacitrec.core.session import is_local_mode

# Spark's default limit on the number of buckets per table.
_MAX_BUCKETS = 100_000

_workspaces: dict[tuple[str, str], ManagedDirectory] = {}
_workspace_lock = threading.Lock()
_current_scope: ContextVar[ManagedDirectory | None] = ContextVar(
    "scratch_scope", default=None
)


def _get_scratch_root(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not checkpoint_dir and not is_local_mode(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return checkpoint_dir or tempfile.gettempdir()


def _get_or_create_workspace(spark: SparkSession) -> ManagedDirectory:
    scratch_root = _get_scratch_root(spark)
    key = spark.sparkContext.applicationId, scratch_root
    with _workspace_lock:
        if key not in _workspaces:
            _workspaces[key] = ManagedDirectory(spark, scratch_root, "tacitrec")
            _workspaces[key].remove_at_exit()
        return _workspaces[key]


def create_scratch_dir(spark: SparkSession, purpose: str) -> ManagedDirectory:
    """Create a scratch directory under the current scope, or under the application's workspace if there is none."""
    return ManagedDirectory(
        spark, (_current_scope.get() or _get_or_create_workspace(spark)).path, purpose
    )


@contextmanager
def scratch_group(spark: SparkSession, purpose: str) -> Iterator[ManagedDirectory]:
    """Nest the scratch directories created in this context under one parent so they can be deleted together."""
    group_dir = create_scratch_dir(spark, purpose)
    token = _current_scope.set(group_dir)
    try:
        yield group_dir
    finally:
        _current_scope.reset(token)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete this context's scratch directories on exit so they do not accumulate in long-running applications."""
    with scratch_group(spark, "scope") as scope_dir:
        try:
            yield
        finally:
            scope_dir.remove()


@dataclass(frozen=True)
class StagedTable:
    """A table written to scratch storage, with the metrics collected during the write."""

    table: DataFrame
    rows: int
    measures: dict[str, Any]
    folder: ManagedDirectory


def stage_table(
    table: DataFrame, purpose: str, partition_by: Sequence[str] = (), **metrics: str
) -> StagedTable:
    """Materialize a table to scratch storage, evaluating the SQL aggregates in ``metrics`` in the same pass."""
    spark = table.sparkSession
    directory = create_scratch_dir(spark, purpose)
    observation = Observation()
    aggregates = [
        F.expr(f"{expr} AS `{name}`")
        for name, expr in {"rows": "count(*)", **metrics}.items()
    ]
    table.observe(observation, *aggregates).write.parquet(
        directory.path, partitionBy=list(partition_by) or None
    )
    stats = dict(observation.get)
    return StagedTable(
        spark.read.schema(table.schema).parquet(directory.path),
        stats.pop("rows"),
        stats,
        directory,
    )


def stage_bucketed_table(
    table: DataFrame, purpose: str, bucket_col: str, num_buckets: int
) -> StagedTable:
    """Stage a table bucketed by ``bucket_col`` so that repeated aggregations on that column avoid a shuffle.

    Each task writes one file per bucket it has rows for, so each input partition should contain few distinct keys.
    """
    spark = table.sparkSession
    directory = create_scratch_dir(spark, purpose)
    table_name = f"tacitrec_{uuid.uuid4().hex}"
    # Bucketing requires a catalog table. The DataFrame keeps its bucketing and files after the table is dropped.
    writer = table.write.bucketBy(min(num_buckets, _MAX_BUCKETS), bucket_col)
    writer.saveAsTable(table_name, "parquet", path=qualify_path(spark, directory.path))
    try:
        bucketed_df = spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")
    return StagedTable(bucketed_df, bucketed_df.count(), {}, directory)
