"""Helpers for starting streaming queries that write to tables with ``foreachBatch``."""

from __future__ import annotations

import posixpath
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tacitrec.core.frames import schema_to_ddl
from tacitrec.core.scratch import scratch_scope, stage_table
from tacitrec.core.session import is_local_mode
from tacitrec.sources.keyed_table import KeyedTable

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


@dataclass(frozen=True)
class StreamJob:
    """A running streaming query and a function that reads its current output."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def finish(self) -> DataFrame:
        """Wait for the query to terminate and return its output."""
        self.query.awaitTermination()
        return self.read()


def start(
    changes: DataFrame,
    folder: str,
    on_batch: Callable[[DataFrame, int], None],
    interval: str | None,
) -> StreamingQuery:
    """Start a query that calls ``on_batch`` with each micro-batch of new or updated rows.

    ``on_batch`` must be idempotent, as the last batch may be replayed. With a trigger ``interval`` such as
    ``"10 seconds"``, the query runs until stopped. Without one, it terminates after processing all available input.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        changes.writeStream.outputMode("update")
        .foreachBatch(on_batch)
        .trigger(**trigger)
    )
    with _use_rocksdb_state_store(changes.sparkSession):
        return writer.option(
            "checkpointLocation", posixpath.join(folder, "checkpoint")
        ).start()


def start_upsert_stream(
    changes: DataFrame,
    folder: str,
    table_name: str,
    keys: Sequence[str],
    interval: str | None,
) -> StreamJob:
    """Upsert the changed rows of a streaming aggregation into the keyed table ``table_name`` in ``folder``."""
    table = KeyedTable(
        changes.sparkSession,
        posixpath.join(folder, table_name),
        schema_to_ddl(changes),
        keys,
    )
    return StreamJob(
        start(changes, folder, lambda batch_df, _: table.upsert(batch_df), interval),
        table.read,
    )


def with_materialized_batch(
    spark: SparkSession, handler: Callable[[DataFrame, int, int], None]
) -> Callable[[DataFrame, int], None]:
    """Wrap ``handler(batch_df, row_count, batch_id)`` so that it receives a materialized copy of each non-empty batch.

    The copy can be read repeatedly without re-executing the stream's stateful operators. It is bound to the
    application's session, where adaptive query execution is enabled. Scratch data is deleted after each batch.
    """

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(spark):
            staged = stage_table(batch_df, "micro-batch")
            if staged.rows:
                handler(
                    spark.read.schema(batch_df.schema).parquet(staged.folder.path),
                    staged.rows,
                    batch_id,
                )

    return on_batch


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """On a cluster, store state in RocksDB rather than on the heap, unless a provider is already configured."""
    if is_local_mode(spark) or spark.conf.get(_STATE_STORE_PROVIDER_KEY, None):
        yield
        return
    spark.conf.set(_STATE_STORE_PROVIDER_KEY, _ROCKSDB_PROVIDER)
    try:
        yield
    finally:
        spark.conf.unset(_STATE_STORE_PROVIDER_KEY)
