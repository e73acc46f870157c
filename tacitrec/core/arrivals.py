"""Deduplication of rows that are delivered more than once."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_rows(df: DataFrame) -> DataFrame:
    """Drop duplicate rows from a DataFrame with a flat schema. Streams emit each distinct row on first arrival.

    Spark deduplicates map-side before the shuffle in batch queries, but not in streaming queries, where a heavily
    duplicated row would overload one task. Streaming input is therefore first deduplicated within each Arrow batch.
    """
    return (
        df.mapInArrow(_deduplicate_batches, df.schema) if df.isStreaming else df
    ).dropDuplicates()


def _deduplicate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from pa.table(batch).group_by(
            batch.column_names, use_threads=False
        ).aggregate([]).to_batches()
