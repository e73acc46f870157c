"""Batch and streaming readers for the input tables."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tacitrec.core import files
from tacitrec.sources import schemas

_SMALL_INPUT_BYTES = 4 << 20
_SPLIT_BYTES = 128 << 20


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table in ``data_dir``."""
    return posixpath.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from ``data_dir`` with its declared schema."""
    return spark.read.schema(schemas.SCHEMAS_BY_TABLE[name]).parquet(
        table_path(data_dir, name)
    )


def read_validated_parquet(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read Parquet files, validate them against ``schema``, and select the declared columns."""
    df = spark.read.parquet(path)
    schemas.check_schema(df, schema, path)
    return df.select(StructType.fromDDL(schema).fieldNames())


def read_array_parquet(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read Parquet files with large array columns and an id in the first column.

    Such files have few rows, which may all fall in one row group read by a single task. Rows are therefore
    repartitioned across all cores, unless the input is tiny or already has enough splits for every core.
    """
    df = spark.read.schema(schema).parquet(path)
    parallelism = spark.sparkContext.defaultParallelism
    needs_repartition = (
        _SMALL_INPUT_BYTES
        < (files.get_directory_size(spark, path) or 0)
        < parallelism * _SPLIT_BYTES
    )
    return df.repartition(parallelism, df.columns[0]) if needs_repartition else df


def read_stream(
    spark: SparkSession,
    path: str,
    schema: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read a Parquet directory or a single file as a stream with the given schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if files.is_file(spark, path):
        # The file source accepts a directory or a glob pattern, but not a plain file path.
        parent_dir, file_name = posixpath.split(path)
        path = posixpath.join(parent_dir, f"{{{file_name}}}")
    return reader.parquet(path)


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from ``data_dir`` as a stream."""
    return read_stream(
        spark, table_path(data_dir, name), schemas.SCHEMAS_BY_TABLE[name]
    )
