"""Helpers for creating DataFrames and inspecting their schemas."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import AtomicType, StructType, VariantType


def small_table(spark: SparkSession, rows: Iterable[Mapping], schema: str) -> DataFrame:
    """Create a DataFrame from a few report rows. Keys not in the schema are ignored; missing keys become null."""
    spark_schema = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(spark_schema)), spark_schema
    )


def schema_to_ddl(df: DataFrame) -> str:
    """Return the DataFrame's schema as a DDL string."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in df.dtypes)


def get_leaf_columns(df: DataFrame) -> list[str]:
    """Return the quoted paths of all scalar columns, including nested struct fields. These are cheap to hash."""

    def iter_leaf_paths(schema: StructType, prefix: str) -> Iterator[str]:
        for field in schema:
            path = f"{prefix}`{field.name.replace('`', '``')}`"
            if isinstance(field.dataType, StructType):
                yield from iter_leaf_paths(field.dataType, f"{path}.")
            elif isinstance(field.dataType, AtomicType) and not isinstance(
                field.dataType, VariantType
            ):
                yield path

    return list(iter_leaf_paths(df.schema, ""))
