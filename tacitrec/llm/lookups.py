"""Helpers for joining narrow lookup tables back to wide tables with arbitrary keys and column names."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    md5,
    monotonically_increasing_id,
    struct,
    to_json,
    unhex,
)
from pyspark.sql.types import ArrayType, BinaryType, StringType, StructField

from tacitrec.core.joins import DEFAULT_VALUES_PER_ROW, join_lookup
from tacitrec.core.scratch import StagedTable, stage_table
from tacitrec.functions.arithmetic import ceil_div

# Building a broadcast holds several copies of each variable-length value: result row, hash table and serialized form.
_BROADCAST_COPIES = 4


@dataclass(frozen=True)
class LookupTable(StagedTable):
    """A staged table with few rows per join key, whose size in bytes is measured on write."""

    @classmethod
    def of(cls, table: DataFrame, purpose: str, **measures: str) -> LookupTable:
        """Stage a table of scalar and numeric array columns, and measure its size."""
        size_expr = " + ".join(_variable_size_expr(field) for field in table.schema)
        return cls(
            **vars(
                stage_table(
                    table,
                    purpose,
                    variable_bytes=f"coalesce(sum(0L + {size_expr}), 0)",
                    **measures,
                )
            )
        )

    def onto(
        self,
        facts: DataFrame,
        on: str | Sequence[str],
        how: str = "inner",
        **aliases: str,
    ) -> DataFrame:
        """Join ``facts`` with this table, broadcasting it if it fits the session's limit and salting hot keys otherwise.

        Pass ``new="old"`` keyword arguments to select and rename lookup columns; all are selected by default.
        """
        table = self.table.select(
            [F.col(old).alias(new) for new, old in aliases.items()] or "*"
        )
        extra_values = ceil_div(
            _BROADCAST_COPIES * self.measures["variable_bytes"], 8 * max(self.rows, 1)
        )
        return join_lookup(
            facts,
            table,
            on,
            how,
            lookup_rows=self.rows,
            row_values=DEFAULT_VALUES_PER_ROW + extra_values,
        )


def _variable_size_expr(field: StructField) -> str:
    if isinstance(field.dataType, StringType | BinaryType):
        return f"coalesce(octet_length(`{field.name}`), 0)"
    return (
        f"8L * coalesce(array_size(`{field.name}`), 0)"
        if isinstance(field.dataType, ArrayType)
        else "0"
    )


def stage_with_row_ids(table: DataFrame, purpose: str) -> DataFrame:
    """Stage a table with a unique ``row_no``, so lookup joins can distribute even identical rows across tasks."""
    return stage_table(
        table.withColumn("row_no", monotonically_increasing_id()), purpose
    ).table


def row_key(*columns: Column | str) -> Column:
    """Hash the columns into a non-null 128-bit key with null-safe equality semantics."""
    fields = [
        (F.col(col) if isinstance(col, str) else col).alias(str(index))
        for index, col in enumerate(columns)
    ]
    return unhex(md5(to_json(struct(*fields))))


def to_keyed_rows(table: DataFrame, key: Column) -> DataFrame:
    """Return ``key`` and a ``row`` struct that avoids column name collisions. Unpack it with ``select("row.*")``."""
    return table.select(key.alias("key"), struct("*").alias("row"))
