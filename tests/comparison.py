"""Helpers for comparing Spark results against DuckDB SQL results."""

from __future__ import annotations

from collections.abc import Callable
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_type


def with_query_result(query: Callable) -> pytest.MarkDecorator:
    """Parametrize a test so that its ``result`` fixture holds the output of ``query``."""
    return pytest.mark.parametrize("query", [query])


def run_sql(sql: str, data_dir: str, **tables: pa.Table) -> pa.Table:
    """Run SQL in DuckDB with a view for each Parquet table in ``data_dir`` and each given Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            source = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{source}')"
            )
        for name, table in tables.items():
            connection.register(name, table)
        return connection.sql(sql).to_arrow_table()


def fetch_sql_row(sql: str, data_dir: str, **tables: pa.Table) -> tuple:
    """Run a query with :func:`run_sql`, assert that it yields exactly one row and return that row."""
    result = run_sql(sql, data_dir, **tables)
    assert result.num_rows == 1
    return tuple(column[0].as_py() for column in result.columns)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order and floating-point rounding."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert _get_column_types(actual) == _get_column_types(expected)
    assert actual.num_rows == expected.num_rows
    sort_columns = [
        field.name
        for field in actual.schema
        if not (pa.types.is_nested(field.type) or _is_float(field.type))
    ]
    sort_keys = [(name, "ascending") for name in sort_columns]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        _assert_same_values(actual[name], expected[name], name)


def count_scanned_rows(df: DataFrame) -> int:
    """Execute a DataFrame and return the total number of rows output by its Parquet scans."""
    df.sparkSession.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        df.collect()
        leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    finally:
        df.sparkSession.conf.unset("spark.sql.adaptive.enabled")
    scans = [
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if leaf.nodeName().startswith("Scan parquet")
    ]
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    spark_types = (
        from_arrow_type(dtype, prefer_timestamp_ntz=True).simpleString()
        for dtype in table.schema.types
    )
    return list(zip(table.column_names, spark_types, strict=True))


def _is_float(dtype: pa.DataType) -> bool:
    return pa.types.is_floating(dtype)


def _assert_same_values(
    actual: pa.ChunkedArray, expected: pa.ChunkedArray, name: str
) -> None:
    assert actual.is_null().equals(expected.is_null()), f"nulls differ in {name}"
    if pa.types.is_list(actual.type):
        _assert_same_values(
            pc.list_value_length(actual), pc.list_value_length(expected), name
        )
        _assert_same_values(pc.list_flatten(actual), pc.list_flatten(expected), name)
    elif _is_float(actual.type):
        np.testing.assert_allclose(
            actual.to_numpy(), expected.to_numpy(), rtol=1e-9, atol=1e-12, err_msg=name
        )
    else:
        mismatches = [
            pair
            for pair in zip(actual.to_pylist(), expected.to_pylist(), strict=True)
            if pair[0] != pair[1]
        ]
        assert (
            not mismatches
        ), f"{len(mismatches)} values differ in {name}, such as {mismatches[:3]}"
