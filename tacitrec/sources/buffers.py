"""Training buffers: numeric columns that are validated and written as evenly sized shards."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, xxhash64
from pyspark.sql.types import ArrayType, NumericType

from tacitrec.core.numbering import add_row_index
from tacitrec.core.session import ResourceLimits
from tacitrec.functions.arithmetic import ceil_div
from tacitrec.functions.lists import is_complete_array
from tacitrec.sources.versions import Version, VersionStore

_MIN_SHARDS = 8


def ensure_buffer(
    spark: SparkSession,
    folder: str,
    df: DataFrame | None,
    columns: Sequence[str],
    lengths: Mapping[str, int] | None = None,
    expected_rows: int | None = None,
) -> DataFrame:
    """Return the buffer in ``folder``, first writing it from ``df`` if no valid buffer exists.

    A row is valid if none of its ``columns`` is null and each array has the length given in ``lengths`` and no
    null elements. Invalid rows are written to the ``quarantine`` part. A buffer is valid if it has these columns,
    the byte size in its manifest, and ``expected_rows`` rows (by default, the number of valid rows in ``df``).

    Raises:
        TypeError: if a column is neither numeric nor a flat numeric array.
        FileNotFoundError: if ``df`` is None and no valid buffer exists.
    """
    layout = {"columns": list(columns), "lengths": dict(lengths or {})}
    store = VersionStore(spark, folder)
    version = store.latest()
    if df is not None:
        df = df.select(*columns)
        _check_types(df, layout["lengths"])
        checks = (
            (
                is_complete_array(lengths[name], name)
                if name in layout["lengths"]
                else isnotnull(name)
            )
            for name in columns
        )
        is_valid_row = reduce(and_, checks)
        if version is not None and expected_rows is None:
            expected_rows = df.filter(is_valid_row).count()
        if not _is_valid(version, layout, expected_rows):
            return _write(
                store.begin(), df.filter(is_valid_row), df.filter(~is_valid_row), layout
            )
    elif not _is_valid(version, layout, expected_rows):
        raise FileNotFoundError(
            f"{folder} holds no valid buffer, and no table was given to write one from"
        )
    return version.read("rows")


def _check_types(df: DataFrame, lengths: Mapping[str, int]) -> None:
    for field in df.schema:
        is_array = isinstance(field.dataType, ArrayType)
        if not isinstance(
            field.dataType.elementType if is_array else field.dataType, NumericType
        ):
            raise TypeError(
                f"{field.name} is {field.dataType.simpleString()}, not a number or a list of numbers"
            )
        if is_array != (field.name in lengths):
            raise ValueError(
                f"a length must be given for every list column and for no other; see {field.name}"
            )


def _is_valid(
    version: Version | None, layout: Mapping, expected_rows: int | None
) -> bool:
    if version is None:
        return False
    manifest = version.manifest()
    sizes_match = manifest["sizes"] == version.part_sizes("rows")
    return (
        sizes_match
        and manifest["layout"] == layout
        and expected_rows in (None, manifest["rows"])
    )


def _write(
    version: Version, valid_df: DataFrame, invalid_df: DataFrame, layout: Mapping
) -> DataFrame:
    indexed = add_row_index(valid_df, [xxhash64(*valid_df.columns)], "_row")
    shards_by_size = ceil_div(indexed.rows, ResourceLimits.of(version.spark).group_rows)
    num_shards = max(min(_MIN_SHARDS, indexed.rows), shards_by_size, 1)
    sharded_df = indexed.table.repartitionById(
        num_shards, (col("_row") % num_shards).cast("int")
    ).drop("_row")
    written = version.write(rows=sharded_df, quarantine=invalid_df)
    version.commit(
        {"layout": layout, "rows": indexed.rows, "sizes": version.part_sizes("rows")}
    )
    indexed.folder.remove()
    return written["rows"]
