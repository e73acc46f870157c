"""Read text files as numbered lines and parse the ratings CSV dialect."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    from_csv,
    monotonically_increasing_id,
    regexp_replace,
    struct,
)

from tacitrec.core.numbering import add_row_index
from tacitrec.functions.ids import ID_DIGITS_PATTERN

# Header and schema of a ratings file. Fields are unquoted and unpadded. The rating is free text.
RATING_HEADER = "user_id,item_id,rating,timestamp"
RATING_SCHEMA = "user_id bigint, item_id bigint, rating string, timestamp bigint"

_VALID_RATING_LINE = (
    rf"\A({ID_DIGITS_PATTERN},{ID_DIGITS_PATTERN},)[^,]*(,{ID_DIGITS_PATTERN})\r?\z"
)


def read_lines(spark: SparkSession, *paths: str) -> DataFrame:
    """Read text files as one row per line, with a ``file_name`` and a ``line_id`` assigned in read order.

    Files are ordered by name, and large files are read in parallel splits. LF is the only line separator.
    Partition directories such as ``run_id=7`` add their partition column.
    """
    lines = spark.read.text(list(paths), lineSep="\n").select(
        "*",
        "_metadata.file_name",
        struct(
            "_metadata.file_path",
            "_metadata.file_block_start",
            monotonically_increasing_id(),
        ).alias("place"),
    )
    return (
        add_row_index(lines, ["place"], "line_id")
        .table.drop("place")
        .withColumnRenamed("value", "line")
    )


def is_rating_line() -> Column:
    """Return whether ``line`` has exactly four fields, with only digits in the ids and the timestamp."""
    return col("line").rlike(_VALID_RATING_LINE)


def parse_rating_lines(lines: DataFrame) -> DataFrame:
    """Parse each valid line into ``line_id``, ``user_id``, ``item_id`` and ``epoch_seconds``.

    Feedback is implicit, so the rating is blanked before parsing to keep its contents from breaking the CSV parser.
    """
    fields = from_csv(regexp_replace("line", _VALID_RATING_LINE, "$1$2"), RATING_SCHEMA)
    parsed = lines.filter(is_rating_line()).select("line_id", fields.alias("fields"))
    return parsed.selectExpr(
        "line_id",
        "fields.user_id",
        "fields.item_id",
        "fields.timestamp AS epoch_seconds",
    )


def invalid_rating_lines(lines: DataFrame) -> DataFrame:
    """Return the malformed lines, excluding headers."""
    return lines.filter(
        ~is_rating_line() & ~col("line").isin(RATING_HEADER, f"{RATING_HEADER}\r")
    )
