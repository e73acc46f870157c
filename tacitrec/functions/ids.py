"""Validation and parsing of numeric IDs with a type prefix, such as ``User-12``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, substring

MAX_DIGITS = 18
ID_DIGITS_PATTERN = f"[0-9]{{1,{MAX_DIGITS}}}"


def is_valid_id(id_col: str, prefix: str) -> Column:
    """Check that the whole value is ``prefix`` followed by 1 to 18 ASCII digits. Null input returns null."""
    return col(id_col).rlike(rf"\A\Q{prefix}\E{ID_DIGITS_PATTERN}\z")


def parse_id(id_col: str, prefix: str) -> Column:
    """Extract the numeric part of a valid ID as a ``bigint``."""
    return substring(id_col, len(prefix) + 1, MAX_DIGITS).try_cast("bigint")
