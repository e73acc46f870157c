"""Expressions on UTC timestamps stored as ``timestamp_ntz``. All are independent of the session time zone."""

from __future__ import annotations

import time as clock
from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, lit, rpad, substring, translate


def timestamp_literal(timestamp: datetime | str) -> Column:
    """Build a ``timestamp_ntz`` literal. Timezone-aware values are converted to UTC; naive values are assumed UTC."""
    if isinstance(timestamp, str):
        timestamp = datetime.fromisoformat(timestamp)
    if timestamp.tzinfo is not None:
        timestamp = timestamp.astimezone(timezone.utc).replace(tzinfo=None)
    return lit(timestamp.isoformat(sep=" ")).cast("timestamp_ntz")


def seconds_between(start_col: str, end_col: str) -> Column:
    """Return the elapsed seconds between two timestamp columns, with microsecond precision."""
    return (col(end_col) - col(start_col)).cast("decimal(20,6)").cast("double")


def format_iso_timestamp(timestamp_col: str) -> Column:
    """Format a timestamp as ISO 8601 with exactly six fractional digits, e.g. ``2025-01-31T08:05:09.000120Z``."""
    text = col(timestamp_col).cast("string")
    micros = rpad(substring(text, 21, 6), 6, "0")
    return concat(
        translate(substring(text, 1, 19), " ", "T"), lit("."), micros, lit("Z")
    )


def epoch_to_iso(epoch_seconds: float) -> str:
    """Convert Unix epoch seconds to the format used by :func:`format_iso_timestamp`."""
    return datetime.fromtimestamp(epoch_seconds, timezone.utc).strftime(
        "%Y-%m-%dT%H:%M:%S.%fZ"
    )


def utc_now_iso() -> str:
    """Return the current UTC time in the format used by :func:`format_iso_timestamp`."""
    return epoch_to_iso(clock.time())
