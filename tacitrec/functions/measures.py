"""Helpers for scores and ranking metrics."""

from __future__ import annotations

import math
from numbers import Real

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, when

TOP_K = 10


def sigmoid(logit: str) -> Column:
    """Convert a logit to a probability. Extreme values saturate to 0 or 1 instead of producing NaN."""
    return expr(f"1 / (1 + exp(-{logit}))")


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(value) < math.inf, value)


def rate_per_second(amount: Column, seconds: Column) -> Column:
    """Return ``amount`` per second, or null if the elapsed time is zero or negative."""
    return when(seconds > 0, amount / seconds)


def meets_threshold(value: float | None, threshold: float | None) -> bool:
    """Return whether ``value`` is at or above the early-stopping ``threshold``; False if either is None."""
    if threshold is None or value is None:
        return False
    if not isinstance(threshold, Real) or not isinstance(value, Real):
        raise ValueError(
            f"threshold and value must be numbers, not {threshold!r} and {value!r}"
        )
    return value >= threshold
