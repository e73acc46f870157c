"""Exact integer arithmetic for sizes and positions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import call_function, lit


def ceil_div(dividend: int, divisor: int) -> int:
    """Divide ``dividend`` by ``divisor``, rounding up."""
    return -(-dividend // divisor)


def round_up_to_multiple(value: int, step: int) -> int:
    """Round ``value`` up to the nearest multiple of ``step``."""
    return ceil_div(value, step) * step


def int_div(dividend: Column | str, divisor: Column | int) -> Column:
    """Return the integer quotient of non-negative values without casting to double."""
    return call_function("div", dividend, lit(divisor))
