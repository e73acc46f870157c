"""Expressions on array columns."""

from __future__ import annotations

import json
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, expr, from_json, lit

from tacitrec.functions.arrow import (
    iter_slices,
    to_array,
    matrix_to_list_array,
    to_matrix,
)


def long_array_literal(values: Sequence[int]) -> Column:
    """Build an ``array<bigint>`` from a single literal, regardless of the number of values."""
    return from_json(lit(json.dumps(list(values))), "array<bigint>")


def has_null_element(*cols: str) -> Column:
    """Check whether any of the array columns contains a null element."""
    return expr(" OR ".join(f"exists({col}, entry -> entry IS NULL)" for col in cols))


def is_complete_array(length: int, *cols: str) -> Column:
    """Check that every array column has exactly ``length`` elements and contains no nulls."""
    return expr(
        " AND ".join(f"array_size({col}) <=> {length}" for col in cols)
    ) & ~has_null_element(*cols)


def sum_of_squares(array_col: str) -> Column:
    """Return the sum of squares of an array of doubles."""
    return expr(f"aggregate({array_col}, 0D, (total, entry) -> total + entry * entry)")


def collect_ordered_list(order_by: str, value_expr: str) -> Column:
    """Collect the SQL expression ``value_expr`` into an array sorted by ``order_by``. Callers must bound group size."""
    return expr(
        f"sort_array(collect_list(struct({order_by}, {value_expr} AS entry))).entry"
    )


def canonical_positions(items: Column | str) -> Column:
    """Map each position in equal-length evaluation lists to the position of its item's canonical occurrence.

    The positive item is stored last, so its duplicates map to the last position. Others map to their first occurrence.
    """

    @arrow_udf("array<int>")
    def find_canonical_positions(item_lists: pa.Array) -> pa.Array:
        return matrix_to_list_array(
            _compute_canonical_positions(to_matrix(item_lists, np.int64))
        )

    return find_canonical_positions(items)


def duplicate_mask(items: Column | str) -> Column:
    """Flag the positions in equal-length evaluation lists that are not their item's canonical occurrence."""

    @arrow_udf("array<boolean>")
    def find_duplicates(item_lists: pa.Array) -> pa.Array:
        positions = _compute_canonical_positions(to_matrix(item_lists, np.int64))
        return matrix_to_list_array(positions != np.arange(positions.shape[1]))

    return find_duplicates(items)


def _compute_canonical_positions(item_lists: np.ndarray) -> np.ndarray:
    """Find the first occurrence of each item in its list, giving the last position priority over all others."""
    positions = np.empty(item_lists.shape, np.int32)
    length = item_lists.shape[1]
    ranks = np.roll(np.arange(length, dtype=np.int32), -1)
    for chunk in iter_slices(len(item_lists), 16):
        encoded = pa.array(item_lists[chunk].ravel()).dictionary_encode()
        num_rows = chunk.stop - chunk.start
        num_items = len(encoded.dictionary)
        row_item_keys = (
            to_array(encoded.indices).reshape(num_rows, length)
            + num_items * np.arange(num_rows)[:, None]
        )
        min_ranks = np.full(num_rows * num_items, length, np.int32)
        np.minimum.at(min_ranks, row_item_keys.ravel(), np.tile(ranks, num_rows))
        positions[chunk] = min_ranks[row_item_keys] - 1
    positions[positions < 0] = length - 1
    return positions
