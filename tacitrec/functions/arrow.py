"""Conversions between Arrow columns and NumPy arrays for executor-side code."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def to_array(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow column with no nulls to a 1-D NumPy array."""
    return column.to_numpy(zero_copy_only=False)


def to_matrix(
    column: pa.Array | pa.ChunkedArray, dtype: type | str = np.float64
) -> np.ndarray:
    """Convert a column of equal-length lists to a matrix with one row per list."""
    values = to_array(pc.list_flatten(column)).astype(dtype, copy=False)
    return values.reshape(len(column), len(values) // max(len(column), 1))


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    num_rows, num_cols = matrix.shape
    offsets = np.arange(num_rows + 1, dtype=np.int32) * num_cols
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(matrix.ravel()))


def get_flattened_indices(
    lengths: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Given list lengths, return each flattened element's list index, its position in that list, and the offsets."""
    offsets = np.concatenate([[0], np.cumsum(lengths)], dtype=np.int32)
    list_indices = np.repeat(np.arange(len(lengths)), lengths)
    return list_indices, np.arange(len(list_indices)) - offsets[list_indices], offsets


def run_offsets(keys: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal keys, followed by the end offset of the last run."""
    return np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]])


def iter_slices(length: int, chunk_size: int) -> Iterator[slice]:
    """Split ``range(length)`` into consecutive slices of at most ``max(chunk_size, 1)`` elements."""
    chunk_size = max(chunk_size, 1)
    return (
        slice(start, min(start + chunk_size, length))
        for start in range(0, length, chunk_size)
    )


def rechunk(batches: Iterator[pa.RecordBatch], target_bytes: int) -> Iterator[pa.Table]:
    """Regroup record batches into tables of one to two times ``target_bytes``; the last may be smaller."""
    pending, pending_bytes = [], 0
    for batch in batches:
        for chunk in iter_slices(
            batch.num_rows, batch.num_rows * target_bytes // max(batch.nbytes, 1)
        ):
            pending.append(batch[chunk])
            pending_bytes += pending[-1].nbytes
            if pending_bytes >= target_bytes:
                yield pa.Table.from_batches(pending)
                pending, pending_bytes = [], 0
    if pending:
        yield pa.Table.from_batches(pending)


def iter_sorted_groups(
    batches: Iterator[pa.RecordBatch], key_col: str
) -> Iterator[pa.Table]:
    """Yield one table per key. The input must be sorted by ``key_col``."""
    runs = (
        batch[start:stop]
        for batch in batches
        for start, stop in pairwise(run_offsets(to_array(batch[key_col])).tolist())
        if start < stop
    )
    return (
        pa.Table.from_batches(list(group))
        for _, group in groupby(runs, lambda run: run[key_col][0].as_py())
    )


def release_freed_memory() -> None:
    """Release unused memory to the OS. Workers are reused across tasks and would otherwise stay at peak usage."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()
