"""Compact encoding of small integers to reduce shuffle and scratch table size.

Spark uses eight bytes per integer, plus per-row overhead. A *packed* list instead stores one binary value per
significant byte plane: the lowest byte of every integer, then the second byte, and so on, which also compresses well.
A *packed row* (parcel) holds parallel packed lists, one per column, and represents many rows with the same key.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from tacitrec.core.frames import schema_to_ddl
from tacitrec.functions.arithmetic import ceil_div
from tacitrec.functions.arrow import rechunk, run_offsets, iter_slices, to_array

PACKED_LIST_TYPE = "array<binary>"

_VALUES_PER_SLICE = 1 << 17


def pack(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Encode integers or booleans as one packed list per pair of consecutive ``offsets``."""
    uint_values = values.astype("<u8")
    num_lists = len(offsets) - 1
    byte_width = max(ceil_div(int(uint_values.max(initial=0)).bit_length(), 8), 1)
    planes = uint_values.view(np.uint8).reshape(-1, 8)[:, :byte_width].T.tobytes()
    byte_offsets = np.append(
        np.arange(byte_width)[:, None] * len(uint_values) + offsets[:-1], len(planes)
    ).astype(np.int32)
    segments = pa.Array.from_buffers(
        pa.binary(),
        byte_width * num_lists,
        [None, pa.py_buffer(byte_offsets), pa.py_buffer(planes)],
    )
    segments_by_list = segments.take(
        np.arange(byte_width * num_lists).reshape(byte_width, num_lists).T.ravel()
    )
    return pa.ListArray.from_arrays(
        np.arange(num_lists + 1, dtype=np.int32) * byte_width, segments_by_list
    )


def unpack(packed_lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Decode packed lists into a single flat int64 array."""
    byte_widths = to_array(pc.list_value_length(packed_lists))
    lengths = _packed_lengths(packed_lists)
    value_bytes = np.zeros((lengths.sum(), 8), np.uint8)
    for byte_index in range(byte_widths.max(initial=0)):
        has_plane = byte_widths > byte_index
        plane = b"".join(
            to_array(pc.list_element(packed_lists.filter(has_plane), byte_index))
        )
        value_bytes[:, byte_index][np.repeat(has_plane, lengths)] = np.frombuffer(
            plane, np.uint8
        )
    return value_bytes.view("<i8").ravel()


def pack_column(array_col: Column | str) -> Column:
    """Pack a column of integer arrays. The input must not contain nulls."""

    @arrow_udf(PACKED_LIST_TYPE)
    def pack_lists(column: pa.Array) -> pa.Array:
        rows_per_slice = len(column) * _VALUES_PER_SLICE // max(len(column.values), 1)
        chunks = [
            column[chunk] for chunk in iter_slices(len(column), rows_per_slice)
        ] or [column]
        return pa.concat_arrays(
            [
                pack(
                    to_array(chunk.flatten()),
                    _lengths_to_offsets(chunk.value_lengths()),
                )
                for chunk in chunks
            ]
        )

    return pack_lists(array_col)


def unpack_column(packed_col: Column | str) -> Column:
    """Decode a packed column into integer arrays. The inverse of :func:`pack_column`."""

    @arrow_udf("array<bigint>")
    def unpack_lists(column: pa.Array) -> pa.Array:
        return pa.ListArray.from_arrays(
            _lengths_to_offsets(_packed_lengths(column)), unpack(column)
        )

    return unpack_lists(packed_col)


def pack_rows_by_key(
    df: DataFrame, key_col: str, chunk_bytes: int = 1 << 23
) -> DataFrame:
    """Pack non-null integer and boolean columns into one row per key and chunk, without a shuffle."""
    value_cols = [name for name in df.columns if name != key_col]

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in rechunk(batches, chunk_bytes):
            sort_indices = to_array(
                pc.sort_indices(chunk[key_col].combine_chunks())
            ).view(np.int64)
            sorted_keys = to_array(chunk[key_col])[sort_indices]
            offsets = run_offsets(sorted_keys)
            packed_cols = {
                name: pack(to_array(chunk[name])[sort_indices], offsets)
                for name in value_cols
            }
            yield pa.record_batch({key_col: sorted_keys[offsets[:-1]], **packed_cols})

    return df.mapInArrow(
        pack_batches,
        ", ".join(
            [
                schema_to_ddl(df.select(key_col)),
                *(f"{name} {PACKED_LIST_TYPE}" for name in value_cols),
            ]
        ),
    )


def _packed_lengths(packed_lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return to_array(pc.binary_length(pc.list_element(packed_lists, 0)))


def _lengths_to_offsets(lengths: np.ndarray | pa.Array) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths)], dtype=np.int32)
