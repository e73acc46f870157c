"""Document fingerprinting by winnowing (Schleimer, Wilkerson and Aiken, SIGMOD 2003).

Compute a rolling hash for every character k-gram and select the rightmost minimum in each window of w hashes. Two texts
with a common substring of w + k - 1 characters then share a selected hash, whose positions locate the match.
Fingerprinting is map-only and requires no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_intersect,
    array_union,
    arrow_udf,
    coalesce,
    lit,
    size,
    try_divide,
)

from tacitrec.functions.arrow import to_array
from tacitrec.llm.texts import (
    to_list_array,
    map_chunks,
    lengths_to_offsets,
    mix64,
    concat_ranges,
    sanitize_text,
)

# The base must be odd to be invertible modulo 2^64.
_HASH_BASE = 0x9E3779B97F4A7C15
_NO_HASH = np.iinfo(np.int64).max


@dataclass(frozen=True)
class Winnowing:
    """Winnowing fingerprint settings. ASCII whitespace is ignored and ASCII letters are lowercased.

    Attributes:
        gram: k, the number of characters per hash. Shorter matches are treated as noise and never detected.
        window: w, the number of hashes per window. About 2 / (w + 1) of all hashes are selected.
    """

    gram: int = 16
    window: int = 35

    def __post_init__(self) -> None:
        if min(self.gram, self.window) < 1:
            raise ValueError("gram and window must be at least 1")

    @property
    def guarantee(self) -> int:
        """The minimum match length, in characters, that is guaranteed to be detected."""
        return self.window + self.gram - 1

    def fingerprint(self, text: Column | str) -> Column:
        """Return the selected ``hashes`` for the whole text and their ``positions`` as zero-based code point offsets.

        A text shorter than one window yields its minimum hash, and one shorter than k is hashed whole. Null, empty and
        blank texts yield no hashes. The result depends only on the text, so equal texts have equal fingerprints.
        """

        @arrow_udf("struct<hashes: array<bigint>, positions: array<int>>")
        def winnow(texts: pa.Array) -> pa.Array:
            return map_chunks(self._winnow, texts, 1 << 15)

        return winnow(sanitize_text(text))

    def _winnow(self, texts: pa.Array) -> pa.Array:
        strings = texts.to_pylist()
        code_points = np.frombuffer("".join(strings).encode("utf-32-le"), np.uint32)
        text_starts = lengths_to_offsets([len(text) for text in strings])
        non_space_indices = np.flatnonzero(
            (code_points != 32) & (code_points - np.uint32(9) > 4)
        )
        code_points = code_points[non_space_indices]
        code_points += (code_points - np.uint32(ord("A")) < 26) * np.uint32(32)
        normalized_starts = np.searchsorted(non_space_indices, text_starts)
        lengths = np.diff(normalized_starts)

        # Pack the texts into one buffer, padding each so that no k-gram or window spans two texts.
        starts = lengths_to_offsets(lengths + self.guarantee)
        buffer = np.zeros(starts[-1] + self.guarantee, np.uint64)
        buffer[concat_ranges(starts[:-1], lengths)] = code_points + 1
        gram_counts = np.maximum(lengths - self.gram + 1, lengths > 0)
        hashes = rolling_hashes(buffer, self.gram)
        hashes[
            concat_ranges(starts[:-1] + gram_counts, np.diff(starts) - gram_counts)
        ] = _NO_HASH
        window_counts = np.maximum(gram_counts - self.window + 1, gram_counts > 0)
        selected = rightmost_minima(hashes, self.window)[
            concat_ranges(starts[:-1], window_counts)
        ]
        selected = selected[np.diff(selected, prepend=-1) > 0]

        offsets = np.searchsorted(selected, starts)
        text_ids = np.repeat(np.arange(len(strings)), np.diff(offsets))
        positions = (
            non_space_indices[selected - starts[text_ids] + normalized_starts[text_ids]]
            - text_starts[text_ids]
        )
        fields = to_list_array(offsets, hashes[selected]), to_list_array(
            offsets, positions.astype(np.int32)
        )
        return pa.StructArray.from_arrays(fields, ["hashes", "positions"])


def rolling_hashes(symbols: np.ndarray, k: int) -> np.ndarray:
    """Compute the Karp-Rabin hash of each k-gram as a difference of prefix sums, mixed down to 62 bits."""
    powers = np.cumprod(np.full(len(symbols), _HASH_BASE, np.uint64))
    inverse_powers = np.cumprod(
        np.full(len(symbols), pow(_HASH_BASE, -1, 1 << 64), np.uint64)
    )
    prefix_sums = np.zeros(len(symbols) + 1, np.uint64)
    np.cumsum(symbols * inverse_powers, out=prefix_sums[1:])
    return (
        mix64((prefix_sums[k:] - prefix_sums[:-k]) * powers[k - 1 :]) >> np.uint64(2)
    ).view(np.int64)


def rightmost_minima(values: np.ndarray, window: int) -> np.ndarray:
    """Return the index of the rightmost minimum in each sliding window, doubling the width up to ``window``."""
    minima = values
    offsets = np.zeros(len(values), np.min_scalar_type(window))
    width = 1
    while width < window:
        step = min(width, window - width)
        take_right = minima[step:] <= minima[:-step]
        offsets = offsets[:-step] + take_right * (
            offsets[step:] + step - offsets[:-step]
        )
        minima = np.minimum(minima[step:], minima[:-step])
        width += step
    return np.arange(len(offsets)) + offsets


def resemblance(one: Column, other: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints' hash sets, or 1 if both are empty."""
    num_shared = size(array_intersect(one["hashes"], other["hashes"]))
    return coalesce(
        try_divide(num_shared, size(array_union(one["hashes"], other["hashes"]))),
        lit(1.0),
    )


def shared_positions(one: Column, other: Column) -> Column:
    """Return the first ``position`` and ``other_position`` of each hash that appears in both fingerprints.

    Matches are ordered by position in the first text. The intersection is sort-based to avoid quadratic cost on very
    long texts. The result is null if either fingerprint is null.
    """
    match_type = pa.struct({"position": pa.int32(), "other_position": pa.int32()})

    def find_matches(*pair: pa.StructScalar) -> list[tuple[int, int]] | None:
        if not all(side.is_valid for side in pair):
            return None
        _, *first_indices = np.intersect1d(
            *(to_array(side["hashes"].values) for side in pair), return_indices=True
        )
        return sorted(
            zip(
                *(
                    to_array(side["positions"].values)[indices].tolist()
                    for side, indices in zip(pair, first_indices)
                )
            )
        )

    @arrow_udf("array<struct<position: int, other_position: int>>")
    def locate(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array(list(map(find_matches, left, right)), pa.list_(match_type))

    return locate(one, other)
