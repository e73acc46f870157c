"""Text utilities: Spark column expressions, plus byte-level and word-hashing helpers that run inside tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import coalesce, lit, make_valid_utf8, regexp_count

from tacitrec.functions.arrow import to_array

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Tasks process this many bytes of text at a time to keep intermediate arrays small regardless of batch size.
_CHUNK_BYTES = 1 << 18

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 1 << 21


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to 2 MB, unless the session already sets a limit.

    With Spark's default of 64 MB, each Python worker and its JVM buffers retain hundreds of megabytes.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def sanitize_text(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(text, lit("")))


def word_count(text: Column | str) -> Column:
    """Count the words in a text, returning 0 for null."""
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("bigint")


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Return the start offset of each contiguous segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + length)`` into a single index array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def to_list_array(offsets: np.ndarray, values: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from offsets and flat values."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def byte_view(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and row offsets of a string or binary array, which must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def iter_weighted_slices(weights: np.ndarray, target_weight: int) -> Iterator[slice]:
    """Yield consecutive slices whose total weight, excluding their last row, is at most ``target_weight``."""
    boundaries = (
        np.flatnonzero(np.diff(lengths_to_offsets(weights)[:-1] // target_weight)) + 1
    )
    return (
        slice(start, stop)
        for start, stop in pairwise([0, *boundaries.tolist(), len(weights)])
    )


def map_chunks(
    func: Callable[[pa.Array], pa.Array],
    texts: pa.Array,
    chunk_bytes: int = _CHUNK_BYTES,
) -> pa.Array:
    """Apply ``func`` to chunks of about ``chunk_bytes`` bytes, without splitting any individual text."""
    return pa.concat_arrays(
        [func(texts[chunk]) for chunk in iter_text_chunks(texts, chunk_bytes)]
    )


def iter_text_chunks(
    texts: pa.Array, chunk_bytes: int = _CHUNK_BYTES
) -> Iterator[slice]:
    """Yield row slices for consecutive chunks of about ``chunk_bytes`` bytes."""
    return iter_weighted_slices(to_array(pc.binary_length(texts)) + 1, chunk_bytes)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values in place."""
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(multiplier)
    values ^= values >> np.uint64(31)
    return values


def hash_words(texts: pa.Array) -> list[np.ndarray]:
    """Return the 64-bit hashes of each text's words in order, after lowercasing ASCII letters."""
    token_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    tokens = token_lists.flatten()
    is_word = to_array(pc.binary_length(tokens)) > 0
    encoded = tokens.dictionary_encode()
    vocabulary = encoded.dictionary.cast(pa.large_binary()).to_numpy(
        zero_copy_only=False
    )
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    word_offsets = lengths_to_offsets(is_word)[to_array(token_lists.offsets)]
    return np.split(hashes[to_array(encoded.indices)[is_word]], word_offsets[1:-1])


def hash_shingles(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each shingle of ``width`` words. Shorter input produces one shingle, and empty input produces none."""
    width = min(width, len(word_hashes))
    num_shingles = len(word_hashes) - width + 1 if width else 0
    hashes = np.full(num_shingles, width, np.uint64)
    for offset in range(width):
        hashes *= np.uint64(0x9E3779B97F4A7C15)
        hashes += word_hashes[offset : offset + num_shingles]
    return mix64(hashes)


def sorted_unique(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Much faster than ``np.unique`` on short arrays."""
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])
