"""MinHash sketches with tensored LSH bands (Andoni and Indyk, FOCS 2006; Christiani, SISAP 2019).

Each text gets two collections of m half keys, each combining a few minhashes. Pairing one half key from each collection
gives the bucket key for one LSH table, so m * m tables require only 2 * m half keys.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from tacitrec.functions.arrow import iter_slices, matrix_to_list_array
from tacitrec.llm.texts import (
    sorted_unique,
    hash_shingles,
    hash_words,
    map_chunks,
    mix64,
    sanitize_text,
)

PARITY_BITS = 1024


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity threshold and recall settings for near-duplicate detection.

    Each text is represented as a set of word shingles, with ASCII letters lowercased. A text with fewer than
    ``shingle_words`` words produces a single shingle.

    Attributes:
        shingle_words: number of words per shingle.
        threshold: minimum Jaccard similarity between the shingle sets of near duplicates.
        half_key_hashes: number of minhashes per half key. Higher values reduce false positives but need more tables.
        miss_chance: probability that a pair at the threshold collides in no table. It drops quickly as similarity rises.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    half_key_hashes: int = 3
    miss_chance: float = 1e-5
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.half_key_hashes) < 1
            or not 0 < self.threshold <= 1
        ):
            raise ValueError(
                "shingles and half keys need at least one part, and the threshold must be in (0, 1]"
            )

    @property
    def half_keys(self) -> int:
        """Number of half keys per collection (m), chosen so each collection's miss rate is at most ``miss_chance / 2``."""
        mismatch_probability = 1 - self.threshold**self.half_key_hashes
        return (
            math.ceil(math.log(self.miss_chance / 2, mismatch_probability))
            if mismatch_probability
            else 1
        )

    @property
    def slack(self) -> float:
        """Upper bound on two near duplicates' symmetric difference over their summed set sizes, padded for rounding."""
        return (1 - self.threshold) / (1 + self.threshold) + 1e-9

    def sketch(self, text: Column | str) -> Column:
        """Compute the ``size``, 128-bit ``digest``, 2 * m ``halves`` and ``parity`` bits of a text's full shingle set.

        Each shingle flips one parity bit, so Hamming distance is a lower bound on the size of the symmetric difference.
        """

        @arrow_udf(
            "struct<size: bigint, digest: binary, halves: array<bigint>, parity: array<bigint>>"
        )
        def sketch(texts: pa.Array) -> pa.Array:
            return map_chunks(self._sketch_chunk, texts, 1 << 21)

        return sketch(sanitize_text(text))

    def _sketch_chunk(self, texts: pa.Array) -> pa.Array:
        shingle_sets = [
            sorted_unique(hash_shingles(words, self.shingle_words))
            for words in hash_words(texts)
        ]
        num_hashes = 2 * self.half_keys * self.half_key_hashes
        seeds = mix64(
            np.arange(1, 2 * num_hashes + 1, dtype=np.uint64)
            + np.uint64(self.seed << 32)
        )
        multipliers, offsets = seeds.astype(np.uint32).reshape(
            2, num_hashes, 1
        ) | np.uint32(1)
        signatures = np.full(
            (len(shingle_sets), num_hashes), np.iinfo(np.uint32).max, np.uint32
        )
        parity = np.zeros((len(shingle_sets), PARITY_BITS // 8), np.uint8)
        for row, shingles in enumerate(shingle_sets):
            for batch in iter_slices(len(shingles), 1 << 10):
                permuted = multipliers * shingles[batch].astype(np.uint32)
                permuted += offsets
                np.minimum(signatures[row], permuted.min(axis=1), out=signatures[row])
            flip_counts = np.bincount(
                (shingles >> np.uint64(32)).view(np.int64) % PARITY_BITS,
                minlength=PARITY_BITS,
            )
            parity[row] = np.packbits(flip_counts.astype(np.uint8) & 1)
        half_keys = np.tile(seeds[: 2 * self.half_keys], (len(shingle_sets), 1))
        for minhashes in np.split(signatures, self.half_key_hashes, axis=1):
            half_keys = mix64(half_keys + minhashes)
        fields = {
            "size": pa.array([len(shingles) for shingles in shingle_sets], pa.int64()),
            "digest": pa.array(
                [xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets],
                pa.binary(),
            ),
            "halves": matrix_to_list_array(half_keys.view(np.int64)),
            "parity": matrix_to_list_array(parity.view(np.int64)),
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    def holds(self, text: Column | str, other_text: Column | str) -> Column:
        """Check whether two texts meet the Jaccard threshold, using full unhashed shingle sets and exact arithmetic."""
        shingle_size = self.shingle_words
        threshold = Fraction(str(self.threshold))

        def extract_shingles(data: bytes) -> set[tuple[bytes, ...]]:
            words = data.lower().split()
            return set(
                zip(
                    *(words[offset:] for offset in range(min(shingle_size, len(words))))
                )
            )

        def is_near_duplicate(left: bytes, right: bytes) -> bool:
            left_set = extract_shingles(left)
            right_set = extract_shingles(right)
            overlap = len(left_set & right_set)
            return overlap > 0 and overlap >= threshold * (
                len(left_set) + len(right_set) - overlap
            )

        @arrow_udf("boolean")
        def verify_pairs(left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
            return pa.array(
                [
                    is_near_duplicate(left.as_py(), right.as_py())
                    for left, right in zip(left_texts, right_texts)
                ],
                pa.bool_(),
            )

        return verify_pairs(
            sanitize_text(text).cast("binary"), sanitize_text(other_text).cast("binary")
        )
