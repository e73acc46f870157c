"""Deterministic random values derived from a seed and a row key.

Values never depend on row order or partitioning, so a task that is retried after
executor loss generates the same values.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, lit, pmod, xxhash64

from tacitrec.functions.arrow import iter_slices, to_array

_FEISTEL_ROUNDS = 6


def random_key(seed: int, namespace: str, *key_cols: Column | str) -> Column:
    """Hash the key columns to a pseudorandom 64-bit value. Different namespaces give independent values."""
    return xxhash64(lit(f"{seed}:{namespace}"), *key_cols)


def random_below(
    bound: int, seed: int, namespace: str, *key_cols: Column | str
) -> Column:
    """Return a uniform random integer in ``[0, bound)``."""
    return pmod(random_key(seed, namespace, *key_cols), lit(bound))


def random_signed_uniform(seed: int, namespace: str, *key_cols: Column | str) -> Column:
    """Return a uniform random double in ``[-1, 1)``."""
    return random_below(1 << 53, seed, namespace, *key_cols) / float(1 << 52) - 1.0


def splitmix64_at(keys: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the 64-bit values at the given positions of the streams seeded by :func:`random_key` values.

    Runs on executors. Implements SplitMix64 from Steele et al., "Fast Splittable Pseudorandom Number Generators" (2014).
    """
    bits = positions.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    bits += keys.view(np.uint64)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        bits ^= bits >> np.uint64(shift)
        bits *= np.uint64(multiplier)
    bits ^= bits >> np.uint64(31)
    return bits.view(np.int64)


def shuffled_positions(start: Column, count: Column, size: int, key: Column) -> Column:
    """Map ``count`` consecutive indices from ``start`` to their positions in a keyed permutation of ``range(size)``.

    Each row computes its own positions, so shuffling an epoch requires no sort or data movement.
    """

    @arrow_udf("array<bigint>")
    def compute_positions(
        starts: pa.Array, counts: pa.Array, keys: pa.Array
    ) -> pa.Array:
        return permute_ranges(to_array(starts), to_array(counts), to_array(keys), size)

    return compute_positions(start, count, key)


def permute_ranges(
    starts: np.ndarray, counts: np.ndarray, keys: np.ndarray, size: int
) -> pa.ListArray:
    """Apply :func:`permute` to index ranges and return one list per range.

    Runs on executors and works in chunks, so only the result is fully materialized.
    """
    offsets = np.concatenate([[0], np.cumsum(counts)], dtype=np.int32)
    positions = np.empty(offsets[-1], np.int64)
    for chunk in iter_slices(len(positions), 1 << 14):
        flat_indices = np.arange(chunk.start, chunk.stop, dtype=np.int32)
        rows = np.searchsorted(offsets, flat_indices, "right") - 1
        positions[chunk] = permute(
            starts[rows] + (flat_indices - offsets[rows]), keys[rows], size
        )
    return pa.ListArray.from_arrays(offsets, positions)


def permute(indices: np.ndarray, keys: np.ndarray, size: int) -> np.ndarray:
    """Permute indices with a keyed Feistel network over a power-of-two domain, repeating until each is below ``size``.

    This is the cycle-walking method of Black and Rogaway, "Ciphers with Arbitrary Finite Domains" (2002).
    """
    num_bits = max((size - 1).bit_length(), 6)
    low_bits = num_bits // 2
    low_mask = (1 << low_bits) - 1
    high_mask = (1 << (num_bits - low_bits)) - 1
    positions = indices.astype(np.int64)
    pending = np.arange(len(positions))
    while len(pending):
        high = positions[pending] >> low_bits
        low = positions[pending] & low_mask
        pending_keys = keys[pending]
        for round_index in range(0, _FEISTEL_ROUNDS, 2):
            high ^= splitmix64_at(pending_keys, low + (round_index << 40)) & high_mask
            low ^= (
                splitmix64_at(pending_keys, high + ((round_index + 1) << 40)) & low_mask
            )
        positions[pending] = (high << low_bits) | low
        pending = pending[positions[pending] >= size]
    return positions
