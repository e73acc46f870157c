"""Test that Python worker memory usage during training does not grow with task size."""

import tracemalloc

import numpy as np
import pytest

from tacitrec.core.session import ARROW_BATCH_BYTES, small_arrow_batches
from tacitrec.functions.draws import permute, permute_ranges
from tacitrec.operators.batching import generate_synthetic_batches
from tacitrec.plans import training


def test_small_arrow_batches_resets_on_outermost_exit_and_respects_user_config(spark):
    session = spark.newSession()
    with pytest.raises(KeyboardInterrupt), small_arrow_batches(session):
        with small_arrow_batches(session):
            limit = session.conf.get(ARROW_BATCH_BYTES, None)
        assert limit is not None and session.conf.get(ARROW_BATCH_BYTES, None) == limit
        raise KeyboardInterrupt
    assert session.conf.get(ARROW_BATCH_BYTES, None) is None

    session.conf.set(ARROW_BATCH_BYTES, "9m")
    with small_arrow_batches(session):
        assert session.conf.get(ARROW_BATCH_BYTES) == "9m"
    assert session.conf.get(ARROW_BATCH_BYTES) == "9m"


def test_permute_ranges_peak_memory_stays_close_to_output_size():
    counts = np.tile(np.array([0, 4096, 0, 0, 1, 20_000], np.int32), 50)
    starts = (np.cumsum(counts) - counts)[::-1]
    keys = np.arange(len(counts)) % 4
    size = 1 << 21
    expected = [
        permute(np.arange(start, start + count), np.full(count, key), size).tolist()
        for start, count, key in zip(starts, counts, keys, strict=True)
    ]
    tracemalloc.start()
    try:
        positions = permute_ranges(starts, counts, keys, size)
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert positions.to_pylist() == expected
    assert peak_bytes < 1.5 * 8 * counts.sum()
