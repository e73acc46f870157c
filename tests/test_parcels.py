"""Round-trip tests for packed integer lists and rows packed by key."""

import numpy as np
import pyarrow as pa

from tacitrec.core.parcels import (
    pack_rows_by_key,
    pack,
    pack_column,
    unpack,
    unpack_column,
)
from tests.builders import collect_sorted_rows, table

LISTS = [[0, 0], [], [255, 256], [-1, 2**63 - 1, -(2**63)], [70_000]]


def test_unpacks_lists_with_mixed_byte_widths():
    chunks = [
        pack(np.array(values, np.int64), np.array([0, len(values)])) for values in LISTS
    ]
    assert [len(chunk[0]) for chunk in chunks] == [1, 1, 2, 8, 3]
    assert unpack(pa.chunked_array(chunks)).tolist() == [
        value for values in LISTS for value in values
    ]
    assert unpack(pa.chunked_array(chunks)[:0]).tolist() == []


def test_packed_column_round_trips_through_shuffle(spark):
    lists_df = table(spark, enumerate(LISTS), "id int, numbers array<bigint>")
    shuffled_df = lists_df.select(
        "id", pack_column("numbers").alias("numbers")
    ).repartition(2)
    assert collect_sorted_rows(
        shuffled_df.select("id", unpack_column("numbers"))
    ) == list(enumerate(LISTS))


def test_pack_rows_by_key_preserves_all_rows(spark):
    input_df = spark.range(5000, numPartitions=2).selectExpr(
        "id % 7 AS key", "id * id - 9 AS number", "id % 3 = 0 AS flag"
    )
    packed_table = pack_rows_by_key(input_df, "key", chunk_bytes=1 << 14).toArrow()
    unpacked_rows = [
        (key, number, bool(flag))
        for row_ix, key in enumerate(packed_table["key"].to_pylist())
        for number, flag in zip(
            *(
                unpack(packed_table[name][row_ix : row_ix + 1])
                for name in ("number", "flag")
            ),
            strict=True,
        )
    ]
    assert (
        sorted(unpacked_rows) == collect_sorted_rows(input_df)
        and packed_table.num_rows < 100
    )
