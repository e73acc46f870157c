"""Tests for scratch storage, versioned outputs, keyed tables and buffers."""

import math
from collections import Counter
from pathlib import Path

import pytest

from tacitrec.core import scratch
from tacitrec.core.session import run_concurrently
from tacitrec.sources.buffers import ensure_buffer
from tacitrec.sources.keyed_table import KeyedTable, read_keyed_table
from tacitrec.sources.versions import VersionStore, read_latest_version, replace_table
from tests.builders import collect_sorted_rows, table


def test_scratch_scope_cleans_up_only_its_own_directories(spark):
    unscoped_table = scratch.stage_table(spark.range(3), "outside", total="sum(id)")
    with scratch.scratch_scope(spark):
        scoped_tables = run_concurrently(
            spark, *[lambda: scratch.stage_table(spark.range(1), "inside")] * 2
        )
        assert all(Path(staged.folder.path).exists() for staged in scoped_tables)
    assert not any(Path(staged.folder.path).exists() for staged in scoped_tables)
    assert (
        unscoped_table.rows,
        unscoped_table.measures,
        unscoped_table.table.count(),
    ) == (3, {"total": 3}, 3)


def test_scratch_dir_is_created_under_session_checkpoint_dir(spark, folder):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", folder)
    assert scratch.create_scratch_dir(session, "any").path.startswith(folder)


def test_readers_see_only_committed_versions(spark, folder):
    with pytest.raises(FileNotFoundError):
        read_latest_version(spark, folder)
    previous_df = replace_table(spark.range(1), folder)
    replace_table(spark.range(2), folder)
    VersionStore(spark, folder).begin().write(table=spark.range(3))
    assert (read_latest_version(spark, folder).count(), previous_df.count()) == (2, 1)


@pytest.mark.parametrize(
    ("snapshot_rows", "is_rewritten"), [(5, True), (50_000, False)]
)
def test_keyed_table_merges_upserts_and_deletes(
    spark, folder, snapshot_rows, is_rewritten
):
    schema = "key bigint, value bigint"
    keyed_table = KeyedTable(spark, folder, schema, ["key"], most_layers=2)
    keyed_table.upsert(spark.range(snapshot_rows).selectExpr("id AS key", "0 AS value"))
    for changes in ([(0, 1), (1, None), (-1, 1)], [(0, 2), (2, None)], [(2, 3)]):
        keyed_table.upsert(table(spark, changes, schema), delete_if="value IS NULL")
    assert collect_sorted_rows(read_keyed_table(spark, folder).filter("key < 4")) == [
        (-1, 1),
        (0, 2),
        (2, 3),
        (3, 0),
    ]
    layers = VersionStore(spark, folder).current().manifest()["layers"]
    assert len(layers) == 2 and (layers[0]["version"] > 1) == is_rewritten


def test_buffer_is_validated_sharded_reused_and_rebuilt(spark, folder):
    valid_rows = [(row_id, [math.inf, 1.0]) for row_id in range(20)]
    invalid_rows = [(None, [1.0, 1.0]), (21, None), (22, [1.0]), (23, [1.0, None])]
    source_df = table(spark, valid_rows + invalid_rows, "id int, vec array<float>")
    layout = (["id", "vec"], {"vec": 2})
    with pytest.raises(FileNotFoundError, match="no valid buffer"):
        ensure_buffer(spark, folder, None, *layout)

    buffer_df = ensure_buffer(spark, folder, source_df, *layout)
    assert (
        collect_sorted_rows(buffer_df) == valid_rows
        and collect_sorted_rows(read_latest_version(spark, folder, "quarantine"))
        == invalid_rows
    )
    assert (
        sorted(Counter(collect_sorted_rows(buffer_df, "_metadata.file_name")).values())
        == [2] * 4 + [3] * 4
    )
    assert (
        collect_sorted_rows(
            ensure_buffer(spark, folder, None, *layout, expected_rows=20)
        )
        == valid_rows
    )
    assert set(ensure_buffer(spark, folder, source_df, *layout).inputFiles()) == set(
        buffer_df.inputFiles()
    )
    assert (
        collect_sorted_rows(
            ensure_buffer(spark, folder, source_df.filter("id < 3"), *layout)
        )
        == valid_rows[:3]
    )


@pytest.mark.parametrize("column", ["'text'", "array(array(1))", "true"])
def test_buffer_accepts_only_numbers_and_flat_numeric_arrays(spark, folder, column):
    with pytest.raises(TypeError, match="not a number or a list of numbers"):
        ensure_buffer(
            spark, folder, spark.range(1).selectExpr(f"{column} AS value"), ["value"]
        )
