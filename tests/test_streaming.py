"""Tests that streaming results match batch results despite late data, duplicates and restarts."""

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tacitrec.core.frames import small_table
from tacitrec.operators.events import PurchaseRule
from tacitrec.sources import schemas
from tacitrec.sources.event_table import (
    append_new_events,
    lookup_events,
    find_duplicate_candidates,
)
from tacitrec.sources.keyed_table import KeyedTable
from tacitrec.sources.purchase_links import PurchaseLinks
from tacitrec.sources.tables import read_stream
from tacitrec.streaming import events, runs
from tests.builders import (
    at_minute,
    edit,
    make_event,
    event_table,
    make_model,
    make_purchase,
    make_random_weights,
    collect_sorted_rows,
    table,
)
from tests.comparison import count_scanned_rows

TICKET_PURCHASE_RULE = PurchaseRule("tickets")
WEIGHTS = make_random_weights(users=2, items=3)
MINUTES_PER_DAY = 24 * 60


class FileStreamHarness:
    """Test harness that provides a file stream source and a working directory for the job that consumes it."""

    def __init__(self, spark, tmp_path, schema, name="input", files_per_batch=None):
        self._spark = spark
        self._schema = schema
        self._files = tmp_path / name
        self._job = tmp_path / "job"
        self._files.mkdir()
        self.stream = read_stream(spark, str(self._files), schema, files_per_batch)
        self.folder = str(self._job)

    def deliver(self, *rows):
        """Write the rows to a new Parquet file in the source directory."""
        create_df = small_table if isinstance(rows[0], dict) else table
        file_name = f"{len(list(self._files.iterdir()))}.parquet"
        pq.write_table(
            create_df(self._spark, rows, self._schema).toArrow(),
            self._files / file_name,
        )

    def forget_last_commit(self):
        """Delete the latest checkpoint commit to simulate a crash after the batch was written, forcing a replay."""
        commits_dir = self._job / "checkpoint" / "commits"
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.fixture(scope="module")
def model(spark):
    return make_model(spark, WEIGHTS)


def test_events_are_written_exactly_once_to_their_date_partition(spark, tmp_path):
    harness = FileStreamHarness(spark, tmp_path, schemas.EVENTS_SCHEMA)
    first_batch = [
        make_event(1, 0, properties={"a": None}),
        make_event(2, 40 * MINUTES_PER_DAY),
        make_event(3, app_name=""),
        make_event(4, app_name="a/b=%"),
    ]
    harness.deliver(*first_batch, first_batch[0])
    events.land_events(harness.stream, harness.folder).finish()
    harness.forget_last_commit()
    harness.deliver(first_batch[0], first_batch[2], make_event(5, 1))
    ingested_df = events.land_events(harness.stream, harness.folder).finish()
    assert collect_sorted_rows(
        ingested_df.drop("app", "event_date")
    ) == collect_sorted_rows(event_table(spark, [*first_batch, make_event(5, 1)]))
    partition_df = spark.read.parquet(
        f"{harness.folder}/events/app=tickets/event_date=2025-01-01"
    )
    assert collect_sorted_rows(partition_df, "event_id") == [(1,), (5,)]


def test_similar_app_names_get_separate_partitions(spark, folder):
    app_names = ["a.b", "a_b", "A_b", "a-b", "", "x" * 300, "x" * 301]
    append_new_events(
        event_table(
            spark,
            [make_event(n, app_name=name) for n, name in enumerate([*app_names, None])],
        ),
        folder,
    )
    append_new_events(
        event_table(spark, [make_event(len(app_names), app_name=None)]), folder
    )
    assert (
        len(list(Path(folder, "events").glob("app=*")))
        == spark.read.parquet(f"{folder}/events").count()
        == 8
    )
    for event_id, name in enumerate(app_names):
        assert collect_sorted_rows(
            lookup_events(spark, folder, name), "event_id", "app_name"
        ) == [(event_id, name)]
    assert lookup_events(spark, folder, "unknown").count() == 0


def test_event_lookup_prunes_partitions_by_app_and_date(spark, folder, capsys):
    stored_events = [
        make_event(n, n * MINUTES_PER_DAY / 4, app_name=("tickets", "snacks")[n % 2])
        for n in range(40)
    ]
    append_new_events(event_table(spark, stored_events), folder)
    date_range = {"start": "2025-01-03", "until": "2025-01-04"}
    assert (
        count_scanned_rows(lookup_events(spark, folder, "tickets", **date_range)) == 2
    )
    result_df = lookup_events(spark, folder, "tickets", **date_range)
    assert collect_sorted_rows(result_df) == collect_sorted_rows(
        event_table(spark, [stored_events[8], stored_events[10]])
    )
    result_df.explain("formatted")
    partition_filter_pattern = (
        r"PartitionFilters: .*event_date\S* >= 2025-01-03.*event_date\S* <= 2025-01-03"
    )
    assert re.search(partition_filter_pattern, capsys.readouterr().out)


def test_late_event_deduplication_avoids_full_partition_scan(spark, folder):
    for start_id in range(0, 900, 300):
        append_new_events(
            event_table(
                spark, [make_event(n, n) for n in range(start_id, start_id + 300)]
            ),
            folder,
        )
    late_event = make_event(900, 5, creation_time=at_minute(9 * MINUTES_PER_DAY))
    assert (
        count_scanned_rows(
            find_duplicate_candidates(event_table(spark, [late_event]), folder)
        )
        == 0
    )
    candidates_df = find_duplicate_candidates(
        event_table(spark, [late_event, make_event(7, 7)]), folder
    )
    assert count_scanned_rows(candidates_df) <= 300 and collect_sorted_rows(
        candidates_df
    ) == [(7,)]


def test_purchase_lookup_for_few_subjects_avoids_full_scan(spark, folder, tight_limits):
    purchase_links = PurchaseLinks(spark, folder)
    for start_id in range(0, 60_000, 20_000):
        purchase_links.add(
            spark.range(start_id, start_id + 20_000).selectExpr(
                "id % 1000 AS user_id", "id DIV 1000 AS item_id"
            )
        )
    subjects_df = spark.range(0, 1000, 50).selectExpr(
        "'user' AS subject_type", "int(id) AS subject"
    )
    assert set(collect_sorted_rows(purchase_links.around(subjects_df))) >= {
        (user, item) for user in range(0, 1000, 50) for item in range(60)
    }
    assert count_scanned_rows(purchase_links.around(subjects_df)) < 12_000


def test_compacted_layers_are_cleaned_up(spark, folder):
    keyed_table = KeyedTable(
        spark, folder, "key bigint, value bigint", ["key"], most_layers=1
    )
    for value in range(5):
        keyed_table.upsert(
            table(spark, [(value % 2, value)], "key bigint, value bigint")
        )
    assert collect_sorted_rows(keyed_table.read()) == [(0, 4), (1, 3)]
    assert len(list(Path(folder).glob("v*/rows-*"))) == 3


def test_holdouts_handle_late_and_duplicate_purchases(spark, tmp_path):
    harness = FileStreamHarness(spark, tmp_path, schemas.EVENTS_SCHEMA)
    harness.deliver(
        make_purchase(1, 1, 10, 5),
        make_purchase(2, 2, 10, 1),
        make_purchase(3, 2, 20, 2),
        make_purchase(4, 3, 10, 0),
    )
    assert collect_sorted_rows(
        events.keep_holdouts(
            harness.stream, TICKET_PURCHASE_RULE, harness.folder
        ).finish()
    ) == [(2, 20, at_minute(2), 1)]
    harness.forget_last_commit()
    harness.deliver(
        make_purchase(5, 1, 20, -90 * MINUTES_PER_DAY),
        make_purchase(6, 2, 10, 3),
        make_purchase(4, 3, 10, 0),
    )
    holdouts_df = events.keep_holdouts(
        harness.stream, TICKET_PURCHASE_RULE, harness.folder
    ).finish()
    assert collect_sorted_rows(holdouts_df) == [
        (1, 10, at_minute(5), 1),
        (2, 10, at_minute(3), 1),
    ]


def test_late_set_event_does_not_restore_deleted_properties(spark, tmp_path):
    harness = FileStreamHarness(spark, tmp_path, schemas.EVENTS_SCHEMA)
    harness.deliver(
        edit(1, 5, "$unset", "x", {"a": ""}),
        edit(2, 5, "$delete", "y"),
        edit(3, 5, "$set", "z", {"a": "1"}),
    )
    events.keep_properties(harness.stream, "tickets", harness.folder).finish()
    harness.forget_last_commit()
    properties = {"a": "2", "b": None}
    harness.deliver(
        edit(4, 1, "$set", "x", properties),
        edit(5, 1, "$set", "y", properties),
        edit(6, 9, "$delete", "z"),
    )
    assert collect_sorted_rows(
        events.keep_properties(harness.stream, "tickets", harness.folder).finish()
    ) == [("user", "x", "b", None)]


def test_late_report_updates_its_throughput_window(spark, tmp_path):
    harness = FileStreamHarness(spark, tmp_path, schemas.RUN_STEPS_SCHEMA)
    harness.deliver(
        (1, 5, 0, 60, 0.5, at_minute(0)),
        (1, 6, 0, 60, 0.5, at_minute(0.5)),
        (1, 8, 0, 60, None, at_minute(MINUTES_PER_DAY)),
    )
    runs.keep_throughput(harness.stream, harness.folder).finish()
    harness.forget_last_commit()
    harness.deliver(
        (1, 6, 0, 60, 0.5, at_minute(0.5)),
        (1, 7, 0, 30, 0.5, at_minute(0.9)),
        (1, 6, 0, 60, 0.5, at_minute(1)),
    )
    windows = collect_sorted_rows(
        runs.keep_throughput(harness.stream, harness.folder).finish()
    )
    assert windows == [
        (1, at_minute(0), 2, 90, 1.5),
        (1, at_minute(1), 1, 60, 1.0),
        (1, at_minute(MINUTES_PER_DAY), 1, 60, 1.0),
    ]


def test_earlier_step_replaces_existing_alert(spark, tmp_path):
    def make_hr_metric(metric_id, run_id, value, step):
        return metric_id, run_id, "HR", value, None, step, at_minute(metric_id)

    harness = FileStreamHarness(spark, tmp_path, schemas.RUN_METRICS_SCHEMA)
    harness.deliver(make_hr_metric(1, 1, "0.7", 20), make_hr_metric(2, 2, "0.9", 5))
    harness.deliver(make_hr_metric(3, 3, "inf", 5), make_hr_metric(4, 3, "1", None))
    runs.keep_alerts(harness.stream, harness.folder).finish()
    harness.deliver(make_hr_metric(5, 1, "0.635", 10), make_hr_metric(6, 2, "0.1", 5))
    assert collect_sorted_rows(
        runs.keep_alerts(harness.stream, harness.folder).finish()
    ) == [(1, 10, 0.635, at_minute(5)), (2, 5, 0.9, at_minute(2))]


def test_stale_update_changes_counts_but_not_status(spark, tmp_path):
    harness = FileStreamHarness(spark, tmp_path, schemas.RUN_UPDATES_SCHEMA)
    harness.deliver(
        (2, 1, "failure", at_minute(2), "a"), (4, 1, "success", at_minute(3), None)
    )
    job = runs.keep_status(harness.stream, harness.folder, interval="1 second")
    job.query.processAllAvailable()
    job.query.stop()
    harness.deliver(
        (2, 1, "failure", at_minute(2), "a"),
        (3, 1, "failure", at_minute(3), "a"),
        (1, 1, "running", at_minute(0), "a"),
    )
    assert collect_sorted_rows(
        runs.keep_status(harness.stream, harness.folder).finish()
    ) == [(1, "success", at_minute(3), None, at_minute(0), 2)]


def test_result_is_independent_of_micro_batch_boundaries(spark, tmp_path):
    harness = FileStreamHarness(
        spark, tmp_path, schemas.RUN_METRICS_SCHEMA, files_per_batch=1
    )
    for step in range(18, 0, -1):
        harness.deliver((step, step % 3, "HR", "0.7", None, step, at_minute(0)))
    job = runs.keep_alerts(harness.stream, harness.folder)
    assert collect_sorted_rows(job.finish(), "run_id", "global_step") == [
        (0, 3),
        (1, 1),
        (2, 2),
    ]
    assert job.query.lastProgress["batchId"] == 17
