"""Tests for preparing indexed ratings with a train/holdout split from events and ratings files."""

from dataclasses import replace
from pathlib import Path

import pytest

from tacitrec.operators.events import PurchaseRule, find_purchases
from tacitrec.operators.ratings import (
    build_ratings,
    validate_indexes,
    get_user_holdouts,
)
from tacitrec.plans import preparation
from tacitrec.sources.schemas import SchemaError
from tacitrec.sources.text_files import read_lines
from tacitrec.sources.versions import VersionStore, read_latest_version
from tests.builders import (
    at_minute,
    make_event,
    event_table,
    make_purchase,
    collect_sorted_rows,
    table,
)

PURCHASES = [
    make_purchase(1, 8, 30, minute=0),
    make_purchase(2, 8, 30, minute=9),
    make_purchase(3, 8, 10, minute=5),
    make_purchase(4, 9, 20, minute=2),
    make_purchase(4, 9, 20, minute=2),
    make_purchase(5, 9, 10, minute=2),
    make_purchase(6, 1, 40, minute=1),
    make_purchase(7, 1, 40, minute=3),
    make_event(8, entity_id="nobody"),
]
INTERACTIONS_SCHEMA = "user_id bigint, item_id bigint, ts timestamp_ntz"


def test_prepares_and_writes_ratings_from_events(spark, folder, tight_limits):
    preparation.prepare_event_ratings(
        event_table(spark, PURCHASES), "tickets", "purchased-event", folder
    )
    ratings = preparation.read_ratings(spark, folder)
    assert collect_sorted_rows(ratings.table) == [
        (8, 10, 1, 0, 1, at_minute(5), False),
        (8, 30, 1, 2, 1, at_minute(9), True),
        (9, 10, 0, 0, 1, at_minute(2), False),
        (9, 20, 0, 1, 1, at_minute(2), True),
    ]
    assert (ratings.user_count, ratings.item_count, ratings.positive_count) == (2, 3, 2)
    assert collect_sorted_rows(ratings.holdouts) == [(8, 30, 1, 2), (9, 20, 0, 1)]
    assert collect_sorted_rows(
        read_latest_version(spark, folder, "quarantine"), "event_id", "reason"
    ) == [(8, "bad_user")]


def test_rejects_events_with_mismatched_schema(spark, folder):
    events_df = event_table(spark, PURCHASES).selectExpr(
        "* EXCEPT (event_time, channel)", "'noon' AS event_time"
    )
    with pytest.raises(
        SchemaError,
        match="channel should be string but is missing; event_time should be",
    ):
        preparation.prepare_event_ratings(
            events_df, "tickets", "purchased-event", folder
        )


def test_validate_indexes_detects_missing_id(spark):
    ratings = build_ratings(
        table(spark, [(1, 1, at_minute(0)), (1, 2, at_minute(1))], INTERACTIONS_SCHEMA)
    )
    with pytest.raises(ValueError, match="item map has 1 entries"):
        validate_indexes(replace(ratings, items=ratings.items.filter("item_ix = 1")))


def test_drops_interactions_with_nulls(spark):
    rows = [
        (1, 1, at_minute(0)),
        (1, 2, at_minute(0)),
        (1, 3, None),
        (1, None, at_minute(5)),
        (None, 1, at_minute(0)),
        (None, 2, at_minute(0)),
    ]
    assert collect_sorted_rows(
        get_user_holdouts(table(spark, rows, INTERACTIONS_SCHEMA))
    ) == [(1, 2, at_minute(0), 1)]


def test_ratings_files_are_prepared_cached_and_rebuilt(spark, tmp_path, folder):
    # These malformed lines are synthetic test data.
    malformed_lines = [
        "",
        "7;5;1;100",
        "7,5,1",
        "7,5,1,100,9",
        " 7,5,1,100",
        "7,5,1,100\r\r",
    ]
    first_file_lines = [
        "user_id,item_id,rating,timestamp\r",
        "7,60,4.5,300\r",
        "2,99,1,1",
        '7,50,"x,300',
        *malformed_lines,
    ]
    paths = [tmp_path / "a.csv", tmp_path / "b.csv"]
    paths[0].write_bytes("\n".join(first_file_lines).encode() + b"\n")
    paths[1].write_bytes(
        b"user_id,item_id,rating,timestamp\n007,60,,300\n3,50,1,20\n3,40,1,10\n"
    )
    read_calls = []

    def prepare_ratings():
        def read_source():
            read_calls.append(True)
            return read_lines(spark, *map(str, paths))

        return collect_sorted_rows(
            preparation.prepare_file_ratings(
                spark, read_source, folder, min_ratings=2
            ).table
        )

    expected = [
        (1, 7, 60, 0, 0, 300, False),
        (3, 7, 50, 0, 1, 300, False),
        (11, 7, 60, 0, 0, 300, True),
        (12, 3, 50, 1, 1, 20, True),
        (13, 3, 40, 1, 2, 10, False),
    ]
    assert prepare_ratings() == expected
    assert collect_sorted_rows(
        read_latest_version(spark, folder, "quarantine"), "line"
    ) == [(line,) for line in sorted(malformed_lines)]
    assert prepare_ratings() == expected and len(read_calls) == 1

    next(
        Path(VersionStore(spark, folder).current().path("item_map")).glob("*.parquet")
    ).unlink()
    assert prepare_ratings() == expected and len(read_calls) == 2


def test_merge_keeps_latest_purchase_and_is_idempotent(spark, folder):
    def merge_events(*events):
        purchases_df = find_purchases(
            event_table(spark, events), PurchaseRule("tickets")
        )
        return collect_sorted_rows(
            preparation.merge_purchases(latest_purchases, purchases_df),
            "item_id",
            "change",
        )

    latest_purchases = preparation.open_latest_purchases(spark, folder)
    merge_events(make_purchase(5, 1, 1, minute=5), make_purchase(6, 1, 2, minute=5))
    second_batch = (
        make_purchase(9, 1, 1, minute=4),
        make_purchase(7, 1, 2, minute=5),
        make_purchase(1, 1, 3, minute=0),
    )
    assert merge_events(*second_batch) == [(2, "updated"), (3, "inserted")]
    assert merge_events(*second_batch) == []
    assert collect_sorted_rows(latest_purchases.read(), "item_id", "event_id") == [
        (1, 5),
        (2, 7),
        (3, 1),
    ]
