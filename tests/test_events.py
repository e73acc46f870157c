"""Tests for event scans, purchase parsing and property aggregation."""

import pytest

from tacitrec.operators.events import (
    ABSENT,
    PurchaseRule,
    find_events,
    find_purchases,
    find_malformed_purchases,
    preview_apps,
)
from tacitrec.operators.properties import aggregate_entities, aggregate_properties
from tacitrec.queries import events as event_queries
from tests.builders import at_minute, edit, make_event, event_table, collect_sorted_rows

EVENTS = [
    make_event(1, 0),
    make_event(2, 10, channel="mobile"),
    make_event(3, 20, event="viewed-event", entity_id="User-2"),
    make_event(4, 30, target_entity_type=None, target_entity_id=None),
    make_event(5, 40, target_entity_id="Event-9"),
    make_event(6, 0, app_name="Tickets"),
]

PROPERTY_UPDATES = [
    edit(1, 0, "$set", "kept", {"a": "old", "b": None, "c": "gone"}),
    edit(3, 5, "$set", "kept", {"a": "new", "A": "other case"}),
    edit(2, 5, "$set", "kept", {"a": "loses the tie"}),
    edit(4, 6, "$unset", "kept", {"c": "any value"}),
    edit(5, 0, "$set", "deleted", {"a": "1", "b": "2"}),
    edit(6, 1, "$delete", "deleted"),
    edit(7, 2, "$unset", "deleted", {"a": None}),
    edit(8, 0, "$set", "reborn", {"a": "1", "b": "2"}),
    edit(9, 1, "$delete", "reborn", {"b": "ignored"}),
    edit(10, 2, "$set", "reborn", {"a": "3"}),
    edit(11, 0, "$set", "bare"),
    edit(12, 0, "$unset", "never set", {"a": "1"}),
]


@pytest.mark.parametrize(
    ("filters", "event_ids"),
    [
        ({}, [1, 2, 3, 4, 5]),
        ({"channel": "mobile"}, [2]),
        ({"channel": ABSENT}, [1, 3, 4, 5]),
        ({"start": at_minute(10), "until": at_minute(30)}, [2, 3]),
        ({"start": "2025-01-01T01:40+01:00"}, [5]),
        ({"entity_id": "User-2"}, [3]),
        ({"event_names": ["viewed-event"]}, [3]),
        ({"event_names": []}, []),
        ({"target_entity_type": ABSENT}, [4]),
        ({"target_entity_id": "Event-9"}, [5]),
    ],
)
def test_filters_are_optional_and_match_exactly(spark, filters, event_ids):
    filtered_df = find_events(event_table(spark, EVENTS), "tickets", **filters)
    assert collect_sorted_rows(filtered_df, "event_id") == [
        (event_id,) for event_id in event_ids
    ]


def test_app_name_is_required(spark):
    with pytest.raises(ValueError, match="app name"):
        find_events(event_table(spark, EVENTS), None)


def test_filters_are_pushed_down_to_scan(spark, small_data_dir, capsys):
    event_queries.find_events(spark, small_data_dir).explain("formatted")
    (pushed_filters,) = [
        line
        for line in capsys.readouterr().out.splitlines()
        if line.startswith("PushedFilters")
    ]
    for predicate in (
        "EqualTo(app_name,tickets)",
        "EqualTo(channel,mobile)",
        "In(event,",
        "LessThan(event_time,",
    ):
        assert predicate in pushed_filters


def test_preview_of_single_event_app_has_no_second_sample(spark):
    previews = collect_sorted_rows(
        preview_apps(event_table(spark, EVENTS + EVENTS[-1:]))
    )
    assert previews[0] == ("Tickets", 2, 1, 6, None)


def test_purchases_are_either_parsed_or_rejected(spark):
    # These malformed IDs are synthetic test data.
    invalid_user_ids = [
        "user-1",
        "User-",
        "User-1\n",
        " User-1",
        "User--1",
        "User-1.0",
        "User-١",
        "User-" + "1" * 19,
    ]
    events = [
        make_event(event_id, entity_id=user_id, target_entity_id=None)
        for event_id, user_id in enumerate(invalid_user_ids)
    ]
    events += [
        make_event(20, target_entity_id=None),
        make_event(21, target_entity_id="Event-x"),
    ] * 2
    events += [
        make_event(30, entity_id="User-007", target_entity_id="Event-" + "9" * 18),
        make_event(31, event="viewed-event"),
    ]
    events_df = event_table(spark, events)
    rule = PurchaseRule("tickets")
    assert collect_sorted_rows(
        find_purchases(events_df, rule), "user_id", "item_id"
    ) == [(7, 10**18 - 1)]
    expected_reasons = [(event_id, "bad_user") for event_id in range(8)] + [
        (20, "missing_item"),
        (21, "bad_item"),
    ]
    assert (
        collect_sorted_rows(
            find_malformed_purchases(events_df, rule), "event_id", "reason"
        )
        == expected_reasons
    )


def test_property_updates_are_applied_in_event_order(spark, any_limits):
    properties_df = aggregate_properties(
        event_table(spark, PROPERTY_UPDATES[::-1] + PROPERTY_UPDATES),
        required=["a", "b"],
    )
    assert collect_sorted_rows(
        properties_df, "entity_id", "name", "value", "set_at"
    ) == [
        ("kept", "A", "other case", at_minute(5)),
        ("kept", "a", "new", at_minute(5)),
        ("kept", "b", None, at_minute(0)),
    ]


@pytest.mark.parametrize(("required", "first"), [([], 0), (["a"], 1)])
def test_set_creates_entity_and_delete_removes_it(spark, required, first):
    entities_df = aggregate_entities(
        event_table(spark, PROPERTY_UPDATES), ["a"], required
    ).drop("entity_type")
    expected = [
        ("bare", 0, {}, at_minute(0)),
        ("kept", 3, {"a": "new"}, at_minute(6)),
        ("reborn", 1, {"a": "3"}, at_minute(2)),
    ]
    assert collect_sorted_rows(entities_df) == expected[first:]
