"""Tests for training run parameters, metrics, log marks and throughput. All log lines are synthetic."""

import json
import random
from itertools import accumulate, pairwise

import pytest

from tacitrec.functions.json_values import (
    json_number,
    extract_json_members,
    typed_members,
    cast_variant,
)
from tacitrec.operators import runs
from tacitrec.operators.throughput import rates_by_mark
from tacitrec.plans.run_records import (
    extract_marks,
    write_clean_logs,
    write_run_records,
)
from tacitrec.sources import schemas
from tacitrec.sources.text_files import read_lines
from tacitrec.sources.versions import VersionStore
from tests.builders import at_minute, collect_sorted_rows, table


def evaluate_expression(spark, expression, texts):
    result_df = table(spark, enumerate(texts), "id int, text string").select(
        "id", expression("text")
    )
    return [value for _, value in sorted(result_df.collect())]


def make_log_lines(spark, lines):
    return table(
        spark,
        [(line_id, 1, line) for line_id, line in enumerate(lines)],
        schemas.RUN_LOG_LINES_SCHEMA,
    )


def test_json_number_accepts_only_well_formed_finite_numbers(spark):
    valid_cases = {"0": 0.0, "-1.5": -1.5, "2E+2": 200.0, "1e-400": 0.0}
    invalid_inputs = [
        None,
        "",
        "nan",
        "Infinity",
        "1e400",
        "0,5",
        "1d",
        "1 ",
        "1\n",
        "+1",
        "01",
        ".5",
        "5.",
        "0x10",
        "٣",
    ]
    assert evaluate_expression(spark, json_number, [*valid_cases, *invalid_inputs]) == [
        *valid_cases.values(),
        *[None] * len(invalid_inputs),
    ]


def test_parameters_are_tagged_by_json_type(spark):
    text = """ {"s": "a\\u00e9", "t": true, "n": null, "i": 1, "i": -7, "f": 1.0, "e": 1e2, "Z": "1",
                "big": 9223372036854775808, "list": [1.50, {"k": "a b"}]} """
    invalid_inputs = [
        None,
        "",
        "[]",
        "7",
        '{"a": 1',
        '{"a": 1} x',
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 1,}',
    ]
    members, empty_result, *invalid_results = evaluate_expression(
        spark, typed_members, [text, "{}", *invalid_inputs]
    )
    assert [tuple(member) for member in members] == [
        ("Z", "1", None, None, None),
        ("big", None, None, 2.0**63, None),
        ("e", None, None, 100.0, None),
        ("f", None, None, 1.0, None),
        ("i", None, -7, None, None),
        ("list", '[1.50,{"k":"a b"}]', None, None, None),
        ("n", "None", None, None, None),
        ("s", "aé", None, None, None),
        ("t", None, None, None, "True"),
    ]
    assert empty_result == [] and invalid_results == [None] * len(invalid_inputs)


def test_extract_json_members_preserves_types_and_requires_single_valid_object(spark):
    all_nulls = None, None, None
    cases = {
        ' {"a": 1} ': (1, 1.0, None),
        '{"a": 1.0}': (None, 1.0, None),
        '{"a": 1e0, "b": {"c": 1, "c": 2}}': (None, 1.0, None),
        '{"a": "x", "a": 0.635}': (None, 0.635, None),
        '{"a": 9223372036854775808}': (None, 2.0**63, None),
        '{"a": true}': (None, None, True),
        **dict.fromkeys(
            [
                '{"a": "1"}',
                '{"a": "true"}',
                '{"a": [1]}',
                '{"a": 1, "a": null}',
                '{"A": 1}',
            ],
            all_nulls,
        ),
        **dict.fromkeys(
            [
                '{"a": 1} x',
                '{"a": 1}{}',
                '{"a": 1}]',
                '{"a": 1}, {"_seal": 1}',
                '[{"a": 1}]',
            ],
            all_nulls,
        ),
        **dict.fromkeys(
            [
                None,
                "",
                "1",
                '{"a": 1',
                '{"a": 1, "b": [2',
                "{'a': 1}",
                '{"a": NaN}',
                '{"a": 1,}',
            ],
            all_nulls,
        ),
        **dict.fromkeys(
            ['{"a": 1, "b": tru}', '{"b": 01, "a": 1}', '{"a": 1, "b": "\t"}'],
            all_nulls,
        ),
    }
    members_df = table(spark, enumerate(cases), "id int, text string").select(
        "id", extract_json_members("text", "a").alias("m")
    )
    values_df = members_df.select(
        "id",
        *[
            cast_variant("m.a", data_type)
            for data_type in ("bigint", "double", "boolean")
        ]
    )
    assert (
        dict(
            zip(cases, [row[1:] for row in collect_sorted_rows(values_df)], strict=True)
        )
        == cases
    )


def test_benchmark_report_uses_no_python_udfs(spark, capsys):
    updates_df = table(
        spark,
        [(1, 1, "success", at_minute(0), "a", None, "{}")],
        schemas.RUN_UPDATES_SCHEMA,
    )
    runs.judge_benchmarks(
        updates_df,
        table(
            spark,
            [(1, 1, "HR", "1", None, 1, at_minute(0))],
            schemas.RUN_METRICS_SCHEMA,
        ),
    ).explain()
    plan = capsys.readouterr().out
    assert "Aggregate" in plan and "Python" not in plan


def test_latest_run_record_replaces_previous_record(spark, folder):
    updates = [
        (1, 7, "running", at_minute(0), None, "shop", '{"epochs": 1}'),
        (2, 8, "running", at_minute(0), None, None, '{"cut'),
    ]
    write_run_records(table(spark, updates, schemas.RUN_UPDATES_SCHEMA), folder)
    updates.append((3, 7, "success", at_minute(9), "wide", "shop", '{"epochs": 2}'))
    written_df = write_run_records(
        table(spark, updates, schemas.RUN_UPDATES_SCHEMA), folder
    )
    assert collect_sorted_rows(
        written_df,
        "run_id",
        "dataset.name",
        "test_id",
        "run_date",
        "run_parameters.long_value",
    ) == [
        (7, "shop", "wide", "2025-01-01T00:00:00.000000Z", [2]),
        (8, None, None, "2025-01-01T00:00:00.000000Z", None),
    ]
    assert VersionStore(spark, folder).current().manifest() == {
        "runs": 2,
        "unreadable_params": 1,
    }


def test_log_marks_are_parsed_and_written_in_canonical_form(
    spark, folder, tight_limits
):
    raw_to_canonical = {
        " \tRAW_:::MLPv00.05.0 rec 1.50 (a.py:007) start\r": ":::MLPv0.5.0 rec 1.50 (a.py:007) start",
        ":::MLPv1.10.100 rec 2.0 (a (b).py:1) x: (c:2) y: z": ":::MLPv1.10.100 rec 2.0 (a (b).py:1) x: (c:2) y: z",
        ":::MLPv0.5.0 rec 3.0 (a.py:1) note: one two ": ":::MLPv0.5.0 rec 3.0 (a.py:1) note: one two",
    }
    unmatched_lines = [
        "",
        "free text",
        ":::mlpv0.5.0 rec 1.0 (a:1) x",
        "x :::MLPv0.5.0 rec 1.0 (a:1) x",
    ]
    unmatched_lines += [
        ":::MLPv0.5.0 rec 1 (a:1) x",
        ":::MLPv0.5.0 rec 1.0 (a:1) x: ",
        " :::MLPv0.5.0 rec 1.0 (a:1) x",
    ]
    lines_df = make_log_lines(spark, [*raw_to_canonical, *unmatched_lines] * 4)
    parsed = extract_marks(lines_df)
    assert (parsed.mark_count, parsed.other_lines) == (12, 4 * len(unmatched_lines))
    assert collect_sorted_rows(
        parsed.marks.filter("line_id = 1"), "call_file", "tag", "value"
    ) == [("a (b).py:1) x: (c", "y", "z")]

    canonical_lines = list(raw_to_canonical.values()) * 4
    assert collect_sorted_rows(
        write_clean_logs(lines_df, folder), "line_no", "line"
    ) == list(enumerate(canonical_lines, 1))
    written_df = read_lines(spark, VersionStore(spark, folder).current().path("logs"))
    assert collect_sorted_rows(written_df, "line_id", "run_id", "line") == [
        (line_id, 1, line) for line_id, line in enumerate(canonical_lines)
    ]


def test_step_based_throughput_handles_missing_steps_and_bucket_boundaries(
    spark, any_limits
):
    rng, reports, expected = random.Random(0), [], []
    for run_id, sample_rate in enumerate([1.0, 0.7, 0.3, 0.05]):
        steps = [step for step in range(1, 150) if rng.random() < sample_rate]
        minutes = {step: step - 9 * (step % 31 == 0) for step in steps}
        reports += [
            (run_id, step, 0, 60, None, at_minute(minutes[step] + delay))
            for step in steps
            for delay in (0, 500)
        ]
        marks = []
        for step in steps:
            if step >= (marks[-1] + 3 if marks else 6):
                marks.append(step)
        for previous, mark in pairwise(marks):
            deltas = [
                (mark - start, minutes[mark] - minutes[start])
                for start in (previous, marks[0])
            ]
            expected.append(
                (
                    run_id,
                    mark,
                    *[
                        pytest.approx(num_steps / elapsed) if elapsed > 0 else None
                        for num_steps, elapsed in deltas
                    ],
                )
            )
    rates_df = rates_by_mark(
        table(spark, reports, schemas.RUN_STEPS_SCHEMA), every_steps=3
    )
    assert collect_sorted_rows(rates_df.drop("finished_at")) == expected


def test_time_based_throughput_handles_pauses_and_backward_clock_jumps(
    spark, any_limits
):
    rng, reports, expected = random.Random(0), [], []
    for run_id in range(3):
        time_deltas = rng.choices(
            [1, 2, 0, 40, -25, -700], [60, 30, 5, 3, 2, 0.05], k=1500
        )
        minutes = {
            step: minute
            for step, minute in enumerate(accumulate(time_deltas), 1)
            if rng.random() < 0.8
        }
        reports += [
            (run_id, step, 0, 60, None, at_minute(minute))
            for step, minute in minutes.items()
        ]
        marks = []
        for step, minute in minutes.items():
            if step > 5 and (not marks or minute >= minutes[marks[-1]] + 7):
                marks.append(step)
        for previous, mark in pairwise(marks):
            rates = [
                pytest.approx((mark - start) / (minutes[mark] - minutes[start]))
                for start in (previous, marks[0])
            ]
            expected.append((run_id, mark, at_minute(minutes[mark]), *rates))
    assert (
        collect_sorted_rows(
            rates_by_mark(
                table(spark, reports, schemas.RUN_STEPS_SCHEMA), every_seconds=420
            )
        )
        == expected
    )


@pytest.mark.parametrize("interval", [{}, {"every_steps": 5, "every_seconds": 5}])
def test_interval_requires_exactly_one_of_steps_or_seconds(spark, interval):
    with pytest.raises(ValueError, match="either in steps or in seconds"):
        rates_by_mark(table(spark, [], schemas.RUN_STEPS_SCHEMA), **interval)


def test_run_stops_at_first_deduplicated_metric_reaching_threshold(spark, tight_limits):
    params = {
        1: '{"hr_threshold": 0.5}',
        2: '{"hr_threshold": "0.5"}',
        3: '{"hr_threshold": 1}',
    }
    updates = [
        (run_id, run_id, "running", at_minute(0), None, None, text)
        for run_id, text in params.items()
    ]
    values = [
        (1, "0.9", 10),
        (1, "0.4", 10),
        (1, "0.5", 20),
        (1, "oops", 20),
        (1, "0.8", 30),
        (2, "0.9", 10),
    ]
    metrics = [
        (n, run_id, "HR", value, None, step, at_minute(n))
        for n, (run_id, value, step) in enumerate(values)
    ]
    stops_df = runs.early_stops(
        table(spark, updates, schemas.RUN_UPDATES_SCHEMA),
        table(spark, metrics, schemas.RUN_METRICS_SCHEMA),
    )
    assert collect_sorted_rows(stops_df) == [
        (1, 0.5, 3, 2, 20, 0.5),
        (2, None, 1, None, None, None),
        (3, 1.0, 0, None, None, None),
    ]
