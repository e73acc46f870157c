"""Training throughput in examples per second, measured at step or time intervals."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    count,
    expr,
    get,
    lit,
    sort_array,
    struct,
    transform,
    window,
)

from tacitrec.core.arrivals import deduplicate_rows
from tacitrec.core.scratch import stage_table
from tacitrec.core.session import ResourceLimits
from tacitrec.functions.arithmetic import int_div
from tacitrec.functions.measures import rate_per_second
from tacitrec.functions.times import seconds_between
from tacitrec.operators.runs import LOG_EVERY_STEPS, deduplicate_step_reports

WARM_UP_STEPS = 5

_MARK_TYPE = "struct<global_step:bigint,finished_at:timestamp_ntz,batch_size:int,progress:bigint>"
_CARRYOVER_SCHEMA = (
    f"run_id bigint, span bigint, first_mark {_MARK_TYPE}, carried_mark {_MARK_TYPE}"
)


def compute_windowed_throughput(
    steps: DataFrame, window_seconds: int = 60, warm_up: int = WARM_UP_STEPS
) -> DataFrame:
    """Compute throughput per run and time window from deduplicated reports after the warm-up. Supports streaming."""
    reports = steps.filter(col("global_step") > warm_up).select(
        "run_id", "global_step", "finished_at", "batch_size"
    )
    return (
        deduplicate_rows(reports)
        .groupBy("run_id", window("finished_at", f"{window_seconds} seconds"))
        .agg(count("*").alias("steps"), F.sum("batch_size").alias("examples"))
        .selectExpr("run_id", "window.start AS window_start", "steps", "examples")
        .withColumn("examples_per_second", col("examples") / window_seconds)
    )


def rates_by_mark(
    steps: DataFrame,
    *,
    every_steps: int | None = None,
    every_seconds: float | None = None,
    warm_up: int = WARM_UP_STEPS,
) -> DataFrame:
    """Compute throughput since the previous mark and since the first, at each mark after a run's first.

    A mark is a step at which throughput is measured. The first is the first reported step after the warm-up. Each
    subsequent mark is the first step at least ``every_steps`` or ``every_seconds`` later; exactly one of the two must
    be given. Although each mark depends on the previous one, long runs are still processed in parallel: they are
    split into spans of steps, and only the span summaries are scanned sequentially.
    """
    if (every_steps is None) == (every_seconds is None):
        raise ValueError("give the interval either in steps or in seconds")
    if every_seconds is None:
        every, progress_expr = every_steps, "global_step"
    else:
        every = round(every_seconds * 1e6)
        progress_expr = (
            "timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01', finished_at)"
        )
    if every < 1:
        raise ValueError("the interval must be positive")
    steps_per_span = (
        min(every, LOG_EVERY_STEPS) * ResourceLimits.of(steps.sparkSession).block_rows
    )
    report = struct("global_step", "finished_at", "batch_size", "progress")
    spans = stage_table(
        deduplicate_step_reports(steps.filter(col("global_step") > warm_up))
        .withColumn("progress", expr(progress_expr))
        .filter("progress IS NOT NULL")
        .groupBy(
            "run_id",
            int_div(col("global_step") - warm_up, steps_per_span).alias("span"),
        )
        .agg(
            sort_array(collect_list(report)).alias("reports"),
            F.max("progress").alias("furthest"),
        ),
        "step-spans",
        last_span="max(span)",
    )
    if spans.measures["last_span"]:
        with_carryovers = spans.table.join(
            _get_span_carryovers(spans.table, every), ["run_id", "span"]
        )
    else:
        with_carryovers = spans.table.withColumns(
            dict.fromkeys(["first_mark", "carried_mark"], lit(None).cast(_MARK_TYPE))
        )

    @arrow_udf("array<int>")
    def find_mark_indexes_udf(
        span_progress: pa.Array, carried_progress: pa.Array
    ) -> pa.Array:
        span_inputs = zip(span_progress, carried_progress.to_pylist(), strict=True)
        return pa.array(
            [
                _find_mark_indexes(_running_max_progress(span), last_mark, every)
                for span, last_mark in span_inputs
            ],
            pa.list_(pa.int32()),
        )

    mark_indexes = find_mark_indexes_udf("reports.progress", "carried_mark.progress")
    intervals = with_carryovers.withColumn(
        "marks", transform(mark_indexes, lambda index: get("reports", index))
    ).selectExpr(
        "run_id",
        """inline(transform(marks, (mark, place) -> named_struct(
            'mark', mark,
            'previous', coalesce(get(marks, place - 1), carried_mark),
            'first', coalesce(first_mark, marks[0]))))""",
    )
    rates = _rate_since("previous").alias("current_rate"), _rate_since("first").alias(
        "average_rate"
    )
    return intervals.filter("previous IS NOT NULL").select(
        "run_id", "mark.global_step", "mark.finished_at", *rates
    )


def _rate_since(start_col: str) -> Column:
    examples = expr(
        f"double(mark.batch_size) * (mark.global_step - {start_col}.global_step)"
    )
    return rate_per_second(
        examples, seconds_between(f"{start_col}.finished_at", "mark.finished_at")
    )


def _get_span_carryovers(spans: DataFrame, every: int) -> DataFrame:
    """Return, for each span, the run's first mark and the last mark before the span (null for the first span).

    A span's first mark must exceed the maximum progress of earlier spans, and comes no later than the first report a
    full interval past that maximum. Each span's summary maps these candidate first marks to the resulting last mark.
    """

    @arrow_udf("struct<entries: array<bigint>, last_places: array<bigint>>")
    def compute_transitions_udf(
        span_progress: pa.Array, prior_max_progress: pa.Array
    ) -> pa.Array:
        transitions = []
        for span, prior_max in zip(
            span_progress, prior_max_progress.to_pylist(), strict=True
        ):
            running_max = _running_max_progress(span)
            candidates = slice(
                _first_mark_index(running_max, prior_max, 1),
                _first_mark_index(running_max, prior_max, every) + 1,
            )
            transitions.append(
                {
                    "entries": running_max[candidates],
                    "last_places": _find_last_mark_indexes(running_max, every)[
                        candidates
                    ],
                }
            )
        return pa.array(
            transitions,
            pa.struct(dict.fromkeys(["entries", "last_places"], pa.list_(pa.int64()))),
        )

    preceding_window = (
        Window.partitionBy("run_id")
        .orderBy("span")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_progress = spans.select(
        "run_id",
        "span",
        F.max("furthest").over(preceding_window).alias("reached_before"),
    )
    with_prior_progress = spans.join(prior_progress, ["run_id", "span"])
    with_transitions = with_prior_progress.withColumn(
        "ways", compute_transitions_udf("reports.progress", "reached_before")
    )
    summaries = with_transitions.select(
        "run_id",
        "span",
        "ways.entries",
        transform(
            "ways.last_places", lambda index: get("reports", index.cast("int"))
        ).alias("exits"),
        get("reports", 0).alias("opening"),
    )
    sorted_summaries = summaries.repartition("run_id").sortWithinPartitions(
        "run_id", "span"
    )
    return sorted_summaries.mapInArrow(
        partial(_propagate_marks, every=every), _CARRYOVER_SCHEMA
    )


def _propagate_marks(
    batches: Iterator[pa.RecordBatch], every: int
) -> Iterator[pa.RecordBatch]:
    run_id = first_mark = carried_mark = None
    for batch in batches:
        first_marks, carried_marks = [], []
        for row in range(batch.num_rows):
            if batch["run_id"][row].as_py() != run_id:
                run_id = batch["run_id"][row].as_py()
                first_mark = batch["opening"][row].as_py()
                carried_mark = None
            first_marks.append(first_mark)
            carried_marks.append(carried_mark)
            entries = batch["entries"][row].values.to_numpy()
            entry_index = _first_mark_index(
                entries, carried_mark and carried_mark["progress"], every
            )
            if entry_index < len(entries):
                carried_mark = batch["exits"][row][entry_index].as_py()
        mark_arrays = [
            pa.array(column, batch["opening"].type)
            for column in (first_marks, carried_marks)
        ]
        names = ["run_id", "span", "first_mark", "carried_mark"]
        yield pa.record_batch([batch["run_id"], batch["span"], *mark_arrays], names)


def _running_max_progress(progress: pa.ListScalar) -> np.ndarray:
    """Return the running maximum of progress, so a report whose clock moved backward is never a mark."""
    return np.maximum.accumulate(progress.values.to_numpy())


def _first_mark_index(
    running_max: np.ndarray, carried_progress: int | None, every: int
) -> int:
    return (
        0
        if carried_progress is None
        else int(np.searchsorted(running_max, carried_progress + every))
    )


def _find_mark_indexes(
    running_max: np.ndarray, carried_progress: int | None, every: int
) -> list[int]:
    """Return the indexes of the marks in a span, given the progress at the last mark before it."""
    next_indexes = np.searchsorted(running_max, running_max + every).tolist()
    mark_indexes = []
    index = _first_mark_index(running_max, carried_progress, every)
    while index < len(running_max):
        mark_indexes.append(index)
        index = next_indexes[index]
    return mark_indexes


def _find_last_mark_indexes(running_max: np.ndarray, every: int) -> np.ndarray:
    """Return the index of the span's last mark for each starting index, using pointer doubling."""
    next_indexes = np.searchsorted(running_max, running_max + every)
    last_indexes = np.where(
        next_indexes < len(running_max), next_indexes, np.arange(len(running_max))
    )
    for _ in range(len(running_max).bit_length()):
        last_indexes = last_indexes[last_indexes]
    return last_indexes
