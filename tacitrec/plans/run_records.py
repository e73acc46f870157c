"""Jobs that summarize, normalize and archive training run logs."""

from __future__ import annotations

import logging
import posixpath
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, count_if, isnull

from tacitrec.core.numbering import add_group_row_index
from tacitrec.core.partitions import compute_num_partitions
from tacitrec.core.scratch import stage_table
from tacitrec.operators import runs
from tacitrec.operators.marks import canonical_lines, parse_marks, time_to_target
from tacitrec.operators.throughput import rates_by_mark
from tacitrec.plans.progress import AVERAGE_RATE, CURRENT_RATE
from tacitrec.sources.run_log import (
    log_folder,
    metric_log,
    read_metrics,
    read_output,
    read_steps,
    read_updates,
)
from tacitrec.sources.text_files import read_lines
from tacitrec.sources.versions import VersionStore

# Maps each report name to its builder function and the readers for its input logs.
RUN_REPORTS = {
    "runs": (runs.run_records, [read_updates]),
    "epochs": (runs.summarize_epochs, [read_steps, read_metrics]),
    "final-stats": (runs.final_stats, [read_steps, read_metrics]),
    "throughput": (
        partial(rates_by_mark, every_steps=runs.LOG_EVERY_STEPS),
        [read_steps],
    ),
    "early-stops": (runs.early_stops, [read_updates, read_metrics]),
    "bands": (runs.judge_benchmarks, [read_updates, read_metrics]),
    "time-to-target": (lambda lines: time_to_target(parse_marks(lines)), [read_output]),
}

_MIN_LINES_PER_WRITER = 1 << 10

_log = logging.getLogger(__name__)


def build_run_report(spark: SparkSession, model_folder: str, name: str) -> DataFrame:
    """Build the named report from :data:`RUN_REPORTS` for the runs this library logged in a model folder."""
    build_report, readers = RUN_REPORTS[name]
    return build_report(*[read(spark, log_folder(model_folder)) for read in readers])


def read_logged_steps(spark: SparkSession, model_folder: str, run_id: int) -> DataFrame:
    """Read a run's steps, left-joined with the evaluation and throughput metrics logged for each step."""
    metric_columns = {runs.HR: "hr", runs.NDCG: "ndcg", runs.LOSS: "eval_loss"}
    metric_columns |= {CURRENT_RATE: "current_rate", AVERAGE_RATE: "average_rate"}
    folder = log_folder(model_folder)
    run_filter = col("run_id") == run_id
    pivoted = (
        metric_log(spark, folder)
        .read()
        .filter(run_filter)
        .groupBy("global_step")
        .pivot("name", list(metric_columns))
    )
    metrics = pivoted.max("value").withColumnsRenamed(metric_columns)
    return (
        read_steps(spark, folder)
        .filter(run_filter)
        .join(metrics, "global_step", "left")
    )


def write_compliance_log(
    spark: SparkSession, model_folder: str, run_id: int
) -> DataFrame:
    """Write a run's marks as a canonical text log under ``<model_folder>/compliance``, then read and parse it back.

    Each mark has a 1-based ``line_no`` and a 0-based ``occurrence`` index within its tag.
    """
    folder = posixpath.join(model_folder, "compliance", str(run_id))
    write_clean_logs(
        read_output(spark, log_folder(model_folder)).filter(col("run_id") == run_id),
        folder,
    )
    marks = parse_marks(
        read_lines(spark, VersionStore(spark, folder).current().path("logs"))
    )
    return add_group_row_index(
        marks.withColumn("line_no", col("line_id") + 1),
        ["tag"],
        ["line_no"],
        "occurrence",
    )


@dataclass(frozen=True)
class ParsedOutput:
    """Marks parsed from console output, with counts of marks and unmatched lines."""

    marks: DataFrame
    mark_count: int
    other_lines: int


def extract_marks(lines: DataFrame) -> ParsedOutput:
    """Parse marks from console output, counting unmatched lines in the same pass."""
    observation = Observation()
    marks = stage_table(
        parse_marks(lines.observe(observation, count("*").alias("lines"))), "marks"
    )
    unmatched_count = observation.get["lines"] - marks.rows
    _log.info("found %d marks and %d other lines", marks.rows, unmatched_count)
    return ParsedOutput(marks.table, marks.rows, unmatched_count)


def write_clean_logs(lines: DataFrame, output_folder: str) -> DataFrame:
    """Write each run's marks in canonical form to ``logs/run_id=<id>`` in a new version, and return the lines.

    Large logs are written by multiple tasks, to files whose names sort in line order.
    """
    spark = lines.sparkSession
    canonical_df = canonical_lines(parse_marks(lines))
    version = VersionStore(spark, output_folder).begin()
    num_partitions = compute_num_partitions(
        spark, canonical_df.count(), least=_MIN_LINES_PER_WRITER
    )
    sorted_df = canonical_df.repartitionByRange(
        num_partitions, "run_id", "line_no"
    ).sortWithinPartitions("run_id", "line_no")
    sorted_df.select("run_id", "line").write.partitionBy("run_id").text(
        version.path("logs")
    )
    version.commit({})
    return canonical_df


def write_run_records(updates: DataFrame, output_folder: str) -> DataFrame:
    """Write one nested JSON record per run to a new version that supersedes earlier ones, and read it back.

    The manifest records the total run count and the number of runs with unparseable parameters.
    """
    spark = updates.sparkSession
    records = runs.run_records(updates)
    observation = Observation()
    counts = count("*").alias("runs"), count_if(isnull("run_parameters")).alias(
        "unreadable_params"
    )
    version = VersionStore(spark, output_folder).begin()
    records.observe(observation, *counts).write.json(version.path("runs"))
    version.commit(observation.get)
    return spark.read.schema(records.schema).json(version.path("runs"), mode="FAILFAST")
