"""Mix sources to target weights using pivotal dependent rounding (Deville and Tillé, Biometrika 1998).

All documents in a source have the same expected number of copies, which is usually fractional. Each pivot step makes
a random, unbiased transfer between two documents' fractional parts so that one becomes 0 or 1. The total word count is
preserved, so each source meets its target up to one residual fraction. Bounded-size groups are processed in parallel
and their residuals are merged by tree reduction, so even the largest source is distributed across the whole cluster.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
)

from tacitrec.core.numbering import add_row_index
from tacitrec.core.scratch import stage_table
from tacitrec.functions.arithmetic import ceil_div
from tacitrec.functions.arrow import to_array
from tacitrec.functions.draws import random_key, splitmix64_at
from tacitrec.llm.lookups import LookupTable, to_keyed_rows, stage_with_row_ids, row_key
from tacitrec.llm.texts import WORD_PATTERN, word_count

# Adds a ``weight`` column to a table with one row per ``source``.
WeightingFunction = Callable[[DataFrame], DataFrame]


def weights_by_name(
    weights: dict[str | None, float], default: float = 0.0
) -> WeightingFunction:
    """Return a function that assigns weights by source name, using ``default`` for unlisted sources."""
    cases = [
        when(col("source").eqNullSafe(name), float(weight))
        for name, weight in weights.items()
    ]
    return lambda sources: sources.withColumn(
        "weight", coalesce(*cases, lit(float(default)))
    )


def round_robin_weights(weights: Sequence[float]) -> WeightingFunction:
    """Return a function that assigns weights round-robin to sources sorted by code point, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        indexed = add_row_index(
            sources, [col("source").asc_nulls_last()], "place"
        ).table
        weight = lit([float(weight) for weight in weights])[
            (col("place") % len(weights)).cast("int")
        ]
        return indexed.withColumn("weight", weight).drop("place")

    return assign_weights


@dataclass(frozen=True)
class MixConfig:
    """Settings for a data mix. Results are deterministic for the same settings and rows, regardless of partitioning.

    Attributes:
        weighting: assigns a weight to each source. Sources with a null or non-positive weight are excluded.
        volume: target word count, as a multiple of the total input word count.
        most_copies: maximum copies per document. A capped source's shortfall is redistributed to the other sources.
        fan_in: approximate number of inputs per node of the reduction tree.
    """

    weighting: WeightingFunction
    volume: float = 1.0
    most_copies: int = 2
    seed: int = 0
    fan_in: int = 1 << 12

    def __post_init__(self) -> None:
        if self.volume < 0 or self.most_copies < 1 or self.fan_in < 2:
            raise ValueError(
                "a mix needs volume >= 0, most_copies >= 1 and fan_in >= 2"
            )


def plan_mix(
    documents: DataFrame,
    config: MixConfig,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Return each row's id, source, ``size`` in words, ``source_size``, source ``target`` and number of ``copies``.

    Each source's sampled word count is within half a document of its target. Null is treated as a regular source.
    Texts that are null or have no words are never sampled. Rows with the same id and source, including null ids, are all
    counted and get the same number of copies. Empty input produces an empty plan. No other columns are read.
    """
    document_sizes = _compute_document_sizes(
        documents, id_column, text_column, source_column
    )
    targets = _compute_source_targets(document_sizes, config)
    plan = targets.onto(
        _copies(document_sizes, targets, config).onto(document_sizes, "key", "left"),
        "source_key",
    )
    copies = (
        when(col("size") > 0, coalesce("copies", lit(0))).otherwise(0).alias("copies")
    )
    key_columns = col("id").alias(id_column), col("source").alias(source_column)
    return plan.select(*key_columns, "size", "source_size", "target", copies)


def mix_documents(
    documents: DataFrame,
    config: MixConfig,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Replicate each row by its copy count from :func:`plan_mix`, preserving all columns."""
    document_sizes = _compute_document_sizes(
        documents, id_column, text_column, source_column
    )
    copies = _copies(
        document_sizes, _compute_source_targets(document_sizes, config), config
    )
    non_empty = documents.filter(col(text_column).rlike(WORD_PATTERN))
    sampled = copies.onto(
        to_keyed_rows(non_empty, row_key(id_column, source_column)), "key"
    )
    return sampled.select("row", explode(sequence(lit(1), "copies"))).select("row.*")


def _compute_document_sizes(
    documents: DataFrame, id_column: str, text_column: str, source_column: str
) -> DataFrame:
    document_sizes = documents.select(
        col(id_column).alias("id"),
        col(source_column).alias("source"),
        word_count(text_column).alias("size"),
    )
    keys = {"key": row_key("id", "source"), "source_key": row_key("source")}
    return stage_with_row_ids(document_sizes, "sizes").withColumns(keys)


def _compute_source_targets(
    document_sizes: DataFrame, config: MixConfig
) -> LookupTable:
    """Compute each source's word count, target word count and number of reduction tree leaves."""
    source_sizes = document_sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), count("*").alias("documents")
    )
    weighted = config.weighting(source_sizes).withColumn(
        "weight", greatest(col("weight").cast("double"), lit(0.0))
    )
    sources = stage_table(weighted, "sources", words="coalesce(sum(source_size), 0)")
    capacity = col("source_size") * float(config.most_copies)
    words_per_weight = _solve_words_per_weight(
        sources.table, capacity, config.volume * sources.measures["words"]
    )
    targets = sources.table.select(
        row_key("source").alias("source_key"),
        "source_size",
        least(capacity, col("weight") * words_per_weight).alias("target"),
        ceil(col("documents") / config.fan_in).alias("leaves"),
    )
    return LookupTable.of(targets, "targets", most_leaves="coalesce(max(leaves), 1)")


def _solve_words_per_weight(
    sources: DataFrame, capacity: Column, budget: float
) -> float:
    """Find words per unit weight by water-filling: reallocate the remaining budget until no more sources hit capacity."""
    words_per_weight = 0.0
    while True:
        is_capped = capacity <= col("weight") * words_per_weight
        capped_words, uncapped_weight = sources.agg(
            F.sum(when(is_capped, capacity).otherwise(0.0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        # The tolerance prevents floating-point error in the sums from causing an infinite loop.
        if not uncapped_weight or (
            budget - capped_words
        ) / uncapped_weight <= words_per_weight * (1 + 1e-14):
            return words_per_weight
        words_per_weight = (budget - capped_words) / uncapped_weight


def _copies(
    document_sizes: DataFrame, targets: LookupTable, config: MixConfig
) -> LookupTable:
    """Compute the number of ``copies`` for each ``key`` that is sampled at least once."""
    units = (
        document_sizes.filter("size > 0")
        .groupBy("key", "source_key")
        .agg(F.sum("size").alias("size"))
    )
    pending = targets.onto(units, "source_key").select(
        "key",
        "source_key",
        "size",
        expr("target / source_size AS due"),
        col("leaves").alias("nodes"),
        pmod(random_key(config.seed, "leaf", "key"), col("leaves")).alias("node"),
        random_key(config.seed, "pivot", "key").alias("draws"),
    )
    finalized = []
    num_nodes = targets.measures["most_leaves"]
    while True:
        level_result = stage_table(
            _apply_pivotal_sampling(pending, len(finalized)), "pivots"
        ).table
        if num_nodes == 1:
            break
        finalized.append(level_result.filter("due = floor(due)"))
        parent_columns = {
            "node": expr(f"node div {config.fan_in}"),
            "nodes": ceil(col("nodes") / config.fan_in),
        }
        pending = level_result.filter("due != floor(due)").withColumns(parent_columns)
        num_nodes = ceil_div(num_nodes, config.fan_in)
    copies = reduce(DataFrame.unionByName, finalized, level_result).select(
        "key", expr("int(due) AS copies")
    )
    return LookupTable.of(copies.filter("copies > 0"), "copies")


def _apply_pivotal_sampling(units: DataFrame, height: int) -> DataFrame:
    """Round ``due`` to an integer, leaving at most one fractional row per tree node and none at a source's root."""

    def sample_node(node: pa.Table) -> pa.Table:
        # Process large documents first, so the residual fraction is likely to belong to a small document.
        node = node.sort_by(
            [("size", "descending"), ("draws", "ascending"), ("key", "ascending")]
        )
        random_bits = splitmix64_at(to_array(node["draws"]), np.full(len(node), height))
        fractions, integer_parts = np.modf(to_array(node["due"]))
        uniform_draws = (random_bits % (1 << 53) / (1 << 53)).tolist()
        round_fractions = pivot_to_the_end if node["nodes"][0].as_py() == 1 else pivot
        copies = integer_parts + round_fractions(
            fractions.tolist(), node["size"].to_pylist(), uniform_draws
        )
        return node.set_column(node.column_names.index("due"), "due", pa.array(copies))

    return units.groupBy("source_key", "node").applyInArrow(
        sample_node, units.schema.toNullable()
    )


def pivot(
    fractions: list[float], sizes: list[int], chances: list[float]
) -> list[float]:
    """Round all but at most one fraction to 0 or 1, preserving each expected value and the size-weighted sum."""
    rounded, residual = list(fractions), None
    for current, draw in enumerate(chances):
        if not 0 < rounded[current] < 1:
            continue
        if residual is None:
            residual = current
            continue
        max_increase = min(
            sizes[residual] * (1 - rounded[residual]), sizes[current] * rounded[current]
        )
        max_decrease = min(
            sizes[residual] * rounded[residual], sizes[current] * (1 - rounded[current])
        )
        recipient, donor = (
            (residual, current)
            if draw * (max_increase + max_decrease) < max_decrease
            else (current, residual)
        )
        pair_words = (
            sizes[recipient] * rounded[recipient] + sizes[donor] * rounded[donor]
        )
        rounded[recipient] = min(pair_words / sizes[recipient], 1.0)
        rounded[donor] = max(pair_words - sizes[recipient], 0.0) / sizes[donor]
        residual = next(
            (index for index in (recipient, donor) if 0 < rounded[index] < 1), None
        )
    return rounded


def pivot_to_the_end(
    fractions: list[float], sizes: list[int], chances: list[float]
) -> np.ndarray:
    """Apply pivotal rounding, then round the residual fraction to the nearest integer.

    If the weighted total would be off by more than half the median document size, fix the residual at its rounded value,
    adjust the other fractions to compensate, and repeat.
    """
    probabilities = np.array(fractions)
    weights = np.array(sizes)
    total = probabilities @ weights
    while True:
        pivoted = np.array(pivot(probabilities.tolist(), sizes, chances))
        rounded = pivoted.round()
        if abs((rounded - pivoted) @ weights) <= np.median(weights) / 2:
            return rounded
        probabilities = np.where(pivoted == rounded, probabilities, rounded)
        deficit = total - probabilities @ weights
        slack = np.where(probabilities % 1 > 0, (deficit > 0) - probabilities, 0)
        probabilities += slack * (
            min(deficit / (slack @ weights), 1) if slack.any() else 0
        )
