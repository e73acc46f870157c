"""Reports that check whether the diversity of sampled examples is consistent with independent sampling.

Each report takes examples with ``user_ix``, ``item_ix`` and ``label``, and first aggregates them by user-item pair.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when

from tacitrec.core.frames import small_table
from tacitrec.core.session import run_concurrently
from tacitrec.operators.sampling import TRAIN_NEGATIVES

# Exclusive bounds a cycle must meet to pass: the ratio of distinct negatives and the mean examples per pair.
MIN_UNIQUE_RATIO = 0.9
MAX_MEAN_REPEATS = 1.1


def _count_by_pair(examples: DataFrame, *keys: str) -> DataFrame:
    return examples.groupBy(*keys, "user_ix", "item_ix").agg(
        count_if("label").alias("as_positive"),
        count_if(~col("label")).alias("as_negative"),
    )


def _count_by_label(pair_counts: DataFrame, key: str) -> DataFrame:
    is_positive = col("as_positive") > 0
    is_negative = col("as_negative") > 0
    return pair_counts.groupBy(key).agg(
        F.sum("as_positive").alias("positives"),
        F.sum("as_negative").alias("negatives"),
        count_if(is_positive).alias("distinct_positives"),
        count_if(is_negative).alias("distinct_negatives"),
        count_if(is_positive & is_negative).alias("conflicts"),
    )


def summarize_user_exposure(examples: DataFrame) -> DataFrame:
    """Count each user's rows and distinct items by label, and the items that appear with both labels."""
    return _count_by_label(_count_by_pair(examples), "user_ix").selectExpr(
        "user_ix",
        "positives AS positive_rows",
        "distinct_positives",
        "negatives AS negative_rows",
        "conflicts AS collisions",
        "distinct_negatives",
    )


def summarize_cycle_quality(
    examples: DataFrame, negatives_per_positive: int = TRAIN_NEGATIVES
) -> DataFrame:
    """Return label counts, the distinct-negative ratio, mean repeats per pair and a ``passed`` flag for each ``cycle``."""
    passed = (col("unique_ratio") > MIN_UNIQUE_RATIO) & (
        col("mean_repeats") < MAX_MEAN_REPEATS
    )
    return (
        _count_by_label(_count_by_pair(examples, "cycle"), "cycle")
        .selectExpr(
            "*",
            f"try_divide(distinct_negatives, {negatives_per_positive} * distinct_positives) AS unique_ratio",
            "(positives + negatives) / (distinct_positives + distinct_negatives - conflicts) AS mean_repeats",
        )
        .withColumn("passed", passed.eqNullSafe(True))
    )


def compute_repeat_histogram(examples: DataFrame) -> DataFrame:
    """Count the eligible pairs sampled 0, 1, ... times across all cycles, alongside the binomial expectation.

    A pair of an observed user and an observed item is eligible if it is never a positive. Unsampled pairs are
    counted by subtraction rather than enumerated. The last bin, at the number of cycles, also includes higher counts.
    """
    spark = examples.sparkSession
    distinct_values = examples.selectExpr(
        "stack(3, 0, bigint(cycle), 1, user_ix, 2, item_ix) AS (kind, value)"
    ).distinct()
    frequency_if_eligible = when(col("as_positive") == 0, col("as_negative"))
    cardinalities, pairs_by_frequency = map(
        dict,
        run_concurrently(
            spark,
            distinct_values.groupBy("kind").count().collect,
            _count_by_pair(examples).groupBy(frequency_if_eligible).count().collect,
        ),
    )
    rows = []
    if cardinalities:
        cycle_count, user_count, item_count = (cardinalities[kind] for kind in range(3))
        eligible_count = user_count * item_count - pairs_by_frequency.pop(None, 0)
        draws = sum(
            frequency * pair_count
            for frequency, pair_count in pairs_by_frequency.items()
        )
        histogram = [eligible_count - sum(pairs_by_frequency.values())] + [
            0
        ] * cycle_count
        for frequency, pair_count in pairs_by_frequency.items():
            histogram[min(frequency, cycle_count)] += pair_count
        rows = [
            {
                "times_drawn": frequency,
                "pairs": pair_count,
                "observed": pair_count / eligible_count if eligible_count else None,
                "expected": (
                    _binomial_pmf(
                        frequency,
                        cycle_count,
                        min(1.0, draws / (cycle_count * eligible_count)),
                    )
                    if eligible_count
                    else None
                ),
            }
            for frequency, pair_count in enumerate(histogram)
        ]
    return small_table(
        spark, rows, "times_drawn int, pairs bigint, observed double, expected double"
    )


def _binomial_pmf(successes: int, trials: int, probability: float) -> float:
    if probability in (0.0, 1.0):
        return float(successes == trials * probability)
    log_coefficient = math.log(math.comb(trials, successes))
    return math.exp(
        log_coefficient
        + successes * math.log(probability)
        + (trials - successes) * math.log1p(-probability)
    )
