"""Generate training epochs and evaluation lists with negative sampling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tacitrec.core.partitions import repartition_for_expansion
from tacitrec.functions.draws import random_key, shuffled_positions
from tacitrec.functions.lists import duplicate_mask
from tacitrec.operators.negatives import NegativeSampler
from tacitrec.operators.positives import PositivePages

TRAIN_NEGATIVES = 4
EVAL_NEGATIVES = 999
LIST_LENGTH = EVAL_NEGATIVES + 1

_LABEL_EXPR = "slot = 0 AS label"


def epoch_size(positive_count: int, negatives: int = TRAIN_NEGATIVES) -> int:
    """Return the number of examples in an epoch."""
    return positive_count * (1 + negatives)


def sample_epochs(
    sampler: NegativeSampler,
    epochs: Sequence[int],
    negatives: int = TRAIN_NEGATIVES,
    seed: int = 0,
) -> DataFrame:
    """Generate each epoch's examples: every positive in ``slot`` 0 and resampled negatives in the remaining slots."""
    slots = _replicate_pages_per_slot(
        sampler.pages.table, sampler.pages.positive_count, epochs, negatives
    )
    return (
        _with_items(sampler, slots, seed)
        .selectExpr("*", "posexplode(item_ixs) AS (place, item_ix)")
        .selectExpr(
            "epoch",
            "user_ix",
            "items[place] AS positive_ix",
            "slot",
            "item_ix",
            _LABEL_EXPR,
        )
    )


def shuffled_epochs(
    sampler: NegativeSampler,
    epochs: Sequence[int],
    negatives: int = TRAIN_NEGATIVES,
    seed: int = 0,
) -> DataFrame:
    """Return the examples of :func:`sample_epochs`, each with its ``position`` in a per-epoch random permutation.

    A ``bundle`` is a bounded group of one user's examples, preferably processed in a single training task. ``seat``
    is the example's index within its epoch when ordered by user.
    """
    pages = sampler.pages
    slots = _with_items(
        sampler,
        _replicate_pages_per_slot(
            pages.numbered, pages.positive_count, epochs, negatives
        ),
        seed,
    )
    bundle_expr = f"user_ix + page * {pages.user_count} AS bundle"
    example_index_expr = f"(first_no + place) * {negatives + 1} + slot AS seat"
    return (
        _with_positions(slots, pages.positive_count, negatives, seed)
        .selectExpr("*", "posexplode_outer(positions) AS (place, position)")
        .filter("position IS NOT NULL")
        .selectExpr(
            "epoch",
            "position",
            bundle_expr,
            example_index_expr,
            "user_ix",
            "item_ixs[place] AS item_ix",
            _LABEL_EXPR,
        )
    )


def shuffled_elements(
    pages: PositivePages,
    epochs: Sequence[int],
    negatives: int = TRAIN_NEGATIVES,
    seed: int = 0,
) -> DataFrame:
    """Return the permutation used by :func:`shuffled_epochs` without sampling any items."""
    slots = _replicate_pages_per_slot(
        pages.numbered, pages.positive_count, epochs, negatives
    ).withColumnRenamed("items", "item_ixs")
    return (
        _with_positions(slots, pages.positive_count, negatives, seed)
        .selectExpr("*", "posexplode_outer(positions) AS (place, position)")
        .selectExpr(
            "epoch",
            "first_element + place AS element",
            "user_ix",
            _LABEL_EXPR,
            "position",
        )
    )


def sample_eval_lists(
    sampler: NegativeSampler, holdouts: DataFrame, seed: int = 0
) -> DataFrame:
    """Build one list per held-out ``(user_ix, item_ix)``: 999 sampled negatives followed by the held-out item.

    The sampler treats the held-out item as a negative, so it can be sampled too; it also pads the list of a user
    with no negatives. ``is_duplicate`` flags its copies and repeated samples, and is only computed if selected.
    """
    users = sampler.pages.with_first_page(
        holdouts.selectExpr("user_ix", "item_ix AS positive_ix")
    )
    users = repartition_for_expansion(
        users, ["user_ix"], sampler.pages.user_count * LIST_LENGTH
    )
    item_ixs_expr = (
        f"concat(drawn, array_repeat(positive_ix, {LIST_LENGTH} - size(drawn)))"
    )
    return (
        sampler.draw(users, EVAL_NEGATIVES, random_key(seed, "evaluation", "user_ix"))
        .selectExpr("user_ix", "positive_ix", f"{item_ixs_expr} AS item_ixs")
        .withColumn("is_duplicate", duplicate_mask("item_ixs"))
    )


def _replicate_pages_per_slot(
    pages: DataFrame, positive_count: int, epochs: Sequence[int], negatives: int
) -> DataFrame:
    """Replicate each page per ``epoch`` and ``slot``. Sorting partitions by user keeps downstream chunks few and small."""
    return (
        repartition_for_expansion(
            pages,
            ["user_ix", "page"],
            epoch_size(positive_count, negatives) * len(epochs),
        )
        .sortWithinPartitions("user_ix", "page")
        .selectExpr("*", f"explode(array({', '.join(map(str, epochs))})) AS epoch")
        .selectExpr("*", f"explode(sequence(0, {negatives})) AS slot")
    )


def _with_items(sampler: NegativeSampler, slots: DataFrame, seed: int) -> DataFrame:
    """Add ``item_ixs``: the page's positives in slot 0, and one sampled negative per positive in the other slots."""
    rng_key = random_key(seed, "training", "epoch", "slot", "user_ix")
    sampled = sampler.draw(slots, "IF(slot = 0, 0, size(items))", rng_key)
    return sampled.selectExpr("*", "IF(slot = 0, items, drawn) AS item_ixs")


def _with_positions(
    slots: DataFrame, positive_count: int, negatives: int, seed: int
) -> DataFrame:
    """Add ``positions`` by indexing each epoch's elements slot by slot, positives first, and permuting the indexes."""
    indexed = slots.selectExpr(
        "*", f"bigint(slot) * {positive_count} + first_no AS first_element"
    )
    size = epoch_size(positive_count, negatives)
    rng_key = random_key(seed, "shuffle", "epoch")
    return indexed.withColumn(
        "positions",
        shuffled_positions(col("first_element"), F.size("item_ixs"), size, rng_key),
    )
