"""Exact ranking over all of a model's users or items: the top-k targets and the rank of a given target."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import desc, expr, lit, row_number

from tacitrec.core.joins import DEFAULT_VALUES_PER_ROW, join_lookup
from tacitrec.core.numbering import add_group_row_index
from tacitrec.core.session import ResourceLimits
from tacitrec.functions.arithmetic import ceil_div
from tacitrec.functions.arrow import to_array, to_matrix
from tacitrec.functions.measures import TOP_K, sigmoid
from tacitrec.model.network import USER, tie_tolerance
from tacitrec.model.weights import Model
from tacitrec.operators.tiles import ScoringGrid, Tile

TOP_TARGETS_SCHEMA = "subject bigint, num int, position int, target bigint, target_ix bigint, logit double"


def recommend(
    model: Model, purchases: DataFrame, subject_side: str = USER, num: int = TOP_K
) -> DataFrame:
    """Recommend the top ``num`` unpurchased items for each user, or the top new buyers for each item.

    To restrict the subjects or candidate targets, pass a model whose tables contain only those rows.
    """
    grid = ScoringGrid.of_unbought(model, subject_side, purchases)
    top_targets = get_top_targets(
        replace(grid, subjects=grid.subjects.withColumn("num", lit(num))), num
    )
    return to_recommendations(top_targets, model, subject_side)


def to_recommendations(
    top_targets: DataFrame, model: Model, subject_side: str
) -> DataFrame:
    """Restore the raw id column names in the output of :func:`get_top_targets` and convert logits to scores."""
    subjects, targets = model.facing(subject_side)
    scored = top_targets.withColumn("score", sigmoid("logit"))
    return scored.selectExpr(
        f"subject AS {subjects.id}", "position", f"target AS {targets.id}", "score"
    )


def get_top_targets(grid: ScoringGrid, max_k: int) -> DataFrame:
    """Return each subject's top ``num`` targets by logit, excluding those already linked to it.

    ``num`` is a column of the subjects, with values from 1 to ``max_k``. ``position`` starts at 1, and ties
    are broken in favor of the higher target index.
    """
    candidates = grid.map_grid(best_in_tile, TOP_TARGETS_SCHEMA)
    if grid.target_blocks == 1:
        return candidates
    return keep_top_k(
        candidates,
        ["subject"],
        max_k,
        min(grid.target_blocks * max_k, grid.target_count),
    )


def keep_top_k(
    candidates: DataFrame, keys: Sequence[str], max_k: int, max_group_size: int
) -> DataFrame:
    """Keep each group's top ``num`` candidates and assign ``position`` by descending logit, then descending index.

    Groups that may be too large for one task are first hashed into buckets, keeping the top k of each. If the
    result may still be too large, it is ranked with a distributed sort.
    """
    order = [desc("logit"), desc("target_ix")]

    def limit(df: DataFrame, position: Column) -> DataFrame:
        # A literal limit on the row number lets Spark also apply the group limit before the shuffle.
        return df.withColumn("position", position).filter(
            f"position <= {max_k} AND position <= num"
        )

    group_row_limit = ResourceLimits.of(candidates.sparkSession).group_rows
    num_buckets = ceil_div(max_group_size, group_row_limit)
    if num_buckets > 1:
        bucket_window = Window.partitionBy(
            *keys, expr(f"pmod(hash(target), {num_buckets})")
        )
        candidates = limit(candidates, row_number().over(bucket_window.orderBy(*order)))
    if min(max_group_size, num_buckets * max_k) <= group_row_limit:
        return limit(
            candidates, row_number().over(Window.partitionBy(*keys).orderBy(*order))
        )
    return limit(
        add_group_row_index(candidates, keys, order, "place"),
        expr("try_cast(place + 1 AS int)"),
    ).drop("place")


def best_in_tile(tile: Tile) -> pa.Table:
    """Compute the rows of :func:`get_top_targets` for a single tile."""
    ks = np.minimum(to_array(tile.subjects["num"]), tile.targets.num_rows)
    target_ixs = to_array(tile.targets["target_ix"])
    results = [
        (
            np.empty(0, np.int64),
            np.empty(0, np.int64),
            np.empty(0, np.int64),
            np.empty(0),
        )
    ]
    for chunk, approx_logits in tile.slabs():
        threshold = _kth_largest(approx_logits, ks[chunk])
        rows, columns = np.nonzero(
            approx_logits > (threshold - tie_tolerance(threshold))[:, None]
        )
        rows += chunk.start
        logits = tile.exact_logits(
            tile.subject_vectors[rows], tile.target_vectors[columns]
        )
        order = np.lexsort((-target_ixs[columns], -logits, rows))
        ranks = np.arange(len(rows)) - np.searchsorted(rows, rows)
        in_top_k = ranks < ks[rows]
        results.append(
            (
                rows[in_top_k],
                ranks[in_top_k],
                columns[order[in_top_k]],
                logits[order[in_top_k]],
            )
        )
    rows, ranks, columns, logits = map(np.concatenate, zip(*results, strict=True))
    return pa.table(
        {
            "subject": tile.subjects["subject"].take(rows),
            "num": tile.subjects["num"].take(rows),
            "position": pa.array(ranks + 1, pa.int32()),
            "target": tile.targets["target"].take(columns),
            "target_ix": tile.targets["target_ix"].take(columns),
            "logit": logits,
        }
    )


def _kth_largest(matrix: np.ndarray, ks: np.ndarray) -> np.ndarray:
    """Return the k-th largest value in each row, where ``ks`` gives each row's one-based k."""
    pivot = matrix.shape[1] - ks.max()
    top_values = np.sort(np.partition(matrix, pivot, axis=1)[:, pivot:], axis=1)
    return top_values[np.arange(len(ks)), -ks]


def rank_in_catalog(
    model: Model, holdouts: DataFrame, purchases: DataFrame
) -> DataFrame:
    """Rank each user's held-out item against every item in the model that they have not purchased.

    ``holdouts`` must have one ``item_id`` per ``user_id``, and ``purchases`` must include those pairs. Pairs with
    an id unknown to the model are dropped. ``rivals`` counts the competing items, and ``position`` counts those
    that score at least as high as the held-out item.
    """
    grid = ScoringGrid.of_unbought(model, USER, purchases)
    holdout_embeddings = join_lookup(
        holdouts.selectExpr("user_id AS subject", "item_id"),
        model.items.table.selectExpr("item_id", "vec AS item_vec"),
        "item_id",
        lookup_rows=model.items.rows,
        row_values=model.network.shape.width + DEFAULT_VALUES_PER_ROW,
    )
    counts = replace(
        grid, subjects=grid.subjects.join(holdout_embeddings, "subject")
    ).map_grid(
        _count_competing_items,
        "user_id bigint, item_id bigint, rivals bigint, position bigint",
    )
    return (
        counts.groupBy("user_id", "item_id")
        .sum("rivals", "position")
        .toDF(*counts.columns)
    )


def _count_competing_items(tile: Tile) -> pa.Table:
    holdout_logits = tile.exact_logits(
        tile.subject_vectors, to_matrix(tile.subjects["item_vec"])
    )
    num_candidates, num_ahead = np.zeros((2, len(holdout_logits)), np.int64)
    for chunk, approx_logits in tile.slabs():
        threshold = holdout_logits[chunk, None]
        is_ahead = approx_logits > threshold + tie_tolerance(threshold)
        rows, columns = np.nonzero(
            (approx_logits >= threshold - tie_tolerance(threshold)) & ~is_ahead
        )
        exact_logits = tile.exact_logits(
            tile.subject_vectors[chunk][rows], tile.target_vectors[columns]
        )
        is_ahead[rows, columns] = exact_logits >= threshold[rows, 0]
        num_candidates[chunk], num_ahead[chunk] = np.isfinite(approx_logits).sum(
            axis=1
        ), is_ahead.sum(axis=1)
    ids = {"user_id": tile.subjects["subject"], "item_id": tile.subjects["item_id"]}
    return pa.table({**ids, "rivals": num_candidates, "position": num_ahead})
