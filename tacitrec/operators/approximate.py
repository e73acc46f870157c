"""Approximate recommendations that score only a small part of the catalog per user.

Items are clustered into cells, as in an inverted file (IVF) index. Each user is scored against the cell centroids,
then against only the items in their top cells. The number of cells to probe is calibrated against exact
recommendations for a sample of users, so the target recall holds for any model.
"""

from __future__ import annotations

import math
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, expr, get, lit

from tacitrec.core.frames import small_table
from tacitrec.core.joins import join_lookup
from tacitrec.core.partitions import explode_range
from tacitrec.core.scratch import stage_table
from tacitrec.core.session import ResourceLimits, background, run_concurrently
from tacitrec.functions.arithmetic import ceil_div
from tacitrec.functions.arrow import iter_slices, matrix_to_list_array, to_matrix
from tacitrec.functions.draws import random_key
from tacitrec.functions.lists import long_array_literal
from tacitrec.functions.measures import TOP_K
from tacitrec.model.network import ITEM, USER, Network
from tacitrec.model.weights import Model
from tacitrec.operators.ranking import (
    TOP_TARGETS_SCHEMA,
    to_recommendations,
    best_in_tile,
    get_top_targets,
    keep_top_k,
)
from tacitrec.operators.tiles import ScoringGrid

_KMEANS_ITERATIONS = 2
_CHUNK_PAIRS = 1 << 18

# Selecting and returning a user's top items from one cell costs about as much as scoring this many pairs.
_PAIRS_PER_PROBE = 1000


def recommend_approximately(
    model: Model,
    purchases: DataFrame,
    k: int = TOP_K,
    recall: float = 0.98,
    cells: int | None = None,
    calibration_users: int = 256,
    seed: int = 0,
) -> DataFrame:
    """Recommend ``k`` unpurchased items per user, with a fraction of about ``recall`` in the exact top ``k``.

    Scores and their order are exact. Users whose cells contain too few unpurchased items fall back to exact
    ranking, so every user gets as many rows as in the exact result.

    Args:
        cells: number of cells; every task receives all centroids. The default, a quarter of the square root of the
            item count, balances the cost of scoring the centroids against the fixed cost of probing a cell.
        calibration_users: number of users sampled to calibrate how many cells to probe per user.
    """
    grid = ScoringGrid.of_unbought(model, USER, purchases)
    grid = replace(grid, subjects=grid.subjects.withColumn("num", lit(k)))
    if not model.users.rows or not model.items.rows:
        return small_table(
            model.spark,
            [],
            "user_id bigint, position int, item_id bigint, score double",
        )
    cells = cells or ceil_div(math.isqrt(model.items.rows), 4)

    with background(model.spark) as submit:
        clustering_future = submit(_cluster_items, grid.targets, cells, seed)
        grid = replace(grid, links=stage_table(grid.links, "links").table)
        sample = grid.subjects.orderBy(
            random_key(seed, "calibration", "subject")
        ).limit(calibration_users)
        exact_top_k = get_top_targets(grid.only(sample, calibration_users), k)
        ground_truth = stage_table(
            exact_top_k.join(sample.drop("num"), "subject"), "sample-answers"
        ).table
    centroids, items = clustering_future.result()
    num_probes = _calibrate_probe_count(
        ground_truth, items, model.network, centroids, recall
    )
    approx_top_k = _search_cells(replace(grid, targets=items), centroids, num_probes, k)
    staged = stage_table(approx_top_k, "found", served=f"count_if(position = {k})")
    top_k = staged.table
    fallback_count = model.users.rows - staged.measures["served"]
    if fallback_count:
        complete_users = top_k.filter(f"position = {k}").select("subject")
        fallback_users = stage_table(
            grid.subjects.join(complete_users, "subject", "left_anti"), "short-users"
        ).table
        complete_top_k = join_lookup(
            top_k,
            fallback_users.select("subject"),
            "subject",
            "left_anti",
            lookup_rows=fallback_count,
        )
        top_k = complete_top_k.unionByName(
            get_top_targets(grid.only(fallback_users, fallback_count), k)
        )
    return to_recommendations(top_k, model, USER)


def _cluster_items(
    items: DataFrame, cells: int, seed: int
) -> tuple[np.ndarray, DataFrame]:
    """Run a few k-means iterations and return the centroids and the items with their assigned ``cell``.

    Spark ML's k-means stores all pairwise centroid distances, which takes too much memory for this many clusters.
    """
    centroids = to_matrix(
        items.orderBy(random_key(seed, "centres", "target"))
        .limit(cells)
        .toArrow()["vec"]
    )
    mean_vec = expr(
        f"array({', '.join(f'avg(vec[{dim}])' for dim in range(centroids.shape[1]))}) AS vec"
    )
    for _ in range(_KMEANS_ITERATIONS):
        cell_means = (
            items.withColumn("cell", _nearest_cell(centroids))
            .groupBy("cell")
            .agg(mean_vec)
        )
        centroids = to_matrix(cell_means.toArrow().sort_by("cell")["vec"])
    return (
        centroids,
        stage_table(items.withColumn("cell", _nearest_cell(centroids)), "cells").table,
    )


def _nearest_cell(centroids: np.ndarray) -> Column:
    """Return the cell whose centroid is nearest to the item's ``vec``."""

    @arrow_udf("int")
    def nearest_cell(vectors: pa.Array) -> pa.Array:
        items = to_matrix(vectors)
        half_squared_norms = np.square(centroids).sum(axis=1) / 2
        nearest = np.empty(len(items), np.int32)
        for chunk in iter_slices(len(items), _CHUNK_PAIRS // len(centroids)):
            nearest[chunk] = (half_squared_norms - items[chunk] @ centroids.T).argmin(
                axis=1
            )
        return pa.array(nearest)

    return nearest_cell("vec")


def _top_cells(network: Network, centroids: np.ndarray, count: int) -> Column:
    """Return the ``count`` cells whose centroids score highest for the user's ``vec``, by descending score."""

    @arrow_udf("array<int>")
    def top_cells(vectors: pa.Array) -> pa.Array:
        users = network.project(USER, to_matrix(vectors))
        cells = network.project(ITEM, centroids)
        cell_ids = np.empty((len(vectors), count), np.int32)
        for chunk in iter_slices(len(vectors), _CHUNK_PAIRS // len(centroids)):
            cell_ids[chunk] = np.argsort(
                -network.grid_logits(users.part(chunk), cells), axis=1
            )[:, :count]
        return matrix_to_list_array(cell_ids)

    return top_cells("vec")


def _calibrate_probe_count(
    ground_truth: DataFrame,
    items: DataFrame,
    network: Network,
    centroids: np.ndarray,
    recall: float,
) -> int:
    """Return the minimum number of cells to probe per user to reach ``recall`` on the given exact results."""
    with_cell = ground_truth.join(items.select("target", "cell"), "target")
    ranked = with_cell.withColumn(
        "cells", _top_cells(network, centroids, len(centroids))
    )
    return (
        ranked.selectExpr(
            f"percentile_approx(array_position(cells, cell), {recall})"
        ).first()[0]
        or 1
    )


def _search_cells(
    grid: ScoringGrid, centroids: np.ndarray, num_probes: int, k: int
) -> DataFrame:
    """Return each user's top items from their top cells. Cells with many items or users are split into tiles."""
    spark = grid.subjects.sparkSession
    user_cells = stage_table(
        grid.subjects.withColumn(
            "cells", _top_cells(grid.network, centroids, num_probes)
        ),
        "routes",
    )
    probes = user_cells.table.selectExpr("* EXCEPT (cells)", "explode(cells) AS cell")
    counts = run_concurrently(
        spark, *[df.groupBy("cell").count().collect for df in (probes, grid.targets)]
    )
    user_counts, item_counts = (
        np.array([by_cell.get(cell, 0) for cell in range(len(centroids))])
        for by_cell in map(dict, counts)
    )
    rows, columns = (
        np.maximum(ceil_div(sizes, ResourceLimits.of(spark).block_rows), 1)
        for sizes in (user_counts, item_counts)
    )
    tile_layout = {
        "rows": rows,
        "columns": columns,
        "first": np.cumsum(rows * columns) - rows * columns,
    }
    layout_cols = {
        name: get(long_array_literal(by_cell.tolist()), "cell")
        for name, by_cell in tile_layout.items()
    }

    def assign_tile(df: DataFrame, row_expr: str, col_expr: str) -> DataFrame:
        return df.withColumn(
            "tile", expr(f"first + {row_expr} * columns + {col_expr}")
        ).drop("copy", *layout_cols)

    links = join_lookup(
        grid.links,
        grid.targets.select("target", "cell"),
        "target",
        lookup_rows=int(item_counts.sum()),
    )
    links = join_lookup(
        links,
        probes,
        ["subject", "cell"],
        "left_semi",
        lookup_rows=user_cells.rows * num_probes,
    )
    subject_row = "pmod(xxhash64(subject), rows)"
    target_column = "pmod(xxhash64(target), columns)"
    candidates = grid.map_tiles(
        assign_tile(
            explode_range(probes.withColumns(layout_cols), "copy", 0, "columns"),
            subject_row,
            "copy",
        ),
        assign_tile(
            explode_range(grid.targets.withColumns(layout_cols), "copy", 0, "rows"),
            "copy",
            target_column,
        ),
        assign_tile(links.withColumns(layout_cols), subject_row, target_column),
        best_in_tile,
        TOP_TARGETS_SCHEMA,
        pairs=int(user_counts @ (item_counts + _PAIRS_PER_PROBE)),
    )
    return keep_top_k(
        candidates, ["subject"], k, k * int(np.sort(columns)[-num_probes:].sum())
    )
