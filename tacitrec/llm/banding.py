"""LSH candidate generation: pair sketches that share a hash table key, in tiles of bounded size.

Two sketches share a key if and only if they share both a left and a right half-key. Each sketch is therefore shuffled
once per left half-key, to its *group*, where the task combines it with the right half-keys: m rows cover m * m hash
tables. Only hot left half-keys are pre-split by right half-key, and groups that are still too large are tiled in a grid.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import expr, posexplode, row_number

from tacitrec.core.session import ResourceLimits
from tacitrec.functions.arrow import to_array, to_matrix
from tacitrec.llm.lookups import LookupTable
from tacitrec.llm.texts import iter_weighted_slices, concat_ranges

_PAIR_BATCH_SIZE = 1 << 14


def find_shared_half_keys(sketches_df: DataFrame, num_left_keys: int) -> DataFrame:
    """Return the sketches that share at least one left and one right half-key with other sketches.

    The shared half-keys are collected into ``lefts``, ``crowded_lefts`` (hot keys) and ``rights``.
    """
    half_keys_df = sketches_df.select("id", posexplode("halves").alias("place", "half"))
    shared_keys = LookupTable.of(
        half_keys_df.groupBy("half").count().filter("count > 1"), "shared-halves"
    )
    is_left = f"place < {num_left_keys}"
    is_hot = f"count > {ResourceLimits.of(sketches_df.sparkSession).block_rows}"
    filters = {
        "lefts": f"{is_left} AND NOT {is_hot}",
        "crowded_lefts": f"{is_left} AND {is_hot}",
        "rights": f"NOT {is_left}",
    }
    aggs = [
        expr(f"collect_set(half) FILTER (WHERE {condition}) AS {name}")
        for name, condition in filters.items()
    ]
    key_sets_df = shared_keys.onto(half_keys_df, "half").groupBy("id").agg(*aggs)
    candidates_df = key_sets_df.filter(
        "size(lefts) + size(crowded_lefts) > 0 AND size(rights) > 0"
    )
    return candidates_df.join(
        sketches_df.select("id", "size", "parity").distinct(), "id"
    )


def explode_candidate_groups(candidates_df: DataFrame) -> DataFrame:
    """Explode each :func:`find_shared_half_keys` row into one row per ``group``, with its ``rights`` in that group."""
    unsplit = "transform(lefts, half -> struct(half AS group, rights))"
    split = "transform(rights, right_half -> struct(xxhash64(half, right_half) AS group, array(right_half) AS rights))"
    groups = f"concat({unsplit}, flatten(transform(crowded_lefts, half -> {split})))"
    return candidates_df.selectExpr("id", "size", "parity", f"inline_outer({groups})")


def find_nearest_candidates(
    members_df: DataFrame, slack: float, most: int
) -> DataFrame:
    """For each query ``id``, return up to ``most`` nearest ``partner`` IDs with a different ``root``, with ``rank``.

    A partner is a target sketch that shares a hash table key with the query. The Hamming distance between their
    parity bits must be at most ``slack`` times the sum of their sizes.

    Args:
        members_df: output of :func:`explode_candidate_groups` plus each row's ``root``, its query and target flags
            (``asks``, ``answers``), and its group's query and target counts (``asking``, ``answering``).
    """
    tiles_df = (
        _assign_tiles(members_df).repartition("tile").sortWithinPartitions("tile")
    )
    generate_pairs = partial(_generate_candidates, slack=slack, most=most)
    pairs_df = tiles_df.mapInArrow(
        generate_pairs, "id bigint, partner bigint, distance double"
    )
    rank = row_number().over(Window.partitionBy("id").orderBy("distance", "partner"))
    return (
        pairs_df.repartition("id")
        .distinct()
        .withColumn("rank", rank)
        .filter(f"rank <= {most}")
    )


def _assign_tiles(members_df: DataFrame) -> DataFrame:
    """Split each group into a grid of tiles.

    Each query is replicated across one grid row and each target across one column, so a pair shares exactly one tile.
    """
    tile_size = ResourceLimits.of(members_df.sparkSession).block_rows
    df = members_df.selectExpr(
        "*",
        f"ceil(asking / {tile_size}) AS height",
        f"ceil(answering / {tile_size}) AS width",
    )
    df = df.selectExpr(
        "*",
        "pmod(xxhash64(id), height) AS own_row",
        "pmod(xxhash64(id), width) AS own_column",
    )
    row_cells = (
        "if(asks, sequence(own_row * width, own_row * width + width - 1), array())"
    )
    column_cells = "if(answers, sequence(own_column, (height - 1) * width + own_column, width), array())"
    return df.selectExpr(
        "*", f"explode_outer(array_union({row_cells}, {column_cells})) AS cell"
    ).selectExpr(
        "xxhash64(group, cell) AS tile",
        "asks AND cell div width = own_row AS asks",
        "answers AND cell % width = own_column AS answers",
        *("id", "root", "size", "parity", "rights"),
    )


def _iter_complete_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup batches sorted by tile into tables so that no tile spans two tables."""
    pending = None
    for batch in batches:
        table = pa.Table.from_batches(
            [*(pending.to_batches() if pending else []), batch]
        )
        tile_ids = to_array(table["tile"])
        last_tile_start = int(np.searchsorted(tile_ids, tile_ids[-1]))
        pending = table[last_tile_start:]
        if last_tile_start:
            yield table[:last_tile_start]
    if pending:
        yield pending


def _iter_candidate_pairs(table: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of query-target pairs that share a tile and a right half-key, in bounded batches."""
    rows = np.repeat(
        np.arange(len(table)), to_array(pc.list_value_length(table["rights"]))
    )
    join_keys = to_array(table["tile"])[rows] ^ to_array(
        pc.list_flatten(table["rights"])
    )
    order = np.argsort(join_keys)
    rows, join_keys = rows[order], join_keys[order]
    is_query, is_target = (
        to_array(table[flag_col])[rows] for flag_col in ("asks", "answers")
    )
    query_rows = rows[is_query]
    target_rows = rows[is_target]
    starts = np.searchsorted(join_keys[is_target], join_keys[is_query])
    counts = (
        np.searchsorted(join_keys[is_target], join_keys[is_query], "right") - starts
    )
    for chunk in iter_weighted_slices(counts, _PAIR_BATCH_SIZE):
        yield np.repeat(query_rows[chunk], counts[chunk]), target_rows[
            concat_ranges(starts[chunk], counts[chunk])
        ]


def _generate_candidates(
    batches: Iterator[pa.RecordBatch], slack: float, most: int
) -> Iterator[pa.RecordBatch]:
    for table in _iter_complete_tiles(batches):
        ids, roots, sizes = (to_array(table[name]) for name in ("id", "root", "size"))
        parity = to_matrix(table["parity"], np.int64).view(np.uint64)
        matches = []
        for query, target in _iter_candidate_pairs(table):
            size_sums = sizes[query] + sizes[target]
            is_eligible = (roots[query] != roots[target]) & (
                np.abs(sizes[query] - sizes[target]) <= slack * size_sums
            )
            query = query[is_eligible]
            target = target[is_eligible]
            bit_diffs = np.bitwise_count(
                parity.take(query, axis=0) ^ parity.take(target, axis=0)
            )
            distances = (
                np.einsum("ij->i", bit_diffs, dtype=np.uint16) / size_sums[is_eligible]
            )
            is_match = distances <= slack
            matches.append(
                _top_k_per_id(
                    ids[query[is_match]],
                    ids[target[is_match]],
                    distances[is_match],
                    most,
                )
            )
        yield pa.record_batch(
            _top_k_per_id(*map(np.concatenate, zip(*matches)), most),
            ["id", "partner", "distance"],
        )


def _top_k_per_id(
    ids: np.ndarray, partner_ids: np.ndarray, distances: np.ndarray, most: int
) -> list[np.ndarray]:
    """Deduplicate pairs and keep up to ``most`` nearest partners per ID, returning the three filtered arrays."""
    order = np.lexsort((partner_ids, distances, ids))
    is_first_occurrence = np.ones(len(order), bool)
    is_first_occurrence[1:] = (np.diff(ids[order]) != 0) | (
        np.diff(partner_ids[order]) != 0
    )
    order = order[is_first_occurrence]
    order = order[
        np.arange(len(order)) - np.searchsorted(ids[order], ids[order]) < most
    ]
    return [ids[order], partner_ids[order], distances[order]]
