"""Rank each held-out item within its evaluation list, and compute hit rate, NDCG and loss."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tacitrec.core.parcels import PACKED_LIST_TYPE, pack_column, unpack, unpack_column
from tacitrec.core.partitions import compute_num_partitions
from tacitrec.core.scratch import StagedTable, stage_table, stage_bucketed_table
from tacitrec.core.session import ResourceLimits
from tacitrec.functions.arrow import iter_slices, to_array, to_matrix
from tacitrec.functions.measures import TOP_K
from tacitrec.model.gradients import compute_losses
from tacitrec.model.network import (
    ITEM,
    SIDES,
    USER,
    Network,
    tie_tolerance,
    cross_entropy,
)
from tacitrec.model.placement import ModelPlacement, EmbeddingBlock
from tacitrec.model.weights import Model, ModelSize
from tacitrec.operators.records import extract_examples, is_complete_record
from tacitrec.operators.sampling import LIST_LENGTH, TRAIN_NEGATIVES

LIST_RANKS_SCHEMA = (
    "list_id bigint, user_ix bigint, positive_logit double, position int, position_deduped int, "
    "positive_loss double, negative_loss double"
)

# Ranking allocates several arrays with one value per list element, so lists are chunked to bound memory use.
_LISTS_PER_CHUNK = 128
_LISTS_PER_TILE = 1024

# NDCG of a list whose only relevant item is at the zero-based `position`.
_NDCG_GAIN_EXPR = "(1 / log2(position + 2))"


def stage_lists(lists: DataFrame, user_count: int = 0) -> StagedTable:
    """Stage complete lists for repeated reads by :func:`rank_lists`, packed to reduce read and shuffle costs.

    A list is far larger than its user's embedding. For a model with more than one block of users, lists are therefore
    bucketed by ``tile`` (consecutive lists from one task), so each evaluation shuffles the embeddings, not the lists.
    """
    spark = lists.sparkSession
    lists = lists.select(
        "list_id", "user_ix", pack_column("item_ixs").alias("item_ixs")
    )
    if user_count <= ResourceLimits.of(spark).block_rows:
        return stage_table(lists, "eval-lists")
    tiled = lists.selectExpr(
        "*", f"monotonically_increasing_id() DIV {_LISTS_PER_TILE} AS tile"
    )
    return stage_bucketed_table(
        tiled,
        "eval-lists",
        "tile",
        compute_num_partitions(spark, user_count * LIST_LENGTH),
    )


def place_weights_for_lists(
    weights: DataFrame, size: ModelSize, lists: StagedTable
) -> ModelPlacement:
    """Create a placement for :func:`stage_lists` output. For tiled lists, user embeddings are routed, not broadcast."""
    return ModelPlacement.of_weights(
        weights, size, may_share=[ITEM] if "tile" in lists.table.columns else SIDES
    )


def rank_lists(
    lists: DataFrame, placement: ModelPlacement, list_count: int | None = None
) -> DataFrame:
    """Rank the last item (the positive) of each valid list against its negatives. Ties favor the negatives.

    ``lists`` has at most ``list_count`` rows of ``list_id``, ``user_ix`` and equal-length ``item_ixs``. A list
    is valid if its user and all its items are in the model, and at least one negative differs from the positive.
    ``position_deduped`` ignores duplicate items, and ``negative_loss`` is the mean cross-entropy of the
    negatives. Lists are scored in place, without exploding them.
    """
    is_packed = dict(lists.dtypes)["item_ixs"] == PACKED_LIST_TYPE
    tile_cols = ["tile"] if is_packed and "tile" in lists.columns else []
    lists = lists.selectExpr(
        "list_id AS bundle", "list_id", "user_ix", "item_ixs", *tile_cols
    )
    if ITEM in placement.routed_sides and is_packed:
        lists = lists.withColumn("item_ixs", unpack_column("item_ixs"))
    return placement.map(
        lists,
        _rank_positives,
        LIST_RANKS_SCHEMA,
        list_count and list_count * LIST_LENGTH,
    )


def with_hit_and_ndcg(ranks: DataFrame, cutoff: int = TOP_K) -> DataFrame:
    """Add ``hit`` and ``ndcg`` columns computed from the zero-based ``position``."""
    return ranks.selectExpr(
        "*",
        f"position < {cutoff} AS hit",
        f"IF(position < {cutoff}, {_NDCG_GAIN_EXPR}, 0) AS ndcg",
    )


def compute_ranking_metrics(
    ranks: DataFrame,
    cutoffs: Sequence[int] = (TOP_K,),
    negatives: int = TRAIN_NEGATIVES,
) -> DataFrame:
    """Compute metrics from :func:`rank_lists` output for each cutoff ``k``, with and without ``drop_duplicates``.

    ``loss`` is weighted as if there were ``negatives`` negatives per positive, making it comparable to the
    training loss. All ranking metrics are derived from histograms of the top positions, built in a single pass.
    """

    def histogram_expr(position_col: str) -> str:
        return (
            "array("
            + ", ".join(
                f"count_if({position_col} = {rank})" for rank in range(max(cutoffs))
            )
            + ")"
        )

    def sum_within_cutoff(term: str, zero: str) -> str:
        return f"aggregate(sequence(0, k - 1), {zero}, (total, position) -> total + histogram[position] * {term})"

    totals = ranks.selectExpr(
        "count(*) AS lists",
        f"avg((positive_loss + {negatives} * negative_loss) / {1 + negatives}) AS loss",
        f"map(false, {histogram_expr('position')}, true, {histogram_expr('position_deduped')}) AS histograms",
    )
    return (
        totals.selectExpr(
            "lists", "loss", "explode(histograms) AS (drop_duplicates, histogram)"
        )
        .selectExpr("*", f"explode(array({', '.join(map(str, cutoffs))})) AS k")
        .selectExpr(
            "k",
            "drop_duplicates",
            "lists",
            f"{sum_within_cutoff('1', '0L')} AS hits",
            f"try_divide({sum_within_cutoff('1', '0L')}, lists) AS hr",
            f"try_divide({sum_within_cutoff(_NDCG_GAIN_EXPR, '0D')}, lists) AS ndcg",
            "loss",
        )
    )


def compute_record_losses(
    model: Model, records: DataFrame, record_size: int
) -> DataFrame:
    """For each complete record, count valid ``examples`` and average their loss over that count and ``record_size``."""
    losses = compute_losses(
        ModelPlacement.of(model), extract_examples(records, record_size), "record_id"
    )
    complete_records = records.filter(is_complete_record(record_size)).select(
        "record_id", "cycle"
    )
    return complete_records.join(losses, "record_id", "left").selectExpr(
        "record_id",
        "cycle",
        "int(coalesce(examples, 0)) AS examples",
        "coalesce(loss / examples, 0) AS mean_loss",
        f"coalesce(loss / {record_size}, 0) AS batch_loss",
    )


def _rank_positives(
    rows: pa.Table, network: Network, vectors: Mapping[str, EmbeddingBlock]
) -> pa.Table:
    chunks = iter_slices(max(rows.num_rows, 1), _LISTS_PER_CHUNK)
    return pa.concat_tables(
        _rank_chunk(rows[chunk], network, vectors) for chunk in chunks
    )


def _rank_chunk(
    rows: pa.Table, network: Network, vectors: Mapping[str, EmbeddingBlock]
) -> pa.Table:
    if pa.types.is_integer(rows["item_ixs"].type.value_type):
        item_ixs = to_matrix(rows["item_ixs"], np.int64)
    else:
        item_ixs = unpack(rows["item_ixs"]).reshape(rows.num_rows, -1)
    user_offsets, user_found = vectors[USER].locate(to_array(rows["user_ix"]))
    item_offsets, item_found = vectors[ITEM].locate(item_ixs)
    is_valid = (
        user_found & item_found.all(axis=1) & (item_ixs != item_ixs[:, -1:]).any(axis=1)
    )
    users = vectors[USER].values[user_offsets[is_valid]]
    items, lists = vectors[ITEM].narrow(item_offsets[is_valid])

    # The order of the negatives does not matter, so sort them to make duplicates adjacent.
    negatives, positive = lists[:, :-1], lists[:, -1:]
    negatives.sort(axis=1)
    equals_positive = negatives == positive
    is_duplicate = equals_positive.copy()
    is_duplicate[:, 1:] |= negatives[:, 1:] == negatives[:, :-1]

    logits = network.list_logits(
        network.project(USER, users), network.project(ITEM, items.values), lists
    )
    margin = logits[:, :-1] - logits[:, -1:]
    outranks_positive = (margin >= 0) | equals_positive
    tie_rows, tie_cols = np.nonzero(
        (np.abs(margin) <= tie_tolerance(logits[:, -1:])) & ~equals_positive
    )
    neg_logits, pos_logits = (
        network.logits(users[tie_rows], items.values[lists[tie_rows, col]])
        for col in (tie_cols, -1)
    )
    outranks_positive[tie_rows, tie_cols] = neg_logits >= pos_logits
    return pa.table(
        {
            "list_id": rows["list_id"].filter(is_valid),
            "user_ix": rows["user_ix"].filter(is_valid),
            "positive_logit": logits[:, -1],
            "position": outranks_positive.sum(axis=1, dtype=np.int32),
            "position_deduped": (outranks_positive & ~is_duplicate).sum(
                axis=1, dtype=np.int32
            ),
            "positive_loss": cross_entropy(logits[:, -1], True),
            "negative_loss": cross_entropy(logits[:, :-1], False).mean(axis=1),
        }
    )
