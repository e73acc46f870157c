"""Embedding lookups and scoring for any DataFrame of user and item ids."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, expr, monotonically_increasing_id

from tacitrec.core.joins import DEFAULT_VALUES_PER_ROW, join_lookup
from tacitrec.core.scratch import stage_table
from tacitrec.core.session import ResourceLimits
from tacitrec.functions.arrow import to_array, to_matrix
from tacitrec.functions.measures import sigmoid
from tacitrec.model.network import Network
from tacitrec.model.weights import Model, EmbeddingTable

PREDICT_COLUMNS = ("logit", "score", "class_id")


def with_branch_inputs(pairs: DataFrame, model: Model) -> DataFrame:
    """Add the model's indexes for each ``user_id`` and ``item_id``, and the inputs to its MF and MLP branches.

    ``mf_vector`` is the element-wise product of the factors and ``mlp_vector`` is the input to the hidden layers.
    An id unknown to the model gets a null index and makes both vectors null.
    """
    mf_dim = model.network.shape.factors
    mlp_dim = model.network.shape.layers[0] // 2
    products_expr = ", ".join(
        f"double(user_vec[{i}]) * double(item_vec[{i}])" for i in range(mf_dim)
    )
    mlp_input_expr = f"concat(slice(user_vec, {mf_dim + 1}, {mlp_dim}), slice(item_vec, {mf_dim + 1}, {mlp_dim}))"
    return _with_vectors(pairs, model).select(
        *pairs.columns,
        expr("user_index AS user_ix"),
        expr("item_index AS item_ix"),
        expr(
            f"IF(user_vec IS NULL OR item_vec IS NULL, NULL, array({products_expr})) AS mf_vector"
        ),
        expr(f"CAST({mlp_input_expr} AS array<double>) AS mlp_vector"),
    )


def with_logits(pairs: DataFrame, model: Model) -> DataFrame:
    """Add ``user_index``, ``item_index`` and ``logit``. The logit is null if either id is unknown to the model."""
    scored = _with_vectors(pairs, model).withColumn(
        "logit", _logit(model.network, "user_vec", "item_vec")
    )
    return scored.select(*pairs.columns, "user_index", "item_index", "logit")


def score(pairs: DataFrame, model: Model) -> DataFrame:
    """Add ``logit``, ``score`` and ``class_id`` to every row; they are null if either id is unknown to the model."""
    logits = with_logits(pairs, model).drop("user_index", "item_index")
    return logits.withColumns(
        {"score": sigmoid("logit"), "class_id": expr("int(logit > 0)")}
    )


def masked_lookup(
    df: DataFrame, side: EmbeddingTable, width: int, weight_expr: str
) -> DataFrame:
    """Add ``vec``: the embedding at each row's index scaled by the SQL ``weight_expr``, which may be any number.

    A weight of 0 or null, or an index with no embedding, gives a zero vector of length ``width``.
    """
    vectors = side.table.select(side.ix, "vec")
    joined = join_lookup(
        df,
        vectors,
        side.ix,
        "left",
        lookup_rows=side.rows,
        row_values=width + DEFAULT_VALUES_PER_ROW,
    )
    dtype = dict(vectors.dtypes)["vec"]
    scaled_elements = ", ".join(f"vec[{i}] * _weight" for i in range(width))
    vec = f"""CASE WHEN vec IS NULL OR _weight = 0 THEN CAST(array_repeat(0, {width}) AS {dtype})
                   WHEN _weight = 1 THEN vec
                   ELSE CAST(array({scaled_elements}) AS {dtype}) END"""
    return joined.selectExpr("*", f"coalesce({weight_expr}, 0) AS _weight").select(
        *df.columns, expr(f"{vec} AS vec")
    )


def compute_daily_coverage(
    purchases: DataFrame, users: EmbeddingTable, items: EmbeddingTable
) -> DataFrame:
    """Return daily counts of all purchases and of those with unknown users or items, and the share the model can score.

    Declining coverage indicates that the model needs retraining.
    """
    deduped = purchases.selectExpr(
        "event_id", "user_id", "item_id", "date(ts) AS day"
    ).distinct()
    return (
        items.with_indexes(users.with_indexes(deduped))
        .groupBy("day")
        .agg(
            expr("count(*) AS purchases"),
            expr("count_if(user_ix IS NULL) AS by_unknown_users"),
            expr("count_if(item_ix IS NULL) AS of_unknown_items"),
            expr("count(user_ix, item_ix) / count(*) AS covered_share"),
        )
    )


def _with_vectors(pairs: DataFrame, model: Model) -> DataFrame:
    values_per_row = model.network.shape.width + DEFAULT_VALUES_PER_ROW
    if (
        max(model.users.rows, model.items.rows) * values_per_row
        > ResourceLimits.of(model.spark).broadcast_values
    ):
        # Shuffle joins scan the fact table twice, and need a unique id to spread identical rows across partitions.
        pairs = stage_table(
            pairs.withColumn("_pair_no", monotonically_increasing_id()), "pairs"
        ).table
    for side in sorted((model.users, model.items), key=lambda side: -side.rows):
        vectors = side.table.selectExpr(
            side.id, f"{side.ix} AS {side.name}_index", f"vec AS {side.name}_vec"
        )
        pairs = join_lookup(
            pairs,
            vectors,
            side.id,
            "left",
            lookup_rows=side.rows,
            row_values=values_per_row,
        )
    return pairs.drop("_pair_no")


def _logit(network: Network, user_vec: str, item_vec: str) -> Column:
    @arrow_udf("double")
    def logit(user_vecs: pa.Array, item_vecs: pa.Array) -> pa.Array:
        valid_mask = to_array(pc.and_(user_vecs.is_valid(), item_vecs.is_valid()))
        logits = np.zeros(len(valid_mask))
        logits[valid_mask] = network.logits(
            to_matrix(user_vecs.filter(valid_mask)),
            to_matrix(item_vecs.filter(valid_mask)),
        )
        return pa.array(logits, mask=~valid_mask)

    return logit(user_vec, item_vec)
