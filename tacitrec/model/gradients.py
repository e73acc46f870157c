"""Compute loss and gradients for examples with ``user_ix``, ``item_ix``, ``label`` and ``bundle`` columns.

Each task pre-aggregates its gradients per embedding before any shuffle or collect. Examples whose user or
item index is missing from the model are skipped.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tacitrec.core.frames import schema_to_ddl
from tacitrec.core.scratch import StagedTable, stage_table
from tacitrec.functions.arrow import to_array
from tacitrec.model.network import ITEM, SIDES, USER, Network, cross_entropy
from tacitrec.model.placement import ModelPlacement, EmbeddingBlock
from tacitrec.model.weights import WEIGHT_ROW_SCHEMA, Model, build_weight_rows

EXAMPLE_COLUMNS = ("bundle", "user_ix", "item_ix", "label")

# Tensor name of the extra row emitted with the gradients, which holds the summed loss and the example count.
TOTALS = "totals"

_GRADIENT_MATRIX_SCHEMA = (
    "tensor string, row_nos array<bigint>, kind string, width bigint, numbers binary"
)


class Loss(NamedTuple):
    """A summed cross-entropy loss and its example count."""

    total: float = 0.0
    examples: int = 0

    @property
    def mean(self) -> float | None:
        """The mean loss per example, or None if there are no examples."""
        return self.total / self.examples if self.examples else None

    def plus(self, other: Loss) -> Loss:
        """Return the combined loss over both sets of examples."""
        return Loss(self.total + other.total, self.examples + other.examples)


class PartialGradient(NamedTuple):
    """A partial sum of a tensor's gradient for a set of distinct rows."""

    tensor: str
    row_nos: np.ndarray
    values: np.ndarray


def compute_losses(
    placement: ModelPlacement, examples: DataFrame, *keys: str, count: int | None = None
) -> DataFrame:
    """Sum the ``loss`` and count the valid ``examples`` by ``keys``, for an input of at most ``count`` examples."""

    def compute_batch_losses(
        rows: pa.Table, network: Network, vectors: Mapping[str, EmbeddingBlock]
    ) -> pa.Table:
        rows, embeddings, indices = _filter_valid_examples(rows, vectors)
        users, items = (
            network.project(side, embeddings[side].values) for side in SIDES
        )
        logits = network.list_logits(
            users.take(indices[USER]), items, indices[ITEM][:, None]
        )[:, 0]
        loss = pa.array(cross_entropy(logits, to_array(rows["label"])))
        grouped = rows.append_column("loss", loss).group_by(keys, use_threads=False)
        totals = grouped.aggregate([("loss", "sum"), ("loss", "count")])
        return totals.select([*keys, "loss_sum", "loss_count"])

    schema = schema_to_ddl(
        examples.selectExpr(*keys, "0D AS loss_sum", "0L AS loss_count")
    )
    partial_losses = placement.map(
        examples.select(*keys, *EXAMPLE_COLUMNS), compute_batch_losses, schema, count
    )
    return partial_losses.groupBy(*keys).agg(
        expr("sum(loss_sum) AS loss"), expr("sum(loss_count) AS examples")
    )


def compute_partial_gradients(
    placement: ModelPlacement, examples: DataFrame, count: int | None
) -> DataFrame:
    """Return partial gradients of the summed loss as weight rows, along with :data:`TOTALS` rows."""
    return placement.map(
        examples.select(*EXAMPLE_COLUMNS),
        _compute_gradient_rows,
        WEIGHT_ROW_SCHEMA,
        count,
    )


def collect_gradients(
    placement: ModelPlacement, examples: DataFrame, count: int
) -> list[PartialGradient]:
    """Like :func:`compute_partial_gradients`, but collect to the driver. The caller must check batch and model sizes.

    Each task's partial gradient for a tensor is serialized as one matrix, in the dtype it was computed in.
    """
    matrices = placement.map(
        examples.select(*EXAMPLE_COLUMNS),
        _compute_gradient_matrices,
        _GRADIENT_MATRIX_SCHEMA,
        count,
    ).toArrow()
    return [
        PartialGradient(
            name.as_py(),
            to_array(row_nos.values),
            np.frombuffer(data.as_buffer(), dtype.as_py()).reshape(-1, width.as_py()),
        )
        for name, row_nos, dtype, width, data in zip(*matrices.columns, strict=True)
    ]


def sum_partial_gradients(partials: DataFrame, network: Network) -> DataFrame:
    """Sum partial gradients element-wise, using an aggregate that Spark combines map-side before the shuffle."""
    max_width = max(network.shape.width, *network.shape.layers[1:])
    sum_exprs = ", ".join(f"sum(get(vec, {index}))" for index in range(max_width))
    return partials.groupBy("tensor", "row_no").agg(
        expr(f"slice(array({sum_exprs}), 1, max(size(vec))) AS vec")
    )


def stage_gradients(
    placement: ModelPlacement, examples: DataFrame, count: int | None = None
) -> tuple[StagedTable, Loss]:
    """Materialize the gradient of the summed loss, and return the staged table and the loss."""
    totals_expr = f"any_value(IF(tensor = '{TOTALS}', vec, NULL), true)"
    staged = stage_table(
        sum_partial_gradients(
            compute_partial_gradients(placement, examples, count), placement.network
        ),
        "gradients",
        totals=totals_expr,
    )
    total_loss, num_examples = staged.measures["totals"] or (0.0, 0)
    return staged, Loss(total_loss, int(num_examples))


def with_mean_gradient(
    weights: DataFrame, gradient_sums: DataFrame, loss: Loss
) -> DataFrame:
    """Add the ``gradient`` of the mean loss to every weight row, using zeros for rows that no example references."""
    joined = weights.join(
        gradient_sums.withColumnRenamed("vec", "gradient"), ["tensor", "row_no"], "left"
    )
    mean_expr = f"transform(gradient, total -> total / {max(loss.examples, 1)})"
    return joined.withColumn(
        "gradient", expr(f"coalesce({mean_expr}, array_repeat(0D, size(vec)))")
    )


def compute_dense_gradients(model: Model, examples: DataFrame) -> DataFrame:
    """Return the model's weight rows with the ``gradient`` of the mean cross-entropy over the examples."""
    staged, loss = stage_gradients(ModelPlacement.of(model), examples)
    return with_mean_gradient(model.weights(), staged.table, loss)


def _filter_valid_examples(
    rows: pa.Table, vectors: Mapping[str, EmbeddingBlock]
) -> tuple[pa.Table, dict, dict]:
    """Return the rows that have both embeddings and, per side, the embeddings used and each row's index into them."""
    lookups = {
        side: vectors[side].locate(to_array(rows[f"{side}_ix"])) for side in SIDES
    }
    is_valid = lookups[USER][1] & lookups[ITEM][1]
    embeddings, indices = {}, {}
    for side in SIDES:
        embeddings[side], indices[side] = vectors[side].narrow(
            lookups[side][0][is_valid]
        )
    return rows.filter(is_valid), embeddings, indices


def _compute_batch_gradients(
    rows: pa.Table, network: Network, vectors: Mapping[str, EmbeddingBlock]
) -> list[PartialGradient]:
    rows, embeddings, indices = _filter_valid_examples(rows, vectors)
    loss, gradients = network.gradients(
        {side: embeddings[side].values for side in SIDES},
        indices,
        to_array(rows["label"]),
    )
    gradients[TOTALS] = np.array([[loss, rows.num_rows]])
    return [
        PartialGradient(
            name,
            embeddings[name].ixs if name in SIDES else np.arange(len(gradient)),
            gradient,
        )
        for name, gradient in gradients.items()
    ]


def _compute_gradient_rows(
    rows: pa.Table, network: Network, vectors: Mapping[str, EmbeddingBlock]
) -> pa.Table:
    partials = _compute_batch_gradients(rows, network, vectors)
    return pa.concat_tables(
        build_weight_rows(name, row_nos, vec=values.astype(float))
        for name, row_nos, values in partials
    )


def _compute_gradient_matrices(
    rows: pa.Table, network: Network, vectors: Mapping[str, EmbeddingBlock]
) -> pa.Table:
    names, row_nos, matrices = zip(
        *_compute_batch_gradients(rows, network, vectors), strict=True
    )
    return pa.table(
        {
            "tensor": list(names),
            "row_nos": pa.array(list(row_nos), pa.list_(pa.int64())),
            "kind": [matrix.dtype.str for matrix in matrices],
            "width": [matrix.shape[1] for matrix in matrices],
            "numbers": [matrix.tobytes() for matrix in matrices],
        }
    )
