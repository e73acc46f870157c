"""DataFrame representation of a model.

Embeddings grow with the data, so they stay in DataFrames. For training, all tensors share one schema, *weight
rows*: ``tensor``, ``row_no`` and the values in ``vec``. The row number is a user or item index for an embedding,
the input index for a layer kernel, or 0 for a bias.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, expr, when, xxhash64

from tacitrec.core.frames import small_table
from tacitrec.core.joins import DEFAULT_VALUES_PER_ROW, join_lookup
from tacitrec.core.numbering import add_row_index
from tacitrec.core.scratch import stage_table
from tacitrec.core.session import ResourceLimits, run_concurrently
from tacitrec.functions.arrow import matrix_to_list_array, to_matrix
from tacitrec.functions.lists import sum_of_squares
from tacitrec.model.network import ITEM, SIDES, USER, Network, ModelShape

WEIGHT_ROW_SCHEMA = "tensor string, row_no bigint, vec array<double>"
LAYERS = "layer_no bigint, kernel array<array<double>>, bias array<double>"


@dataclass(frozen=True)
class EmbeddingTable:
    """A model's user or item table: ``<name>_id``, ``<name>_ix`` and, once it has weights, ``vec``.

    Ids and indexes are unique. ``is_dense`` is true if the indexes are known to be contiguous from 0.
    """

    name: str
    table: DataFrame
    rows: int
    is_dense: bool = False

    @property
    def id(self) -> str:
        """The name of the raw id column."""
        return f"{self.name}_id"

    @property
    def ix(self) -> str:
        """The name of the index column."""
        return f"{self.name}_ix"

    def with_indexes(self, df: DataFrame, how: str = "left") -> DataFrame:
        """Add the index column by joining on the raw id."""
        return join_lookup(
            df, self.table.select(self.id, self.ix), self.id, how, lookup_rows=self.rows
        )

    def with_ids(self, df: DataFrame, how: str = "left") -> DataFrame:
        """Add the raw id column by joining on the index."""
        return join_lookup(
            df, self.table.select(self.id, self.ix), self.ix, how, lookup_rows=self.rows
        )

    def only_known(self, df: DataFrame) -> DataFrame:
        """Filter to rows whose index exists in this table."""
        if self.is_dense:
            return df.filter(col(self.ix).between(0, self.rows - 1))
        return self.with_ids(df, "left_semi")

    def densely_indexed(self) -> EmbeddingTable:
        """Reindex the rows contiguously from 0, as sampling requires, preserving index order."""
        if self.is_dense:
            return self
        reindexed = add_row_index(
            self.table.withColumnRenamed(self.ix, "old_ix"), ["old_ix"], self.ix
        )
        return replace(
            self, table=reindexed.table.select(self.table.columns), is_dense=True
        )

    def indexed_like(self, original: EmbeddingTable) -> EmbeddingTable:
        """Return these embeddings with the indexes of ``original``, reversing :meth:`densely_indexed`."""
        if original.is_dense:
            return self
        joined = original.table.select(self.id, self.ix).join(
            self.table.select(self.id, "vec"), self.id
        )
        return replace(original, table=joined)

    def with_vectors(self, weights: DataFrame) -> EmbeddingTable:
        """Return the same ids and indexes with embeddings taken from the given weight rows."""
        embeddings = weights.filter(f"tensor = '{self.name}'").selectExpr(
            f"row_no AS {self.ix}", "vec"
        )
        return replace(
            self,
            table=self.table.drop("vec")
            .join(embeddings, self.ix)
            .select(self.id, self.ix, "vec"),
        )


@dataclass(frozen=True)
class ModelSize:
    """A model shape with its user and item counts."""

    shape: ModelShape
    users: int
    items: int

    def rows(self, side: str) -> int:
        """Return the number of embeddings for one side."""
        return self.users if side == USER else self.items

    def values(self, *sides: str) -> int:
        """Return the number of scalar values in the embeddings of the given sides."""
        return sum(map(self.rows, sides)) * self.shape.width

    @property
    def weights(self) -> int:
        """The total number of parameters across embeddings, kernels and biases."""
        return self.values(*SIDES) + sum(
            (inputs + 1) * outputs for inputs, outputs in self.shape.kernel_shapes
        )


@dataclass(frozen=True)
class Model:
    """User embeddings, item embeddings and network layers."""

    users: EmbeddingTable
    items: EmbeddingTable
    network: Network

    @classmethod
    def load(cls, users: DataFrame, items: DataFrame, layers: DataFrame) -> Model:
        """Load a model from its three tables. Raises ``ValueError`` if their shapes are incompatible."""
        is_finite_expr = (
            "forall(vec, number -> abs(number) < double('inf')) <=> true AS is_sound"
        )
        user_shapes, item_shapes = (
            table.selectExpr(
                f"'{side}' AS side",
                "array_size(vec) AS width",
                is_finite_expr,
                f"{side}_ix AS ix",
            )
            for side, table in ((USER, users), (ITEM, items))
        )
        stats = user_shapes.union(item_shapes).groupBy("side", "width", "is_sound")
        stats = stats.agg(F.count("*"), expr("min(ix) = 0 AND max(ix) = count(*) - 1"))
        stats_rows, network = run_concurrently(
            users.sparkSession, stats.collect, lambda: _read_network(layers)
        )
        stats_by_side = dict.fromkeys(SIDES, (0, True))
        for side, width, is_finite, count, is_dense in stats_rows:
            if width != network.shape.width or not is_finite:
                raise ValueError(
                    f"{count} {side} vectors are not {network.shape.width} finite numbers"
                )
            stats_by_side[side] = (count, is_dense)
        return cls(
            EmbeddingTable(USER, users, *stats_by_side[USER]),
            EmbeddingTable(ITEM, items, *stats_by_side[ITEM]),
            network,
        )

    @property
    def spark(self) -> SparkSession:
        """The SparkSession of the model's tables."""
        return self.users.table.sparkSession

    @property
    def size(self) -> ModelSize:
        """The model's shape and embedding counts."""
        return ModelSize(self.network.shape, self.users.rows, self.items.rows)

    def facing(self, side: str) -> tuple[EmbeddingTable, EmbeddingTable]:
        """Return the embedding table for ``side``, followed by the table for the opposite side."""
        return (self.users, self.items) if side == USER else (self.items, self.users)

    def densely_indexed(self) -> Model:
        """Return the model with users and items reindexed contiguously from 0."""
        users, items = run_concurrently(
            self.spark, self.users.densely_indexed, self.items.densely_indexed
        )
        return replace(self, users=users, items=items)

    def index_pairs(self, pairs: DataFrame) -> DataFrame:
        """Add user and item indexes, dropping rows whose ``user_id`` or ``item_id`` is not in the model."""
        return self.items.with_indexes(self.users.with_indexes(pairs, "inner"), "inner")

    def fingerprint(self) -> int:
        """Return a hash of all weights, which lets a job identify the model from a previous attempt."""
        return (
            self.weights().agg(bit_xor(xxhash64("tensor", "row_no", "vec"))).first()[0]
        )

    def describe(self) -> DataFrame:
        """Summarize each tensor: its ``weights`` count, ``sum_squares`` and, for embeddings, ``mapped_ids`` count."""
        return (
            self.weights()
            .groupBy("tensor")
            .agg(
                F.sum(F.size("vec")).alias("weights"),
                F.sum(sum_of_squares("vec")).alias("sum_squares"),
                when(col("tensor").isin(*SIDES), F.count("*")).alias("mapped_ids"),
            )
        )

    def layers(self) -> DataFrame:
        """Return the layers in the format expected by :meth:`load`."""
        rows = [
            {"layer_no": layer_no, "kernel": kernel.tolist(), "bias": bias.tolist()}
            for layer_no, (kernel, bias) in enumerate(
                zip(self.network.kernels, self.network.biases, strict=True), 1
            )
        ]
        return small_table(self.spark, rows, LAYERS).coalesce(1)

    def weights(self) -> DataFrame:
        """Return all tensors as weight rows."""
        users, items = (
            side.table.selectExpr(
                f"'{side.name}' AS tensor",
                f"{side.ix} AS row_no",
                "CAST(vec AS array<double>)",
            )
            for side in (self.users, self.items)
        )
        layers = self.network.tensors()
        layer_tables = [
            build_weight_rows(name, np.arange(len(tensor)), vec=tensor)
            for name, tensor in layers.items()
        ]
        return users.union(items).union(
            self.spark.createDataFrame(pa.concat_tables(layer_tables)).coalesce(1)
        )


def filter_known_pairs(
    pairs: DataFrame, users: EmbeddingTable, items: EmbeddingTable
) -> DataFrame:
    """Filter to rows whose ``user_id`` and ``item_id`` are both in the model. Identical rows may be deduplicated."""
    if (
        max(users.rows, items.rows) * DEFAULT_VALUES_PER_ROW
        > ResourceLimits.of(pairs.sparkSession).broadcast_values
    ):
        # Deduplicate and stage: shuffle joins read the fact table twice and cannot spread identical rows across tasks.
        pairs = stage_table(pairs.distinct(), "pairs").table
    for side in sorted((users, items), key=lambda side: side.rows):
        pairs = join_lookup(
            pairs,
            side.table.select(side.id),
            side.id,
            "left_semi",
            lookup_rows=side.rows,
        )
    return pairs


def build_weight_rows(
    tensor: str, row_nos: np.ndarray, **matrices: np.ndarray
) -> pa.Table:
    """Build the weight rows for one tensor, with one list column per matrix."""
    list_cols = {
        name: matrix_to_list_array(matrix) for name, matrix in matrices.items()
    }
    return pa.table(
        {
            "tensor": pa.repeat(tensor, len(row_nos)),
            "row_no": pa.array(row_nos, pa.int64()),
            **list_cols,
        }
    )


def split_by_tensor(rows: pa.Table) -> dict[str, pa.Table]:
    """Split weight rows by tensor name, preserving input order."""
    return {
        name: rows.filter(pc.equal(rows["tensor"], name))
        for name in pc.unique(rows["tensor"]).to_pylist()
    }


def network_from_tensors(tensors: Mapping[str, pa.Table]) -> Network:
    """Build the network from sorted weight rows keyed by tensor name, ignoring the embeddings."""
    return Network.from_tensors(
        {
            name: to_matrix(rows["vec"])
            for name, rows in tensors.items()
            if name not in SIDES
        }
    )


def explode_weights(
    weights: DataFrame, *passthrough_cols: str, **array_cols: str
) -> DataFrame:
    """Explode to one row per ``tensor``, ``row_no`` and ``col_no``. Keywords map output names to array columns."""
    exploded = weights.selectExpr(
        "*",
        f"posexplode(arrays_zip({', '.join(array_cols.values())})) AS (col_no, entry)",
    )
    value_exprs = [f"entry.{source} AS {name}" for name, source in array_cols.items()]
    return exploded.selectExpr(
        "tensor", "row_no", "col_no", *passthrough_cols, *value_exprs
    )


def _read_network(layers: DataFrame) -> Network:
    rows = sorted(
        layers.select("layer_no", "kernel", "bias").collect(),
        key=lambda row: row["layer_no"],
    )
    if [row["layer_no"] for row in rows] != list(range(1, len(rows) + 1)):
        raise ValueError("the layers must be numbered from 1 without gaps")
    return Network(
        tuple(np.array(row["kernel"], np.float64) for row in rows),
        tuple(np.array(row["bias"], np.float64) for row in rows),
    )
