"""Score subjects against all users or items of a model without materializing the cross join.

As in a blocked matrix multiplication, subjects and targets are hash-partitioned into blocks. A task processes
one block of each, a *tile*, and reduces its logits to a few rows per subject. Each link, such as a purchase, is
routed to the single tile containing both its subject and its target, which spreads a skewed subject's links
across its tiles. Nothing is broadcast or collected, so both sides can be arbitrarily large.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from tacitrec.core.joins import join_lookup
from tacitrec.core.partitions import explode_range, compute_num_partitions
from tacitrec.core.session import ResourceLimits
from tacitrec.functions.arithmetic import ceil_div, round_up_to_multiple
from tacitrec.functions.arrow import iter_slices, to_array, to_matrix
from tacitrec.model.network import ITEM, USER, Network
from tacitrec.model.weights import Model, filter_known_pairs

_SUBJECT, _TARGET, _LINK = range(3)

# Approximate number of pairs scored per chunk within a tile.
_CHUNK_PAIRS = 1 << 18

# Below the minimum, task startup overhead dominates; at the maximum, a task runs for about a minute.
_MIN_PAIRS_PER_TASK = 1 << 20
_MAX_PAIRS_PER_TASK = 1 << 31


class Tile:
    """Executor-side data for one subject block, one target block and the links between them.

    Attributes:
        subjects: subject rows, sorted by ``subject`` ascending.
        targets: target rows, sorted by ``target`` ascending.
    """

    def __init__(self, rows: pa.Table, network: Network, subject_side: str):
        subjects, targets, links = (
            rows.filter(pc.equal(rows["role"], role))
            for role in (_SUBJECT, _TARGET, _LINK)
        )
        self.subjects = subjects.sort_by("subject")
        self.targets = targets.sort_by("target")
        self.subject_vectors, self.target_vectors = to_matrix(
            self.subjects["vec"]
        ), to_matrix(self.targets["vec"])
        self._network = network
        self._sides = (USER, ITEM) if subject_side == USER else (ITEM, USER)
        link_indices = pa.table(
            {
                "row": pc.index_in(links["subject"], self.subjects["subject"]),
                "column": pc.index_in(links["target"], self.targets["target"]),
            }
        )
        self._link_rows, self._link_columns = map(
            to_array, link_indices.drop_null().sort_by("row").columns
        )

    def slabs(self) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield each subject slice with its approximate logits for all targets, masking linked pairs with ``-inf``."""
        if not (self.subjects.num_rows and self.targets.num_rows):
            return
        subjects, targets = map(
            self._network.project,
            self._sides,
            (self.subject_vectors, self.target_vectors),
        )
        for row_slice in iter_slices(
            self.subjects.num_rows, _CHUNK_PAIRS // self.targets.num_rows
        ):
            logits = self._network.grid_logits(subjects.part(row_slice), targets)
            link_slice = slice(
                *np.searchsorted(self._link_rows, [row_slice.start, row_slice.stop])
            )
            logits[
                self._link_rows[link_slice] - row_slice.start,
                self._link_columns[link_slice],
            ] = -np.inf
            yield row_slice, logits

    def exact_logits(
        self, subject_vectors: np.ndarray, target_vectors: np.ndarray
    ) -> np.ndarray:
        """Compute deterministic logits for vector pairs, used for tie-breaking and reported scores."""
        vectors_by_side = dict(
            zip(self._sides, (subject_vectors, target_vectors), strict=True)
        )
        return self._network.logits(vectors_by_side[USER], vectors_by_side[ITEM])


@dataclass(frozen=True)
class ScoringGrid:
    """The subject-target pairs to score, with subjects from one side of a model and targets from the other.

    Attributes:
        subjects: at most ``subject_count`` rows, unique by ``subject``, with ``vec`` and any columns the kernel needs.
        targets: at most ``target_count`` rows, unique by ``target``, with ``target_ix`` and ``vec``.
        links: distinct (``subject``, ``target``) pairs in the grid to exclude from scoring.
    """

    network: Network
    subject_side: str
    subjects: DataFrame
    subject_count: int
    targets: DataFrame
    target_count: int
    links: DataFrame

    @classmethod
    def of(cls, model: Model, subject_side: str, links_df: DataFrame) -> ScoringGrid:
        """Build a grid of all subjects and targets. IDs are cast to bigint because their hash depends on the type."""
        subjects, targets = model.facing(subject_side)
        return cls(
            network=model.network,
            subject_side=subject_side,
            subjects=subjects.table.selectExpr(
                f"bigint({subjects.id}) AS subject", "vec"
            ),
            subject_count=subjects.rows,
            targets=targets.table.selectExpr(
                f"bigint({targets.id}) AS target", f"{targets.ix} AS target_ix", "vec"
            ),
            target_count=targets.rows,
            links=links_df.selectExpr(
                "bigint(subject) AS subject", "bigint(target) AS target"
            ),
        )

    @classmethod
    def of_unbought(
        cls, model: Model, subject_side: str, purchases_df: DataFrame
    ) -> ScoringGrid:
        """Build a grid excluding pairs in ``purchases_df``, which may have duplicates and IDs unknown to the model."""
        subjects, targets = model.facing(subject_side)
        known_pairs_df = filter_known_pairs(
            purchases_df.select(subjects.id, targets.id), model.users, model.items
        )
        links_df = known_pairs_df.selectExpr(
            f"{subjects.id} AS subject", f"{targets.id} AS target"
        ).distinct()
        return cls.of(model, subject_side, links_df)

    @property
    def target_blocks(self) -> int:
        """Number of target blocks, which is also the number of tiles per subject."""
        return max(
            ceil_div(
                self.target_count,
                ResourceLimits.of(self.targets.sparkSession).block_rows,
            ),
            1,
        )

    def only(self, subjects_df: DataFrame, max_rows: int) -> ScoringGrid:
        """Return a copy of the grid restricted to ``subjects_df``, which has at most ``max_rows`` rows."""
        links_df = join_lookup(
            self.links,
            subjects_df.select("subject"),
            "subject",
            "left_semi",
            lookup_rows=max_rows,
        )
        return replace(
            self, subjects=subjects_df, subject_count=max_rows, links=links_df
        )

    def map_grid(self, kernel: Callable[[Tile], pa.Table], schema: str) -> DataFrame:
        """Partition the grid into tiles that cover every pair exactly once, and apply ``kernel`` to each tile."""
        limits = ResourceLimits.of(self.subjects.sparkSession)
        num_pairs = self.subject_count * self.target_count
        grid_cols = self.target_blocks
        grid_rows = max(ceil_div(self.subject_count, limits.block_rows), 1)
        grid_rows = round_up_to_multiple(
            grid_rows, ceil_div(self._tasks(num_pairs), grid_cols)
        )
        row_expr = f"pmod(xxhash64(subject), {grid_rows})"
        col_expr = f"pmod(xxhash64(target), {grid_cols})"
        subjects_df = explode_range(
            self.subjects,
            "tile",
            0,
            grid_cols,
            work_rows=self.subject_count * grid_cols,
        )
        targets_df = explode_range(
            self.targets, "tile", 0, grid_rows, work_rows=self.target_count * grid_rows
        )
        return self.map_tiles(
            subjects_df.withColumn("tile", expr(f"{row_expr} * {grid_cols} + tile")),
            targets_df.withColumn("tile", expr(f"tile * {grid_cols} + {col_expr}")),
            self.links.withColumn(
                "tile", expr(f"{row_expr} * {grid_cols} + {col_expr}")
            ),
            kernel,
            schema,
            num_pairs,
        )

    def map_tiles(
        self,
        subjects_df: DataFrame,
        targets_df: DataFrame,
        links_df: DataFrame,
        kernel: Callable[[Tile], pa.Table],
        schema: str,
        pairs: int,
    ) -> DataFrame:
        """Apply ``kernel`` to rows grouped by their existing ``tile``; ``pairs`` estimates the total pair count."""
        network = self.network
        subject_side = self.subject_side
        num_tasks = self._tasks(pairs)
        combined_df = (
            subjects_df.withColumn("role", lit(_SUBJECT))
            .unionByName(
                targets_df.withColumn("role", lit(_TARGET)), allowMissingColumns=True
            )
            .unionByName(
                links_df.withColumn("role", lit(_LINK)), allowMissingColumns=True
            )
            .withColumn("task", expr(f"int(tile % {num_tasks})"))
        )

        def apply_kernel(tile_rows: pa.Table) -> pa.Table:
            return kernel(Tile(tile_rows, network, subject_side))

        return (
            combined_df.repartitionById(num_tasks, "task")
            .groupBy("task", "tile")
            .applyInArrow(apply_kernel, schema)
        )

    def _tasks(self, pairs: int) -> int:
        return compute_num_partitions(
            self.subjects.sparkSession, pairs, _MIN_PAIRS_PER_TASK, _MAX_PAIRS_PER_TASK
        )
