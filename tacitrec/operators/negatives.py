"""Look up a user's negatives by rank and sample them uniformly.

The negative of rank ``r`` is ``r`` plus the number of the user's positives whose tally (the count of negatives below
them) is at most ``r``. A binary search of the sorted positives therefore finds any negative, so no rejection sampling
is needed.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator
from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from tacitrec.core.frames import schema_to_ddl, get_leaf_columns
from tacitrec.core.joins import join_lookup
from tacitrec.core.partitions import explode_range
from tacitrec.core.scratch import stage_table
from tacitrec.functions.arrow import get_flattened_indices, iter_slices, to_array
from tacitrec.functions.draws import splitmix64_at
from tacitrec.functions.lists import collect_ordered_list
from tacitrec.operators.positives import PositivePages


class NegativeSampler(ABC):
    """Base class for rank lookup and uniform sampling of negatives. All strategies return the same rows."""

    def __init__(self, pages: PositivePages):
        self.pages = pages

    @abstractmethod
    def lookup(self, df: DataFrame) -> DataFrame:
        """Add ``item_ix``, the item at each row's zero-based ``rank`` among the ``negatives`` of its ``user_ix``."""

    def draw(self, pages: DataFrame, num_samples: int | str, seed: Column) -> DataFrame:
        """Add ``drawn``, the negatives sampled with replacement for each row's user.

        The array is empty for users who bought the whole catalog.

        Args:
            pages: one page of positives per row, plus any other columns.
            num_samples: number of samples per row, as an integer or a SQL expression.
            seed: random stream seed, which must differ between rows of the same page. Each page reads its stream
                from offset ``before``, so one sample per positive gives the same result however a user is split.
        """
        sample_count = expr(
            f"bigint(IF(positives < {self.pages.item_count}, {num_samples}, 0))"
        )
        return self._draw(
            pages.withColumns({"stream": seed, "draws": sample_count})
        ).drop("stream", "draws")

    def _draw(self, requests: DataFrame) -> DataFrame:
        return self._draw_by_lookup(requests)

    def _draw_by_lookup(self, requests: DataFrame) -> DataFrame:
        """Sample ranks, resolve them to items with :meth:`lookup`, and join the items back to the requests."""
        keys = ["user_ix", "stream", "before"]
        empty_pages = requests.selectExpr(
            *keys, "positives", "draws", "CAST(array() AS array<bigint>) AS items"
        )
        ranks = self._draw_in_page(empty_pages).selectExpr(
            *keys,
            f"{self.pages.item_count} - positives AS negatives",
            "posexplode(drawn) AS (draw_no, rank)",
        )
        resolved = (
            self.lookup(ranks).select(*keys, "draw_no", "item_ix").repartition(*keys)
        )
        samples = resolved.groupBy(*keys).agg(
            collect_ordered_list("draw_no", "item_ix").alias("drawn")
        )
        return requests.join(samples, keys, "left").selectExpr(
            *requests.columns, "coalesce(drawn, array()) AS drawn"
        )

    def _draw_in_page(self, requests: DataFrame) -> DataFrame:
        """Sample ranks and map them to items locally, skipping the positives in each row's ``items``."""
        schema = f"{schema_to_ddl(requests)}, drawn array<bigint>"
        return requests.mapInArrow(
            partial(_add_sampled_negatives, item_count=self.pages.item_count), schema
        )


class RankSampler(NegativeSampler):
    """Samples using the sorted positives, so cost scales with positives and samples rather than catalog size."""

    def lookup(self, df: DataFrame) -> DataFrame:
        """Range join the ranks to the gaps around each user's positives.

        A user's ranks are split into about as many buckets as there are gaps, so each rank is compared with about two
        gaps. If a user has more positives than negatives, the join is also salted: gaps are replicated by that ratio,
        and each row is hashed to one replica. Either way, a user has about as many join keys as positives.
        """
        positives = f"({self.pages.item_count} - negatives)"
        width = f"(negatives DIV ({positives} + 1) + 1)"
        num_salts = f"{positives} DIV greatest(negatives, 1) + 1"
        runs = self.pages.negative_runs()
        runs = explode_range(
            runs,
            "run_bucket",
            f"first_rank DIV {width}",
            f"(stop_rank - 1) DIV {width} + 1",
        )
        runs = (
            explode_range(runs, "run_copy", 0, num_salts)
            .drop("negatives")
            .withColumnRenamed("user_ix", "run_user")
        )
        keys_match = (
            f"user_ix = run_user AND rank DIV {width} = run_bucket AND copy = run_copy"
        )
        salted = df.withColumn(
            "copy",
            expr(f"pmod(xxhash64({', '.join(get_leaf_columns(df))}), {num_salts})"),
        )
        joined = salted.join(
            runs,
            expr(f"{keys_match} AND rank >= first_rank AND rank < stop_rank"),
            "left",
        )
        return joined.selectExpr(*df.columns, "rank + coalesce(skipped, 0) AS item_ix")

    def _draw(self, requests: DataFrame) -> DataFrame:
        """Sample locally for single-page users, so only the requests of multi-page users are shuffled."""
        if not self.pages.split_pages:
            return self._draw_in_page(requests)
        split_user_sampler = RankSampler(
            replace(self.pages, table=self.pages.table.filter("is_split"))
        )
        split_user_samples = split_user_sampler._draw_by_lookup(
            requests.filter("is_split")
        )
        return self._draw_in_page(requests.filter("NOT is_split")).unionByName(
            split_user_samples
        )


class TableSampler(NegativeSampler):
    """Joins to a materialized table of all negatives (about users x items rows). Intended for small catalogs."""

    def __init__(self, pages: PositivePages):
        super().__init__(pages)
        self._negatives = stage_table(
            pages.list_negatives().drop("negatives"), "negatives"
        )

    def lookup(self, df: DataFrame) -> DataFrame:
        negatives = self._negatives
        joined = join_lookup(
            df, negatives.table, ["user_ix", "rank"], "left", lookup_rows=negatives.rows
        )
        return joined.selectExpr(*df.columns, "coalesce(item_ix, rank) AS item_ix")


STRATEGIES = {"rank": RankSampler, "table": TableSampler}


def create_negative_sampler(
    pages: PositivePages, strategy: str = "rank"
) -> NegativeSampler:
    """Create a negative sampler for the given strategy."""
    if strategy not in STRATEGIES:
        raise ValueError(
            f"unknown sampling strategy {strategy!r}; choose one of {sorted(STRATEGIES)}"
        )
    return STRATEGIES[strategy](pages)


def _add_sampled_negatives(
    batches: Iterator[pa.RecordBatch], item_count: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        mean_samples = int(to_array(batch["draws"]).mean()) + 1
        for chunk in iter_slices(batch.num_rows, (1 << 17) // mean_samples):
            yield batch[chunk].append_column(
                "drawn", _sample_negative_lists(batch[chunk], item_count)
            )


def _sample_negative_lists(batch: pa.RecordBatch, item_count: int) -> pa.ListArray:
    seeds, before, positives, counts = (
        to_array(batch[name]) for name in ("stream", "before", "positives", "draws")
    )
    rows, sample_ixs, sample_offsets = get_flattened_indices(counts)
    ranks = splitmix64_at(seeds[rows], before[rows] + sample_ixs) % (
        item_count - positives[rows]
    )

    # Offset each row's tallies past those of earlier rows so one vectorized binary search covers the whole batch.
    item_rows, positions, item_offsets = get_flattened_indices(
        to_array(batch["items"].value_lengths())
    )
    tallies = to_array(batch["items"].flatten()) - positions
    skipped = (
        np.searchsorted(
            item_rows * item_count + tallies, rows * item_count + ranks, "right"
        )
        - item_offsets[rows]
    )
    return pa.ListArray.from_arrays(sample_offsets, ranks + skipped)
