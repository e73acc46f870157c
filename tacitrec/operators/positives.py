"""Store each user's sorted positives and derive their negatives from them.

A user's negatives are the items that are not among their positives. If the positives are
``p[0] < p[1] < ...``, there are ``p[k] - k`` negatives below ``p[k]``. This count is the ``tally`` of ``p[k]``.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tacitrec.core.joins import join_lookup
from tacitrec.core.numbering import add_running_total
from tacitrec.core.partitions import explode_range
from tacitrec.core.scratch import stage_table
from tacitrec.core.session import ResourceLimits
from tacitrec.operators.ratings import Ratings

_SORTED_ITEMS = "sort_array(collect_set(item_ix)) AS items"


@dataclass(frozen=True)
class PositivePages:
    """Each user's sorted positives, stored in arrays of bounded length (pages).

    Most users have one page. Users whose positives exceed the page size are split by item index range.

    Attributes:
        table: one row per page, with ``user_ix``, ``page``, the sorted ``items``, ``positives`` (the user's total),
            ``before`` (the count on earlier pages), ``previous`` (the last item on those pages, or -1)
            and ``is_split``.
        user_count: exclusive upper bound on user indexes.
        item_count: catalog size; item indexes are in ``[0, item_count)``.
        split_pages: number of pages that belong to split users.
    """

    table: DataFrame
    user_count: int
    item_count: int
    positive_count: int
    page_count: int
    split_pages: int

    @classmethod
    def of(cls, ratings: Ratings) -> PositivePages:
        """Build pages from the training positives."""
        return cls.build(
            ratings.positives,
            ratings.user_count,
            ratings.item_count,
            ratings.most_positives,
        )

    @classmethod
    def build(
        cls,
        positives: DataFrame,
        user_count: int,
        item_count: int,
        max_positives: int | None = None,
    ) -> PositivePages:
        """Build pages from ``(user_ix, item_ix)`` rows, deduplicating pairs.

        ``max_positives`` is an upper bound on positives per user. If it fits in one page, the scan for users
        to split is skipped.
        """
        page_size = max(
            ResourceLimits.of(positives.sparkSession).block_rows, math.isqrt(item_count)
        )
        positives = positives.select("user_ix", "item_ix")
        pages = _build_single_pages(positives)
        if min(max_positives or item_count, item_count) > page_size:
            positives = stage_table(positives, "positives").table
            large_users = stage_table(
                positives.groupBy("user_ix").count().filter(f"count > {page_size}"),
                "large-users",
            )
            single_page, multi_page = (
                join_lookup(
                    positives,
                    large_users.table,
                    "user_ix",
                    how,
                    lookup_rows=large_users.rows,
                )
                for how in ("left_anti", "left_semi")
            )
            pages = _build_single_pages(single_page).unionByName(
                _build_split_pages(multi_page, page_size)
            )
        staged = stage_table(
            pages,
            "positive-pages",
            pairs="coalesce(sum(size(items)), 0)",
            split="count_if(is_split)",
        )
        metrics = staged.measures
        return cls(
            staged.table,
            user_count,
            item_count,
            metrics["pairs"],
            staged.rows,
            metrics["split"],
        )

    @property
    def users(self) -> DataFrame:
        """One row per ``user_ix`` with its count of ``positives``."""
        return self.table.filter("before = 0").select("user_ix", "positives")

    @cached_property
    def numbered(self) -> DataFrame:
        """The pages with ``first_no``, the offset of each page's first item among all positives sorted by user."""
        offsets = compute_segment_bounds(
            self.users, self.user_count, self.item_count
        ).select("user_ix", "lo")
        joined = join_lookup(
            self.table, offsets, "user_ix", lookup_rows=self.page_count
        )
        return joined.selectExpr("* EXCEPT (lo)", "lo + before AS first_no")

    def with_negative_counts(self, df: DataFrame) -> DataFrame:
        """Add each user's count of ``negatives``, which is the catalog size for users without positives."""
        counts = self.users.withColumnRenamed("positives", "negatives")
        joined = join_lookup(df, counts, "user_ix", "left", lookup_rows=self.page_count)
        return joined.withColumn(
            "negatives", expr(f"{self.item_count} - coalesce(negatives, 0)")
        )

    def with_first_page(self, users: DataFrame) -> DataFrame:
        """Add each user's first page, or an empty page if they have no positives. ``user_ix`` must be unique."""
        return users.join(
            self.table.filter("before = 0"), "user_ix", "left"
        ).selectExpr(
            *users.columns,
            "coalesce(items, array()) AS items",
            "coalesce(positives, 0) AS positives",
            "0L AS before",
            "is_split <=> true AS is_split",
        )

    def tallies(self) -> DataFrame:
        """Count the user's negatives below each positive (``tally``) and since the previous positive (``gap``)."""
        return _explode_gaps(self.table).select("user_ix", "item_ix", "gap", "tally")

    def negative_runs(self) -> DataFrame:
        """Return the gaps around each user's positives, with the user's count of ``negatives``.

        Within a gap, each rank in ``[first_rank, stop_rank)`` maps to item index ``rank + skipped``.
        """
        items_with_sentinel = f"IF(before + size(items) = positives, concat(items, array({self.item_count}L)), items)"
        gaps = _explode_gaps(self.table.withColumn("items", expr(items_with_sentinel)))
        return gaps.filter("gap > 0").selectExpr(
            "user_ix",
            f"{self.item_count} - positives AS negatives",
            "tally - gap AS first_rank",
            "tally AS stop_rank",
            "item_ix - tally AS skipped",
        )

    def list_negatives(self) -> DataFrame:
        """Explode the gaps around each user's positives into one row per negative, with its ``rank``."""
        max_rows = self.user_count * self.item_count
        ranks = explode_range(
            self.negative_runs(), "rank", "first_rank", "stop_rank", work_rows=max_rows
        )
        return ranks.selectExpr(
            "user_ix", "rank", "rank + skipped AS item_ix", "negatives"
        )


def compute_segment_bounds(
    users: DataFrame, user_count: int, item_count: int
) -> DataFrame:
    """Compute each user's range ``[lo, hi)`` in the positives sorted by user, from their ``positives`` counts."""
    return add_running_total(
        users.select("user_ix", "positives"), "user_ix", user_count, "positives", "hi"
    ).selectExpr(
        "user_ix",
        "hi - positives AS lo",
        "hi",
        "positives",
        f"{item_count} - positives AS negatives",
    )


def _build_single_pages(positives: DataFrame) -> DataFrame:
    pages = positives.groupBy("user_ix").agg(expr(_SORTED_ITEMS))
    return pages.selectExpr(
        "user_ix",
        "0L AS page",
        "items",
        "bigint(size(items)) AS positives",
        "0L AS before",
        "-1L AS previous",
        "false AS is_split",
    )


def _build_split_pages(positives: DataFrame, page_size: int) -> DataFrame:
    """Build pages by item index range. The per-user window shuffles only page metadata, not the item arrays."""
    by_page = positives.groupBy("user_ix", expr(f"item_ix DIV {page_size} AS page"))
    pages = stage_table(by_page.agg(expr(_SORTED_ITEMS)), "split-pages").table
    metadata = pages.selectExpr(
        "user_ix", "page", "size(items) AS size", "element_at(items, -1) AS last"
    ).selectExpr(
        "user_ix",
        "page",
        "sum(size) OVER (PARTITION BY user_ix) AS positives",
        "sum(size) OVER (PARTITION BY user_ix ORDER BY page) - size AS before",
        "lag(last, 1, -1) OVER (PARTITION BY user_ix ORDER BY page) AS previous",
        "true AS is_split",
    )
    return pages.join(metadata, ["user_ix", "page"])


def _explode_gaps(pages: DataFrame) -> DataFrame:
    entries = """transform(items, (item, place) -> named_struct(
        'item_ix', item,
        'gap', item - coalesce(get(items, place - 1), previous) - 1,
        'tally', item - before - place))"""
    return pages.selectExpr("user_ix", "positives", f"inline({entries})")
