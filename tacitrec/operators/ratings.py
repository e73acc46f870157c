"""Build ratings from interactions: deduplicate pairs, keep active users, assign dense indexes, split leave-one-out."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, isnull

from tacitrec.core.joins import join_lookup, refine_row_bound
from tacitrec.core.numbering import add_row_index
from tacitrec.core.scratch import stage_table
from tacitrec.operators.events import PAIR_KEYS

# A user needs one item to train on and one to hold out.
MIN_ITEMS = 2


@dataclass(frozen=True)
class Ratings:
    """Indexed interactions with a train/holdout split.

    Attributes:
        table: active users' interactions with ``user_ix``, ``item_ix`` and ``is_holdout``.
        users: ``user_id``, ``user_ix``, the count of training ``positives`` and the held-out ``item_id``.
        items: ``item_id`` and ``item_ix``.
        positive_count: number of rows that are not held out.
        most_positives: maximum number of such rows for any one user.
        fingerprint: hash of the interactions, used to check whether a job's input matches an earlier attempt.
        repeats_pairs: whether the table may contain duplicate user-item pairs.
    """

    table: DataFrame
    users: DataFrame
    items: DataFrame
    user_count: int
    item_count: int
    positive_count: int
    most_positives: int
    fingerprint: int
    repeats_pairs: bool = True

    @property
    def figures(self) -> dict[str, int]:
        """All scalar attributes, keyed by name."""
        return {
            name: value for name, value in vars(self).items() if isinstance(value, int)
        }

    @property
    def user_map(self) -> DataFrame:
        """The mapping from ``user_id`` to ``user_ix``."""
        return self.users.select("user_id", "user_ix")

    @property
    def positives(self) -> DataFrame:
        """The training rows. Earlier rows of a held-out pair are excluded to prevent data leakage."""
        if self.repeats_pairs:
            return join_lookup(
                self.table,
                self.users.select(PAIR_KEYS),
                PAIR_KEYS,
                "left_anti",
                lookup_rows=self.user_count,
            )
        return self.table.filter("NOT is_holdout")

    @property
    def holdouts(self) -> DataFrame:
        """Each user's held-out item, with both raw ids and indexes."""
        indexed = join_lookup(
            self.users, self.items, "item_id", lookup_rows=self.item_count
        )
        return indexed.select("user_id", "item_id", "user_ix", "item_ix")


def get_latest_per_pair(interactions: DataFrame) -> DataFrame:
    """Return the latest ``ts`` per ``user_id`` and ``item_id``, dropping rows where any of the three is null."""
    return (
        interactions.dropna(subset=[*PAIR_KEYS, "ts"])
        .groupBy(*PAIR_KEYS)
        .agg(expr("max(ts) AS ts"))
    )


def get_user_holdouts(interactions: DataFrame, min_items: int = MIN_ITEMS) -> DataFrame:
    """Return each active user's latest item by ``(ts, item_id)`` and training item count, without indexing."""
    users = _get_active_users(
        get_latest_per_pair(interactions), min_items, "ts", ["ts", "item_id"]
    )
    return users.selectExpr(
        "user_id", "last.item_id", "last.ts", "rows - 1 AS train_items"
    )


def build_ratings(interactions: DataFrame, min_items: int = MIN_ITEMS) -> Ratings:
    """Build ratings from any ``(user_id, item_id, ts)`` table.

    Pairs are deduplicated to their latest timestamp and given a rating of 1. Users and items are indexed in order
    of their earliest remaining timestamp, and each user's latest row by ``(ts, item_id)`` is held out.
    """
    ratings = index_and_split(
        get_latest_per_pair(interactions), min_items, "ts", ["ts", "item_id"]
    )
    table = ratings.table.selectExpr(
        *PAIR_KEYS, "user_ix", "item_ix", "1 AS rating", "ts", "is_holdout"
    )
    return replace(ratings, table=table, repeats_pairs=False)


def index_and_split(
    df: DataFrame, min_rows: int, first_seen_col: str, recency_cols: Sequence[str]
) -> Ratings:
    """Keep users with at least ``min_rows`` rows, index users and items from 0, and hold out each user's latest row.

    Uses an aggregation instead of a window to handle skew, so even a user with a third of all rows does not
    cause a straggler task.

    Args:
        df: interactions with ``user_id``, ``item_id`` and the columns named below.
        first_seen_col: ids are indexed by the minimum of this column over their retained rows, then by id.
        recency_cols: columns, including ``item_id``, that order a user's rows without ties.
    """
    staged = stage_table(
        df,
        "interactions",
        fingerprint=f"bit_xor(xxhash64({min_rows}, {', '.join(df.columns)}))",
    )
    active_users = _get_active_users(
        staged.table, min_rows, first_seen_col, recency_cols
    )
    active_users, max_users = refine_row_bound(
        active_users, staged.rows // max(min_rows, 1)
    )
    filtered = join_lookup(
        staged.table, active_users, "user_id", "left_semi", lookup_rows=max_users
    )
    first_seen_items = filtered.groupBy(expr("item_id AS id")).agg(
        expr(f"min({first_seen_col}) AS first_seen")
    )

    # Index users and items in a single sort: users come first, followed by items, whose row count is null.
    entities = add_row_index(
        active_users.withColumnRenamed("user_id", "id").unionByName(
            first_seen_items, allowMissingColumns=True
        ),
        [isnull("rows"), "first_seen", "id"],
        "number",
        users="count(rows)",
        positives="coalesce(sum(rows - 1), 0)",
        most_positives="coalesce(max(rows - 1), 0)",
    )
    user_count = entities.measures["users"]
    item_count = entities.rows - user_count
    users = entities.table.filter("rows IS NOT NULL").selectExpr(
        "id AS user_id", "number AS user_ix", "rows", "last"
    )
    items = entities.table.filter("rows IS NULL").selectExpr(
        "id AS item_id", f"number - {user_count} AS item_ix"
    )

    table = join_lookup(
        staged.table, users.drop("rows"), "user_id", lookup_rows=user_count
    )
    table = join_lookup(table, items, "item_id", lookup_rows=item_count)
    return Ratings(
        table=table.selectExpr(
            "* EXCEPT (last)", f"struct({', '.join(recency_cols)}) = last AS is_holdout"
        ),
        users=users.selectExpr(
            "user_id", "user_ix", "rows - 1 AS positives", "last.item_id"
        ),
        items=items,
        user_count=user_count,
        item_count=item_count,
        positive_count=entities.measures["positives"],
        most_positives=entities.measures["most_positives"],
        fingerprint=staged.measures["fingerprint"] or 0,
    )


def validate_indexes(ratings: Ratings) -> None:
    """Raise unless each index map has one row per distinct id in the table and a max index of that count minus one."""
    ids = ratings.table.selectExpr(
        "stack(2, 'user', user_id, 'item', item_id) AS (side, id)"
    ).distinct()
    indexes = ratings.users.selectExpr("'user'", "user_ix").union(
        ratings.items.selectExpr("'item'", "item_ix")
    )
    index_stats = (
        ids.unionByName(indexes.toDF("side", "ix"), allowMissingColumns=True)
        .groupBy("side")
        .agg(count("id"), count("ix"), F.max("ix"))
    )
    for side, id_count, entry_count, max_index in index_stats.collect():
        if entry_count != id_count or max_index != id_count - 1:
            raise ValueError(
                f"the {side} map has {entry_count} entries up to index {max_index} for {id_count} ids"
            )


def _get_active_users(
    df: DataFrame, min_rows: int, first_seen_col: str, recency_cols: Sequence[str]
) -> DataFrame:
    user_stats = df.groupBy("user_id").agg(
        expr("count(*) AS rows"),
        expr(f"min({first_seen_col}) AS first_seen"),
        expr(f"max(struct({', '.join(recency_cols)})) AS last"),
    )
    return user_stats.filter(f"rows >= {min_rows}")
