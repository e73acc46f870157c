"""Batch processing of recommendation requests.

A request's *subject* is its user if it has one, otherwise its item. Its *targets* are the model's items
for a user, and the model's users for an item. Each subject is scored once, however many requests reference it.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import btrim, expr, lit, to_json

from tacitrec.core.joins import join_lookup
from tacitrec.core.partitions import explode_range
from tacitrec.core.scratch import stage_table
from tacitrec.core.session import ResourceLimits
from tacitrec.functions.lists import collect_ordered_list
from tacitrec.functions.measures import sigmoid
from tacitrec.model.network import ITEM, SIDES, USER
from tacitrec.model.weights import Model, EmbeddingTable, filter_known_pairs
from tacitrec.operators.events import PAIR_KEYS
from tacitrec.operators.ranking import get_top_targets, keep_top_k
from tacitrec.operators.scoring import with_logits
from tacitrec.operators.tiles import ScoringGrid

STATUS_OK = "ok"
SUBJECT_KEYS = ["subject_type", "subject"]
ANSWERS_SCHEMA = "request_id bigint, position int, target bigint, score double"
REJECTED_SCHEMA = "request_id bigint, user_id bigint, item_id bigint, num int, requested_at timestamp_ntz, status string"


@dataclass(frozen=True)
class RoutedRequests:
    """Routed requests staged in scratch storage, with the size statistics needed to answer them.

    Attributes:
        answerable: the number of requests eligible for recommendations, per subject type.
        answer_bound: an upper bound on the total number of targets returned.
    """

    table: DataFrame
    answerable: dict[str, int]
    rejected_count: int
    largest_num: int
    answer_bound: int

    @classmethod
    def of(cls, requests: DataFrame, model: Model) -> RoutedRequests:
        """Route and stage requests for a model. ``wanted`` is ``num`` capped at the number of targets."""
        limit_expr = f"int(IF(status = '{STATUS_OK}' AND num > 0, least(num, {_target_count_expr(model.users, model.items)}), 0))"
        staged = stage_table(
            route(requests, model.users, model.items).selectExpr(
                "*", f"{limit_expr} AS wanted"
            ),
            "requests",
            rejected_count=f"count_if(status != '{STATUS_OK}')",
            largest_num="coalesce(max(wanted), 0)",
            answer_bound="coalesce(sum(wanted), 0)",
            **{
                side: f"count_if(subject_type = '{side}' AND wanted > 0)"
                for side in SIDES
            },
        )
        stats = dict(staged.measures)
        answerable = {side: stats.pop(side) for side in SIDES}
        return cls(staged.table, answerable, **stats)

    @property
    def accepted(self) -> DataFrame:
        """The valid requests. Each gets a result, which may be empty."""
        return self.table.filter(f"status = '{STATUS_OK}'")

    @property
    def rejected(self) -> DataFrame:
        """The invalid requests, with their original columns and the rejection reason in ``status``."""
        rejected_df = self.table.filter(f"status != '{STATUS_OK}'")
        return rejected_df.select(
            "request_id", "user_id", "item_id", "num", "requested_at", "status"
        )

    @property
    def subjects(self) -> DataFrame:
        """The subjects to score, each with its maximum requested ``num`` and earliest request time, ``first_asked``."""
        aggregations = expr("max(wanted) AS num"), expr(
            "min(requested_at) AS first_asked"
        )
        return self.table.filter("wanted > 0").groupBy(*SUBJECT_KEYS).agg(*aggregations)


def with_subject(requests: DataFrame) -> DataFrame:
    """Add ``subject_type`` and the ``subject`` id; both are null for a request with neither id."""
    subject_type_expr = f"CASE WHEN user_id IS NOT NULL THEN '{USER}' WHEN item_id IS NOT NULL THEN '{ITEM}' END"
    return requests.selectExpr(
        "*",
        f"{subject_type_expr} AS subject_type",
        "coalesce(user_id, item_id) AS subject",
    )


def route(
    requests: DataFrame, users: EmbeddingTable, items: EmbeddingTable
) -> DataFrame:
    """Deduplicate requests and add their subject and a ``status``: ``ok`` or the rejection reason."""
    known_users, known_items = (
        side.table.selectExpr(
            f"'{side.name}' AS subject_type",
            f"{side.id} AS subject",
            "true AS is_known",
        )
        for side in (users, items)
    )
    status = f"""CASE WHEN subject IS NULL THEN 'no_subject'
                      WHEN num IS NULL THEN 'no_num'
                      WHEN is_known IS NULL THEN 'unknown_subject'
                      ELSE '{STATUS_OK}' END"""
    deduped = with_subject(requests.distinct())
    joined = join_lookup(
        deduped,
        known_users.union(known_items),
        SUBJECT_KEYS,
        "left",
        lookup_rows=users.rows + items.rows,
    )
    return joined.selectExpr(*deduped.columns, f"{status} AS status")


def get_seen_targets(requests: DataFrame, purchases: DataFrame) -> DataFrame:
    """Return the targets linked to each requested subject, with the purchase count and latest purchase time."""
    subjects = stage_table(
        with_subject(requests).select(SUBJECT_KEYS).dropna().distinct(), "subjects"
    )
    return (
        _get_subject_links(
            subjects.table,
            subjects.rows,
            purchases.select(*PAIR_KEYS, "event_id", "ts"),
        )
        .groupBy(*SUBJECT_KEYS, "target")
        .agg(expr("count(DISTINCT event_id) AS purchases"), expr("max(ts) AS last_at"))
    )


def count_candidates(
    routed: DataFrame,
    purchases: DataFrame,
    users: EmbeddingTable,
    items: EmbeddingTable,
) -> DataFrame:
    """Add counts of unlinked targets and of answers to the ``ok`` rows from :func:`route`."""
    purchased_pairs = filter_known_pairs(
        purchases.select(PAIR_KEYS), users, items
    ).distinct()
    link_counts = (
        to_bidirectional_links(purchased_pairs)
        .groupBy(*SUBJECT_KEYS)
        .agg(expr("count(*) AS linked"))
    )
    candidate_count_expr = f"{_target_count_expr(users, items)} - coalesce(linked, 0)"
    return join_lookup(
        routed, link_counts, SUBJECT_KEYS, "left", lookup_rows=users.rows + items.rows
    ).selectExpr(
        *routed.columns,
        f"IF(status = '{STATUS_OK}', {candidate_count_expr}, NULL) AS candidates",
        f"IF(status = '{STATUS_OK}', greatest(least({candidate_count_expr}, num), 0), NULL) AS answers",
    )


def answer_requests(
    routed: RoutedRequests, purchases: DataFrame, model: Model
) -> DataFrame:
    """Return each request's top targets, excluding those linked to its subject by a purchase. ``position`` is 1-based."""
    links = stage_table(
        _get_requested_links(routed, purchases.select(PAIR_KEYS), model).distinct(),
        "links",
    ).table
    top_targets = _get_top_unlinked_targets(routed, links, model).select(
        *SUBJECT_KEYS, "position", "target", "logit"
    )
    requests = routed.table.select("request_id", *SUBJECT_KEYS, "wanted")
    positions = explode_range(
        requests, "position", 1, "wanted + 1L", work_rows=routed.answer_bound
    )
    answers = join_lookup(
        positions,
        top_targets,
        [*SUBJECT_KEYS, "position"],
        lookup_rows=routed.answer_bound,
    )
    return _scored(answers).selectExpr(
        "request_id", "int(position) AS position", "target", "score"
    )


def answer_requests_as_of(
    routed: RoutedRequests, purchases: DataFrame, model: Model
) -> DataFrame:
    """Point-in-time version of :func:`answer_requests`: only purchases stored by ``requested_at`` exclude a target.

    ``bought_later`` flags answers linked to the subject by a purchase stored after the request. Each subject
    is still scored once. Its candidates are its top never-linked targets plus linked targets that score at least
    as high as the last of those. Requests select from pages of candidates, avoiding a row per request and candidate.
    """
    candidates = stage_table(
        _get_as_of_candidates(routed, purchases, model), "contenders"
    )
    counts = stage_table(
        candidates.table.groupBy(*SUBJECT_KEYS).count(),
        "contender-counts",
        largest="coalesce(max(count), 0)",
    )
    page = expr(
        f"pmod(xxhash64(target), ceil(count / {ResourceLimits.of(model.spark).block_rows}))"
    )
    pages = (
        join_lookup(
            candidates.table, counts.table, SUBJECT_KEYS, lookup_rows=counts.rows
        )
        .groupBy(*SUBJECT_KEYS, page)
        .agg(
            expr(
                "sort_array(collect_list(struct(logit, target_ix, target, stored_at)), false) AS contenders"
            )
        )
    )
    requests = routed.table.filter("wanted > 0").selectExpr(
        "request_id", *SUBJECT_KEYS, "requested_at", "wanted AS num"
    )
    top_per_page = join_lookup(
        requests, pages, SUBJECT_KEYS, lookup_rows=candidates.rows
    ).selectExpr(
        "request_id",
        "num",
        "inline(slice(filter(contenders, c -> c.stored_at IS NULL OR c.stored_at > requested_at), 1, num))",
    )
    top_targets = _scored(
        keep_top_k(
            top_per_page, ["request_id"], routed.largest_num, counts.measures["largest"]
        )
    )
    return top_targets.selectExpr(
        "request_id",
        "position",
        "target",
        "score",
        "stored_at IS NOT NULL AS bought_later",
    )


def build_result_fragments(accepted: DataFrame, answers: DataFrame) -> DataFrame:
    """Build one JSON result per accepted request, with an ordered, possibly empty ``target_scores`` array.

    Each result is split into ``fragment`` rows of bounded length. Concatenating them in ``part`` order through
    ``is_last`` gives the JSON text. Whitespace is allowed between fragments.
    """
    part = expr(
        f"(position - 1) DIV {ResourceLimits.of(answers.sparkSession).group_rows} AS part"
    )
    scores_json = btrim(
        to_json(collect_ordered_list("position", "struct(target, score)")), lit("[]")
    ).alias("listed")
    serialized = answers.groupBy("request_id", part).agg(scores_json)
    parts = (
        accepted.select("request_id").distinct().join(serialized, "request_id", "left")
    )
    last_parts = (
        answers.select("request_id", part)
        .groupBy("request_id")
        .agg(F.max("part").alias("last_part"))
    )
    prefix_expr = """IF(part > 0, ',', format_string('{"request_id":%s,"target_scores":[', request_id))"""
    return parts.join(last_parts, "request_id", "left").selectExpr(
        "request_id",
        "part",
        "part <=> last_part AS is_last",
        f"concat_ws('', {prefix_expr}, listed, IF(part <=> last_part, ']}}', '')) AS fragment",
    )


def _scored(df: DataFrame) -> DataFrame:
    return df.withColumn("score", sigmoid("logit"))


def _target_count_expr(users: EmbeddingTable, items: EmbeddingTable) -> str:
    return f"IF(subject_type = '{USER}', {items.rows}L, {users.rows}L)"


def to_bidirectional_links(pairs: DataFrame) -> DataFrame:
    """Emit two rows per pair: one with the user as the subject and one with the item."""
    stack_expr = f"stack(2, '{USER}', user_id, item_id, '{ITEM}', item_id, user_id) AS (subject_type, subject, target)"
    return pairs.selectExpr("*", stack_expr)


def _get_subject_links(
    subjects: DataFrame, max_subjects: int, pairs: DataFrame
) -> DataFrame:
    """Return the links whose subject is in ``subjects`` (at most ``max_subjects`` rows), in one pass over ``pairs``."""
    return join_lookup(
        to_bidirectional_links(pairs),
        subjects,
        SUBJECT_KEYS,
        "left_semi",
        lookup_rows=max_subjects,
        raw_facts=True,
    )


def _get_requested_links(
    routed: RoutedRequests, pairs: DataFrame, model: Model
) -> DataFrame:
    return filter_known_pairs(
        _get_subject_links(routed.subjects, sum(routed.answerable.values()), pairs),
        model.users,
        model.items,
    )


def _get_top_unlinked_targets(
    routed: RoutedRequests, links: DataFrame, model: Model
) -> DataFrame:
    """Return each subject's top-k unlinked targets, where k is the largest number requested for that subject."""

    def rank_targets(side: str) -> DataFrame:
        side_filter = f"subject_type = '{side}'"
        full_grid = ScoringGrid.of(model, side, links.filter(side_filter))
        subject_count = min(routed.answerable[side], full_grid.subject_count)
        limits = routed.subjects.filter(side_filter).select("subject", "num")
        subjects = join_lookup(
            full_grid.subjects, limits, "subject", lookup_rows=subject_count
        )
        top_targets = get_top_targets(
            replace(full_grid, subjects=subjects, subject_count=subject_count),
            routed.largest_num,
        )
        return top_targets.withColumn("subject_type", lit(side))

    requested_sides = [side for side in SIDES if routed.answerable[side]]
    return reduce(DataFrame.unionByName, map(rank_targets, requested_sides or [USER]))


def _get_as_of_candidates(
    routed: RoutedRequests, purchases: DataFrame, model: Model
) -> DataFrame:
    raw_links = _get_requested_links(
        routed, purchases.select(*PAIR_KEYS, "creation_time"), model
    )
    links = stage_table(
        raw_links.groupBy(*PAIR_KEYS, *SUBJECT_KEYS, "target").agg(
            expr("min(creation_time) AS stored_at")
        ),
        "links",
    )
    never_linked = stage_table(
        _get_top_unlinked_targets(routed, links.table, model), "best-unlinked"
    ).table
    thresholds = never_linked.filter("position = num").selectExpr(
        *SUBJECT_KEYS, "logit AS bar"
    )
    subjects = routed.subjects.join(thresholds, SUBJECT_KEYS, "left")
    subject_links = join_lookup(
        links.table, subjects, SUBJECT_KEYS, lookup_rows=sum(routed.answerable.values())
    )
    linked_later = (
        with_logits(subject_links.filter("stored_at > first_asked"), model)
        .filter("logit >= coalesce(bar, double('-inf'))")
        .selectExpr(
            "*", f"IF(subject_type = '{USER}', item_index, user_index) AS target_ix"
        )
    )
    columns = [*SUBJECT_KEYS, "target", "target_ix", "logit"]
    return linked_later.select(*columns, "stored_at").union(
        never_linked.selectExpr(*columns, "NULL")
    )
