"""Cluster near-duplicate documents, using tensored MinHash LSH to find candidates and exact Jaccard to verify them.

The algorithm avoids materializing all pairs in a bucket without capping bucket sizes:

1. Collapse documents with identical shingle sets into one node.
2. Compare each node with the nearest representative (smallest id) of its candidate groups. This connects most of a
   large cluster of near duplicates with one comparison per node.
3. In groups that still span several components, compare nodes outside the largest component with all members. Verify
   each node's nearest candidates, raising the limit on each pass until no cross-component candidates remain.

Only texts involved in a comparison are shuffled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnotnull,
    isnull,
    lit,
    min_by,
    struct,
)

from tacitrec.core.partitions import compute_num_partitions
from tacitrec.core.scratch import StagedTable, stage_table
from tacitrec.llm.banding import (
    find_nearest_candidates,
    explode_candidate_groups,
    find_shared_half_keys,
)
from tacitrec.llm.components import connected_components
from tacitrec.llm.lookups import LookupTable, to_keyed_rows
from tacitrec.llm.minhash import MinHashConfig

# Candidate limit per node in the first pass of step 3, and its multiplier for each later pass.
_FIRST_QUOTA = 4
_QUOTA_GROWTH_FACTOR = 8
_FEWEST_TASK_PAIRS = 1 << 8
_MOST_TASK_PAIRS = 1 << 12


def find_near_duplicate_groups(
    documents: DataFrame,
    config: MinHashConfig = MinHashConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, ``n_shingles``, ``component_id`` (the smallest id in its component) and ``kept`` flag.

    Rows with a null id, null text or no words are never matched and are always kept. Rows that share an id each get
    an output row, but are treated as one document with the edges of all their texts. Empty input produces an empty
    result. Ids must be integers; no other columns are read.
    """
    texts = documents.select(
        col(id_column).cast("bigint").alias("id"), col(text_column).alias("text")
    )
    sketched = texts.select("id", config.sketch("text").alias("sketch")).select(
        "id", "sketch.*"
    )
    sketches = stage_table(sketched, "sketches").table
    valid_sketches = sketches.filter("id IS NOT NULL AND size > 0")
    exact_duplicates = _find_identical_shingle_sets(valid_sketches)
    nodes = exact_duplicates.onto(valid_sketches, ["id", "digest"], "left_anti")
    components = _SimilarityGraphBuilder(
        texts, nodes, exact_duplicates, config
    ).components()
    clustered = components.onto(
        sketches.select("id", "size"), "id", "left", id="node", root="root"
    )
    return clustered.select(
        col("id").alias(id_column),
        col("size").alias("n_shingles"),
        coalesce("root", "id").alias("component_id"),
        isnull("root").alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    config: MinHashConfig = MinHashConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the first row of each near-duplicate cluster, ordered by id and then text, preserving all columns."""
    groups = find_near_duplicate_groups(documents, config, id_column, text_column).toDF(
        "key", "size", "root", "kept"
    )
    id_counts = groups.filter("key IS NOT NULL").groupBy("key", "kept").count()
    duplicates = LookupTable.of(
        id_counts.filter("NOT kept OR count > 1"),
        "exceptions",
        repeated_ids="count_if(kept)",
    )
    keyed_rows = to_keyed_rows(documents, col(id_column).cast("bigint"))
    deduplicated = duplicates.onto(keyed_rows, "key", "left_anti")
    if duplicates.measures["repeated_ids"]:
        first_row = min_by("row", struct(col("row")[text_column])).alias("row")
        deduplicated = deduplicated.unionByName(
            duplicates.onto(keyed_rows, "key")
            .filter("kept")
            .groupBy("key")
            .agg(first_row)
        )
    return deduplicated.select("row.*")


def _find_identical_shingle_sets(sketches: DataFrame) -> LookupTable:
    """Return each duplicate's ``id`` and ``digest``, with the smallest id sharing its shingle set as ``partner``."""
    id_ranges = sketches.groupBy("digest").agg(
        F.min("id").alias("partner"), F.max("id").alias("last")
    )
    canonical_ids = LookupTable.of(
        id_ranges.filter("partner < last").drop("last"), "first-copies"
    )
    return LookupTable.of(
        canonical_ids.onto(sketches.select("id", "digest"), "digest").filter(
            "id > partner"
        ),
        "copies",
    )


class _SimilarityGraphBuilder:
    """Finds enough verified edges to connect all similar nodes that share an LSH bucket."""

    def __init__(
        self,
        texts: DataFrame,
        nodes: DataFrame,
        exact_duplicates: LookupTable,
        config: MinHashConfig,
    ):
        self._similarity = config
        self._copies = exact_duplicates
        candidates = stage_table(
            find_shared_half_keys(nodes, config.half_keys), "candidates"
        ).table
        self._members = explode_candidate_groups(candidates)
        self._texts = stage_table(
            LookupTable.of(candidates.select("id"), "ids").onto(
                texts, "id", "left_semi"
            ),
            "candidate-texts",
        )
        self._verdicts: list[StagedTable] = []

    def components(self) -> LookupTable:
        """Map each non-root ``node`` to its ``root``, the smallest id in its connected component."""
        self._confirm(
            find_nearest_candidates(
                self._facing_first_members(), self._similarity.slack, 1
            )
        )
        components = self._connect()
        query_nodes = None
        quota = _FIRST_QUOTA
        while True:
            ranked = find_nearest_candidates(
                self._facing_outsiders(components, query_nodes),
                self._similarity.slack,
                quota + 1,
            )
            ranked = stage_table(
                ranked, "ranked", have_more=f"count_if(rank > {quota})"
            )
            if ranked.rows and self._confirm(ranked.table.filter(f"rank <= {quota}")):
                components = self._connect()
            if not ranked.measures["have_more"]:
                self._texts.folder.remove()
                return components
            query_nodes = LookupTable.of(
                ranked.table.filter(f"rank > {quota}").selectExpr(
                    "id", "true AS has_more"
                ),
                "askers",
            )
            quota *= _QUOTA_GROWTH_FACTOR

    def _facing_first_members(self) -> DataFrame:
        """Mark each group's smallest id as the only candidate (``answers``) and the rest as queries (``asks``)."""
        group_stats = self._members.groupBy("group").agg(
            F.min("id").alias("first"), expr("count(*) - 1 AS asking")
        )
        members = _filter_active_groups(self._members, group_stats)
        return members.selectExpr(
            "*",
            "id AS root",
            "id > first AS asks",
            "id = first AS answers",
            "1 AS answering",
        )

    def _facing_outsiders(
        self, components: LookupTable, query_nodes: LookupTable | None
    ) -> DataFrame:
        """Mark all members as candidates (``answers``) and flag this pass's queries (``asks``).

        Queries are the members outside each group's largest component on the first pass, and ``query_nodes`` afterwards.
        """
        members = components.onto(self._members, "id", "left", id="node", root="root")
        members = members.withColumns(
            {"root": coalesce("root", "id"), "answers": lit(True)}
        )
        if query_nodes:
            members = query_nodes.onto(members, "id", "left")
            query_count = expr(
                "if(min(root) < max(root), count(has_more), 0) AS asking"
            )
            group_stats = members.groupBy("group").agg(
                query_count, expr("count(*) AS answering")
            )
            return _filter_active_groups(members, group_stats).withColumn(
                "asks", isnotnull("has_more")
            )
        component_sizes = members.groupBy("group", "root").count()
        group_stats = component_sizes.groupBy("group").agg(
            expr("max_by(root, count) AS largest"),
            expr("sum(count) - max(count) AS asking"),
            expr("sum(count) AS answering"),
        )
        return _filter_active_groups(members, group_stats).withColumn(
            "asks", expr("root != largest")
        )

    def _confirm(self, candidate_pairs: DataFrame) -> int:
        """Verify pairs by exact Jaccard similarity, skipping previously rejected ones, and return the edge count."""
        pairs = candidate_pairs.selectExpr(
            "greatest(id, partner) AS id", "least(id, partner) AS partner"
        ).distinct()
        for results in self._verdicts:
            pairs = pairs.join(
                results.table.filter("NOT is_link"), ["id", "partner"], "left_anti"
            )
        pairs = stage_table(pairs, "pairs")
        if not pairs.rows:
            return 0
        document_ids = LookupTable.of(
            pairs.table.selectExpr("explode(array(id, partner)) AS id"), "ids"
        )
        texts = LookupTable.of(
            document_ids.onto(self._texts.table, "id", "left_semi").distinct(), "texts"
        )
        num_partitions = compute_num_partitions(
            candidate_pairs.sparkSession,
            pairs.rows,
            _FEWEST_TASK_PAIRS,
            _MOST_TASK_PAIRS,
        )
        text_pairs = texts.onto(pairs.table.repartition(num_partitions), "id")
        text_pairs = texts.onto(
            text_pairs, "partner", partner="id", partner_text="text"
        )
        results = text_pairs.select(
            "id",
            "partner",
            self._similarity.holds("text", "partner_text").alias("is_link"),
        )
        self._verdicts.append(
            stage_table(results, "verdicts", links="count_if(is_link)")
        )
        texts.folder.remove()
        return self._verdicts[-1].measures["links"]

    def _connect(self) -> LookupTable:
        edge_tables = [
            self._copies.table,
            *(results.table.filter("is_link") for results in self._verdicts),
        ]
        num_edges = self._copies.rows + sum(
            results.measures["links"] for results in self._verdicts
        )
        return connected_components(
            reduce(
                DataFrame.union,
                (edges.select("id", "partner") for edges in edge_tables),
            ),
            num_edges,
        )


def _filter_active_groups(members: DataFrame, group_stats: DataFrame) -> DataFrame:
    return LookupTable.of(group_stats.filter("asking > 0"), "open-groups").onto(
        members, "group"
    )
