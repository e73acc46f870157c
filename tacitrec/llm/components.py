"""Connected components of a graph given as an edge list."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, xxhash64

from tacitrec.core.session import ResourceLimits
from tacitrec.functions.arithmetic import ceil_div
from tacitrec.functions.arrow import to_array
from tacitrec.llm.lookups import LookupTable


def connected_components(edges: DataFrame, num_edges: int) -> LookupTable:
    """Map each non-root ``node`` to its ``root``, the smallest node in its connected component.

    Each task contracts a bounded partition of the edges into star graphs. It emits at most one edge per node regardless
    of degree, which avoids hot keys. Edges are then redirected to their root's root (pointer jumping) and repartitioned
    by node. This repeats until convergence, halving the length of long chains in each iteration.

    Args:
        edges: an edge list with two non-null integer columns.
        num_edges: the number of edges, or an upper bound on it.
    """
    num_partitions = ceil_div(
        max(num_edges, 1), ResourceLimits.of(edges.sparkSession).group_rows
    )
    stars = _contract_edges(edges.toDF("node", "root").repartition(num_partitions))
    for step in count():
        min_roots = stars.table.groupBy("node").agg(F.min("root").alias("lowest"))
        parents = LookupTable.of(min_roots, "parents")
        with_grandparents = parents.onto(
            stars.table, "root", "left", root="node", above="lowest"
        )
        if (
            parents.rows == stars.rows
            and with_grandparents.filter("above IS NOT NULL").isEmpty()
        ):
            parents.folder.remove()
            return stars
        compressed = with_grandparents.selectExpr(
            "node", "coalesce(above, root) AS root"
        )
        previous = stars
        stars = _contract_edges(
            compressed.repartition(num_partitions, xxhash64("node", lit(step)))
        )
        previous.folder.remove()
        parents.folder.remove()


def _contract_edges(edges: DataFrame) -> LookupTable:
    return LookupTable.of(
        edges.mapInArrow(_contract_partition, "node bigint, root bigint"), "stars"
    )


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    endpoints = [
        np.stack([to_array(batch["node"]), to_array(batch["root"])])
        for batch in batches
    ]
    if not endpoints:
        return
    nodes, node_indices = np.unique(
        np.concatenate(endpoints, axis=1).astype(np.int64), return_inverse=True
    )
    src, dst = node_indices.reshape(2, -1)
    roots = np.arange(len(nodes))
    while (is_unmerged := src != dst).any():
        src, dst = src[is_unmerged], dst[is_unmerged]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != (grandparents := roots[roots])).any():
            roots = grandparents
        src, dst = roots[src], roots[dst]
    is_non_root = roots != np.arange(len(nodes))
    yield pa.record_batch(
        {"node": nodes[is_non_root], "root": nodes[roots[is_non_root]]}
    )
