"""A task-local M-tree index over one shard of integer vectors (Ciaccia, Patella and Zezula, VLDB 1997).

Maximum inner product search is reduced to Euclidean nearest-neighbour search by appending a coordinate that pads each
vector to the shard's maximum norm R (Bachrach et al., RecSys 2014). With that coordinate set to 0 for the query,
distance^2 = |q|^2 + R^2 - 2 * score.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tacitrec.functions.arrow import to_array

# One row per page, root first. Targets are vector ids in leaves and one child page per routing vector in internal pages.
PAGE_SCHEMA = pa.schema(
    {
        "page": pa.int32(),
        "is_leaf": pa.bool_(),
        "squared_length": pa.float64(),
        "targets": pa.list_(pa.int64()),
        "vectors": pa.list_(pa.int64()),
        "radii": pa.list_(pa.float64()),
        "parent_distances": pa.list_(pa.float64()),
    }
)

_NO_SCORE = -np.iinfo(np.int64).max
# Pruning tolerance, relative to the vector norms, that allows for floating-point error in distances.
_MARGIN = 1e-6


def build_pages(ids: np.ndarray, vectors: np.ndarray, page_size: int) -> pa.Table:
    """Bulk-load an M-tree by partitioning vectors around sampled routing vectors until each group fits in a page."""
    points = vectors.astype(np.float64)
    squared_norms = np.square(points).sum(axis=1)
    max_squared_norm = squared_norms.max()
    points = np.column_stack([points, np.sqrt(max_squared_norm - squared_norms)])
    rng, pages = np.random.default_rng(0), []
    groups = [(np.argsort(ids, kind="stable"), None)]
    for members, parent in groups:
        is_leaf = len(members) <= page_size
        entries, targets, radii = members, ids[members], np.zeros(len(members))
        if not is_leaf:
            entries, children = _route(points, members, page_size, rng)
            targets = np.arange(len(groups), len(groups) + len(entries))
            radii = [
                _euclidean_distances(points[group], points[entry]).max()
                for group, entry in zip(children, entries)
            ]
            groups.extend(zip(children, entries))
        parent_distances = (
            np.zeros(len(entries))
            if parent is None
            else _euclidean_distances(points[entries], points[parent])
        )
        page = (
            len(pages),
            is_leaf,
            max_squared_norm,
            targets,
            vectors[entries].ravel(),
            radii,
            parent_distances,
        )
        pages.append(dict(zip(PAGE_SCHEMA.names, page)))
    return pa.Table.from_pylist(pages, PAGE_SCHEMA)


def _euclidean_distances(points: np.ndarray, centre: np.ndarray) -> np.ndarray:
    return np.linalg.norm(points - centre, axis=1)


def _route(
    points: np.ndarray, members: np.ndarray, page_size: int, rng: np.random.Generator
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Sample routing vectors and assign each member to the nearest, splitting evenly if the result is too skewed."""
    num_routers = min(page_size, 2 * len(members) // page_size)
    routers = rng.choice(members, num_routers, replace=False)
    nearest = np.argmax(points[members] @ points[routers].T, axis=1)
    used_indices, group_sizes = np.unique(nearest, return_counts=True)
    if group_sizes.max() > 0.9 * len(members):
        children = np.array_split(members, num_routers)
        return np.array([group[0] for group in children]), children
    return routers[used_indices], np.split(
        members[np.argsort(nearest, kind="stable")], np.cumsum(group_sizes)[:-1]
    )


@dataclass(frozen=True)
class _Page:
    is_leaf: bool
    targets: np.ndarray
    vectors: np.ndarray
    radii: np.ndarray
    parent_distances: np.ndarray


class BestFirstSearch:
    """Best-first search of one M-tree for a batch of queries that share page visits.

    Attributes:
        products: number of inner products computed.
    """

    def __init__(
        self,
        pages: pa.Table,
        queries: np.ndarray,
        k: int,
        excluded_ids: np.ndarray | None = None,
    ):
        self._pages = pages.sort_by("page")
        self._queries = queries
        self._excluded_ids = excluded_ids
        self._reach = (
            np.square(queries.astype(np.float64)).sum(axis=1)
            + pages["squared_length"][0].as_py()
        )
        # Matrix multiplication is much faster in float64 than in int64, and is exact as long as no sum exceeds 2^53.
        self._arithmetic = np.float64 if self._reach.max() < 2**53 else np.int64
        self._scores = np.full((len(queries), k), _NO_SCORE)
        self._ids = np.zeros((len(queries), k), np.int64)
        self.products = 0

    def run(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each query's top k as arrays of query indices, ids and scores, breaking ties by smallest id."""
        heap = [
            (0.0, 0, np.arange(len(self._queries)), np.zeros(len(self._queries)), 0.0)
        ]
        while heap:
            _, page_index, query_indices, router_distances, radius = heapq.heappop(heap)
            search_radii = self._limits(query_indices)
            if not (is_active := router_distances - radius <= search_radii).any():
                continue
            page = self._load(page_index)
            # Prune entries using stored distances and the triangle inequality before computing any inner products.
            lower_bounds = (
                np.abs(router_distances[is_active, None] - page.parent_distances)
                - page.radii
            )
            is_candidate = lower_bounds <= search_radii[is_active, None]
            query_indices = query_indices[is_active][is_candidate.any(axis=1)]
            entries = np.flatnonzero(is_candidate.any(axis=0))
            scores = self._multiply(query_indices, page.vectors[entries])
            if page.is_leaf:
                self._offer(query_indices, page.targets[entries], scores)
                continue
            distances = np.sqrt(
                np.maximum(self._reach[query_indices, None] - 2.0 * scores, 0)
            )
            lower_bounds = distances - page.radii[entries]
            in_range = lower_bounds <= self._limits(query_indices)[:, None]
            for column in np.flatnonzero(in_range.any(axis=0)):
                query_mask = in_range[:, column]
                entry = entries[column]
                visit = (
                    page.targets[entry],
                    query_indices[query_mask],
                    distances[query_mask, column],
                    page.radii[entry],
                )
                heapq.heappush(heap, (lower_bounds[query_mask, column].min(), *visit))
        has_result = self._scores != _NO_SCORE
        return (
            np.nonzero(has_result)[0],
            self._ids[has_result],
            self._scores[has_result],
        )

    def _load(self, page_index: int) -> _Page:
        targets, vectors, *distance_arrays = (
            to_array(self._pages[name][page_index].values)
            for name in PAGE_SCHEMA.names[3:]
        )
        vectors = vectors.reshape(len(targets), self._queries.shape[1])
        return _Page(
            self._pages["is_leaf"][page_index].as_py(),
            targets,
            vectors,
            *distance_arrays,
        )

    def _limits(self, query_indices: np.ndarray) -> np.ndarray:
        """Return each query's search radius, beyond which no vector can enter its top k."""
        squared_norm_sums = self._reach[query_indices]
        kth_scores = self._scores[query_indices, -1]
        return np.sqrt(
            np.maximum(squared_norm_sums - 2.0 * kth_scores, 0)
        ) + _MARGIN * np.sqrt(squared_norm_sums)

    def _multiply(self, query_indices: np.ndarray, vectors: np.ndarray) -> np.ndarray:
        self.products += len(query_indices) * len(vectors)
        return (
            self._queries[query_indices].astype(self._arithmetic)
            @ vectors.T.astype(self._arithmetic)
        ).astype(np.int64)

    def _offer(
        self, query_indices: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        if self._excluded_ids is not None:
            scores[self._excluded_ids[query_indices, None] == ids] = _NO_SCORE
        can_improve = (scores >= self._scores[query_indices, -1:]).any(axis=1)
        query_indices = query_indices[can_improve]
        scores = np.hstack([self._scores[query_indices], scores[can_improve]])
        ids = np.hstack(
            [
                self._ids[query_indices],
                np.broadcast_to(ids, (len(query_indices), len(ids))),
            ]
        )
        top_k = np.lexsort((ids, -scores))[:, : self._scores.shape[1]]
        self._scores[query_indices] = np.take_along_axis(scores, top_k, axis=1)
        self._ids[query_indices] = np.take_along_axis(ids, top_k, axis=1)
