"""An M-tree (Ciaccia, Patella and Zezula, 1997) for maximum inner product search over one shard of integer vectors.

The inner product is not a metric, so each vector is augmented with a coordinate that gives all vectors the same norm
M. Queries are augmented with 0. The squared distance is then ``|q|**2 + M**2 - 2 * dot(q, x)``, so the nearest
neighbours have the highest scores.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np

NO_CHILD = -1
NO_SCORE = -np.iinfo(np.int64).max
# Allow for rounding error: prune only when a bound is exceeded by this fraction of the vector norm.
_DISTANCE_TOLERANCE = 1e-6


@dataclass(frozen=True)
class SearchResults:
    """Each query's top-k ``scores`` in descending order, with their ``ids``. Unfilled slots hold ``NO_SCORE``."""

    scores: np.ndarray
    ids: np.ndarray

    def offer(self, query_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        kth_score = self.scores[query_idx, -1:]
        kth_id = self.ids[query_idx, -1:]
        improved = (
            (scores > kth_score) | ((scores == kth_score) & (ids < kth_id))
        ).any(axis=1)
        query_idx = query_idx[improved]
        scores = scores[improved]
        all_ids = np.hstack([self.ids[query_idx], np.broadcast_to(ids, scores.shape)])
        all_scores = np.hstack([self.scores[query_idx], scores])
        top_k = np.lexsort((all_ids, -all_scores))[:, : self.ids.shape[1]]
        self.scores[query_idx], self.ids[query_idx] = (
            np.take_along_axis(values, top_k, 1) for values in (all_scores, all_ids)
        )


@dataclass(frozen=True)
class MTree:
    """An M-tree stored as parallel arrays of entries, sorted by page number. Page 0 is the root.

    Each entry holds a vector and its distance to the page's routing vector. An entry in an internal page points to a
    ``child`` page, and every vector in that subtree lies within the entry's covering ``radius``.
    """

    page: np.ndarray
    vec_id: np.ndarray
    vector: np.ndarray
    parent_distance: np.ndarray
    radius: np.ndarray
    child: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, vectors: np.ndarray, page_size: int) -> MTree:
        """Bulk-load the tree. Groups are always split in half, so it stays balanced even with many duplicates."""
        squared_norms = _squared_norms(vectors)
        points = np.column_stack(
            [vectors, np.sqrt(squared_norms.max() - squared_norms)]
        )
        pages = [(np.arange(len(ids)), np.zeros(len(ids)))]
        entries = []
        for page, (members, parent_dists) in enumerate(pages):
            if len(members) <= page_size:
                entries += [
                    (page, *entry, 0.0, NO_CHILD)
                    for entry in zip(members, parent_dists, strict=True)
                ]
                continue
            for group in _split_into_clusters(points[members], page_size):
                cluster = points[members[group]]
                centre = np.argmin(
                    np.linalg.norm(cluster - cluster.mean(axis=0), axis=1)
                )
                distances = np.linalg.norm(cluster - cluster[centre], axis=1)
                entries.append(
                    (
                        page,
                        members[group[centre]],
                        parent_dists[group[centre]],
                        distances.max(),
                        len(pages),
                    )
                )
                pages.append((members[group], distances))
        page, row, parent_distance, radius, child = map(
            np.array, zip(*entries, strict=True)
        )
        return cls(page, ids[row], vectors[row], parent_distance, radius, child)

    def search(
        self, queries: np.ndarray, k: int, exclude_ids: np.ndarray | None = None
    ) -> tuple[SearchResults, int]:
        """Return the top ``k`` vectors for each query and the number of inner products computed.

        ``exclude_ids`` optionally gives each query's own id, to exclude self-matches.

        The search is best-first, with one priority queue of pages shared by all queries. A query visits a page only
        if it could improve the results. Stored distances prune queries and entries before any product is computed.
        """
        squared_norm_sums = _squared_norms(queries) + _squared_norms(self.vector).max()
        exact_dtype = np.float64 if squared_norm_sums.max() < 2**53 else np.int64
        queries = queries.astype(exact_dtype)
        vectors = self.vector.astype(exact_dtype)
        results = SearchResults(
            np.full((len(queries), k), NO_SCORE), np.zeros((len(queries), k), np.int64)
        )
        page_offsets = np.searchsorted(self.page, np.arange(self.page[-1] + 2))

        def to_distance(query_idx: np.ndarray, scores: np.ndarray) -> np.ndarray:
            return np.sqrt(
                np.maximum(squared_norm_sums[query_idx, None] - 2.0 * scores, 0)
            )

        queue = [(0.0, 0, np.arange(len(queries)), np.zeros(len(queries)))]
        num_products = 0
        while queue:
            _, page, query_idx, parent_dists = heapq.heappop(queue)
            entries = np.arange(page_offsets[page], page_offsets[page + 1])
            search_radius = to_distance(
                query_idx, results.scores[query_idx, -1:]
            ) + _DISTANCE_TOLERANCE * np.sqrt(squared_norm_sums[query_idx, None])
            is_candidate = (
                np.abs(parent_dists[:, None] - self.parent_distance[entries])
                - self.radius[entries]
                <= search_radius
            )
            is_active = is_candidate.any(axis=1)
            query_idx, search_radius, entries = (
                query_idx[is_active],
                search_radius[is_active],
                entries[is_candidate.any(axis=0)],
            )
            scores = (queries[query_idx] @ vectors[entries].T).astype(np.int64)
            num_products += scores.size
            if self.child[page_offsets[page]] == NO_CHILD:
                if exclude_ids is not None:
                    scores[exclude_ids[query_idx, None] == self.vec_id[entries]] = (
                        NO_SCORE
                    )
                results.offer(query_idx, self.vec_id[entries], scores)
                continue
            for entry, entry_dists in zip(
                entries, to_distance(query_idx, scores).T, strict=True
            ):
                lower_bounds = entry_dists - self.radius[entry]
                if (in_range := lower_bounds <= search_radius[:, 0]).any():
                    heapq.heappush(
                        queue,
                        (
                            lower_bounds[in_range].min(),
                            self.child[entry],
                            query_idx[in_range],
                            entry_dists[in_range],
                        ),
                    )
        return results, num_products


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.square(vectors, dtype=np.float64).sum(axis=1)


def _split_into_clusters(points: np.ndarray, page_size: int) -> list[np.ndarray]:
    """Return up to ``page_size`` groups of row indices, bisected between two distant pivots until each fits a page."""
    groups = [np.arange(len(points))]
    while 2 * len(groups) <= page_size and len(groups[0]) > page_size:
        halves = []
        for group in groups:
            cluster = points[group]
            pivot_a = cluster[np.argmax(np.linalg.norm(cluster - cluster[0], axis=1))]
            pivot_b = cluster[np.argmax(np.linalg.norm(cluster - pivot_a, axis=1))]
            halves += np.array_split(
                group[np.argsort(cluster @ (pivot_b - pivot_a), kind="stable")], 2
            )
        groups = halves
    return groups
