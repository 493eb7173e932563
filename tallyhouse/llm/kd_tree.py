"""KD-tree for maximum inner product search over a bounded shard of integer vectors."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tallyhouse.llm import arrays

SENTINEL_SCORE = np.iinfo(np.int64).min
SENTINEL_ID = np.iinfo(np.int64).max

# float64 is exact for integers below this. Above it, bounds are padded to cover rounding error.
_MAX_EXACT_INT_FLOAT64 = 2.0**53
_ROUNDING_TOLERANCE = 2.0**-36

# float32 is exact for integers below this, and multiplies twice as fast.
_MAX_EXACT_INT_FLOAT32 = 2.0**24


@dataclass
class TopKBuffer:
    """Running top ``k`` results for each query, sorted best first and accumulated across trees."""

    scores: np.ndarray
    ids: np.ndarray

    @classmethod
    def none(cls, num_queries: int, k: int) -> TopKBuffer:
        return cls(
            np.full((num_queries, k), SENTINEL_SCORE),
            np.full((num_queries, k), SENTINEL_ID),
        )

    def offer(
        self, query_indices: np.ndarray, scores: np.ndarray, ids: np.ndarray
    ) -> None:
        """Insert each query's scores, best first, until one falls outside the top ``k``.

        Modifies ``scores`` in place. ``ids`` must be ascending so that ties go to the lowest id.
        """
        while len(query_indices):
            rows = np.arange(len(query_indices))
            best_cols = scores.argmax(axis=1)
            score = scores[rows, best_cols, None]
            id_ = ids[best_cols, None]
            scores[rows, best_cols] = SENTINEL_SCORE
            current_scores = self.scores[query_indices]
            current_ids = self.ids[query_indices]
            is_outranked = (current_scores < score) | (
                (current_scores == score) & (current_ids > id_)
            )
            is_outranked &= score != SENTINEL_SCORE
            self.scores[query_indices] = _insert_sorted(
                current_scores, score, is_outranked
            )
            self.ids[query_indices] = _insert_sorted(current_ids, id_, is_outranked)
            query_indices = query_indices[is_outranked[:, -1]]
            scores = scores[is_outranked[:, -1]]


def _insert_sorted(
    current: np.ndarray, new_values: np.ndarray, is_outranked: np.ndarray
) -> np.ndarray:
    """Insert each row's new value at its first outranked position, shifting the rest right."""
    result = np.where(is_outranked, new_values, current)
    np.copyto(result[:, 1:], current[:, :-1], where=is_outranked[:, :-1])
    return result


class KDTree:
    """A complete binary tree in which node ``i`` has children ``2i + 1`` and ``2i + 2``.

    Each node stores the bounding box of its points and is split at the median of its widest axis.
    """

    def __init__(self, points: np.ndarray, ids: np.ndarray, leaf_size: int) -> None:
        self._points, self._ids = points, ids
        self._first_leaf = (
            1 << ((len(points) - 1) // max(leaf_size, 2)).bit_length()
        ) - 1
        self._members = [np.arange(len(points))]
        self._low, self._high = np.empty((2, 2 * self._first_leaf + 1, points.shape[1]))
        for node in range(len(self._low)):
            members = self._members[node]
            self._low[node], self._high[node] = points[members].min(0), points[
                members
            ].max(0)
            if node < self._first_leaf:
                axis = np.argmax(self._high[node] - self._low[node])
                mid = len(members) // 2
                self._members += np.split(
                    members[points[members, axis].argpartition(mid)], [mid]
                )
            else:
                self._members[node] = members[np.argsort(ids[members])]

    def search(
        self, queries: np.ndarray, query_ids: np.ndarray | None, top_k: TopKBuffer
    ) -> int:
        """Update ``top_k`` with this tree's points and return the number of scores computed.

        Runs a best-first search, vectorised across queries. Each query expands the frontier node
        with the highest upper bound until all bounds are below its k-th score. If ``query_ids`` is
        given, points with the same id as the query are excluded.
        """
        queries_f64 = queries.astype(np.float64)
        magnitude = np.abs(queries_f64) @ np.maximum(-self._low[0], self._high[0])
        margin = np.where(
            magnitude < _MAX_EXACT_INT_FLOAT64, 0, magnitude * _ROUNDING_TOLERANCE
        )
        query_matrix = queries if margin.any() else queries_f64
        if (magnitude < _MAX_EXACT_INT_FLOAT32).all():
            query_matrix = queries.astype(np.float32)
        # Computing all upper bounds up front is cheaper than scoring one default-sized leaf.
        bounds = (
            np.maximum(queries_f64, 0) @ self._high.T
            + np.minimum(queries_f64, 0) @ self._low.T
        )
        frontier = np.full(bounds.shape, -np.inf)

        def add_to_frontier(query_indices: np.ndarray, nodes: np.ndarray) -> None:
            frontier[query_indices, nodes] = (
                bounds[query_indices, nodes] + margin[query_indices]
            )

        active, num_scored = np.arange(len(queries)), 0
        add_to_frontier(active, np.zeros_like(active))
        while len(active):
            nodes = frontier[active].argmax(axis=1)
            can_improve = frontier[active, nodes] >= top_k.scores[active, -1]
            active, nodes = active[can_improve], nodes[can_improve]
            frontier[active, nodes] = -np.inf
            is_internal = nodes < self._first_leaf
            add_to_frontier(active[is_internal], 2 * nodes[is_internal] + 1)
            add_to_frontier(active[is_internal], 2 * nodes[is_internal] + 2)

            leaf_positions = np.flatnonzero(~is_internal)
            leaf_positions = leaf_positions[np.argsort(nodes[leaf_positions])]
            for leaf_batch in np.split(
                leaf_positions, arrays.run_starts(nodes[leaf_positions])
            )[1:]:
                query_indices, members = (
                    active[leaf_batch],
                    self._members[nodes[leaf_batch[0]]],
                )
                scores = (
                    query_matrix[query_indices]
                    @ self._points[members].astype(query_matrix.dtype).T
                )
                num_scored += scores.size
                has_candidate = scores.max(axis=1) >= top_k.scores[query_indices, -1]
                query_indices, scores = query_indices[has_candidate], scores[
                    has_candidate
                ].astype(np.int64)
                if query_ids is not None:
                    scores[query_ids[query_indices, None] == self._ids[members]] = (
                        SENTINEL_SCORE
                    )
                top_k.offer(query_indices, scores, self._ids[members])
        return num_scored
