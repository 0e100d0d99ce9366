"""Exact maximum inner-product search in one shard, by branch and bound on a ball tree.

Scores within a node are at most ``query . centre + |query| * radius`` (Ram and Gray, "Maximum
Inner-Product Search using Cone Trees", 2012). Each query visits the child with the higher bound first
and prunes every node whose bound is below its current k-th score. Queries that take the same branch
are batched, so a leaf is scored with one matrix multiplication.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

LEAF_ROWS = 128
NO_SCORE = np.iinfo(np.int64).min
_MAX_SCORE = np.iinfo(np.int64).max
# Relative padding on each radius, so that rounding error never prunes a true result.
_BOUND_TOLERANCE = 1e-9


@dataclass(frozen=True)
class BallNode:
    centre: np.ndarray
    radius: float
    rows: np.ndarray
    children: tuple[BallNode, ...]


def build_tree(points: np.ndarray, indices: np.ndarray) -> BallNode:
    """Build a ball tree by recursively bisecting ``indices`` along the axis between two distant pivots."""
    node_points = points[indices].astype(float)
    centre = node_points.mean(axis=0)
    distances = np.linalg.norm(node_points - centre, axis=1)
    radius = distances.max() + _BOUND_TOLERANCE * (
        distances.max() + np.linalg.norm(centre)
    )
    if len(indices) <= LEAF_ROWS:
        return BallNode(centre, radius, indices, ())
    left_pivot = node_points[distances.argmax()]
    right_pivot = node_points[np.linalg.norm(node_points - left_pivot, axis=1).argmax()]
    halves = np.array_split(
        indices[np.argsort(node_points @ (right_pivot - left_pivot))], 2
    )
    return BallNode(
        centre, radius, indices, tuple(build_tree(points, half) for half in halves)
    )


class TopKSearch:
    """Find the top ``k`` points for each query, among those that meet its ``min_scores`` threshold.

    ``scores`` and ``ids`` are sorted by descending score, then by id. Unused slots have ``NO_SCORE``.
    A point with the same id as the query is excluded.
    """

    def __init__(
        self, query_ids: np.ndarray, queries: np.ndarray, min_scores: np.ndarray, k: int
    ):
        self._query_ids = query_ids
        self._queries = queries
        self._floors = min_scores.copy()
        self._lengths = np.linalg.norm(queries, axis=1)
        self.scores = np.full((len(queries), k), NO_SCORE)
        self.ids = np.zeros((len(queries), k), np.int64)
        self.pairs_scored = 0

    def run(self, point_ids: np.ndarray, points: np.ndarray) -> None:
        def visit(node: BallNode, active: np.ndarray, bounds: np.ndarray) -> None:
            active = active[bounds >= self._floors[active]]
            if not len(active):
                return
            if not node.children:
                self._offer(active, point_ids[node.rows], points[node.rows])
                return
            left, right = node.children
            left_bounds = self._bounds(left, active)
            right_bounds = self._bounds(right, active)
            left_first = left_bounds >= right_bounds
            visit(left, active[left_first], left_bounds[left_first])
            visit(right, active, right_bounds)
            visit(left, active[~left_first], left_bounds[~left_first])

        root = build_tree(points, np.arange(len(points)))
        query_indices = np.arange(len(self._queries))
        visit(root, query_indices, self._bounds(root, query_indices))

    def _bounds(self, node: BallNode, active: np.ndarray) -> np.ndarray:
        return np.maximum(
            self._queries[active] @ node.centre + self._lengths[active] * node.radius,
            NO_SCORE,
        )

    def _offer(self, active: np.ndarray, ids: np.ndarray, points: np.ndarray) -> None:
        scores = inner_products(self._queries[active], points)
        self.pairs_scored += scores.size
        scores[
            (scores < self._floors[active, None])
            | (self._query_ids[active, None] == ids)
        ] = NO_SCORE
        has_candidates = (scores != NO_SCORE).any(axis=1)
        active = active[has_candidates]
        scores = np.hstack([self.scores[active], scores[has_candidates]])
        ids = np.hstack([self.ids[active], np.tile(ids, (len(active), 1))])
        top_k_indices = np.lexsort((ids, ~scores))[:, : self.scores.shape[1]]
        self.scores[active] = np.take_along_axis(scores, top_k_indices, axis=1)
        self.ids[active] = np.take_along_axis(ids, top_k_indices, axis=1)
        self._floors[active] = np.maximum(self._floors[active], self.scores[active, -1])


def inner_products(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Compute exact inner products of integer vectors, clamping results that overflow int64."""
    left = queries.astype(float)
    right = points.astype(float)
    if (
        np.abs(left).max(initial=0) * np.abs(right).max(initial=0) * points.shape[1]
        < 2**53
    ):
        return (left @ right.T).astype(np.int64)
    return np.clip(
        queries.astype(object) @ points.astype(object).T, -_MAX_SCORE, _MAX_SCORE
    ).astype(np.int64)
