"""Exact maximum inner-product search within one shard, using branch and bound over a ball tree.

The score of any vector in a ball is at most ``query . centre + |query| * radius`` (Ram and Gray,
"Maximum Inner-Product Search Using Cone Trees", 2012). Queries traverse the tree as a batch.
Each query visits the child with the higher upper bound first, and prunes nodes whose bound is below
its k-th best score.
"""

from typing import NamedTuple

import numpy as np

INT64_MAX = np.iinfo(np.int64).max
NO_SCORE = -INT64_MAX - 1
# Pad each radius by this fraction of (radius + |centre|), so rounding error never prunes a result.
_BOUND_TOLERANCE = 1e-9


class BallNode(NamedTuple):
    """A ball tree node. Internal nodes have two ``children``; leaves hold vector indices in ``rows``."""

    centre: np.ndarray
    radius: float
    rows: np.ndarray | None
    children: tuple


def build_tree(vectors: np.ndarray, leaf_size: int) -> BallNode:
    """Build a ball tree by bisecting along the axis between two distant points, down to ``leaf_size``."""

    def build_node(indices: np.ndarray) -> BallNode:
        points = vectors[indices].astype(np.float64)
        centre = points.mean(axis=0)
        points -= centre
        distances = np.sqrt(np.einsum("ij,ij->i", points, points))
        radius = distances.max() + _BOUND_TOLERANCE * (
            distances.max() + np.linalg.norm(centre)
        )
        if len(indices) <= leaf_size:
            return BallNode(centre, radius, indices, ())
        farthest_point = points[distances.argmax()]
        split_axis = farthest_point - points[(points @ farthest_point).argmin()]
        halves = np.array_split(indices[np.argsort(points @ split_axis)], 2)
        return BallNode(centre, radius, None, tuple(map(build_node, halves)))

    return build_node(np.arange(len(vectors)))


class TopKSearch:
    """Track the top-k results, best first, for a batch of integer query vectors.

    Each query starts with k copies of its threshold: the (score, id) pair that a result must beat.
    """

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, thresholds: np.ndarray, k: int
    ):
        self._ids = ids
        self._vectors = vectors
        self._floors = thresholds[:, None]
        self._points = vectors.astype(np.float64)
        self._lengths = np.linalg.norm(self._points, axis=1)
        self._best = np.repeat(self._floors, k, axis=1)
        self.products_computed = 0

    def explore(self, tree: BallNode, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Search the tree and update each query's top-k results."""

        def visit(node: BallNode, query_idx: np.ndarray, bounds: np.ndarray) -> None:
            query_idx = query_idx[bounds >= self._best[query_idx, -1, 0]]
            if not len(query_idx):
                return
            if not node.children:
                self._offer(query_idx, ids[node.rows], vectors[node.rows])
                return
            left, right = node.children
            left_bounds = self._bounds(left, query_idx)
            right_bounds = self._bounds(right, query_idx)
            left_first = left_bounds >= right_bounds
            visit(left, query_idx[left_first], left_bounds[left_first])
            visit(right, query_idx, right_bounds)
            visit(left, query_idx[~left_first], left_bounds[~left_first])

        all_query_idx = np.arange(len(self._ids))
        visit(tree, all_query_idx, self._bounds(tree, all_query_idx))

    def results(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query ids, scores and vector ids of results that beat the initial thresholds."""
        query_idx, ranks = np.nonzero((self._best != self._floors).any(axis=2))
        return self._ids[query_idx], *self._best[query_idx, ranks].T

    def _bounds(self, node: BallNode, query_idx: np.ndarray) -> np.ndarray:
        bounds = (
            self._points[query_idx] @ node.centre
            + self._lengths[query_idx] * node.radius
        )
        return np.maximum(bounds, -INT64_MAX)

    def _offer(
        self, query_idx: np.ndarray, ids: np.ndarray, vectors: np.ndarray
    ) -> None:
        scores = self._products(query_idx, vectors)
        kth_score, kth_id = np.split(self._best[query_idx, -1], 2, axis=1)
        is_better = (scores > kth_score) | ((scores == kth_score) & (ids < kth_id))
        is_better &= ids != self._ids[query_idx, None]
        needs_update = is_better.any(axis=1)
        if not needs_update.any():
            return
        candidates = np.stack(np.broadcast_arrays(scores[needs_update], ids), axis=2)
        candidates[~is_better[needs_update]] = NO_SCORE, INT64_MAX
        merged = np.concatenate(
            [self._best[query_idx[needs_update]], candidates], axis=1
        )
        order = np.lexsort((merged[..., 1], ~merged[..., 0]))[
            :, : self._best.shape[1], None
        ]
        self._best[query_idx[needs_update]] = np.take_along_axis(merged, order, axis=1)

    def _products(self, query_idx: np.ndarray, vectors: np.ndarray) -> np.ndarray:
        """Compute exact inner products, in float64 if no partial sum can round, else in Python ints."""
        self.products_computed += len(query_idx) * len(vectors)
        points = vectors.astype(np.float64)
        if self._lengths[query_idx].max() * np.linalg.norm(points) < 2**52:
            return (self._points[query_idx] @ points.T).astype(np.int64)
        exact_products = (
            self._vectors[query_idx].astype(object) @ vectors.astype(object).T
        )
        return np.clip(exact_products, -INT64_MAX, INT64_MAX).astype(np.int64)
