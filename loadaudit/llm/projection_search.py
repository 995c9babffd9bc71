"""Nearest neighbour search within one block of vectors, using a kd-tree over random projections.

The method is from Sun et al., "SRS: Solving c-Approximate Nearest Neighbor Queries in High
Dimensional Euclidean Space with a Tiny Index" (2014). Under m Gaussian (2-stable) projections, a
squared projected distance is the true one times a chi-square variable with m degrees of freedom. The
search can therefore stop at a projected radius beyond which a closer vector is unlikely.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

_LEAF_SIZE = 128
_QUERY_BATCH_SIZE = 64
_ROUNDING_TOLERANCE = 1e-9


def chi_square_cdf(x: float, dof: int) -> float:
    half_x = x / 2
    cdf = math.erf(math.sqrt(half_x)) if dof % 2 else 1.0
    for k in range(dof % 2, dof, 2):
        cdf -= math.exp(-half_x) * half_x ** (k / 2) / math.gamma(k / 2 + 1)
    return cdf


def chi_square_quantile(probability: float, dof: int) -> float:
    low, high = 0.0, 100.0 + 3 * dof
    while high - low > 1e-9:
        mid = (low + high) / 2
        low, high = (
            (mid, high) if chi_square_cdf(mid, dof) < probability else (low, mid)
        )
    return high


@dataclass(frozen=True)
class Projection:
    """Projects vectors to a low-dimensional space where larger inner products tend to mean smaller distances.

    Vectors are divided by the maximum norm (``longest``) and lifted onto the unit sphere with an extra
    coordinate. Queries are L2-normalized, so the squared distance is 2 - 2 * the scaled inner product.
    """

    directions: np.ndarray
    longest: float
    critical_value: float

    @classmethod
    def random(
        cls, width: int, max_norm: float, dimensions: int, confidence: float, seed: int
    ) -> Projection:
        directions = np.random.default_rng(seed).standard_normal(
            (width + 1, dimensions)
        )
        return cls(directions, max_norm, chi_square_quantile(confidence, dimensions))

    @property
    def width(self) -> int:
        return len(self.directions) - 1

    def of_vectors(self, vectors: np.ndarray) -> np.ndarray:
        scaled = vectors / self.longest
        extra_coord = np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1, keepdims=True), 0))
        return np.hstack([scaled, extra_coord]) @ self.directions

    def of_queries(self, queries: np.ndarray) -> np.ndarray:
        return (
            queries
            / np.linalg.norm(queries, axis=1, keepdims=True)
            @ self.directions[:-1]
        )

    def reach(self, scores: np.ndarray, query_norms: np.ndarray) -> np.ndarray:
        """Return the squared projected search radius, beyond which a better score is unlikely."""
        squared_distances = np.maximum(2 - 2 * scores / query_norms / self.longest, 0)
        return self.critical_value * squared_distances + _ROUNDING_TOLERANCE


class KdTree:
    """A kd-tree with ``depth`` levels of median splits on the highest-variance axis, in binary heap layout."""

    def __init__(self, points: np.ndarray, depth: int):
        self.depth = depth
        self._axes = np.zeros(2**depth, np.intp)
        self._cuts = np.full(2**depth, np.inf)
        rows_by_node = {1: np.arange(len(points))}
        for node in range(1, 2**depth):
            rows = rows_by_node.pop(node)
            if len(rows):
                axis = self._axes[node] = points[rows].var(axis=0).argmax()
                rows = rows[points[rows, axis].argsort(kind="stable")]
                self._cuts[node] = points[rows[len(rows) // 2], axis]
            rows_by_node[2 * node], rows_by_node[2 * node + 1] = (
                rows[: len(rows) // 2],
                rows[len(rows) // 2 :],
            )
        self.leaves = list(rows_by_node.values())

    @staticmethod
    def depth_for(num_points: int, leaf_size: int) -> int:
        return (math.ceil(num_points / leaf_size) - 1).bit_length()

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        nodes = np.ones(len(points), np.intp)
        for _ in range(self.depth):
            nodes = 2 * nodes + (
                points[np.arange(len(points)), self._axes[nodes]] >= self._cuts[nodes]
            )
        return nodes - 2**self.depth


def squared_box_distances(
    points: np.ndarray, box_mins: np.ndarray, box_maxs: np.ndarray
) -> np.ndarray:
    """Return the squared distance from each point (rows) to each bounding box (columns)."""
    sq_dists = np.zeros((len(points), len(box_mins)))
    for coords, low, high in zip(points.T[:, :, None], box_mins.T, box_maxs.T):
        sq_dists += (coords - np.clip(coords, low, high)) ** 2
    return sq_dists


class Vectors(NamedTuple):
    ids: np.ndarray
    values: np.ndarray


def search_block(
    block: Vectors,
    queries: Vectors,
    min_scores: np.ndarray,
    count: int,
    projection: Projection,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return query ids, vector ids and scores of up to ``count`` top matches per query that meet ``min_scores``.

    Each query visits leaves nearest first and scores the points within its search radius using the
    original vectors. The radius shrinks as scores improve, and the query stops when its next leaf
    lies outside it. All queries advance in lockstep so that each step is vectorized in NumPy.
    """
    points = projection.of_vectors(block.values)
    targets = projection.of_queries(queries.values)
    leaves = KdTree(points, KdTree.depth_for(len(points), _LEAF_SIZE)).leaves
    box_mins = np.array([points[leaf].min(axis=0) for leaf in leaves])
    box_maxs = np.array([points[leaf].max(axis=0) for leaf in leaves])
    leaf_sq_dists = squared_box_distances(targets, box_mins, box_maxs)
    point_sq_norms = (points**2).sum(axis=1)
    target_sq_norms = (targets**2).sum(axis=1)
    query_norms = np.linalg.norm(queries.values, axis=1)

    def score_leaf(
        rows: np.ndarray, batch: np.ndarray, sq_radii: np.ndarray, cutoffs: np.ndarray
    ) -> tuple:
        """Return query indices, ids and scores of leaf rows within a query's radius that meet its cutoff."""
        sq_dists = (
            target_sq_norms[batch, None]
            + point_sq_norms[rows]
            - 2 * targets[batch] @ points[rows].T
        )
        in_radius = sq_dists <= sq_radii[batch, None]
        is_candidate = in_radius.any(axis=0)
        scores = queries.values[batch] @ block.values[rows[is_candidate]].T
        tolerance = _ROUNDING_TOLERANCE * query_norms[batch, None] * projection.longest
        batch_idx, candidate_idx = np.nonzero(
            in_radius[:, is_candidate] & (scores + tolerance >= cutoffs[batch, None])
        )
        query_idx = batch[batch_idx]
        row_idx = rows[is_candidate][candidate_idx]
        # Matrix product rounding depends on position. Recompute with einsum so identical vectors tie exactly.
        scores = np.einsum("pd,pd->p", queries.values[query_idx], block.values[row_idx])
        is_match = (scores >= cutoffs[query_idx]) & (
            block.ids[row_idx] != queries.ids[query_idx]
        )
        return query_idx[is_match], block.ids[row_idx[is_match]], scores[is_match]

    top_k = _TopKAccumulator(len(targets), count)
    for next_leaves in leaf_sq_dists.argsort(kind="stable").T:
        cutoffs = np.maximum(min_scores, top_k.scores[:, -1])
        sq_radii = projection.reach(cutoffs, query_norms)
        is_active = leaf_sq_dists[np.arange(len(targets)), next_leaves] <= sq_radii
        if not is_active.any():
            break
        matches = []
        for leaf in np.unique(next_leaves[is_active]):
            leaf_queries = np.flatnonzero(is_active & (next_leaves == leaf))
            for start in range(0, len(leaf_queries), _QUERY_BATCH_SIZE):
                matches.append(
                    score_leaf(
                        leaves[leaf],
                        leaf_queries[start : start + _QUERY_BATCH_SIZE],
                        sq_radii,
                        cutoffs,
                    )
                )
        top_k.offer(*map(np.concatenate, zip(*matches)))
    query_idx, rank = np.nonzero(top_k.scores > -np.inf)
    return (
        queries.ids[query_idx],
        top_k.ids[query_idx, rank],
        top_k.scores[query_idx, rank],
    )


class _TopKAccumulator:
    """Tracks each query's top scores in descending order, breaking ties by the smaller id."""

    def __init__(self, num_queries: int, count: int):
        self.scores = np.full((num_queries, count), -np.inf)
        self.ids = np.zeros((num_queries, count), np.int64)

    def offer(self, query_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        updated_queries = np.unique(query_idx)
        count = self.scores.shape[1]
        query_idx = np.concatenate([query_idx, updated_queries.repeat(count)])
        ids = np.concatenate([ids, self.ids[updated_queries].ravel()])
        scores = np.concatenate([scores, self.scores[updated_queries].ravel()])
        order = np.lexsort([ids, -scores, query_idx])
        top_idx = order[
            query_idx[order].searchsorted(updated_queries)[:, None] + np.arange(count)
        ]
        self.ids[updated_queries], self.scores[updated_queries] = (
            ids[top_idx],
            scores[top_idx],
        )
