"""A vantage-point tree over 64-bit fingerprints under the Hamming distance (Yianilos, 1993)."""

from typing import NamedTuple

import numpy as np

from pacekeeper.llm.arrays import mix64

_TIEBREAK_BITS = np.uint64(56)


class VantageTree(NamedTuple):
    """A complete binary tree in heap order: node n has inner child 2n and outer child 2n + 1.

    A fingerprint belongs to the outer child if its rank relative to the node's vantage point is at
    least the node's limit. A rank is a distance followed by a tiebreaker, so splits stay balanced
    even when many fingerprints are equidistant.
    """

    vantages: np.ndarray
    limits: np.ndarray
    depth: int

    def home_leaves(self, points: np.ndarray) -> np.ndarray:
        """Return the 0-based index of the leaf that each fingerprint belongs to."""
        nodes = np.ones(len(points), np.int64)
        for _ in range(self.depth):
            nodes = 2 * nodes + (
                _compute_ranks(points, self.vantages[nodes]) >= self.limits[nodes]
            )
        return nodes - (1 << self.depth)

    def leaves_near(
        self, points: np.ndarray, radius: int, min_leaves: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (point index, leaf) pairs for leaves that may hold neighbours within ``radius``.

        By the triangle inequality, a neighbour's distance from a vantage point differs from the
        query point's by at most ``radius``. Leaves before a point's entry in ``min_leaves`` are
        pruned, so that a self-join finds each pair in one direction only.
        """
        query_indices = np.arange(len(points))
        nodes = np.ones(len(points), np.int64)
        medians = (self.limits >> _TIEBREAK_BITS).astype(np.int8)
        min_nodes = min_leaves + (1 << self.depth)
        for levels_left in reversed(range(self.depth)):
            distances = np.bitwise_count(
                points[query_indices] ^ self.vantages[nodes]
            ).view(np.int8)
            margins = distances - medians[nodes]
            inner = np.flatnonzero(
                (margins <= radius)
                & (2 * nodes >= min_nodes[query_indices] >> levels_left)
            )
            outer = np.flatnonzero(margins >= -radius)
            query_indices = np.concatenate([query_indices[inner], query_indices[outer]])
            nodes = np.concatenate([2 * nodes[inner], 2 * nodes[outer] + 1])
        return query_indices, nodes - (1 << self.depth)


def fit_tree(points: np.ndarray, depth: int) -> tuple[VantageTree, np.ndarray]:
    """Build a balanced tree from at least 2 ** ``depth`` distinct points.

    Returns the tree and its leaves, as rows of indexes into ``points``. Short rows are padded by
    repeating their last index.
    """
    vantages, limits = np.zeros((2, 1 << depth), np.uint64)
    order = np.argsort(mix64(points))
    for level in range(depth):
        nodes = slice(1 << level, 2 << level)
        child_offsets = _split_offsets(len(points), level + 1)
        node_indices = np.repeat(np.arange(1 << level), np.diff(child_offsets[::2]))
        vantages[nodes] = points[order[child_offsets[2::2] - 1]]
        ranks = _compute_ranks(points[order], vantages[nodes][node_indices])
        rank_order = np.lexsort((ranks, node_indices))
        order, limits[nodes] = order[rank_order], ranks[rank_order[child_offsets[1::2]]]
    offsets = _split_offsets(len(points), depth)
    positions = offsets[:-1, None] + np.arange(np.diff(offsets).max())
    return (
        VantageTree(vantages, limits, depth),
        order[np.minimum(positions, offsets[1:, None] - 1)],
    )


def _split_offsets(num_points: int, level: int) -> np.ndarray:
    return np.arange((1 << level) + 1) * num_points >> level


def _compute_ranks(points: np.ndarray, vantages: np.ndarray) -> np.ndarray:
    differences = points ^ vantages
    distances = np.bitwise_count(differences).astype(np.uint64)
    return distances << _TIEBREAK_BITS | mix64(differences) >> (
        np.uint64(64) - _TIEBREAK_BITS
    )
