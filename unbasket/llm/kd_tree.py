"""A balanced kd-tree with vectorised batch queries."""

from typing import NamedTuple

import numpy as np


class KdTree(NamedTuple):
    """An array-backed kd-tree in which node ``n`` has the bounding box from ``lows[n]`` to ``highs[n]``.

    Node ``n`` splits along ``axes[n]`` into children ``2n`` and ``2n + 1``. The root is node 1. Leaves are indexed from 0.
    """

    depth: int
    axes: np.ndarray
    lows: np.ndarray
    highs: np.ndarray

    @classmethod
    def build(cls, points: np.ndarray, depth: int) -> tuple["KdTree", list[np.ndarray]]:
        """Build a tree of up to ``depth`` levels by splitting at the median of the highest-variance axis.

        Return the tree and the point indices in each leaf.
        """
        depth = max(min(depth, len(points).bit_length() - 1), 0)
        highs = np.full((2 ** (depth + 1), points.shape[1]), np.inf)
        lows = -highs
        axes = np.zeros(2**depth, int)
        indices_by_node = {1: np.arange(len(points))}
        for node in range(1, 2**depth):
            indices = indices_by_node.pop(node)
            left = 2 * node
            right = 2 * node + 1
            axes[node] = axis = points[indices].var(axis=0).argmax()
            indices = indices[np.argsort(points[indices, axis], kind="stable")]
            indices_by_node[left], indices_by_node[right] = (
                indices[: len(indices) // 2],
                indices[len(indices) // 2 :],
            )
            lows[[left, right]], highs[[left, right]] = lows[node], highs[node]
            highs[left, axis] = lows[right, axis] = points[
                indices_by_node[right][0], axis
            ]
        return cls(depth, axes, lows, highs), list(indices_by_node.values())

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        nodes = np.ones(len(points), int)
        for _ in range(self.depth):
            axes = self.axes[nodes]
            nodes = 2 * nodes + (
                points[np.arange(len(points)), axes] >= self.highs[2 * nodes, axes]
            )
        return nodes - 2**self.depth

    def leaves_within(
        self, points: np.ndarray, squared_radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return paired point and leaf indices for all leaves within each point's search radius, ordered by point."""
        point_indices = np.arange(len(points))
        nodes = np.ones(len(points), int)
        for _ in range(self.depth):
            point_indices = np.repeat(point_indices, 2)
            nodes = (2 * nodes[:, None] + [0, 1]).ravel()
            deltas = points[point_indices] - np.clip(
                points[point_indices], self.lows[nodes], self.highs[nodes]
            )
            is_within_radius = (
                np.einsum("ij,ij->i", deltas, deltas) <= squared_radii[point_indices]
            )
            point_indices = point_indices[is_within_radius]
            nodes = nodes[is_within_radius]
        return point_indices, nodes - 2**self.depth
