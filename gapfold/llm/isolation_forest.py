"""Isolation forest (Liu, Ting and Zhou, 2008): detect outliers by how few random splits it takes to isolate them.

Two refinements come from the random cut forest (Guha et al., 2016). First, split features are sampled in proportion to
the side lengths of a node's bounding box, so near-constant features are rarely chosen. Second, a point is scored by the
expected path length it would have had in the tree's training sample, so a point far outside a bounding box is isolated
at that node, even along a feature that is constant in the sample. A node whose side lengths sum to at most a given
resolution is not split, so negligible differences do not produce outliers in homogeneous data.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np


def expected_path_length(n_points: int) -> float:
    """Return the average number of random splits needed to isolate one of ``n_points`` points."""
    if n_points <= 2:
        return float(n_points == 2)
    return 2 * (math.log(n_points - 1) + np.euler_gamma) - 2 * (n_points - 1) / n_points


@dataclass(frozen=True)
class IsolationTree:
    """An array-backed complete binary tree: the root is 1, and node ``i`` has children ``2i`` and ``2i + 1``.

    Leaves have an infinite split threshold in ``cuts``, so every traversal reaches the last level. Each node adds its
    ``steps`` to the path length: 1 for a split, or for a leaf the expected number of further splits its points need.
    """

    depth: int
    resolution: float
    features: np.ndarray
    cuts: np.ndarray
    steps: np.ndarray
    lows: np.ndarray
    highs: np.ndarray

    @classmethod
    def grow(
        cls, points: np.ndarray, resolution: float, rng: np.random.Generator
    ) -> IsolationTree:
        depth = math.ceil(math.log2(len(points)))
        n_nodes = 2 << depth
        bounds = np.zeros((2, points.shape[1], 2 << depth), np.float32)
        tree = cls(
            depth,
            resolution,
            np.zeros(n_nodes, np.intp),
            np.full(n_nodes, np.inf),
            np.zeros(n_nodes),
            *bounds,
        )
        stack = [(1, 0, points)]
        while stack:
            node, level, node_points = stack.pop()
            tree.lows[:, node], tree.highs[:, node] = lows, highs = node_points.min(
                axis=0
            ), node_points.max(axis=0)
            feature_ranges = (highs - lows).astype(float)
            if level == depth or feature_ranges.sum() <= resolution:
                tree.steps[node] = expected_path_length(len(node_points))
                continue
            feature = tree.features[node] = rng.choice(
                len(feature_ranges), p=feature_ranges / feature_ranges.sum()
            )
            tree.cuts[node], tree.steps[node] = (
                rng.uniform(lows[feature], highs[feature]),
                1,
            )
            right_mask = node_points[:, feature] > tree.cuts[node]
            stack += [
                (2 * node, level + 1, node_points[~right_mask]),
                (2 * node + 1, level + 1, node_points[right_mask]),
            ]
        return tree

    def path_lengths(self, columns: np.ndarray) -> np.ndarray:
        """Return the expected path length of each point. ``columns`` has shape ``(n_features, n_points)``."""
        point_indices = np.arange(columns.shape[1])
        nodes = np.ones(columns.shape[1], np.intp)
        lengths = np.zeros(len(point_indices))
        survival_prob = np.ones(len(point_indices))
        extents = np.maximum((self.highs - self.lows).sum(axis=0), self.resolution)
        for _ in range(self.depth + 1):
            clipped = np.minimum(
                np.maximum(columns, self.lows.take(nodes, axis=1)),
                self.highs.take(nodes, axis=1),
            )
            distance = np.abs(columns - clipped).sum(axis=0)
            steps = self.steps[nodes]
            isolation_prob = distance / np.where(
                distance > 0, distance + extents[nodes], 1
            )
            lengths += survival_prob * (
                isolation_prob * np.minimum(steps, 1) + (1 - isolation_prob) * steps
            )
            survival_prob *= 1 - isolation_prob
            nodes = 2 * nodes + (
                columns[self.features[nodes], point_indices] > self.cuts[nodes]
            )
        return lengths


@dataclass(frozen=True)
class IsolationForest:
    trees: tuple[IsolationTree, ...]
    points_per_tree: int

    @classmethod
    def fit(
        cls,
        points: np.ndarray,
        n_trees: int,
        points_per_tree: int,
        seed: int,
        resolution: float = 0.0,
    ) -> IsolationForest:
        """Fit each tree on its own random sample of the rows of ``points``. Fewer than two rows yield an empty forest.

        Features should be on comparable scales.
        """
        rng = np.random.default_rng(seed)
        sample_size = min(points_per_tree, len(points))
        if sample_size < 2:
            return cls((), sample_size)
        samples = [
            rng.choice(points, sample_size, replace=False).astype(np.float32)
            for _ in range(n_trees)
        ]
        return cls(
            tuple(IsolationTree.grow(sample, resolution, rng) for sample in samples),
            sample_size,
        )

    def anomaly_scores(self, points: np.ndarray) -> np.ndarray:
        """Return scores between 0 and 1: near 1 for a short mean path, and 0.5 for an average path or an empty forest."""
        if not self.trees:
            return np.full(len(points), 0.5)
        columns = np.ascontiguousarray(points.T, np.float32)
        mean_length = sum(tree.path_lengths(columns) for tree in self.trees) / len(
            self.trees
        )
        return 2 ** (-mean_length / expected_path_length(self.points_per_tree))
