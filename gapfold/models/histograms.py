"""Task-side histogram building for gradient boosting: sum residuals per tree node, feature and bin."""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import NamedTuple

import numpy as np

# Maximum number of cells in a joint histogram of bundled features, so that it fits in the CPU cache.
MAX_JOINT_CELLS = 1 << 14
# Each cell must be zeroed and reduced, so bundling only pays off with roughly this many rows per cell.
ROWS_PER_JOINT_CELL = 3

# One record per node, root first. Rows whose bin for feature index ``place`` exceeds ``cut`` go to the right child,
# ``left + 1``. A leaf's ``left`` points to itself, and its ``cut`` is a threshold that no bin exceeds.
NODE_DTYPE = np.dtype(
    [(name, np.intp) for name in ("place", "cut", "left")]
    + [("sums", float, 3), ("gain", float)]
)
NO_SPLIT = np.iinfo(np.intp).max


def compute_node_values(nodes: np.ndarray) -> np.ndarray:
    """Return each node's weighted mean residual. ``sums`` holds the row count, weight sum and weighted residual sum."""
    _, weights, residual_sums = nodes["sums"].T
    return np.divide(
        residual_sums, weights, out=np.zeros(len(nodes)), where=weights > 0
    )


def compute_bin_thresholds(
    values: np.ndarray, weights: np.ndarray, max_bins: int
) -> list[float]:
    """Return midpoints between adjacent values that give bins of roughly equal weight, as MLlib's trees do."""
    distinct, inverse = np.unique(values, return_inverse=True)
    midpoints = ((distinct[:-1] + distinct[1:]) / 2).tolist()
    if len(midpoints) < max_bins:
        return midpoints
    cum_weights = np.cumsum(np.bincount(inverse, weights)).tolist()
    stride = cum_weights[-1] / max_bins
    thresholds = []
    target = stride
    for midpoint, before, after in zip(midpoints, cum_weights, cum_weights[1:]):
        if abs(before - target) < abs(after - target):
            thresholds.append(midpoint)
            target += stride
    return thresholds


def _bundle_features(n_bins: Sequence[int], room: int) -> list[list[int]]:
    """Greedily pack splittable features into bundles of at most ``room`` joint bins. Larger features stay alone."""
    bundles, n_cells = [], []
    for feature in sorted(
        np.flatnonzero(np.array(n_bins) > 1).tolist(),
        key=n_bins.__getitem__,
        reverse=True,
    ):
        bundle_idx = next(
            (i for i, size in enumerate(n_cells) if size * n_bins[feature] <= room),
            len(bundles),
        )
        if bundle_idx == len(bundles):
            bundles.append([])
            n_cells.append(1)
        bundles[bundle_idx].append(feature)
        n_cells[bundle_idx] *= n_bins[feature]
    return bundles


class TreeLevel(NamedTuple):
    """A partial tree's ``nodes``, those that need histograms (``wanted``), and its row sampling fraction and seed."""

    nodes: np.ndarray
    wanted: np.ndarray
    row_fraction: float
    seed: Sequence[int]


@dataclass(frozen=True)
class BinnedBlock:
    """A block of training rows: ``bins`` indexed by feature and row, labels as ``signs``, and ``margins`` per model.

    ``weights`` is None if all weights are 1. ``key`` uniquely identifies the block, so blocks sample independently.
    """

    key: tuple[int, int]
    n_bins: Sequence[int]
    bins: Sequence[np.ndarray]
    signs: np.ndarray
    weights: np.ndarray | None
    margins: Mapping[int, np.ndarray] = field(default_factory=dict)

    def narrowed(self, features: Sequence[int]) -> BinnedBlock:
        """Return a view of the block restricted to the given feature indices. No bins are copied."""
        return replace(
            self,
            n_bins=[self.n_bins[i] for i in features],
            bins=[self.bins[i] for i in features],
        )

    def _leaves(
        self, nodes: np.ndarray, row_mask: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each leaf with a mask of its rows. Vectorized comparisons are faster than per-row traversal."""
        splits = nodes[["place", "cut", "left"]].tolist()
        stack = [(0, row_mask)]
        while stack:
            node, node_mask = stack.pop()
            feature, threshold, left = splits[node]
            if left == node:
                yield node, node_mask
            else:
                right_mask = node_mask & (self.bins[feature] > threshold)
                stack += [(left, node_mask ^ right_mask), (left + 1, right_mask)]

    def with_trees(
        self, trees: Mapping[int, tuple[np.ndarray, float, Sequence[int]]]
    ) -> BinnedBlock:
        """Add one tree (nodes, weight, feature indices) to each model's margins. Models without a tree are dropped."""
        margins = {}
        for model, (nodes, weight, features) in trees.items():
            leaf_ids = np.zeros(len(self.signs), np.min_scalar_type(len(nodes)))
            for leaf, leaf_mask in self.narrowed(features)._leaves(
                nodes, np.ones(len(leaf_ids), bool)
            ):
                leaf_ids += leaf_mask * leaf_ids.dtype.type(leaf)
            margins[model] = self.margins.get(model, 0.0) + (
                weight * compute_node_values(nodes)
            ).take(leaf_ids)
        return replace(self, margins=margins)

    def _residuals(self, model: int, rows: np.ndarray) -> np.ndarray:
        """Return the labels for a model's first tree, and the negative gradient of MLlib's log loss afterwards."""
        signs = self.signs.take(rows).astype(float)
        if model not in self.margins:
            return signs
        with np.errstate(over="ignore"):
            return 4 * signs / (1 + np.exp(2 * signs * self.margins[model].take(rows)))

    def _cells(self, bundle: Sequence[int]) -> np.ndarray:
        """Return each row's flat index into the bundle's joint histogram."""
        cells = self.bins[bundle[0]].astype(
            np.min_scalar_type(math.prod(self.n_bins[feature] for feature in bundle))
        )
        for feature in bundle[1:]:
            cells *= self.n_bins[feature]
            cells += self.bins[feature]
        return cells

    def histograms(self, model: int, level: TreeLevel) -> np.ndarray:
        """Return row counts, weight sums and weighted residual sums, each by requested node, feature and bin."""
        sampled, node_ids = np.ones(len(self.signs), bool), level.wanted.tolist()
        if level.row_fraction < 1:
            sampled = (
                np.random.default_rng([*level.seed, *self.key]).random(len(sampled))
                < level.row_fraction
            )
        node_rows = {
            leaf: np.flatnonzero(mask)
            for leaf, mask in self._leaves(level.nodes, sampled)
            if leaf in node_ids
        }
        rows = np.concatenate([node_rows[node] for node in node_ids])
        slots = np.repeat(
            np.arange(len(node_ids)), [len(node_rows[node]) for node in node_ids]
        )

        # Pack weight and weighted residual into a complex number to accumulate both in a single pass.
        terms = np.empty(len(rows), complex)
        terms.real = 1 if self.weights is None else self.weights.take(rows)
        terms.imag = terms.real * self._residuals(model, rows)
        sums = np.zeros((3, len(node_ids), len(self.n_bins), max(self.n_bins)))
        totals = [
            np.bincount(slots, term, len(node_ids))
            for term in (None, terms.real, terms.imag)
        ]
        sums[..., 0] = np.array(totals)[..., None]
        for bundle in _bundle_features(
            self.n_bins,
            min(MAX_JOINT_CELLS, len(rows) // ROWS_PER_JOINT_CELL) // len(node_ids),
        ):
            n_cells = math.prod(self.n_bins[feature] for feature in bundle)
            cells = self._cells(bundle)
            cells = cells if len(rows) == len(cells) else cells.take(rows)
            cells = (
                cells.astype(np.intp) if len(node_ids) == 1 else slots * n_cells + cells
            )
            packed_sums = np.zeros(len(node_ids) * n_cells, complex)
            np.add.at(packed_sums, cells, terms)
            counts = (
                packed_sums.real
                if self.weights is None
                else np.bincount(cells, minlength=len(packed_sums))
            )
            joint = np.array([counts, packed_sums.real, packed_sums.imag])
            for feature in bundle:
                joint = joint.reshape(3, len(node_ids), self.n_bins[feature], -1)
                sums[:, :, feature, : self.n_bins[feature]] = np.einsum(
                    "tsbr->tsb", joint
                )
                joint = np.einsum("tsbr->tsr", joint)
        return sums
