"""Test that a block's histograms per node, feature and bin match a row-level aggregation."""

import numpy as np
import pytest

from gapfold.models import histograms
from gapfold.models.histograms import NO_SPLIT, NODE_DTYPE, BinnedBlock, TreeLevel

N_BINS = [64, 2, 1, 64, 2, 11, 256]


def test_bundling_pairs_high_and_low_cardinality_features_and_skips_constants():
    assert histograms._bundle_features([64, 2, 1, 64, 2, 2, 64], room=128) == [
        [0, 1],
        [3, 4],
        [6, 5],
    ]


@pytest.mark.parametrize("weighted", [False, True])
@pytest.mark.parametrize("wanted", [[3, 2], [4]])
def test_histograms_match_row_level_sums(weighted, wanted):
    rng, n_rows = np.random.default_rng(1), 20_000
    bins = np.array([rng.integers(n_bins, size=n_rows) for n_bins in N_BINS], np.uint8)
    signs = rng.choice(np.int8([-1, 1]), n_rows)
    weights = rng.random(n_rows) if weighted else np.ones(n_rows)
    block = BinnedBlock((0, 0), N_BINS, bins, signs, weights if weighted else None)
    nodes = np.zeros(5, NODE_DTYPE)
    nodes["place"], nodes["cut"], nodes["left"] = (
        [0, 6, 0, 0, 0],
        [40, 254, *[NO_SPLIT] * 3],
        [1, 3, 2, 3, 4],
    )
    leaf_ids = np.where(bins[0] > 40, 2, np.where(bins[6] > 254, 4, 3))

    expected = np.zeros((3, len(wanted), len(N_BINS), max(N_BINS)))
    for node_idx, node_id in enumerate(wanted):
        for feature_idx, feature_bins in enumerate(bins):
            for stat_idx, values in enumerate(
                [np.ones(n_rows), weights, weights * signs]
            ):
                expected[stat_idx, node_idx, feature_idx] = np.bincount(
                    feature_bins, values * (leaf_ids == node_id), max(N_BINS)
                )
    assert np.allclose(
        block.histograms(0, TreeLevel(nodes, np.array(wanted), 1.0, [1])), expected
    )
