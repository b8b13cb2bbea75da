"""Test that the latent covariance sums explode slot pairs only once per combination of category levels."""

import numpy as np

from gapfold.models.latents import _sum_pairwise_products
from tests.support import collect_plan_metrics


def test_rows_are_aggregated_by_levels_before_exploding_pairs(spark):
    ids = np.arange(500)
    columns = [
        "array(1D, sin(id), cos(id), 1D) AS _values",
        "array(0, 1, 2, int(3 + id % 2)) AS _slots",
    ]
    df = spark.range(len(ids)).selectExpr("int(id % 1) AS fit_no", *columns)
    gram_matrix = np.zeros((5, 5))
    for _, i, j, total in _sum_pairwise_products(df, 3).collect():
        gram_matrix[i, j] = total
    design_matrix = np.stack(
        np.broadcast_arrays(1, np.sin(ids), np.cos(ids), ids % 2 == 0, ids % 2 == 1)
    )
    assert np.allclose(gram_matrix, design_matrix @ design_matrix.T)
    assert (
        max(
            collect_plan_metrics(
                _sum_pairwise_products(df, 3), "Generate", "numOutputRows"
            )
        )
        == 2 * 4 * 4
    )
