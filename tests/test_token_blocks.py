"""Test that factorization machines fitted on token blocks match MLlib's ``FMClassifier``."""

import numpy as np
import pytest
from pyspark.ml.classification import FMClassificationModel, FMClassifier

from gapfold.models import token_blocks
from gapfold.models.indicators import with_one_hot_vector


@pytest.mark.slow
def test_single_block_fit_matches_mllib_at_each_iteration_checkpoint(
    spark, monkeypatch, tmp_path
):
    cardinalities = {"a": 7, "b": 300, "c": 4}
    token_exprs = [
        "int(id % 7) AS a",
        "int(pmod(hash(id), 290)) AS b",
        "int(id % 3) AS c",
    ]
    df = spark.range(900, numPartitions=2).selectExpr(
        *token_exprs, "int(id % 7 * sin(id) > id % 3) AS label"
    )
    df = with_one_hot_vector(df, "features", cardinalities)
    estimator = FMClassifier(factorSize=4, stepSize=0.03, tol=0.0, seed=42)
    monkeypatch.setattr(token_blocks, "ROWS_PER_BLOCK", 100)
    monkeypatch.setattr(token_blocks, "ROWS_PER_TASK", 400)
    for n_iter, model in token_blocks.fit_iteration_checkpoints(
        estimator, df, cardinalities, 900, [2, 5]
    ).items():
        model.save(f"{tmp_path}/{n_iter}")
        reloaded = FMClassificationModel.load(f"{tmp_path}/{n_iter}")
        expected = estimator.fit(df, {estimator.maxIter: n_iter})
        assert (reloaded.getMaxIter(), reloaded.getFactorSize()) == (n_iter, 4)
        assert reloaded.intercept == pytest.approx(expected.intercept, abs=1e-9)
        np.testing.assert_allclose(
            reloaded.linear.toArray(), expected.linear.toArray(), atol=1e-9
        )
        np.testing.assert_allclose(
            reloaded.factors.toArray(), expected.factors.toArray(), atol=1e-9
        )
