"""Tests that an additive model fitted in blocks converges to the same optimum as MLlib."""

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression

from gapfold.models import additive_blocks, learners
from gapfold.models.classifiers import (
    MISSING_SENTINEL,
    Classifier,
    ModelInputs,
    in_basis,
    with_features,
)


@pytest.mark.slow
def test_blocked_fit_matches_mllib_without_materializing_basis(
    spark, monkeypatch, tmp_path
):
    inputs_expr = f"array(IF(id % 9 = 0, {MISSING_SENTINEL}, sin(id)), double(id % 7), double(id % 2)) AS _inputs"
    label_expr = "int(abs(sin(id)) + id % 7 / 9 > 1 + cos(id * 5)) AS label"
    columns = [inputs_expr, label_expr, "IF(id % 4 = 0, 0.5D, 1D) AS weight"]
    df = with_features(spark.range(3000, numPartitions=2).selectExpr(*columns), 3).drop(
        "_inputs"
    )
    monkeypatch.setattr(learners, "MIN_BLOCKED_ROWS", 3000)
    monkeypatch.setattr(learners, "in_basis", None)
    monkeypatch.setattr(additive_blocks, "ROWS_PER_BLOCK", 1100)
    monkeypatch.setattr(additive_blocks, "ROWS_PER_TASK", 2000)
    learners.AdditiveLearner(n_pieces=3).fit(
        df, ModelInputs(["a", "b", "c"]), seed=1
    ).save(spark, str(tmp_path))
    loaded = Classifier.load(spark, str(tmp_path))
    regression = LogisticRegression(
        weightCol="weight", regParam=0.001, standardization=False, tol=1e-12
    )
    mllib_model = regression.fit(in_basis(df, loaded.basis))
    np.testing.assert_allclose(
        loaded.model.coefficients.toArray(),
        mllib_model.coefficients.toArray(),
        atol=1e-5,
    )
    assert loaded.model.intercept == pytest.approx(mllib_model.intercept, abs=1e-5)
    assert loaded.score_vectors(df).filter("prediction BETWEEN 0 AND 1").count() == 3000
