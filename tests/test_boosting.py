"""Tests that an incrementally trained model matches one that MLlib fits in a single call."""

from dataclasses import replace

import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.ml.wrapper import JavaEstimator

from gapfold.models import boosting
from gapfold.models.boosting import Ensemble
from gapfold.models.classifiers import Classifier, ModelInputs
from gapfold.models.trees import TreeSettings
from gapfold.runtime import materialized, new_scratch_dir
from gapfold.sources import files
from tests.support import assert_rows_equal, local, pairwise_auc

pytestmark = pytest.mark.slow

INPUTS = ModelInputs(["a", "b", "c"])
SETTINGS = TreeSettings(n_trees=9, depth=2, learning_rate=0.3, min_leaf_rows=5)


@pytest.fixture(scope="module")
def rows(spark):
    random_exprs = [
        f"pmod(hash(id, '{name}'), 1000) / 1000 AS {name}"
        for name in ("a", "b", "c", "noise")
    ]
    base_df = spark.range(900, numPartitions=1).selectExpr(
        "id", "double(1 + id % 3) AS weight", *random_exprs
    )
    return materialized(
        INPUTS.vectors(
            base_df.selectExpr("*", "int(a + b * c + noise / 2 > 1) AS label")
        )
    )


def margins(ensemble, df):
    return ensemble.added_to(df).select("id", "margin")


def test_incremental_fit_matches_single_fit_and_cleans_up_scratch_tables(
    spark, rows, monkeypatch
):
    monkeypatch.setattr(boosting, "ROUNDS_PER_BLOCK", 3)
    scratch_root = new_scratch_dir(spark).rpartition("/")[0]
    tables_before = files.list_dir(spark, scratch_root)
    initial = Ensemble.of(SETTINGS.estimator(2, seed=1).fit(rows))
    extended = initial.grown_to(
        7, rows, SETTINGS.one_tree(seed=1), SETTINGS.learning_rate
    )
    expected_df = SETTINGS.estimator(7, seed=1).fit(rows).transform(rows)
    assert_rows_equal(
        margins(extended, rows),
        expected_df.select("id", vector_to_array("rawPrediction")[1]),
    )
    assert files.list_dir(spark, scratch_root) == tables_before


def test_added_trees_use_distinct_reproducible_samples(rows):
    sampled_settings = replace(SETTINGS, row_fraction=0.5, feature_fraction=0.6)
    initial = Ensemble.of(sampled_settings.estimator(1, seed=1).fit(rows))
    # With a learning rate of 0 every round sees the same residuals, so trees differ only by their samples.
    first, second = (
        initial.grown_to(3, rows, sampled_settings.one_tree(seed=1), rate=0)
        for _ in range(2)
    )
    first_splits, second_splits = (
        [tree.toDebugString.partition("\n")[2] for tree in ensemble.trees]
        for ensemble in (first, second)
    )
    assert first_splits == second_splits and len(set(first_splits)) == 3


def test_early_stopping_fits_each_tree_once_and_model_reloads(
    spark, rows, tmp_path, monkeypatch
):
    fitted_trees = []
    original_fit = JavaEstimator._fit

    def spy_fit(estimator, dataset):
        model = original_fit(estimator, dataset)
        fitted_trees.extend(model.trees)
        return model

    monkeypatch.setattr(JavaEstimator, "_fit", spy_fit)
    train_df = rows.filter("id >= 300")
    holdout_df = rows.filter("id < 300")
    model = replace(SETTINGS, n_trees=500, patience=2).fit(
        train_df, INPUTS, 1, holdout_df
    )
    curve = model.holdout_curve
    assert (
        4 < model.n_trees == curve.index(max(curve)) + 1
        and len(fitted_trees) == len(curve) == model.n_trees + 2
    )

    model.save(spark, str(tmp_path))
    scored_pdf = local(Classifier.load(spark, str(tmp_path)).score_vectors(holdout_df))
    assert pairwise_auc(scored_pdf.label, scored_pdf.prediction) == pytest.approx(
        max(curve)
    )
    assert (
        replace(SETTINGS, n_trees=5, patience=2)
        .fit(train_df, INPUTS, 1, holdout_df)
        .holdout_curve
        == curve[:5]
    )
