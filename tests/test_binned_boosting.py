"""Tests that boosting large tables in binned blocks produces the same trees as MLlib."""

from dataclasses import replace

import pytest
from pyspark.ml.wrapper import JavaEstimator
from pyspark.sql import functions as F

from gapfold.models import binned_boosting, trees
from gapfold.models.boosting import Ensemble
from gapfold.models.classifiers import Classifier, ModelInputs
from gapfold.models.trees import TreeSettings
from gapfold.plans.training import RAW_RECIPE
from gapfold.runtime import materialized
from gapfold.sources import files
from tests.support import assert_rows_equal, settings

pytestmark = pytest.mark.slow

INPUTS = ModelInputs(["a", "b", "gappy", "flag", "constant"])
SETTINGS = TreeSettings(n_trees=5, depth=3, min_leaf_rows=15, max_bins=16)


def make_training_df(spark, n_rows):
    random_exprs = [
        f"pmod(hash(id, '{name}'), 1000) / 1000 AS {name}"
        for name in ("a", "b", "c", "noise")
    ]
    base_df = spark.range(n_rows, numPartitions=3).selectExpr(
        "id", "1 + id % 3 / 2 AS weight", *random_exprs
    )
    extra_exprs = [
        "IF(id % 7 = 0, NULL, c - 0.5) AS gappy",
        "double(id % 2) AS flag",
        "1D AS constant",
    ]
    return materialized(
        INPUTS.vectors(
            base_df.selectExpr(
                "*", *extra_exprs, "int(a + b * c + noise > 1.2) AS label"
            )
        )
    )


@pytest.fixture(scope="module")
def rows(spark):
    return make_training_df(spark, 3_000)


@pytest.fixture
def binned(spark, monkeypatch):
    """Force small inputs onto the binned code path, split across several tasks and blocks."""
    monkeypatch.setattr(trees, "MIN_BINNED_ROWS", 1)
    monkeypatch.setattr(binned_boosting, "ROWS_PER_TASK", 1_000)
    monkeypatch.setattr(binned_boosting, "ROWS_PER_BLOCK", 400)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "300"}):
        yield


def get_predictions(model, df):
    return model.score_vectors(df).select("id", "prediction")


def test_large_table_bypasses_mllib_fit(spark, monkeypatch):
    monkeypatch.setattr(
        JavaEstimator, "_fit", lambda *_: pytest.fail("MLlib was given a large table")
    )
    large_df = make_training_df(spark, 60_000)
    model = replace(SETTINGS, n_trees=1).fit(large_df, INPUTS, 1).model
    assert (
        model.getNumTrees == 1
        and model.trees[0].depth == 3
        and model.featureImportances[0] > 0.5
    )


@pytest.mark.parametrize("weight", ["weight", "1D"])
def test_binned_trees_match_mllib_after_reload(spark, rows, binned, tmp_path, weight):
    weighted_df = rows.withColumn("weight", F.expr(weight))
    SETTINGS.fit(weighted_df, INPUTS, 1).save(spark, str(tmp_path))
    expected = Classifier(
        INPUTS, SETTINGS.estimator(SETTINGS.n_trees, 1).fit(weighted_df)
    )
    assert_rows_equal(
        get_predictions(Classifier.load(spark, str(tmp_path)), rows),
        get_predictions(expected, rows),
    )


def test_long_fit_truncates_lineage_and_cleans_up_checkpoints_and_cache(
    spark, rows, binned, monkeypatch
):
    monkeypatch.setattr(binned_boosting, "ROUNDS_PER_BLOCK", 2)
    monkeypatch.setattr(binned_boosting, "MAX_MERGED_AT_ONCE", 2)
    sc = spark.sparkContext
    stump_settings = replace(SETTINGS, depth=1)
    checkpoints_before = files.list_dir(spark, sc.getCheckpointDir())
    cached_before = set(sc._jsc.getPersistentRDDs())
    with binned_boosting.BinnedBoosting(rows, 3_000, [stump_settings], 1) as boosting:
        boosting.grow_to(5)
        assert (
            len(
                set(files.list_dir(spark, sc.getCheckpointDir()))
                - set(checkpoints_before)
            )
            == 1
        )
        model = Classifier(INPUTS, boosting.model())
    assert set(files.list_dir(spark, sc.getCheckpointDir())) <= set(checkpoints_before)
    assert set(sc._jsc.getPersistentRDDs()) <= cached_before
    assert_rows_equal(
        get_predictions(model, rows),
        get_predictions(
            Classifier(INPUTS, stump_settings.estimator(5, 1).fit(rows)), rows
        ),
    )


def test_single_class_yields_leaf_only_trees_and_invalid_labels_raise(rows, binned):
    two_tree_settings = replace(SETTINGS, n_trees=2)
    model = two_tree_settings.fit(rows.filter("label = 1"), INPUTS, 1)
    assert (
        model.model.totalNumNodes == 2
        and get_predictions(model, rows).filter("prediction < 0.8").isEmpty()
    )
    with pytest.raises(Exception, match="labels of 0 or 1"):
        two_tree_settings.fit(
            rows.withColumn("label", F.expr("nullif(label, 1)")), INPUTS, 1
        )


def test_early_stopping_bins_rows_once_and_matches_mllib(rows, binned, monkeypatch):
    train_df = rows.filter("id >= 1000")
    holdout_df = rows.filter("id < 1000")
    early_stop_settings = replace(SETTINGS, n_trees=50, depth=2, patience=2)
    binning_calls = []
    original_blocks = binned_boosting._blocks
    monkeypatch.setattr(trees, "ROUNDS_PER_BLOCK", 6)
    monkeypatch.setattr(
        binned_boosting,
        "_blocks",
        lambda *args: binning_calls.append(args) or original_blocks(*args),
    )
    model = early_stop_settings.fit(train_df, INPUTS, 1, holdout_df)
    mllib_ensemble = Ensemble.of(
        early_stop_settings.estimator(len(model.holdout_curve), 1).fit(train_df)
    )
    curve = [auc for aucs in mllib_ensemble.aucs_from(0, holdout_df) for auc in aucs]
    assert (
        model.holdout_curve == pytest.approx(curve)
        and trees.truncate_at_early_stop(curve, 2) == curve
    )
    assert (
        6 < model.n_trees == curve.index(max(curve)) + 1 == len(curve) - 2
        and len(binning_calls) == 1
    )


def test_joint_fit_matches_separate_fits_and_subsamples_per_tree(rows, binned):
    unsampled_settings = replace(SETTINGS, n_trees=2, depth=2)
    sampled_settings = replace(
        SETTINGS, n_trees=3, row_fraction=0.5, feature_fraction=0.4
    )
    for tree_settings, model in zip(
        [unsampled_settings, sampled_settings],
        trees.fit_trees_jointly(
            rows, INPUTS, [unsampled_settings, sampled_settings], 1
        ),
        strict=True,
    ):
        assert model.n_trees == tree_settings.n_trees
        assert_rows_equal(
            get_predictions(model, rows),
            get_predictions(tree_settings.fit(rows, INPUTS, 1), rows),
        )
    with binned_boosting.BinnedBoosting(
        rows, 3_000, [replace(sampled_settings, depth=1, learning_rate=0.001)], 1
    ) as boosting:
        boosting.grow_to(3)
    sample_sizes = {tree["sums"][0, 0] for tree in boosting._trees[0]}
    assert len(sample_sizes) == 3 and all(1_350 < size < 1_650 for size in sample_sizes)


def test_single_input_partition_is_rebalanced_across_tasks(rows, binned):
    with binned_boosting.BinnedBoosting(
        rows.coalesce(1), 3_000, [SETTINGS], 1
    ) as boosting:
        partition_sizes = boosting._blocks.mapPartitions(
            lambda blocks: [sum(len(block.signs) for block in blocks)]
        ).collect()
    assert sorted(partition_sizes) == [800, 1_000, 1_200]
