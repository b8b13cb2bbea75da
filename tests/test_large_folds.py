"""Test that the optimized training paths for large folds produce the same models as the default path."""

from dataclasses import replace

import pytest

from gapfold.models import binned_boosting, recipes, trees
from gapfold.models.experts import Experts
from gapfold.models.folds import FitKey, Folds
from gapfold.models.recipes import CrossValidation, Recipe, compare_variants
from gapfold.models.trees import TreeSettings
from gapfold.operators.augmentation import MaskingSettings
from gapfold.spec import TableSpec
from tests.support import assert_rows_equal

pytestmark = pytest.mark.slow

SPEC = TableSpec(
    "outcome",
    ("spend", "visits", "age"),
    ("plan",),
    core=("spend", "visits"),
    leading=("spend",),
)
FIT = FitKey(1, 0)
RECIPE = Recipe(
    "shop",
    groups=("raw",),
    trees=TreeSettings(n_trees=2, depth=2),
    n_folds=2,
    seeds=(1,),
)


@pytest.fixture(scope="module")
def folds(spark):
    ids_df = spark.range(2_000, numPartitions=2)
    random_exprs = [
        f"pmod(hash(id, '{name}'), 1000) / 1000 AS {name}"
        for name in ("a", "b", "age", "noise")
    ]
    df = ids_df.selectExpr("id", *random_exprs).selectExpr(
        "id",
        "IF(id % 5 = 0, NULL, a) AS spend",
        "IF(id % 7 = 0, NULL, b) AS visits",
        "age",
        "IF(id % 3 = 0, 'gold', 'free') AS plan",
        "int(a + b * age + noise / 2 + IF(id % 3 = 0, 0.3, 0) > 1.1) AS outcome",
    )
    return Folds(
        df,
        ids_df.selectExpr("id", "1 AS random_state", "int(id % 2) AS fold"),
        SPEC,
        [1],
        2,
    )


def predictions(prepared_fold, learner):
    return (
        prepared_fold.train(learner)
        .score_vectors(prepared_fold.validation)
        .select("id", "prediction")
    )


def test_binned_training_skips_materialization_and_produces_same_model(
    folds, monkeypatch
):
    cv = CrossValidation(
        folds, folds.rows, replace(RECIPE, masking=MaskingSettings(SPEC.core))
    )
    expected_df = predictions(cv.prepare(FIT), RECIPE.trees)
    monkeypatch.setattr(trees, "MIN_BINNED_ROWS", 1)
    monkeypatch.setattr(
        recipes, "materialized", lambda *_: pytest.fail("the training rows were stored")
    )
    assert_rows_equal(predictions(cv.prepare(FIT), RECIPE.trees), expected_df)


def test_feature_subsets_are_binned_once_per_fold_with_unchanged_predictions(
    folds, monkeypatch
):
    cv = CrossValidation(folds, folds.rows, RECIPE)
    binning_calls = []
    original_blocks = binned_boosting._blocks
    variants = {
        "two": (cv, ["plan", "visits"]),
        "all": (cv, None),
        "one": (cv, ["age"]),
    }
    expected_df = compare_variants(variants).select("variant", "id", "prediction")
    monkeypatch.setattr(trees, "MIN_BINNED_ROWS", 1)
    monkeypatch.setattr(
        binned_boosting,
        "_blocks",
        lambda *args: binning_calls.append(args) or original_blocks(*args),
    )
    assert_rows_equal(
        compare_variants(variants).select("variant", "id", "prediction"), expected_df
    )
    assert len(binning_calls) == len(folds.fits)


def test_each_expert_reads_only_its_own_partition(folds, monkeypatch):
    experts = Experts(SPEC.core, (2,), replace(RECIPE.trees, n_trees=1))
    training_dfs = []
    original_fit_trees = trees.fit_trees
    cv = CrossValidation(folds, folds.rows, replace(RECIPE, learner=experts))
    expected_df = predictions(cv.prepare(FIT), experts)
    monkeypatch.setattr(trees, "MIN_BINNED_ROWS", 1)
    monkeypatch.setattr(
        trees,
        "fit_trees",
        lambda df, *args: training_dfs.append(df) or original_fit_trees(df, *args),
    )
    assert_rows_equal(predictions(cv.prepare(FIT), experts), expected_df)
    assert len(training_dfs) == 6 and all(
        "/expert=" in path for df in training_dfs for path in df.inputFiles()
    )
