"""Tests for cross-validated runs: held-out accuracy, data leakage and restarts."""

from dataclasses import replace

import pandas as pd
import pytest
from pyspark.sql import functions as F

from gapfold.errors import SettingsError, StorageError
from gapfold.models.classifiers import Classifier, ModelInputs
from gapfold.models.folds import FitKey, Folds
from gapfold.models.recipes import CrossValidation, Recipe
from gapfold.models.trees import (
    PRESETS,
    TreeSettings,
    fit_trees,
    truncate_at_early_stop,
)
from gapfold.phone_use import DAILY, LABEL, SPEC
from gapfold.plans import streams, training
from gapfold.sources.tables import Tables
from gapfold.sources.workspace import Workspace
from tests.support import (
    SMALL_TREE_SETTINGS,
    assert_balanced_folds,
    assert_rows_equal,
    assert_valid_run,
    create_df,
    local,
    pairwise_auc,
    stored,
)

pytestmark = pytest.mark.slow


def quick(recipe: Recipe, **overrides) -> Recipe:
    return replace(recipe, trees=SMALL_TREE_SETTINGS, **overrides)


def test_predictions_are_averaged_across_seeds(spark, small):
    rows = local(
        training.train_oof_masked(
            spark, small, recipe=quick(training.MASKED_FINAL_RECIPE, n_folds=2)
        )
    )
    assert_valid_run(rows, small, min_auc=0.85)
    assert list(rows.prediction) == pytest.approx(
        [values.mean() for values in rows.seed_predictions]
    )
    assert rows.folds[rows.split == "test"].isna().all()
    for seed_index in range(3):
        assert_balanced_folds(
            rows[rows.split == "oof"].assign(
                fold=lambda oof: oof.folds.str[seed_index]
            ),
            2,
        )


def test_smoke_run_trains_on_sample_and_scores_full_test_set(spark, small, tmp_path):
    rows = local(
        training.train_smoke(
            spark,
            small,
            str(tmp_path),
            recipe=quick(training.SMOKE_RECIPE, sample_rows=501),
        )
    )
    oof = rows[rows.split == "oof"]
    sample = rows[rows.sampled]
    assert len(sample) == 501 and abs(sample[LABEL].sum() - 501 * oof[LABEL].mean()) < 1
    assert rows.prediction.notna().equals(rows.sampled | (rows.split == "test"))
    assert_balanced_folds(sample, 2)
    assert Workspace(spark, str(tmp_path)).summary().first().profile == "smoke"


def test_stored_latent_features_are_joined_and_must_cover_every_id(spark, small, odd):
    rows = local(
        training.train_oof_latent(
            spark,
            small,
            include="both",
            recipe=quick(training.MASKED_RECIPE, n_folds=2),
        )
    )
    assert_valid_run(rows, small, min_auc=0.85)
    assert training.train_oof_latent(spark, odd).count() == 0


def test_validation_rows_do_not_leak_into_fold_model(spark, tiny):
    tables = Tables(spark, tiny)
    fit_key = FitKey(42, 1)

    def fit_and_score_test_set(train_df):
        folds = Folds(train_df, tables.classifier_folds(), SPEC, [42], 5)
        recipe = replace(
            training.MASKED_RECIPE,
            groups=None,
            trees=replace(SMALL_TREE_SETTINGS, patience=1, min_leaf_rows=2),
        )
        cv = CrossValidation(folds, tables.test, recipe)
        model = cv.prepare(fit_key).train(recipe.trees)
        return model.score(cv.features_for(fit_key, tables.test)).select(
            "id", "prediction"
        )

    is_validation_row = F.col("fold") == fit_key.fold
    perturbations = {
        LABEL: 1 - F.col(LABEL),
        DAILY: F.lit(99.0),
        "gender": F.lit("changed"),
    }
    perturbed_cols = {
        name: F.when(is_validation_row, value).otherwise(F.col(name))
        for name, value in perturbations.items()
    }
    perturbed_df = tables.train_with_folds().withColumns(perturbed_cols)
    assert_rows_equal(
        fit_and_score_test_set(perturbed_df.drop("fold")),
        fit_and_score_test_set(tables.train),
    )


@pytest.mark.parametrize(
    "curve, kept",
    [([1, 2, 3, 4], 4), ([1, 3, 3, 2, 9], 4), ([1, 3, 2, 4, 1, 1, 9], 6), ([5, 4], 2)],
)
def test_patience_counts_iterations_without_strict_improvement(curve, kept):
    assert truncate_at_early_stop(curve, patience=2) == curve[:kept]


def test_early_stopping_reports_consistent_curves(spark, small):
    tree_settings = TreeSettings(n_trees=10, depth=3, patience=1)
    reports = training.fit_with_early_stopping(
        spark, small, trees=tree_settings
    ).collect()
    assert [report.fold for report in reports] == [0, 1, 2, 3, 4]
    for report in reports:
        curve = report.holdout_curve
        assert report.n_holdout == round((report.n_fit + report.n_holdout) / 10)
        assert report.n_fit + report.n_holdout + report.n_valid == len(
            stored(small, "survey_train")
        )
        assert report.best_iteration == curve.index(max(curve)) + 1
        assert (
            len(curve) == min(10, report.best_iteration + 1) and report.valid_auc > 0.85
        )


def _vectors(spark, rows):
    inputs = ModelInputs(["x"])
    df = create_df(spark, "id bigint, x double, label int, weight double", rows)
    return inputs, df, inputs.vectors(df)


def test_holdout_curve_and_truncated_model_match_fits_with_fewer_trees(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("gapfold.models.boosting.ROUNDS_PER_BLOCK", 2)
    rows = [(id, None if id % 9 == 0 else id / 7, id % 3 % 2, 1.0) for id in range(90)]
    inputs, df, vectors_df = _vectors(spark, rows)
    holdout_df = vectors_df.withColumn("label", 1 - F.col("label"))
    tree_settings = TreeSettings(n_trees=5, depth=2, min_leaf_rows=1)
    fit_trees(
        vectors_df, inputs, replace(tree_settings, patience=4), 1, holdout_df
    ).save(spark, str(tmp_path))
    model = Classifier.load(spark, str(tmp_path))
    reference_models = [
        fit_trees(vectors_df, inputs, replace(tree_settings, n_trees=n_trees), 1)
        for n_trees in range(1, 6)
    ]
    reference_scores = [
        local(reference_model.score_vectors(holdout_df))
        for reference_model in reference_models
    ]
    assert model.holdout_curve == pytest.approx(
        [pairwise_auc(scores.label, scores.prediction) for scores in reference_scores]
    )
    assert model.n_trees < 5
    assert_rows_equal(model.score(df), reference_models[model.n_trees - 1].score(df))
    with pytest.raises(StorageError):
        Classifier.load(spark, str(tmp_path / "absent"))


def test_fit_trees_applies_sample_weights(spark):
    rows = [
        (id, float(id % 4 // 2), id % 2, 9.0 if id % 2 else 1.0) for id in range(40)
    ]
    inputs, df, vectors_df = _vectors(spark, rows)
    assert (
        fit_trees(vectors_df, inputs, SMALL_TREE_SETTINGS, 1)
        .score(df)
        .first()
        .prediction
        > 0.8
    )


def test_tree_settings_resolve_aliases_and_reject_unsupported_or_invalid_params():
    assert TreeSettings.from_names({"iterations": 5, "max_bin": 32}) == TreeSettings(
        n_trees=5, max_bins=32
    )
    assert TreeSettings.from_names({"preset": "tuned", "n_trees": 50}) == replace(
        PRESETS["tuned"], n_trees=50
    )
    for params in ({"reg_lambda": 10}, {"learning_rate": 0}, {"patience": 0}):
        with pytest.raises(SettingsError):
            TreeSettings.from_names(params)


def _correlates_with_screen_time(scores: pd.DataFrame, tables_dir: str) -> bool:
    joined = scores.merge(stored(tables_dir, "survey_test"), on="id").dropna(
        subset=DAILY
    )
    return joined.prediction.rank().corr(joined[DAILY].rank()) > 0.5


def test_reloaded_models_give_same_scores_in_batch_and_streaming(
    spark, small, tmp_path
):
    scores = local(
        training.score_saved_models(
            spark, small, str(tmp_path), recipe=quick(training.SELECTED_RECIPE)
        )
    )
    assert len(scores) == 5 * len(
        stored(small, "survey_test")
    ) and scores.prediction.equals(scores.fitted_prediction)
    assert all(
        _correlates_with_screen_time(fold_scores, small)
        for _, fold_scores in scores.groupby("fold")
    )

    (run_dir,) = (tmp_path / "runs").iterdir()
    expected = [
        (id, 5, mean, mean)
        for id, mean in scores.groupby("id").prediction.mean().items()
    ]
    for _ in range(2):
        assert_rows_equal(
            streams.stream_scoring(spark, small, str(tmp_path), run_id=run_dir.name),
            expected,
        )
