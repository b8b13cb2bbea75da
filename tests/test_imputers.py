from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from gapfold.errors import DataError, StorageError
from gapfold.functions.patterns import field_bits
from gapfold.models.fold_imputers import FoldImputers
from gapfold.models.folds import Dataset, FitKey, Folds
from gapfold.models.imputer_runs import ImputerRun
from gapfold.models.recipes import CrossValidation
from gapfold.phone_use import CORE_COLUMNS, DAILY, LABEL, SPEC
from gapfold.plans import features, imputation, training
from gapfold.sources.tables import Tables
from gapfold.sources.workspace import Workspace
from tests.support import (
    SMALL_TREE_SETTINGS,
    assert_rows_equal,
    local,
    pairwise_auc,
    stored,
)

pytestmark = pytest.mark.slow

RECONSTRUCTION_COLUMNS = [f"recon_{name}" for name in CORE_COLUMNS]


@pytest.fixture(scope="module")
def exported(spark, small, tmp_path_factory):
    workspace = Workspace(spark, str(tmp_path_factory.mktemp("latents")))
    return workspace, local(imputation.export_latents(spark, small, workspace.folder))


def test_masked_cell_imputation_beats_median_baseline(spark, small):
    cells_pdf = local(imputation.reconstruct_core_fields(spark, small))
    train_pdf = stored(small, "survey_train").set_index("id")
    assert (
        len(cells_pdf) == 3 * train_pdf[list(CORE_COLUMNS)].notna().sum().sum()
        and cells_pdf.gate_passed.all()
    )
    assert np.isfinite(cells_pdf.y_pred).equals(cells_pdf.hidden)
    assert cells_pdf.groupby(["id", "repeat_no"]).hidden.sum().between(1, 3).all()
    fold_by_id = cells_pdf.groupby("id").fold.first()
    for (fold, field), group in cells_pdf.groupby(["fold", "field"]):
        assert list(group.y_true) == list(train_pdf[field][group.id])
        assert list(group.median_baseline.unique()) == [
            pytest.approx(
                train_pdf[field][fold_by_id.index[fold_by_id != fold]].median()
            )
        ]
    for _, group in cells_pdf[cells_pdf.hidden].groupby("field"):
        assert ((group.y_pred - group.y_true) ** 2).mean() < (
            (group.median_baseline - group.y_true) ** 2
        ).mean()


def test_latents_cover_every_id_and_reconstruct_leading_fields(small, exported):
    _, latents_pdf = exported
    train_pdf = latents_pdf[latents_pdf.split == "train"]
    test_pdf = latents_pdf[latents_pdf.split == "test"]
    assert sorted(train_pdf.id) == sorted(stored(small, "survey_train").id) and set(
        train_pdf.n_encoders
    ) == {1}
    assert sorted(test_pdf.id) == sorted(stored(small, "survey_test").id) and set(
        test_pdf.n_encoders
    ) == {5}
    assert (
        np.isfinite(latents_pdf[RECONSTRUCTION_COLUMNS]).all().all()
        and test_pdf.encoder_fold.isna().all()
    )
    assert (
        np.stack(test_pdf.latent)[:, 0].std()
        > 0.8 * np.stack(train_pdf.latent)[:, 0].std()
        > 0
    )
    joined_pdf = train_pdf.merge(stored(small, "survey_train"), on="id")
    assert all(
        0.5 < joined_pdf[name].corr(joined_pdf[f"recon_{name}"]) < 0.999
        for name in SPEC.leading
    )


def test_latent_dimensions_are_aligned_across_folds(exported):
    encoded_pdf = local(
        exported[0].output("latents").current().read("test_by_fold")
    ).sort_values("id")
    latents_by_fold = np.stack(
        [np.stack(group.latent) for _, group in encoded_pdf.groupby("encoder_fold")]
    )
    for latent in latents_by_fold.transpose(2, 0, 1):
        assert (
            np.corrcoef(latent).min() > 0.9
            and latent.mean(axis=0).std() > 0.95 * latent.std(axis=1).mean()
        )


def test_latents_are_published_once(spark, small, exported):
    workspace, latents_pdf = exported
    version = workspace.output("latents").current()
    assert version.manifest["n_rows"] == latents_pdf.split.value_counts().to_dict()
    assert (
        version.read("test_by_fold").count() == 5 * version.manifest["n_rows"]["test"]
    )
    with pytest.raises(StorageError, match="already exists"):
        imputation.export_latents(spark, small, workspace.folder)


def test_masked_values_and_labels_do_not_leak_into_reconstruction(
    spark, small, exported
):
    imputer = FoldImputers.load(ImputerRun(exported[0], "encoder").models).by_fit[
        FitKey(42, 0)
    ]
    original_df = Tables(spark, small).train.withColumn(
        "hidden", F.lit(field_bits(CORE_COLUMNS)[DAILY])
    )
    modified_df = original_df.withColumns({DAILY: F.lit(1000.0), LABEL: F.lit(0)})
    output_columns = ["id", "latent", *RECONSTRUCTION_COLUMNS]
    expected_df, actual_df = (
        imputer.reconstruct(df, "hidden").select(*output_columns)
        for df in (original_df, modified_df)
    )
    assert_rows_equal(actual_df, expected_df)


def test_cross_validation_rejects_imputers_fitted_on_different_folds(
    spark, small, exported
):
    tables = Tables(spark, small)
    imputers = FoldImputers.load(ImputerRun(exported[0], "encoder").models)
    mismatched_folds = Folds(
        tables.train,
        tables.classifier_folds().withColumn("fold", 4 - F.col("fold")),
        SPEC,
        [42],
        5,
    )
    with pytest.raises(DataError, match="leak"):
        CrossValidation(
            mismatched_folds, tables.test, training.IMPUTED_RECIPE, imputers
        )


def test_encoders_failing_quality_gate_return_rows_but_are_not_published(
    spark, odd, tmp_path
):
    workspace = Workspace(spark, str(tmp_path))
    tables = Tables(spark, odd)
    result_pdf = local(imputation.export_latents(spark, odd, workspace.folder))
    assert (
        np.isfinite(np.stack(result_pdf.latent)).all()
        and workspace.output("latents").latest() is None
    )
    dataset = Dataset.of(SPEC, tables.train, tables.test)
    folds = Folds(tables.train, tables.classifier_folds(), SPEC, [42], 5)
    with pytest.raises(StorageError, match="gate"):
        ImputerRun(workspace, "encoder").export_latents(
            dataset, folds, workspace.output("latents")
        )
    with pytest.raises(StorageError, match="gate"):
        training.train_oof_imputed(spark, odd, workspace.folder, imputer_run="encoder")
    options = {
        "imputer_run": "encoder",
        "recipe": replace(training.MASKED_RECIPE, trees=SMALL_TREE_SETTINGS),
    }
    result_pdf = local(
        training.train_on_stored_imputer(spark, odd, workspace.folder, **options)
    )
    assert (
        result_pdf.prediction.notna().equals(result_pdf.variant == "baseline")
        and result_pdf.variant.nunique() == 4
    )
    assert (
        result_pdf.oof_auc.notna().equals(result_pdf.prediction.notna())
        and not (result_pdf.promoted | result_pdf.gate_passed).any()
    )


@pytest.mark.parametrize(
    "options, folds",
    [({"only_fold": 3}, {3}), ({"sample_rows": 1_500}, {0, 1, 2, 3, 4})],
)
def test_training_rejects_single_fold_and_sampled_imputer_runs(
    spark, small, tmp_path, options, folds
):
    cells_df = imputation.reconstruct_core_fields(
        spark, small, str(tmp_path), run_id="trial", **options
    )
    assert set(local(cells_df).fold) == folds
    for job in (training.train_oof_imputed, training.train_on_stored_imputer):
        with pytest.raises(StorageError, match="smoke run or a probe"):
            job(spark, small, str(tmp_path), imputer_run="trial")


def test_all_variants_train_on_the_folds_of_one_stored_imputer(
    spark, small, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        "gapfold.models.imputer_runs.run_decisions",
        lambda _: spark.sql("SELECT true AS run_passed"),
    )
    options = {
        "recipe": replace(training.MASKED_RECIPE, trees=SMALL_TREE_SETTINGS, n_folds=2),
        "latent_size": 3,
        "code_version": "abc",
    }
    oof_pdf = local(
        training.train_on_stored_imputer(spark, small, str(tmp_path), **options)
    )
    assert (
        len(oof_pdf) == 4 * len(stored(small, "survey_train"))
        and oof_pdf.groupby("id").fold.nunique().max() == 1
    )
    for _, group in oof_pdf.groupby("variant"):
        assert (
            0.85
            < group.oof_auc.iloc[0]
            == pytest.approx(pairwise_auc(group[LABEL], group.prediction))
        )
    assert (
        oof_pdf.oof_auc.nunique() == 4
        and not oof_pdf.promoted[oof_pdf.variant == "baseline"].any()
    )

    workspace = Workspace(spark, str(tmp_path))
    runs = workspace.summary().collect()
    n_features = sorted(
        workspace.output("runs", run.run_id).current().manifest["n_features"]
        for run in runs
    )
    assert n_features == [34, 37, 39, 44] and {run.git_sha for run in runs} == {"abc"}
    assert [path.name for path in tmp_path.glob("imputers/*/models/v*")] == ["v000001"]
    with pytest.raises(StorageError, match="other folds"):
        training.train_oof_imputed(spark, small, str(tmp_path), imputer_run="imputer")


def test_workspace_latents_and_cells_can_be_used_as_job_input(spark, small, exported):
    workspace = exported[0]
    input_tables = Tables(spark, small)
    workspace.output("tables").publish(
        {"survey_train": input_tables.train, "survey_test": input_tables.test}
    )
    recipe = replace(training.RAW_RECIPE, trees=SMALL_TREE_SETTINGS, n_folds=2)
    result_df = training.train_oof_latent(
        spark, workspace.folder, workspace.folder, recipe=recipe, strict=True
    )
    assert (
        result_df.count()
        == features.join_latent_features(spark, workspace.folder, strict=True).count()
    )
    stored_metrics_df = (
        ImputerRun(workspace, "encoder").evaluation.current().read("field_metrics")
    )
    assert_rows_equal(
        imputation.field_metrics(spark, workspace.folder), stored_metrics_df
    )
