import numpy as np
import pytest
from pyspark.sql import functions as F

from gapfold.errors import DataError, SettingsError
from gapfold.operators import scaling
from gapfold.operators.reconstruction import (
    ReconstructionGate,
    field_metrics,
    impute_missing,
    run_decisions,
    with_encoder_means,
)
from gapfold.operators.vocabularies import (
    VocabularyEncoder,
    fit_vocabularies,
    vocabulary_sizes,
)
from gapfold.phone_use import AGE, CORE_COLUMNS, DAILY, GENDER, LABEL, SPEC
from gapfold.plans import encoding
from gapfold.sources.tables import Tables
from tests.support import assert_rows_equal, create_df, local


@pytest.mark.parametrize("n_rows", [None, 5])
def test_tokenizes_missing_unseen_and_known_values(spark, n_rows):
    train_df = create_df(
        spark, "fold int, x double", [(1, 1.0), (1, 1.0), (1, None), (1, 2.0), (0, 3.0)]
    )
    vocabularies = fit_vocabularies(train_df, {"x": "x"}, n_folds=2, n_rows=n_rows)
    rows = [(0, 0, 1.0), (1, 0, None), (2, 0, 3.0), (3, 0, 2.0), (4, 1, 3.0)]
    df = create_df(spark, "id int, fold int, x double", rows)
    assert_rows_equal(
        VocabularyEncoder(vocabularies, {"x": "x"}).tokens(df).select("id", "x_token"),
        enumerate([2, 0, 1, 3, 2]),
    )
    assert_rows_equal(
        vocabulary_sizes(vocabularies).select("fold", "size"), [(0, 4), (1, 3)]
    )


def test_standardizer_does_not_leak_validation_rows(spark, tiny):
    train_df = Tables(spark, tiny).train_with_folds()
    perturbed_df = train_df.withColumn(
        DAILY, F.when(F.col("fold") == 2, 1e9).otherwise(F.col(DAILY))
    )
    before, after = (
        scaling.fit_standardizer(df, [DAILY], 5).filter("fold = 2")
        for df in (train_df, perturbed_df)
    )
    assert_rows_equal(after, before)


def test_z_scores_round_trip_to_original_values(spark, tiny):
    train_df = Tables(spark, tiny).train_with_folds()
    scaled_df = scaling.with_moments(
        train_df.dropna(subset=DAILY),
        scaling.compute_fold_moments(train_df, CORE_COLUMNS, 5),
        CORE_COLUMNS,
    )
    restored_df = scaled_df.selectExpr(
        "id", scaling.in_original_units(scaling.z_score_sql(DAILY), DAILY)
    )
    assert_rows_equal(restored_df, scaled_df.select("id", DAILY))


@pytest.mark.parametrize("column", ["id", LABEL, "entertainment_hours"])
def test_imputer_inputs_must_be_raw_features(spark, tiny, column):
    with pytest.raises(SettingsError):
        encoding.encode_model_inputs(spark, tiny, columns=[AGE, GENDER, column])


@pytest.mark.parametrize("tables", ["small", "odd"])
def test_approx_statistics_are_within_error_bounds(spark, request, tables):
    folder = request.getfixturevalue(tables)
    train_pdf = local(Tables(spark, folder).train_with_folds())
    approx_stats = encoding.approx_fold_statistics(spark, folder).collect()
    assert len(approx_stats) == 5 * len(SPEC.numeric)
    for fold, feature, n_observed, median, n_distinct in approx_stats:
        values = train_pdf[feature][train_pdf.fold != fold].dropna()
        assert n_observed == len(values)
        assert abs(n_distinct - values.nunique()) <= max(1, 0.05 * values.nunique())
        assert (
            median is None
            if values.empty
            else max((values < median).mean(), (values > median).mean()) <= 0.505
        )


def test_reconstruction_gate_passes_signal_and_rejects_noise(spark):
    rng = np.random.default_rng(0)
    cells = [
        (
            run_id,
            id % 5,
            id,
            field,
            y_true,
            y_true + rng.normal(0, 0.05) if run_id == "signal" else rng.normal(),
            0.0,
        )
        for run_id in ("signal", "noise")
        for field in CORE_COLUMNS
        for id, y_true in enumerate(rng.normal(size=200))
    ]
    schema = "run_id string, fold int, id bigint, field string, y_true double, y_pred double, median_baseline double"
    field_decisions_df = ReconstructionGate().decide(
        field_metrics(create_df(spark, schema, cells), CORE_COLUMNS, 5), SPEC
    )
    run_decisions_df = run_decisions(field_decisions_df).select(
        "run_id", "run_passed", F.size("passing_fields"), F.size("reasons")
    )
    assert_rows_equal(
        run_decisions_df, [("signal", True, 5, 0), ("noise", False, 0, 5)]
    )


def test_rejects_column_name_collisions(spark):
    df = create_df(spark, "id int, x double, recon_x double, imputed_x double", [])
    with pytest.raises(DataError):
        impute_missing(df, ["x"])
    with pytest.raises(DataError):
        with_encoder_means(df, df, ["recon_x"])
