"""Tests for cross-fold alignment of numeric and categorical latent features, and for shared imputer lookups."""

import numpy as np
import pandas as pd
import pytest

from gapfold.models.fold_imputers import FoldImputers
from gapfold.models.folds import Folds
from gapfold.models.imputer import ImputerSettings
from gapfold.models.latents import align_axes, compute_principal_axes
from gapfold.operators.cell_masks import CellMasker
from gapfold.operators.lookups import BROADCAST_SETTING
from gapfold.operators.reshape import union_all, with_sql
from gapfold.sources.workspace import Workspace
from gapfold.spec import TableSpec
from gapfold.streaming.arrivals import append_to_table
from tests.support import assert_rows_equal, create_df, local, settings

SPEC = TableSpec(
    "outcome",
    ("spend", "visits"),
    ("shop", "plan"),
    core=("spend",),
    leading=("spend",),
)
N_LATENTS = 3
SAME_SLOTS = np.array([[slot] * 4 for slot in range(4)])


def times(matrices):
    return lambda directions: [
        vectors @ matrix for vectors, matrix in zip(directions, matrices)
    ]


def test_aligns_components_with_equal_variance():
    rng = np.random.default_rng(0)
    matrices = [np.cov(rng.normal(5, [2, 2, 2, 0.3], (2_000, 4)).T) for _ in range(4)]
    fold_axes = compute_principal_axes(times(matrices), [4] * 4, 3)
    assert min(np.diag(axes @ fold_axes[0].T).min() for axes in fold_axes) < 0.9
    for axes, unrotated in zip(align_axes(fold_axes, SAME_SLOTS, 3), fold_axes):
        assert np.diag(
            axes @ fold_axes[0].T
        ).min() > 0.99 and axes.T @ axes == pytest.approx(unrotated.T @ unrotated)


def test_folds_select_same_component_when_tied_at_cutoff():
    rng = np.random.default_rng(0)
    matrices = [np.cov(rng.normal(0, [3, 1, 1, 1], (5_000, 4)).T) for _ in range(4)]
    fold_axes = compute_principal_axes(times(matrices), [4] * 4, 2)
    assert min(abs(axes[1] @ fold_axes[0][1]) for axes in fold_axes) < 0.9
    for axes, matrix in zip(align_axes(fold_axes, SAME_SLOTS, 2), matrices):
        assert len(axes) == 2 and np.diag(axes @ fold_axes[0].T).min() > 0.99
        assert (
            np.trace(axes @ matrix @ axes.T)
            > 0.98 * np.linalg.eigvalsh(matrix)[-2:].sum()
        )


def test_principal_axes_handle_high_dimensional_and_zero_variance_matrices():
    basis = np.linalg.qr(np.random.default_rng(1).normal(size=(400, 400))).Q
    matrix = basis.T @ np.diag(1 / np.arange(1, 401)) @ basis
    axes, zero_variance_axes = compute_principal_axes(
        times([matrix, np.zeros((6, 6))]), [400, 6], 5
    )
    # The sixth component has 5/6 of the fifth's variance, which is close enough to count as a tie.
    assert np.abs(axes @ basis[:6].T) == pytest.approx(np.eye(6), abs=1e-3)
    assert zero_variance_axes @ zero_variance_axes.T == pytest.approx(np.eye(5))


@pytest.fixture(scope="module")
def folds(spark):
    """Build folds that index the frequent shops differently, as each rare shop occurs in one fold and sorts first."""
    ids = spark.range(3_000, numPartitions=1)
    shop = "CASE WHEN id < 400 THEN string(id) WHEN pmod(hash(id, 1), 2) = 0 THEN 'north' ELSE 'south' END AS shop"
    base_df = ids.selectExpr(
        "id", shop, "pmod(hash(id), 100) / 10 AS visits", "0 AS outcome"
    )
    df = base_df.selectExpr(
        "*",
        "IF(pmod(hash(id, 2), 2) = 0, 'gold', NULL) AS plan",
        "visits + id % 7 / 9 AS spend",
    )
    return Folds(
        df,
        ids.selectExpr("id", "1 AS random_state", "int(id % 3 = 0) AS fold"),
        SPEC,
        [1],
        2,
    )


@pytest.fixture(scope="module")
def imputers(spark, folds):
    masker = CellMasker(SPEC.core, {0: 1}, seed=1)
    config = ImputerSettings(max_rounds=1, latent_size=N_LATENTS)
    return FoldImputers.fit(Workspace(spark).output("imputers"), folds, masker, config)


@pytest.mark.slow
def test_latents_match_pca_of_numeric_and_one_hot_features(folds, imputers):
    for fit, imputer in imputers.by_fit.items():
        pdf = local(imputer.reconstruct(folds.training(fit)))
        numeric = pdf[list(SPEC.numeric)]
        one_hot = pd.get_dummies(pdf[list(SPEC.categorical)], dummy_na=True)
        inputs = np.hstack([numeric / numeric.std(ddof=0), one_hot.astype(float)])
        left_vectors, singular_values, _ = np.linalg.svd(
            inputs - inputs.mean(axis=0), full_matrices=False
        )
        expected = (left_vectors * singular_values)[:, :N_LATENTS]
        actual = np.stack(pdf.latent)
        assert np.abs(actual @ actual.T - expected @ expected.T).max() < 0.01


@pytest.mark.slow
def test_latents_are_consistent_across_folds_and_separate_categories(folds, imputers):
    pdf = local(
        imputers.by_every_fold(folds.rows.where("id >= 400").drop("fold"))
    ).sort_values("id")
    first, second = (np.stack(group.latent) for _, group in pdf.groupby("fold"))
    assert np.diag(np.corrcoef(first.T, second.T), N_LATENTS).min() > 0.99
    design = np.column_stack([np.ones(len(first)), (first + second) / 2])
    first_fold = pdf[pdf.fold == 0]
    for is_level in (first_fold.shop == "north", first_fold.plan.isna()):
        assert (
            (design @ np.linalg.lstsq(design, is_level.astype(float))[0] > 0.5)
            == is_level
        ).all()


@pytest.mark.slow
def test_imputers_share_one_join_per_categorical_column_and_support_streaming(
    spark, imputers, tmp_path
):
    shops = ["north", "3", "4", "never seen", "", None]
    schema = "id bigint, spend double, visits double, shop string, plan string"
    records = [(id, None, 1.0, shop, "gold") for id, shop in enumerate(shops)]
    create_df(spark, schema, records).write.parquet(str(tmp_path / "rows"))
    df, stream_df = (
        reader.schema(schema).parquet(str(tmp_path / "rows"))
        for reader in (spark.read, spark.readStream)
    )
    fold_dfs = [
        with_sql(model.reconstruct(df), {"fold": str(fit.fold)})
        for fit, model in imputers.by_fit.items()
    ]
    expected = union_all(fold_dfs).collect()
    batch_result = imputers.by_every_fold(df)
    assert_rows_equal(batch_result, expected)
    assert (
        batch_result._jdf.queryExecution()
        .optimizedPlan()
        .toString()
        .count("Join LeftOuter")
        == 2
    )
    with settings(spark, {BROADCAST_SETTING: "0"}):
        stream_result = imputers.by_every_fold(stream_df)
    assert_rows_equal(
        append_to_table(stream_result, str(tmp_path / "streamed")), expected
    )
