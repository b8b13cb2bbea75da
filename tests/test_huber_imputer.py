"""Tests for fitting imputers with the Huber loss."""

from dataclasses import replace

import numpy as np
import pytest

from gapfold.errors import SettingsError
from gapfold.models.fold_imputers import FoldImputers
from gapfold.models.folds import Folds
from gapfold.models.imputer import DesignLayout, ImputerSettings
from gapfold.models.imputer_fitting import FitHistory, _Descent
from gapfold.models.imputer_runs import ImputerRun
from gapfold.operators.cell_masks import CellMasker
from gapfold.phone_use import CORE_COLUMNS
from gapfold.plans import imputation, splits
from gapfold.sources.tables import Tables
from gapfold.sources.workspace import Workspace
from gapfold.spec import TableSpec
from tests.support import assert_rows_equal, local, collect_plan_metrics

SPEC = TableSpec(
    "outcome", ("spend", "visits"), ("plan",), core=("spend",), leading=("spend",)
)
TRUE_SPEND_EXPR = "2 * visits + IF(plan = 'gold', 3, 0)"


def huber_loss(errors):
    return np.where(np.abs(errors) <= 1, errors**2 / 2, np.abs(errors) - 0.5)


@pytest.mark.slow
def test_huber_fit_is_robust_to_outliers_that_bias_ridge_regression(spark):
    ids_df = spark.range(4_000, numPartitions=1)
    customers_df = ids_df.selectExpr(
        "id",
        "pmod(hash(id), 100) / 10 AS visits",
        "IF(id % 3 = 0, 'gold', 'free') AS plan",
    )
    df = customers_df.selectExpr(
        "*", f"{TRUE_SPEND_EXPR} + IF(id % 19 = 0, 60, 0) AS spend", "0 AS outcome"
    )
    folds = Folds(
        df,
        ids_df.selectExpr("id", "1 AS random_state", "int(id % 2) AS fold"),
        SPEC,
        [1],
        2,
    )

    def compute_mae(delta: float) -> float:
        settings = ImputerSettings(delta=delta, max_rounds=12, patience=12, ridge=1.0)
        masker = CellMasker(SPEC.core, patterns={0: 1}, seed=1)
        imputers = FoldImputers.fit(
            Workspace(spark).output("imputers"), folds, masker, settings
        )
        return (
            imputers.out_of_fold(folds.rows)
            .selectExpr(f"avg(abs(recon_spend - ({TRUE_SPEND_EXPR})))")
            .first()[0]
        )

    assert compute_mae(delta=0.5) < 0.8 and compute_mae(delta=1e9) > 2.5


@pytest.mark.slow
def test_best_round_is_selected_and_beats_median_baseline(spark, small, tmp_path):
    settings = ImputerSettings(max_rounds=12, patience=2, masks_per_row=1)
    reports = imputation.fit_huber_imputer(
        spark, small, str(tmp_path), settings=settings
    ).collect()
    run = ImputerRun(Workspace(spark, str(tmp_path)), "imputer")
    losses_pdf = local(run.approved_models().read("losses"))
    train_pdf = local(Tables(spark, small).train_with_folds())
    split_sizes_df = (
        splits.random_holdout(spark, small)
        .groupBy("fold")
        .pivot("holdout", [False, True])
        .count()
    )
    assert_rows_equal([report[:3] for report in reports], split_sizes_df)
    for report in reports:
        loss_curve = report.holdout_curve
        assert report.best_round == loss_curve.index(min(loss_curve)) + 1 and len(
            loss_curve
        ) == min(12, report.best_round + 2)
        assert (
            list(
                losses_pdf[losses_pdf.fold == report.fold]
                .sort_values("round")
                .holdout_loss
            )
            == loss_curve
        )
        fit_pdf, valid_pdf = (
            train_pdf[(train_pdf.fold == report.fold) == is_validation][
                list(CORE_COLUMNS)
            ]
            for is_validation in (False, True)
        )
        errors = ((valid_pdf - fit_pdf.median()) / fit_pdf.std(ddof=0)).stack()
        assert (report.n_cells, report.median_loss) == (
            len(errors),
            pytest.approx(huber_loss(errors).mean()),
        )
        assert report.valid_loss < 0.7 * report.median_loss


def test_gradient_is_aggregated_without_exploding_a_row_per_weight(spark):
    ids = np.arange(600)
    design = DesignLayout(["spend"], ["spend", "visits"], n_categories=1)
    value_exprs = [
        "sin(id) AS spend",
        "sin(id) AS _z_spend",
        "cos(id) AS _z_visits",
        "array(int(5 + id % 2)) _level_slots",
    ]
    df = spark.range(len(ids)).selectExpr(
        "id", "int(id % 1) AS fit_no", "id < 0 AS holdout", *value_exprs
    )
    optimizer = _Descent(
        df,
        design,
        CellMasker(("spend",), {0: 1}, seed=1),
        ImputerSettings(masks_per_row=1),
    )
    weights = {0: np.linspace(-1, 1, 7)[None]}
    design_matrix = np.stack(
        np.broadcast_arrays(1, 0, np.cos(ids), 0, 1, ids % 2 == 0, ids % 2 == 1)
    )
    errors = np.sin(ids) - weights[0][0] @ design_matrix
    neg_gradient, counts, losses = optimizer.measure(weights, 0)[0][:, 0, 0]
    assert neg_gradient == pytest.approx(design_matrix @ errors.clip(-1, 1)) and losses[
        0
    ] == pytest.approx(huber_loss(errors).sum())
    assert list(counts[[0, 5, 6]]) == [600, 300, 300]
    assert max(
        collect_plan_metrics(
            optimizer._slot_sums(weights, 0), "Generate", "numOutputRows"
        )
    ) == 2 * len(ids)


def test_early_stopping_ignores_holdout_improvements_below_tolerance():
    history = FitHistory(np.zeros(1))
    settings = ImputerSettings(patience=2)
    stop_flags = []
    for round_no, loss in enumerate([0.5, 0.4, 0.4 - 1e-13, 0.45], start=1):
        history.record(np.array([round_no]), None, loss)
        stop_flags.append(history.is_over(settings))
    assert (history.best_round, list(history.best_weights), stop_flags) == (
        2,
        [2],
        [False, False, False, True],
    )
    with pytest.raises(SettingsError):
        replace(settings, delta=0.0)
