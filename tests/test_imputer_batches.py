"""Test that imputers on large tables are fitted in batches and match the row-level aggregates."""

import numpy as np
import pytest

from gapfold.models import imputer_fitting
from gapfold.models.fold_imputers import FoldImputers
from gapfold.models.folds import Folds
from gapfold.models.imputer import DesignLayout, ImputerSettings
from gapfold.operators.cell_masks import CellMasker
from gapfold.sources.workspace import Workspace
from gapfold.spec import TableSpec

CORE = ("spend", "visits")
MASKER = CellMasker(CORE, {0b01: 3, 0b10: 1, 0: 1}, seed=1)


@pytest.mark.parametrize("n_categories", [0, 2])
def test_batched_sums_match_row_level_sums(spark, n_categories):
    design = DesignLayout(CORE, ["age", "visits", "spend"], n_categories)
    settings = ImputerSettings(delta=0.7)
    numeric_exprs = {
        name: f"IF(id % {modulus} = 0, NULL, sin(id * {modulus}))"
        for name, modulus in zip(design.numeric, (5, 7, 11))
    }
    level_exprs = [
        f"{design.n_dense} + id % 2",
        f"{design.n_dense + 2} + id % (2 + id % 3)",
    ][:n_categories]
    df = spark.range(900, numPartitions=2).selectExpr(
        "id",
        "int(id % 3) AS fit_no",
        "id % 10 = 1 AS holdout",
        *[
            f"{expr} AS {prefix}{name}"
            for name, expr in numeric_exprs.items()
            for prefix in ("", "_z_")
        ],
        f"CAST(array({', '.join(level_exprs)}) AS array<int>) AS _level_slots",
    )
    weights = {
        fit_no: np.random.default_rng(fit_no).normal(
            size=(2, design.n_dense + 4 + fit_no)
        )
        for fit_no in (0, 2)
    }
    optimizer_classes = imputer_fitting._Descent, imputer_fitting._BatchedDescent
    unbatched, batched = (
        optimizer_cls(df, design, MASKER, settings)
        for optimizer_cls in optimizer_classes
    )
    assert np.allclose(batched.curvatures(3), unbatched.curvatures(3))
    actual = batched.measure(weights, 2)
    expected = unbatched.measure(weights, 2)
    assert actual.keys() == expected.keys() and all(
        np.allclose(actual[fit_no], expected[fit_no]) for fit_no in weights
    )


@pytest.mark.slow
def test_large_table_is_fitted_without_exploding_a_row_per_cell(spark, monkeypatch):
    monkeypatch.setattr(
        imputer_fitting._Descent,
        "_hidden_cells",
        lambda *_: pytest.fail("a row was made per cell"),
    )
    spec = TableSpec("outcome", CORE, ("plan",), core=CORE, leading=CORE)
    ids_df = spark.range(60_000, numPartitions=2)
    df = ids_df.selectExpr(
        "id",
        "sin(id) AS visits",
        "2 * sin(id) AS spend",
        "'free' AS plan",
        "0 AS outcome",
    )
    folds = Folds(
        df,
        ids_df.selectExpr("id", "1 AS random_state", "int(id % 2) AS fold"),
        spec,
        [1],
        2,
    )
    imputers = FoldImputers.fit(
        Workspace(spark).output("imputers"),
        folds,
        MASKER,
        ImputerSettings(max_rounds=2),
    )
    assert (
        imputers.out_of_fold(folds.rows)
        .selectExpr("avg(abs(recon_spend - spend))")
        .first()[0]
        < 0.1
    )


def test_masks_are_sampled_without_sorting_an_array_per_row(spark):
    df = spark.range(400).selectExpr(
        "id", "int(id % 2) AS repeat_no", "1D AS spend", "nullif(id % 3, 0) AS visits"
    )
    masks_df = MASKER.hide(df, "training")
    assert "sort_array" not in masks_df._jdf.queryExecution().optimizedPlan().toString()
    assert {(row.bits, row.hidden) for row in masks_df.collect()} == {
        (2, 2),
        (3, 1),
        (3, 2),
        (3, 3),
    }
