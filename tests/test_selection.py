"""Tests for hyperparameter search, ablations, feature importance and the token classifier."""

import math
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from gapfold.models.token_classifier import TokenSettings
from gapfold.models.trees import TreeSettings
from gapfold.operators import importance
from gapfold.plans import training
from gapfold.sources.workspace import Workspace
from tests.support import (
    assert_balanced_folds,
    assert_valid_run,
    create_df,
    local,
    stored,
)

SINGLE_TREE_SETTINGS = TreeSettings(n_trees=1, depth=3)


def test_each_variant_permutes_only_its_own_column(spark, monkeypatch):
    monkeypatch.setattr(importance, "ROWS_PER_RING", 40)
    values = [(id, None if id % 7 == 0 else float(id), str(id)) for id in range(200)]
    df = create_df(spark, "id bigint, a double, b string", values)
    original = local(df)
    variants = local(
        importance.build_permuted_variants(df, ["a", "b"], repeats=2, seed=1)
    ).sort_values("id")
    assert variants.groupby(["variant", "repeat_no"]).ngroups == 5
    for (variant, _), permuted in variants.groupby(["variant", "repeat_no"]):
        for col_index, col_name in enumerate("ab"):
            values = permuted[col_name].reset_index(drop=True)
            assert values.sort_values(ignore_index=True).equals(
                original[col_name].sort_values(ignore_index=True)
            )
            assert values.equals(original[col_name]) == (col_index != variant)


@pytest.mark.slow
def test_token_classifier_meets_minimum_auc(spark, small, tmp_path):
    rows = local(training.classify_exact_values(spark, small, str(tmp_path)))
    auc = assert_valid_run(rows, small, min_auc=0.75)
    assert_balanced_folds(rows[rows.split == "oof"], 5)
    assert set(rows.gate_passed) == {auc >= 0.968}
    (run_dir,) = (tmp_path / "runs").iterdir()
    history = local(
        Workspace(spark, str(tmp_path))
        .output("runs", run_dir.name)
        .current()
        .read("history")
    )
    selected = history[history.selected].sort_values("fold")
    assert list(selected.holdout_auc) == list(history.groupby("fold").holdout_auc.max())


@pytest.mark.slow
def test_only_fold_setting_scores_a_single_fold(spark, odd):
    settings = TokenSettings(only_fold=1, lengths=(2,), unlabelled_values=True)
    rows = local(training.classify_exact_values(spark, odd, settings=settings))
    assert (
        set(rows.fold.dropna()) == {1}
        and rows.prediction.between(0, 1).all()
        and not rows.gate_passed.any()
    )
