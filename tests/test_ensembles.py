"""Tests for multi-run blends: forward selection against a brute-force reference, and the published output."""

import numpy as np
import pytest

from gapfold.errors import StorageError
from gapfold.operators.ensembles import (
    SelectionRound,
    select_best_members,
    filter_complete_runs,
    forward_selection,
)
from gapfold.plans import blending
from gapfold.sources.workspace import Workspace
from tests.support import assert_rows_equal, create_df, local, pairwise_auc, stored

SCHEMA = "run_id string, id bigint, label int, prediction double"


def test_forward_selection_adds_best_run_and_breaks_ties_by_name(spark, as_if_large):
    rng = np.random.default_rng(2)
    labels = rng.integers(0, 2, 200)
    noise_levels = {"good": 1.0, "other": 1.5, "poor": 4.0}
    runs = {
        name: (1 / (1 + np.exp(rng.normal(0.5 - labels, noise)))).round(2)
        for name, noise in noise_levels.items()
    }
    runs["good again"] = runs["good"]
    expected, score_sum = [], np.zeros(200)
    for size in (1, 2, 3):
        aucs = {
            name: pairwise_auc(labels, ((score_sum + runs[name]) / size).tolist())
            for name in sorted(runs)
        }
        expected.append(SelectionRound(*max(aucs.items(), key=lambda item: item[1])))
        score_sum += runs[expected[-1].run_id]
    assert [selection.run_id for selection in expected] == ["good", "other", "good"]
    rows = [
        (name, *row)
        for name, scores in runs.items()
        for row in zip(range(200), labels.tolist(), scores.tolist())
    ]
    assert forward_selection(create_df(spark, SCHEMA, rows), n_rounds=3) == expected


def test_forward_selection_returns_no_rounds_for_single_class(spark):
    assert (
        forward_selection(
            create_df(spark, SCHEMA, [("run", 1, 1, 0.5), ("run", 2, 1, 0.7)]),
            n_rounds=2,
        )
        == []
    )


def test_best_members_end_at_first_max_auc_even_after_a_drop():
    assert select_best_members(
        [
            SelectionRound("a", 0.8),
            SelectionRound("b", 0.7),
            SelectionRound("a", 0.9),
            SelectionRound("c", 0.9),
        ]
    ) == ["a", "b", "a"]


def test_keeps_only_runs_with_valid_probability_for_every_expected_id(spark):
    scores = {
        "whole": [(1, 0.0), (2, 1.0), (2, 1.0), (9, 7.0)],
        "repeated": [(1, 0.5), (1, 0.5)],
        "not a number": [(1, 0.5), (2, float("nan"))],
        "out of range": [(1, 0.5), (2, 1.5)],
    }
    rows = [
        (run_id, "oof", *row) for run_id, run_rows in scores.items() for row in run_rows
    ]
    predictions_df = create_df(
        spark, "run_id string, split string, id bigint, prediction double", rows
    )
    complete_df = filter_complete_runs(
        predictions_df,
        create_df(spark, "split string, id bigint", [("oof", 1), ("oof", 2)]),
    )
    assert_rows_equal(
        complete_df.select("run_id", "id", "prediction"),
        [("whole", 1, 0.0), ("whole", 2, 1.0)],
    )


def test_blend_is_published_as_run_reproducible_from_manifest(spark, small, tmp_path):
    blend_pdf = local(
        blending.blend_many_runs(spark, small, str(tmp_path), n_rounds=2)
    ).set_index(["split", "id"])
    workspace = Workspace(spark, str(tmp_path))
    (entry,) = workspace.summary().collect()
    result = workspace.output("runs", entry.run_id).current()
    assert (
        entry.oof_auc
        == local(result.read("rounds")).auc.max()
        == blend_pdf.oof_auc.iloc[0]
    )

    weights = dict(
        zip(
            result.manifest["source_runs"],
            map(float, result.manifest["blend_weights"].split(",")),
        )
    )
    source_predictions = (
        stored(small, "run_predictions")
        .groupby(["run_id", "split", "id"])
        .prediction.first()
    )
    expected = sum(
        weight * source_predictions[run_id].reindex(blend_pdf.index)
        for run_id, weight in weights.items()
    )
    assert list(blend_pdf.prediction) == pytest.approx(list(expected))
    with pytest.raises(StorageError, match="force"):
        blending.blend_many_runs(spark, small, str(tmp_path), n_rounds=2)
