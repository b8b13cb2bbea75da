"""Test paired AUCs and their standard errors against a brute-force pairwise comparison matrix."""

import numpy as np
import pytest

from gapfold.errors import SettingsError
from gapfold.operators.significance import GainRule, compute_paired_aucs
from tests.support import assert_rows_equal, create_df

SCHEMA = "name string, id bigint, label int, prediction double, baseline double"


def compute_pairwise_auc_stats(labels, predictions, baseline) -> tuple:
    def comparison_matrix(scores):
        return (1 + np.sign(scores[labels == 1, None] - scores[labels == 0])) / 2

    def standard_error(matrix) -> float:
        return float(
            sum(
                matrix.mean(axis).var(ddof=1) / matrix.shape[1 - axis]
                for axis in (0, 1)
            )
            ** 0.5
        )

    model_matrix = comparison_matrix(predictions)
    baseline_matrix = comparison_matrix(baseline)
    return (
        len(labels),
        model_matrix.mean(),
        standard_error(model_matrix),
        baseline_matrix.mean(),
        (model_matrix - baseline_matrix).mean(),
        standard_error(model_matrix - baseline_matrix),
    )


def test_standard_errors_match_brute_force_and_require_two_rows_per_class(
    spark, as_if_large
):
    rng = np.random.default_rng(1)
    labels = rng.integers(0, 2, 400)
    baseline = labels + rng.normal(size=400)
    scores = {
        "alike": baseline + rng.normal(size=400) / 10,
        "hot score": np.where(np.arange(400) % 3, baseline.round(1), 0.0),
        "constant": np.zeros(400),
        "same": baseline,
    }
    rows = [
        (name, *row)
        for name, predictions in scores.items()
        for row in zip(
            range(400), labels.tolist(), predictions.tolist(), baseline.tolist()
        )
    ]
    edge_case_rows = [
        ("one class", 1, 1, 0.2, 0.1),
        ("one pair", 1, 1, 0.9, 0.5),
        ("one pair", 2, 0, 0.1, 0.5),
    ]
    expected = {
        name: compute_pairwise_auc_stats(labels, predictions, baseline)
        for name, predictions in scores.items()
    }
    assert expected["alike"][-1] < expected["alike"][2] / 5
    expected |= {
        "one class": (1, None, None, None, None, None),
        "one pair": (2, 1.0, None, 0.5, 0.5, None),
    }
    actual_df = compute_paired_aucs(
        create_df(spark, SCHEMA, rows + edge_case_rows), ["name"]
    )
    assert_rows_equal(actual_df, [(name, *stats) for name, stats in expected.items()])


def test_empty_input_returns_no_groups(spark):
    assert compute_paired_aucs(create_df(spark, SCHEMA, []), ["name"]).collect() == []


def test_gain_rule_advances_only_large_and_significant_gains(spark):
    cases = [
        (0.0003, 0.00015, "advance"),
        (0.0003, 0.00016, "confirm"),
        (0.5, None, "confirm"),
        (0.00015, 0.0, "confirm"),
        (0.00014, 0.0, "stop"),
        (None, None, "stop"),
    ]
    gains_df = create_df(
        spark, "gain double, gain_error double", [case[:2] for case in cases]
    )
    assert_rows_equal(gains_df.withColumn("decision", GainRule().decision()), cases)
    with pytest.raises(SettingsError):
        GainRule(confidence=1)
