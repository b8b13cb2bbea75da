"""Tests for correlating and blending runs without shuffling one row per (candidate, id) pair."""

import random
from itertools import combinations

import pandas as pd
import pytest

from gapfold.operators import partners
from gapfold.operators.auc import estimate_auc_with_error_bound
from gapfold.runtime import materialized
from tests.support import assert_rows_equal, create_df, pairwise_auc


def run_and_count_shuffled_rows(spark, job_group: str, action) -> tuple:
    """Run ``action`` and return its result and the number of shuffle records its stages wrote."""
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()
    sc.setJobGroup(job_group, job_group)
    try:
        result = action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    status_store = sc._jsc.sc().statusStore()
    attempts = [
        status_store.lastStageAttempt(stage_id)
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    ]
    return result, sum(attempt.shuffleWriteRecords() for attempt in attempts)


def test_exact_auc_is_within_error_bound_of_estimate(spark):
    rng = random.Random(2)
    scores = [
        rng.choice([0.0, 1.0, 7.0, 0.5, 0.5 + rng.random() / 1e5, rng.random()])
        for _ in range(400)
    ]
    rows = [(rng.randint(0, 1), score) for score in scores]
    estimates = estimate_auc_with_error_bound(
        create_df(spark, "label int, prediction double", rows),
        [],
        ["true", "prediction < 0.9"],
    ).collect()
    for estimate, subset in zip(
        sorted(estimates), [rows, [row for row in rows if row[1] < 0.9]]
    ):
        assert 0 < abs(estimate.auc - pairwise_auc(*zip(*subset))) <= estimate.error


@pytest.mark.parametrize("digits", [1, 9])
def test_fold_weights_match_full_grid_search_on_other_folds(spark, digits):
    rng = random.Random(digits)

    def random_score(label: int) -> float:
        return round(0.3 * label + 0.7 * rng.random(), digits)

    rows = [
        (run, id, id % 3, id % 2, random_score(id % 2), random_score(id % 2))
        for run in range(2)
        for id in range(90)
    ]
    pairs_df = create_df(
        spark,
        "run_no bigint, id bigint, fold int, label int, leader double, own double",
        rows,
    )

    def find_best_weight(run: int, fold: int) -> float:
        labels, leader_scores, candidate_scores = zip(
            *[row[3:] for row in rows if row[0] == run and row[2] != fold]
        )
        weights = [step / 20 for step in range(21)]
        return max(
            weights,
            key=lambda w: pairwise_auc(
                labels,
                [w * a + (1 - w) * b for a, b in zip(leader_scores, candidate_scores)],
            ),
        )

    expected = [
        (run, [find_best_weight(run, fold) for fold in range(3)]) for run in range(2)
    ]
    assert_rows_equal(
        partners._select_fold_weights(pairs_df, n_folds=3, steps=20), expected
    )
