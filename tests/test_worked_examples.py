"""Test jobs against hand-calculated expected values on a six-row dataset.

IDs 0 to 5 have labels 0, 1, 0, 1, 0, 1 and folds 0, 0, 1, 1, 2, 2. Daily hours are missing for IDs 4 and 5.
"""

import json
import math
from datetime import timedelta

import pytest

from gapfold.phone_use import (
    BASELINE_RUN_ID,
    CORE_COLUMNS,
    DAILY,
    IMPUTER_RUN_ID,
    LABEL,
    BEST_RUN_ID,
    BLEND_PARTNER_RUN_ID,
    SOCIAL,
)
from gapfold.plans import (
    blending,
    deliveries,
    encoding,
    features,
    fold_metrics,
    fold_runs,
    imputation,
    ledger,
    missingness,
    run_checks,
    run_metrics,
    splits,
)
from tests.odd_tables import START
from tests.support import assert_rows_equal, write_tables

# Scores indexed by ID. Their AUCs are 1, 1/2, 8/9 (misranks fold 2) and 7/9 (separates only fold 2).
PERFECT_SCORES = [0.1, 0.9, 0.2, 0.8, 0.3, 0.7]
CONSTANT_SCORES = [0.5] * 6
MIXED_SCORES = [0.1, 0.9, 0.2, 0.8, 0.7, 0.3]
LAST_FOLD_SCORES = [0.5, 0.5, 0.5, 0.5, 0.1, 0.9]

TEST_IDS = range(10, 15)
_CORE_ONES = dict.fromkeys(CORE_COLUMNS, 1.0)


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a job on the six training rows plus any given tables.

    Of the five test rows, one is missing daily hours and another is missing every feature.
    """
    daily_hours = [1.0, 5.0, 2.0, 6.0, None, math.nan]
    base_tables = {
        "survey_train": [
            _CORE_ONES | {"id": id, LABEL: id % 2, DAILY: hours}
            for id, hours in enumerate(daily_hours)
        ],
        "survey_test": [
            *[_CORE_ONES | {"id": id} for id in (10, 11, 12)],
            _CORE_ONES | {"id": 13, DAILY: None},
            {"id": 14},
        ],
        "fold_assignments": [("classifier", 42, id, id // 2) for id in range(6)],
    }
    return lambda job, **tables: job(
        spark, write_tables(tmp_path, **base_tables | tables)
    )


def make_averaged_predictions(**runs):
    return [
        (run_id, "oof", id, id % 2, score)
        for run_id, scores in runs.items()
        for id, score in enumerate(scores)
    ]


def by_fold(seed=42, **runs):
    return [
        (run_id, seed, id // 2, "valid", id, score, START)
        for run_id, _, id, _, score in make_averaged_predictions(**runs)
    ]


def manifests(**runs):
    return [
        (run_id, json.dumps({"status": "completed"} | fields))
        for run_id, fields in runs.items()
    ]


def test_challenger_promotion_requires_three_improved_folds_and_full_coverage(run):
    predictions = by_fold(
        **{BASELINE_RUN_ID: CONSTANT_SCORES},
        better=PERFECT_SCORES,
        two=MIXED_SCORES,
        partial=PERFECT_SCORES[:4],
        final=PERFECT_SCORES,
    )
    slugs = dict.fromkeys(["better", "two", "partial"], {"slug": "a-dev"}) | {
        "final": {"slug": "a-final"}
    }
    assert_rows_equal(
        run(
            fold_metrics.challenger_promotion,
            fold_predictions=predictions,
            run_manifests=manifests(**slugs),
        ),
        [
            ("better", 1.0, 0.5, 0.5, 0.5, 3, True),
            ("two", 1.0, 7 / 18, 0.5, -0.5, 2, False),
            ("partial", 4 / 6, 0.5, 0.5, None, 2, False),
        ],
    )


def test_classification_gate_applies_mode_specific_checks(run):
    predictions = make_averaged_predictions(
        good=PERFECT_SCORES,
        short=PERFECT_SCORES[:5],
        probe=PERFECT_SCORES[:2],
        weak=MIXED_SCORES,
        smoke=PERFECT_SCORES,
    )
    manifest_rows = manifests(
        good={"n_splits": 5},
        short={"n_splits": 4},
        probe={"only_fold": 0},
        weak={},
        smoke={"slug": "a-smoke"},
    )
    assert_rows_equal(
        run(
            run_metrics.classification_gate,
            run_predictions=predictions,
            run_manifests=manifest_rows,
        ),
        [
            ("good", "full", 1.0, 1.0, [], True),
            ("short", "full", 5 / 6, 1.0, ["coverage", "folds"], False),
            ("probe", "probe", 2 / 6, 1.0, [], True),
            ("weak", "full", 1.0, 8 / 9, ["auc", "folds"], False),
            ("smoke", "smoke", 1.0, 1.0, ["smoke"], False),
        ],
    )


def test_resume_plan_keeps_only_completed_folds_with_valid_predictions(run):
    test_rows = [
        ("r", 42, fold, "test", id, 0.5, START)
        for fold in range(3)
        for id in TEST_IDS[fold == 1 :]
    ]
    completed_folds = [f"state42-fold{fold}" for fold in range(4)]
    manifest_rows = manifests(
        r={
            "status": "failed",
            "n_splits": 5,
            "random_states": [42],
            "completed_folds": completed_folds,
        }
    )
    predictions = by_fold(r=[*CONSTANT_SCORES[1:], math.nan]) + test_rows
    assert_rows_equal(
        run(
            fold_runs.resume_plan,
            fold_predictions=predictions,
            run_manifests=manifest_rows,
        ),
        [
            ("r", 42, 0, True, 2, 5, "keep", False),
            ("r", 42, 1, True, 2, 4, "refuse_ids", False),
            ("r", 42, 2, True, 2, 5, "refuse_values", False),
            ("r", 42, 3, True, 0, 0, "refuse_absent", False),
            ("r", 42, 4, False, 0, 0, "train", False),
        ],
    )


def test_score_event_updates_only_earlier_submissions(run):
    first_ts, second_ts, third_ts = (START + timedelta(hours=hour) for hour in range(3))
    events = [
        (1, "r", "built", third_ts, "late.csv", None, None, None),
        (2, "r", "built", first_ts, "a.csv", None, None, "built"),
        (3, "r", "scored", second_ts, None, 0.8, None, ""),
        (4, "r", "built", second_ts, "A.csv", None, None, None),
        (5, "s", "scored", first_ts, None, None, 0.7, "no file"),
        (6, "unknown", "built", first_ts, "a.csv", None, None, None),
    ]
    ledger_rows = [{"run_id": "r", "oof_auc_mean": 0.9}, {"run_id": "s"}]
    assert_rows_equal(
        run(
            ledger.record_submissions,
            ledger_events=events * 2,
            experiment_ledger=ledger_rows,
        ),
        [
            ("r", "a.csv", first_ts, 0.9, 0.8, None, "built"),
            ("r", "A.csv", second_ts, 0.9, None, None, None),
            ("r", "late.csv", third_ts, 0.9, None, None, None),
            ("s", "", first_ts, None, None, 0.7, "no file"),
        ],
    )


def test_top_trials_breaks_ties_by_trial_number_and_excludes_failed_trials(run):
    trials = {
        run_id: {"study": "s", "trial_number": trial_number}
        for trial_number, run_id in enumerate("zbcde")
    }
    trials["b"] |= {"status": "failed"}
    trials["d"] |= {"params": {"depth": 4, "learning_rate": 0.1}}
    predictions = by_fold(
        z=MIXED_SCORES,
        b=PERFECT_SCORES,
        c=MIXED_SCORES,
        d=PERFECT_SCORES,
        e=CONSTANT_SCORES,
    )
    assert_rows_equal(
        run(
            fold_metrics.top_trials,
            fold_predictions=predictions,
            run_manifests=manifests(**trials),
        ),
        [
            ("s", 1, "d", 3, 6, 1.0, 4, 0.1),
            ("s", 2, "z", 0, 6, 8 / 9, None, None),
            ("s", 3, "c", 2, 6, 8 / 9, None, None),
        ],
    )


def test_candidates_are_ranked_by_auc_of_mean_scores(run):
    predictions = by_fold(
        a=PERFECT_SCORES, b=PERFECT_SCORES, c=[math.nan] * 6
    ) + by_fold(7, a=CONSTANT_SCORES)
    slugs = {
        run_id: {"slug": f"x-candidate{number}"}
        for run_id, number in zip("abc", (3, 2, 1))
    }
    assert_rows_equal(
        run(
            fold_metrics.rank_candidates,
            fold_predictions=predictions,
            run_manifests=manifests(**slugs),
        ),
        [
            ("b", 2, 1.0, 1.0, 0.0, 1, True),
            ("a", 3, 1.0, 0.75, 0.25, 2, False),
            ("c", 1, None, None, None, 3, False),
        ],
    )


def test_fold_auc_stats_uses_sample_stddev_per_seed_and_population_stddev_per_run(run):
    quartiles = (0.0, 0.5, 1.0, 1.0, 1.0)
    assert_rows_equal(
        run(fold_metrics.fold_auc_stats, fold_predictions=by_fold(r=MIXED_SCORES)),
        [
            ("r", "42", 3, 2 / 3, math.sqrt(1 / 3), *quartiles),
            ("r", "all", 3, 2 / 3, math.sqrt(2 / 9), *quartiles),
        ],
    )


def test_check_id_order_reports_first_failed_check(run):
    template_ids_by_delivery = [
        ["1", "", "2"],
        ["2", "1"],
        ["1", "02"],
        ["1"],
        ["1", "1", "2"],
        [],
    ]
    lines = [
        (delivery_id, file_name, line_no, text and f"{text},x")
        for delivery_id, template_ids in enumerate(template_ids_by_delivery)
        for file_name, ids in (
            ("test.csv", ["1", "2"]),
            ("sample_submission.csv", template_ids),
        )
        for line_no, text in enumerate(["id", *ids], start=1)
    ]
    assert_rows_equal(
        run(deliveries.check_id_order, delivery_lines=lines),
        [
            (0, 2, 2, "ok", None),
            (1, 2, 2, "id_order", 1),
            (2, 2, 2, "id_set", 2),
            (3, 2, 1, "row_count", 2),
            (4, 2, 3, "duplicate_ids", 2),
            (5, 2, 0, "absent", 1),
        ],
    )


def test_id_set_diff_lists_five_smallest_missing_and_extra_ids(run):
    predictions = make_averaged_predictions(
        whole=CONSTANT_SCORES, off=CONSTANT_SCORES[:4]
    ) * 2 + [("off", "oof", id, 0, 0.5) for id in range(26, 19, -1)]
    diff_df = run(run_checks.id_set_diff, run_predictions=predictions)
    assert_rows_equal(diff_df, [("off", "oof", 2, 7, [4, 5], [20, 21, 22, 23, 24])])


def test_run_compatibility_requires_matching_ids_and_labels_and_finite_scores(run):
    predictions = make_averaged_predictions(
        **{BEST_RUN_ID: PERFECT_SCORES}, same=CONSTANT_SCORES, odd=[math.inf, 0.5, 0.5]
    )
    predictions += [("odd", "oof", 3, 0, 0.5), ("odd", "test", 4, None, 0.5)]
    expected = [("same", 6, 0, 0, 0, 0, True), ("odd", 4, 2, 1, 1, 1, False)]
    assert_rows_equal(
        run(run_checks.run_compatibility, run_predictions=predictions), expected
    )


def test_prediction_correlation_ranks_scores_within_shared_ids(run):
    predictions = make_averaged_predictions(
        a=[1.0, 2.0, 3.0, 4.0],
        b=[1.0, 3.0, 3.0, 9.0],
        c=[3.0, math.nan, 1.0, 2.0],
        d=[5.0],
        smoke=CONSTANT_SCORES,
    )
    predictions += [(run_id, "test", 10, None, 0.5) for run_id in "abcd"]
    assert_rows_equal(
        run(blending.prediction_correlation, run_predictions=predictions),
        [
            ("a", "b", 4, 12 / math.sqrt(5 * 36), 4.5 / math.sqrt(5 * 4.5)),
            ("a", "c", 3, -2 / math.sqrt(14 / 3 * 2), -0.5),
            ("b", "c", 3, -2 / math.sqrt(104 / 3 * 2), -0.5),
            *[(run_id, "d", 1, 0.0, None) for run_id in "abc"],
        ],
    )


def test_blend_grid_selects_smallest_probability_weight_with_best_auc(run):
    last_perfect_step = {"probability": 13, "rank": 16}
    expected = [
        (
            method,
            step,
            step / 20,
            6,
            7 / 9 if step == 0 else 1.0 if step <= last_step else 8 / 9,
            (step, last_step) == (1, 13),
        )
        for method, last_step in last_perfect_step.items()
        for step in range(21)
    ]
    predictions = make_averaged_predictions(
        **{BEST_RUN_ID: MIXED_SCORES, BLEND_PARTNER_RUN_ID: LAST_FOLD_SCORES}
    )
    assert_rows_equal(run(blending.blend_grid, run_predictions=predictions), expected)


def test_fixed_blend_report_includes_component_run_aucs(run):
    report_df = run(
        blending.fixed_blend_report,
        run_predictions=make_averaged_predictions(
            **{BEST_RUN_ID: MIXED_SCORES, BLEND_PARTNER_RUN_ID: LAST_FOLD_SCORES}
        ),
    )
    assert_rows_equal(
        report_df, [(6, 8 / 9, 7 / 9, 1.0, 1.0, -0.16 / math.sqrt(0.58 * 0.32))]
    )


def test_blend_weight_is_selected_without_held_out_fold_labels(run):
    predictions = make_averaged_predictions(
        **{BEST_RUN_ID: MIXED_SCORES},
        last=LAST_FOLD_SCORES,
        perfect=PERFECT_SCORES,
        partial=PERFECT_SCORES[:5],
    )
    assert_rows_equal(
        run(blending.screen_blend_partners, run_predictions=predictions * 2),
        [
            (
                "last",
                7 / 9,
                -0.16 / math.sqrt(0.58 * 0.32),
                [0.05] * 5,
                1 / 9,
                1.0,
                1,
                False,
            ),
            ("perfect", 1.0, 0.42 / 0.58, [0.0] * 5, 1 / 9, 1.0, 1, False),
        ],
    )


def test_accepts_blend_partner_with_high_auc_and_three_improved_folds(run):
    inverted_scores = [1 - score for score in PERFECT_SCORES]
    screened_df = run(
        blending.screen_blend_partners,
        run_predictions=make_averaged_predictions(
            **{BEST_RUN_ID: inverted_scores}, good=PERFECT_SCORES
        ),
    )
    assert_rows_equal(screened_df, [("good", 1.0, -1.0, [0.0] * 5, 1.0, 1.0, 3, True)])


def test_best_run_gets_zero_weight_when_only_held_out_fold_favors_it(run):
    predictions = make_averaged_predictions(
        **{BEST_RUN_ID: LAST_FOLD_SCORES}, mixed=MIXED_SCORES
    )
    screened_df = run(blending.screen_blend_partners, run_predictions=predictions).drop(
        "auc", "pearson"
    )
    assert_rows_equal(
        screened_df,
        [("mixed", [0.35, 0.35, 0.0, 0.35, 0.35], 6 / 9 - 7 / 9, -1.0, 2, False)],
    )


def test_pattern_weighted_auc_excludes_patterns_with_undefined_auc(run):
    predictions = make_averaged_predictions(
        both=MIXED_SCORES, one=MIXED_SCORES[:5], none=MIXED_SCORES[:1]
    )
    weighted_auc_df = run(run_metrics.pattern_weighted_auc, run_predictions=predictions)
    assert_rows_equal(
        weighted_auc_df,
        [("both", 2, 4, 0.75), ("one", 1, 3, 1.0), ("none", 0, 0, None)],
    )


def test_huber_loss_scales_errors_by_training_fold_stddev(run):
    reconstructions = [
        (0, 0, 1.0, 2.0),
        (1, 0, 5.0, 11.0),
        (1, 0, 5.0, 11.0),
        (1, 1, 5.0, math.nan),
    ]
    cells = [
        ("r", 0, id, repeat_no, DAILY, actual, predicted, 4.0, "01111")
        for id, repeat_no, actual, predicted in reconstructions
    ]
    assert_rows_equal(
        run(imputation.masked_huber_loss, reconstruction_cells=cells),
        [("r", 0, 2, (0.125 + 2.5) / 2)],
    )


def test_hide_cells_masks_only_observed_cells(run):
    masks = [(0, DAILY), (1, SOCIAL), (4, DAILY), (99, DAILY)]
    cells = [
        (IMPUTER_RUN_ID, 0, id, 0, field, 1.0, 1.0, 1.0, "01111") for id, field in masks
    ]
    assert_rows_equal(
        run(encoding.hide_cells, reconstruction_cells=cells)
        .filter(f"field = '{DAILY}'")
        .drop("repeat_no", "field"),
        [
            (0, 0, 0.0, False, True, -1.5),
            (1, 0, 0.5, True, False, 0.5),
            (4, 2, 0.0, False, False, 0.0),
        ],
    )


def test_presence_patterns_encode_first_field_as_most_significant_bit(run):
    complete = ("11111", 31, 5, "11111000", 248, 5)
    without_daily = ("01111", 15, 4, "01111000", 120, 4)
    expected = [
        ("train", 0, *complete),
        ("train", 5, *without_daily),
        ("test", 14, "00000", 0, 0, "00000000", 0, 0),
    ]
    assert_rows_equal(
        run(missingness.presence_patterns).filter("id IN (0, 5, 14)"), expected
    )
    assert_rows_equal(run(missingness.pattern_distribution), [("01111", 1, 1, 1.0)])


def test_features_do_not_leak_masked_values(run):
    cells = [
        (IMPUTER_RUN_ID, 0, id, 0, SOCIAL, 1.0, 1.0, 1.0, "11011")
        for id in (1, 1, 4, 99)
    ]
    masked_df = run(features.apply_pattern_mask, reconstruction_cells=cells)
    columns = [
        "id",
        DAILY,
        SOCIAL,
        f"{SOCIAL}_is_missing",
        "missing_count",
        "known_usage_hours",
        "weekend_minus_daily",
    ]
    assert_rows_equal(
        masked_df.select(*columns),
        [(1, 5.0, None, 1, 8, None, -4.0), (4, None, None, 1, 9, None, None)],
    )


def test_fold_agreement_requires_matching_ids_and_fold_numbers(run):
    assignments = [
        (name, 42, id, id // 2) for name in ("classifier", "same") for id in range(6)
    ]
    assignments += [("other", 42, id, 1) for id in range(1, 8)]
    expected = [("same", 42, 6, 0, 0, 0, True), ("other", 42, 2, 3, 1, 2, False)]
    assert_rows_equal(
        run(splits.fold_agreement, fold_assignments=assignments), expected
    )


def test_all_slice_auc_reports_isolate_errors_on_incomplete_rows(run):
    def run_slice_job(job):
        return run(
            job, run_predictions=make_averaged_predictions(mixed=MIXED_SCORES)
        ).drop("run_id")

    incomplete_slices = [("core_incomplete", 2, 0.0), ("top3_incomplete", 2, 0.0)]
    expected_by_completeness = [
        ("overall", 6, 8 / 9),
        ("core_complete", 4, 1.0),
        *incomplete_slices,
    ]
    expected_by_count = [
        *[(count, 0, None) for count in range(4)],
        (4, 2, 0.0),
        (5, 4, 1.0),
    ]
    assert_rows_equal(
        run_slice_job(run_metrics.completeness_slice_auc), expected_by_completeness
    )
    assert_rows_equal(run_slice_job(run_metrics.observed_count_auc), expected_by_count)
    assert_rows_equal(
        run_slice_job(run_metrics.pattern_auc), [("11111", 4, 1.0), ("01111", 2, 0.0)]
    )


def test_rank_blend_averages_tied_ranks_and_weights_partner_run_higher(run):
    predictions = make_averaged_predictions(
        **{
            BEST_RUN_ID: [0.1, 0.5, 0.5, 0.9],
            BLEND_PARTNER_RUN_ID: [4.0, 3.0, 2.0, 1.0, 0.0],
        }
    )
    expected = [
        (0, 0.25, 1.0, 0.7),
        (1, 0.625, 0.75, 0.7),
        (2, 0.625, 0.5, 0.55),
        (3, 1.0, 0.25, 0.55),
    ]
    assert_rows_equal(
        run(blending.rank_blend, run_predictions=predictions).drop("split"), expected
    )
