import random
import re
from collections import Counter

import numpy as np
import pytest

from gapfold.llm import jobs
from gapfold.llm.isolation_forest import IsolationForest
from gapfold.llm.quality import (
    STATISTICS,
    ForestSettings,
    QualityFilter,
    calibrate_threshold,
    compute_training_statistics,
    compute_quality_statistics,
)
from gapfold.operators.lookups import BROADCAST_SETTING
from tests.llm.corpus import (
    WORD_PATTERN,
    assert_colliding_columns_preserved,
    documents,
    generate_text,
    with_edge_case_rows,
)
from tests.support import assert_rows_equal, create_df, settings, read_parquet_rows

LABELS_SCHEMA = "doc_id bigint, quality int"


def compute_reference_statistics(text):
    words = WORD_PATTERN.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    base_failed = len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        base_failed,
    )


def test_statistics_and_base_rules_match_brute_force(spark):
    phrase = generate_text(15, 1)
    long_text = generate_text(150_000, 2)
    boundary_cases = [
        generate_text(19, 3),
        generate_text(20, 3),
        f"{phrase} {generate_text(70, 4)} {phrase}",
        f"{phrase} {generate_text(69, 4)} {phrase}",
    ]
    rows = with_edge_case_rows(
        [
            phrase,
            phrase,
            "x " * 8,
            "x " * 9,
            f"{long_text}\n{long_text[:200]} <#>",
            *boundary_cases,
        ]
    )
    stats_df = compute_quality_statistics(documents(spark, rows))
    labels_df = create_df(spark, LABELS_SCHEMA, [(None, 1), (4, None), (6, 0), (6, 1)])
    actual = QualityFilter.fit(stats_df, labels_df).judge(stats_df).collect()
    columns = ["doc_id", *STATISTICS[:5], "base_failed"]
    assert_rows_equal(
        [[row[name] for name in columns] for row in actual],
        [(i, *compute_reference_statistics(text)) for i, text in rows],
    )
    assert all(row.kept != row.base_failed for row in actual)
    assert_colliding_columns_preserved(actual)


def test_outliers_have_high_anomaly_scores():
    points = np.random.default_rng(0).normal(size=(500, 3))
    inlier_score, outlier_score = IsolationForest.fit(
        points, 100, 256, seed=1
    ).anomaly_scores(np.array([[0, 0, 0], [5, -5, 5]]))
    assert inlier_score < 0.45 and outlier_score > 0.7


def test_detects_outlier_on_zero_variance_feature():
    points = np.column_stack(
        [np.random.default_rng(0).normal(0, 0.02, 500), np.zeros(500)]
    )
    forest = IsolationForest.fit(points, 50, 32, seed=1, resolution=0.1)
    inlier_score, near_inlier_score, outlier_score = forest.anomaly_scores(
        np.array([[0, 0], [0, 0.01], [0, 1]])
    )
    assert inlier_score < near_inlier_score < 0.6 and outlier_score > 0.8


def test_identical_points_have_neutral_anomaly_scores():
    points = np.ones((10, 2))
    assert IsolationForest.fit(points, 5, 8, seed=1).anomaly_scores(
        points
    ) == pytest.approx(0.5)


@pytest.mark.parametrize(
    "tallies, threshold",
    [
        ([(0.4, 10, 1), (0.5, 3, 0), (0.7, 1, 5)], 0.6),
        ([(0.4, 5, 0), (0.6, 2, 2), (0.8, 0, 5)], 0.7),
        ([(0.4, 5, 1), (0.8, 5, 0)], 0.9),
        ([(0.4, 5, 0)], 0.75),
        ([], 0.75),
    ],
)
def test_calibrated_threshold_minimizes_misclassified_rows(tallies, threshold):
    assert calibrate_threshold(tallies, default=0.75) == pytest.approx(threshold)


def test_empty_input_returns_no_rows(spark):
    docs_df = documents(spark, [])
    assert (
        QualityFilter.fit(
            compute_quality_statistics(docs_df), create_df(spark, LABELS_SCHEMA, [])
        )
        .keep(docs_df)
        .collect()
        == []
    )


def test_training_set_has_all_labeled_docs_and_unlabeled_sample_with_or_without_broadcast(
    spark,
):
    docs_df = documents(
        spark,
        [(doc_id, generate_text(25, doc_id)) for doc_id in range(400)]
        + [(None, "x"), (400, None)],
    )
    labels_df = create_df(
        spark,
        LABELS_SCHEMA,
        [(doc_id, doc_id % 2) for doc_id in range(371, 401)] * 2
        + [(None, 1), (5, None)],
    )
    forest_settings = ForestSettings(sample_rows=40)
    training_rows = compute_training_statistics(
        docs_df, labels_df, forest_settings
    ).collect()
    ids = [row.doc_id for row in training_rows]
    assert set(range(371, 401)) <= set(ids) and 45 < len(set(ids)) == len(ids) < 95
    with settings(spark, {BROADCAST_SETTING: "0"}):
        assert_rows_equal(
            compute_training_statistics(docs_df, labels_df, forest_settings),
            training_rows,
        )


def test_forest_rejects_held_out_low_quality_docs_that_pass_base_rules(spark, data_dir):
    dataset_dir = data_dir / "sf0.1"
    stats_df = (
        compute_quality_statistics(jobs.read_table(spark, dataset_dir, "documents"))
        .drop("text")
        .cache()
    )
    labels_df = jobs.read_table(spark, dataset_dir, "labels")
    quality_filter = QualityFilter.fit(stats_df, labels_df.filter("doc_id % 2 = 0"))
    predictions_df = quality_filter.judge(stats_df).filter("NOT base_failed")
    held_out_df = predictions_df.join(labels_df.filter("doc_id % 2 = 1"), "doc_id")
    keep_rate_by_label = dict(
        held_out_df.selectExpr("quality", "int(kept)")
        .groupBy("quality")
        .avg("kept")
        .collect()
    )
    stats_df.unpersist()
    assert keep_rate_by_label[1] > 0.99 and keep_rate_by_label[0] < 0.05

    duplicate_lines = "\n".join(
        random.Random(1).choices(generate_text(12, 5).split(), k=200)
    )
    prediction = quality_filter.judge(
        compute_quality_statistics(documents(spark, [(1, duplicate_lines)]))
    ).first()
    assert (prediction.n_dup_lines, prediction.base_failed, prediction.kept) == (
        188,
        False,
        False,
    )


def test_job_matches_brute_force(spark, tiny):
    result_df = jobs.quality_verdicts(spark, tiny).select(
        "doc_id", *STATISTICS[:5], "base_failed"
    )
    assert_rows_equal(
        result_df,
        [
            (row["doc_id"], *compute_reference_statistics(row["text"]))
            for row in read_parquet_rows(tiny, "documents")
        ],
    )
