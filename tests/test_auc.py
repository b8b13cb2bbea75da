import random

import pytest
from pyspark.sql import functions as F

from gapfold.operators.auc import (
    _ranged_tallies,
    _count_wins_within_ranges,
    approximate_auc,
    roc_auc,
    compute_sliced_auc,
    subset,
)
from gapfold.plans import run_metrics
from tests.support import assert_rows_equal, create_df, pairwise_auc, settings

SCHEMA = "run string, id bigint, label int, prediction double"


def _make_groups():
    rng = random.Random(3)

    def make_group(size, score_fn):
        labels = [rng.randint(0, 1) for _ in range(size)]
        return [(label, score_fn(label)) for label in labels]

    return {
        "hot": make_group(900, lambda label: rng.gauss(label, 1)),
        "mostly tied": make_group(
            400, lambda label: rng.choice([0.5] * 6 + [0.1, 0.4 + label / 2])
        ),
        "all tied": make_group(200, lambda label: 0.3),
        "crowded": make_group(
            200, lambda label: 0.5 + 1e-12 * (label + rng.random() * 2)
        ),
        "signed zeros": [(1, -0.0), (0, 0.0), (1, 0.0), (0, -0.0)],
        "perfect": [(0, 0.1), (0, 0.2), (1, 0.8), (1, 0.9)],
        "one class": [(1, 0.2), (1, 0.3)],
        "one row": [(0, 0.2)],
        "nan": [(0, 0.1), (1, float("nan"))],
        "infinite": [(0, float("-inf")), (1, 0.4)],
    }


GROUPS = _make_groups()
ROWS = [
    (run, id, label, score)
    for run, rows in GROUPS.items()
    for id, (label, score) in enumerate(rows)
]
EXPECTED = {
    run: (len(rows), sum(label for label, _ in rows), pairwise_auc(*zip(*rows)))
    for run, rows in GROUPS.items()
}


@pytest.mark.parametrize("partitions", [1, 8, 61])
def test_exact_auc_matches_pairwise_auc(spark, as_if_large, partitions):
    with settings(spark, {"spark.sql.shuffle.partitions": str(partitions)}):
        assert_rows_equal(
            roc_auc(create_df(spark, SCHEMA, ROWS), ["run"]),
            [(run, *values) for run, values in EXPECTED.items()],
        )


def test_ungrouped_auc_handles_populated_and_empty_input(spark):
    df = create_df(spark, SCHEMA, ROWS)
    assert_rows_equal(roc_auc(df.filter("run = 'hot'"), []), [EXPECTED["hot"]])
    assert_rows_equal(roc_auc(df.filter("id < 0"), []), [(0, 0, None)])


def test_downstream_filter_does_not_change_auc(spark, as_if_large):
    auc_df = roc_auc(create_df(spark, SCHEMA, ROWS), ["run"])
    assert_rows_equal(
        auc_df.filter(F.col("run") == "mostly tied").drop("run"),
        [EXPECTED["mostly tied"]],
    )


def test_sliced_auc_supports_overlapping_slices(spark):
    df = create_df(spark, SCHEMA, ROWS).filter("run = 'hot'")
    auc_df = compute_sliced_auc(
        [], (df, {"parity": "id % 2", "early": subset("id < 100")})
    )
    hot_rows = GROUPS["hot"]
    expected = [
        ("parity", 0, hot_rows[0::2]),
        ("parity", 1, hot_rows[1::2]),
        ("early", 0, hot_rows[:100]),
    ]
    assert_rows_equal(
        auc_df.select("slicing", "slice", "auc"),
        [(*key, pairwise_auc(*zip(*slice_rows))) for *key, slice_rows in expected],
    )


def test_approximate_auc_is_within_tolerance_even_when_bins_are_too_coarse(spark):
    for run, n, n_positive, auc in approximate_auc(
        create_df(spark, SCHEMA, ROWS), ["run"]
    ).collect():
        assert (n, n_positive, auc) == pytest.approx(EXPECTED[run], abs=0.001)


def test_approx_run_auc_matches_exact_summary(spark, small, odd):
    for folder in (small, odd):
        exact_aucs = {
            row.run_id: row.auc
            for row in run_metrics.run_auc_summary(spark, folder).collect()
        }
        approx_aucs = {
            row.run_id: row.auc
            for row in run_metrics.approx_run_auc(spark, folder).collect()
        }
        assert approx_aucs == pytest.approx(exact_aucs, abs=0.001)


def test_n_tasks_balances_sort_partitions_without_changing_results(spark):
    expected = [(run, *values) for run, values in EXPECTED.items()]
    assert_rows_equal(
        roc_auc(create_df(spark, SCHEMA, ROWS), ["run"], n_tasks=13), expected
    )
    scores_df = spark.range(13_000).selectExpr(
        "id % 2 AS label", "sin(id) AS prediction"
    )
    partition_sizes = (
        _ranged_tallies(scores_df, [], n_tasks=13)
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    )
    assert (
        len(partition_sizes) == 13 and max(size for _, size in partition_sizes) < 1_500
    )


def test_pair_counts_of_tied_rows_do_not_overflow_int64(spark):
    n_tied = 4_000_000_000
    schema = "range int, prediction double, positives bigint, negatives bigint"
    counts_df = create_df(
        spark, schema, [(0, 0.1, 0, n_tied), (0, 0.2, 1, 1), (0, 0.3, n_tied, 0)]
    )
    assert (
        _count_wins_within_ranges(counts_df, []).first().half_wins
        == 2 * n_tied * (n_tied + 1) + 2 * n_tied + 1
    )
