"""Tests that no stage of per-fold AUC shuffles all rows into the session's fixed number of partitions."""

import re

import pytest

from gapfold.operators import predictions
from gapfold.operators.auc import roc_auc
from gapfold.operators.reshape import summarize_partial
from tests.support import assert_rows_equal


def _get_shuffle_partition_counts(column, df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return {
        int(count)
        for count in re.findall(rf"partitioning\(.*\b{column}#.*, (\d+)\)", plan)
    }


@pytest.mark.parametrize("score", ["sin(id)", "double(id % 3)"])
def test_score_aggregation_and_sort_use_same_partition_count(spark, score):
    columns = ["id % 2 AS fold", "int(id % 5 < 2) AS label", f"{score} AS prediction"]
    df = spark.range(900, numPartitions=5).selectExpr(*columns)
    auc_df = roc_auc(df, ["fold"], n_tasks=11)
    assert _get_shuffle_partition_counts("prediction", auc_df) == {11}
    assert_rows_equal(auc_df, roc_auc(df, ["fold"]).collect())


def test_deduplication_partition_count_scales_with_row_count(spark, monkeypatch):
    monkeypatch.setattr(predictions, "ROWS_PER_TASK", 100)
    df = spark.range(2000, numPartitions=4).selectExpr(
        "id % 1000 AS id", "0.5D AS prediction"
    )
    repartitioned_df = predictions._repartition_by_id(df, ["id"])
    assert _get_shuffle_partition_counts("id", repartitioned_df) == {20}
    assert_rows_equal(repartitioned_df.distinct(), [(id, 0.5) for id in range(1000)])


def test_hot_key_is_aggregated_across_multiple_tasks(spark):
    partial_counts_df = summarize_partial(
        spark.range(900, numPartitions=9).selectExpr("1 AS key"),
        ["key"],
        3,
        n="count(*)",
    )
    assert_rows_equal(partial_counts_df, [(1, 300)] * 3)
