"""Tests for partitioning and shuffling of fold predictions."""

from datetime import datetime

from pyspark.sql import functions as F

from gapfold.operators import predictions
from gapfold.operators.predictions import LatestWrites
from gapfold.runtime import materialized
from tests.support import collect_plan_metrics


def make_fold_predictions(ids):
    """Return materialized validation predictions for one run with two seeds and five folds."""
    seed_expr = "explode(array(1, 2)) AS random_state"
    df = ids.selectExpr(
        "'run' AS run_id", seed_expr, "int(id % 5) AS fold", "'valid' AS split", "id"
    )
    scores = df.selectExpr("*", "random_state / 4 AS prediction")
    return materialized(scores.withColumn("written_at", F.lit(datetime(2025, 1, 1))))


def make_labels(ids):
    return ids.selectExpr("id", "int(id % 2) AS label")


def get_shuffle_record_counts(df) -> list[int]:
    return sorted(collect_plan_metrics(df, "Exchange", "shuffleRecordsWritten"))


def test_partition_size_stays_bounded_as_predictions_grow(spark, monkeypatch):
    monkeypatch.setattr(predictions, "ROWS_PER_TASK", 400, raising=False)
    for n_ids in (2_000, 8_000):
        scored = LatestWrites(make_fold_predictions(spark.range(n_ids))).scored(
            make_labels(spark.range(n_ids))
        )
        partition_sizes = [
            n_rows
            for _, n_rows in scored.groupBy(F.spark_partition_id()).count().collect()
        ]
        assert sum(partition_sizes) == 2 * n_ids and max(partition_sizes) < 600


def test_heavily_duplicated_rows_are_deduplicated_before_shuffle(spark):
    df = make_fold_predictions(
        spark.range(5_000).selectExpr("IF(id < 100, id, 0) AS id")
    )
    scored = LatestWrites(df).scored(make_labels(spark.range(100)))
    assert scored.count() == 200 and max(get_shuffle_record_counts(scored)) < 1_000


def test_deduplication_label_join_and_seed_averaging_share_one_shuffle(
    spark, as_if_large
):
    ids = spark.range(1_000)
    scored = LatestWrites(make_fold_predictions(ids)).scored(make_labels(ids))
    assert (
        sum(get_shuffle_record_counts(predictions.with_mean_rows(scored)))
        < 2_000 + 1_000 + 100
    )


def test_folds_are_averaged_in_one_shuffle(spark, as_if_large):
    ids = spark.range(1_000)
    averaged = predictions._average_per_id(
        LatestWrites(make_fold_predictions(ids))
    ).join(make_labels(ids), "id", "left")
    assert sum(get_shuffle_record_counts(averaged)) < 2_000 + 1_000 + 100
    assert averaged.filter("prediction = 0.375 AND models = 2").count() == 1_000


def test_seeds_are_averaged_without_collecting_lists(spark):
    ids = spark.range(100)
    df = predictions.with_mean_rows(
        LatestWrites(make_fold_predictions(ids)).scored(make_labels(ids))
    )
    counts = df.groupBy("random_state", "prediction").count().collect()
    assert set(map(tuple, counts)) == {
        (1, 0.25, 100),
        (2, 0.5, 100),
        (None, 0.375, 100),
    }
    assert collect_plan_metrics(df, "ObjectHashAggregate", "numOutputRows") == []


def test_sort_task_count_scales_with_prediction_count(spark, monkeypatch):
    assert LatestWrites(make_fold_predictions(spark.range(8_000))).n_tasks is None
    monkeypatch.setattr(predictions, "ROWS_PER_TASK", 400)
    assert [
        LatestWrites(make_fold_predictions(spark.range(n_ids))).n_tasks
        for n_ids in (2_000, 8_000)
    ] == [10, 40]
