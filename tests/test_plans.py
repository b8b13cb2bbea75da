"""Tests for physical plan properties that affect scalability, and for recovery from executor loss."""

import json
import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from gapfold.operators.auc import roc_auc
from gapfold.operators.features import derive_features
from gapfold.phone_use import SPEC
from gapfold.plans import (
    blending,
    encoding,
    fold_metrics,
    imputation,
    missingness,
    run_checks,
    run_metrics,
    splits,
)
from gapfold.runtime import materialized, get_shared_dir
from gapfold.sources import deliveries
from gapfold.sources.tables import Tables
from gapfold.sources.workspace import Workspace
from tests.support import assert_rows_equal, settings


def get_formatted_plan(df) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def test_feature_derivation_does_not_shuffle(spark, tiny):
    assert "Exchange" not in get_formatted_plan(
        derive_features(Tables(spark, tiny).train, SPEC)
    )


def test_metric_scans_use_predicate_pushdown_and_column_pruning(spark, tiny):
    plan = get_formatted_plan(run_metrics.log_loss(spark, tiny))
    assert (
        "EqualTo(split,oof)" in plan
        and "ReadSchema: struct<id:bigint,addicted_label:int>" in plan
    )


@pytest.mark.parametrize(
    "job",
    [
        blending.prediction_correlation,
        encoding.exact_value_encode,
        fold_metrics.run_scorecard,
        fold_metrics.rank_candidates,
        imputation.field_metrics,
        missingness.mask_augment_weighted,
        missingness.eligible_sources,
        run_checks.id_set_diff,
        splits.stratified_holdout,
    ],
)
def test_jobs_avoid_cross_joins_and_python_udfs(spark, tiny, job):
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython|InPandas|InArrow",
        get_formatted_plan(job(spark, tiny)),
    )


def test_intermediate_tables_are_written_to_configured_checkpoint_dir(spark, tmp_path):
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}):
        get_shared_dir(spark)
        with settings(spark, {"spark.checkpoint.dir": str(tmp_path)}):
            assert all(
                str(tmp_path) in path
                for path in materialized(spark.range(3)).inputFiles()
            )


def _simulate_shuffle_output_loss(spark) -> None:
    """Unregister the first and third map outputs of every shuffle to simulate executor loss."""
    tracker = spark._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker()
    shuffles = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava(
        tracker.shuffleStatuses()
    )
    for shuffle_id, status in list(shuffles.items()):
        for map_index, map_status in list(enumerate(status.mapStatuses()))[:3:2]:
            if map_status is not None:
                tracker.unregisterMapOutput(
                    shuffle_id, map_index, map_status.location()
                )


def test_results_are_unchanged_after_shuffle_output_loss(spark, odd, as_if_large):
    ids = spark.range(20000, numPartitions=5)
    scores = ids.selectExpr(
        "id % 3 = 0 AS run", "id % 2 AS label", "sin(id) AS prediction"
    )
    results = [
        roc_auc(scores, ["run"]),
        blending.percentile_ranks(spark, odd),
        fold_metrics.seed_stability(spark, odd),
        missingness.mask_augment(spark, odd),
    ]
    rows_before_loss = [result.collect() for result in results]
    _simulate_shuffle_output_loss(spark)
    for result, expected in zip(results, rows_before_loss):
        assert_rows_equal(result, expected)


def test_scorecard_joins_labels_once(spark, tiny):
    assert (
        get_formatted_plan(fold_metrics.run_scorecard(spark, tiny)).count(
            "survey_train.parquet"
        )
        == 1
    )


def _count_operators(df) -> int:
    return len(re.findall(r"^\(\d+\) ", get_formatted_plan(df), re.MULTILINE))


def test_workspace_plan_size_is_independent_of_run_count(spark, tmp_path):
    def build_run_predictions(n_runs: int):
        folder = tmp_path / f"project {n_runs}"
        Workspace(spark, str(folder)).output("tables").publish({})
        for run in range(n_runs):
            for version, status in enumerate(
                ["completed", "completed", None] if run == 0 else ["completed"], start=1
            ):
                (
                    oof_dir := folder
                    / "runs"
                    / f"run +{run}"
                    / f"v{version:06d}"
                    / "oof"
                ).mkdir(parents=True)
                pq.write_table(
                    pa.table({"id": [run], "prediction": [version / 10]}),
                    oof_dir / "part.parquet",
                )
                if status:
                    (oof_dir.parent / "manifest.json").write_text(
                        json.dumps({"status": status})
                    )
        return Tables(spark, str(folder))["run_predictions"]

    small_df = build_run_predictions(2)
    large_df = build_run_predictions(500)
    assert_rows_equal(
        small_df, [("run +0", "oof", 0, None, 0.2), ("run +1", "oof", 1, None, 0.1)]
    )
    assert (
        _count_operators(small_df.select("id"))
        == _count_operators(large_df.select("id"))
        and large_df.count() == 500
    )


def test_delivery_folders_are_read_in_single_scan(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(deliveries, "materialized", lambda df: df)
    for number in range(500):
        (tmp_path / f"wave {number}").mkdir()
        (tmp_path / f"wave {number}" / "test.csv").write_text(f"id\n{number}")
    small_df, large_df = (
        deliveries.read_delivery_folders(
            spark, {number: str(tmp_path / f"wave {number}") for number in range(size)}
        )
        for size in (2, 500)
    )
    assert _count_operators(small_df) == _count_operators(large_df)
    assert_rows_equal(
        large_df.where("line_no = 2"),
        [(number, "test.csv", 2, str(number)) for number in range(500)],
    )
