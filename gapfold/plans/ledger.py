"""Jobs that maintain the experiment summary and the submissions ledger.

These jobs start from the ``experiment_ledger`` table, overlaid with the summary that earlier jobs
published in ``output_dir``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapfold.operators import ledger
from gapfold.operators.auc import roc_auc
from gapfold.operators.lookups import join_lookup
from gapfold.operators.merges import apply_patch
from gapfold.operators.predictions import LatestWrites, get_labelled_oof
from gapfold.operators.reshape import summarize, union_all
from gapfold.operators.scorecards import scorecard
from gapfold.phone_use import SPEC
from gapfold.runtime import checkpoint_df, materialized, run_concurrently
from gapfold.sources.manifests import completed
from gapfold.sources.tables import Tables
from gapfold.sources.workspace import Workspace

_RUN_KEY = ["run_id"]
_LEADERBOARD_COLUMNS = ["public_lb", "private_lb", "notes"]


def conform_ledger(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Migrate the legacy experiment summary to the current 29-column schema, write it as CSV and read it back."""
    version = Workspace(spark, output_dir).output("summary_csv").draft()
    summary = version.write_csv(
        "summary",
        ledger.conform_summary(Tables(spark, tables_dir)["experiment_ledger"]),
    )
    version.commit()
    return summary


def sync_experiment_summary(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    *,
    run_ids: Sequence[str] | None = None,
) -> DataFrame:
    """Upsert completed runs (all, or only ``run_ids``) into the summary, preserving leaderboard scores and notes.

    Unreadable and unfinished runs are skipped. ``action`` indicates whether each row was inserted, updated or kept.
    """
    tables = Tables(spark, tables_dir)
    workspace = Workspace(spark, output_dir)
    run_filter = F.lit(True) if run_ids is None else F.col("run_id").isin(list(run_ids))
    aucs = roc_auc(
        get_labelled_oof(tables["run_predictions"].filter(run_filter), tables.labels()),
        _RUN_KEY,
    )
    runs = (
        completed(tables.manifests())
        .filter(run_filter)
        .join(aucs, _RUN_KEY, "left")
        .withColumnRenamed("auc", "oof_auc")
    )
    merged_summary = materialized(
        ledger.sync_summary(workspace.summary(tables["experiment_ledger"]), runs)
    )
    workspace.publish("summary", merged_summary.drop("action"))
    run_columns = [
        "model",
        "profile",
        "seeds",
        "folds",
        "oof_auc",
        "duration_seconds",
        "git_sha",
        "source_runs",
    ]
    return merged_summary.select(
        "run_id", "action", *run_columns, *_LEADERBOARD_COLUMNS
    )


def record_leaderboard_scores(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Patch leaderboard scores and notes into the summary, updating only the fields each event supplies.

    Score events without a score or with an unknown run id are published as ``rejected_events``.
    """
    tables = Tables(spark, tables_dir)
    workspace = Workspace(spark, output_dir)
    events = tables["ledger_events"]
    summary = workspace.summary(tables["experiment_ledger"])
    score_events = events.filter(ledger.is_score_event())
    event_counts = score_events.groupBy("run_id").agg(
        F.count_distinct("event_id").alias("n_applied")
    )
    score_patch = ledger.build_summary_patch(score_events).select(
        "run_id", *_LEADERBOARD_COLUMNS
    )
    patched_summary, _ = run_concurrently(
        spark,
        lambda: workspace.publish(
            "summary", apply_patch(summary, score_patch, _RUN_KEY)
        ),
        lambda: workspace.publish(
            "rejected_events", ledger.find_rejected_scores(events, summary)
        ),
    )
    return (
        patched_summary.select("run_id", *_LEADERBOARD_COLUMNS)
        .join(event_counts, "run_id", "left")
        .fillna({"n_applied": 0})
    )


def record_submissions(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the submissions ledger, which has one row per export with the scores recorded after it.

    Exported runs are marked in the summary with their latest submission path.
    """
    tables = Tables(spark, tables_dir)
    workspace = Workspace(spark, output_dir)
    events = tables["ledger_events"]
    summary = workspace.summary(tables["experiment_ledger"])
    export_patch = ledger.build_summary_patch(events).select(
        "run_id", "has_submission", "submission_csv"
    )
    submissions, _ = run_concurrently(
        spark,
        lambda: workspace.record_submissions(
            ledger.replay_submissions(events, summary)
        ),
        lambda: workspace.publish(
            "summary", apply_patch(summary, export_patch, _RUN_KEY)
        ),
    )
    return submissions


def _recompute_metrics(tables: Tables, runs: DataFrame) -> DataFrame:
    """Compute a scorecard for each run with stored predictions, including the path of its prediction table."""

    def add_prediction_paths(metrics: DataFrame, table_name: str) -> DataFrame:
        path = F.lit(f"{table_name}.parquet")
        test_paths = summarize(
            tables[table_name],
            _RUN_KEY,
            test_pred_path=F.when(F.bool_or(F.col("split") == "test"), path),
        )
        return checkpoint_df(
            metrics.join(test_paths, "run_id").withColumn("oof_path", path)
        )

    def score_fold_predictions() -> DataFrame:
        latest_writes = LatestWrites(tables["fold_predictions"], runs)
        metrics = scorecard(
            latest_writes.scored(tables.labels()),
            ["run_no"],
            tables.test,
            SPEC,
            latest_writes.n_tasks,
        )
        return add_prediction_paths(latest_writes.named(metrics), "fold_predictions")

    def score_run_predictions() -> DataFrame:
        predictions = join_lookup(
            tables["run_predictions"], runs.select("run_id"), _RUN_KEY, "left_semi"
        )
        return add_prediction_paths(
            scorecard(
                get_labelled_oof(predictions, tables.labels()),
                _RUN_KEY,
                tables.test,
                SPEC,
            ),
            "run_predictions",
        )

    fold_metrics, run_metrics = run_concurrently(
        tables.spark, score_fold_predictions, score_run_predictions
    )
    return fold_metrics.unionByName(
        run_metrics.join(fold_metrics, "run_id", "left_anti")
    )


def publish_full_summary(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild and publish the full 29-column summary and the submissions ledger.

    Every completed run is upserted with metrics recomputed from its fold predictions, or from its
    averaged predictions if only those are stored. A run with no stored predictions keeps its existing
    summary metrics. Recorded exports and leaderboard scores are applied last.
    """
    tables = Tables(spark, tables_dir)
    workspace = Workspace(spark, output_dir)
    runs = materialized(completed(tables.manifests()))
    events = tables["ledger_events"]
    summary = workspace.summary(tables["experiment_ledger"])
    metrics = _recompute_metrics(tables, runs)
    shared_columns = [name for name in metrics.columns if name in summary.columns]
    fallback_metrics = summary.join(metrics, "run_id", "left_anti").select(
        *shared_columns
    )
    merged_summary = ledger.sync_summary(
        summary, runs.join(union_all([metrics, fallback_metrics]), "run_id", "left")
    ).drop("action")
    patched_summary = apply_patch(
        merged_summary, ledger.build_summary_patch(events), _RUN_KEY
    ).fillna({"has_submission": "no"})
    published_summary = workspace.publish("summary", patched_summary)
    workspace.record_submissions(ledger.replay_submissions(events, published_summary))
    return published_summary
