"""Incremental streaming jobs over incoming files.

Each call processes the files added to ``arrivals_dir`` since the last call with the same
``output_dir`` and returns the updated table. Without ``arrivals_dir``, the stored input table is
replayed in a few micro-batches, which is how a new stream is backfilled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapfold.functions.patterns import bitmask_to_string
from gapfold.models.folds import Dataset
from gapfold.models.runs import StoredRun
from gapfold.models.training import train_on_stored_folds
from gapfold.operators.features import derive_features
from gapfold.operators.ledger import migrate_summary
from gapfold.phone_use import CORE_COLUMNS, RECIPE_FEATURES, SPEC
from gapfold.plans.training import SELECTED_RECIPE
from gapfold.sources.fold_store import FoldStore
from gapfold.sources.tables import SCHEMAS, Tables
from gapfold.sources.workspace import Workspace
from gapfold.streaming import monitors
from gapfold.streaming.arrivals import (
    append_to_table,
    read_file_stream,
    replay_as_stream,
)


def _get_input_stream(
    tables: Tables, table_name: str, workspace: Workspace, arrivals_dir: str | None
) -> DataFrame:
    if arrivals_dir:
        return read_file_stream(tables.spark, arrivals_dir, SCHEMAS[table_name])
    return replay_as_stream(tables[table_name], workspace.output("replays", table_name))


def stream_features(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    *,
    arrivals_dir: str | None = None,
) -> DataFrame:
    """Derive the best recipe's features for incoming unlabelled rows and append them to a table."""
    workspace = Workspace(spark, output_dir)
    stream_df = _get_input_stream(
        Tables(spark, tables_dir), "survey_test", workspace, arrivals_dir
    )
    return append_to_table(
        derive_features(stream_df, SPEC, RECIPE_FEATURES),
        workspace.output("streamed_features").folder,
    )


def stream_scoring(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    *,
    arrivals_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Score incoming unlabelled rows with a run's saved fold models and append them to a table.

    Without a ``run_id``, a run is trained once on the stored folds before the stream starts.
    ``batch_prediction`` comes from batch scoring the stored test table with the same models.
    """
    tables = Tables(spark, tables_dir)
    workspace = Workspace(spark, output_dir)
    if run_id:
        run = StoredRun(workspace, run_id)
    else:
        run = train_on_stored_folds(
            workspace,
            Dataset.of(SPEC, tables.train),
            SELECTED_RECIPE,
            tables.classifier_folds(),
        )
    models = run.models(SPEC)
    stream_df = _get_input_stream(tables, "survey_test", workspace, arrivals_dir)
    stream_scores_df = append_to_table(
        models.score_mean(stream_df),
        workspace.output("streamed_predictions", run.run_id).folder,
    )
    batch_scores_df = models.score_mean(tables.test).select(
        "id", F.col("prediction").alias("batch_prediction")
    )
    return stream_scores_df.join(batch_scores_df, "id", "left")


def stream_missingness_drift(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    *,
    arrivals_dir: str | None = None,
) -> DataFrame:
    """Track drift in core-field missingness patterns between incoming unlabelled rows and the training table."""
    tables = Tables(spark, tables_dir)
    workspace = Workspace(spark, output_dir)
    stream_df = _get_input_stream(tables, "survey_test", workspace, arrivals_dir)
    drift_df = monitors.track_pattern_drift(
        stream_df, tables.train, CORE_COLUMNS, workspace.output("missingness_drift")
    )
    pattern = bitmask_to_string("bits", len(CORE_COLUMNS)).alias("pattern")
    return drift_df.select(
        pattern, "n_train", "n_test", "train_share", "test_share", "ratio"
    )


def stream_run_progress(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    *,
    arrivals_dir: str | None = None,
) -> DataFrame:
    """Track each run's progress as fold predictions arrive, handling duplicate, late and rewritten folds."""
    workspace = Workspace(spark, output_dir)
    stream_df = _get_input_stream(
        Tables(spark, tables_dir), "fold_predictions", workspace, arrivals_dir
    )
    store = FoldStore(workspace.output("fold_store"))
    return monitors.track_run_progress(
        stream_df, store, workspace.output("run_progress")
    )


def stream_leaderboard(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    *,
    arrivals_dir: str | None = None,
) -> DataFrame:
    """Maintain each run's latest export and leaderboard scores, handling late and duplicate events.

    Events for unknown runs go to a reject table; read it with :func:`gapfold.streaming.monitors.rejected_events`.
    """
    tables = Tables(spark, tables_dir)
    workspace = Workspace(spark, output_dir)
    events_df = _get_input_stream(tables, "ledger_events", workspace, arrivals_dir)
    ledger_df = migrate_summary(tables["experiment_ledger"])
    summary_df = monitors.track_leaderboard(
        events_df, ledger_df, workspace.output("leaderboard")
    )
    has_submission = F.isnotnull("submission_csv").alias("has_submission")
    return summary_df.select(
        "run_id", "public_lb", "private_lb", "submission_csv", has_submission
    )
