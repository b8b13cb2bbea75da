"""Store, finalize and resume runs from their per-fold predictions.

A fold may be written several times; the latest write fully overwrites earlier ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapfold.operators.prediction_checks import plan_restarts
from gapfold.operators.predictions import WRITE_KEY, average_runs
from gapfold.phone_use import LABEL, N_FOLDS
from gapfold.runtime import run_concurrently
from gapfold.sources.fold_store import (
    FoldStore,
    finite_mean,
    not_finite,
    split_row_count,
)
from gapfold.sources.tables import Tables
from gapfold.sources.workspace import Workspace

STOPPED_STATUSES = ("running", "interrupted", "failed")


def finalize_runs(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Average each complete run's fold predictions into one out-of-fold and one test prediction per id.

    The predictions are published partitioned by split. Rejected runs are listed in ``refused`` with the reason.
    """
    tables = Tables(spark, tables_dir)
    predictions_df, rejected_df = average_runs(
        tables["fold_predictions"], tables.manifests(), tables.labels()
    )
    version = Workspace(spark, output_dir).output("finalized_runs").draft()
    stored_df, _ = run_concurrently(
        spark,
        lambda: version.write(
            "predictions", predictions_df.withColumnRenamed("label", LABEL), ["split"]
        ),
        lambda: version.write("refused", rejected_df),
    )
    version.commit()
    return stored_df


def store_fold_predictions(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load fold predictions into the store, overwriting earlier writes of the same fold, and return audit metrics."""
    store = FoldStore(Workspace(spark, output_dir).output("fold_store"))
    store.load(Tables(spark, tables_dir)["fold_predictions"])
    return (
        store.index()
        .groupBy(*WRITE_KEY)
        .agg(
            split_row_count("valid").alias("n_valid"),
            split_row_count("test").alias("n_test"),
            not_finite().alias("n_not_finite"),
            finite_mean().alias("mean_prediction"),
        )
    )


def resume_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each stopped five-fold run, determine which folds to reuse, which to train and which block a restart."""
    tables = Tables(spark, tables_dir)
    stopped_runs_df = tables.manifests().filter(
        F.col("status").isin(*STOPPED_STATUSES) & (F.col("n_splits") == N_FOLDS)
    )
    folds_df = tables["fold_assignments"].filter(F.col("fold_set") == "classifier")
    return plan_restarts(
        stopped_runs_df, tables["fold_predictions"], folds_df, tables.test, N_FOLDS
    )
