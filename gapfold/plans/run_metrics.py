"""Evaluation metrics for each stored run, computed from its averaged out-of-fold (OOF) predictions.

Runs are evaluated on their deduplicated 'oof' rows, joined to the labelled table on id. Labels come from
that table because a run's own copy may be wrong. AUC is exact, with ties counted as 0.5; it is null if a
class is absent or any score is non-finite. Sliced metrics matter because the core fields have different
missing rates in the test table than in the labelled table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapfold.functions.numeric import cross_entropy
from gapfold.functions.patterns import bitmask_to_string
from gapfold.operators.auc import (
    approximate_auc,
    value_for_slicing,
    roc_auc,
    compute_sliced_auc,
    with_empty_slices,
)
from gapfold.operators.predictions import get_labelled_oof
from gapfold.operators.reshape import row_count, summarize
from gapfold.operators.scorecards import (
    ClassifierGate,
    completeness_slicings,
    summarize_predictions,
    weighted_auc,
    with_pattern_weights,
)
from gapfold.phone_use import CORE_COLUMNS, SPEC
from gapfold.sources.tables import Tables

_RUN_KEY = ["run_id"]


def _load_scored_oof(tables: Tables) -> DataFrame:
    return get_labelled_oof(tables["run_predictions"], tables.labels())


def run_auc_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each run's exact OOF AUC, coverage of the labelled rows and prediction statistics."""
    tables = Tables(spark, tables_dir)
    return summarize_predictions(
        _load_scored_oof(tables), _RUN_KEY, row_count(tables.train)
    )


def approx_run_auc(
    spark: SparkSession, tables_dir: str, *, tolerance: float = 0.001
) -> DataFrame:
    """Approximate each run's AUC to within ``tolerance`` using histograms, for screening many large runs."""
    return approximate_auc(
        _load_scored_oof(Tables(spark, tables_dir)), _RUN_KEY, tolerance
    )


def completeness_slice_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each run's AUC overall, on rows with all core fields, and on rows with missing core fields."""
    slicings = completeness_slicings(SPEC)
    auc_df = compute_sliced_auc(
        _RUN_KEY, (_load_scored_oof(Tables(spark, tables_dir)), slicings)
    ).withColumn("slice", F.col("slicing"))
    return with_empty_slices(auc_df, _RUN_KEY, "slice", slicings)


def observed_count_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each run's AUC by number of observed core fields, to show how it degrades with missing data."""
    scored_df = _load_scored_oof(Tables(spark, tables_dir)).withColumn(
        "observed_count", F.bit_count("bits")
    )
    auc_df = roc_auc(scored_df, [*_RUN_KEY, "observed_count"])
    return with_empty_slices(
        auc_df, _RUN_KEY, "observed_count", range(len(CORE_COLUMNS) + 1)
    )


def pattern_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each run's AUC for every core-field missingness pattern present in its rows."""
    auc_df = roc_auc(_load_scored_oof(Tables(spark, tables_dir)), [*_RUN_KEY, "bits"])
    return auc_df.select(
        "run_id",
        bitmask_to_string("bits", len(CORE_COLUMNS)).alias("pattern"),
        "n",
        "auc",
    )


def pattern_weighted_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate test AUC by weighting per-pattern AUCs by the test table's pattern frequencies."""
    tables = Tables(spark, tables_dir)
    auc_df = compute_sliced_auc(
        _RUN_KEY, (_load_scored_oof(tables), {"pattern": "bits"})
    )
    return (
        with_pattern_weights(auc_df, tables.test, SPEC)
        .groupBy("run_id")
        .agg(
            F.count("weight").cast("int").alias("n_patterns"),
            F.zeroifnull(F.sum("weight")).alias("n_test"),
            weighted_auc().alias("weighted_auc"),
        )
    )


def log_loss(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each run's mean binary cross-entropy, or null if any prediction is outside [0, 1]."""
    prediction = F.col("prediction")
    loss = F.when(
        F.bool_and(prediction.between(0, 1)),
        F.avg(cross_entropy(prediction, F.col("label"))),
    )
    return (
        _load_scored_oof(Tables(spark, tables_dir))
        .groupBy("run_id")
        .agg(F.count("*").alias("n"), loss.alias("log_loss"))
    )


def classification_gate(
    spark: SparkSession, tables_dir: str, *, gate: ClassifierGate = ClassifierGate()
) -> DataFrame:
    """Check each run with a parseable manifest against the AUC, coverage and fold requirements."""
    tables = Tables(spark, tables_dir)
    required_slices = (
        ["overall"]
        if gate.min_incomplete_auc is None
        else ["overall", "core_incomplete"]
    )
    slicings = completeness_slicings(SPEC)
    metrics_df = summarize(
        compute_sliced_auc(
            _RUN_KEY,
            (
                _load_scored_oof(tables),
                {name: slicings[name] for name in required_slices},
            ),
        ),
        _RUN_KEY,
        coverage=F.max(value_for_slicing("overall", "n")) / row_count(tables.train),
        auc=F.max(value_for_slicing("overall")),
        core_incomplete_auc=F.max(value_for_slicing("core_incomplete")),
    )
    mode = (
        F.when(F.col("slug").endswith("-smoke"), "smoke")
        .when(F.isnotnull("only_fold"), "probe")
        .otherwise("full")
    )
    runs_df = metrics_df.join(tables.manifests(), "run_id").withColumn("mode", mode)
    return gate.decide(runs_df).select(
        "run_id", "mode", "coverage", "auc", "reasons", "passed"
    )
