"""Jobs that detect invalid or misaligned prediction tables before they are blended or exported."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapfold.functions.numeric import all_zero, is_finite
from gapfold.operators import prediction_checks
from gapfold.operators.id_sets import compare_with_base, diff_id_sets
from gapfold.operators.predictions import deduplicate_predictions
from gapfold.operators.reshape import union_with_source
from gapfold.operators.validation import require_empty
from gapfold.phone_use import LABEL, BEST_RUN_ID
from gapfold.runtime import checkpoint_df
from gapfold.sources.tables import Tables


def _union_split_ids(oof_df: DataFrame, test_df: DataFrame) -> DataFrame:
    return union_with_source(
        {"oof": oof_df.select("id"), "test": test_df.select("id")}, "split"
    )


def check_predictions(
    spark: SparkSession, tables_dir: str, *, strict: bool = False
) -> DataFrame:
    """Check every run's predictions for unique ids, finite scores within [0, 1] and exact id coverage.

    With ``strict``, raise if any table is invalid.
    """
    tables = Tables(spark, tables_dir)
    expected_ids = _union_split_ids(tables.train, tables["submission_template"])
    report = prediction_checks.check_predictions(
        tables["run_predictions"], expected_ids
    )
    if strict:
        report = checkpoint_df(report)
        require_empty(report.filter(~F.col("valid")), "prediction tables are invalid")
    return report


def id_set_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the missing and extra ids in each misaligned prediction table, and list the five smallest of each."""
    tables = Tables(spark, tables_dir)
    return diff_id_sets(
        tables["run_predictions"],
        _union_split_ids(tables.train, tables.test),
        ["run_id", "split"],
    )


def run_compatibility(
    spark: SparkSession, tables_dir: str, *, first_run: str = BEST_RUN_ID
) -> DataFrame:
    """Compare ``first_run`` with every other run by split and id, and report which runs it can be blended with."""
    predictions = Tables(spark, tables_dir)["run_predictions"]
    is_base_run = F.col("run_id") == first_run
    violation_conditions = {
        "n_label_conflicts": F.col(LABEL) != F.col(f"base_{LABEL}"),
        "n_not_finite": ~(is_finite("prediction") & is_finite("base_prediction")),
    }
    base_predictions = deduplicate_predictions(predictions.filter(is_base_run))
    other_predictions = deduplicate_predictions(predictions.filter(~is_base_run))
    counts = compare_with_base(
        other_predictions,
        base_predictions,
        ["run_id"],
        ["split", "id"],
        violation_conditions,
    )
    mismatch_columns = ["n_only_first", "n_only_other", *violation_conditions]
    is_compatible = ((F.col("n_common") > 0) & all_zero(mismatch_columns)).alias(
        "compatible"
    )
    return counts.withColumnRenamed("n_only_base", "n_only_first").select(
        "run_id", "n_common", *mismatch_columns, is_compatible
    )
