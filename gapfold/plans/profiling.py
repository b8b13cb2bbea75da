"""Jobs that validate and profile the train and test tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gapfold.operators import profiling
from gapfold.operators.fingerprints import collect_fingerprints, fingerprint
from gapfold.operators.load_report import load_report
from gapfold.operators.reshape import union_with_source
from gapfold.operators.validation import (
    find_dataset_violations,
    require_empty,
    require_valid_dataset,
)
from gapfold.phone_use import SPEC
from gapfold.runtime import checkpoint_df, run_concurrently
from gapfold.sources.tables import Tables
from gapfold.sources.workspace import Workspace


def validate_dataset(
    spark: SparkSession, tables_dir: str, *, strict: bool = False
) -> DataFrame:
    """Count violations of the data quality rules: unique ids, a binary label and no infinite feature values.

    A schema mismatch always raises. With ``strict``, so does any violation.
    """
    report = find_dataset_violations(Tables(spark, tables_dir).as_stored(), SPEC)
    if strict:
        report = checkpoint_df(report)
        require_empty(
            report.filter(F.col("n_violations") > 0), "the dataset is invalid"
        )
    return report


def validate_dataset_report(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Report rule violations in the unchecked train and test tables, and whether the load is accepted.

    The report is published as ``load_report``. A schema mismatch always raises. With ``strict``, so does a rejected load.
    """
    tables = Tables(spark, tables_dir)
    report = load_report(
        tables.as_stored("unchecked"), tables["submission_template"], SPEC
    )
    report = Workspace(spark, output_dir).publish("load_report", report)
    if strict:
        require_empty(report.filter(F.col("n_violations") > 0), "the load is refused")
    return report


def profile_report(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate both tables and publish row counts, label balance, missing counts, drift and category frequencies.

    The manifest records the input fingerprints. ``mean_drift``, a CSV of train and test means sorted
    by descending difference, is written alongside the report.
    """
    tables = Tables(spark, tables_dir).as_stored()
    require_valid_dataset(tables, SPEC)
    column_stats = checkpoint_df(profiling.summarize_columns(tables, SPEC))
    drift = profiling.mean_drift(column_stats, SPEC).orderBy(
        F.desc_nulls_last("difference"), "column_name"
    )
    version = Workspace(spark, output_dir).output("profile").draft()
    report, _, input_fingerprints = run_concurrently(
        spark,
        lambda: version.write(
            "report", profiling.build_data_report(tables, column_stats, SPEC)
        ),
        lambda: version.write_csv("mean_drift", drift),
        lambda: collect_fingerprints(tables),
    )
    version.commit(inputs=input_fingerprints)
    return report


def numeric_histograms(
    spark: SparkSession, tables_dir: str, *, bins: int = 40
) -> DataFrame:
    """Compute an equal-width histogram for each numeric feature in the train table."""
    return profiling.histograms(Tables(spark, tables_dir).train, SPEC.numeric, bins)


def table_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint the train and test tables and every stored fold table, ignoring row order.

    ``same_as`` is the alphabetically first dataset with identical content.
    """
    tables = Tables(spark, tables_dir)
    input_fingerprints = union_with_source(
        {name: fingerprint(tables[name]) for name in ("survey_train", "survey_test")},
        "dataset",
    )
    fold_fingerprints = fingerprint(
        tables["fold_assignments"], ["fold_set", "random_state"]
    ).select(
        F.concat_ws("/", F.lit("folds"), "fold_set", "random_state").alias("dataset"),
        "n_rows",
        "fingerprint",
    )
    return input_fingerprints.unionByName(fold_fingerprints).withColumn(
        "same_as", F.min("dataset").over(Window.partitionBy("fingerprint"))
    )
