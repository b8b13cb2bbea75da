"""Validate stored predictions before exporting them or resuming a run."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gapfold.functions.numeric import all_zero, is_finite
from gapfold.operators.id_sets import compute_id_coverage
from gapfold.operators.predictions import FOLD_KEY, LatestWrites
from gapfold.operators.reshape import (
    explode_values,
    row_count,
    summarize,
    union_with_source,
    with_sql,
)

PREDICTION_VIOLATION_COLUMNS = (
    "n_duplicates",
    "n_not_finite",
    "n_out_of_range",
    "n_missing_ids",
    "n_extra_ids",
)


def check_predictions(predictions_df: DataFrame, expected_df: DataFrame) -> DataFrame:
    """Count duplicate ids, non-finite scores, scores outside [0, 1], and missing or extra ids per run and split.

    ``expected_df`` holds the expected ``(split, id)`` pairs.
    """
    group_cols = ["run_id", "split"]
    per_id_df = predictions_df.groupBy(*group_cols, "id").agg(
        F.count("*").alias("copies"), F.first("prediction").alias("prediction")
    )
    finite = is_finite("prediction")
    counts_df = compute_id_coverage(
        per_id_df,
        expected_df,
        group_cols,
        F.sum("copies").alias("n_rows"),
        F.count_if(~finite).alias("n_not_finite"),
        F.count_if(finite & ~F.col("prediction").between(0, 1)).alias("n_out_of_range"),
    )
    return (
        counts_df.withColumn("n_duplicates", F.col("n_rows") - F.col("n_ids"))
        .withColumnsRenamed({"n_missing": "n_missing_ids", "n_extra": "n_extra_ids"})
        .select(
            *group_cols,
            "n_rows",
            *PREDICTION_VIOLATION_COLUMNS,
            all_zero(PREDICTION_VIOLATION_COLUMNS).alias("valid"),
        )
    )


def audit_folds(
    predictions_df: DataFrame,
    folds_df: DataFrame,
    test_df: DataFrame,
    by: Sequence[str] = (),
) -> DataFrame:
    """Report ``n_valid``, ``n_test``, and whether the ids are as expected and all scores finite, per stored fold.

    ``predictions_df`` holds deduplicated fold predictions. ``folds_df`` is the ``(random_state, id, fold)`` table
    that assigns validation ids to folds.
    """
    # A validation id is expected in one fold and a test id in every fold, so a single join can check both.
    join_key_exprs = {
        "place": "IF(split = 'test', 0, shiftleft(bigint(random_state), 32) + fold)"
    }
    expected_df = union_with_source(
        {
            "valid": folds_df.select("random_state", "fold", "id"),
            "test": test_df.select("id"),
        },
        "split",
    )
    expected_df = with_sql(expected_df, join_key_exprs).selectExpr(
        "id", "split", "place", "true AS is_due"
    )
    group_cols = [*by, "random_state", "fold"]
    counts_df = summarize(
        with_sql(predictions_df, join_key_exprs).join(
            expected_df, ["id", "split", "place"], "left"
        ),
        group_cols,
        n_valid="count_if(split = 'valid')",
        n_test="count_if(split = 'test')",
        all_due="bool_and(is_due IS NOT NULL)",
        values_ok=F.bool_and(is_finite("prediction")),
    )
    fold_sizes_df = summarize(folds_df, ["random_state", "fold"], n_due="count(*)")
    is_complete = (F.col("n_valid") == F.zeroifnull("n_due")) & (
        F.col("n_test") == row_count(test_df)
    )
    ids_ok = (F.col("all_due") & is_complete).alias("ids_ok")
    return counts_df.join(fold_sizes_df, ["random_state", "fold"], "left").select(
        *group_cols, "n_valid", "n_test", ids_ok, "values_ok"
    )


def plan_restarts(
    runs: DataFrame,
    fold_predictions: DataFrame,
    folds_df: DataFrame,
    test_df: DataFrame,
    n_folds: int,
) -> DataFrame:
    """Choose an action for each fold of the stopped ``runs`` (parsed manifests): train, keep, or reject the restart.

    A fold not listed as completed in the manifest is retrained, regardless of what is stored. A listed fold must be
    stored with exactly the expected ids and finite scores.
    """
    writes = LatestWrites(fold_predictions, runs)
    latest_df = writes.rows().dropDuplicates(
        ["run_no", "random_state", "fold", "split", "id"]
    )
    seeds_df = runs.select(
        "run_id",
        "completed_folds",
        F.explode(F.array_distinct("random_states")).alias("random_state"),
    )
    is_listed = F.array_contains(
        "completed_folds", F.format_string("state%d-fold%d", "random_state", "fold")
    )
    action = (
        F.when(~F.col("listed"), "train")
        .when(F.isnull("ids_ok"), "refuse_absent")
        .when(~F.col("ids_ok"), "refuse_ids")
        .when(~F.col("values_ok"), "refuse_values")
        .otherwise("keep")
    )
    return (
        explode_values(seeds_df, "fold", range(n_folds))
        .withColumn("listed", is_listed.eqNullSafe(True))
        .join(
            writes.named(audit_folds(latest_df, folds_df, test_df, ["run_no"])),
            FOLD_KEY,
            "left",
        )
        .select(*FOLD_KEY, "listed", "n_valid", "n_test", action.alias("action"))
        .fillna(0, ["n_valid", "n_test"])
        .withColumn(
            "resumable",
            F.bool_and(F.col("action").isin("train", "keep")).over(
                Window.partitionBy("run_id")
            ),
        )
    )
