"""Permutation importance for any scorer that maps a DataFrame to one with a ``prediction`` column."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gapfold.functions.draws import uniform_to_index, uniform
from gapfold.operators.auc import roc_auc
from gapfold.operators.reshape import explode_values
from gapfold.runtime import checkpoint_df, get_shuffle_partitions

Scorer = Callable[[DataFrame], DataFrame]

ROWS_PER_RING = 1000
# Target number of rows per task. Each task sorts its rows within their buckets and scores all their variants.
ROWS_PER_TASK = 250_000
_UNSHUFFLED = -1


def _get_num_tasks(rows: DataFrame, total_rows: int) -> int:
    return max(
        get_shuffle_partitions(rows.sparkSession), math.ceil(total_rows / ROWS_PER_TASK)
    )


def build_permuted_variants(
    rows: DataFrame,
    features: Sequence[str],
    repeats: int,
    seed: int,
    n_rows: int | None = None,
) -> DataFrame:
    """Return a copy of the rows for each ``repeat_no`` and feature index ``variant``, with that feature permuted.

    Rows are assigned to random buckets (rings) of bounded size, and values are shifted cyclically by one row within
    each bucket. This permutes the column with one shuffle and no join. Variant -1 is the unpermuted baseline.
    """
    n_rows = rows.count() if n_rows is None else n_rows
    n_buckets = max(1, math.ceil(n_rows / ROWS_PER_RING))
    bucketed = explode_values(rows, "repeat_no", range(repeats)).withColumn(
        "_ring", uniform_to_index(uniform("ring", seed, "repeat_no", "id"), n_buckets)
    )
    window = Window.partitionBy("repeat_no", "_ring").orderBy(
        uniform("seat", seed, "repeat_no", "id"), "id"
    )
    values = F.struct(*features)
    first_variant = F.when(F.col("repeat_no") == 0, _UNSHUFFLED).otherwise(0)
    permuted_cols = {
        name: F.when(F.col("variant") == variant, F.col("_neighbour")[name]).otherwise(
            F.col(name)
        )
        for variant, name in enumerate(features)
    }
    return (
        bucketed.repartition(
            _get_num_tasks(rows, n_rows * repeats), "repeat_no", "_ring"
        )
        .withColumn(
            "_neighbour",
            F.coalesce(F.lead(values).over(window), F.first(values).over(window)),
        )
        .withColumn(
            "variant", F.explode(F.sequence(first_variant, F.lit(len(features) - 1)))
        )
        .withColumns(permuted_cols)
        .drop("_ring", "_neighbour")
    )


def permutation_importance(
    rows: DataFrame,
    scorer: Scorer,
    features: Sequence[str],
    label: str,
    repeats: int = 5,
    seed: int = 42,
) -> DataFrame:
    """Compute the mean and population standard deviation of the AUC drop from permuting each feature.

    All variants are scored in one pass and evaluated with a single grouped AUC computation.
    """
    n_rows = rows.count()
    scored = scorer(
        build_permuted_variants(rows, features, repeats, seed, n_rows)
    ).withColumn("label", F.col(label))
    n_tasks = (
        _get_num_tasks(rows, n_rows * repeats)
        if n_rows * repeats > ROWS_PER_TASK
        else None
    )
    aucs = checkpoint_df(
        roc_auc(scored, ["variant", "repeat_no"], n_tasks, group_rows=n_rows)
    )
    is_baseline = F.col("variant") == _UNSHUFFLED
    auc_drop = F.col("baseline_auc") - F.col("auc")
    return (
        aucs.filter(~is_baseline)
        .withColumn("baseline_auc", aucs.filter(is_baseline).select("auc").scalar())
        .groupBy(
            F.lit(list(features))[F.col("variant")].alias("feature"),
            "n",
            "baseline_auc",
        )
        .agg(
            F.avg(auc_drop).alias("importance_mean"),
            F.stddev_pop(auc_drop).alias("importance_std"),
        )
    )


def summarize_importance(per_fold: DataFrame) -> DataFrame:
    """Compute the mean and sample standard deviation of each feature's importance over the folds that have an AUC."""
    n_folds = F.count("importance_mean")
    return per_fold.groupBy("feature").agg(
        F.avg("importance_mean").alias("importance_mean"),
        F.when(n_folds == 1, 0.0)
        .otherwise(F.stddev_samp("importance_mean"))
        .alias("importance_std"),
        n_folds.cast("int").alias("folds_evaluated"),
        F.avg("baseline_auc").alias("baseline_auc_mean"),
    )
