"""Standardization fitted on each training fold.

Each input row's ``fold`` is its validation fold, and fold f is fitted on all other folds. Rows are aggregated
once by validation fold and the partial aggregates are merged, which avoids rescanning the data for every fold.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gapfold.functions import sql
from gapfold.functions.numeric import nan_to_null
from gapfold.operators.ordering import with_prefix_sum
from gapfold.operators.reshape import explode_values, explode_training_folds, summarize
from gapfold.runtime import materialized

# A standard deviation below this is replaced by 1 to avoid dividing by (nearly) zero for constant columns.
MIN_STD = 1e-6

_N_QUANTILES = 1000


def _cells(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    long_df = df.unpivot("fold", list(columns), "feature", "value")
    return long_df.filter(nan_to_null("value").isNotNull())


def _fill_fold_feature_grid(
    stats_df: DataFrame, columns: Sequence[str], n_folds: int
) -> DataFrame:
    """Return a row for every fold and feature, including those with no observed values."""
    folds_df = stats_df.sparkSession.range(n_folds, numPartitions=1).select(
        F.col("id").cast("int").alias("fold")
    )
    return explode_values(folds_df, "feature", columns).join(
        stats_df, ["fold", "feature"], "left"
    )


def compute_fold_moments(
    df: DataFrame, columns: Sequence[str], n_folds: int
) -> DataFrame:
    """Compute ``n_observed``, ``mean`` and population ``std`` per fold and feature (0, 0 and 1 if there are no values)."""
    n = F.col("n")
    partials_df = (
        _cells(df, columns)
        .groupBy("fold", "feature")
        .agg(
            F.count("*").alias("n"),
            F.avg("value").alias("part_mean"),
            F.var_pop("value").alias("part_variance"),
        )
    )
    window = Window.partitionBy("fold", "feature")
    mean_squared_deviation = (
        F.col("part_variance") + (F.col("part_mean") - F.col("mean")) ** 2
    )
    std = F.sqrt(F.sum(n * mean_squared_deviation) / F.sum(n))
    moments_df = (
        explode_training_folds(partials_df, n_folds)
        .withColumn(
            "mean", F.sum(n * F.col("part_mean")).over(window) / F.sum(n).over(window)
        )
        .groupBy("fold", "feature")
        .agg(
            F.sum(n).alias("n_observed"),
            F.first("mean").alias("mean"),
            F.when(std >= MIN_STD, std).alias("std"),
        )
    )
    return _fill_fold_feature_grid(moments_df, columns, n_folds).fillna(
        {"n_observed": 0, "mean": 0.0, "std": 1.0}
    )


def compute_fold_medians(
    df: DataFrame, columns: Sequence[str], n_folds: int
) -> DataFrame:
    """Compute the exact ``median`` per fold and feature, averaging the two middle values (0 if there are no values).

    Spark's ``median`` holds all of a group's distinct values in one task. Here the values are counted and
    the median is located with a distributed prefix sum.
    """
    train_counts = [F.count_if(F.col("fold") != fold) for fold in range(n_folds)]
    value_counts_df = materialized(
        _cells(df, columns)
        .groupBy("feature", "value")
        .agg(F.array(*train_counts).alias("n"))
    )
    value_counts_df = value_counts_df.select(
        "feature", "value", F.posexplode("n").alias("fold", "n")
    ).filter(F.col("n") > 0)
    group_cols = ["fold", "feature"]
    sizes_df = value_counts_df.groupBy(*group_cols).agg(F.sum("n").alias("size"))

    def value_at_rank(rank: Column) -> Column:
        return F.max(F.when(F.col("before") <= rank, F.col("value")))

    lower = value_at_rank(F.shiftright(F.col("size") - 1, 1))
    upper = value_at_rank(F.shiftright("size", 1))
    medians_df = (
        with_prefix_sum(value_counts_df, "before", group_cols, ["value"], F.col("n"))
        .join(F.broadcast(sizes_df), group_cols)
        .groupBy(*group_cols)
        .agg((lower / 2 + upper / 2).alias("median"))
    )
    return _fill_fold_feature_grid(medians_df, columns, n_folds).fillna({"median": 0.0})


def fit_standardizer(df: DataFrame, columns: Sequence[str], n_folds: int) -> DataFrame:
    """Compute the moments and exact median per fold and feature."""
    return compute_fold_moments(df, columns, n_folds).join(
        compute_fold_medians(df, columns, n_folds), ["fold", "feature"]
    )


def approximate_fold_stats(
    df: DataFrame, columns: Sequence[str], n_folds: int
) -> DataFrame:
    """Compute ``n_observed``, an approximate ``median`` and an approximate ``n_distinct`` in one pass.

    Each validation fold is reduced to 1,000 equally weighted quantiles and a HyperLogLog sketch. The weighted
    median of the merged quantiles is within 0.1% of the middle rank; the distinct count has an error of about 0.4%.
    """
    midpoints = F.expr(
        f"array({', '.join(f'{(step + 0.5) / _N_QUANTILES}D' for step in range(_N_QUANTILES))})"
    )
    partials_df = (
        _cells(df, columns)
        .groupBy("fold", "feature")
        .agg(
            F.count("*").alias("n"),
            F.percentile_approx("value", midpoints, 4 * _N_QUANTILES).alias(
                "quantiles"
            ),
            F.hll_sketch_agg(F.xxhash64("value"), 16).alias("sketch"),
        )
    )
    window = Window.partitionBy("fold", "feature")
    is_first_quantile = F.col("step") == 0
    stats_df = (
        explode_training_folds(partials_df, n_folds)
        .select(
            "fold",
            "feature",
            "n",
            "sketch",
            F.posexplode("quantiles").alias("step", "value"),
        )
        .withColumn("sketch", F.when(is_first_quantile, F.col("sketch")))
        .withColumn(
            "past_half",
            2 * F.sum("n").over(window.orderBy("value")) >= F.sum("n").over(window),
        )
        .groupBy("fold", "feature")
        .agg(
            F.sum(F.when(is_first_quantile, F.col("n"))).alias("n_observed"),
            F.min(F.when(F.col("past_half"), F.col("value"))).alias("median"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("n_distinct"),
        )
    )
    return _fill_fold_feature_grid(stats_df, columns, n_folds).fillna(
        {"n_observed": 0, "n_distinct": 0}
    )


def with_moments(
    df: DataFrame, moments_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Broadcast-join the moments (one row per ``fold``) needed by :func:`z_score_sql` and :func:`in_original_units`."""
    pivot_exprs = {
        f"_{moment}_{name}": f"max(IF(feature = '{name}', {moment}, NULL))"
        for name in columns
        for moment in ("mean", "std")
    }
    return df.join(F.broadcast(summarize(moments_df, ["fold"], **pivot_exprs)), "fold")


def z_score_sql(name: str) -> str:
    """Return SQL for the column's z-score, which is 0 for missing values."""
    return f"coalesce(({sql.observed(name)} - _mean_{name}) / _std_{name}, 0)"


def in_original_units(z_score: str, name: str) -> str:
    """Return SQL for the inverse of :func:`z_score_sql`."""
    return f"({z_score}) * _std_{name} + _mean_{name}"
