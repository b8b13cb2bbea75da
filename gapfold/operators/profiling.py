"""Descriptive statistics for a dataset, with 'train' and 'test' rows identified by ``split``."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapfold.functions import sql
from gapfold.functions.numeric import nan_to_null
from gapfold.operators.reshape import explode_values, union_with_source
from gapfold.runtime import checkpoint_df
from gapfold.spec import TableSpec


def summarize_columns(tables: Mapping[str, DataFrame], spec: TableSpec) -> DataFrame:
    """Compute ``n_rows``, ``n_observed`` and ``mean`` (numeric only) per split and raw feature in one scan."""

    def column_summary_sql(name: str) -> str:
        value = sql.observed(name) if name in spec.numeric else name
        mean = f"avg({value})" if name in spec.numeric else "double(NULL)"
        return sql.struct(
            column_name=sql.literal(name), n_observed=f"count({value})", mean=mean
        )

    agg_exprs = [
        "count(*) AS n_rows",
        f"{sql.array(map(column_summary_sql, spec.raw))} AS summaries",
    ]
    wide_df = union_with_source(
        {split: df.selectExpr(*agg_exprs) for split, df in tables.items()}, "split"
    )
    return wide_df.selectExpr("split", "n_rows", "inline(summaries)")


def mean_drift(summary_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the train mean, test mean and their absolute difference for each numeric feature."""
    mean_aggs = [
        F.max(F.when(F.col("split") == split, F.col("mean"))).alias(f"{split}_mean")
        for split in ("train", "test")
    ]
    return (
        summary_df.filter(F.col("column_name").isin(*spec.numeric))
        .groupBy("column_name")
        .agg(*mean_aggs)
        .withColumn("difference", F.abs(F.col("train_mean") - F.col("test_mean")))
    )


def value_counts(tables: Mapping[str, DataFrame], columns: Sequence[str]) -> DataFrame:
    """Count rows (``n``) per split, column and value (``item``). Nulls are counted as the missing level."""
    string_cols = [
        F.coalesce(F.col(name).cast("string"), F.lit(sql.MISSING_LEVEL)).alias(name)
        for name in columns
    ]
    combined_df = union_with_source(
        {split: df.select(*string_cols) for split, df in tables.items()}, "split"
    )
    long_df = combined_df.unpivot("split", list(columns), "column_name", "item")
    return long_df.groupBy("split", "column_name", "item").agg(F.count("*").alias("n"))


def build_data_report(
    tables: Mapping[str, DataFrame], summary_df: DataFrame, spec: TableSpec
) -> DataFrame:
    """Build a long-format report of row counts, label balance, missing counts, means, drift and category frequencies."""
    n = F.col("n")
    n_rows = F.col("n_rows")
    n_observed = F.col("n_observed")
    split_sizes_df = summary_df.filter(F.col("column_name") == spec.raw[0]).select(
        "split", n_rows
    )

    def with_fraction(counts_df: DataFrame) -> DataFrame:
        return counts_df.withColumn("value", F.try_divide(n, n_rows))

    numeric_df = summary_df.filter(F.col("column_name").isin(*spec.numeric))
    label_counts_df = value_counts({"train": tables["train"]}, [spec.label])
    sections = {
        "rows": split_sizes_df.withColumn("n", n_rows),
        "label": with_fraction(
            label_counts_df.join(F.broadcast(split_sizes_df), "split")
        ),
        "missing": with_fraction(summary_df.withColumn("n", n_rows - n_observed)),
        "mean": numeric_df.withColumns({"n": n_observed, "value": F.col("mean")}),
        "mean_drift": mean_drift(summary_df, spec).withColumn(
            "value", F.col("difference")
        ),
        "category": with_fraction(
            value_counts(tables, spec.categorical).join(
                F.broadcast(split_sizes_df), "split"
            )
        ),
    }
    return (
        union_with_source(sections, "section")
        .select("section", "split", "column_name", "item", n, "value")
        .fillna("")
    )


def histograms(df: DataFrame, columns: Sequence[str], bins: int = 40) -> DataFrame:
    """Compute equal-width histograms from each column's minimum to its maximum, including empty bins.

    The last bin includes the maximum. A constant column uses a range of width 1 centered on its value.
    """
    long_df = df.unpivot([], list(columns), "feature", "value").filter(
        nan_to_null("value").isNotNull()
    )
    padding = F.when(F.min("value") == F.max("value"), 0.5).otherwise(0.0)
    ranges_df = checkpoint_df(
        long_df.groupBy("feature").agg(
            (F.min("value") - padding).alias("lo"),
            (F.max("value") + padding).alias("hi"),
        )
    )
    lo = F.col("lo")
    range_width = F.col("hi") - F.col("lo")
    bin_index = F.col("bin")
    bin_expr = F.least(
        F.lit(bins - 1),
        F.floor(F.try_divide((F.col("value") - lo) * bins, range_width)),
    ).cast("int")
    counts_df = (
        long_df.join(F.broadcast(ranges_df), "feature")
        .groupBy("feature", bin_expr.alias("bin"))
        .count()
    )
    return (
        explode_values(ranges_df, "bin", range(bins))
        .join(counts_df, ["feature", "bin"], "left")
        .select(
            "feature",
            "bin",
            (lo + bin_index * range_width / bins).alias("lower_edge"),
            (lo + (bin_index + 1) * range_width / bins).alias("upper_edge"),
            F.zeroifnull("count").alias("n"),
        )
    )
