"""Small reshaping helpers shared by the operators."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from gapfold.functions import sql


def with_sql(rows: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Replace or append columns in one projection, like ``withColumns`` but with SQL expressions."""
    existing_cols = {name: sql.quoted(name) for name in rows.columns}
    computed_cols = {
        name: f"{expression} AS {sql.quoted(name)}"
        for name, expression in expressions.items()
    }
    return rows.selectExpr(*(existing_cols | computed_cols).values())


def summarize(
    rows: DataFrame, by: Sequence[str], /, **aggregates: Column | str
) -> DataFrame:
    """Group and aggregate; each keyword maps an output column name to a Column or SQL expression."""
    agg_exprs = [
        (
            F.expr(f"{expression} AS {name}")
            if isinstance(expression, str)
            else expression.alias(name)
        )
        for name, expression in aggregates.items()
    ]
    return rows.groupBy(*by).agg(*agg_exprs)


def summarize_partial(
    rows: DataFrame, by: Sequence[str], n_tasks: int, /, **aggregates: Column | str
) -> DataFrame:
    """Compute up to ``n_tasks`` partial aggregates per group, using ``n_tasks`` partitions.

    A plain aggregation uses the session's shuffle partition count regardless of the number of keys. Here keys are
    salted with the source partition id, so a hot key does not overload a single task.
    """
    salted_df = rows.withColumn("_source", F.spark_partition_id() % n_tasks)
    return summarize(
        salted_df.repartition(n_tasks, *by, "_source"), [*by, "_source"], **aggregates
    ).drop("_source")


def summary_window(by: Sequence[str], count_col: str) -> WindowSpec:
    """Return a window over each group of a small summary table that has a count column ``count_col``.

    With no group columns, Spark would warn on every use that all data moves to a single partition. The
    summary is bounded in size, so a constant partition key is used to avoid the warning.
    """
    return Window.partitionBy(*by or [F.least(count_col, F.lit(0))])


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), frames)


def union_with_source(frames: Mapping[str, DataFrame], source_col: str) -> DataFrame:
    """Union DataFrames and record the key of each row's source DataFrame in ``source_col``."""
    return union_all(
        df.selectExpr(f"{sql.literal(key)} AS {source_col}", "*")
        for key, df in frames.items()
    )


def explode_values(
    rows: DataFrame, output_col: str, values: Iterable[str | bool | int]
) -> DataFrame:
    """Repeat every row once for each of a small set of literal values, stored in ``output_col``."""
    return rows.withColumn(
        output_col, F.expr(f"explode(array({sql.literals(values)}))")
    )


def explode_training_folds(rows: DataFrame, n_folds: int) -> DataFrame:
    """Repeat every row for each fold that trains on it, renaming its validation fold to ``own_fold``."""
    exploded_df = explode_values(
        rows.withColumnRenamed("fold", "own_fold"), "fold", range(n_folds)
    )
    return exploded_df.filter("fold != own_fold")


def row_count(df: DataFrame) -> Column:
    """Return the DataFrame's row count as a scalar subquery."""
    return df.agg(F.count("*")).scalar()
