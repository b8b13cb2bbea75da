"""Statistics over presence patterns (bitmasks of non-missing fields).

Rows are first aggregated to counts per pattern, so later steps process at most ``2**len(fields)`` rows per
group, regardless of input size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapfold.functions.patterns import complete_bitmask, has_all_bits, presence_bitmask
from gapfold.operators.reshape import summary_window

# Row count assumed for a pattern absent from the training data, which keeps its ratio finite.
UNSEEN_PSEUDOCOUNT = 0.5


def count_patterns(
    df: DataFrame, fields: Sequence[str], by: Sequence[str] = (), *extra_aggs: Column
) -> DataFrame:
    """Count ``rows`` per group and presence pattern (``bits``), along with any ``extra_aggs``."""
    return df.groupBy(*by, presence_bitmask(fields).alias("bits")).agg(
        F.count("*").alias("rows"), *extra_aggs
    )


def cross_join_test_patterns(
    train_counts_df: DataFrame, test_counts_df: DataFrame, fields: Sequence[str]
) -> DataFrame:
    """Pair each training pattern with every incomplete test pattern (``target``) and its count (``n_test``)."""
    incomplete_patterns = F.explode(
        F.sequence(F.lit(0), F.lit(complete_bitmask(fields) - 1))
    )
    targets_df = test_counts_df.select(
        F.col("bits").alias("target"), F.col("rows").alias("n_test")
    )
    return train_counts_df.withColumn("target", incomplete_patterns).join(
        F.broadcast(targets_df), "target"
    )


def can_mask_to_target() -> Column:
    """Return a predicate matching training patterns that contain every field present in the ``target`` pattern."""
    return has_all_bits(F.col("bits"), F.col("target"))


def share_ratio(test_share: Column, n_train: Column, train_total: Column) -> Column:
    """Return the ratio of a pattern's share of test rows to its share of training rows."""
    return F.try_divide(
        test_share,
        F.try_divide(F.greatest(n_train, F.lit(UNSEEN_PSEUDOCOUNT)), train_total),
    )


def compute_pattern_shift(
    train_counts_df: DataFrame, test_counts_df: DataFrame, fields: Sequence[str]
) -> DataFrame:
    """Compute the ``importance`` weight and normalized ``probability`` of each incomplete test pattern (``target``)."""
    test_share = F.col("n_test") / test_counts_df.agg(F.sum("rows")).scalar()
    return (
        cross_join_test_patterns(train_counts_df, test_counts_df, fields)
        .groupBy("target", "n_test")
        .agg(
            F.sum(
                F.when(F.col("bits") == F.col("target"), F.col("rows")).otherwise(0)
            ).alias("n_train"),
            F.sum("rows").alias("train_rows"),
        )
        .withColumn(
            "importance", share_ratio(test_share, F.col("n_train"), F.col("train_rows"))
        )
        .withColumn(
            "probability",
            F.col("importance")
            / F.sum("importance").over(summary_window([], "n_test")),
        )
    )


def compute_pattern_distribution(
    df: DataFrame, fields: Sequence[str], min_missing: int = 1, max_missing: int = 3
) -> DataFrame:
    """Compute ``rows`` and ``probability`` for patterns with ``min_missing`` to ``max_missing`` missing fields."""
    counts_df = (
        count_patterns(df, fields)
        .withColumn("n_missing", len(fields) - F.bit_count("bits"))
        .filter(F.col("n_missing").between(min_missing, max_missing))
    )
    return counts_df.withColumn(
        "probability", F.col("rows") / counts_df.agg(F.sum("rows")).scalar()
    )


def compute_pattern_drift(
    train_counts_df: DataFrame, test_counts_df: DataFrame
) -> DataFrame:
    """Compute counts, shares and the test-to-train share ratio for every pattern in either dataset."""
    train_total = train_counts_df.agg(F.sum("rows")).scalar()
    test_share = F.col("n_test") / test_counts_df.agg(F.sum("rows")).scalar()
    return (
        train_counts_df.withColumnRenamed("rows", "n_train")
        .join(test_counts_df.withColumnRenamed("rows", "n_test"), "bits", "full")
        .fillna(0)
        .withColumns(
            {"train_share": F.col("n_train") / train_total, "test_share": test_share}
        )
        .withColumn(
            "ratio", share_ratio(F.col("test_share"), F.col("n_train"), train_total)
        )
    )
