"""Running totals, row numbers and ranks for groups of any size.

A window partitioned by group processes the whole group in one task. These operators range-partition the
sort order into buckets instead: each task handles one bucket of one group, and a second window over the
bucket totals provides its offset. Bucket boundaries affect load balancing only, never the result.
Group keys must not be null. Bucket numbers are wrapped in ``coalesce`` because Catalyst would otherwise
evaluate a nullable join key a second time for its inferred null filter.
"""

from __future__ import annotations

import json
import math
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, NumericType

from gapfold.functions import sql
from gapfold.functions.draws import uniform_to_index
from gapfold.operators.reshape import summarize, summary_window, with_sql
from gapfold.runtime import materialized, get_shuffle_partitions

BUCKETS_PER_TASK = 32
MAX_BUCKETS = 1 << 16


def _get_num_buckets(df: DataFrame) -> int:
    return min(MAX_BUCKETS, BUCKETS_PER_TASK * get_shuffle_partitions(df.sparkSession))


def _bucketize_numeric(
    df: DataFrame, value_col: str, boundaries: Iterable[float]
) -> DataFrame:
    """Add ``_bucket`` for a numeric key. Adding 0.0 normalizes -0.0, which Java orders separately from 0.0."""
    splits = sorted(
        {-math.inf, 0.0, math.inf, *(boundary + 0.0 for boundary in boundaries)}
    )
    bucketizer = Bucketizer(splits=splits, inputCol="_key", outputCol="_bucket")
    bucketed_df = bucketizer.transform(df.withColumn("_key", F.col(value_col) + 0.0))
    return bucketed_df.withColumn("_bucket", F.expr("coalesce(int(_bucket), 0)")).drop(
        "_key"
    )


def _bucketize_by_binary_search(
    df: DataFrame, order_by: Sequence[str], boundaries: list[Row]
) -> DataFrame:
    """Add ``_bucket``, the number of boundaries below each key. Unlike ``Bucketizer``, this supports any key type."""
    boundary_array = F.from_json(
        F.lit(json.dumps([boundary.asDict() for boundary in boundaries])),
        ArrayType(df.select(*order_by).schema),
    )
    step_sizes = [
        1 << power for power in reversed(range(max(1, len(boundaries).bit_length())))
    ]
    bucket_index = F.aggregate(
        F.lit(step_sizes),
        F.lit(0),
        lambda acc, step: F.when(
            F.get(boundary_array, acc + step - 1) < F.col("_key"), acc + step
        ).otherwise(acc),
    )
    return (
        df.withColumn("_key", F.struct(*order_by))
        .withColumn("_bucket", F.coalesce(bucket_index, F.lit(0)))
        .drop("_key")
    )


def _sample_keys(
    df: DataFrame, columns: Sequence[str], hash_cols: Sequence[str]
) -> list[Row]:
    """Sample ``columns`` from one random row per bucket. Once sorted, the samples bound buckets of similar size."""
    hash_sql = f"xxhash64({', '.join(hash_cols)})"
    hashed_df = with_sql(df, {"_slot": f"pmod({hash_sql}, {_get_num_buckets(df)})"})
    return (
        summarize(
            hashed_df,
            ["_slot"],
            **{name: f"min_by({name}, {hash_sql})" for name in columns},
        )
        .drop("_slot")
        .collect()
    )


def _compute_prefix_sum(
    bucketed_df: DataFrame,
    output_col: str,
    by: Sequence[str],
    order_by: Sequence[Column | str],
    weight: Column,
) -> DataFrame:
    partition_cols = ["_bucket", *by]
    cumulative_frame = (Window.unboundedPreceding, Window.currentRow)
    offset_window = (
        summary_window(by, "_size").orderBy("_bucket").rowsBetween(*cumulative_frame)
    )
    bucket_window = (
        Window.partitionBy(*partition_cols)
        .orderBy(*order_by)
        .rowsBetween(*cumulative_frame)
    )
    offsets_df = (
        bucketed_df.groupBy(*partition_cols)
        .agg(F.sum(weight).alias("_size"))
        .select(
            *partition_cols,
            (F.sum("_size").over(offset_window) - F.col("_size")).alias("_offset"),
        )
    )
    return (
        bucketed_df.withColumn(output_col, F.sum(weight).over(bucket_window) - weight)
        .join(offsets_df.hint("merge"), partition_cols)
        .withColumn(output_col, F.col(output_col) + F.col("_offset"))
        .drop("_bucket", "_offset")
    )


def with_prefix_sum(
    df: DataFrame,
    output_col: str,
    by: Sequence[str],
    order_by: Sequence[str],
    weight: Column,
) -> DataFrame:
    """Add the exclusive prefix sum of ``weight`` within each group.

    The ``order_by`` columns must be non-null and unique within a group. ``df`` is scanned three
    times, so it should be materialized.
    """
    boundaries = sorted(set(_sample_keys(df, order_by, [*by, *order_by])))
    if len(order_by) == 1 and isinstance(df.schema[order_by[0]].dataType, NumericType):
        bucketed_df = _bucketize_numeric(
            df, order_by[0], [value for (value,) in boundaries]
        )
    else:
        bucketed_df = _bucketize_by_binary_search(df, order_by, boundaries)
    return _compute_prefix_sum(bucketed_df, output_col, by, order_by, weight)


def with_position(
    df: DataFrame, output_col: str, by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add a 0-based row number within each group, in ascending ``order_by`` order; see :func:`with_prefix_sum`."""
    return with_prefix_sum(df, output_col, by, order_by, F.lit(1))


def with_line_position(
    df: DataFrame,
    output_col: str,
    by: Sequence[str],
    line_col: str,
    lines_per_bucket: int = 1 << 16,
) -> DataFrame:
    """Add a consecutive 0-based row number ordered by ``line_col``, which must be unique within each group."""
    bucketed_df = df.withColumn("_bucket", F.floor(F.col(line_col) / lines_per_bucket))
    return _compute_prefix_sum(bucketed_df, output_col, by, [line_col], F.lit(1))


def with_shuffled_position(
    df: DataFrame,
    output_col: str,
    by: Sequence[str],
    random_value: Column,
    stratum: str | None = None,
) -> DataFrame:
    """Add a 0-based row number within each group, ordered by a uniformly distributed ``random_value``.

    If a ``stratum`` column is given, rows in the same stratum get consecutive numbers.
    """
    bucket = uniform_to_index(random_value, _get_num_buckets(df))
    if stratum is not None:
        bucket = F.struct(stratum, bucket.alias("slice"))
    return _compute_prefix_sum(
        df.withColumn("_bucket", bucket), output_col, by, [random_value, "id"], F.lit(1)
    )


def _assign_salted_buckets(
    df: DataFrame, value_col: str, sample: Sequence[float]
) -> DataFrame:
    """Add ``_bucket`` and ``_salt``. The salt is 0 except for hot values, which are frequent enough to cause skew.

    Each hot value gets its own bucket, and its rows are distributed across positive salts.
    """
    n_partitions = get_shuffle_partitions(df.sparkSession)
    hot_threshold = max(1, len(sample) / n_partitions / 8)
    hot_values = [
        value + 0.0 for value, count in Counter(sample).items() if count > hot_threshold
    ]
    bucketed_df = _bucketize_numeric(
        df,
        value_col,
        [*sample, *(math.nextafter(value, math.inf) for value in hot_values)],
    )
    is_hot = (
        f"{value_col} + 0D IN ({sql.literals(hot_values)})" if hot_values else "false"
    )
    return with_sql(
        bucketed_df,
        {
            "_salt": f"coalesce(IF({is_hot}, 1 + pmod(hash(id), {n_partitions}), NULL), 0)"
        },
    )


def _compute_slot_totals(salted_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return bucket size (``_size``), cumulative count (``_through``) and group size (``n``) per salted bucket."""
    group_window = summary_window(by, "count")
    cumulative_window = group_window.orderBy("_bucket")
    windows = {
        "_size": cumulative_window.rangeBetween(0, 0),
        "_through": cumulative_window,
        "n": group_window,
    }
    counts_df = salted_df.groupBy("_bucket", "_salt", *by).count()
    return counts_df.withColumns(
        {name: F.sum("count").over(window) for name, window in windows.items()}
    ).drop("count")


def with_average_ranks(
    df: DataFrame, by: Sequence[str], rank_cols: Mapping[str, str]
) -> DataFrame:
    """Add 1-based ranks, averaged over ties, and the group size ``n``.

    ``rank_cols`` maps each output column to the column it ranks, which must hold finite numbers. The rank of
    a hot value is derived from its bucket size, so its rows are never shuffled to a single task. ``df``
    needs an ``id`` column and is scanned several times, so it should be materialized.
    """
    sampled_rows = _sample_keys(
        df, list(rank_cols.values()), [*by, "id", *rank_cols.values()]
    )
    partition_cols = ["_bucket", "_salt", *by]
    ranked_df = df
    for output_col, value_col in rank_cols.items():
        sample = [row[value_col] for row in sampled_rows]
        bucket_window = Window.partitionBy(*partition_cols).orderBy(value_col)
        ranked_df = (
            _assign_salted_buckets(ranked_df.drop("n"), value_col, sample)
            .withColumn(
                "_first_plus_last",
                F.rank().over(bucket_window) + F.count("*").over(bucket_window),
            )
            .join(
                _compute_slot_totals(
                    _assign_salted_buckets(df, value_col, sample), by
                ).hint("merge"),
                partition_cols,
            )
            .withColumn(
                output_col,
                F.expr(
                    "_through - _size + IF(_salt > 0, 1 + _size, _first_plus_last) / 2"
                ),
            )
            .drop("_bucket", "_salt", "_through", "_size", "_first_plus_last")
        )
    return ranked_df


def with_percentile_ranks(
    df: DataFrame, by: Sequence[str], rank_cols: Mapping[str, str]
) -> DataFrame:
    """Add average ranks divided by group size: 1, 2, 2, 3 become 0.25, 0.625, 0.625, 1."""
    ranked_df = with_average_ranks(materialized(df), by, rank_cols)
    return ranked_df.withColumns(
        {name: F.col(name) / F.col("n") for name in rank_cols}
    ).drop("n")


def top_n_per_group(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    output_col: str = "place",
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with a 1-based row number in ``output_col``.

    Spark applies the limit map-side, so large groups are reduced before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn(output_col, row_number).filter(F.col(output_col) <= limit)
