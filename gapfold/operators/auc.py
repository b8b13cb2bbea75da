"""ROC-AUC per group, either exact or with a guaranteed error bound.

Inputs must have the grouping columns, a 0/1 ``label`` and a ``prediction``. Ties count as half a win. AUC is
null for a group that lacks either class or contains a non-finite score.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gapfold.functions import sql
from gapfold.functions.numeric import is_finite
from gapfold.operators.lookups import join_lookup
from gapfold.operators.reshape import (
    explode_values,
    summarize,
    summarize_partial,
    summary_window,
    union_all,
    with_sql,
)
from gapfold.operators.score_runs import count_wins_within_ranges
from gapfold.runtime import checkpoint_df

# At or above this many rows per group, the per-row cost outweighs the startup overhead of the Python passes.
MIN_PACKED_ROWS = 20_000

_BINS_PER_LOGIT = 256
# Widen the bounds by more than their rounding error so that tied candidates are never pruned.
_ROUNDING_TOLERANCE = 1e-12
_CLASS_COUNTS = {
    "positives": "count_if(label = 1)",
    "negatives": "count_if(label != 1)",
}


def _cast_to_decimal(count_expr: str) -> str:
    """Cast a count to decimal, since pair counts overflow 64 bits at a few billion rows."""
    return f"CAST({count_expr} AS decimal(19,0))"


def _combine_ranges(
    ranges_df: DataFrame, by: Sequence[str], **extras: str
) -> DataFrame:
    """Aggregate each group's ascending score ranges into ``n``, ``n_positive`` and ``auc``.

    Within a range, ``half_wins`` counts 2 for each pair where the positive scores higher and 1 for each tie.
    Across ranges, a positive outranks every negative in an earlier range.
    """
    cumulative_negatives = F.sum("negatives").over(
        summary_window(by, "negatives").orderBy("range")
    )
    half_wins = (
        f"sum(half_wins + {_cast_to_decimal('2 * (through - negatives)')} * positives)"
    )
    max_half_wins = f"{_cast_to_decimal('2 * sum(negatives)')} * sum(positives)"
    return summarize(
        ranges_df.withColumn("through", cumulative_negatives),
        by,
        n="coalesce(sum(positives + negatives), 0)",
        n_positive="coalesce(sum(positives), 0)",
        auc=f"IF(bool_and(finite), try_divide(double({half_wins}), double({max_half_wins})), NULL)",
        **extras,
    )


def _ranged_tallies(
    rows: DataFrame,
    by: Sequence[str],
    details: Sequence[str] = (),
    n_tasks: int | None = None,
) -> DataFrame:
    """Count each class per group, ``details`` and distinct score, and assign an ascending score ``range`` ID.

    Tied scores are aggregated first to avoid skew. Range partitioning then splits large groups evenly,
    regardless of their score distribution. The range boundaries are fixed before the shuffle, so a retried
    task gets the same range.

    ``n_tasks`` sets both the number of partial aggregation tasks, each of which may emit a count for the same score,
    and the number of ranges, each sorted by its own task. Without it, Spark coalesces partitions by their compressed
    size, which greatly underestimates the cost of counting and sorting.
    """
    group_cols = [*by, *details, "prediction"]
    if n_tasks:
        counts_df = summarize_partial(rows, group_cols, n_tasks, **_CLASS_COUNTS)
        ranged_df = counts_df.repartitionByRange(n_tasks, *by, "prediction").withColumn(
            "range", F.spark_partition_id()
        )
        return ranged_df.repartitionById(n_tasks, "range")
    counts_df = summarize(rows, group_cols, **_CLASS_COUNTS)
    ranged_df = counts_df.repartitionByRange(*by, "prediction").withColumn(
        "range", F.spark_partition_id()
    )
    return ranged_df.repartition(*by, "range")


def _sum_of_products(cumulative_col: str, count_col: str) -> str:
    """Return SQL for the sum of ``cumulative_col * count_col``.

    Decimal arithmetic is slow, so products are only computed for scores shared by multiple rows.
    """
    singleton_sum = f"sum(IF({count_col} = 1, {cumulative_col}, 0))"
    return f"({_cast_to_decimal(singleton_sum)} + coalesce(sum({_cast_to_decimal(cumulative_col)} * {count_col}) FILTER (WHERE {count_col} > 1), 0))"


def _count_wins_within_ranges(tallies: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute ``half_wins`` per range, using ``2 * wins + ties = (wins + ties) + all_pairs - (losses + ties)``."""
    score_window = Window.partitionBy(*by, "range").orderBy("prediction")
    cumulative_df = tallies.withColumns(
        {f"{name}_so_far": F.sum(name).over(score_window) for name in _CLASS_COUNTS}
    )
    wins_and_ties = _sum_of_products("negatives_so_far", "positives")
    losses_and_ties = _sum_of_products("positives_so_far", "negatives")
    return summarize(
        cumulative_df,
        [*by, "range"],
        positives="sum(positives)",
        negatives="sum(negatives)",
        half_wins=f"{wins_and_ties} + {_cast_to_decimal('sum(positives)')} * sum(negatives) - {losses_and_ties}",
        finite=F.bool_and(is_finite("prediction")),
    )


def roc_auc(
    rows: DataFrame, by: Sequence[str], n_tasks: int | None = None, group_rows: int = 0
) -> DataFrame:
    """Compute exact AUC, returning one row per group with ``n``, ``n_positive`` and ``auc``.

    Sorting is distributed evenly across ``n_tasks``. When there are few groups, pass their approximate size as
    ``group_rows`` so that large groups are sorted in packed arrays.
    """
    if (
        by
        and group_rows >= MIN_PACKED_ROWS
        and dict(rows.dtypes)["prediction"] in ("double", "float")
    ):
        return _combine_ranges(
            count_wins_within_ranges(rows, by, group_rows, n_tasks), by
        )
    return _combine_ranges(
        _count_wins_within_ranges(_ranged_tallies(rows, by, n_tasks=n_tasks), by), by
    )


def _logit_bin(score: str) -> str:
    """Return SQL that assigns equal-width bins on the logit scale, to separate scores clustered near 0 and 1."""
    clipped = f"least(greatest({score}, 1e-16), 1 - 1e-16)"
    return f"floor(ln({clipped} / (1 - {clipped})) * {_BINS_PER_LOGIT})"


def estimate_auc_with_error_bound(
    rows: DataFrame, by: Sequence[str], subsets: Sequence[str] = ("true",)
) -> DataFrame:
    """Estimate ``auc`` and its maximum ``error`` from a histogram instead of a sort.

    Returns one row per group and ``subset``, the index of a SQL condition in ``subsets``. Only pairs within the same
    bin are ambiguous, and they count as ties. Each task shuffles at most one row per group and bin.
    """

    def build_class_counts(condition: str) -> str:
        return sql.struct(
            **{
                name: f"{count} FILTER (WHERE {condition})"
                for name, count in _CLASS_COUNTS.items()
            }
        )

    bins_df = summarize(
        with_sql(rows, {"range": _logit_bin("prediction")}),
        [*by, "range"],
        tallies=sql.array(map(build_class_counts, subsets)),
        finite=F.bool_and(is_finite("prediction")),
        mixed="min(prediction) < max(prediction)",
    )
    subset_bins_df = bins_df.selectExpr(
        "*", "posexplode(tallies) AS (subset, own)"
    ).select("*", "own.*")
    ranges_df = with_sql(
        subset_bins_df, {"half_wins": f"{_cast_to_decimal('positives')} * negatives"}
    )
    estimates = _combine_ranges(
        ranges_df, [*by, "subset"], in_doubt="sum(IF(mixed, double(half_wins), 0))"
    )
    error_expr = "IF(auc IS NULL, 0, in_doubt / 2 / n_positive / (n - n_positive))"
    return with_sql(estimates, {"error": error_expr}).drop("in_doubt")


def may_be_best(by: Sequence[str]) -> Column:
    """Return a condition that is true unless another candidate's AUC is provably higher on the same subset.

    Applies to the output of :func:`estimate_auc_with_error_bound`, with a few candidates per ``by`` group.
    """
    best_lower_bound = F.max(F.col("auc") - F.col("error")).over(
        Window.partitionBy(*by, "subset")
    )
    return (
        F.col("auc") + F.col("error") + _ROUNDING_TOLERANCE >= best_lower_bound
    ).eqNullSafe(True)


def approximate_auc(
    rows: DataFrame, by: Sequence[str], tolerance: float = 0.001
) -> DataFrame:
    """Compute AUC per group to within ``tolerance``.

    Uses :func:`estimate_auc_with_error_bound`, falling back to exact AUC for the rare groups that exceed the tolerance.
    """
    estimates = checkpoint_df(estimate_auc_with_error_bound(rows, by))
    exceeds_tolerance = F.col("error") > tolerance
    accepted_df = estimates.filter(~exceeds_tolerance).drop("subset", "error")
    fallback_groups = estimates.filter(exceeds_tolerance).select(*by)
    if fallback_groups.isEmpty():
        return accepted_df
    return accepted_df.unionByName(
        roc_auc(join_lookup(rows, fallback_groups, by, "left_semi"), by)
    )


def compute_sliced_auc(
    by: Sequence[str],
    *sources: tuple[DataFrame, Mapping[str, str]],
    n_tasks: int | None = None,
) -> DataFrame:
    """Compute exact AUC per group, ``slicing`` and ``slice``, for any number of overlapping slices at once.

    Each source is a DataFrame and its named slicings. A slicing is an integer SQL expression: rows with the
    same value belong to the same slice, and null excludes the row. Rows are exploded into their slices only
    after the shuffles. Each source's sorting is distributed evenly across ``n_tasks``.
    """
    slicing_names = [name for _, slicings in sources for name in slicings]
    group_cols = [*by, "slicing", "slice"]

    def compute_range_stats(rows: DataFrame, slicings: Mapping[str, str]) -> DataFrame:
        slice_exprs = {
            f"_slice_{name}": f"bigint({value})" for name, value in slicings.items()
        }
        tags = sql.array(
            sql.struct(slicing=str(slicing_names.index(name)), slice=f"_slice_{name}")
            for name in slicings
        )
        counts_df = _ranged_tallies(
            with_sql(rows, slice_exprs), by, list(slice_exprs), n_tasks
        )
        return _count_wins_within_ranges(
            counts_df.selectExpr("*", f"inline({tags})").filter("slice IS NOT NULL"),
            group_cols,
        )

    auc_df = _combine_ranges(
        union_all(compute_range_stats(*source) for source in sources), group_cols
    )
    return with_sql(
        auc_df, {"slicing": f"array({sql.literals(slicing_names)})[slicing]"}
    )


def subset(condition: str) -> str:
    """Return a slicing with a single slice containing the rows that match a SQL ``condition``."""
    return f"IF({condition}, 0, NULL)"


def value_for_slicing(name: str, value: str = "auc") -> Column:
    """Return the SQL expression ``value`` for the result rows of slicing ``name``, and null for all other rows."""
    return F.expr(f"IF(slicing = {sql.literal(name)}, {value}, NULL)")


def with_empty_slices(
    auc_df: DataFrame, by: Sequence[str], name: str, values: Iterable[str | int]
) -> DataFrame:
    """Ensure every group has a row for each of the ``values`` of column ``name``. Added rows have ``n`` = 0."""
    return summarize(
        explode_values(auc_df.withColumnRenamed(name, "_found"), name, values),
        [*by, name],
        n=f"sum(IF(_found = {name}, n, 0))",
        auc=f"max(IF(_found = {name}, auc, NULL))",
    )
