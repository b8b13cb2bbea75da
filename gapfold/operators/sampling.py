"""Seeded folds, samples and holdouts of exact size.

``sample`` and ``sampleBy`` give only approximate sizes. Here rows are numbered in the order of a
hash of their id, so counts are exact and the result does not depend on partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapfold.errors import DataError, SettingsError
from gapfold.functions.draws import uniform
from gapfold.functions.numeric import all_zero
from gapfold.operators.id_sets import compare_with_base
from gapfold.operators.ordering import with_shuffled_position
from gapfold.operators.reshape import explode_values, summary_window, with_sql
from gapfold.operators.validation import require_empty


def assign_stratified_folds(
    rows: DataFrame, label_col: str, n_folds: int, seeds: Sequence[int]
) -> DataFrame:
    """Repeat the rows for each seed (``random_state``) and add a stratified ``fold``.

    Rows are shuffled within each class and assigned round-robin, class by class, so fold sizes differ
    by at most 1, both overall and within each class.
    """
    if n_folds < 2 or not seeds or len(set(seeds)) < len(seeds):
        raise SettingsError(
            "cross-validation needs two or more folds and distinct seeds"
        )
    n_rows, has_both_classes = rows.agg(
        F.count("*"), F.min(label_col) < F.max(label_col)
    ).first()
    if n_rows < n_folds or not has_both_classes:
        raise DataError(
            f"{n_folds} stratified folds need that many rows and both classes"
        )
    seeded_df = explode_values(rows, "random_state", seeds)
    random_key = uniform("fold", "random_state", "id")
    shuffled_df = with_shuffled_position(
        seeded_df, "fold", ["random_state"], random_key, stratum=label_col
    )
    return shuffled_df.withColumn("fold", (F.col("fold") % n_folds).cast("int"))


def _exact_share(fraction: float) -> Column:
    """Multiply ``n`` by the fraction, using decimal arithmetic so that halves are exact."""
    return F.col("n") * F.lit(fraction).cast("decimal(14,12)")


def rounded_share(fraction: float) -> Column:
    """Return a fraction of the group size ``n``, rounded half to even."""
    return F.bround(_exact_share(fraction)).cast("bigint")


def sample_size(*, fraction: float | None = None, rows: int | None = None) -> Column:
    """Return the sample size for either a fraction (rounded down) or a row count (capped at ``n``)."""
    if fraction is not None and rows is None and 0 < fraction <= 1:
        return F.floor(_exact_share(fraction)).cast("bigint")
    if rows is not None and fraction is None and rows > 0:
        return F.least(F.lit(rows), F.col("n"))
    raise SettingsError(
        "ask for either a fraction within (0, 1] or a positive number of rows"
    )


def holdout_size(fraction: float, keep_at_least: int) -> Column:
    """Return the holdout size: at least one row, provided ``keep_at_least`` rows remain for training."""
    if not 0 < fraction < 1:
        raise SettingsError("the holdout fraction must lie between 0 and 1")
    return F.least(
        F.greatest(F.lit(1), rounded_share(fraction)), F.col("n") - keep_at_least
    )


def _allocate_stratum_quotas(
    rows: DataFrame, by: Sequence[str], strata: Sequence[str], size: Column
) -> DataFrame:
    """Compute each stratum's ``_quota`` by the largest remainder method, with its group's ``n`` and ``n_selected``."""
    group_window = summary_window(by, "count")
    quota_numerator = F.col("n_selected").cast("decimal(19,0)") * F.col("count")
    base_quota = F.call_function("div", quota_numerator, F.col("n"))
    n_unallocated = F.col("n_selected") - F.sum(base_quota).over(group_window)
    remainder_rank = F.row_number().over(
        group_window.orderBy((quota_numerator % F.col("n")).desc(), *strata)
    )
    return (
        rows.groupBy(*strata)
        .count()
        .withColumn("n", F.sum("count").over(group_window))
        .withColumn("n_selected", size)
        .select(
            *strata,
            "n",
            "n_selected",
            (base_quota + (remainder_rank <= n_unallocated).cast("int")).alias(
                "_quota"
            ),
        )
    )


def mark_sample(
    rows: DataFrame,
    by: Sequence[str],
    size: Column,
    random_key: Column,
    label_col: str | None = None,
) -> DataFrame:
    """Mark exactly ``size`` rows of each group as ``selected``; also add ``n`` and ``n_selected``.

    ``size`` is an expression in the group size ``n``. With ``label_col``, the sample is stratified by the
    largest remainder method. Groups are folds or requests, so the quota table is small enough to broadcast.
    """
    strata = [*by, *([label_col] if label_col else [])]
    if not strata:
        raise SettingsError("a sample needs group columns or a label")
    return (
        with_shuffled_position(rows, "_position", strata, random_key)
        .join(F.broadcast(_allocate_stratum_quotas(rows, by, strata, size)), strata)
        .withColumn("selected", F.col("_position") < F.col("_quota"))
        .drop("_position", "_quota")
    )


def sample_and_assign_folds(
    rows: DataFrame, label_col: str, size: Column, n_folds: int, seed: int
) -> DataFrame:
    """Take a stratified sample of ``size`` rows, adding the seed as ``random_state`` and a stratified ``fold``.

    Both steps share one shuffle: the first rows of each class form the sample and are assigned to folds round-robin.
    """
    if n_folds < 2:
        raise SettingsError("cross-validation needs two or more folds")
    quotas = dict(
        sorted(
            _allocate_stratum_quotas(rows, [], [label_col], size)
            .select(label_col, "_quota")
            .filter("_quota > 0")
            .collect()
        )
    )
    if sum(quotas.values()) < n_folds or len(quotas) < 2:
        raise DataError(
            f"{n_folds} stratified folds need that many rows and both classes"
        )
    when_clauses = [
        f"WHEN {label_col} = {label} AND _position < {quota} THEN int((_position + {offset}) % {n_folds})"
        for (label, quota), offset in zip(
            quotas.items(), accumulate(quotas.values(), initial=0)
        )
    ]
    shuffled_df = with_shuffled_position(
        rows, "_position", [label_col], uniform("sample", seed, "id")
    )
    assigned_df = with_sql(
        shuffled_df,
        {"random_state": str(seed), "fold": f"CASE {' '.join(when_clauses)} END"},
    )
    return assigned_df.filter("fold IS NOT NULL").drop("_position")


def mark_holdout(
    train_df: DataFrame,
    fraction: float,
    seed: int,
    label_col: str | None = None,
    by: Sequence[str] = ("fold",),
) -> DataFrame:
    """Mark a holdout set within each ``fold``'s training rows, adding ``n``, ``n_holdout`` and ``holdout``.

    With ``label_col``, the holdout is stratified. Each fold is sampled independently. If all rows
    belong to one fold, ``by`` does not need to include ``fold``.
    """
    size = holdout_size(fraction, keep_at_least=2 if label_col else 1)
    marked_df = mark_sample(
        train_df, by, size, uniform("holdout", seed, "fold", "id"), label_col
    )
    return marked_df.withColumnsRenamed(
        {"n_selected": "n_holdout", "selected": "holdout"}
    )


def compare_fold_assignments(
    other_df: DataFrame,
    base_df: DataFrame,
    by: Sequence[str],
    on: Sequence[str] = ("id",),
) -> DataFrame:
    """Compare each group's fold assignments with those in ``base_df``."""
    is_same_fold = F.col("fold") == F.col("base_fold")
    counts_df = compare_with_base(
        other_df,
        base_df.select(*on, "fold"),
        by,
        on,
        {"n_same": is_same_fold, "n_different": ~is_same_fold},
    )
    return counts_df.select(
        *by,
        "n_same",
        "n_different",
        F.col("n_only_base").alias("n_missing"),
        F.col("n_only_other").alias("n_extra"),
    ).withColumn("agrees", all_zero(["n_different", "n_missing", "n_extra"]))


def require_same_folds(
    folds_df: DataFrame, base_df: DataFrame, error_message: str
) -> None:
    """Raise an error unless the ``(random_state, id, fold)`` table matches ``base_df`` exactly."""
    comparison_df = compare_fold_assignments(
        folds_df, base_df, by=[], on=["random_state", "id"]
    )
    require_empty(comparison_df.filter(~F.col("agrees")), error_message)


def compute_fold_sizes(
    assignments_df: DataFrame, labels_df: DataFrame, by: Sequence[str], n_folds: int
) -> DataFrame:
    """Count the validation and training rows in every fold of every stored split, including empty folds."""
    per_fold_df = (
        assignments_df.join(labels_df, "id", "left")
        .groupBy(*by, F.col("fold").alias("own_fold"))
        .agg(
            F.count("*").alias("assigned"),
            F.count("label").alias("rows"),
            F.sum("label").alias("positive"),
        )
    )
    is_validation = F.col("own_fold") == F.col("fold")
    count_specs = {
        "n_assigned": (is_validation, "assigned"),
        "n_valid": (is_validation, "rows"),
        "n_valid_positive": (is_validation, "positive"),
        "n_train": (~is_validation, "rows"),
        "n_train_positive": (~is_validation, "positive"),
    }
    return (
        explode_values(per_fold_df, "fold", range(n_folds))
        .groupBy(*by, "fold")
        .agg(
            *[
                F.zeroifnull(F.sum(F.when(condition, F.col(source_col)))).alias(name)
                for name, (condition, source_col) in count_specs.items()
            ]
        )
        .withColumn(
            "covered",
            (F.col("n_assigned") > 0) & (F.col("n_assigned") == F.col("n_valid")),
        )
    )
