"""Quality metrics for classifier runs, overall and by row completeness.

Scored rows have ``id``, ``label``, ``prediction`` and ``bits``, a bitmask of the core fields present.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapfold.functions.numeric import failed_checks, is_finite
from gapfold.functions.patterns import complete_bitmask, field_bits
from gapfold.operators.auc import value_for_slicing, roc_auc, compute_sliced_auc, subset
from gapfold.operators.lookups import join_lookup
from gapfold.operators.missingness import count_patterns
from gapfold.operators.predictions import LatestWrites, with_mean_rows
from gapfold.operators.reshape import row_count, summarize
from gapfold.runtime import checkpoint_df
from gapfold.spec import TableSpec

# One slice per seed, and one per seed and fold.
_MODEL_SLICINGS = {
    "seed": "random_state",
    "fold": "shiftleft(bigint(random_state), 32) + fold",
}


def completeness_slicings(spec: TableSpec) -> dict[str, str]:
    """Return slicings for all rows and for rows with all core fields, a missing core field or a missing leading field."""
    complete_mask = complete_bitmask(spec.core)
    leading_mask = sum(field_bits(spec.core)[name] for name in spec.leading)
    return {
        "overall": subset("true"),
        "core_complete": subset(f"bits = {complete_mask}"),
        "core_incomplete": subset(f"bits != {complete_mask}"),
        "top3_incomplete": subset(f"bits & {leading_mask} != {leading_mask}"),
    }


def auc_mean_std_aggs(slicing: str) -> list[Column]:
    """Return aggregate expressions for the mean and population standard deviation of one slicing's AUCs."""
    auc = value_for_slicing(slicing)
    return [
        F.avg(auc).alias(f"{slicing}_auc_mean"),
        F.stddev_pop(auc).alias(f"{slicing}_auc_std"),
    ]


def summarize_predictions(
    scored_df: DataFrame, by: Sequence[str], n_labelled: Column
) -> DataFrame:
    """Compute AUC, coverage and score statistics per group. The statistics are null if any score is not finite."""
    n_not_finite = F.count_if(~is_finite("prediction"))
    stat_funcs = {
        "pred_min": F.min,
        "pred_max": F.max,
        "pred_mean": F.avg,
        "pred_std": F.stddev_pop,
    }
    stats_df = scored_df.groupBy(*by).agg(
        n_not_finite.alias("n_not_finite"),
        *[
            F.when(n_not_finite == 0, stat_func("prediction")).alias(name)
            for name, stat_func in stat_funcs.items()
        ],
    )
    coverage = (F.col("n") / n_labelled).alias("coverage")
    return (
        roc_auc(scored_df, by)
        .join(stats_df, by)
        .select(*by, "n", coverage, "n_not_finite", "auc", *stat_funcs)
    )


def with_pattern_weights(
    aucs_df: DataFrame, population_df: DataFrame, spec: TableSpec
) -> DataFrame:
    """Add a ``weight`` to each 'pattern' slice with a non-null AUC: the pattern's row count in ``population_df``."""
    pattern_counts_df = count_patterns(population_df, spec.core).select(
        F.col("bits").cast("bigint").alias("slice"), "rows"
    )
    weight = value_for_slicing("pattern", "IF(auc IS NULL, NULL, rows)")
    return aucs_df.join(F.broadcast(pattern_counts_df), "slice", "left").withColumn(
        "weight", weight
    )


def weighted_auc() -> Column:
    """Return an aggregate over :func:`with_pattern_weights` output that estimates the AUC in that population."""
    return F.try_divide(F.sum(F.col("weight") * F.col("auc")), F.sum("weight"))


def _build_source_with_means(
    scored_df: DataFrame,
    mean_slicings: Mapping[str, str],
    model_slicings: Mapping[str, str],
) -> tuple[DataFrame, dict[str, str]]:
    """Combine per-fold rows and per-id means into one sliced AUC source, so that they share every shuffle and join."""
    mean_only_slicings = {
        name: f"IF(random_state IS NULL, {expression}, NULL)"
        for name, expression in mean_slicings.items()
    }
    return with_mean_rows(scored_df), mean_only_slicings | dict(model_slicings)


def scorecard(
    scored_df: DataFrame,
    by: Sequence[str],
    population_df: DataFrame,
    spec: TableSpec,
    n_tasks: int | None = None,
) -> DataFrame:
    """Compute all summary metrics per group from one grouped AUC, with the sort balanced across ``n_tasks`` tasks.

    Pattern AUCs are weighted by the missingness patterns in ``population_df``, usually the test set. If
    the rows have ``random_state`` and ``fold``, the main metrics use each id's mean prediction and the
    AUC mean and standard deviation across seeds and folds are populated; otherwise those columns are null.
    """
    slicings = completeness_slicings(spec) | {"pattern": "bits"}
    del slicings["core_complete"]
    source = (
        _build_source_with_means(scored_df, slicings, _MODEL_SLICINGS)
        if "fold" in scored_df.columns
        else (scored_df, slicings)
    )
    aucs_df = with_pattern_weights(
        compute_sliced_auc(by, source, n_tasks=n_tasks), population_df, spec
    )
    complete_auc_expr = f"IF(slice = {complete_bitmask(spec.core)}, auc, NULL)"
    return aucs_df.groupBy(*by).agg(
        F.max(value_for_slicing("overall", "n")).alias("n"),
        F.max(value_for_slicing("overall")).alias("oof_auc"),
        F.max(value_for_slicing("pattern", complete_auc_expr)).alias(
            "core_complete_auc"
        ),
        F.max(value_for_slicing("core_incomplete")).alias("core_incomplete_auc"),
        F.max(value_for_slicing("top3_incomplete")).alias("top3_incomplete_auc"),
        weighted_auc().alias("test_pattern_weighted_auc"),
        *auc_mean_std_aggs("seed"),
        *auc_mean_std_aggs("fold"),
    )


def compute_seed_aucs(
    scored_df: DataFrame, by: Sequence[str], n_tasks: int | None = None
) -> DataFrame:
    """Compute the AUC of each 'seed' slice and the 'overall' AUC of the per-id mean predictions."""
    return compute_sliced_auc(
        by,
        _build_source_with_means(
            scored_df, {"overall": subset("true")}, {"seed": "random_state"}
        ),
        n_tasks=n_tasks,
    )


@dataclass(frozen=True)
class ClassifierGate:
    """Quality thresholds a classifier run must meet to be used downstream."""

    min_auc: float = 0.968
    min_probe_auc: float = 0.965
    min_coverage: float = 1.0
    min_folds: int = 5
    min_incomplete_auc: float | None = None
    slack: float = 1e-12

    def decide(self, runs_df: DataFrame) -> DataFrame:
        """Add ``reasons`` and ``passed`` to rows with ``mode``, ``coverage``, ``auc`` and ``n_splits``.

        A 'smoke' run never passes, and a single-fold 'probe' run is evaluated on its AUC only.
        """

        def meets_threshold(name: str, threshold: float) -> Column:
            return F.col(name) + self.slack >= threshold

        full_run_checks = {
            "coverage": meets_threshold("coverage", self.min_coverage),
            "auc": meets_threshold("auc", self.min_auc),
            "folds": meets_threshold("n_splits", self.min_folds),
        }
        if self.min_incomplete_auc is not None:
            full_run_checks["incomplete_auc"] = meets_threshold(
                "core_incomplete_auc", self.min_incomplete_auc
            )
        reasons = (
            F.when(F.col("mode") == "smoke", F.lit(["smoke"]))
            .when(
                F.col("mode") == "probe",
                failed_checks({"auc": meets_threshold("auc", self.min_probe_auc)}),
            )
            .otherwise(failed_checks(full_run_checks))
        )
        return runs_df.withColumn("reasons", reasons).withColumn(
            "passed", F.size("reasons") == 0
        )


@dataclass(frozen=True)
class FeatureRule:
    """Minimum gains over the baseline recipe, on the same rows and folds, required to keep added features."""

    min_gain: float = 0.0003
    min_incomplete_gain: float = 0.0
    min_folds_improved: int = 3

    def holds(self) -> Column:
        return (
            (F.col("auc_gain") >= self.min_gain)
            & (F.col("incomplete_gain") >= self.min_incomplete_gain)
            & (F.col("folds_improved") >= self.min_folds_improved)
        ).eqNullSafe(True)


@dataclass(frozen=True)
class PromotionRule:
    """Minimum gains required for a challenger to replace the baseline."""

    min_gain: float = 0.0003
    min_incomplete_gain: float = 0.001
    min_complete_gain: float = -0.0002
    min_folds_improved: int = 3

    def holds(self) -> Column:
        return (
            (F.col("auc_gain") >= self.min_gain)
            & (F.col("incomplete_gain") >= self.min_incomplete_gain)
            & (F.col("complete_gain") >= self.min_complete_gain)
            & (F.col("folds_improved") >= self.min_folds_improved)
            & (F.col("coverage") == 1)
        ).eqNullSafe(True)


def compute_comparison_aucs(
    scored_df: DataFrame, key_col: str, spec: TableSpec
) -> DataFrame:
    """Compute the AUCs used by :func:`compute_auc_gains` per ``key_col``: overall, by completeness and by fold."""
    slicings = completeness_slicings(spec) | {"fold": "fold"}
    del slicings["top3_incomplete"]
    return compute_sliced_auc([key_col], (scored_df, slicings))


def compute_auc_gains(aucs_df: DataFrame, key_col: str, baseline: str) -> DataFrame:
    """Compute ``oof_auc`` and gains over ``baseline`` per ``key_col`` from materialized :func:`compute_comparison_aucs` output."""
    baseline_df = aucs_df.filter(F.col(key_col) == baseline).select(
        "slicing", "slice", F.col("auc").alias("baseline_auc")
    )
    gain = "auc - baseline_auc"
    return summarize(
        join_lookup(aucs_df, baseline_df, ["slicing", "slice"], "left"),
        [key_col],
        oof_auc=F.max(value_for_slicing("overall")),
        auc_gain=F.max(value_for_slicing("overall", gain)),
        complete_gain=F.max(value_for_slicing("core_complete", gain)),
        incomplete_gain=F.max(value_for_slicing("core_incomplete", gain)),
        folds_improved=F.count_if(value_for_slicing("fold", gain) > 0).cast("int"),
    )


def compute_gains_over_baseline(
    writes: LatestWrites, labels_df: DataFrame, baseline: str, spec: TableSpec
) -> DataFrame:
    """Compute each non-baseline run's coverage and its AUC gains overall, by completeness and by fold."""
    aucs_df = checkpoint_df(
        writes.named(compute_comparison_aucs(writes.scored(labels_df), "run_no", spec))
    )
    gains_df = (
        compute_auc_gains(aucs_df, "run_id", baseline)
        .filter(F.col("run_id") != baseline)
        .drop("oof_auc")
    )
    scored_ids_df = (
        writes.rows("split = 'valid'")
        .select("run_no", "id")
        .distinct()
        .join(labels_df, "id")
    )
    coverage_df = summarize(
        scored_ids_df, ["run_no"], coverage=F.count("*") / row_count(labels_df)
    )
    return writes.named(coverage_df).join(gains_df, "run_id")
