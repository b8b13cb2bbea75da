"""Test whether an AUC gain is statistically significant, using DeLong's paired standard error.

AUC is the mean placement value (the fraction of the opposite class that a row is correctly ranked against), so its
variance follows from the variance of those values. Models scored on the same rows have correlated errors, so their
row-wise difference varies far less than either model alone. A row's placement count is its overall rank minus its
within-class rank, which avoids a cross join of positives and negatives.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapfold.errors import SettingsError
from gapfold.operators.ordering import with_average_ranks
from gapfold.operators.reshape import summarize, with_sql
from gapfold.runtime import materialized

_SCORE_COLUMNS = ("prediction", "baseline")
_POSITIVES = "double(count_if(label = 1))"
_NEGATIVES = "double(count_if(label = 0))"


@dataclass(frozen=True)
class GainRule:
    """Thresholds that classify an AUC gain as 'stop', 'confirm' (run another experiment) or 'advance'.

    A gain that is null or below ``noise`` yields 'stop'. 'advance' requires a gain of at least ``min_gain`` whose
    two-sided confidence interval at the ``confidence`` level lies above 0.
    """

    noise: float = 0.00015
    min_gain: float = 0.0003
    confidence: float = 0.95

    def __post_init__(self) -> None:
        if not (self.noise <= self.min_gain and 0 < self.confidence < 1):
            raise SettingsError(f"gain rule out of range: {self}")

    def decision(self) -> Column:
        gain = F.col("gain")
        margin_of_error = NormalDist().inv_cdf((1 + self.confidence) / 2) * F.col(
            "gain_error"
        )
        should_advance = (gain >= self.min_gain) & (gain > margin_of_error)
        return (
            F.when(should_advance, "advance")
            .when(gain >= self.noise, "confirm")
            .otherwise("stop")
        )


def _with_placement_counts(pairs_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """For each score column, add the number of lower-scoring opposite-class rows in the group. Ties count as 0.5."""
    ranked_df = pairs_df.select(*group_cols, "id", "label", *_SCORE_COLUMNS)
    for scope, keys in {
        "overall": group_cols,
        "in_class": [*group_cols, "label"],
    }.items():
        ranked_df = with_average_ranks(
            materialized(ranked_df),
            keys,
            {f"{score}_{scope}": score for score in _SCORE_COLUMNS},
        )
    return with_sql(
        ranked_df,
        {
            f"below_{score}": f"{score}_overall - {score}_in_class"
            for score in _SCORE_COLUMNS
        },
    )


def _mean_placement_sql(count_expr: str) -> str:
    return f"try_divide(sum({count_expr}) FILTER (WHERE label = 1), {_POSITIVES} * {_NEGATIVES})"


def _standard_error_sql(count_expr: str) -> str:
    class_variances = [
        f"try_divide(var_samp({count_expr}) FILTER (WHERE label = {label}), {n_same} * pow({n_opposite}, 2))"
        for label, n_same, n_opposite in (
            (1, _POSITIVES, _NEGATIVES),
            (0, _NEGATIVES, _POSITIVES),
        )
    ]
    return f"sqrt({' + '.join(class_variances)})"


def compute_paired_aucs(pairs_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute each group's exact ``auc`` for ``prediction`` and its ``gain`` over ``baseline``, with standard errors.

    ``pairs_df`` must have one row per group and ``id``, with a 0/1 ``label`` and finite values for both scores.
    AUCs require at least one row per class and standard errors at least two; otherwise they are null.
    """
    diff_expr = "below_prediction - below_baseline"
    return summarize(
        _with_placement_counts(pairs_df, group_cols),
        group_cols,
        n="count(*)",
        auc=_mean_placement_sql("below_prediction"),
        auc_error=_standard_error_sql("below_prediction"),
        baseline_auc=_mean_placement_sql("below_baseline"),
        gain=_mean_placement_sql(diff_expr),
        gain_error=_standard_error_sql(diff_expr),
    )
