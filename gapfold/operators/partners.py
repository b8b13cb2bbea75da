"""Screen candidate runs for blending with the leading run.

Tuning and evaluating a blend weight on the same rows always shows a gain, so each fold's weight is tuned on the
other folds.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapfold.functions import sql
from gapfold.functions.numeric import is_finite, pearson
from gapfold.operators.auc import (
    estimate_auc_with_error_bound,
    may_be_best,
    value_for_slicing,
    compute_sliced_auc,
    subset,
)
from gapfold.operators.lookups import LookupTable
from gapfold.operators.predictions import get_labelled_oof
from gapfold.operators.reshape import explode_values, row_count, summarize, with_sql
from gapfold.operators.scorecards import completeness_slicings
from gapfold.runtime import materialized, spread
from gapfold.spec import TableSpec

_RUN_KEY = ["run_no"]


@dataclass(frozen=True)
class PartnerRule:
    """Thresholds for a blend partner: high standalone AUC, limited correlation with the leader, gains in most folds."""

    min_auc: float = 0.96
    max_pearson: float = 0.99
    min_gain: float = 0.0003
    min_folds_improved: int = 3
    min_incomplete_gain: float = 0.0

    def holds(self) -> Column:
        return (
            (F.col("auc") >= self.min_auc)
            & (F.col("pearson") < self.max_pearson)
            & (F.col("blend_gain") >= self.min_gain)
            & (F.col("folds_improved") >= self.min_folds_improved)
            & (F.col("incomplete_gain") >= self.min_incomplete_gain)
        ).eqNullSafe(True)


def _blend_sql(weight_sql: str) -> str:
    return f"{weight_sql} * leader + (1D - {weight_sql}) * own"


def _select_fold_weights(pairs_df: DataFrame, n_folds: int, steps: int) -> DataFrame:
    """Grid-search the leader's blend ``weights`` for each run, holding out one fold at a time.

    The smallest weight is chosen when AUCs are tied or undefined. Histogram-based AUC bounds prune most weights, so
    rows are sorted only for weights that could still be optimal for some fold.
    """
    df = spread(pairs_df, "id")
    blend_exprs = {"prediction": _blend_sql(f"(step / {steps}D)")}
    train_filters = [f"fold != {fold}" for fold in range(n_folds)]
    bounds_df = estimate_auc_with_error_bound(
        with_sql(explode_values(df, "step", range(steps + 1)), blend_exprs),
        [*_RUN_KEY, "step"],
        train_filters,
    )
    flagged_steps_df = bounds_df.filter("auc IS NOT NULL OR step = 0").withColumn(
        "is_open", may_be_best(_RUN_KEY) | F.isnull("auc")
    )
    steps_lookup = LookupTable(
        summarize(
            flagged_steps_df.filter("is_open"), _RUN_KEY, steps="collect_set(step)"
        )
    )
    grid_df = with_sql(
        steps_lookup.onto(df, _RUN_KEY).selectExpr("*", "explode(steps) AS step"),
        blend_exprs,
    )
    auc_df = compute_sliced_auc(
        [*_RUN_KEY, "step"],
        (
            grid_df,
            {
                f"without{fold}": subset(condition)
                for fold, condition in enumerate(train_filters)
            },
        ),
    )
    best_step_exprs = [
        f"max_by(step, IF(slicing = 'without{fold}', struct(auc, -step), NULL))"
        for fold in range(n_folds)
    ]
    return summarize(
        auc_df,
        _RUN_KEY,
        weights=sql.array(
            f"coalesce({step}, 0) / {steps}D" for step in best_step_exprs
        ),
    )


def _gains(weighted_df: DataFrame, spec: TableSpec) -> DataFrame:
    slicings = {
        name: completeness_slicings(spec)[name]
        for name in ("overall", "core_incomplete")
    } | {"fold": "fold"}
    scores_sql = f"explode(map('leader', leader, 'own', own, 'blend', {_blend_sql('weights[fold]')})) AS (scorer, prediction)"
    slice_metrics_df = summarize(
        compute_sliced_auc(
            [*_RUN_KEY, "scorer"], (weighted_df.selectExpr("*", scores_sql), slicings)
        ),
        [*_RUN_KEY, "slicing", "slice"],
        own="max(IF(scorer = 'own', auc, NULL))",
        gain="max(IF(scorer = 'blend', auc, NULL)) - max(IF(scorer = 'leader', auc, NULL))",
    )
    return summarize(
        slice_metrics_df,
        _RUN_KEY,
        auc=F.max(value_for_slicing("overall", "own")),
        blend_gain=F.max(value_for_slicing("overall", "gain")),
        incomplete_gain=F.max(value_for_slicing("core_incomplete", "gain")),
        folds_improved=F.count_if(value_for_slicing("fold", "gain") > 0).cast("int"),
    )


def screen_partners(
    run_predictions: DataFrame,
    labels_df: DataFrame,
    leader_run_id: str,
    spec: TableSpec,
    n_folds: int,
    steps: int = 20,
) -> DataFrame:
    """Return each candidate run's ``auc``, ``pearson`` correlation with the leader, and blend weights and gains.

    ``labels_df`` has ``id``, ``label``, ``bits`` and ``fold``. Only runs with a finite prediction for every labelled
    id are included.
    """
    oof_df = materialized(
        get_labelled_oof(run_predictions.filter(is_finite("prediction")), labels_df)
    )
    complete_runs_df = (
        oof_df.groupBy("run_id").count().filter(F.col("count") == row_count(labels_df))
    )
    runs_lookup = LookupTable(
        complete_runs_df.select(
            "run_id", F.monotonically_increasing_id().alias("run_no")
        )
    )
    complete_oof_df = runs_lookup.onto(oof_df, ["run_id"])
    is_leader = F.col("run_id") == leader_run_id
    candidates_df = (
        complete_oof_df.filter(~is_leader)
        .drop("run_id")
        .withColumnRenamed("prediction", "own")
    )
    pairs_df = materialized(
        candidates_df.join(
            complete_oof_df.filter(is_leader).selectExpr("id", "prediction AS leader"),
            "id",
        )
    )
    weights_lookup = LookupTable(_select_fold_weights(pairs_df, n_folds, steps))
    return (
        runs_lookup.table.join(weights_lookup.table, _RUN_KEY)
        .join(_gains(weights_lookup.onto(pairs_df, _RUN_KEY), spec), _RUN_KEY)
        .join(summarize(pairs_df, _RUN_KEY, pearson=pearson("leader", "own")), _RUN_KEY)
        .select(
            "run_id",
            "auc",
            "pearson",
            "weights",
            "blend_gain",
            "incomplete_gain",
            "folds_improved",
        )
    )
