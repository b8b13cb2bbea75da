"""Compare challenger models with the boosted-tree baseline, using stored runs on the same folds."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapfold.functions import sql
from gapfold.models.experts import Experts, get_expert_names, expert_routing_sql
from gapfold.models.runs import StoredRun
from gapfold.operators.auc import value_for_slicing, compute_sliced_auc, subset
from gapfold.operators.partners import screen_partners
from gapfold.operators.reshape import summarize, union_with_source, with_sql
from gapfold.spec import TableSpec


def _get_validation_predictions(run: StoredRun) -> DataFrame:
    return (
        run.fold_predictions()
        .filter("split = 'valid'")
        .select("id", "label", "bits", "fold", "prediction")
    )


@dataclass(frozen=True)
class LearnerRule:
    """Acceptance criteria for a challenger: beat the trees' AUC, or be decorrelated from them and improve the blend."""

    min_gain: float = 0.0003
    max_pearson: float = 0.985
    min_blend_gain: float = 0.0003

    def holds(self) -> Column:
        improves_blend = (F.col("pearson") < self.max_pearson) & (
            F.col("blend_gain") >= self.min_blend_gain
        )
        return (
            (F.col("auc") - F.col("leader_auc") >= self.min_gain) | improves_blend
        ).eqNullSafe(True)


def compare_learners(
    leader: StoredRun, challenger: StoredRun, spec: TableSpec
) -> DataFrame:
    """Compare two single-seed runs, returning one row with ``leader_auc`` and the challenger's blending metrics."""
    runs = {"leader": leader, "challenger": challenger}
    scores_df = union_with_source(
        {name: _get_validation_predictions(run) for name, run in runs.items()}, "run_id"
    )
    scores_df = scores_df.selectExpr("run_id", "'oof' AS split", "id", "prediction")
    labels_df = _get_validation_predictions(leader).drop("prediction")
    state = leader.state
    screened_df = screen_partners(
        scores_df, labels_df, "leader", spec, state.manifest["n_splits"]
    )
    return screened_df.drop("run_id").withColumn(
        "leader_auc", state.read("metrics").select("oof_auc").scalar()
    )


def compare_experts(
    mixture: StoredRun, baseline: StoredRun, experts: Experts
) -> DataFrame:
    """Return both runs' AUCs and the ``gain`` per ``scope``: 'overall', each 'fold', each 'expert', and 'across'.

    The 'across' scope covers positive-negative pairs in which exactly one row is routed to the first expert. It is
    computed from two slices (that expert's positives with the other experts' negatives, and vice versa), so the pairs
    are never materialized.
    """
    expert_names = get_expert_names(experts.floors)
    predictions_df = union_with_source(
        {
            "mixture": _get_validation_predictions(mixture),
            "baseline": _get_validation_predictions(baseline),
        },
        "model",
    )
    expert_index = f"array_position(array({sql.literals(expert_names)}), {expert_routing_sql('bit_count(bits)', experts.floors)}) - 1"
    across_slice = f"int(({expert_index} = 0) = (label = 1))"
    slicings = {
        "overall": subset("true"),
        "fold": "fold",
        "expert": expert_index,
        "across": across_slice,
    }
    expert_name = f"array({sql.literals(expert_names)})[int(slice)]"
    part_col = F.coalesce(
        value_for_slicing("fold", "string(slice)"),
        value_for_slicing("expert", expert_name),
    )
    auc_df = compute_sliced_auc(["model"], (predictions_df, slicings)).withColumns(
        {"scope": F.col("slicing"), "part": part_col}
    )

    def pooled_auc_sql(model: str) -> str:
        n_pairs = f"IF(model = '{model}', double(n_positive) * (n - n_positive), NULL)"
        return f"try_divide(sum({n_pairs} * auc), sum({n_pairs}))"

    summary_df = summarize(
        auc_df,
        ["scope", "part"],
        auc=pooled_auc_sql("mixture"),
        baseline_auc=pooled_auc_sql("baseline"),
    )
    return with_sql(summary_df, {"gain": "auc - baseline_auc"})


@dataclass(frozen=True)
class ExpertRule:
    """Acceptance criteria for a mixture of experts.

    AUC must improve overall and for at least one expert on incomplete rows, with at most a negligible regression on
    complete rows or across experts.
    """

    min_gain: float = 0.0003
    min_incomplete_gain: float = 0.001
    min_complete_gain: float = -0.0002
    min_across_gain: float = 0.0

    def holds(self) -> Column:
        """Return an aggregate expression that checks the criteria on the output of :func:`compare_experts`."""
        thresholds = {
            "scope = 'overall'": self.min_gain,
            "scope = 'expert' AND part != 'A'": self.min_incomplete_gain,
            "scope = 'expert' AND part = 'A'": self.min_complete_gain,
            "scope = 'across'": self.min_across_gain,
        }
        checks = [
            f"bool_or({predicate} AND gain >= {sql.literal(float(threshold))})"
            for predicate, threshold in thresholds.items()
        ]
        return F.expr(" AND ".join(checks)).eqNullSafe(True)
