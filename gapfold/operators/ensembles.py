"""Blend any number of runs using forward selection with replacement (Caruana et al., 2004).

A grid search over weights grows exponentially with the number of runs. Instead, the blend is the mean of a list of
members, and each round appends the run that gives the best AUC. Selecting a run again increases its weight. Each round
processes one row per run and id, and only sorts the runs that a histogram-based AUC estimate cannot prune.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapfold.errors import SettingsError
from gapfold.functions import sql
from gapfold.operators.auc import estimate_auc_with_error_bound, may_be_best, roc_auc
from gapfold.operators.lookups import join_lookup
from gapfold.operators.reshape import row_count, summarize, with_sql
from gapfold.runtime import materialized, releasing_tables


class SelectionRound(NamedTuple):
    """The run added in a selection round and the AUC of the resulting blend."""

    run_id: str
    auc: float


def filter_complete_runs(predictions: DataFrame, expected: DataFrame) -> DataFrame:
    """Keep the runs that have a valid probability for every ``split`` and ``id`` in ``expected``.

    The result is joined to ``expected``. Rows are deduplicated, and unexpected ids are ignored.
    """
    probabilities = predictions.filter("prediction BETWEEN 0 AND 1").select(
        "run_id", "split", "id", "prediction"
    )
    scores = materialized(
        probabilities.dropDuplicates(["run_id", "split", "id"]).join(
            expected, ["split", "id"]
        )
    )
    complete_runs = (
        scores.groupBy("run_id")
        .count()
        .filter(F.col("count") == row_count(expected))
        .drop("count")
    )
    return join_lookup(scores, complete_runs, ["run_id"], "left_semi")


def sum_member_predictions(
    scores: DataFrame, members: Sequence[str], group_cols: Sequence[str]
) -> DataFrame:
    """Sum the members' predictions into ``total``, in a fixed order so the result is independent of partitioning."""
    total = " + ".join(
        f"max(IF(run_id = {sql.literal(member)}, prediction, NULL))"
        for member in members
    )
    return summarize(
        scores.filter(F.col("run_id").isin(*members)), group_cols, total=total
    )


@releasing_tables()
def _find_best_addition(
    scores: DataFrame, members: Sequence[str]
) -> SelectionRound | None:
    blends = scores
    if members:
        joined = scores.join(sum_member_predictions(scores, members, ["id"]), "id")
        mean = {"prediction": f"(total + prediction) / {len(members) + 1}"}
        blends = materialized(
            with_sql(joined, mean).select("run_id", "label", "prediction")
        )
    candidates = (
        estimate_auc_with_error_bound(blends, ["run_id"])
        .withColumn("may_win", may_be_best([]))
        .filter("may_win")
    )
    exact_aucs = roc_auc(
        join_lookup(blends, candidates.select("run_id"), ["run_id"], "left_semi"),
        ["run_id"],
    )
    best = exact_aucs.orderBy(F.desc("auc"), "run_id").first()
    return best and SelectionRound(best.run_id, best.auc)


def forward_selection(scores: DataFrame, n_rounds: int) -> list[SelectionRound]:
    """Run forward selection on a materialized table of ``run_id``, ``id``, ``label`` and ``prediction``.

    Every run must contain all ids. AUC ties are broken by the smallest ``run_id``. Returns an empty list if there
    are no runs or if either class is absent.
    """
    if n_rounds < 1:
        raise SettingsError("a forward selection needs at least one round")
    rounds: list[SelectionRound] = []
    while len(rounds) < n_rounds and (
        next_round := _find_best_addition(scores, [r.run_id for r in rounds])
    ):
        rounds.append(next_round)
    return rounds


def select_best_members(rounds: Sequence[SelectionRound]) -> list[str]:
    """Return the members up to and including the first round with the highest AUC.

    An intermediate round may lower the AUC and still lead to better weights.
    """
    aucs = [r.auc for r in rounds]
    return [r.run_id for r in rounds[: aucs.index(max(aucs)) + 1]]
