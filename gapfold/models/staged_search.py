"""Staged hyperparameter search: tune capacity, then sampling if AUC improved enough, then confirm with a full run."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from functools import cache

from pyspark.sql import functions as F

from gapfold.errors import SettingsError
from gapfold.models.folds import Dataset
from gapfold.models.recipes import Recipe
from gapfold.models.search import prepare_folds
from gapfold.models.training import TrainingRun
from gapfold.models.trees import TreeSettings
from gapfold.operators.auc import compute_sliced_auc, subset
from gapfold.operators.reshape import union_all
from gapfold.runtime import map_concurrently, create_literal_df
from gapfold.sources.feature_store import compute_definition_digest
from gapfold.sources.versions import Version
from gapfold.sources.workspace import Workspace
from gapfold.spec import digest

_SCHEMA = """
    stage string, candidate_no int, max_bins int, depth int, min_leaf_rows int, feature_fraction double,
    row_fraction double, n_rows bigint, oof_auc double, gain double, best boolean, promoted boolean
"""


@dataclass(frozen=True)
class SearchStages:
    """The candidate hyperparameters for each search stage.

    ``capacity`` lists (max_bins, depth, min_leaf_rows) tuples, with the baseline first. ``sampling`` lists
    (feature_fraction, row_fraction) tuples.
    """

    capacity: Sequence[tuple[int, int, int]] = (
        (255, 6, 20),
        (511, 6, 50),
        (1023, 6, 50),
        (511, 5, 100),
        (511, 7, 100),
        (1023, 7, 200),
    )
    sampling: Sequence[tuple[float, float]] = ((1.0, 1.0), (0.9, 0.9), (0.8, 0.9))
    n_folds: int = 3
    min_gain: float = 0.0003

    def __post_init__(self) -> None:
        if not self.capacity or not self.sampling:
            raise SettingsError("every stage needs a candidate")


def _build_stage_rows(
    stage: str,
    candidates: Sequence[TreeSettings],
    aucs: Sequence,
    baseline_auc: float | None,
) -> list[dict]:
    """Build one result row per candidate. ``best`` flags the highest AUC, with ties going to the first candidate."""
    best_index = (
        aucs.index(max(auc for auc in aucs if auc is not None))
        if set(aucs) != {None}
        else None
    )
    return [
        asdict(trees)
        | {
            "stage": stage,
            "candidate_no": index + 1,
            "oof_auc": auc,
            "best": index == best_index,
            "promoted": False,
        }
        | {
            "gain": None if None in (auc, baseline_auc) else auc - baseline_auc,
            "trees": trees,
        }
        for index, (trees, auc) in enumerate(zip(candidates, aucs))
    ]


def _get_best_row(rows: Sequence[dict]) -> dict:
    return next((row for row in rows if row["best"]), rows[0])


class StagedSearch:
    """Runs the staged search. Results are stored by settings, so no candidate is refitted, even after a restart."""

    def __init__(
        self,
        workspace: Workspace,
        dataset: Dataset,
        recipe: Recipe,
        stages: SearchStages,
    ):
        self._workspace = workspace
        self._data = dataset
        self._recipe = recipe
        self._stages = stages
        study_key = [
            recipe.to_settings(),
            stages.n_folds,
            compute_definition_digest(dataset.spec),
            dataset.fingerprints,
        ]
        self._study = f"staged-{digest(study_key)[:12]}"
        self._folds = cache(
            lambda: prepare_folds(dataset, recipe, stages.n_folds, recipe.seeds[0])
        )

    def _cross_validate(self, trees: TreeSettings) -> dict:
        folds = self._folds()
        models = map_concurrently(
            self._workspace.spark, lambda fold: fold.train(trees), folds
        )
        scored_df = union_all(
            model.score_vectors(fold.validation).withColumn(
                "fold", F.lit(fold.fit.fold)
            )
            for fold, model in zip(folds, models)
        )
        auc_rows = compute_sliced_auc(
            [], (scored_df, {"overall": subset("true"), "fold": "fold"})
        ).collect()
        auc_by_slice = {(row.slicing, row.slice): row.auc for row in auc_rows}
        return {
            "settings": asdict(trees),
            "oof_auc": auc_by_slice.get(("overall", 0)),
            "fold_aucs": [auc_by_slice.get(("fold", fold.fit.fold)) for fold in folds],
            "best_rounds": [model.n_trees for model in models],
        }

    def _screen(self, candidates: Sequence[TreeSettings]) -> list[float | None]:
        outputs = {
            trees: self._workspace.output("studies", self._study, digest(asdict(trees)))
            for trees in candidates
        }
        if pending := [
            trees for trees, output in outputs.items() if output.latest() is None
        ]:
            self._folds()
            spark = self._workspace.spark
            map_concurrently(
                spark,
                lambda trees: outputs[trees]
                .draft()
                .commit(**self._cross_validate(trees)),
                pending,
            )
        return [outputs[trees].current().manifest["oof_auc"] for trees in candidates]

    def _confirm(self, candidates: Sequence[TreeSettings]) -> list[float | None]:
        def train(trees: TreeSettings) -> Version:
            recipe = replace(self._recipe, trees=trees)
            return TrainingRun.for_recipe(self._workspace, self._data, recipe).complete(
                self._data, recipe
            )

        unique_candidates = list(dict.fromkeys(candidates))
        results = dict(
            zip(
                unique_candidates,
                map_concurrently(self._workspace.spark, train, unique_candidates),
            )
        )
        self._workspace.record_runs(*results.values())
        return [results[trees].read("metrics").first().oof_auc for trees in candidates]

    def _gains_enough(self, row: dict) -> bool:
        return row["gain"] is not None and row["gain"] >= self._stages.min_gain

    def run(self) -> Version:
        """Run the search and publish the ``candidates`` table.

        The manifest's ``winner`` holds the recipe settings of the promoted candidate, or None if none was promoted.
        """
        recipe, stages = self._recipe, self._stages
        base_trees = replace(recipe.trees, feature_fraction=1.0, row_fraction=1.0)
        capacity_grid = [
            replace(base_trees, max_bins=bins, depth=depth, min_leaf_rows=n)
            for bins, depth, n in stages.capacity
        ]
        capacity_aucs = self._screen(capacity_grid)
        capacity_rows = _build_stage_rows(
            "capacity", capacity_grid, capacity_aucs, capacity_aucs[0]
        )

        best_trees = _get_best_row(capacity_rows)["trees"]
        tune_sampling = self._gains_enough(_get_best_row(capacity_rows))
        sampling_grid = [
            replace(best_trees, feature_fraction=col_frac, row_fraction=row_frac)
            for col_frac, row_frac in stages.sampling
        ]
        sampling_aucs = (
            self._screen(sampling_grid)
            if tune_sampling
            else [None] * len(sampling_grid)
        )
        sampling_rows = _build_stage_rows(
            "sampling", sampling_grid, sampling_aucs, capacity_aucs[0]
        )

        finalists = [
            capacity_grid[0],
            _get_best_row(sampling_rows)["trees"] if tune_sampling else best_trees,
        ]
        final_aucs = self._confirm(finalists)
        confirm_rows = _build_stage_rows(
            "confirm", finalists, final_aucs, final_aucs[0]
        )
        promoted = confirm_rows[1]["promoted"] = self._gains_enough(confirm_rows[1])

        n_rows = self._data.fingerprints["train"]["n_rows"]
        rows = [
            row | {"n_rows": n_rows}
            for row in [*capacity_rows, *sampling_rows, *confirm_rows]
        ]
        return self._workspace.output("studies", self._study).publish(
            {"candidates": create_literal_df(self._workspace.spark, _SCHEMA, rows)},
            features=recipe.features(self._data.spec),
            masking=recipe.to_settings()["masking"],
            data_hashes=self._data.fingerprints,
            winner=(
                replace(recipe, trees=finalists[1]).to_settings() if promoted else None
            ),
        )
