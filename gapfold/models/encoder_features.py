"""Train classifier variants on features from an imputer run and collect their predictions for comparison."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapfold.models.folds import Dataset, Folds, scoring_columns
from gapfold.models.imputer_runs import ImputerRun
from gapfold.models.recipes import Recipe
from gapfold.models.training import train_on_imputer_run, train_on_stored_folds
from gapfold.operators.reconstruction import encoder_columns, with_encoder_means
from gapfold.operators.reshape import union_with_source
from gapfold.operators.validation import require_empty
from gapfold.runtime import map_concurrently, materialized
from gapfold.sources.versions import Version
from gapfold.sources.workspace import Workspace
from gapfold.sources.workspace_tables import read_encoder_outputs

VARIANTS = ("baseline", "imputed", "latent", "recon")


def with_encoder_features(
    dataset: Dataset, recipe: Recipe, encoder_df: DataFrame, include: str
) -> tuple[Dataset, Recipe]:
    """Extend the dataset and recipe with encoder columns.

    ``include`` selects the 'latent', 'recon' or 'both' columns of ``encoder_df``, which must cover every id.
    """
    columns = encoder_columns(encoder_df, include)
    combined_df = union_with_source(
        {"train": dataset.train, "test": dataset.test}, "split"
    )
    joined_df = materialized(
        with_encoder_means(combined_df, encoder_df, columns), ["split"]
    )
    require_empty(
        joined_df.filter(F.col("n_encoders") == 0).select("split", "id"),
        "ids have no encoder output",
    )
    train_df, test_df = (
        joined_df.filter(F.col("split") == split).drop("split", "n_encoders")
        for split in ("train", "test")
    )
    extended_recipe = replace(
        recipe, name=f"{recipe.name}-{include}", extra_features=columns
    )
    return (
        Dataset.of(dataset.spec, train_df, test_df.drop(dataset.spec.label)),
        extended_recipe,
    )


def train_variants(
    workspace: Workspace, dataset: Dataset, recipe: Recipe, imputer: ImputerRun
) -> dict[str, Version]:
    """Train each of the :data:`VARIANTS` on the imputer's folds and return the completed runs.

    If the imputer failed its quality gate, only the baseline is trained. Smoke and probe runs are rejected.
    """
    eval_manifest = imputer.evaluation.current().manifest
    models = imputer.models.current()
    fold_table = models.read("folds")
    if eval_manifest["mode"] == "full" and not eval_manifest["gate_passed"]:
        return {
            "baseline": train_on_stored_folds(
                workspace, dataset, recipe, fold_table
            ).state
        }
    latents = workspace.output(
        "imputers", imputer.run_id, "latents", imputer.approved_models().name
    )
    if latents.latest() is None:
        imputer.encode(
            dataset,
            Folds(
                dataset.train, fold_table, dataset.spec, recipe.seeds, recipe.n_folds
            ),
            latents.draft(),
        )
    encoder_df = read_encoder_outputs(latents.current())

    def train_variant(variant: str) -> Version:
        if variant == "imputed":
            return train_on_imputer_run(
                workspace, dataset, replace(recipe, name=variant, impute=True), imputer
            )
        inputs = (
            (dataset, recipe)
            if variant == "baseline"
            else with_encoder_features(dataset, recipe, encoder_df, variant)
        )
        return train_on_stored_folds(workspace, *inputs, fold_table).state

    return dict(
        zip(VARIANTS, map_concurrently(workspace.spark, train_variant, VARIANTS))
    )


def collect_variant_predictions(
    runs: Mapping[str, Version], dataset: Dataset
) -> DataFrame:
    """Return ``id``, ``label``, ``bits``, ``fold`` and ``prediction`` for every variant and training row.

    ``prediction`` is null for variants that were not trained.
    """

    def read_oof_predictions(variant: str) -> DataFrame:
        prediction_expr = (
            "prediction" if variant in runs else "double(NULL) AS prediction"
        )
        return (
            runs.get(variant, runs["baseline"])
            .read("oof")
            .selectExpr("id", "folds[0] AS fold", prediction_expr)
        )

    predictions_df = union_with_source(
        {variant: read_oof_predictions(variant) for variant in VARIANTS}, "variant"
    )
    return predictions_df.join(
        dataset.train.select(*scoring_columns(dataset.spec)), "id"
    )
