"""Jobs that train cross-validated classifiers and publish each as a run in ``output_dir``.

A tree model's run id is derived from its recipe and data. Rerunning a job with the same output directory
resumes the run if it was interrupted, and otherwise returns its stored result.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapfold.errors import DataError, SettingsError
from gapfold.functions.patterns import presence_bitmask
from gapfold.models.encoder_features import (
    collect_variant_predictions,
    train_variants,
    with_encoder_features,
)
from gapfold.models.folds import Dataset, FitKey, Folds, assign_folds
from gapfold.models.imputer import ImputerSettings
from gapfold.models.imputer_runs import ImputerRun
from gapfold.models.recipes import CrossValidation, Recipe
from gapfold.models.runs import run_predictions
from gapfold.models.token_classifier import TokenSettings, cross_validate_tokens
from gapfold.models.training import (
    TrainingRun,
    train_on_imputer_run,
    train_on_stored_folds,
)
from gapfold.models.trees import PRESETS, TreeSettings
from gapfold.operators.auc import roc_auc
from gapfold.operators.augmentation import MaskingSettings
from gapfold.operators.reshape import union_with_source
from gapfold.operators.scorecards import (
    FeatureRule,
    compute_auc_gains,
    compute_comparison_aucs,
)
from gapfold.phone_use import (
    CORE_COLUMNS,
    FINAL_SEEDS,
    LABEL,
    N_FOLDS,
    RECIPE_EXCLUDE,
    RECIPE_GROUPS,
    SEED,
    SPEC,
)
from gapfold.plans._refusals import refused
from gapfold.runtime import checkpoint_df, map_concurrently, create_literal_df
from gapfold.sources.tables import Tables
from gapfold.sources.versions import Version
from gapfold.sources.workspace import Workspace
from gapfold.sources.workspace_tables import read_encoder_outputs

BASELINE_RECIPE = Recipe("baseline")
RAW_RECIPE = Recipe("raw", groups=("raw",))
SMOKE_RECIPE = replace(RAW_RECIPE, trees=PRESETS["quick"], n_folds=2, sample_rows=5000)
SELECTED_RECIPE = Recipe("selected", RECIPE_GROUPS, RECIPE_EXCLUDE)
MASKED_RECIPE = replace(
    SELECTED_RECIPE, name="masked", masking=MaskingSettings(CORE_COLUMNS)
)
MASKED_FINAL_RECIPE = replace(MASKED_RECIPE, seeds=FINAL_SEEDS)
IMPUTED_RECIPE = replace(MASKED_RECIPE, name="imputed", impute=True)


def _load_verified_dataset(
    workspace: Workspace, tables_dir: str, build_features: bool = False
) -> Dataset:
    """Load verified stored features if they exist or ``build_features`` is set, else the validated raw tables."""
    feature_store = workspace.output("features")
    sources = Tables(workspace.spark, tables_dir).as_stored()
    if build_features or feature_store.latest() is not None:
        return Dataset.from_store(feature_store, sources, SPEC)
    return Dataset.validated(sources, SPEC)


def _train(workspace: Workspace, dataset: Dataset, recipe: Recipe) -> Version:
    result = TrainingRun.for_recipe(workspace, dataset, recipe).complete(
        dataset, recipe
    )
    workspace.record_runs(result)
    return result


def _get_predictions_with_fold(result: Version) -> DataFrame:
    """Return the run's predictions with each training row's fold assignment for the first seed."""
    columns = [
        F.col("label").alias(LABEL),
        F.col("folds")[0].alias("fold"),
        "prediction",
    ]
    return run_predictions(result).select("split", "id", *columns)


def train_oof_baseline(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    *,
    recipe: Recipe = BASELINE_RECIPE,
) -> DataFrame:
    """Cross-validate boosted trees on verified stored features, using all 45 unless ``recipe`` overrides this.

    The recipe also defines the tree settings, folds and seeds. The run stores its fold table, each fold's
    model, predictions and AUC, the averaged tables and slice metrics, and is recorded in the run summary.
    """
    workspace = Workspace(spark, output_dir)
    return _get_predictions_with_fold(
        _train(
            workspace,
            _load_verified_dataset(workspace, tables_dir, build_features=True),
            recipe,
        )
    )


def train_oof_masked(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    *,
    recipe: Recipe = MASKED_FINAL_RECIPE,
) -> DataFrame:
    """Train the best recipe: 34 features, training folds masked to mimic test missingness, 5 folds x 3 seeds."""
    workspace = Workspace(spark, output_dir)
    predictions_df = run_predictions(
        _train(workspace, _load_verified_dataset(workspace, tables_dir), recipe)
    )
    return predictions_df.select(
        "split",
        "id",
        F.col("label").alias(LABEL),
        "folds",
        "seed_predictions",
        "prediction",
    )


def train_oof_imputed(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    *,
    recipe: Recipe = IMPUTED_RECIPE,
    imputer_run: str | None = None,
) -> DataFrame:
    """Cross-validate the masked recipe, filling missing core fields with a per-fold imputer.

    Imputers are fitted during training unless ``imputer_run`` names a stored run in ``output_dir``, in which case
    its imputers and folds are reused. It must be a full run that passed its quality gate.
    """
    workspace = Workspace(spark, output_dir)
    dataset = _load_verified_dataset(workspace, tables_dir)
    if imputer_run is None:
        result = _train(workspace, dataset, recipe)
    else:
        result = train_on_imputer_run(
            workspace, dataset, recipe, ImputerRun(workspace, imputer_run)
        )
        workspace.record_runs(result)
    predictions_df = _get_predictions_with_fold(result)
    tables = Tables(spark, tables_dir)
    imputed_counts_df = union_with_source(
        {"oof": tables.train, "test": tables.test}, "split"
    ).select(
        "split",
        "id",
        (len(CORE_COLUMNS) - F.bit_count(presence_bitmask(CORE_COLUMNS))).alias(
            "n_imputed"
        ),
    )
    return predictions_df.join(imputed_counts_df, ["split", "id"])


def train_oof_latent(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    *,
    include: str = "latent",
    recipe: Recipe = MASKED_RECIPE,
    strict: bool = False,
) -> DataFrame:
    """Cross-validate the masked recipe with stored encoder outputs: 'latent', 'recon' or 'both'.

    Use the latents exported to ``output_dir`` if present, otherwise the encoder outputs in ``tables_dir``. If any id
    has no encoder output, return an empty DataFrame, or raise if ``strict``.
    """
    workspace = Workspace(spark, output_dir)
    latest_export = workspace.output("latents").latest()
    encoder_outputs = (
        read_encoder_outputs(latest_export)
        if latest_export
        else Tables(spark, tables_dir).encoder_outputs()
    )
    dataset = _load_verified_dataset(workspace, tables_dir)
    try:
        dataset, recipe = with_encoder_features(
            dataset, recipe, encoder_outputs, include
        )
    except DataError as error:
        return refused(
            spark,
            error,
            f"split string, id bigint, {LABEL} int, fold int, prediction double",
            strict,
        )
    return _get_predictions_with_fold(_train(workspace, dataset, recipe))


def train_on_stored_imputer(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    *,
    imputer_run: str = "imputer",
    recipe: Recipe = MASKED_RECIPE,
    latent_size: int = 8,
    rule: FeatureRule = FeatureRule(),
    code_version: str | None = None,
) -> DataFrame:
    """Evaluate whether a stored imputer's imputed values, latents or reconstructions improve on the base recipe.

    The imputer run is trained first if it does not exist, and is never refitted. Each variant is a separate run on
    the imputer's folds; AUC gains and promotion decisions are published as ``imputer_comparison``. If the imputer
    failed its quality gate, only the baseline is trained and the other variants have null predictions.
    """
    workspace = Workspace(spark, output_dir, code_version)
    dataset = _load_verified_dataset(workspace, tables_dir)
    imputer = ImputerRun(workspace, imputer_run)
    if imputer.evaluation.latest() is None:
        folds = Folds(
            dataset.train,
            assign_folds(dataset, recipe.n_folds, recipe.seeds),
            SPEC,
            recipe.seeds,
            recipe.n_folds,
        )
        imputer.train(dataset, folds, ImputerSettings(latent_size=latent_size))
    runs = train_variants(workspace, dataset, recipe, imputer)
    workspace.record_runs(*runs.values())

    scored_df = collect_variant_predictions(runs, dataset)
    gains_df = compute_auc_gains(
        checkpoint_df(compute_comparison_aucs(scored_df, "variant", SPEC)),
        "variant",
        "baseline",
    )
    decision_cols = {
        "gate_passed": F.lit(imputer.evaluation.current().manifest["gate_passed"]),
        "promoted": rule.holds(),
    }
    comparison_df = workspace.publish(
        "imputer_comparison", gains_df.withColumns(decision_cols)
    )
    joined_df = scored_df.withColumnRenamed("label", LABEL).join(
        F.broadcast(comparison_df), "variant"
    )
    return joined_df.select(
        "variant",
        "id",
        LABEL,
        "fold",
        "prediction",
        "gate_passed",
        "oof_auc",
        "promoted",
    )


def train_smoke(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    *,
    recipe: Recipe = SMOKE_RECIPE,
) -> DataFrame:
    """Smoke-test before an expensive run: train on a small stratified sample and score the full test table.

    The run is marked as a smoke run. Training rows outside the sample are returned with a null prediction.
    """
    workspace = Workspace(spark, output_dir)
    dataset = _load_verified_dataset(workspace, tables_dir)
    scored_df = _get_predictions_with_fold(_train(workspace, dataset, recipe)).drop(
        LABEL
    )
    joined_df = union_with_source(
        {"oof": dataset.train, "test": dataset.test}, "split"
    ).join(scored_df, ["split", "id"], "left")
    return joined_df.select(
        "split", "id", LABEL, F.isnotnull("fold").alias("sampled"), "fold", "prediction"
    )


def resume_training(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    *,
    recipe: Recipe = BASELINE_RECIPE,
    run_id: str = "baseline",
    first_attempt_fits: int = 2,
) -> DataFrame:
    """Resume an interrupted run from its stored state, fitting only the remaining folds.

    If the run does not exist, it is trained in two attempts, the first limited to ``first_attempt_fits``.
    Resuming fails if the run is already complete or its settings, features, data or folds have changed.
    The ``attempt`` column identifies the attempt that fitted each row's model.
    """
    workspace = Workspace(spark, output_dir)
    dataset = _load_verified_dataset(workspace, tables_dir, build_features=True)
    if TrainingRun(workspace, run_id).status is None:
        TrainingRun(workspace, run_id).train(
            dataset, recipe, max_fits=first_attempt_fits
        )
    run = TrainingRun(workspace, run_id)
    result = run.train(dataset, recipe, resume=True)
    workspace.record_runs(result)
    fits = run.finished_fits()
    attempts = [
        fits[FitKey(recipe.seeds[0], fold)].manifest["attempt"]
        for fold in range(recipe.n_folds)
    ]
    return _get_predictions_with_fold(result).withColumn(
        "attempt", F.get(F.lit(attempts), "fold")
    )


def fit_with_early_stopping(
    spark: SparkSession,
    tables_dir: str,
    *,
    trees: TreeSettings = TreeSettings(n_trees=640, patience=10),
) -> DataFrame:
    """Fit boosted trees per stored fold until the AUC on an inner holdout stops improving.

    Return the holdout curve, the best iteration, and the validation AUC of the model truncated to that
    iteration. Validation rows are not used for early stopping.
    """
    if trees.patience is None:
        raise SettingsError("early stopping needs a patience")
    tables = Tables(spark, tables_dir)
    folds = Folds(tables.train, tables.classifier_folds(), SPEC, [SEED], N_FOLDS)
    cross_validation = CrossValidation(
        folds, tables.test, replace(RAW_RECIPE, trees=trees)
    )

    def train_and_evaluate(fit_key: FitKey) -> dict:
        prepared = cross_validation.prepare(fit_key)
        model = prepared.train(trees)
        n_holdout = prepared.holdout.count()
        return {
            "fold": fit_key.fold,
            "n_fit": folds.n_training(fit_key) - n_holdout,
            "n_holdout": n_holdout,
            "n_valid": folds.n_validation(fit_key),
            "max_rounds": trees.n_trees,
            "patience": trees.patience,
            "holdout_curve": model.holdout_curve,
            "best_iteration": model.n_trees,
            "valid_auc": roc_auc(model.score_vectors(prepared.validation), [])
            .first()
            .auc,
        }

    schema = """
        fold int, n_fit bigint, n_holdout bigint, n_valid bigint, max_rounds int, patience int,
        holdout_curve array<double>, best_iteration int, valid_auc double
    """
    return create_literal_df(
        spark, schema, map_concurrently(spark, train_and_evaluate, folds.fits)
    )


def score_saved_models(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    *,
    recipe: Recipe = RAW_RECIPE,
) -> DataFrame:
    """Score the test table with fold models reloaded from storage, training them first if needed.

    ``fitted_prediction`` is each model's prediction from before it was saved.
    """
    tables = Tables(spark, tables_dir)
    dataset = Dataset.of(SPEC, tables.train, tables.test)
    run = train_on_stored_folds(
        Workspace(spark, output_dir), dataset, recipe, tables.classifier_folds()
    )
    scores_df = run.models(SPEC).score_each(tables.test)
    reloaded_df = scores_df.select(
        "id", F.posexplode("predictions").alias("fold", "prediction")
    )
    fitted_df = run.fold_predictions().filter(F.col("split") == "test")
    return reloaded_df.join(
        fitted_df.select("fold", "id", F.col("prediction").alias("fitted_prediction")),
        ["fold", "id"],
    )


def classify_exact_values(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    *,
    settings: TokenSettings = TokenSettings(),
) -> DataFrame:
    """Cross-validate a classifier that treats every distinct value as a token, and evaluate its quality gate.

    Use ``settings`` to configure a single-fold probe or a smoke run.
    """
    workspace = Workspace(spark, output_dir)
    result = cross_validate_tokens(
        workspace, _load_verified_dataset(workspace, tables_dir), settings
    )
    workspace.record_runs(result)
    return _get_predictions_with_fold(result).withColumn(
        "gate_passed", F.lit(result.read("gate").first().passed)
    )
