"""Model recipes and per-fold preprocessing, ordered to prevent data leakage."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapfold.errors import SettingsError
from gapfold.functions import sql
from gapfold.models.classifiers import Classifier, Learner, ModelInputs
from gapfold.models.experts import Experts
from gapfold.models.fold_imputers import FoldImputers
from gapfold.models.folds import (
    FIT_COLUMNS,
    FitKey,
    Folds,
    list_fit_keys,
    scoring_columns,
)
from gapfold.models.imputer import Imputer
from gapfold.models.learners import learner_from_settings
from gapfold.models.trees import TreeSettings, can_share_passes, fit_trees_jointly
from gapfold.operators.augmentation import (
    MaskingSettings,
    generate_masked_copies,
    union_with_copies,
)
from gapfold.operators.features import derive_features
from gapfold.operators.reconstruction import imputed_columns, latent_columns
from gapfold.operators.reshape import union_all
from gapfold.operators.sampling import mark_holdout, require_same_folds
from gapfold.runtime import map_concurrently, materialized, run_concurrently
from gapfold.spec import TableSpec


@dataclass(frozen=True)
class Recipe:
    """The full configuration of a cross-validated model.

    The model uses boosted ``trees`` unless another ``learner`` is given. ``groups`` and ``exclude`` select
    features (all by default). ``impute`` adds per-fold imputations of the core fields, and
    ``fold_latents`` is the number of that imputer's latent features to include.
    ``extra_features`` lists additional numeric columns from the input tables, such as stored latents.
    Setting ``sample_rows`` makes it a smoke run on a stratified sample.
    """

    name: str
    groups: tuple[str, ...] | None = None
    exclude: tuple[str, ...] = ()
    trees: TreeSettings = TreeSettings()
    masking: MaskingSettings | None = None
    impute: bool = False
    fold_latents: int = 0
    extra_features: tuple[str, ...] = ()
    n_folds: int = 5
    seeds: tuple[int, ...] = (42,)
    sample_rows: int | None = None
    learner: Learner | None = None

    def __post_init__(self) -> None:
        if self.impute and self.extra_features:
            raise SettingsError(
                "use either stored encoder features or fold imputers, not both"
            )
        if self.fold_latents and not self.impute:
            raise SettingsError("fold latents come from the fold imputers")

    @property
    def chosen_learner(self) -> Learner:
        return self.learner or self.trees

    @property
    def profile(self) -> str:
        if self.sample_rows is not None:
            return "smoke"
        return "final" if len(self.seeds) > 1 else "dev"

    def features(self, spec: TableSpec) -> list[str]:
        imputed_cols = imputed_columns(spec.core) if self.impute else []
        latent_cols = latent_columns(self.fold_latents)
        return [
            *spec.features(self.groups, self.exclude),
            *imputed_cols,
            *latent_cols,
            *self.extra_features,
        ]

    def to_settings(self) -> dict:
        """Return the recipe as a JSON-serializable dict."""
        return asdict(replace(self, learner=None)) | {
            "learner": self.learner and self.learner.to_settings()
        }

    @classmethod
    def from_settings(cls, settings: Mapping) -> Recipe:
        """Deserialize a recipe from the output of :meth:`to_settings`, using defaults for omitted keys."""

        def lists_to_tuples(mapping: Mapping) -> dict:
            return {
                name: tuple(value) if isinstance(value, list) else value
                for name, value in mapping.items()
            }

        masking = settings.get("masking")
        learner = settings.get("learner")
        try:
            nested_settings = {
                "trees": TreeSettings.from_names(settings.get("trees", {})),
                "masking": (
                    MaskingSettings(**lists_to_tuples(masking)) if masking else None
                ),
                "learner": learner_from_settings(learner) if learner else None,
            }
            return cls(**lists_to_tuples(settings) | nested_settings)
        except TypeError as error:
            raise SettingsError(f"not a recipe: {error}") from error


def build_model_features(
    rows: DataFrame, spec: TableSpec, imputer: Imputer | None = None
) -> DataFrame:
    """Add all derived features to raw rows, plus imputed features if an imputer is given."""
    return derive_features(imputer.impute(rows) if imputer else rows, spec)


@dataclass(frozen=True)
class PreparedFold:
    """The feature vectors for one fit, reusable across learners."""

    fit: FitKey
    inputs: ModelInputs
    training: DataFrame
    holdout: DataFrame | None
    validation: DataFrame

    def train(self, learner: Learner) -> Classifier:
        return learner.fit(self.training, self.inputs, self.fit.seed, self.holdout)


class CrossValidation:
    """Prepares the folds of a recipe: split, mask the training rows only, impute, derive features, encode.

    Masked copies and per-category label ``rates`` are computed for all folds at once.
    """

    def __init__(
        self,
        folds: Folds,
        test: DataFrame,
        recipe: Recipe,
        imputers: FoldImputers | None = None,
    ):
        if recipe.impute != (imputers is not None):
            raise SettingsError("pass imputers exactly when the recipe imputes")
        if imputers is not None:
            error_message = "imputers trained on other folds would leak validation rows"
            require_same_folds(imputers.fold_table, folds.table, error_message)
        self.folds = folds
        self.recipe = recipe
        self._imputers = imputers.by_fit if imputers else {}

        def build_masked_copies() -> DataFrame | None:
            if recipe.masking is None:
                return None
            return materialized(
                generate_masked_copies(folds.rows, test, recipe.masking, folds.n_folds),
                FIT_COLUMNS,
            )

        features = recipe.features(folds.spec)
        self.copies, self.rates = run_concurrently(
            folds.spark, build_masked_copies, lambda: folds.label_rates(features)
        )

    def features_for(self, fit: FitKey, rows: DataFrame) -> DataFrame:
        return build_model_features(rows, self.folds.spec, self._imputers.get(fit))

    def _fitting_rows(self, fit: FitKey) -> tuple[DataFrame, DataFrame | None]:
        """Return the raw training rows with their masked copies, and the holdout set if the learner needs one."""
        training_df = self.folds.training(fit)
        holdout_df = None
        if holdout_fraction := self.recipe.chosen_learner.holdout_share:
            flagged_df = materialized(
                mark_holdout(
                    training_df,
                    holdout_fraction,
                    fit.seed,
                    self.folds.spec.label,
                    by=[],
                )
            )
            training_df = flagged_df.filter(~F.col("holdout"))
            holdout_df = flagged_df.filter("holdout")
        if self.copies is None:
            return training_df.withColumn("weight", F.lit(1.0)), holdout_df
        copies_df = self.copies.filter(fit.is_own)
        if holdout_df is not None:
            copies_df = copies_df.join(holdout_df, "id", "left_anti")
        return union_with_copies(training_df, copies_df), holdout_df

    def _vectors(self, fit: FitKey, inputs: ModelInputs, rows: DataFrame) -> DataFrame:
        return inputs.vectors(self.features_for(fit, rows)).select(
            *scoring_columns(self.folds.spec), "features"
        )

    def _is_binned(self, fit: FitKey) -> bool:
        learner = self.recipe.chosen_learner
        trees = learner.trees if isinstance(learner, Experts) else learner
        return isinstance(trees, TreeSettings) and trees.are_binned(
            self.folds.n_training(fit)
        )

    def prepare(self, fit: FitKey, features: list[str] | None = None) -> PreparedFold:
        """Build the fit's feature vectors from the recipe's features, or from the given subset.

        Training vectors are materialized because MLlib reads them several times and serializes their lineage with
        each of its many small jobs. Rows that will be binned are computed only once, so they are not materialized.
        """
        spec = self.folds.spec
        fit_no = list_fit_keys(self.folds.seeds, self.folds.n_folds).index(fit)
        inputs = ModelInputs(features or self.recipe.features(spec), self.rates, fit_no)

        def build_training_vectors(df: DataFrame) -> DataFrame:
            columns = ["id", f"{spec.label} AS label", "weight", "features"]
            encoded_df = inputs.training_vectors(self.features_for(fit, df))
            if not self._is_binned(fit):
                return materialized(
                    encoded_df.selectExpr(*columns).coalesce(n_partitions)
                ).coalesce(n_partitions)
            key_cols = ["id"] if self.copies is None else ["id", "copy_no"]
            return encoded_df.selectExpr(
                *columns,
                "_inputs",
                f"{sql.uniform('bounds', fit.seed, *key_cols)} AS draw",
            )

        training_df, holdout_df = self._fitting_rows(fit)
        n_partitions = self.folds.n_tasks(fit)
        split_dfs = run_concurrently(
            self.folds.spark,
            lambda: build_training_vectors(training_df),
            lambda: (
                None
                if holdout_df is None
                else materialized(
                    self._vectors(fit, inputs, holdout_df).coalesce(n_partitions)
                )
            ),
            lambda: self._vectors(fit, inputs, self.folds.validation(fit)),
        )
        return PreparedFold(fit, inputs, *split_dfs)

    def shares_passes(self, fit: FitKey) -> bool:
        """Return whether this fit's models for different feature subsets can be trained on the same binned blocks."""
        learner = self.recipe.chosen_learner
        return isinstance(learner, TreeSettings) and can_share_passes(
            self.folds.n_training(fit), [learner]
        )

    def scored(
        self, fit: FitKey, feature_sets: Sequence[list[str] | None]
    ) -> list[DataFrame]:
        """Score the validation rows with one model per feature set. Multiple sets require :meth:`shares_passes`."""
        feature_sets = [
            features or self.recipe.features(self.folds.spec)
            for features in feature_sets
        ]
        prepared = self.prepare(fit, list(dict.fromkeys(chain(*feature_sets))))
        learner = self.recipe.chosen_learner
        if len(feature_sets) == 1:
            return [prepared.train(learner).score_vectors(prepared.validation)]
        models = fit_trees_jointly(
            prepared.training,
            prepared.inputs,
            [learner] * len(feature_sets),
            fit.seed,
            feature_sets,
        )
        return [
            model.score_vectors(
                self._vectors(fit, model.inputs, self.folds.validation(fit))
            )
            for model in models
        ]


def compare_variants(
    variants: Mapping[str, tuple[CrossValidation, list[str] | None]],
) -> DataFrame:
    """Return out-of-fold predictions for each ``variant``, a cross-validation with an optional feature subset.

    All fits run concurrently. On large folds, variants of the same cross-validation also share passes over the data.
    """
    spark = next(iter(variants.values()))[0].folds.spark
    jobs = {}
    for name, (cv, _) in variants.items():
        for fit in cv.folds.fits:
            jobs.setdefault(
                (cv, fit, None if cv.shares_passes(fit) else name), []
            ).append(name)

    def predict(job: tuple[CrossValidation, FitKey, str | None]) -> DataFrame:
        (cv, fit, _), names = job, jobs[job]
        scored_dfs = map_concurrently(
            spark, materialized, cv.scored(fit, [variants[name][1] for name in names])
        )
        return union_all(
            df.withColumn("variant", F.lit(name)) for name, df in zip(names, scored_dfs)
        )

    return union_all(map_concurrently(spark, predict, jobs))
