"""Gradient-boosted trees for feature tables with missing values and categorical features."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapfold.errors import SettingsError
from gapfold.models.binned_boosting import BinnedBoosting
from gapfold.models.boosting import ROUNDS_PER_BLOCK, Ensemble
from gapfold.models.classifiers import Classifier, ModelInputs
from gapfold.runtime import map_concurrently

# At or above this many training rows, the per-row cost outweighs the startup overhead of a Python pass.
MIN_BINNED_ROWS = 50_000

# Maps parameter names from common boosting libraries to TreeSettings fields.
SETTING_ALIASES = {
    "n_estimators": "n_trees",
    "iterations": "n_trees",
    "max_depth": "depth",
    "min_child_samples": "min_leaf_rows",
    "max_bin": "max_bins",
    "bagging_fraction": "row_fraction",
    "early_stopping_rounds": "patience",
}


@dataclass(frozen=True)
class TreeSettings:
    """Size and regularization settings for a boosted model.

    If ``patience`` is set, boosting stops after that many trees without an AUC improvement on a holdout set taken
    from the training rows, and ``n_trees`` is only an upper bound. The default ``n_trees`` is where holdout AUC
    plateaus at the default depth and learning rate.
    """

    n_trees: int = 40
    depth: int = 4
    learning_rate: float = 0.3
    min_leaf_rows: int = 20
    max_bins: int = 64
    row_fraction: float = 1.0
    feature_fraction: float = 1.0
    patience: int | None = None
    holdout_fraction: float = 0.1

    def __post_init__(self) -> None:
        counts = [self.n_trees, self.depth, self.min_leaf_rows, self.max_bins - 1]
        fractions = [self.learning_rate, self.row_fraction, self.feature_fraction]
        if min(counts) < 1 or not all(0 < fraction <= 1 for fraction in fractions):
            raise SettingsError(f"tree settings out of range: {self}")
        if self.patience is not None and self.patience < 1:
            raise SettingsError("patience must be at least 1")

    @classmethod
    def from_names(cls, parameters: Mapping[str, float | str]) -> TreeSettings:
        """Build settings from field names or common aliases, overriding a ``preset`` if one is given.

        Raises ``SettingsError`` for unsupported parameters.
        """
        settings = {
            SETTING_ALIASES.get(name, name): value for name, value in parameters.items()
        }
        preset = settings.pop("preset", "standard")
        if preset not in PRESETS:
            raise SettingsError(f"the preset must be one of {list(PRESETS)}")
        if num_leaves := settings.pop("num_leaves", None):
            settings.setdefault("depth", math.ceil(math.log2(num_leaves)))
        if unknown := sorted(set(settings) - set(asdict(cls()))):
            raise SettingsError(
                f"MLlib's boosted trees have no counterpart to {unknown}"
            )
        return replace(PRESETS[preset], **settings)

    def to_settings(self) -> dict:
        return asdict(self)

    @property
    def holdout_share(self) -> float | None:
        return None if self.patience is None else self.holdout_fraction

    def are_binned(self, n_rows: int) -> bool:
        """Return whether training uses binned boosting, given ``n_rows`` rows before the holdout split."""
        return n_rows * (1 - (self.holdout_share or 0)) >= MIN_BINNED_ROWS

    def fit(
        self,
        training: DataFrame,
        inputs: ModelInputs,
        seed: int,
        holdout: DataFrame | None = None,
    ) -> Classifier:
        return fit_trees(training, inputs, self, seed, holdout)

    @property
    def _tree_shape(self) -> dict:
        return {
            "weightCol": "weight",
            "maxDepth": self.depth,
            "minInstancesPerNode": self.min_leaf_rows,
            "maxBins": self.max_bins,
            "subsamplingRate": self.row_fraction,
            "featureSubsetStrategy": (
                "all" if self.feature_fraction == 1 else str(self.feature_fraction)
            ),
        }

    def estimator(self, n_trees: int, seed: int) -> GBTClassifier:
        return GBTClassifier(
            maxIter=n_trees, stepSize=self.learning_rate, seed=seed, **self._tree_shape
        )

    def one_tree(self, seed: int) -> RandomForestRegressor:
        """Return the base learner for one additional boosting round.

        Uses a single-tree random forest because a plain decision tree cannot subsample rows or features.
        """
        return RandomForestRegressor(
            labelCol="residual",
            numTrees=1,
            bootstrap=False,
            seed=seed,
            **self._tree_shape,
        )


# "quick" is for trial runs. The last three use a low learning rate with early stopping, for millions of rows.
PRESETS = {
    "standard": TreeSettings(),
    "quick": TreeSettings(n_trees=10),
    "symmetric": TreeSettings(
        n_trees=2000,
        depth=6,
        learning_rate=0.05,
        min_leaf_rows=1,
        max_bins=254,
        patience=100,
    ),
    "leafwise": TreeSettings(
        n_trees=2000,
        depth=6,
        learning_rate=0.05,
        min_leaf_rows=20,
        max_bins=255,
        patience=100,
    ),
    "tuned": TreeSettings(
        n_trees=3000,
        depth=7,
        learning_rate=0.05,
        min_leaf_rows=200,
        max_bins=1023,
        patience=100,
    ),
}


def truncate_at_early_stop(curve: Sequence[float], patience: int) -> list[float]:
    """Truncate the curve after ``patience`` steps without a strict improvement, or return it whole if it never stalls."""
    best_step = 0
    for step, value in enumerate(curve):
        if value > curve[best_step]:
            best_step = step
        if step - best_step >= patience:
            return list(curve[: step + 1])
    return list(curve)


def _fit_with_early_stopping(
    grow_fn: Callable[[Ensemble, int], Ensemble],
    inputs: ModelInputs,
    settings: TreeSettings,
    holdout: DataFrame,
) -> Classifier:
    """Grow the ensemble until holdout AUC stops improving, and keep the trees up to the best iteration.

    Starts with ``2 * patience`` trees, then requests only the trees that are needed regardless of how they score.
    """
    ensemble = Ensemble([], [])
    target_trees = min(settings.n_trees, 2 * settings.patience)
    curve: list[float] = []
    while True:
        ensemble = grow_fn(ensemble, target_trees)
        for aucs in ensemble.aucs_from(len(curve), holdout):
            curve = truncate_at_early_stop(curve + aucs, settings.patience)
            best_n_trees = curve.index(max(curve)) + 1
            target_trees = min(best_n_trees + settings.patience, settings.n_trees)
            if len(curve) == target_trees:
                return Classifier(
                    inputs, ensemble[:best_n_trees].model(holdout.sparkSession), curve
                )


def _with_default_weight(training: DataFrame) -> DataFrame:
    return (
        training
        if "weight" in training.columns
        else training.withColumn("weight", F.lit(1.0))
    )


def fit_trees(
    training: DataFrame,
    inputs: ModelInputs,
    settings: TreeSettings,
    seed: int,
    holdout: DataFrame | None = None,
) -> Classifier:
    """Fit boosted trees on rows with ``features``, ``label`` and optionally ``weight``.

    Small datasets use MLlib; large ones use binned boosting. Early stopping requires ``holdout`` rows and never refits
    a tree. The MLlib path adds no trees once patience is exhausted. Binned trees are cheaper to train than to
    evaluate, so they are added in batches of rounds.
    """
    if settings.patience is not None and holdout is None:
        raise SettingsError("early stopping needs holdout rows")
    training, n_rows = _with_default_weight(training), training.count()

    def grow_with_mllib(ensemble: Ensemble, n_trees: int) -> Ensemble:
        if not ensemble:
            return Ensemble.of(settings.estimator(n_trees, seed).fit(training))
        return ensemble.grown_to(
            n_trees, training, settings.one_tree(seed), settings.learning_rate
        )

    def grow_with_binned_boosting(ensemble: Ensemble, n_trees: int) -> Ensemble:
        booster.grow_to(max(n_trees, len(ensemble) + ROUNDS_PER_BLOCK))
        added = Ensemble.of(booster.model(first=len(ensemble)))
        return Ensemble(
            [*ensemble.trees, *added.trees], [*ensemble.weights, *added.weights]
        )

    if n_rows < MIN_BINNED_ROWS:
        if settings.patience is None:
            return Classifier(
                inputs, settings.estimator(settings.n_trees, seed).fit(training)
            )
        return _fit_with_early_stopping(grow_with_mllib, inputs, settings, holdout)
    with BinnedBoosting(training, n_rows, [settings], seed) as booster:
        if settings.patience is None:
            booster.grow_to(settings.n_trees)
            return Classifier(inputs, booster.model())
        return _fit_with_early_stopping(
            grow_with_binned_boosting, inputs, settings, holdout
        )


def can_share_passes(n_rows: int, candidates: Sequence[TreeSettings]) -> bool:
    """Return whether all ``candidates`` can be trained from the same binned blocks, given ``n_rows`` training rows."""
    same_bins = len({settings.max_bins for settings in candidates}) == 1
    return (
        n_rows >= MIN_BINNED_ROWS
        and same_bins
        and all(settings.patience is None for settings in candidates)
    )


def fit_trees_jointly(
    training: DataFrame,
    inputs: ModelInputs,
    candidates: Sequence[TreeSettings],
    seed: int,
    subsets: Sequence[Sequence[str]] | None = None,
) -> list[Classifier]:
    """Fit all ``candidates`` in shared passes over the data, with the same results as :func:`fit_trees` on each.

    If ``subsets`` is given, each candidate uses only its corresponding feature subset.
    """
    n_rows = training.count()
    if not can_share_passes(n_rows, candidates):
        raise SettingsError(
            "only models of fixed length and equal bins share passes, and only over many rows"
        )
    subsets = subsets or [inputs.features] * len(candidates)
    feature_indices = [
        [inputs.features.index(name) for name in subset] for subset in subsets
    ]
    with BinnedBoosting(
        _with_default_weight(training), n_rows, candidates, seed, feature_indices
    ) as booster:
        booster.grow_to(max(settings.n_trees for settings in candidates))
    models = map_concurrently(
        training.sparkSession, booster.model, range(len(candidates))
    )
    return [
        Classifier(replace(inputs, features=subset), model)
        for subset, model in zip(subsets, models)
    ]
