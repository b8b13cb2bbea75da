"""Cross-validation splits of the labelled data and the inputs for each fold's fit."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapfold.errors import DataError
from gapfold.functions.draws import uniform
from gapfold.functions.patterns import presence_bitmask
from gapfold.operators.features import derive_features, restore_raw
from gapfold.operators.fingerprints import collect_fingerprints
from gapfold.operators.label_rates import RateSettings, LabelRates
from gapfold.operators.sampling import (
    mark_sample,
    sample_and_assign_folds,
    assign_stratified_folds,
)
from gapfold.operators.validation import require_valid_dataset
from gapfold.operators.vocabularies import (
    VocabularyEncoder,
    ValueExpressions,
    fit_vocabularies,
)
from gapfold.runtime import map_concurrently, materialized, run_concurrently
from gapfold.sources.feature_store import load_features, publish_features
from gapfold.sources.versions import Output
from gapfold.spec import TableSpec

# Iterative fits incur per-task overhead on every iteration, so small inputs use few partitions.
MIN_ROWS_PER_TASK = 50_000

# Partition columns for materialized rows, so that each fit reads only its own files.
FIT_COLUMNS = ("random_state", "fold")


@dataclass(frozen=True)
class Dataset:
    """Raw train and test DataFrames, with the fingerprints that identify them in manifests."""

    spec: TableSpec
    train: DataFrame
    test: DataFrame
    fingerprints: Mapping[str, dict]

    @classmethod
    def of(
        cls, spec: TableSpec, train: DataFrame, test: DataFrame | None = None
    ) -> Dataset:
        """Create a dataset and fingerprint its tables. If ``test`` is omitted, the test set is empty."""
        test = train.drop(spec.label).filter(F.lit(False)) if test is None else test
        return cls(
            spec, train, test, collect_fingerprints({"train": train, "test": test})
        )

    @classmethod
    def validated(cls, sources: Mapping[str, DataFrame], spec: TableSpec) -> Dataset:
        """Create a dataset from the raw 'train' and 'test' tables, raising an error if they fail validation."""
        train, test = sources["train"], sources["test"]
        _, dataset = run_concurrently(
            train.sparkSession,
            lambda: require_valid_dataset(sources, spec),
            lambda: cls.of(spec, train, test),
        )
        return dataset

    @classmethod
    def from_store(
        cls, store: Output, sources: Mapping[str, DataFrame], spec: TableSpec
    ) -> Dataset:
        """Load verified features from the feature store, building them first if the store is empty.

        Only the raw columns are shuffled during training. Derived features are recomputed after
        masking, using the same feature definition that was verified on load.
        """
        if store.latest() is None:
            publish_features(store, sources, spec)
        version = load_features(store, sources, spec)
        train, test = (
            restore_raw(version.read(split), spec) for split in ("train", "test")
        )
        return cls(spec, train, test, version.manifest["source"])


def assign_folds(
    dataset: Dataset,
    n_folds: int,
    seeds: Sequence[int],
    sample_size: Column | None = None,
) -> DataFrame:
    """Build a stratified fold table for all training rows, or for a stratified sample of ``sample_size`` rows."""
    label = dataset.spec.label
    labels_df = dataset.train.select("id", label)
    if sample_size is not None and len(seeds) == 1:
        return sample_and_assign_folds(
            labels_df, label, sample_size, n_folds, seeds[0]
        ).select("random_state", "id", "fold")
    if sample_size is not None:
        flagged_df = mark_sample(
            labels_df, [], sample_size, uniform("sample", seeds[0], "id"), label
        )
        labels_df = materialized(flagged_df.filter("selected").select("id", label))
    return assign_stratified_folds(labels_df, label, n_folds, seeds).select(
        "random_state", "id", "fold"
    )


class FitKey(NamedTuple):
    """Identifies one cross-validation model by its split seed and validation fold."""

    seed: int
    fold: int

    @property
    def name(self) -> str:
        return f"state{self.seed}-fold{self.fold}"

    @property
    def is_own(self) -> Column:
        return (F.col("random_state") == self.seed) & (F.col("fold") == self.fold)


def list_fit_keys(seeds: Iterable[int], n_folds: int) -> list[FitKey]:
    return [FitKey(seed, fold) for seed in seeds for fold in range(n_folds)]


def scoring_columns(spec: TableSpec) -> list[Column]:
    """Return the columns needed to compute metrics: ``id``, ``label`` and the core-field presence bitmask ``bits``."""
    return [
        F.col("id"),
        F.col(spec.label).alias("label"),
        presence_bitmask(spec.core).alias("bits"),
    ]


class Folds:
    """Training rows joined once to a ``(random_state, id, fold)`` table. Rows without a fold are dropped.

    ``fits`` lists the models to fit: all of them by default, or only those of ``only_fold`` for a probe run.
    """

    def __init__(
        self,
        train: DataFrame,
        table: DataFrame,
        spec: TableSpec,
        seeds: Sequence[int],
        n_folds: int,
        only_fold: int | None = None,
    ):
        self.spark = train.sparkSession
        self.spec = spec
        self.seeds = tuple(seeds)
        self.n_folds = n_folds
        self.fits = [
            fit
            for fit in list_fit_keys(seeds, n_folds)
            if only_fold in (None, fit.fold)
        ]
        self.rows = materialized(
            train.join(table.select("id", *FIT_COLUMNS), "id"), FIT_COLUMNS
        )
        counts = self.rows.groupBy("random_state", "fold").count().collect()
        self._sizes = {FitKey(seed, fold): count for seed, fold, count in counts}
        if empty_fits := [fit.name for fit in self.fits if not self.n_training(fit)]:
            raise DataError(f"no training rows for {empty_fits}")

    @property
    def table(self) -> DataFrame:
        return self.rows.select("random_state", "id", "fold")

    def n_validation(self, fit: FitKey) -> int:
        return self._sizes.get(fit, 0)

    def n_training(self, fit: FitKey) -> int:
        return sum(
            count
            for other, count in self._sizes.items()
            if other.seed == fit.seed and other != fit
        )

    def n_tasks(self, fit: FitKey) -> int:
        """Return the maximum useful number of partitions for this fit's training rows."""
        return math.ceil(self.n_training(fit) / MIN_ROWS_PER_TASK)

    def of_seed(self, seed: int) -> DataFrame:
        return self.rows.filter(F.col("random_state") == seed)

    def validation(self, fit: FitKey) -> DataFrame:
        return self.rows.filter(fit.is_own)

    def training(self, fit: FitKey) -> DataFrame:
        """Return the rows of all other folds, with ``fold`` set to this fit's fold and the original in ``own_fold``."""
        train_df = self.of_seed(fit.seed).filter(F.col("fold") != fit.fold)
        return train_df.withColumns(
            {"own_fold": F.col("fold"), "fold": F.lit(fit.fold)}
        )

    def label_rates(self, features: Sequence[str]) -> LabelRates | None:
        """Compute every fit's label rates (target encodings) for the categorical ``features``, if there are any."""
        if categorical_cols := [
            name for name in features if name in self.spec.text_features
        ]:
            features_df = derive_features(self.rows, self.spec, categorical_cols)
            return LabelRates.fit(
                features_df,
                categorical_cols,
                self.spec.label,
                RateSettings(self.seeds, self.n_folds),
            )
        return None

    def encoders(
        self, df: DataFrame, value_exprs: ValueExpressions
    ) -> dict[FitKey, VocabularyEncoder]:
        """Build a ``value_exprs`` encoder per fit from its training rows. ``df`` is a projection of :attr:`rows`."""

        def fit_encoder(seed: int) -> VocabularyEncoder:
            seed_df = df.filter(F.col("random_state") == seed)
            n_rows = sum(
                count for fit, count in self._sizes.items() if fit.seed == seed
            )
            return VocabularyEncoder(
                materialized(
                    fit_vocabularies(seed_df, value_exprs, self.n_folds, n_rows=n_rows)
                ),
                value_exprs,
            )

        encoders_by_seed = dict(
            zip(self.seeds, map_concurrently(self.spark, fit_encoder, self.seeds))
        )
        return {fit: encoders_by_seed[fit.seed].for_fold(fit.fold) for fit in self.fits}
