"""Shared learner interfaces: model inputs, fitted classifiers and the learner protocol."""

from __future__ import annotations

import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.ml import Transformer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gapfold.errors import StorageError
from gapfold.functions import sql
from gapfold.functions.numeric import is_finite, wide_array, wide_vector
from gapfold.operators.label_rates import LabelRates
from gapfold.operators.reshape import with_sql
from gapfold.sources import files

# MLlib rejects NaN. A sentinel below all real values lets a single tree split isolate the missing values.
MISSING_SENTINEL = -1e300


def _alias_as_features(vector: Column, n_inputs: int) -> Column:
    return vector.alias("features", metadata={"ml_attr": {"num_attrs": n_inputs}})


def _build_features_vector(exprs: Sequence[str]) -> Column:
    return _alias_as_features(wide_vector(exprs), len(exprs))


def with_input_array(df: DataFrame) -> DataFrame:
    """Add the ``_inputs`` array that :func:`input_value` reads, unless it already exists."""
    return (
        df
        if "_inputs" in df.columns
        else df.withColumn("_inputs", vector_to_array("features"))
    )


def with_features(df: DataFrame, n_inputs: int) -> DataFrame:
    """Add a ``features`` vector built from ``_inputs``. Queries that read only the array skip the conversion."""
    return df.select("*", _alias_as_features(array_to_vector("_inputs"), n_inputs))


def input_value(index: int) -> str:
    """Return SQL for the input at ``index`` in the ``features`` vector, or null if the value is missing."""
    return f"nullif(_inputs[{index}], {sql.literal(MISSING_SENTINEL)})"


def in_basis(df: DataFrame, basis: Sequence[str]) -> DataFrame:
    """Replace ``features`` with the ``basis`` expansion (SQL expressions over :func:`input_value`), if any."""
    if not basis:
        return df
    passthrough_cols = [sql.quoted(name) for name in df.columns if name != "features"]
    return with_input_array(df).select(*passthrough_cols, _build_features_vector(basis))


@dataclass(frozen=True)
class ModelInputs:
    """A model's input features. Categorical features are target-encoded with the ``rates`` of fit ``fit_no``."""

    features: Sequence[str]
    rates: LabelRates | None = None
    fit_no: int = 0

    @property
    def categories(self) -> list[str]:
        return [
            name for name in self.features if self.rates and name in self.rates.features
        ]

    def _values(self, rate_fn: Callable[[LabelRates, str, int], str]) -> list[str]:
        exprs = {
            name: f"coalesce({sql.observed(name)}, {sql.literal(MISSING_SENTINEL)})"
            for name in self.features
        }
        exprs |= {
            name: rate_fn(self.rates, name, self.fit_no) for name in self.categories
        }
        return list(exprs.values())

    @property
    def vector(self) -> Column:
        """The ``features`` column for out-of-sample rows. Their label rates must already be looked up."""
        return _build_features_vector(self._values(LabelRates.rate))

    def vectors(self, df: DataFrame) -> DataFrame:
        """Add the ``features`` vector to out-of-sample rows."""
        enriched_df = (
            self.rates.looked_up(df, self.categories) if self.categories else df
        )
        return enriched_df.select(*map(sql.quoted, df.columns), self.vector)

    def as_numbers(self, df: DataFrame) -> DataFrame:
        """Replace each feature column of out-of-sample rows with its encoded value in the ``features`` vector."""
        enriched_df = (
            self.rates.looked_up(df, self.categories) if self.categories else df
        )
        numeric_exprs = {
            name: f"double({expr})"
            for name, expr in zip(self.features, self._values(LabelRates.rate))
        }
        return with_sql(enriched_df, numeric_exprs).select(*map(sql.quoted, df.columns))

    def training_vectors(self, df: DataFrame) -> DataFrame:
        """Add ``_inputs`` and ``features`` to training rows, using cross-fitted rates to avoid target leakage."""
        enriched_df = (
            self.rates.with_evidence(df, self.categories) if self.categories else df
        )
        exprs = self._values(LabelRates.cross_fitted_rate)
        return with_features(
            enriched_df.select("*", wide_array(exprs).alias("_inputs")), len(exprs)
        )


@dataclass(frozen=True)
class Classifier:
    """A fitted ``model`` that maps ``features`` to a ``probability`` vector, together with its input definition.

    The model receives either the inputs directly or their ``basis`` expansion. ``extras`` lists additional model
    output columns to return with each prediction.
    """

    inputs: ModelInputs
    model: Transformer
    holdout_curve: Sequence[float] = ()
    basis: Sequence[str] = ()
    extras: Sequence[str] = ()

    @property
    def n_trees(self) -> int | None:
        """The number of trees, or None if the model is not a tree ensemble."""
        return getattr(self.model, "getNumTrees", None)

    def score_vectors(self, df: DataFrame) -> DataFrame:
        """Replace ``features`` with ``prediction``, the probability of label 1. Supports streaming DataFrames."""
        scored_df = self.model.transform(in_basis(df, self.basis))
        scored_df = scored_df.withColumn(
            "prediction", vector_to_array("probability")[1]
        )
        non_finite_error = F.raise_error(
            "the model gave a prediction that is not finite"
        )
        prediction = F.when(is_finite("prediction"), F.col("prediction")).otherwise(
            non_finite_error
        )
        passthrough_cols = [
            sql.quoted(name) for name in df.columns if name != "features"
        ]
        return scored_df.withColumn("prediction", prediction).selectExpr(
            *passthrough_cols, *self.extras, "prediction"
        )

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``prediction`` to a feature table."""
        return self.score_vectors(self.inputs.vectors(df))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model and its metadata, excluding the label rates, which are shared across fold models."""
        self.model.save(f"{path}/model")
        metadata = {
            "class": f"{type(self.model).__module__}:{type(self.model).__qualname__}",
            "features": self.inputs.features,
            "categories": self.inputs.categories,
            "fit_no": self.inputs.fit_no,
            "details": {
                "holdout_curve": self.holdout_curve,
                "basis": self.basis,
                "extras": self.extras,
            },
        }
        files.create_json(spark, f"{path}/classifier.json", metadata)

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, rates: LabelRates | None = None
    ) -> Classifier:
        """Load a saved classifier. Models with categorical features require the ``rates`` used in training."""
        if not files.exists(spark, f"{path}/classifier.json"):
            raise StorageError(f"no model is stored in {path}")
        metadata = files.read_json(spark, f"{path}/classifier.json")
        inputs = ModelInputs(metadata["features"], rates, metadata["fit_no"])
        if inputs.categories != metadata["categories"]:
            raise StorageError(
                f"the model in {path} needs the label rates of {metadata['categories']}"
            )
        return cls(
            inputs,
            pkgutil.resolve_name(metadata["class"]).load(f"{path}/model"),
            **metadata["details"],
        )


class Learner(Protocol):
    """An estimator for cross-validation. It fits a :class:`Classifier` whose model can be saved and loaded."""

    @property
    def holdout_share(self) -> float | None:
        """The fraction of training rows to hold out for monitoring training progress, if any."""

    def to_settings(self) -> dict:
        """Return serializable settings that uniquely identify this learner in a run's id and manifest."""

    def fit(
        self,
        train_df: DataFrame,
        inputs: ModelInputs,
        seed: int,
        holdout: DataFrame | None = None,
    ) -> Classifier:
        """Fit on materialized ``id``, ``features``, ``label`` and ``weight``. Augmented rows keep their source id."""
