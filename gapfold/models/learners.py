"""Alternatives to boosted trees: a wrapper for any MLlib estimator, and a generalized additive model."""

from __future__ import annotations

import pkgutil
from collections.abc import Callable, Mapping
from dataclasses import asdict, dataclass
from itertools import pairwise

from pyspark.ml import Estimator, Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.param import Params
from pyspark.sql import DataFrame, Row

from gapfold.errors import SettingsError
from gapfold.functions import sql
from gapfold.models.additive_blocks import Ramp, fit_in_blocks
from gapfold.models.classifiers import (
    MISSING_SENTINEL,
    Classifier,
    Learner,
    ModelInputs,
    in_basis,
    input_value,
    with_input_array,
)
from gapfold.models.experts import Experts
from gapfold.operators.reshape import summarize
from gapfold.operators.scaling import MIN_STD

# At or above this many training rows, the per-row work outweighs the startup overhead of a pass in Python.
MIN_BLOCKED_ROWS = 50_000


def _compute_input_stats(training_df: DataFrame, **agg_exprs: str) -> list[Row]:
    """Return one row per input, sorted by ``place``, with ``has_gaps`` and ``agg_exprs`` over non-missing ``value``."""
    exploded_df = with_input_array(training_df).selectExpr(
        "posexplode(_inputs) AS (place, value)"
    )
    values_df = exploded_df.selectExpr(
        "place", f"nullif(value, {sql.literal(MISSING_SENTINEL)}) AS value"
    )
    return sorted(
        summarize(
            values_df, ["place"], has_gaps="bool_or(value IS NULL)", **agg_exprs
        ).collect()
    )


def _missing_flags_sql(input_stats: list[Row]) -> list[str]:
    return [
        f"double({input_value(row.place)} IS NULL)"
        for row in input_stats
        if row.has_gaps
    ]


def _ramp_sql(ramp: Ramp) -> str:
    imputed_expr = f"coalesce({input_value(ramp.place)}, {sql.literal(ramp.median)})"
    return f"least(greatest(({imputed_expr} - {sql.literal(ramp.low)}) / {sql.literal(ramp.high - ramp.low)}, 0D), 1D)"


def _serialize_stage(stage: Params) -> dict:
    if isinstance(stage, Pipeline):
        return {"stages": [_serialize_stage(child) for child in stage.getStages()]}
    explicit_params = {
        param.name: stage.getOrDefault(param)
        for param in stage.params
        if stage.isSet(param)
    }
    return {
        "class": f"{type(stage).__module__}.{type(stage).__qualname__}",
        "params": explicit_params,
    }


def _make_stage_factory(settings: Mapping) -> Callable[[], Params]:
    """Return a factory for a stage serialized by :func:`_serialize_stage`. Non-stage classes are rejected eagerly."""
    if "stages" in settings:
        factories = [_make_stage_factory(stage) for stage in settings["stages"]]
        return lambda: Pipeline(stages=[factory() for factory in factories])
    stage_type = pkgutil.resolve_name(settings["class"])
    if not (isinstance(stage_type, type) and issubclass(stage_type, Params)):
        raise SettingsError(f"{settings['class']} is no stage of an MLlib pipeline")
    return lambda: stage_type(**settings.get("params", {}))


@dataclass(frozen=True)
class MLlibLearner:
    """Wraps any MLlib estimator or pipeline that reads ``features`` and ``label`` and outputs ``probability``.

    Inputs are standardized using training statistics and missing values are filled with 0. A missing indicator is added
    for each input with missing values. Stages that accept row weights or a seed default to the cross-validation's.
    """

    estimator: Mapping
    holdout_share = None

    def __post_init__(self) -> None:
        _make_stage_factory(self.estimator)

    @classmethod
    def of(cls, estimator: Estimator) -> MLlibLearner:
        """Create a learner from an estimator's class and explicitly set params. Each fit builds a new instance."""
        return cls(_serialize_stage(estimator))

    def to_settings(self) -> dict:
        return {"kind": "mllib", "estimator": self.estimator}

    def fit(
        self,
        training_df: DataFrame,
        inputs: ModelInputs,
        seed: int,
        holdout_df: DataFrame | None = None,
    ) -> Classifier:
        std_expr = (
            f"IF(stddev_pop(value) >= {sql.literal(MIN_STD)}, stddev_pop(value), 1D)"
        )
        input_stats = _compute_input_stats(
            training_df, mean="coalesce(avg(value), 0D)", std=std_expr
        )
        z_scores = [
            f"coalesce(({input_value(row.place)} - {sql.literal(row.mean)}) / {sql.literal(row.std)}, 0D)"
            for row in input_stats
        ]
        basis = z_scores + _missing_flags_sql(input_stats)
        estimator = _make_stage_factory(self.estimator)()
        for stage in (
            estimator.getStages() if isinstance(estimator, Pipeline) else [estimator]
        ):
            for name, value in {"weightCol": "weight", "seed": seed}.items():
                if stage.hasParam(name) and not stage.isSet(name):
                    stage.set(stage.getParam(name), value)
        return Classifier(
            inputs, estimator.fit(in_basis(training_df, basis)), basis=basis
        )


@dataclass(frozen=True)
class AdditiveLearner:
    """A generalized additive model: the log-odds are a sum of one smooth curve per input.

    Each curve is piecewise linear between knots at ``n_pieces`` quantiles of the training data, and constant outside
    them. The basis has one ramp per pair of adjacent knots, so ``smoothing`` penalizes the change between them. Missing
    inputs are imputed with the median and get their own offset. The model has no feature interactions, so its errors
    differ from those of tree models.
    """

    n_pieces: int = 8
    smoothing: float = 0.001
    max_iterations: int = 50
    holdout_share = None

    def __post_init__(self) -> None:
        if self.n_pieces < 1 or self.smoothing < 0 or self.max_iterations < 1:
            raise SettingsError(f"additive settings out of range: {self}")

    def to_settings(self) -> dict:
        return {"kind": "additive", **asdict(self)}

    def _described(self, training_df: DataFrame) -> list[Row]:
        quantiles = [
            min(max(i / self.n_pieces, 0.005), 0.995) for i in range(self.n_pieces + 1)
        ]
        return _compute_input_stats(
            training_df,
            knots=f"percentile_approx(value, array({sql.literals(quantiles)}))",
        )

    def fit(
        self,
        training_df: DataFrame,
        inputs: ModelInputs,
        seed: int,
        holdout_df: DataFrame | None = None,
    ) -> Classifier:
        """Fit small training sets with MLlib, and large ones with :func:`fit_in_blocks`."""
        input_stats = self._described(training_df)
        n_rows = training_df.count()
        ramps = [
            Ramp(row.place, low, high, row.knots[len(row.knots) // 2])
            for row in input_stats
            for low, high in pairwise(sorted(set(row.knots or ())))
        ]
        basis = [*map(_ramp_sql, ramps), *_missing_flags_sql(input_stats)] or ["0D"]
        regression = LogisticRegression(
            family="binomial",
            weightCol="weight",
            regParam=self.smoothing,
            standardization=False,
            maxIter=self.max_iterations,
        )
        if ramps and n_rows >= MIN_BLOCKED_ROWS:
            missing_indices = [row.place for row in input_stats if row.has_gaps]
            return Classifier(
                inputs,
                fit_in_blocks(regression, training_df, n_rows, ramps, missing_indices),
                basis=basis,
            )
        return Classifier(
            inputs, regression.fit(in_basis(training_df, basis)), basis=basis
        )


_LEARNER_FACTORIES = {
    "mllib": MLlibLearner,
    "additive": AdditiveLearner,
    "experts": Experts.from_settings,
}


def learner_from_settings(settings: Mapping) -> Learner:
    """Deserialize a learner from the output of its ``to_settings`` method."""
    if settings.get("kind") not in _LEARNER_FACTORIES:
        raise SettingsError(
            f"the kind of a learner must be one of {list(_LEARNER_FACTORIES)}"
        )
    return _LEARNER_FACTORIES[settings["kind"]](
        **{name: value for name, value in settings.items() if name != "kind"}
    )
