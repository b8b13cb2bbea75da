"""A mixture of boosted-tree experts that routes each row by its number of observed core fields.

Each expert ranks its own rows well, but scores may not be comparable between experts, and the overall AUC also compares
rows across experts. A single linear calibrator therefore maps all log-odds to a common scale. It is trained on
out-of-fold log-odds, which are as noisy as those of unseen rows: each comes from an expert that was trained on neither
the row nor an augmented copy of it.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from string import ascii_uppercase

from pyspark.ml import Model
from pyspark.ml.classification import GBTClassificationModel, LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapfold.errors import SettingsError
from gapfold.functions import sql
from gapfold.models.classifiers import (
    Classifier,
    ModelInputs,
    input_value,
    with_features,
    with_input_array,
)
from gapfold.models.trees import TreeSettings
from gapfold.operators.reshape import summarize, union_all, with_sql
from gapfold.runtime import map_concurrently, materialized
from gapfold.sources import files


def get_expert_names(thresholds: Sequence[int]) -> str:
    return ascii_uppercase[: len(thresholds) + 1]


def expert_routing_sql(n_observed: str, thresholds: Sequence[int]) -> str:
    """Return SQL for a row's expert: 'A' if it meets the first of the descending ``thresholds``, 'B' the next, etc."""
    cases = " ".join(
        f"WHEN {n_observed} >= {threshold} THEN '{name}'"
        for threshold, name in zip(thresholds, ascii_uppercase)
    )
    return f"CASE {cases} ELSE '{ascii_uppercase[len(thresholds)]}' END"


@dataclass(frozen=True)
class Routing:
    """The core fields' indices in the ``features`` vector (``places``) and the routing thresholds (``floors``)."""

    places: Sequence[int]
    floors: Sequence[int]

    @property
    def names(self) -> str:
        return get_expert_names(self.floors)

    @property
    def calibrator_terms(self) -> list[str]:
        return [
            "expert_logit",
            "double(n_observed)",
            *[f"double(expert = '{name}')" for name in self.names[1:]],
        ]

    def routed(self, df: DataFrame) -> DataFrame:
        """Add the ``n_observed`` and ``expert`` columns."""
        count_expr = " + ".join(
            f"int({input_value(index)} IS NOT NULL)" for index in self.places
        )
        counted_df = with_sql(with_input_array(df), {"n_observed": count_expr})
        counted_df = counted_df.select(*map(sql.quoted, df.columns), "n_observed")
        return with_sql(
            counted_df, {"expert": expert_routing_sql("n_observed", self.floors)}
        )


# A GBT model, or constant log-odds when the expert's training rows do not contain both classes.
Expert = GBTClassificationModel | float


def _with_expert_logits(
    routed_df: DataFrame, experts: Mapping[str, Expert]
) -> DataFrame:
    """Add ``expert_logit``, the log-odds from each row's assigned expert. A GBT margin is half the log-odds."""
    scored_df, logits = routed_df, []
    for name, expert in experts.items():
        if isinstance(expert, float):
            logit = F.lit(expert)
        else:
            margin_model = (
                expert.setRawPredictionCol(f"_margins_{name}")
                .setProbabilityCol("")
                .setPredictionCol("")
            )
            scored_df = margin_model.transform(scored_df)
            logit = 2 * vector_to_array(f"_margins_{name}")[1]
        logits.append(F.when(F.col("expert") == name, logit))
    return scored_df.select(
        *map(sql.quoted, routed_df.columns), F.coalesce(*logits).alias("expert_logit")
    )


class ExpertsModel(Model):
    """A fitted mixture of experts. ``calibrator`` holds the intercept, then one coefficient per calibrator term."""

    def __init__(
        self,
        routing: Routing,
        experts: Mapping[str, Expert],
        calibrator: Sequence[float],
    ):
        super().__init__()
        self.routing = routing
        self.experts = experts
        self.calibrator = calibrator

    def _transform(self, dataset: DataFrame) -> DataFrame:
        terms = zip(self.calibrator, ["1", *self.routing.calibrator_terms])
        logit_expr = " + ".join(
            f"{sql.literal(weight)} * {term}" for weight, term in terms
        )
        logits_df = _with_expert_logits(self.routing.routed(dataset), self.experts)
        scored_df = with_sql(logits_df, {"_p": f"1 / (1 + exp(-({logit_expr})))"})
        return scored_df.withColumn(
            "probability", array_to_vector(F.expr("array(1 - _p, _p)"))
        )

    def save(self, path: str) -> None:
        spark = SparkSession.active()
        constants = {
            name: expert
            for name, expert in self.experts.items()
            if isinstance(expert, float)
        }
        map_concurrently(
            spark,
            lambda name: self.experts[name].save(f"{path}/{name}"),
            self.experts.keys() - constants,
        )
        metadata = {
            "routing": asdict(self.routing),
            "constants": constants,
            "calibrator": self.calibrator,
        }
        files.create_json(spark, f"{path}/experts.json", metadata)

    @classmethod
    def load(cls, path: str) -> ExpertsModel:
        metadata = files.read_json(SparkSession.active(), f"{path}/experts.json")
        routing = Routing(**metadata["routing"])
        constants = metadata["constants"]
        booster_names = [name for name in routing.names if name not in constants]
        boosters = {
            name: GBTClassificationModel.load(f"{path}/{name}")
            for name in booster_names
        }
        return cls(routing, boosters | constants, metadata["calibrator"])


@dataclass(frozen=True)
class Experts:
    """Mixture-of-experts learner. A row goes to the first expert ``i`` with at least ``floors[i]`` ``fields`` observed.

    The calibrator is trained on out-of-fold log-odds from an ``inner_folds``-way split of the training rows.
    """

    fields: tuple[str, ...]
    floors: tuple[int, ...]
    trees: TreeSettings = TreeSettings()
    inner_folds: int = 2
    calibrator_ridge: float = 0.0001
    holdout_share = None

    def __post_init__(self) -> None:
        if (
            not self.floors
            or list(self.floors) != sorted(set(self.floors), reverse=True)
            or self.inner_folds < 2
        ):
            raise SettingsError(
                "experts need descending floors, and two or more inner folds"
            )
        if self.trees.patience is not None:
            raise SettingsError(
                "experts have a fixed length, so that those of the inner folds are like the final ones"
            )

    def to_settings(self) -> dict:
        return {"kind": "experts", **asdict(self)}

    @classmethod
    def from_settings(
        cls,
        fields: Sequence[str],
        floors: Sequence[int],
        trees: Mapping | None = None,
        **kwargs: float,
    ) -> Experts:
        return cls(
            tuple(fields), tuple(floors), TreeSettings.from_names(trees or {}), **kwargs
        )

    def _calibrator(self, logits_df: DataFrame, routing: Routing) -> list[float]:
        features_col = array_to_vector(
            F.expr(sql.array(routing.calibrator_terms))
        ).alias("features")
        regression = LogisticRegression(
            family="binomial", weightCol="weight", regParam=self.calibrator_ridge
        )
        model = regression.fit(
            materialized(logits_df.select("label", "weight", features_col))
        )
        return [model.intercept, *model.coefficients.toArray().tolist()]

    def fit(
        self,
        train_df: DataFrame,
        inputs: ModelInputs,
        seed: int,
        holdout: DataFrame | None = None,
    ) -> Classifier:
        if missing_fields := [
            name for name in self.fields if name not in inputs.features
        ]:
            raise SettingsError(
                f"experts are routed by {missing_fields}, which the recipe leaves out"
            )
        routing = Routing(
            [inputs.features.index(name) for name in self.fields], self.floors
        )
        fold_ids = range(self.inner_folds)
        random_expr = sql.uniform("expert", seed, "id")
        routed_df = with_sql(
            routing.routed(train_df),
            {"part": f"floor({random_expr} * {len(fold_ids)})"},
        )
        if "_inputs" in routed_df.columns:
            # Large inputs arrive unmaterialized. Partition by expert and inner fold so each booster reads only its rows.
            routed_df = with_features(
                materialized(routed_df.drop("features"), ["expert", "part"]),
                len(inputs.features),
            )
        label_counts = summarize(
            routed_df, ["expert", "part", "label"], n="count(*)"
        ).collect()

        def fit_expert(job: tuple[str, int]) -> Expert:
            name, held_out_fold = job
            expert_counts = [
                row
                for row in label_counts
                if row.expert == name and row.part != held_out_fold
            ]
            n_negative, n_positive = (
                sum(row.n for row in expert_counts if row.label == label)
                for label in (0, 1)
            )
            if not (n_negative and n_positive):
                return math.log((n_positive + 0.5) / (n_negative + 0.5))
            expert_df = routed_df.filter(
                f"expert = '{name}' AND part != {held_out_fold}"
            )
            return self.trees.fit(
                expert_df.drop("id", "n_observed", "expert", "part"), inputs, seed
            ).model

        # The final experts hold out a nonexistent fold, so they train on all inner folds.
        jobs = [
            (name, held_out_fold)
            for held_out_fold in range(len(fold_ids) + 1)
            for name in routing.names
        ]
        experts_by_job = dict(
            zip(jobs, map_concurrently(train_df.sparkSession, fit_expert, jobs))
        )
        *inner_experts, final_experts = (
            {name: experts_by_job[name, fold] for name in routing.names}
            for fold in range(len(fold_ids) + 1)
        )
        calibrator = [0.0, 1.0]
        if len({row.label for row in label_counts}) > 1:
            logits_df = union_all(
                _with_expert_logits(
                    routed_df.filter(f"part = {fold}"), inner_experts[fold]
                )
                for fold in fold_ids
            )
            calibrator = self._calibrator(logits_df, routing)
        return Classifier(
            inputs,
            ExpertsModel(routing, final_experts, calibrator),
            extras=("expert", "expert_logit"),
        )
