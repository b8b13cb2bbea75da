"""Warm-start training for fitted MLlib boosted models, and per-round holdout AUC.

``GBTClassifier`` cannot resume training a fitted model. However, every round after the first is just a regression tree
on the negative gradient of the log loss, which MLlib can fit separately. Appending these trees produces the same model
as a longer fit.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, batched

from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import DecisionTreeRegressionModel, RandomForestRegressor
from pyspark.ml.wrapper import JavaWrapper
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapfold.functions import sql
from gapfold.operators.auc import roc_auc
from gapfold.runtime import materialized, releasing_tables

# Rounds are trained and evaluated in blocks of this size to limit lineage depth and the size of each shuffle.
ROUNDS_PER_BLOCK = 25

# Negative gradient of MLlib's log loss, which encodes the labels as -1 and 1.
_RESIDUAL_SQL = "4 * (2 * label - 1) / (1 + exp(2 * (2 * label - 1) * margin))"


@dataclass(frozen=True)
class Ensemble:
    """Regression ``trees`` and their ``weights``. The weighted sum is a row's margin: half the log odds of label 1."""

    trees: Sequence[DecisionTreeRegressionModel]
    weights: Sequence[float]

    @classmethod
    def of(cls, model: GBTClassificationModel) -> Ensemble:
        return cls(model.trees, model.treeWeights)

    def __len__(self) -> int:
        return len(self.trees)

    def __getitem__(self, rounds: slice) -> Ensemble:
        return Ensemble(self.trees[rounds], self.weights[rounds])

    def model(self, spark: SparkSession) -> GBTClassificationModel:
        """Build a standard MLlib model using a public JVM constructor that PySpark does not expose."""
        ml = spark._jvm.org.apache.spark.ml
        to_java_array = JavaWrapper._new_java_array
        trees = to_java_array(
            [tree._java_obj for tree in self.trees],
            ml.regression.DecisionTreeRegressionModel,
        )
        weights = to_java_array(self.weights, spark._jvm.double)
        return GBTClassificationModel(
            ml.classification.GBTClassificationModel("boosted_trees", trees, weights)
        )

    def added_to(self, rows: DataFrame) -> DataFrame:
        """Add the weighted tree predictions on ``features`` to the ``margin`` column, which starts at 0 if absent."""
        rows = (
            rows if "margin" in rows.columns else rows.withColumn("margin", F.lit(0.0))
        )
        if not self:
            return rows
        scored_df = (
            self.model(rows.sparkSession)
            .setProbabilityCol("")
            .setPredictionCol("")
            .transform(rows)
        )
        return scored_df.withColumn(
            "margin", F.col("margin") + vector_to_array("rawPrediction")[1]
        ).drop("rawPrediction")

    def grown_to(
        self,
        n_trees: int,
        train_df: DataFrame,
        base_learner: RandomForestRegressor,
        rate: float,
    ) -> Ensemble:
        """Extend the ensemble to ``n_trees`` by fitting the single-tree ``base_learner`` to each round's ``residual``.

        ``train_df`` must have ``features``, ``label`` and ``weight``. Each round uses a different seed. Margins are
        materialized at the start of each block of rounds and released at its end.
        """
        ensemble = self
        seed = base_learner.getSeed()
        learner = base_learner.copy()
        for block in batched(range(len(self), n_trees), ROUNDS_PER_BLOCK):
            with releasing_tables():
                margins_df = materialized(
                    ensemble.added_to(train_df.select("features", "label", "weight"))
                )
                for round_idx in block:
                    residuals_df = (
                        ensemble[block[0] :]
                        .added_to(margins_df)
                        .selectExpr("*", f"{_RESIDUAL_SQL} AS residual")
                    )
                    new_trees = (
                        learner.setSeed(seed + round_idx).fit(residuals_df).trees
                    )
                    ensemble = Ensemble(
                        [*ensemble.trees, *new_trees], [*ensemble.weights, float(rate)]
                    )
        return ensemble

    def aucs_from(self, first: int, holdout_df: DataFrame) -> Iterator[list[float]]:
        """Yield the AUC after each round from ``first`` onward, one list per block. A single-class holdout scores 0.5.

        Margins are accumulated within each row. Rows in the same leaves tie and are aggregated before any shuffle.
        """
        for block in batched(range(first, len(self)), ROUNDS_PER_BLOCK):
            scored_df = self[: block[0]].added_to(
                holdout_df.select("label", "features")
            )
            for round_idx in block:
                scored_df = (
                    self.trees[round_idx]
                    .setPredictionCol(f"tree_{round_idx}")
                    .transform(scored_df)
                )
            terms = [
                f" + {sql.literal(self.weights[round_idx])} * tree_{round_idx}"
                for round_idx in block
            ]
            margins_sql = sql.array(
                f"margin{partial_sum}" for partial_sum in accumulate(terms)
            )
            staged_df = scored_df.selectExpr(
                "label", f"posexplode({margins_sql}) AS (step, prediction)"
            )
            aucs = dict(
                roc_auc(staged_df, ["step"]).select("step", "auc").dropna().collect()
            )
            yield [aucs.get(step, 0.5) for step in range(len(block))]
