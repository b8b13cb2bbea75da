"""Test that column-based scoring and packed-score AUC for large folds match the default implementations."""

import math
import random

import pytest
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import functions as F

from gapfold.models.tree_columns import ColumnTrees
from gapfold.operators import auc, importance, score_runs
from tests.support import assert_rows_equal, create_df


@pytest.mark.parametrize("group_rows", [40, 400])
def test_packed_scores_give_exact_auc_per_group(spark, monkeypatch, group_rows):
    rng = random.Random(1)
    samplers = {
        "spread": rng.random,
        "tied": lambda: rng.choice([-0.0, 0.0, 0.25, 1.0]),
        "constant": lambda: 0.5,
        "not finite": lambda: rng.choice([0.1, 0.2, math.nan, math.inf, None]),
        None: lambda: round(rng.gauss(0, 1), 1),
    }
    records = [
        (name, rng.choice([0, 1, 1, None]), sampler())
        for _ in range(400)
        for name, sampler in samplers.items()
    ]
    records += [("one class", 1, 0.3), ("no label", None, 0.3)]
    df = create_df(
        spark, "name string, label int, prediction double", records
    ).repartition(3)
    expected = auc.roc_auc(df, ["name"]).collect()
    monkeypatch.setattr(auc, "MIN_PACKED_ROWS", 1)
    monkeypatch.setattr(score_runs, "ROWS_PER_SORT", 300)
    monkeypatch.setattr(score_runs, "ROWS_PER_RANGE", 50)
    assert set(auc.roc_auc(df, ["name"], 3, group_rows).collect()) == set(expected)


def test_packed_permutation_importance_matches_default_without_row_level_sort(
    spark, monkeypatch
):
    df = spark.range(600).selectExpr(
        "id", "sin(id) AS a", "double(id % 7) AS b", "int(sin(id) > cos(id * 5)) AS y"
    )

    def scorer(variants_df):
        return variants_df.selectExpr("*", "a + b / 9 AS prediction")

    def compute_importance():
        return importance.permutation_importance(df, scorer, ["a", "b"], "y")

    expected = compute_importance().collect()
    monkeypatch.setattr(auc, "MIN_PACKED_ROWS", 600)
    monkeypatch.setattr(auc, "_ranged_tallies", None)
    assert_rows_equal(compute_importance(), expected)


@pytest.mark.slow
def test_column_trees_match_mllib_predictions(spark):
    feature_exprs = [
        "IF(id % 9 = 0, -1e300, sin(id) / 1e5) AS a",
        "double(id % 7) AS b",
    ]
    df = spark.range(500, numPartitions=1).selectExpr(
        *feature_exprs, "int(sin(id) > cos(id * 5)) AS label"
    )
    df = df.withColumn("features", array_to_vector(F.array("a", "b")))
    model = GBTClassifier(maxIter=3, maxDepth=3).fit(df)
    scored_df = ColumnTrees.of(model, ["a", "b"]).score(model.transform(df))
    assert (
        scored_df.agg(
            F.max(F.abs(F.col("prediction") - vector_to_array("probability")[1]))
        ).first()[0]
        < 1e-14
    )
    assert ColumnTrees.of(LogisticRegression(maxIter=0).fit(df), ["a", "b"]) is None
