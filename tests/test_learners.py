"""Tests for the additive, MLlib and expert learners, which share the tree learner's training code."""

import json
from dataclasses import replace

import pytest
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import PolynomialExpansion

from gapfold.errors import SettingsError
from gapfold.models.classifiers import Classifier, ModelInputs
from gapfold.models.comparisons import ExpertRule, LearnerRule
from gapfold.models.experts import Experts
from gapfold.models.learners import AdditiveLearner, MLlibLearner
from gapfold.models.recipes import Recipe
from gapfold.models.runs import StoredRun
from gapfold.models.trees import TreeSettings
from gapfold.operators.reshape import with_sql
from gapfold.phone_use import CORE_COLUMNS, LABEL, SPEC
from gapfold.plans import challengers, training
from gapfold.sources.tables import Tables
from gapfold.sources.workspace import Workspace
from tests.support import (
    SMALL_TREE_SETTINGS,
    assert_rows_equal,
    assert_valid_run,
    create_df,
    local,
    pairwise_auc,
    stored,
)

pytestmark = pytest.mark.slow


@pytest.fixture
def learner(request, spark):
    """Build the requested learner. Depends on ``spark`` because MLlib stages require an active session."""
    poly_expansion = PolynomialExpansion(inputCol="features", outputCol="terms")
    return {
        "additive": AdditiveLearner(),
        "pipeline": MLlibLearner.of(
            Pipeline(
                stages=[
                    poly_expansion,
                    LogisticRegression(featuresCol="terms", maxIter=15),
                ]
            )
        ),
        "experts": Experts(CORE_COLUMNS, (5, 3), SMALL_TREE_SETTINGS),
    }[request.param]


def train_classifier(spark, learner, n_rows: int, **columns: str):
    """Fit the learner on the given SQL column expressions; return the classifier and the ``features`` DataFrame."""
    inputs = ModelInputs([name for name in columns if name not in ("id", "label")])
    column_exprs = {"id": "id", "weight": "1D"} | columns
    features_df = inputs.vectors(
        with_sql(spark.range(n_rows, numPartitions=1), column_exprs)
    )
    return learner.fit(features_df, inputs, seed=1), features_df


@pytest.mark.parametrize("learner", ["additive", "pipeline", "experts"], indirect=True)
def test_recipe_round_trips_through_json(learner):
    recipe = replace(training.MASKED_RECIPE, learner=learner)
    assert Recipe.from_settings(json.loads(json.dumps(recipe.to_settings()))) == recipe


@pytest.mark.parametrize(
    "settings",
    [{"kind": "oracle"}, {"kind": "mllib", "estimator": {"class": "os.getcwd"}}],
)
def test_rejects_invalid_learner_settings(settings):
    with pytest.raises(SettingsError):
        Recipe.from_settings({"name": "odd", "learner": settings})


@pytest.mark.parametrize("learner", ["additive", "pipeline"], indirect=True)
def test_learns_nonlinearity_and_informative_missingness_and_reloads(
    spark, tmp_path, learner
):
    columns = {
        "x": "IF(id % 10 = 0, NULL, id / 100 - 3)",
        "label": "int(id % 10 = 0 OR abs(id / 100 - 3) > 1.5)",
    }
    classifier, df = train_classifier(
        spark, learner, 600, constant="7D", absent="double(NULL)", **columns
    )
    scores = local(classifier.score_vectors(df))
    assert pairwise_auc(scores.label, scores.prediction) > 0.98
    classifier.save(spark, str(tmp_path))
    assert_rows_equal(
        Classifier.load(spark, str(tmp_path)).score_vectors(df),
        classifier.score_vectors(df),
    )


def test_additive_model_is_evaluated_against_tree_model(spark, small, tmp_path):
    tree_recipe = replace(training.MASKED_RECIPE, trees=SMALL_TREE_SETTINGS)
    result = local(
        challengers.train_second_learner(spark, small, str(tmp_path), trees=tree_recipe)
    )
    for name in ("tree", "additive"):
        auc = assert_valid_run(
            result.assign(prediction=result[f"{name}_prediction"]), small, min_auc=0.85
        )
        assert list(result[f"{name}_auc"].unique()) == [pytest.approx(auc)]
    oof = result[result.split == "oof"]
    assert result.pearson[0] == pytest.approx(
        oof.tree_prediction.corr(oof.additive_prediction)
    )
    assert (
        result.promoted.all()
        and result.blend_gain.min() > 0
        and result.fold.isna().equals(result.split == "test")
    )
    assert_rows_equal(
        Workspace(spark, str(tmp_path)).summary().select("model"),
        [("masked-dev",), ("additive-dev",)],
    )


def test_second_learner_is_promoted_on_higher_auc_or_blend_gain_with_low_correlation(
    spark,
):
    cases = [
        (0.91, 1.0, None, True),
        (0.8, 0.9, 0.001, True),
        (0.8, 0.99, 0.001, False),
        (None, None, 0.1, False),
    ]
    metrics_df = create_df(
        spark, "auc double, pearson double, blend_gain double, expected boolean", cases
    )
    result_df = metrics_df.selectExpr("*", "0.9D AS leader_auc").withColumn(
        "promoted", LearnerRule().holds()
    )
    assert all(row.promoted is row.expected for row in result_df.collect())


def test_calibrator_downweights_experts_that_overfit_duplicated_rows(spark):
    overfit_learner = Experts(
        ("x",), (1,), TreeSettings(n_trees=2, depth=12, min_leaf_rows=1, max_bins=256)
    )
    column_exprs = {
        "id": "id DIV 3",
        "x": "double(id DIV 3)",
        "label": "pmod(hash(id DIV 3), 2)",
    }
    classifier, df = train_classifier(spark, overfit_learner, 750, **column_exprs)
    scores = local(classifier.score_vectors(df))
    assert (
        pairwise_auc(scores.label, scores.expert_logit) > 0.75
        and scores.prediction.between(0.3, 0.7).all()
    )


def test_experts_are_routed_compared_and_reloaded(spark, odd, tmp_path):
    recipe = replace(
        training.MASKED_RECIPE, trees=TreeSettings(n_trees=1, depth=2, min_leaf_rows=2)
    )
    result = local(
        challengers.train_missingness_experts(spark, odd, str(tmp_path), recipe=recipe)
    )
    oof = result[result.split == "oof"].merge(
        stored(odd, "survey_train")[["id", *CORE_COLUMNS]], on="id"
    )
    assert list(oof.expert) == [
        "CCCBBA"[count] for count in oof[list(CORE_COLUMNS)].notna().sum(axis=1)
    ]
    assert result.expert_logit.between(-50, 50).all()
    assert (
        result.prediction.between(0, 1).all()
        and result.baseline_prediction.between(0, 1).all()
    )

    workspace = Workspace(spark, str(tmp_path))
    comparison = workspace.output("expert_comparison").current()
    aucs = {(row.scope, row.part): row.auc for row in comparison.read("aucs").collect()}
    pairs = oof[oof[LABEL] == 1].merge(oof[oof[LABEL] == 0], how="cross")
    pairs = pairs[(pairs.expert_x == "A") != (pairs.expert_y == "A")]
    concordance = (pairs.prediction_x > pairs.prediction_y) + (
        pairs.prediction_x == pairs.prediction_y
    ) / 2
    assert aucs["across", None] == pytest.approx(concordance.mean())
    slices = [
        ("overall", None, oof),
        ("expert", "B", oof[oof.expert == "B"]),
        ("fold", "0", oof[oof.fold == 0]),
    ]
    for scope, part, subset in slices:
        assert aucs[scope, part] == pytest.approx(
            pairwise_auc(subset[LABEL], subset.prediction)
        )
    assert set(result.promoted) == {comparison.manifest["promoted"]}

    reloaded = StoredRun(workspace, comparison.manifest["source_runs"][0]).models(SPEC)
    test = result[result.split == "test"]
    assert_rows_equal(
        reloaded.score_mean(Tables(spark, odd).test).drop("n_models"),
        zip(test.id, test.prediction),
    )


@pytest.mark.parametrize(
    "changes, promoted",
    [
        ({}, True),
        ({"C": None}, False),
        ({"C": 0.0, "B": 0.002}, True),
        ({"A": -0.001}, False),
    ],
)
def test_expert_promotion_requires_gain_on_incomplete_rows_without_regressing_complete_rows(
    spark, changes, promoted
):
    expert_gains = {"A": -0.0001, "B": 0.0, "C": 0.002} | changes
    gains = [
        ("overall", None, 0.001),
        ("across", None, 0.0),
        *[("expert", *gain) for gain in expert_gains.items()],
    ]
    comparison = create_df(spark, "scope string, part string, gain double", gains)
    assert comparison.agg(ExpertRule().holds()).first()[0] is promoted
