"""Jobs that cross-validate challenger models against the boosted trees on the stored folds.

Each model is stored as a separate run in ``output_dir``, so a restart reuses the completed folds of both.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapfold.errors import SettingsError
from gapfold.models.comparisons import (
    ExpertRule,
    LearnerRule,
    compare_experts,
    compare_learners,
)
from gapfold.models.experts import Experts
from gapfold.models.folds import Dataset
from gapfold.models.learners import AdditiveLearner
from gapfold.models.recipes import Recipe
from gapfold.models.runs import StoredRun
from gapfold.models.training import train_on_stored_folds
from gapfold.models.trees import TreeSettings
from gapfold.operators.reshape import summarize, union_with_source, with_sql
from gapfold.phone_use import CORE_COLUMNS, LABEL, N_FOLDS, SEED, SPEC
from gapfold.plans.training import MASKED_RECIPE
from gapfold.runtime import map_concurrently, run_concurrently
from gapfold.sources.tables import Tables
from gapfold.sources.workspace import Workspace

_MISSING_SUMMARY_FEATURES = ("missing_count", "missing_ratio", "missing_pattern")
ADDITIVE_RECIPE = Recipe(
    "additive",
    groups=("raw", "missingness"),
    exclude=_MISSING_SUMMARY_FEATURES,
    learner=AdditiveLearner(),
)

# Each expert trains on a subset of the rows, so the experts and their baseline use fewer trees than the default model.
SMALL_MASKED_RECIPE = replace(MASKED_RECIPE, trees=TreeSettings(n_trees=20))


def _train_recipes(
    workspace: Workspace, tables: Tables, *recipes: Recipe
) -> list[StoredRun]:
    if any(
        (tuple(recipe.seeds), recipe.n_folds) != ((SEED,), N_FOLDS)
        for recipe in recipes
    ):
        raise SettingsError(
            f"the stored split has {N_FOLDS} folds of the one seed {SEED}"
        )
    dataset = Dataset.validated(tables.as_stored(), SPEC)
    folds_df = tables.classifier_folds()
    runs = map_concurrently(
        workspace.spark,
        lambda recipe: train_on_stored_folds(workspace, dataset, recipe, folds_df),
        recipes,
    )
    workspace.record_runs(*[run.state for run in runs])
    return runs


def train_second_learner(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    *,
    trees: Recipe = MASKED_RECIPE,
    additive: Recipe = ADDITIVE_RECIPE,
    rule: LearnerRule = LearnerRule(),
) -> DataFrame:
    """Train an additive model and the tree model, and decide whether to promote the former, alone or in a blend.

    The ``additive`` recipe may use any learner. Test rows are scored with the reloaded fold models. The blend is
    evaluated from the two stored runs, tuning each fold's weight on the other folds, and the result is published as
    ``learner_comparison``.
    """
    tables = Tables(spark, tables_dir)
    workspace = Workspace(spark, output_dir)
    leader, challenger = _train_recipes(workspace, tables, trees, additive)

    def get_predictions(run: StoredRun, output_col: str) -> DataFrame:
        oof_df = run.state.read("oof").selectExpr(
            "id", f"label AS {LABEL}", "folds[0] AS fold", "prediction"
        )
        test_df = run.models(SPEC).score_mean(tables.test).drop("n_models")
        return union_with_source(
            {"oof": oof_df, "test": test_df}, "split"
        ).withColumnRenamed("prediction", output_col)

    def publish_comparison() -> DataFrame:
        decision_df = compare_learners(leader, challenger, SPEC).withColumn(
            "promoted", rule.holds()
        )
        return workspace.publish("learner_comparison", decision_df)

    tree_df, additive_df, comparison_df = run_concurrently(
        spark,
        lambda: get_predictions(leader, "tree_prediction"),
        lambda: get_predictions(challenger, "additive_prediction"),
        publish_comparison,
    )
    metrics_expr = "struct(leader_auc AS tree_auc, auc AS additive_auc, pearson, blend_gain, promoted)"
    joined_df = tree_df.join(additive_df.drop(LABEL, "fold"), ["split", "id"])
    return joined_df.withColumn(
        "figures", comparison_df.selectExpr(metrics_expr).scalar()
    ).select(*joined_df.columns, "figures.*")


def train_missingness_experts(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    *,
    recipe: Recipe = SMALL_MASKED_RECIPE,
    min_observed_counts: tuple[int, ...] = (5, 3),
    rule: ExpertRule = ExpertRule(),
) -> DataFrame:
    """Train calibrated experts segmented by row completeness and decide whether they outperform a single model.

    By default, expert 'A' handles rows with all five core columns observed, 'B' rows with three or four, and 'C' the
    rest. Masked copies are routed by the columns still observed after masking. AUCs per fold, per expert and across
    experts are published as ``expert_comparison``.
    """
    tables = Tables(spark, tables_dir)
    workspace = Workspace(spark, output_dir)
    experts = Experts(CORE_COLUMNS, tuple(min_observed_counts), recipe.trees)
    mixture, baseline = _train_recipes(
        workspace, tables, replace(recipe, name="experts", learner=experts), recipe
    )

    version = workspace.output("expert_comparison").draft()
    promoted = (
        version.write("aucs", compare_experts(mixture, baseline, experts))
        .agg(rule.holds())
        .first()[0]
    )
    version.commit(source_runs=[mixture.run_id, baseline.run_id], promoted=promoted)

    predictions_df = union_with_source(
        {
            "mixture": mixture.fold_predictions(),
            "baseline": baseline.fold_predictions(),
        },
        "model",
    )
    return summarize(
        with_sql(predictions_df, {"split": "IF(split = 'valid', 'oof', split)"}),
        ["split", "id"],
        **{LABEL: "max(label)"},
        fold="max(IF(split = 'oof', fold, NULL))",
        expert="max(expert)",
        expert_logit="avg(expert_logit)",
        prediction="avg(IF(model = 'mixture', prediction, NULL))",
        baseline_prediction="avg(IF(model = 'baseline', prediction, NULL))",
        promoted=F.lit(promoted),
    )
