"""Jobs that compare and blend stored runs.

Blending two models whose errors differ can outperform either model alone. The blend is
``w * first + (1 - w) * second``, applied to probabilities or percentile ranks. Runs are joined on
id, never by row position, and their rows are deduplicated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapfold.errors import DataError
from gapfold.functions.numeric import is_finite
from gapfold.functions.patterns import complete_bitmask
from gapfold.models.blends import publish_blend, publish_ensemble
from gapfold.models.runs import run_predictions
from gapfold.operators import blending
from gapfold.operators.blending import Blend, both_finite, pair_runs, with_pair_ranks
from gapfold.operators.correlation import run_correlations, score_correlation
from gapfold.operators.lookups import join_lookup
from gapfold.operators.ordering import with_percentile_ranks
from gapfold.operators.partners import PartnerRule, screen_partners
from gapfold.operators.predictions import deduplicate_predictions, get_labelled_oof
from gapfold.operators.significance import GainRule, compute_paired_aucs
from gapfold.phone_use import (
    CORE_COLUMNS,
    LABEL,
    BEST_RUN_ID,
    N_FOLDS,
    BLEND_PARTNER_RUN_ID,
    SPEC,
)
from gapfold.plans._refusals import refused
from gapfold.runtime import checkpoint_df
from gapfold.sources.manifests import completed
from gapfold.sources.tables import Tables
from gapfold.sources.versions import Version
from gapfold.sources.workspace import Workspace

RunPair = tuple[str, str]

_BEST_RUNS = (BEST_RUN_ID, BLEND_PARTNER_RUN_ID)


def _load_predictions(tables: Tables) -> DataFrame:
    return tables["run_predictions"].withColumnRenamed(LABEL, "label")


def _get_finite_pairs(tables: Tables, runs: RunPair) -> DataFrame:
    return (
        pair_runs(_load_predictions(tables), *runs)
        .filter(both_finite())
        .select("split", "id", "first", "second")
    )


def _get_labelled_pairs(tables: Tables, runs: RunPair) -> DataFrame:
    return (
        _get_finite_pairs(tables, runs)
        .filter(F.col("split") == "oof")
        .join(tables.labels().drop("bits"), "id")
    )


def percentile_ranks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Convert finite predictions to percentile ranks per run and split, so that runs share a common scale."""
    finite_df = (
        Tables(spark, tables_dir)["run_predictions"]
        .drop(LABEL)
        .filter(is_finite("prediction"))
    )
    ranked_df = with_percentile_ranks(
        deduplicate_predictions(finite_df),
        ["run_id", "split"],
        {"pct_rank": "prediction"},
    )
    return ranked_df.select("run_id", "split", "id", "prediction", "pct_rank")


def prediction_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute pairwise out-of-fold correlations between runs that have both out-of-fold and test predictions.

    Weakly correlated runs benefit most from blending.
    """
    predictions_df = Tables(spark, tables_dir)["run_predictions"]
    is_oof = F.col("split") == "oof"
    is_test = F.col("split") == "test"
    full_runs_df = (
        predictions_df.groupBy("run_id")
        .agg((F.bool_or(is_oof) & F.bool_or(is_test)).alias("full"))
        .filter("full")
    )
    return run_correlations(predictions_df.filter(is_oof), full_runs_df)


def rank_blend(
    spark: SparkSession,
    tables_dir: str,
    *,
    runs: RunPair = _BEST_RUNS,
    first_weight: float = 0.4,
) -> DataFrame:
    """Blend two runs by percentile rank with a fixed weight, ranking each split separately."""
    ranked_df = with_pair_ranks(_get_finite_pairs(Tables(spark, tables_dir), runs))
    prediction = Blend("rank", first_weight).prediction.alias("prediction")
    return ranked_df.select("split", "id", "first_rank", "second_rank", prediction)


def blend_grid(
    spark: SparkSession, tables_dir: str, *, runs: RunPair = _BEST_RUNS, steps: int = 20
) -> DataFrame:
    """Compute the out-of-fold AUC of every blend weight and method for two runs, and flag the best combination."""
    grid_df = checkpoint_df(
        blending.grid_aucs(
            with_pair_ranks(_get_labelled_pairs(Tables(spark, tables_dir), runs)), steps
        )
    )
    best_blend, _ = blending.best_of_grid(grid_df)
    return grid_df.withColumn(
        "best",
        (F.col("method") == best_blend.method)
        & (F.col("first_weight") == best_blend.first_weight),
    )


def fixed_blend_report(
    spark: SparkSession,
    tables_dir: str,
    *,
    runs: RunPair = _BEST_RUNS,
    first_weight: float = 0.6,
) -> DataFrame:
    """Evaluate a fixed blend weight, reporting the AUC of each run and blend method and the correlation between runs."""
    pairs_df = _get_labelled_pairs(Tables(spark, tables_dir), runs)
    candidates = {"first_auc": F.col("first"), "second_auc": F.col("second")}
    candidates |= {
        f"{method}_auc": Blend(method, first_weight).prediction
        for method in blending.METHODS
    }
    pair_stats_df = pairs_df.agg(
        F.struct(
            F.count("*").alias("n"),
            score_correlation("first", "second").alias("correlation"),
        )
    )
    aucs_df = blending.candidate_aucs(with_pair_ranks(pairs_df), candidates).withColumn(
        "pairs", pair_stats_df.scalar()
    )
    return aucs_df.select("pairs.n", *candidates, "pairs.correlation")


def screen_blend_partners(
    spark: SparkSession,
    tables_dir: str,
    *,
    leader: str = BEST_RUN_ID,
    rule: PartnerRule = PartnerRule(),
) -> DataFrame:
    """Flag the runs that improve on ``leader`` when blended with it, tuning each fold's weight on the other folds."""
    tables = Tables(spark, tables_dir)
    labels_df = tables.labels().join(
        tables.classifier_folds().select("id", "fold"), "id"
    )
    screened_df = screen_partners(
        tables["run_predictions"], labels_df, leader, SPEC, N_FOLDS
    )
    return screened_df.withColumn("accepted", rule.holds())


def gain_significance(
    spark: SparkSession,
    tables_dir: str,
    *,
    baseline: str = BEST_RUN_ID,
    rule: GainRule = GainRule(),
) -> DataFrame:
    """Test the significance of each run's AUC gain over a baseline, overall and on complete and incomplete rows.

    Only labelled ids with a finite out-of-fold prediction from both runs are compared. Empty slices are omitted.
    """
    tables = Tables(spark, tables_dir)
    finite_df = tables["run_predictions"].filter(is_finite("prediction"))
    is_baseline = F.col("run_id") == baseline
    baseline_df = finite_df.filter(is_baseline & (F.col("split") == "oof")).selectExpr(
        "id", "prediction AS baseline"
    )
    pairs_df = get_labelled_oof(finite_df.filter(~is_baseline), tables.labels()).join(
        baseline_df.dropDuplicates(["id"]), "id"
    )
    slice_expr = f"explode(array('overall', IF(bits = {complete_bitmask(CORE_COLUMNS)}, 'core_complete', 'core_incomplete'))) AS slice"
    return compute_paired_aucs(
        pairs_df.selectExpr("*", slice_expr), ["run_id", "slice"]
    ).withColumn("decision", rule.decision())


def _publish(
    tables: Tables, output_dir: str | None, runs: RunPair, **options: object
) -> Version:
    completed_ids = {
        row.run_id
        for row in completed(tables.manifests())
        .filter(F.col("run_id").isin(*runs))
        .collect()
    }
    if incomplete_ids := [run_id for run_id in runs if run_id not in completed_ids]:
        raise DataError(f"only completed runs can be blended, not {incomplete_ids}")
    workspace = Workspace(tables.spark, output_dir)
    version = publish_blend(
        workspace,
        _load_predictions(tables),
        runs,
        tables.train,
        tables.test,
        SPEC,
        **options,
    )
    workspace.record_runs(version)
    return version


def blend_runs_searched(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    *,
    runs: RunPair = _BEST_RUNS,
    steps: int = 20,
    force: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Grid search for the blend of two completed runs with the best out-of-fold AUC and publish it as a run.

    If the runs are incomplete or misaligned, returns an empty DataFrame, or raises if ``strict`` is set.
    """
    try:
        version = _publish(
            Tables(spark, tables_dir), output_dir, runs, steps=steps, force=force
        )
    except DataError as error:
        schema = "split string, id bigint, prediction double, method string, first_weight double, oof_auc double"
        return refused(spark, error, schema, strict)
    return run_predictions(version).select(
        "split",
        "id",
        "prediction",
        F.lit(version.manifest["blend_method"]).alias("method"),
        F.lit(version.manifest["first_weight"]).alias("first_weight"),
        F.lit(version.read("metrics").first().oof_auc).alias("oof_auc"),
    )


def blend_runs_fixed(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    *,
    runs: RunPair = _BEST_RUNS,
    blend: Blend = Blend("probability", 0.6),
    force: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Publish a fixed blend of two completed runs, by default a 0.6/0.4 weighted average of their probabilities.

    If the runs are incomplete or misaligned, returns an empty DataFrame, or raises if ``strict`` is set.
    """
    score_cols = ["first_prediction", "second_prediction", "prediction"]
    try:
        version = _publish(
            Tables(spark, tables_dir), output_dir, runs, blend=blend, force=force
        )
    except DataError as error:
        schema = f"split string, id bigint, {LABEL} int, " + ", ".join(
            f"{name} double" for name in score_cols
        )
        return refused(spark, error, schema, strict)
    return run_predictions(version).select(
        "split", "id", F.col("label").alias(LABEL), *score_cols
    )


def blend_many_runs(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    *,
    n_rounds: int = 5,
    force: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Greedily select an ensemble from all completed runs by out-of-fold AUC and publish it as a run.

    A run is eligible if it has a probability for every train and test id. The ensemble averages up to ``n_rounds``
    members selected with replacement; ``n_runs`` is the number of distinct members. If no run is eligible or a label
    class is missing, returns an empty DataFrame, or raises if ``strict`` is set.
    """
    tables = Tables(spark, tables_dir)
    workspace = Workspace(spark, output_dir)
    completed_df = join_lookup(
        tables["run_predictions"],
        completed(tables.manifests()).select("run_id"),
        ["run_id"],
    )
    try:
        version = publish_ensemble(
            workspace,
            completed_df,
            tables.train,
            tables.test,
            SPEC,
            n_rounds=n_rounds,
            force=force,
        )
    except DataError as error:
        return refused(
            spark,
            error,
            "split string, id bigint, prediction double, n_runs int, oof_auc double",
            strict,
        )
    workspace.record_runs(version)
    metrics = {
        "n_runs": len(version.manifest["source_runs"]),
        "oof_auc": version.read("metrics").first().oof_auc,
    }
    predictions_df = run_predictions(version).select("split", "id", "prediction")
    return predictions_df.withColumns(
        {name: F.lit(value) for name, value in metrics.items()}
    )
