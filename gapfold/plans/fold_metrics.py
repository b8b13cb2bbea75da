"""Compute metrics and rankings for stored runs from their per-fold predictions.

Metrics use the latest write of each fold, deduplicated and filtered to 'valid' rows whose id is in the
labelled table. The variance across folds and seeds shows whether a small AUC gain is more than noise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gapfold.operators.auc import value_for_slicing, roc_auc
from gapfold.operators.ordering import top_n_per_group, with_position
from gapfold.operators.predictions import LatestWrites
from gapfold.operators.scorecards import (
    PromotionRule,
    auc_mean_std_aggs,
    compute_gains_over_baseline,
    scorecard,
    compute_seed_aucs,
)
from gapfold.phone_use import BASELINE_RUN_ID, SEED, SPEC
from gapfold.runtime import checkpoint_df, create_literal_df
from gapfold.sources.manifests import completed
from gapfold.sources.tables import Tables
from gapfold.sources.workspace import Workspace

_RUN_KEY = ["run_no"]


def fold_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the validation AUC of each fold model in each run."""
    tables = Tables(spark, tables_dir)
    writes = LatestWrites(tables["fold_predictions"])
    auc_df = roc_auc(
        writes.scored(tables.labels()),
        [*_RUN_KEY, "random_state", "fold"],
        writes.n_tasks,
    )
    return writes.named(auc_df).withColumnRenamed("n", "n_valid")


def fold_auc_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summarize fold AUCs per seed (sample stddev) and per run (scope 'all', population stddev)."""
    scopes = F.explode(F.array(F.col("random_state").cast("string"), F.lit("all")))
    auc_std = F.when(F.col("scope") == "all", F.stddev_pop("auc")).otherwise(
        F.stddev_samp("auc")
    )
    quartiles = F.percentile("auc", [0.25, 0.5, 0.75])
    return (
        fold_auc(spark, tables_dir)
        .dropna(subset="auc")
        .withColumn("scope", scopes)
        .groupBy("run_id", "scope")
        .agg(
            F.count("*").cast("int").alias("n_folds"),
            F.avg("auc").alias("auc_mean"),
            auc_std.alias("auc_std"),
            F.min("auc").alias("auc_min"),
            *[
                quartiles[index].alias(name)
                for index, name in enumerate(["auc_q1", "auc_median", "auc_q3"])
            ],
            F.max("auc").alias("auc_max"),
        )
    )


def seed_stability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure how each run's AUC varies across seeds, and the gain from averaging the seeds' predictions."""
    tables = Tables(spark, tables_dir)
    writes = LatestWrites(tables["fold_predictions"])
    run_window = Window.partitionBy(*_RUN_KEY)
    return writes.named(
        compute_seed_aucs(
            writes.scored(tables.labels().drop("bits")), _RUN_KEY, writes.n_tasks
        )
        .select(
            *_RUN_KEY,
            value_for_slicing("seed", "slice").cast("int").alias("random_state"),
            "n",
            F.col("auc").alias("seed_auc"),
            F.avg(value_for_slicing("seed")).over(run_window).alias("seed_auc_mean"),
            F.stddev_pop(value_for_slicing("seed"))
            .over(run_window)
            .alias("seed_auc_std"),
            F.max(value_for_slicing("overall")).over(run_window).alias("oof_auc"),
        )
        .dropna(subset="random_state")
    )


def run_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recompute the summary metrics of all completed runs in one job; unreadable manifests are skipped."""
    tables = Tables(spark, tables_dir)
    runs_df = completed(tables.manifests()).select("run_id", "slug")
    writes = LatestWrites(tables["fold_predictions"], runs_df)
    metrics_df = writes.named(
        scorecard(
            writes.scored(tables.labels()), _RUN_KEY, tables.test, SPEC, writes.n_tasks
        )
    )
    return runs_df.join(metrics_df, "run_id").drop("top3_incomplete_auc")


def top_trials(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    *,
    n_candidates: int = 3,
) -> DataFrame:
    """Return the top completed trials of each tuning study, scored from their stored predictions.

    The full list is published as ``trials``, sorted by descending AUC within each study with unscored trials last.
    """
    tables = Tables(spark, tables_dir)
    trials_df = tables.manifests().dropna(subset=["study", "trial_number"])
    writes = LatestWrites(tables["fold_predictions"], completed(trials_df))
    auc_df = writes.named(
        roc_auc(writes.scored(tables.labels()), _RUN_KEY, writes.n_tasks)
    )
    metadata_df = trials_df.select(
        "study", "run_id", "trial_number", "status", "params.*"
    )
    scored_df = checkpoint_df(metadata_df.join(auc_df, "run_id", "left"))
    sort_order = [F.desc_nulls_last("auc"), "trial_number", "run_id"]
    published_df = Workspace(spark, output_dir).publish(
        "trials", scored_df.orderBy("study", *sort_order)
    )
    top_trials_df = top_n_per_group(
        published_df.dropna(subset="auc"),
        ["study"],
        sort_order,
        n_candidates,
        "candidate_rank",
    )
    return top_trials_df.select(
        "study",
        "candidate_rank",
        "run_id",
        "trial_number",
        "n",
        "auc",
        "depth",
        "learning_rate",
    )


def rank_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank the completed candidate runs by their full cross-validation AUC and select the best."""
    tables = Tables(spark, tables_dir)
    candidate_number = F.regexp_extract("slug", r"-candidate([0-9]+)\z", 1)
    rank_search = candidate_number.try_cast("int").alias("rank_search")
    runs_df = (
        completed(tables.manifests())
        .filter(candidate_number != "")
        .select("run_id", rank_search)
    )
    writes = LatestWrites(tables["fold_predictions"], runs_df)
    metrics_df = writes.named(
        compute_seed_aucs(
            writes.scored(tables.labels().drop("bits")), _RUN_KEY, writes.n_tasks
        )
        .groupBy(*_RUN_KEY)
        .agg(
            F.max(value_for_slicing("overall")).alias("oof_auc"),
            *auc_mean_std_aggs("seed"),
        )
    )
    sort_keys = {
        "_auc": F.coalesce(-F.col("oof_auc"), F.lit(1.0)),
        "_search": F.zeroifnull("rank_search"),
    }
    candidates_df = checkpoint_df(
        runs_df.join(metrics_df, "run_id").withColumns(sort_keys)
    )
    return (
        with_position(candidates_df, "rank_oof", [], [*sort_keys, "run_id"])
        .withColumn("rank_oof", (F.col("rank_oof") + 1).cast("int"))
        .withColumn("selected", F.col("rank_oof") == 1)
        .drop(*sort_keys)
    )


def challenger_promotion(
    spark: SparkSession,
    tables_dir: str,
    *,
    baseline: str = BASELINE_RUN_ID,
    rule: PromotionRule = PromotionRule(),
) -> DataFrame:
    """Compare each completed development run with the baseline and apply the promotion rule."""
    tables = Tables(spark, tables_dir)
    challengers_df = (
        completed(tables.manifests())
        .filter(F.col("slug").endswith("-dev"))
        .select("run_id")
    )
    runs_df = challengers_df.union(
        create_literal_df(spark, "run_id string", [{"run_id": baseline}])
    )
    writes = LatestWrites(
        tables["fold_predictions"].filter(F.col("random_state") == SEED), runs_df
    )
    return compute_gains_over_baseline(
        writes, tables.labels(), baseline, SPEC
    ).withColumn("promoted", rule.holds())
