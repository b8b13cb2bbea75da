"""Jobs that generate folds, samples and holdouts, and validate stored fold assignments.

Sizes are exact, and results are deterministic for a given seed regardless of row order or partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapfold.errors import DataError
from gapfold.functions.draws import uniform
from gapfold.operators import sampling
from gapfold.operators.reshape import explode_values, explode_training_folds
from gapfold.phone_use import FINAL_SEEDS, LABEL, N_FOLDS, SEED
from gapfold.plans._refusals import refused
from gapfold.sources.tables import Tables
from gapfold.sources.workspace import Workspace

_FOLD_SET_KEY = ["fold_set", "random_state"]


def stratified_folds(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    *,
    n_folds: int = N_FOLDS,
    seeds: Sequence[int] = FINAL_SEEDS,
    strict: bool = False,
) -> DataFrame:
    """Assign every labelled row to a stratified fold and publish one fold table per seed.

    If there are too few rows or only one class, return an empty DataFrame, or raise if ``strict``.
    """
    try:
        folds_df = sampling.assign_stratified_folds(
            Tables(spark, tables_dir).train.select("id", LABEL), LABEL, n_folds, seeds
        )
    except DataError as error:
        return refused(
            spark, error, f"random_state int, id bigint, {LABEL} int, fold int", strict
        )
    output_df = folds_df.select("random_state", "id", LABEL, "fold")
    return Workspace(spark, output_dir).publish("folds", output_df, ["random_state"])


def stratified_sample(
    spark: SparkSession,
    tables_dir: str,
    *,
    fraction: float = 0.5,
    rows: int = 5000,
    seed: int = SEED,
) -> DataFrame:
    """Flag two stratified samples of exact size: one sized by fraction, one by row count."""
    requests_df = explode_values(
        Tables(spark, tables_dir).train.select("id", LABEL),
        "request",
        ["fraction", "rows"],
    )
    size = F.when(
        F.col("request") == "rows", sampling.sample_size(rows=rows)
    ).otherwise(sampling.sample_size(fraction=fraction))
    flagged_df = sampling.mark_sample(
        requests_df, ["request"], size, uniform("sample", seed, "request", "id"), LABEL
    )
    return flagged_df.select("request", "id", LABEL, "selected")


def _load_training_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return explode_training_folds(
        Tables(spark, tables_dir).train_with_folds().select("id", LABEL, "fold"),
        N_FOLDS,
    )


def random_holdout(
    spark: SparkSession, tables_dir: str, *, fraction: float = 0.1, seed: int = SEED
) -> DataFrame:
    """Flag an exact-size random holdout in each training fold for model selection, without using labels."""
    flagged_df = sampling.mark_holdout(
        _load_training_rows(spark, tables_dir), fraction, seed
    )
    return flagged_df.select("fold", "id", "n_holdout", "holdout")


def stratified_holdout(
    spark: SparkSession, tables_dir: str, *, fraction: float = 0.1, seed: int = SEED
) -> DataFrame:
    """Flag a stratified holdout for early stopping in each training fold with at least four rows."""
    flagged_df = sampling.mark_holdout(
        _load_training_rows(spark, tables_dir), fraction, seed, LABEL
    )
    return flagged_df.filter(F.col("n") >= 4).select(
        "fold", "id", LABEL, "n_holdout", "holdout"
    )


def fold_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare each stored fold table with the classifier's. Fitting an imputer on different folds causes leakage."""
    tables = Tables(spark, tables_dir)
    other_folds_df = tables["fold_assignments"].filter(
        (F.col("fold_set") != "classifier") | (F.col("random_state") != SEED)
    )
    return sampling.compare_fold_assignments(
        other_folds_df, tables.classifier_folds(), _FOLD_SET_KEY
    )


def fold_split_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count each stored fold's validation and training rows, and check that all its ids are in the labelled table."""
    tables = Tables(spark, tables_dir)
    return sampling.compute_fold_sizes(
        tables["fold_assignments"], tables.labels(), _FOLD_SET_KEY, N_FOLDS
    )
