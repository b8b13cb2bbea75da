"""Build, load and enrich feature tables.

The 45 features are the 12 raw survey fields, their missing-value flags and summaries, and the totals, ratios,
differences, logs and interactions defined in :mod:`gapfold.phone_use`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapfold.functions.patterns import string_to_bitmask
from gapfold.operators.features import derive_features, mask_fields, select_features
from gapfold.operators.reconstruction import (
    encoder_columns,
    impute_missing,
    imputed_columns,
    with_encoder_means,
)
from gapfold.operators.reshape import union_with_source
from gapfold.operators.validation import require_empty
from gapfold.phone_use import (
    CORE_COLUMNS,
    IMPUTER_RUN_ID,
    LABEL,
    RECIPE_EXCLUDE,
    RECIPE_GROUPS,
    SPEC,
)
from gapfold.sources.feature_store import load_features, publish_features
from gapfold.sources.tables import Tables
from gapfold.sources.versions import Version
from gapfold.sources.workspace import Workspace


def _union_train_test(version: Version) -> DataFrame:
    return union_with_source(
        {split: version.read(split) for split in ("train", "test")}, "split"
    )


def build_feature_tables(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    *,
    groups: Sequence[str] | None = None,
) -> DataFrame:
    """Validate train and test, derive the same features for both, and publish them with a manifest.

    ``groups`` selects feature groups and defaults to all 45 features. Raw features are always included.
    """
    store = Workspace(spark, output_dir).output("features")
    return _union_train_test(
        publish_features(store, Tables(spark, tables_dir).as_stored(), SPEC, groups)
    )


def load_recipe_features(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    *,
    groups: Sequence[str] = RECIPE_GROUPS,
    exclude: Sequence[str] = RECIPE_EXCLUDE,
) -> DataFrame:
    """Load stored features, verify them against their manifest, and select the 34 used by the best recipe.

    Features are built first if ``output_dir`` has none. Stale features are rejected, never silently rebuilt.
    """
    sources = Tables(spark, tables_dir).as_stored()
    store = Workspace(spark, output_dir).output("features")
    if store.latest() is None:
        publish_features(store, sources, SPEC)
    return select_features(
        _union_train_test(load_features(store, sources, SPEC)), SPEC, groups, exclude
    )


def apply_pattern_mask(
    spark: SparkSession, tables_dir: str, *, imputer_run: str = IMPUTER_RUN_ID
) -> DataFrame:
    """Null out core fields using an imputer run's stored masks, then derive all features from the masked rows."""
    tables = Tables(spark, tables_dir)
    cells_df = tables["reconstruction_cells"].filter(F.col("run_id") == imputer_run)
    masks_df = cells_df.select("id", "repeat_no", "mask_pattern").distinct()
    return derive_features(
        mask_fields(
            masks_df.join(tables.train, "id"),
            CORE_COLUMNS,
            string_to_bitmask("mask_pattern"),
        ),
        SPEC,
    )


def _report_uncovered_ids(tables: Tables, output_dir: str | None, strict: bool) -> None:
    uncovered_df = (
        tables.respondents()
        .select("split", "id")
        .join(tables.encoder_outputs(), "id", "left_anti")
    )
    published_df = Workspace(tables.spark, output_dir).publish(
        "uncovered_ids", uncovered_df
    )
    if strict:
        require_empty(published_df, "ids have no encoder output")


def join_latent_features(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Join stored latent features and reconstructions to every row, averaged over its fold encoders.

    Ids without encoder output get nulls and are listed in ``uncovered_ids``. They make the result unusable
    for training, so ``strict`` raises if there are any.
    """
    tables = Tables(spark, tables_dir)
    _report_uncovered_ids(tables, output_dir, strict)
    encoder_outputs_df = tables.encoder_outputs()
    columns = encoder_columns(encoder_outputs_df)
    joined_df = with_encoder_means(tables.respondents(), encoder_outputs_df, columns)
    return joined_df.select("split", "id", LABEL, "n_encoders", *columns)


def impute_missing_only(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Impute missing core fields from each fold encoder's stored output, and flag the imputed values.

    Ids without encoder output are dropped and listed in ``uncovered_ids``; ``strict`` raises if there are any.
    """
    tables = Tables(spark, tables_dir)
    _report_uncovered_ids(tables, output_dir, strict)
    imputed_df = impute_missing(
        tables.respondents().join(tables.encoder_outputs(), "id"), CORE_COLUMNS
    )
    return imputed_df.select(
        "split", "id", "encoder_fold", *imputed_columns(CORE_COLUMNS)
    )
