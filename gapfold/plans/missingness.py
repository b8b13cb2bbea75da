"""Jobs that profile missingness patterns and simulate the test table's missingness in training data.

Models perform worst on incomplete rows, and missingness differs between the train and test tables. Masked
copies expose a classifier to the test patterns; masked cells give an imputer targets with known values.
A pattern has one character per field: '1' for observed, '0' for missing or masked.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapfold.functions.patterns import (
    complete_bitmask,
    bitmask_to_string,
    presence_bitmask,
)
from gapfold.operators import missingness
from gapfold.operators.augmentation import (
    MaskingSettings,
    generate_masked_copies,
    union_with_copies,
)
from gapfold.operators.cell_masks import CellMasker
from gapfold.operators.features import derive_features, with_nulls_for_nan
from gapfold.operators.missingness import count_patterns
from gapfold.operators.reshape import explode_training_folds, union_with_source
from gapfold.phone_use import (
    CORE_COLUMNS,
    FIELD_SETS,
    LABEL,
    N_FOLDS,
    RECIPE_FEATURES,
    SEED,
    SPEC,
    TOP8_COLUMNS,
)
from gapfold.runtime import materialized
from gapfold.sources.tables import Tables


def presence_patterns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode each row's observed usage fields as a bit string, an integer bitmask and a count."""
    columns = []
    for name, fields in FIELD_SETS.items():
        bitmask = presence_bitmask(fields)
        columns += [
            bitmask_to_string(bitmask, len(fields)).alias(f"{name}_pattern"),
            bitmask.alias(f"{name}_bits"),
            F.bit_count(bitmask).alias(f"{name}_observed"),
        ]
    return Tables(spark, tables_dir).respondents().select("split", "id", *columns)


def pattern_shift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each incomplete test pattern's importance weight as its test-to-train frequency ratio."""
    tables = Tables(spark, tables_dir)

    def compute_field_set_shift(fields: Sequence[str]) -> DataFrame:
        train_counts = count_patterns(tables.train, fields)
        test_counts = count_patterns(tables.test, fields)
        pattern_weights = missingness.compute_pattern_shift(
            train_counts, test_counts, fields
        )
        pattern = bitmask_to_string("target", len(fields)).alias("pattern")
        return pattern_weights.select(
            pattern, "n_train", "n_test", "importance", "probability"
        )

    return union_with_source(
        {name: compute_field_set_shift(fields) for name, fields in FIELD_SETS.items()},
        "field_set",
    )


def pattern_distribution(
    spark: SparkSession, tables_dir: str, *, min_missing: int = 1, max_missing: int = 3
) -> DataFrame:
    """Compute the test distribution of core patterns with ``min_missing`` to ``max_missing`` missing fields."""
    patterns = missingness.compute_pattern_distribution(
        Tables(spark, tables_dir).test, CORE_COLUMNS, min_missing, max_missing
    )
    return patterns.select(
        bitmask_to_string("bits", len(CORE_COLUMNS)).alias("pattern"),
        "n_missing",
        F.col("rows").alias("n_test"),
        "probability",
    )


def eligible_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the training rows that can be masked to match each incomplete test pattern."""
    tables = Tables(spark, tables_dir)
    is_compatible = missingness.can_mask_to_target()

    def count_eligible_sources(fields: Sequence[str]) -> DataFrame:
        train_counts = count_patterns(
            tables.train, fields, [], F.sum(LABEL).alias("positives")
        )
        test_counts = count_patterns(tables.test, fields)
        is_complete = F.col("bits") == complete_bitmask(fields)
        source_counts = (
            missingness.cross_join_test_patterns(train_counts, test_counts, fields)
            .groupBy("target")
            .agg(
                F.sum(F.when(is_compatible, F.col("rows"))).alias("n_compatible"),
                F.sum(F.when(is_compatible, F.col("positives"))).alias(
                    "n_compatible_positive"
                ),
                F.sum(F.when(is_complete, F.col("rows"))).alias("n_complete"),
            )
        )
        target_patterns = test_counts.filter(~is_complete).select(
            F.col("bits").alias("target"),
            bitmask_to_string("bits", len(fields)).alias("pattern"),
        )
        return (
            target_patterns.join(source_counts, "target", "left")
            .drop("target")
            .fillna(0)
        )

    return union_with_source(
        {name: count_eligible_sources(fields) for name, fields in FIELD_SETS.items()},
        "field_set",
    )


def _materialize_rows_by_fold(
    tables: Tables, seed: int, columns: Sequence[str]
) -> DataFrame:
    train_df = tables.train_with_folds().select(
        F.lit(seed).alias("random_state"), "fold", "id", *columns, LABEL
    )
    return materialized(train_df)


def mask_augment(
    spark: SparkSession, tables_dir: str, *, fraction: float = 0.2, seed: int = SEED
) -> DataFrame:
    """Generate masked copies of complete rows for each training fold and derive the best recipe's features."""
    tables = Tables(spark, tables_dir)
    copies = generate_masked_copies(
        _materialize_rows_by_fold(tables, seed, SPEC.raw),
        tables.test,
        MaskingSettings(CORE_COLUMNS, fraction),
        N_FOLDS,
    )
    pattern = bitmask_to_string("bits", len(CORE_COLUMNS)).alias("pattern")
    return derive_features(
        copies.select("fold", "copy_no", "id", pattern, *SPEC.raw, LABEL),
        SPEC,
        RECIPE_FEATURES,
    )


def mask_augment_weighted(
    spark: SparkSession, tables_dir: str, *, fraction: float = 0.2, seed: int = SEED
) -> DataFrame:
    """Build each fold's weighted training set: originals plus copies of compatible rows masked over eight fields."""
    tables = Tables(spark, tables_dir)
    train_df = with_nulls_for_nan(
        _materialize_rows_by_fold(tables, seed, SPEC.numeric), SPEC
    )
    copies = generate_masked_copies(
        train_df,
        tables.test,
        MaskingSettings(TOP8_COLUMNS, fraction, compatible_sources=True, weighted=True),
        N_FOLDS,
    )
    originals = explode_training_folds(
        train_df.withColumn("bits", presence_bitmask(TOP8_COLUMNS)), N_FOLDS
    )
    return union_with_copies(originals, copies).select(
        "fold",
        F.isnotnull("copy_no").alias("is_copy"),
        F.coalesce("copy_no", "id").alias("row_key"),
        "id",
        bitmask_to_string("bits", len(TOP8_COLUMNS)).alias("pattern"),
        *TOP8_COLUMNS,
        LABEL,
        "weight",
    )


def _masks_to_patterns(masks: DataFrame, masker: CellMasker) -> DataFrame:
    """Format masks as pattern strings. The result is empty if the test table has no patterns to simulate."""
    return masks.withColumns(masker.texts()).filter(F.lit(bool(masker.patterns)))


def sample_cell_masks(
    spark: SparkSession, tables_dir: str, *, seed: int = SEED
) -> DataFrame:
    """Sample observed core cells to mask for imputer training, following the test table's missingness."""
    tables = Tables(spark, tables_dir)
    masker = CellMasker.imitating(tables.test, CORE_COLUMNS, seed)
    masks = _masks_to_patterns(
        masker.hide(tables.train.withColumn("repeat_no", F.lit(0)), "training"), masker
    )
    return masks.select(
        "id",
        "observed_pattern",
        "mask_pattern",
        F.bit_count("hidden").alias("n_hidden"),
    )


def validation_mask_bank(
    spark: SparkSession,
    tables_dir: str,
    *,
    repeats: int = 3,
    min_cells: int = 50,
    seed: int = SEED,
) -> DataFrame:
    """Generate a fixed set of masks per validation row so that imputers are compared on the same masked cells."""
    tables = Tables(spark, tables_dir)
    masker = CellMasker.imitating(tables.test, CORE_COLUMNS, seed)
    mask_bank = _masks_to_patterns(
        masker.validation_bank(tables.train_with_folds(), repeats, min_cells), masker
    )
    return mask_bank.select(
        "id", "repeat_no", "fold", "observed_pattern", "mask_pattern", "topped_up"
    )


def balanced_mask_bank(
    spark: SparkSession,
    tables_dir: str,
    *,
    repeats: int = 3,
    balance_share: float = 0.2,
    seed: int = SEED,
) -> DataFrame:
    """Generate masks in which each repeat biases ``balance_share`` of the rows toward the fields masked least so far."""
    tables = Tables(spark, tables_dir)
    masker = CellMasker.imitating(tables.test, CORE_COLUMNS, seed)
    mask_bank = _masks_to_patterns(
        masker.balanced_bank(tables.train, repeats, balance_share), masker
    )
    return mask_bank.select(
        "id",
        "repeat_no",
        "observed_pattern",
        "balanced",
        "field_counts",
        "mask_pattern",
    )
