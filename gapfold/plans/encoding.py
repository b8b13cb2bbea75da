"""Build model inputs with encoders fitted separately on each stored training fold.

The encoder for fold f is fitted on all other folds and applied to the rows of fold f ('valid') and to the
test table, which prevents validation rows from leaking into their own encoding.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapfold.functions import sql
from gapfold.functions.patterns import field_bits
from gapfold.operators import scaling
from gapfold.operators.features import derive_features
from gapfold.operators.label_rates import RateSettings, LabelRates
from gapfold.operators.reconstruction import build_masked_inputs
from gapfold.operators.reshape import (
    explode_values,
    explode_training_folds,
    union_with_source,
    with_sql,
)
from gapfold.operators.vocabularies import (
    FIRST_TOKEN,
    VocabularyEncoder,
    category_levels,
    exact_value_exprs,
    fit_vocabularies,
    vocabulary_sizes,
)
from gapfold.phone_use import CORE_COLUMNS, IMPUTER_RUN_ID, LABEL, N_FOLDS, SEED, SPEC
from gapfold.runtime import materialized
from gapfold.sources.tables import Tables
from gapfold.sources.workspace import Workspace

_ROW_KEY_COLUMNS = ["fold", "split", "id"]


def _get_rows_to_encode(tables: Tables) -> DataFrame:
    """Return the rows each fold's encoder is applied to: its validation rows and all test rows."""
    test_df = explode_values(tables.test, "fold", range(N_FOLDS))
    return union_with_source(
        {"valid": tables.train_with_folds(), "test": test_df}, "split"
    )


def category_codes(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ordinal-encode the seven categorical features, and publish each fold's levels for reuse.

    The k levels of a training fold map to 0 through k - 1 in code point order, and unseen values map to k.
    """
    tables = Tables(spark, tables_dir)
    value_exprs = {name: name for name in SPEC.text_features}
    levels_df = fit_vocabularies(
        derive_features(tables.train_with_folds(), SPEC), value_exprs, N_FOLDS
    )
    encoder = VocabularyEncoder(
        Workspace(spark, output_dir).publish("category_levels", levels_df), value_exprs
    )
    encoded_df = encoder.codes(derive_features(_get_rows_to_encode(tables), SPEC))
    return encoded_df.select(
        *_ROW_KEY_COLUMNS, *[F.col(f"{name}_code").cast("int") for name in value_exprs]
    )


def category_label_rates(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    *,
    prior_rows: float = 20.0,
) -> DataFrame:
    """Target-encode the seven categorical features with the smoothed label rates the classifiers use.

    Each fold's rates are published as ``label_rates``, the only input used to encode validation and test rows. Rates for
    a 'train' row also exclude its own fold. Smoothing adds ``prior_rows`` pseudo-counts at the overall rate to each level.
    """
    tables = Tables(spark, tables_dir)
    features = SPEC.text_features
    labelled_df = materialized(
        derive_features(
            tables.train.join(tables.classifier_folds(), "id"), SPEC, features
        )
    )
    version = Workspace(spark, output_dir).output("label_rates").draft()
    LabelRates.fit(
        labelled_df, features, LABEL, RateSettings([SEED], N_FOLDS, prior_rows)
    ).save(version.path)
    rates = LabelRates.load(spark, version.commit().path)

    def build_cross_fitted_sql(name: str) -> str:
        cases = " ".join(
            f"WHEN {fold} THEN {rates.cross_fitted_rate(name, fold)}"
            for fold in range(N_FOLDS)
        )
        return f"CASE fold {cases} END AS {name}_rate"

    # Do the lookups before exploding the rows across folds.
    holdout_df = union_with_source(
        {"valid": labelled_df, "test": derive_features(tables.test, SPEC, features)},
        "split",
    )
    exploded_folds = F.expr(
        f"explode(IF(split = 'test', sequence(0, {N_FOLDS - 1}), array(fold)))"
    )
    holdout_df = rates.looked_up(holdout_df, features).withColumn(
        "fold", exploded_folds
    )
    train_df = rates.with_evidence(
        with_sql(labelled_df, {"own_fold": "fold", "split": "'train'"}), features
    ).drop("own_fold")
    return holdout_df.selectExpr(
        *_ROW_KEY_COLUMNS,
        *[f"{rates.rate(name, 'fold')} AS {name}_rate" for name in features],
    ).union(
        explode_training_folds(train_df, N_FOLDS).selectExpr(
            *_ROW_KEY_COLUMNS, *map(build_cross_fitted_sql, features)
        )
    )


def fit_standardizer(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and publish the mean, standard deviation and exact median of each numeric feature per training fold."""
    stats_df = scaling.fit_standardizer(
        Tables(spark, tables_dir).train_with_folds(), SPEC.numeric, N_FOLDS
    )
    return Workspace(spark, output_dir).publish("standardizer", stats_df)


def approx_fold_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate each training fold's medians and vocabulary sizes from sketches, avoiding a sort."""
    return scaling.approximate_fold_stats(
        Tables(spark, tables_dir).train_with_folds(), SPEC.numeric, N_FOLDS
    )


def encode_model_inputs(
    spark: SparkSession, tables_dir: str, *, columns: Sequence[str] = SPEC.raw
) -> DataFrame:
    """Encode rows as imputer inputs: z-scores, observed flags and category indices.

    Only raw ``columns`` are allowed, since a derived column could leak a masked value.
    Use :func:`gapfold.operators.scaling.in_original_units` to invert the z-scores.
    """
    SPEC.require_raw(columns)
    tables = Tables(spark, tables_dir)
    numeric_columns = [name for name in SPEC.numeric if name in columns]
    level_exprs = {
        name: expr for name, expr in category_levels(SPEC).items() if name in columns
    }
    df, output_exprs = _get_rows_to_encode(tables), []
    if numeric_columns:
        df = scaling.with_moments(
            df,
            scaling.compute_fold_moments(
                tables.train_with_folds(), numeric_columns, N_FOLDS
            ),
            numeric_columns,
        )
        output_exprs += [
            f"{scaling.z_score_sql(name)} AS z_{name}" for name in numeric_columns
        ]
        output_exprs.append(
            sql.array(f"{sql.observed(name)} IS NOT NULL" for name in numeric_columns)
            + " AS observed"
        )
    if level_exprs:
        vocab_df = materialized(
            fit_vocabularies(tables.train_with_folds(), level_exprs, N_FOLDS)
        )
        df = VocabularyEncoder(vocab_df, level_exprs).tokens(df, "_index")
        output_exprs += [f"int({name}_index) AS {name}_index" for name in level_exprs]
    return df.selectExpr(*_ROW_KEY_COLUMNS, *output_exprs)


def exact_value_vocab(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign a token to every distinct feature value per training fold, with and without the test values.

    The vocabularies are published together with each feature's vocabulary size.
    """
    tables = Tables(spark, tables_dir)
    version = Workspace(spark, output_dir).output("vocabularies").draft()
    vocab_df = fit_vocabularies(
        tables.train_with_folds(), exact_value_exprs(SPEC), N_FOLDS, tables.test
    )
    stored_df = version.write("values", vocab_df)
    version.write("sizes", vocabulary_sizes(stored_df))
    version.commit()
    token = (F.col("position") + FIRST_TOKEN).alias("token")
    return stored_df.select(
        "fold", "with_test", "feature", token, "number_value", "text_value"
    )


def exact_value_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace every feature value with its token: 0 if missing, 1 if out of vocabulary for the training fold."""
    tables = Tables(spark, tables_dir)
    value_exprs = exact_value_exprs(SPEC)
    encoder = VocabularyEncoder(
        materialized(fit_vocabularies(tables.train_with_folds(), value_exprs, N_FOLDS)),
        value_exprs,
    )
    tokens = F.array(*[f"{name}_token" for name in SPEC.raw]).alias("tokens")
    return encoder.tokens(_get_rows_to_encode(tables)).select(*_ROW_KEY_COLUMNS, tokens)


def hide_cells(
    spark: SparkSession, tables_dir: str, *, imputer_run: str = IMPUTER_RUN_ID
) -> DataFrame:
    """Apply an imputer run's stored masks to the standardized core fields and return inputs, targets and loss masks."""
    tables = Tables(spark, tables_dir)
    train_df = tables.train_with_folds()
    field_bit = F.coalesce(
        *[
            F.when(F.col("field") == name, bit)
            for name, bit in field_bits(CORE_COLUMNS).items()
        ],
        F.lit(0),
    )
    cells_df = tables["reconstruction_cells"].filter(F.col("run_id") == imputer_run)
    masks_df = cells_df.groupBy("id", "repeat_no").agg(
        F.bit_or(field_bit).alias("hidden")
    )
    inputs_df = build_masked_inputs(
        masks_df.join(train_df, "id"),
        scaling.compute_fold_moments(train_df, CORE_COLUMNS, N_FOLDS),
        CORE_COLUMNS,
    )
    return inputs_df.select(
        "id",
        "repeat_no",
        "field",
        "fold",
        "input_value",
        "available",
        "loss_mask",
        "target",
    )
