"""Feature derivation using row-wise projections that need no shuffle and support streaming DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame

from gapfold.errors import DataError
from gapfold.functions import sql
from gapfold.functions.patterns import field_bits
from gapfold.operators.reshape import with_sql
from gapfold.spec import Derivation, Formula, Interaction, LogCount, Ratio, TableSpec


def with_nulls_for_nan(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Replace NaN with null in the numeric features, so missing values have a single representation."""
    return with_sql(df, {name: sql.observed(name) for name in spec.numeric})


def _missing_flags_sql(spec: TableSpec) -> dict[str, str]:
    """Return SQL for a 0/1 missing indicator per raw feature. Blank strings do not count as missing."""
    return {flag: f"tinyint({name} IS NULL)" for name, flag in spec.flags.items()}


def _missing_summary_sql(spec: TableSpec) -> dict[str, str]:
    """Return SQL for the count, ratio and '|'-separated names of a row's missing raw features."""
    # Sum as doubles to avoid the per-row cost of integer overflow checks.
    count = " + ".join(f"double({name} IS NULL)" for name in spec.raw)
    names = ", ".join(f"IF({name} IS NULL, '{name}', NULL)" for name in spec.raw)
    return {
        "missing_count": f"smallint({count})",
        "missing_ratio": f"({count}) / {len(spec.raw)}",
        "missing_pattern": f"concat_ws('|', {names})",
    }


def _rule_to_sql(rule: Derivation, spec: TableSpec) -> str:
    match rule:
        case Formula(expression):
            return expression
        case Ratio(numerator, denominator):
            return sql.safe_divide(numerator, denominator, spec.min_denominator)
        case LogCount(column):
            return f"log1p({column})"
        case Interaction(first, second):
            return f"concat({sql.fill_missing(first)}, '_', {sql.fill_missing(second)})"


def feature_definitions(spec: TableSpec) -> dict[str, str]:
    """Return the SQL expression for every feature except the raw numeric ones. Assumes the input has no NaN."""
    return {
        **{name: sql.fill_missing(name) for name in spec.categorical},
        **_missing_flags_sql(spec),
        **_missing_summary_sql(spec),
        **{
            name: _rule_to_sql(rule, spec)
            for group in spec.derived.values()
            for name, rule in group.items()
        },
    }


def derive_features(
    df: DataFrame, spec: TableSpec, features: Sequence[str] | None = None
) -> DataFrame:
    """Replace the raw columns with ``features`` (all by default).

    Passthrough columns come first and the label comes last. No feature depends on the label or on other rows,
    so train, test and masked rows are all transformed identically.
    """
    features = spec.features() if features is None else features
    definitions = feature_definitions(spec)
    passthrough_cols = [
        sql.quoted(name)
        for name in df.columns
        if name not in (*spec.raw, *definitions, spec.label)
    ]
    feature_exprs = [f"{definitions.get(name, name)} AS {name}" for name in features]
    label_cols = [name for name in df.columns if name == spec.label]
    return with_nulls_for_nan(df, spec).selectExpr(
        *passthrough_cols, *feature_exprs, *label_cols
    )


def select_features(
    df: DataFrame,
    spec: TableSpec,
    groups: Iterable[str] | None,
    exclude: Iterable[str] = (),
) -> DataFrame:
    """Select the given feature groups, preserving column order and all non-feature columns."""
    selected = spec.features(groups, exclude)
    if missing_cols := [name for name in selected if name not in df.columns]:
        raise DataError(f"the feature table lacks {missing_cols}")
    return df.drop(*[name for name in spec.features() if name not in selected])


def restore_raw(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Convert a feature table back to raw columns from which the same features can be derived again."""
    restored_categoricals = {
        name: f"IF({spec.flags[name]} = 0, {name}, NULL)"
        for name in spec.categorical
        if spec.flags[name] in df.columns
    }
    return with_sql(df, restored_categoricals).drop(
        *[name for name in spec.features() if name not in spec.raw]
    )


def mask_fields(df: DataFrame, fields: Sequence[str], keep_mask: Column) -> DataFrame:
    """Set each raw field to null where its bit in ``keep_mask`` is 0.

    Apply the mask before deriving features, so that totals and ratios cannot leak a masked value.
    """
    masked = {
        name: f"IF({sql.has_bit('_keep', bit)}, {sql.observed(name)}, NULL)"
        for name, bit in field_bits(fields).items()
    }
    return with_sql(df.withColumn("_keep", keep_mask), masked).drop("_keep")
