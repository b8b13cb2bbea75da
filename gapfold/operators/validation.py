"""Schema and data quality checks that a modelling table must pass before it is used downstream."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

from gapfold.errors import DataError
from gapfold.functions import sql
from gapfold.operators.reshape import union_all, union_with_source
from gapfold.spec import TableSpec

# Maps (check, column) to the SQL aggregate that counts its violations.
Checks = dict[tuple[str, str], str]


def unique_id_checks(key: str = "id") -> Checks:
    return {
        ("null_id", key): f"count_if({key} IS NULL)",
        ("duplicate_id", key): f"count({key}) - count(DISTINCT {key})",
    }


def binary_label_checks(label: str) -> Checks:
    """Build checks that every label is 0 or 1. A single-class table is valid."""
    return {
        ("null_label", label): f"count_if({label} IS NULL)",
        ("non_binary_label", label): f"count_if({label} NOT IN (0, 1))",
    }


def finite_checks(columns: Iterable[str]) -> Checks:
    """Build checks that the columns contain no infinite values. Missing values are allowed."""
    return {
        ("infinite", name): f"count_if({sql.is_infinite(name)})" for name in columns
    }


def run_checks(df: DataFrame, checks: Checks) -> DataFrame:
    """Evaluate all checks in one aggregation, returning ``check``, ``column_name`` and ``n_violations``."""
    results_expr = sql.array(
        sql.struct(
            check=sql.literal(check),
            column_name=sql.literal(name),
            n_violations=count_expr,
        )
        for (check, name), count_expr in checks.items()
    )
    return df.selectExpr(f"{results_expr} AS results").selectExpr("inline(results)")


def require_columns(df: DataFrame, spec: TableSpec, labelled: bool) -> None:
    """Raise ``DataError`` if the column names, column order or feature types do not match the spec."""
    expected_cols = ["id", *spec.raw, *([spec.label] if labelled else [])]
    if df.columns != expected_cols:
        raise DataError(f"expected columns {expected_cols}, found {df.columns}")
    actual_types = dict(df.dtypes)
    expected_types = dict.fromkeys(spec.numeric, "double") | dict.fromkeys(
        spec.categorical, "string"
    )
    if type_mismatches := {
        name: actual_types[name]
        for name, dtype in expected_types.items()
        if actual_types[name] != dtype
    }:
        raise DataError(
            f"numeric features must be double and categorical ones string, found {type_mismatches}"
        )


def find_dataset_violations(
    tables: Mapping[str, DataFrame], spec: TableSpec
) -> DataFrame:
    """Count violations per ``split``, check and column. Only the 'train' table is labelled."""
    reports = {}
    for split, df in tables.items():
        require_columns(df, spec, labelled=split == "train")
        checks = finite_checks(spec.numeric) | (
            binary_label_checks(spec.label) if split == "train" else {}
        )
        # Run the distinct count in a separate aggregation so that only ids are shuffled.
        reports[split] = union_all(
            [run_checks(df, unique_id_checks()), run_checks(df, checks)]
        )
    return union_with_source(reports, "split")


def require_empty(invalid_df: DataFrame, message: str, max_examples: int = 5) -> None:
    """Raise ``DataError`` with a few example rows if ``invalid_df`` is not empty."""
    if example_rows := invalid_df.take(max_examples):
        raise DataError(f"{message}: {[row.asDict() for row in example_rows]}")


def require_no_violations(report_df: DataFrame, message: str) -> None:
    """Raise ``DataError`` if a :func:`run_checks` report (one row per check) contains any violations."""
    if failed_checks := [
        row.asDict() for row in report_df.collect() if row.n_violations
    ]:
        raise DataError(f"{message}: {failed_checks}")


def require_valid_dataset(tables: Mapping[str, DataFrame], spec: TableSpec) -> None:
    require_no_violations(
        find_dataset_violations(tables, spec), "the dataset is invalid"
    )
