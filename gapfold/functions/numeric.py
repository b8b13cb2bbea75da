"""Numeric expressions that treat null and NaN alike and never raise under ANSI mode."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column
from pyspark.sql import functions as F

from gapfold.functions import sql

# Lower bound on predicted probabilities, so that a confidently wrong prediction has a finite loss.
MIN_PROBABILITY = 1e-15


def nan_to_null(col_name: str) -> Column:
    """Replace NaN with null in the given column."""
    return F.expr(sql.observed(col_name))


def is_finite(col_name: str) -> Column:
    """Return false where the column is null, NaN or infinite, and true otherwise."""
    return F.expr(f"coalesce(abs({col_name}) < double('inf'), false)")


def wide_array(exprs: Iterable[str]) -> Column:
    """Build an array of doubles from a large number of SQL expressions."""
    first, *rest = exprs
    return F.expr(sql.array([sql.with_split_codegen(f"double({first})"), *rest]))


def wide_vector(exprs: Iterable[str]) -> Column:
    """Build an MLlib vector from a large number of SQL expressions."""
    return array_to_vector(wide_array(exprs))


def all_zero(count_cols: Iterable[str]) -> Column:
    """Return true where all the given count columns are 0. Counts must be non-negative."""
    return F.expr(" + ".join(count_cols) + " = 0")


def pearson(x: str, y: str) -> Column:
    """Aggregate two columns into their Pearson correlation, or null if either is constant (``corr`` would raise)."""
    stddev_product = f"stddev_pop({x}) * stddev_pop({y})"
    is_defined = f"min({x}) < max({x}) AND min({y}) < max({y}) AND {stddev_product} > 0"
    return F.expr(
        f"IF({is_defined}, greatest(-1D, least(1D, covar_pop({x}, {y}) / ({stddev_product}))), NULL)"
    )


def huber_loss(error: str, delta: float = 1.0) -> Column:
    """Compute the Huber loss of the SQL expression ``error``: quadratic up to ``delta`` and linear beyond."""
    abs_error = f"abs({error})"
    threshold = sql.literal(float(delta))
    return F.expr(
        f"IF({abs_error} <= {threshold}, {abs_error} * {abs_error} / 2, {threshold} * ({abs_error} - {threshold} / 2))"
    )


def cross_entropy(probability: Column, label: Column) -> Column:
    """Compute binary cross-entropy from the predicted probability of label 1."""
    true_label_probability = F.when(label == 1, probability).otherwise(1 - probability)
    return 0.0 - F.log(F.greatest(true_label_probability, F.lit(MIN_PROBABILITY)))


def logit_cross_entropy(logit: Column, label: Column) -> Column:
    """Compute binary cross-entropy from a logit, without overflowing on large margins."""
    negated_margin = F.when(label == 1, -logit).otherwise(logit)
    return F.greatest(negated_margin, F.lit(0.0)) + F.log1p(
        F.exp(-F.abs(negated_margin))
    )


def failed_checks(checks: dict[str, Column]) -> Column:
    """Return an array of the names of failed checks, in input order. A null result counts as a failure."""
    return F.array_compact(
        F.array(
            *[F.when(~passed.eqNullSafe(True), name) for name, passed in checks.items()]
        )
    )
