"""Apply and evaluate an imputer's reconstructions.

A cell table has one row per masked cell: ``run_id``, ``fold``, ``id``, ``field``, the true value
``y_true``, the prediction ``y_pred`` and the constant baseline prediction ``median_baseline``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gapfold.errors import DataError, SettingsError
from gapfold.functions import sql
from gapfold.functions.numeric import failed_checks, huber_loss, is_finite, nan_to_null
from gapfold.functions.patterns import field_bits
from gapfold.operators.correlation import correlations
from gapfold.operators.lookups import LookupTable
from gapfold.operators.reshape import explode_values, summarize, with_sql
from gapfold.operators.scaling import z_score_sql, with_moments
from gapfold.runtime import materialized
from gapfold.spec import TableSpec

POOLED_FOLD = "oof"
_POOLED_FOLD_NO = -1
MIN_DENOMINATOR = 1e-12


def _require_no_column_conflicts(df: DataFrame, names: Sequence[str]) -> None:
    if conflicts := [name for name in names if name in df.columns]:
        raise DataError(f"the table already has columns named {conflicts}")


def latent_columns(size: int) -> tuple[str, ...]:
    return tuple(f"latent_{index:02d}" for index in range(size))


def imputed_columns(fields: Sequence[str]) -> list[str]:
    """Return the names of the columns added by :func:`impute_missing`."""
    return [
        name for field in fields for name in (f"imputed_{field}", f"{field}_is_imputed")
    ]


def impute_missing(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Add a copy of each field imputed from ``recon_<field>`` and an indicator column. Raw columns are unchanged."""
    _require_no_column_conflicts(df, imputed_columns(fields))
    expressions = [
        expression
        for field in fields
        for expression in (
            f"coalesce({sql.observed(field)}, recon_{field})",
            f"tinyint({sql.observed(field)} IS NULL)",
        )
    ]
    return with_sql(df, dict(zip(imputed_columns(fields), expressions)))


def encoder_columns(outputs_df: DataFrame, include: str = "both") -> tuple[str, ...]:
    """Return the names of the encoder output columns selected by ``include``: 'latent', 'recon' or 'both'."""
    prefixes = {"latent": "latent_", "recon": "recon_", "both": ("latent_", "recon_")}
    if include not in prefixes:
        raise SettingsError(f"include must be one of {list(prefixes)}")
    return tuple(
        sorted(
            name for name in outputs_df.columns if name.startswith(prefixes[include])
        )
    )


def with_encoder_means(
    df: DataFrame, outputs_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Add the mean of each id's encoder outputs and ``n_encoders``; unmatched ids get null means and a count of 0."""
    _require_no_column_conflicts(df, columns)
    means_df = summarize(
        outputs_df,
        ["id"],
        n_encoders="int(count(*))",
        **{name: f"avg({name})" for name in columns},
    )
    return df.join(means_df, "id", "left").withColumn(
        "n_encoders", F.zeroifnull("n_encoders")
    )


def build_masked_inputs(
    df: DataFrame, moments_df: DataFrame, fields: Sequence[str]
) -> DataFrame:
    """Build the imputer's inputs, masks and targets, with one row per masked row and field."""

    def cell_struct_sql(name: str, bit: int) -> str:
        is_observed = f"{sql.observed(name)} IS NOT NULL"
        is_masked = sql.has_bit("hidden", bit)
        return sql.struct(
            field=sql.literal(name),
            input_value=f"IF({is_masked}, 0, {z_score_sql(name)})",
            available=f"{is_observed} AND NOT {is_masked}",
            loss_mask=f"{is_observed} AND {is_masked}",
            target=z_score_sql(name),
        )

    cells_sql = sql.array(
        cell_struct_sql(name, bit) for name, bit in field_bits(fields).items()
    )
    return with_moments(df, moments_df, fields).selectExpr(
        "id", "repeat_no", "fold", f"inline({cells_sql})"
    )


def masked_huber_loss(
    cells_df: DataFrame, moments_df: DataFrame, delta: float = 1.0
) -> DataFrame:
    """Compute the mean Huber loss per run and fold, scaling errors by the training fold's standard deviation."""
    std_df = moments_df.select("fold", F.col("feature").alias("field"), "std")
    scaled_error = "(y_pred - y_true) / coalesce(std, 1)"
    return (
        cells_df.filter(is_finite("y_true") & is_finite("y_pred"))
        .join(F.broadcast(std_df), ["fold", "field"], "left")
        .groupBy("run_id", "fold")
        .agg(
            F.count("*").alias("n_cells"),
            F.avg(huber_loss(scaled_error, delta)).alias("loss"),
        )
    )


def _compute_error_metrics(cells_df: DataFrame, by: Sequence[str]) -> DataFrame:
    def safe_divide(numerator: str, denominator: str) -> str:
        return f"IF({denominator} > {sql.literal(MIN_DENOMINATOR)}, {numerator} / ({denominator}), NULL)"

    rmse = "sqrt(avg(pow(y_pred - y_true, 2)))"
    median_rmse = "sqrt(avg(pow(median_baseline - y_true, 2)))"
    return summarize(
        cells_df,
        by,
        n_eval="count(*)",
        mae="avg(abs(y_pred - y_true))",
        rmse=rmse,
        nrmse=safe_divide(rmse, "stddev_pop(y_true)"),
        r2="1 - "
        + safe_divide("sum(pow(y_pred - y_true, 2))", "var_pop(y_true) * count(*)"),
        median_rmse=median_rmse,
        rmse_improvement="1 - " + safe_divide(rmse, median_rmse),
    )


def field_metrics(
    cells_df: DataFrame, fields: Sequence[str], n_folds: int, rank_folds: bool = True
) -> DataFrame:
    """Compute error metrics per run, field and ``fold`` ('0', '1', ... or 'oof' for all folds pooled).

    Only cells with finite ``y_true``, ``y_pred`` and ``median_baseline`` are used; groups with no such cells get null metrics.
    Spearman correlation needs a sort per group; if ``rank_folds`` is false, it is computed for the pooled rows only.
    """
    # Encode the group keys as integers, which are cheaper to sort than strings.
    group_cols = ["run_no", "field_no", "fold_no"]
    run_lookup = LookupTable(
        cells_df.select("run_id")
        .distinct()
        .withColumn("run_no", F.monotonically_increasing_id())
    )
    field_no = (
        f"int(array_position(array({sql.literals(fields)}), field)) - 1 AS field_no"
    )
    finite_df = cells_df.filter(
        is_finite("y_true") & is_finite("y_pred") & is_finite("median_baseline")
    )
    columns = [
        "run_no",
        field_no,
        "fold AS fold_no",
        "id",
        "y_true",
        "y_pred",
        "median_baseline",
    ]
    per_fold_df = materialized(
        run_lookup.onto(finite_df, ["run_id"]).selectExpr(*columns)
    )
    pooled_df = per_fold_df.withColumn("fold_no", F.lit(_POOLED_FOLD_NO))
    errors_df = _compute_error_metrics(per_fold_df.union(pooled_df), group_cols)
    rank_input_df = per_fold_df.union(pooled_df) if rank_folds else pooled_df
    spearman_df = correlations(rank_input_df, group_cols, "y_true", "y_pred").select(
        *group_cols, "spearman"
    )
    grid_df = explode_values(
        explode_values(run_lookup.table, "field_no", range(len(fields))),
        "fold_no",
        [*range(n_folds), _POOLED_FOLD_NO],
    )
    return grid_df.join(
        errors_df.join(spearman_df, group_cols, "left"), group_cols, "left"
    ).selectExpr(
        "run_id",
        f"array({sql.literals(fields)})[field_no] AS field",
        f"IF(fold_no = {_POOLED_FOLD_NO}, '{POOLED_FOLD}', string(fold_no)) AS fold",
        "coalesce(n_eval, 0) AS n_eval",
        *["mae", "rmse", "nrmse", "r2", "spearman", "median_rmse", "rmse_improvement"],
    )


@dataclass(frozen=True)
class ReconstructionGate:
    """Quality thresholds an imputer must meet before its output is used as classifier input."""

    min_r2: float = 0.10
    min_spearman: float = 0.30
    min_rmse_improvement: float = 0.10
    min_positive_folds: int = 3
    min_fields: int = 3
    min_leading_fields: int = 2

    def decide(self, metrics_df: DataFrame, spec: TableSpec) -> DataFrame:
        """Return ``failed_checks``, ``field_passed`` and ``run_passed`` per run and field of :func:`field_metrics`."""
        is_pooled = F.col("fold") == POOLED_FOLD
        thresholds = {
            "r2": self.min_r2,
            "spearman": self.min_spearman,
            "rmse_improvement": self.min_rmse_improvement,
        }
        per_field_df = metrics_df.groupBy("run_id", "field").agg(
            *[F.max(F.when(is_pooled, F.col(name))).alias(name) for name in thresholds],
            F.count_if(~is_pooled & (F.col("rmse_improvement") > 0))
            .cast("int")
            .alias("positive_folds"),
        )
        checks = {
            name: nan_to_null(name) >= threshold
            for name, threshold in thresholds.items()
        }
        checks["positive_folds"] = F.col("positive_folds") >= self.min_positive_folds
        run_window = Window.partitionBy("run_id")
        passed = F.col("field_passed")
        has_min_fields = F.count_if(passed).over(run_window) >= self.min_fields
        has_min_leading_fields = (
            F.count_if(passed & F.col("field").isin(*spec.leading)).over(run_window)
            >= self.min_leading_fields
        )
        return (
            per_field_df.withColumn("failed_checks", failed_checks(checks))
            .withColumn("field_passed", F.size("failed_checks") == 0)
            .withColumn("run_passed", has_min_fields & has_min_leading_fields)
        )


def run_decisions(field_results_df: DataFrame) -> DataFrame:
    """Aggregate :meth:`ReconstructionGate.decide` results to one row per run, with a reason for each failing field."""
    passed = F.col("field_passed")
    reason = F.concat("field", F.lit(": "), F.array_join("failed_checks", ", "))
    return field_results_df.groupBy("run_id", "run_passed").agg(
        F.sort_array(F.collect_list(F.when(passed, F.col("field")))).alias(
            "passing_fields"
        ),
        F.sort_array(F.collect_list(F.when(~passed, reason))).alias("reasons"),
    )
