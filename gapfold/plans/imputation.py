"""Jobs that train imputers for the core fields and evaluate stored imputer runs.

An imputer is evaluated by masking observed cells and comparing its predictions with the true values. The
reconstruction gate allows a run to be used as classifier input only if it clearly outperforms median imputation.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapfold.errors import SettingsError
from gapfold.models.fold_imputers import FoldImputers
from gapfold.models.folds import Dataset, Folds, assign_folds
from gapfold.models.imputer import ImputerSettings
from gapfold.models.imputer_runs import (
    ImputerRun,
    require_unused_output_dir,
    compute_single_cell_losses,
)
from gapfold.operators import reconstruction
from gapfold.operators.reconstruction import ReconstructionGate, run_decisions
from gapfold.operators.reshape import union_with_source
from gapfold.operators.sampling import sample_size
from gapfold.operators.scaling import compute_fold_moments
from gapfold.phone_use import CORE_COLUMNS, N_FOLDS, SEED, SPEC
from gapfold.runtime import create_literal_df
from gapfold.sources.tables import Tables
from gapfold.sources.workspace import Workspace

log = logging.getLogger("gapfold")


def _load_reconstruction_cells(tables: Tables) -> DataFrame:
    return (
        tables["reconstruction_cells"]
        .drop("mask_pattern")
        .dropDuplicates(["run_id", "id", "repeat_no", "field"])
    )


def field_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score each stored imputer run per core field and fold against its median baseline."""
    return reconstruction.field_metrics(
        _load_reconstruction_cells(Tables(spark, tables_dir)), CORE_COLUMNS, N_FOLDS
    )


def reconstruction_gate(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    *,
    gate: ReconstructionGate = ReconstructionGate(),
) -> DataFrame:
    """Determine which fields and stored imputer runs qualify as classifier input, and publish the check results."""
    metrics = reconstruction.field_metrics(
        _load_reconstruction_cells(Tables(spark, tables_dir)),
        CORE_COLUMNS,
        N_FOLDS,
        rank_folds=False,
    )
    version = Workspace(spark, output_dir).output("reconstruction_gate").draft()
    field_decisions = version.write("fields", gate.decide(metrics, SPEC))
    version.write("runs", run_decisions(field_decisions))
    version.commit()
    return field_decisions


def masked_huber_loss(
    spark: SparkSession, tables_dir: str, *, delta: float = 1.0
) -> DataFrame:
    """Compute each stored imputer run's per-fold Huber loss on masked cells, in standardized units."""
    tables = Tables(spark, tables_dir)
    moments = compute_fold_moments(tables.train_with_folds(), CORE_COLUMNS, N_FOLDS)
    return reconstruction.masked_huber_loss(
        _load_reconstruction_cells(tables), moments, delta
    )


def reconstruct_core_fields(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    *,
    settings: ImputerSettings = ImputerSettings(),
    run_id: str = "imputer",
    sample_rows: int | None = None,
    only_fold: int | None = None,
) -> DataFrame:
    """Train per-fold imputers for the core fields, evaluate them on a fixed mask bank and apply the gate.

    Returns one row per mask and observed core cell. Set ``sample_rows`` for a smoke run or ``only_fold`` for a
    single-fold run; neither can be used as classifier input.
    """
    if only_fold not in (None, *range(N_FOLDS)):
        raise SettingsError(f"there is no fold {only_fold}")
    tables = Tables(spark, tables_dir)
    dataset = Dataset.of(SPEC, tables.train, tables.test)
    size = None if sample_rows is None else sample_size(rows=sample_rows)
    folds = Folds(
        dataset.train,
        assign_folds(dataset, N_FOLDS, [SEED], size),
        SPEC,
        [SEED],
        N_FOLDS,
        only_fold,
    )
    run = ImputerRun(Workspace(spark, output_dir), run_id)
    evaluation = run.train(dataset, folds, settings, smoke=sample_rows is not None)
    columns = [
        "id",
        "repeat_no",
        "field",
        "fold",
        "hidden",
        "y_true",
        "y_pred",
        "median_baseline",
    ]
    return evaluation.read("cells").select(
        *columns, F.lit(evaluation.manifest["gate_passed"]).alias("gate_passed")
    )


def fit_huber_imputer(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    *,
    settings: ImputerSettings = ImputerSettings(
        max_rounds=50, patience=5, masks_per_row=1
    ),
    run_id: str = "imputer",
) -> DataFrame:
    """Train an imputer per stored fold with early stopping on holdout loss, and compare it with the median baseline.

    ``settings`` specifies the Huber threshold, maximum rounds and patience. The best round's models and the full loss
    history are saved as imputer run ``run_id``, which classifier training accepts if it passes the gate. The result is
    empty if the test table has no missingness patterns to simulate.
    """
    tables = Tables(spark, tables_dir)
    dataset = Dataset.of(SPEC, tables.train, tables.test)
    folds = Folds(dataset.train, tables.classifier_folds(), SPEC, [SEED], N_FOLDS)
    run = ImputerRun(Workspace(spark, output_dir), run_id)
    run.train(dataset, folds, settings)
    imputers = FoldImputers.load(run.models)
    manifest = imputers.version.manifest
    fit_records = [
        {"fold": fit.fold} | manifest["selection"][fit.name]
        for fit in folds.fits
        if manifest["mask_distribution"]
    ]
    schema = "fold int, n_fit bigint, n_holdout bigint, holdout_curve array<double>, best_round int"
    losses = compute_single_cell_losses(imputers, folds, settings.delta)
    return (
        create_literal_df(spark, schema, fit_records)
        .join(losses, "fold", "left")
        .fillna({"n_cells": 0})
    )


def export_latents(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    *,
    latent_size: int = 8,
) -> DataFrame:
    """Fit an encoder per stored fold and export latent vectors and reconstructions.

    Train rows are encoded out of fold. Test encodings are averaged across all folds, whose latent axes are aligned.
    If the encoders pass the reconstruction gate, the tables are published to ``latents``, which must not exist yet.
    Otherwise, the rows are still returned for inspection.
    """
    tables = Tables(spark, tables_dir)
    workspace = Workspace(spark, output_dir)
    output = workspace.output("latents")
    require_unused_output_dir(output)
    dataset = Dataset.of(SPEC, tables.train, tables.test)
    folds = Folds(dataset.train, tables.classifier_folds(), SPEC, [SEED], N_FOLDS)
    run = ImputerRun(workspace, "encoder")
    run.train(dataset, folds, ImputerSettings(latent_size=latent_size))
    if run.may_publish:
        version = run.export_latents(dataset, folds, output)
    else:
        log.warning(
            "the encoders failed the reconstruction gate, so their latents are not published"
        )
        version = run.encode(dataset, folds, Workspace(spark).output("latents").draft())
    encoded_df = union_with_source(
        {"train": version.read("train"), "test": version.read("test_mean")}, "split"
    )
    return encoded_df.select(
        "split",
        "id",
        "encoder_fold",
        "n_encoders",
        "latent",
        *[f"recon_{name}" for name in CORE_COLUMNS],
    )
