"""Readers that expose a workspace's outputs as input tables.

This lets a project start from CSV files: every job that evaluates, blends or exports
stored runs also works on the runs trained in the workspace.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapfold.operators.lookups import join_lookup
from gapfold.operators.reconstruction import latent_columns
from gapfold.operators.reshape import summarize, union_all, with_sql
from gapfold.runtime import create_literal_df
from gapfold.sources import files
from gapfold.sources.versions import Version
from gapfold.sources.workspace import Workspace

ADOPTED_TABLES_OUTPUT = "tables"

_VERSION_GLOB = "v[0-9][0-9][0-9][0-9][0-9][0-9]*"


def _ancestor_dir(path_column: str, levels: int) -> Column:
    return F.regexp_replace(path_column, f"(/[^/]*){{{levels}}}$", "")


def _get_latest_versions(workspace: Workspace, output_glob: str) -> DataFrame:
    """Return the latest committed ``version`` and its ``manifest`` for each ``output`` folder matching a glob."""
    pattern = f"{workspace.folder}/{output_glob}/{_VERSION_GLOB}/manifest.json"
    if not files.glob_exists(workspace.spark, pattern):
        return create_literal_df(
            workspace.spark, "output string, version string, manifest string"
        )
    path_column = "_metadata.file_path"
    manifests = workspace.spark.read.text(
        pattern, wholetext=True, recursiveFileLookup=True
    ).select(
        _ancestor_dir(path_column, 2).alias("output"),
        _ancestor_dir(path_column, 1).alias("version"),
        "value",
    )
    latest = summarize(
        manifests,
        ["output"],
        newest="max(struct(length(version), version, value AS manifest))",
    )
    return latest.select("output", "newest.version", "newest.manifest")


def _read_versioned_tables(
    workspace: Workspace,
    output_glob: str,
    table_glob: str,
    schema: str,
    versions: DataFrame,
) -> DataFrame:
    """Read the matching tables of the given ``versions`` in one scan; ``table`` holds each row's source table."""
    pattern = f"{workspace.folder}/{output_glob}/{_VERSION_GLOB}/{table_glob}"
    if files.glob_exists(workspace.spark, pattern):
        rows = workspace.spark.read.schema(schema).parquet(
            pattern, recursiveFileLookup=True
        )
        rows = rows.withColumn("path", F.col("_metadata.file_path"))
    else:
        rows = create_literal_df(workspace.spark, f"{schema}, path string")
    source_columns = {
        "version": _ancestor_dir("path", 2),
        "table": F.substring_index(_ancestor_dir("path", 1), "/", -1),
    }
    return join_lookup(rows.withColumns(source_columns), versions, ["version"])


def _extract_name_after(folder: str) -> Column:
    """Extract the segment of ``output`` after the last ``folder``. Paths are URIs, so ``+`` is literal, not a space."""
    encoded_name = F.regexp_extract("output", f".*/{folder}/([^/]+)", 1)
    return F.url_decode(F.replace(encoded_name, F.lit("+"), F.lit("%2B"))).alias(
        "run_id"
    )


def _read_run_manifests(workspace: Workspace) -> DataFrame:
    return _get_latest_versions(workspace, "runs/*").select(
        _extract_name_after("runs"), "version", "manifest"
    )


def _read_run_predictions(workspace: Workspace) -> DataFrame:
    completed_runs = (
        _read_run_manifests(workspace)
        .filter("get_json_object(manifest, '$.status') = 'completed'")
        .drop("manifest")
    )
    rows = _read_versioned_tables(
        workspace,
        "runs/*",
        "{oof,test}",
        "id bigint, label int, prediction double",
        completed_runs,
    )
    return rows.withColumnRenamed("table", "split")


def _fold_predictions(workspace: Workspace) -> DataFrame:
    written_at = F.get_json_object("manifest", "$.written_at").alias("written_at")
    fits = _get_latest_versions(workspace, "runs/*/fits/*").select(
        _extract_name_after("runs"), "version", written_at
    )
    schema = "random_state int, fold int, split string, id bigint, prediction double"
    return _read_versioned_tables(
        workspace, "runs/*/fits/*", "predictions", schema, fits
    )


def _read_reconstruction_cells(workspace: Workspace) -> DataFrame:
    evaluations = _get_latest_versions(workspace, "imputers/*/evaluation").select(
        _extract_name_after("imputers"), "version"
    )
    schema = """fold int, id bigint, repeat_no int, field string, hidden boolean, y_true double, y_pred double,
                median_baseline double, mask_pattern string"""
    return _read_versioned_tables(
        workspace, "imputers/*/evaluation", "cells", schema, evaluations
    ).filter("hidden")


def read_encoder_outputs(export: Version) -> DataFrame:
    """Read a latent export as one row per id and encoder, with one column per latent dimension."""
    encoded = union_all(
        [export.read("train").drop("n_encoders"), export.read("test_by_fold")]
    )
    indexed_columns = enumerate(latent_columns(export.manifest["latent_size"]))
    return with_sql(
        encoded, {name: f"latent[{index}]" for index, name in indexed_columns}
    ).drop("latent")


def _read_fold_assignments(workspace: Workspace) -> DataFrame:
    return (
        workspace.output("folds")
        .current()
        .read("folds")
        .withColumn("fold_set", F.lit("classifier"))
    )


def _create_empty_ledger(workspace: Workspace) -> DataFrame:
    """Return an empty ledger, since a project created in this workspace has no legacy ledger."""
    return create_literal_df(workspace.spark, "run_id string")


_READERS = {
    "run_manifests": _read_run_manifests,
    "run_predictions": _read_run_predictions,
    "fold_predictions": _fold_predictions,
    "fold_assignments": _read_fold_assignments,
    "reconstruction_cells": _read_reconstruction_cells,
    "experiment_ledger": _create_empty_ledger,
    "ledger_events": _create_empty_ledger,
}


def read_workspace_table(workspace: Workspace, name: str) -> DataFrame:
    """Read an input table from a workspace that has imported a delivery.

    The size of the query plan does not grow with the number of runs.
    """
    imported_tables = workspace.output(ADOPTED_TABLES_OUTPUT).current()
    return _READERS[name](workspace) if name in _READERS else imported_tables.read(name)
