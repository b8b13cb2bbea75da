"""The project's input tables, each read with an explicit schema from ``<folder>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapfold.errors import StorageError
from gapfold.functions.patterns import presence_bitmask
from gapfold.operators.merges import conform_to_schema
from gapfold.operators.reconstruction import latent_columns
from gapfold.phone_use import CORE_COLUMNS, LABEL, SEED, SPEC
from gapfold.sources import files
from gapfold.sources.manifests import parse_manifests
from gapfold.sources.workspace import Workspace
from gapfold.sources.workspace_tables import (
    ADOPTED_TABLES_OUTPUT,
    read_encoder_outputs,
    read_workspace_table,
)

LATENT_COLUMNS = latent_columns(6)
RECONSTRUCTION_COLUMNS = tuple(sorted(f"recon_{name}" for name in CORE_COLUMNS))

SCHEMAS = {
    "survey_train": SPEC.schema(labelled=True),
    "survey_test": SPEC.schema(labelled=False),
    "unchecked_train": f"record_no bigint, {SPEC.schema(labelled=True)}",
    "unchecked_test": f"record_no bigint, {SPEC.schema(labelled=False)}",
    "submission_template": f"id bigint, row_no bigint, {LABEL} double",
    "delivery_lines": "delivery_id bigint, file_name string, line_no bigint, line_text string",
    "fold_assignments": "fold_set string, random_state int, id bigint, fold int",
    "fold_predictions": """
        run_id string, random_state int, fold int, split string, id bigint, prediction double,
        written_at timestamp""",
    "run_predictions": f"run_id string, split string, id bigint, {LABEL} int, prediction double",
    "reconstruction_cells": """
        run_id string, fold int, id bigint, repeat_no int, field string,
        y_true double, y_pred double, median_baseline double, mask_pattern string""",
    "encoder_outputs": "id bigint, encoder_fold int, "
    + ", ".join(f"{name} double" for name in LATENT_COLUMNS + RECONSTRUCTION_COLUMNS),
    "run_manifests": "run_id string, manifest string",
    "experiment_ledger": """
        run_id string, model string, feature_groups string, profile string, random_states string,
        folds int, oof_auc_mean double, oof_auc_std double, duration_seconds double, git_sha string,
        status string, public_lb double, private_lb double, notes string, desk string""",
    "ledger_events": """
        event_id bigint, run_id string, kind string, utc_time timestamp, submission_csv string,
        public_lb double, private_lb double, notes string""",
}


class Tables:
    """Access to the input tables in a folder and to derived views shared across jobs.

    The folder may also be a workspace that has imported a delivery. Any table without its own Parquet
    path then falls back to the workspace's outputs.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def _path(self, name: str) -> str | None:
        """Return the table's Parquet path, or None if it comes from a workspace."""
        path = f"{self.folder}/{name}.parquet"
        if files.exists(self.spark, path):
            return path
        if not files.exists(self.spark, f"{self.folder}/{ADOPTED_TABLES_OUTPUT}"):
            raise StorageError(f"{path} does not exist")
        return None

    def __getitem__(self, name: str) -> DataFrame:
        schema = SCHEMAS[name]
        if path := self._path(name):
            return self.spark.read.schema(schema).parquet(path)
        return conform_to_schema(
            read_workspace_table(Workspace(self.spark, self.folder), name),
            schema,
            {LABEL: "label"},
        )

    def encoder_outputs(self) -> DataFrame:
        """Read the stored encoder outputs or a workspace's latent export, with any number of latent columns."""
        if path := self._path("encoder_outputs"):
            return self.spark.read.parquet(path)
        return read_encoder_outputs(
            Workspace(self.spark, self.folder).output("latents").current()
        )

    @property
    def train(self) -> DataFrame:
        return self["survey_train"]

    @property
    def test(self) -> DataFrame:
        return self["survey_test"]

    def as_stored(self, dataset: str = "survey") -> dict[str, DataFrame]:
        """Read the train and test tables of ``dataset`` with their actual file schemas, for validation."""
        paths = {split: self._path(f"{dataset}_{split}") for split in ("train", "test")}
        return {
            split: self.spark.read.parquet(path) if path else self[f"{dataset}_{split}"]
            for split, path in paths.items()
        }

    def respondents(self) -> DataFrame:
        """Return the union of train and test rows with a ``split`` column; test labels are null."""
        train = self.train.withColumn("split", F.lit("train"))
        return train.unionByName(
            self.test.withColumn("split", F.lit("test")), allowMissingColumns=True
        )

    def labels(self) -> DataFrame:
        """Return the ``id``, ``label`` and core-column presence bitmask (``bits``) of every train row."""
        return self.train.select(
            "id",
            F.col(LABEL).alias("label"),
            presence_bitmask(CORE_COLUMNS).alias("bits"),
        )

    def classifier_folds(self) -> DataFrame:
        """Return the stored fold assignments (``random_state``, ``id``, ``fold``) used by fold-local jobs."""
        condition = (F.col("fold_set") == "classifier") & (
            F.col("random_state") == SEED
        )
        return self["fold_assignments"].filter(condition).drop("fold_set")

    def train_with_folds(self) -> DataFrame:
        """Join train rows to their stored ``fold``, dropping rows without an assignment."""
        return self.train.join(self.classifier_folds().select("id", "fold"), "id")

    def manifests(self) -> DataFrame:
        """Return the parsed run manifests, skipping malformed ones."""
        return parse_manifests(self["run_manifests"])
