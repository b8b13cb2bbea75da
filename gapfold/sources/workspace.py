"""The root folder for a project's job outputs."""

from __future__ import annotations

import json
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapfold.errors import SettingsError
from gapfold.operators.ledger import (
    SUBMISSIONS_SCHEMA,
    SUMMARY_SCHEMA,
    migrate_summary,
    sync_summary,
)
from gapfold.operators.merges import apply_patch, upsert
from gapfold.operators.reshape import union_all
from gapfold.runtime import create_literal_df, resolve_output_dir
from gapfold.sources.manifests import parse_manifests
from gapfold.sources.versions import Output, Version

CODE_VERSION_SETTING = "spark.gapfold.codeVersion"

# Manifest entries that are copied to the summary unchanged.
_METADATA_KEYS = ("feature_groups", "feature_code_digest", "blend_weights")


def utc_now() -> str:
    return datetime.now(UTC).isoformat(timespec="seconds")


class Workspace:
    """Named, versioned outputs under one folder, which defaults to a new folder on shared storage.

    Runs record the ``code_version`` as their ``git_sha``. It defaults to the session's ``spark.gapfold.codeVersion``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        code_version: str | None = None,
    ):
        self.spark = spark
        self.code_version = code_version or spark.conf.get(CODE_VERSION_SETTING, None)
        self.folder = resolve_output_dir(spark, folder)

    def output(self, *segments: str) -> Output:
        """Return the output at the given path segments, each of which must be a plain folder name."""
        if any(segment in ("", ".", "..") or "/" in segment for segment in segments):
            raise SettingsError(f"not plain folder names: {segments}")
        return Output(self.spark, "/".join([self.folder, *segments]))

    def publish(
        self, name: str, table: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Publish a table to the output of the same name and return a DataFrame that reads the written files."""
        version = self.output(name).draft()
        stored = version.write(name, table, partition_by)
        version.commit()
        return stored

    def _stored(self, name: str) -> DataFrame | None:
        version = self.output(name).latest()
        return version.read(name) if version else None

    def summary(self, ledger: DataFrame | None = None) -> DataFrame:
        """Return the stored experiment summary, upserted into a legacy ``ledger`` if one is given."""
        stored = self._stored("summary")
        if ledger is None:
            return (
                create_literal_df(self.spark, SUMMARY_SCHEMA)
                if stored is None
                else stored
            )
        migrated = migrate_summary(ledger)
        return (
            migrated
            if stored is None
            else upsert(migrated, stored, ["run_id"]).drop("action")
        )

    def record_runs(self, *results: Version) -> None:
        """Upsert completed runs into the experiment summary."""
        runs = union_all(map(self.describe_run, results))
        self.publish("summary", sync_summary(self.summary(), runs).drop("action"))

    def describe_run(self, result: Version) -> DataFrame:
        """Return a single row with a completed run's manifest fields, paths and metrics."""
        manifest = result.manifest
        record = {"run_id": manifest["run_id"], "manifest": json.dumps(manifest)}
        manifest_df = create_literal_df(
            self.spark, "run_id string, manifest string", [record]
        )
        metadata = {name: manifest.get(name) for name in _METADATA_KEYS}
        metadata |= {
            "oof_path": f"{result.path}/oof",
            "test_pred_path": f"{result.path}/test",
        }
        run_df = parse_manifests(manifest_df).withColumns(
            {name: F.lit(value) for name, value in metadata.items()}
        )
        metrics = result.read("metrics").first()
        return run_df.withColumns(
            {name: F.lit(value) for name, value in metrics.asDict().items()}
        )

    def submissions(self) -> DataFrame:
        """Return the submissions ledger, or an empty DataFrame if none is stored yet."""
        stored = self._stored("submissions")
        return (
            create_literal_df(self.spark, SUBMISSIONS_SCHEMA)
            if stored is None
            else stored
        )

    def record_submissions(self, rows: DataFrame) -> DataFrame:
        """Upsert rows into the submissions ledger, preserving existing scores and notes, and return the full ledger."""
        stored = self._stored("submissions")
        if stored is not None:
            preserved_columns = ["public_lb", "private_lb", "notes"]
            rows = upsert(
                stored, rows, ["run_id", "submission_csv"], preserved_columns
            ).drop("action")
        return self.publish("submissions", rows)

    def record_export(
        self, run_id: str, path: str, built_at: str, oof_auc: float | None
    ) -> None:
        """Record an export in the submissions ledger and flag its run in the summary as having a submission."""
        record = {
            "run_id": run_id,
            "submission_csv": path,
            "utc_time": built_at,
            "local_oof_auc": oof_auc,
        }
        submission_df = create_literal_df(self.spark, SUBMISSIONS_SCHEMA, [record])
        self.record_submissions(submission_df)
        patch_df = submission_df.select(
            "run_id", "submission_csv", F.lit("yes").alias("has_submission")
        )
        self.publish("summary", apply_patch(self.summary(), patch_df, ["run_id"]))
