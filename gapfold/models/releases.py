"""Export a single run and record its leaderboard scores, keeping the summary and submissions ledgers in sync."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapfold.errors import DataError, SettingsError, StorageError
from gapfold.models.runs import run_predictions
from gapfold.operators.auc import roc_auc
from gapfold.operators.ledger import SUBMISSIONS_SCHEMA, conform_summary, sync_summary
from gapfold.operators.merges import apply_patch
from gapfold.operators.prediction_checks import check_predictions
from gapfold.operators.predictions import deduplicate_predictions, get_labelled_oof
from gapfold.runtime import create_literal_df, materialized, run_concurrently
from gapfold.sources.exports import exported_rows, write_exports
from gapfold.sources.manifests import completed
from gapfold.sources.tables import Tables
from gapfold.sources.workspace import Workspace, utc_now

_RUN_KEY = ["run_id"]


class Release:
    """Manages the release of one run, looked up in the workspace first and then in the input tables.

    All state is persisted in storage, and a rejected operation leaves it unchanged.
    """

    def __init__(self, tables: Tables, workspace: Workspace, run_id: str, label: str):
        self.run_id = run_id
        self._tables = tables
        self._workspace = workspace
        self._label = label
        self._exports = workspace.output("exports", run_id)
        self._template = tables["submission_template"]
        self._is_own = F.col("run_id") == run_id

    def summary(self) -> DataFrame:
        """Return the current experiment summary for all runs."""
        return conform_summary(
            self._workspace.summary(self._tables["experiment_ledger"])
        )

    def exported(self) -> DataFrame | None:
        """Read the run's latest export from its files, or return None if there is no export."""
        version = self._exports.latest()
        return version and exported_rows(version, self._template, self._label)

    def _completed_run(self) -> tuple[DataFrame, DataFrame]:
        """Return the run's summary record and its predictions. Both are empty unless the run is completed."""
        version = self._workspace.output("runs", self.run_id).latest()
        if version and version.manifest["status"] == "completed":
            return self._workspace.describe_run(version), run_predictions(version)
        manifest_df = completed(self._tables.manifests()).filter(self._is_own)
        predictions_df = self._tables["run_predictions"].filter(
            self._is_own & F.lit(not manifest_df.isEmpty())
        )
        auc_df = roc_auc(
            get_labelled_oof(predictions_df, self._tables.labels()), _RUN_KEY
        ).withColumnRenamed("auc", "oof_auc")
        return manifest_df.join(auc_df, _RUN_KEY, "left"), predictions_df

    def _publish(
        self, summary_df: DataFrame, patch_df: DataFrame, path: str = ""
    ) -> None:
        """Apply ``patch_df`` to the run in both ledgers, inserting a submissions row if none exists."""
        summary_df = self._workspace.publish(
            "summary", apply_patch(summary_df, patch_df, _RUN_KEY)
        )
        submissions_df = self._workspace.submissions()
        if submissions_df.filter(self._is_own).isEmpty():
            new_row = {
                "run_id": self.run_id,
                "submission_csv": path,
                "utc_time": utc_now(),
            }
            new_row["local_oof_auc"] = summary_df.filter(self._is_own).first().oof_auc
            submissions_df = submissions_df.union(
                create_literal_df(
                    summary_df.sparkSession, SUBMISSIONS_SCHEMA, [new_row]
                )
            )
        path_col = F.when(
            self._is_own & (F.col("submission_csv") == ""), path
        ).otherwise(F.col("submission_csv"))
        scores_df = patch_df.drop("submission_csv", "has_submission")
        self._workspace.publish(
            "submissions",
            apply_patch(
                submissions_df.withColumn("submission_csv", path_col),
                scores_df,
                _RUN_KEY,
            ),
        )

    def _change(self, schema: str, **values: object) -> DataFrame:
        return create_literal_df(
            self._workspace.spark,
            f"run_id string, {schema}",
            [{"run_id": self.run_id, **values}],
        )

    def export(self, force: bool = False) -> DataFrame:
        """Write the run's validated CSV export, record it in both ledgers, and return the rows read back from it.

        Raises DataError unless the run is completed and has predictions in [0, 1] for exactly the template's ids. After
        that check, raises StorageError if an export already exists and ``force`` is not set. The ledgers reference the
        parent folder of the export versions, so a forced export keeps its submissions row and scores. An export that
        is missing from the ledgers because of a crash is recorded without being rewritten.
        """
        run_summary_df, predictions_df = self._completed_run()
        test_df = predictions_df.filter("split = 'test'").select(
            "run_id", "split", "id", "prediction"
        )
        deduplicated_df = materialized(deduplicate_predictions(test_df))
        if (
            check_predictions(
                deduplicated_df, self._template.selectExpr("'test' AS split", "id")
            )
            .filter("valid")
            .isEmpty()
        ):
            raise DataError(
                f"run {self.run_id} is not completed, or its test predictions do not fit the template"
            )
        path = self._exports.folder
        recorded_df = self._workspace.submissions().filter(
            self._is_own & (F.col("submission_csv") == path)
        )
        if force or self._exports.latest() is None or not recorded_df.isEmpty():
            version = self._exports.draft(supersede=force)
            exported_df, _ = write_exports(
                version, deduplicated_df, self._template, self._label
            )
            version.commit(built_at=utc_now())
        else:
            exported_df = self.exported()
        patch_df = self._change(
            "submission_csv string, has_submission string",
            submission_csv=path,
            has_submission="yes",
        )
        self._publish(
            sync_summary(self.summary(), run_summary_df).drop("action"), patch_df, path
        )
        return exported_df

    def score(
        self,
        public_lb: float | None = None,
        private_lb: float | None = None,
        notes: str | None = None,
    ) -> None:
        """Record leaderboard scores and notes in both ledgers. Raises StorageError if the run is not in the summary."""
        if public_lb is None and private_lb is None:
            raise SettingsError("give a public or a private score")
        summary_df = self.summary()
        if summary_df.filter(self._is_own).isEmpty():
            raise StorageError(f"the summary has no run {self.run_id}")
        schema = "public_lb double, private_lb double, notes string"
        self._publish(
            summary_df,
            self._change(
                schema, public_lb=public_lb, private_lb=private_lb, notes=notes or None
            ),
        )

    def state(self) -> dict:
        """Return the run's current export statistics and ledger values, plus the total number of submissions."""

        def max_for_run(col_name: str) -> Column:
            return F.max(F.when(self._is_own, F.col(col_name)))

        agg_dfs = [
            self.summary().agg(
                max_for_run("oof_auc").alias("oof_auc"),
                max_for_run("public_lb").alias("summary_public_lb"),
            ),
            self._workspace.submissions().agg(
                max_for_run("public_lb").alias("submission_public_lb"),
                F.count("*").alias("n_submissions"),
            ),
        ]
        if (exported_df := self.exported()) is not None:
            agg_dfs.append(
                exported_df.agg(
                    F.count("*").alias("n_exported"),
                    F.avg(self._label).alias("mean_prediction"),
                )
            )
        agg_rows = run_concurrently(
            self._workspace.spark, *[df.first for df in agg_dfs]
        )
        return {"run_id": self.run_id} | {
            name: value for row in agg_rows for name, value in row.asDict().items()
        }
