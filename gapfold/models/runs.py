"""Read access to stored runs.

A run's folder contains one version per status change. The 'completed' version also contains the
``oof``, ``test`` and ``metrics`` tables. The fold table, the label rates and one output per fit are
stored alongside the versions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapfold.errors import StorageError
from gapfold.functions import sql
from gapfold.models.classifiers import Classifier
from gapfold.models.fold_imputers import FoldImputers
from gapfold.models.folds import Dataset, FitKey, list_fit_keys
from gapfold.models.scoring import FoldModels
from gapfold.operators.label_rates import LabelRates
from gapfold.operators.reshape import summarize, union_with_source
from gapfold.operators.scorecards import scorecard
from gapfold.runtime import map_concurrently
from gapfold.sources.feature_store import compute_definition_digest
from gapfold.sources.versions import Output, Version
from gapfold.sources.workspace import Workspace
from gapfold.spec import TableSpec


def build_result_tables(
    predictions_df: DataFrame, dataset: Dataset, seeds: Sequence[int]
) -> dict[str, DataFrame]:
    """Average fold predictions into the ``oof`` and ``test`` tables, and compute the validation ``metrics``."""
    fold_exprs = [f"max(IF(random_state = {seed}, fold, NULL))" for seed in seeds]
    mean_exprs = [f"avg(IF(random_state = {seed}, prediction, NULL))" for seed in seeds]
    agg_exprs = {
        "seed_predictions": sql.array(mean_exprs),
        "prediction": f"({' + '.join(mean_exprs)}) / {len(seeds)}",
    }
    validation_df = predictions_df.filter("split = 'valid'").select(
        "random_state", "fold", "id", "label", "bits", "prediction"
    )
    return {
        "oof": summarize(
            validation_df, ["id", "label"], folds=sql.array(fold_exprs), **agg_exprs
        ),
        "test": summarize(predictions_df.filter("split = 'test'"), ["id"], **agg_exprs),
        "metrics": scorecard(validation_df, [], dataset.test, dataset.spec),
    }


def run_predictions(version: Version) -> DataFrame:
    """Union the ``oof`` and ``test`` tables of a completed run, with a ``split`` column identifying the source."""
    if version.manifest["status"] != "completed":
        raise StorageError(
            f"the run in {version.path} is {version.manifest['status']}, not completed"
        )
    predictions_df = union_with_source(
        {split: version.read(split) for split in ("oof", "test")}, "split"
    )
    return predictions_df.withColumn("run_id", F.lit(version.manifest["run_id"]))


class StoredRun:
    """A run in a workspace. All of its state is persisted, so any process can load it."""

    def __init__(self, workspace: Workspace, run_id: str):
        self.workspace = workspace
        self.spark = workspace.spark
        self.run_id = run_id
        self._states = self._output()

    def _output(self, *path_parts: str) -> Output:
        return self.workspace.output("runs", self.run_id, *path_parts)

    @property
    def status(self) -> str | None:
        version = self._states.latest()
        return version.manifest["status"] if version else None

    @property
    def state(self) -> Version:
        """The latest version. It includes the result tables if the run is completed, otherwise only a manifest."""
        return self._states.current()

    @property
    def fold_table(self) -> DataFrame:
        return self._output("folds").current().read("folds")

    def finished_fits(self) -> dict[FitKey, Version]:
        """Return the fits whose model, predictions and metrics have all been stored."""
        manifest = self.state.manifest
        fits = list_fit_keys(manifest["random_states"], manifest["n_splits"])
        return {
            fit: version
            for fit in fits
            if (version := self._output("fits", fit.name).latest())
        }

    def fold_predictions(self) -> DataFrame:
        """Read the 'valid' and 'test' predictions of every finished fit."""
        versions = list(self.finished_fits().values())
        schema = versions[0].manifest["tables"]["predictions"]
        return self.spark.read.schema(schema).parquet(
            *[f"{version.path}/predictions" for version in versions]
        )

    def models(self, spec: TableSpec) -> FoldModels:
        """Load every fold's model. Raises StorageError if one is missing or the feature definition has changed."""
        manifest = self.state.manifest
        finished_fits = self.finished_fits()
        fits = list_fit_keys(manifest["random_states"], manifest["n_splits"])
        if missing_fits := [fit.name for fit in fits if fit not in finished_fits]:
            raise StorageError(f"run {self.run_id} has no model for {missing_fits}")
        if manifest["feature_code_digest"] != compute_definition_digest(spec):
            raise StorageError(
                f"run {self.run_id} was trained on another feature definition"
            )
        model_paths = [f"{finished_fits[fit].path}/model" for fit in fits]
        rates_version = self._output("rates").latest()
        rates = (
            LabelRates.load(self.spark, rates_version.path) if rates_version else None
        )
        classifiers = map_concurrently(
            self.spark,
            lambda path: Classifier.load(self.spark, path, rates),
            model_paths,
        )
        imputer_dir = manifest["imputers"]
        imputer_version = manifest.get("imputer_version")
        imputers = (
            FoldImputers.load(Output(self.spark, imputer_dir), imputer_version).by_fit
            if imputer_dir
            else {}
        )
        return FoldModels(spec, dict(zip(fits, classifiers)), imputers)
