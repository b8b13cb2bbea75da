"""Tests for a project that ingests three CSV files and stores all its data in a single workspace."""

from dataclasses import replace

import pytest

from gapfold.errors import DataError, StorageError
from gapfold.plans import deliveries, splits, training
from tests.support import stored


def _write_csv_files(tables_dir: str, csv_dir) -> dict[int, str]:
    csv_dir.mkdir()
    test = stored(tables_dir, "survey_test")
    stored(tables_dir, "survey_train").to_csv(csv_dir / "train.csv", index=False)
    test.to_csv(csv_dir / "test.csv", index=False)
    test[["id"]].assign(addicted_label=0.5).to_csv(
        csv_dir / "sample_submission.csv", index=False
    )
    return {1: str(csv_dir)}


def test_incomplete_delivery_is_not_ingested(spark, tiny, tmp_path):
    project_dir = str(tmp_path / "project")
    csv_folders = _write_csv_files(tiny, tmp_path / "csv")
    (tmp_path / "csv" / "test.csv").write_text("")
    with pytest.raises(DataError):
        deliveries.adopt_delivery(
            spark, project_dir, project_dir, csv_folders=csv_folders, strict=True
        )
    with pytest.raises(StorageError, match="survey_train"):
        splits.stratified_folds(spark, project_dir)
