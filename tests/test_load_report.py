import math

import pytest

from gapfold import cli
from gapfold.errors import DataError
from gapfold.operators.load_report import load_report
from gapfold.phone_use import AGE, DAILY, LABEL, SPEC
from gapfold.plans.profiling import validate_dataset_report
from gapfold.sources.tables import Tables
from tests.support import assert_rows_equal, write_tables


def test_reports_violation_count_and_first_record_per_rule(spark, tmp_path):
    train = [
        {"record_no": 9, "id": 1, LABEL: 1, AGE: math.inf, DAILY: -math.inf},
        {"record_no": 2, "id": 1, LABEL: 7, AGE: math.nan},
        {"record_no": 5, "id": 1, DAILY: 1e300},
        {"record_no": 6, LABEL: 0},
        {"record_no": 7, LABEL: 0},
    ]
    test = [
        {"record_no": 1, "id": 1},
        {"record_no": 3, "id": 8},
        {"record_no": 4, "id": 8},
    ]
    folder = write_tables(
        tmp_path,
        unchecked_train=train,
        unchecked_test=test,
        submission_template=[(1, 1), (2, 2)],
    )
    report = validate_dataset_report(spark, folder)
    assert_rows_equal(report.groupBy("accepted").count(), [(False, 26)])
    expected = [
        ("train", "missing_id", "id", 2, 6),
        ("train", "duplicate_id", "id", 2, 5),
        ("train", "infinite", AGE, 1, 9),
        ("train", "infinite", DAILY, 1, 9),
        ("train", "missing_label", LABEL, 1, 5),
        ("train", "bad_label", LABEL, 1, 2),
        ("test", "duplicate_id", "id", 1, 4),
        ("test", "not_in_template", "id", 2, 3),
        ("template", "not_in_test", "id", 1, None),
    ]
    assert_rows_equal(
        report.filter("n_violations > 0 OR first_record_no IS NOT NULL").drop(
            "accepted"
        ),
        expected,
    )
    assert cli.main(["validate_dataset_report", folder]) == 1


def test_accepts_empty_tables_and_rejects_schema_mismatch(spark, tmp_path):
    tables = Tables(spark, write_tables(tmp_path))
    assert_rows_equal(
        validate_dataset_report(spark, tables.folder, strict=True)
        .groupBy("accepted")
        .count(),
        [(True, 26)],
    )
    loaded = tables.as_stored("unchecked")
    for invalid_df in (
        loaded["test"].drop("record_no"),
        loaded["test"].select("record_no", *SPEC.raw, "id"),
    ):
        with pytest.raises(DataError):
            load_report(
                loaded | {"test": invalid_df}, tables["submission_template"], SPEC
            )
