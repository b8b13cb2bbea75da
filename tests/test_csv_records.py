"""Tests for multiline CSV records. All files, including the malformed ones, are synthetic."""

import csv
import random

import pytest

from gapfold.errors import DataError
from gapfold.phone_use import LABEL, SPEC
from gapfold.plans.deliveries import load_csv_folder
from gapfold.sources import csv_records
from gapfold.sources.deliveries import (
    TEMPLATE_FILE,
    TEST_FILE,
    TRAIN_FILE,
    get_file_columns,
)
from gapfold.sources.tables import Tables
from tests.support import assert_rows_equal, settings

EDGE_CASE_ANSWERS = [
    "\n",
    "two\nlines",
    "\n\n blank \n\n",
    'say "hi",\n"twice"',
    "dos\r\nline",
    "ends\r",
    '"',
    "é",
    "1,2\n3,4",
]


def make_respondent_rows(n_rows: int, labelled: bool) -> list[list]:
    rng = random.Random(n_rows)
    numbers = [None, 0.1, -2.5, 1e-13, 1e300]
    return [
        [
            id,
            *rng.choices(numbers, k=9),
            *rng.choices([*EDGE_CASE_ANSWERS, None, "plain"], k=3),
            *[id % 2] * labelled,
        ]
        for id in rng.sample(range(10_000), n_rows)
    ]


def write_delivery(folder, train, test, line_end="\n") -> str:
    tables = {
        TRAIN_FILE: train,
        TEST_FILE: test,
        TEMPLATE_FILE: [(row[0], 0.5) for row in test],
    }
    folder.mkdir(exist_ok=True)
    for name, rows in tables.items():
        with open(folder / name, "w", encoding="utf-8", newline="") as file:
            csv.writer(file, lineterminator=line_end).writerows(
                [get_file_columns(SPEC)[name], *rows[:2], [], *rows[2:]]
            )
    return str(folder)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_multiline_records_round_trip_in_order_across_splits(spark, tmp_path, line_end):
    train = make_respondent_rows(60, labelled=True)
    test = make_respondent_rows(25, labelled=False)
    train[7][10] = "longer than a split\n" * 200
    folder = write_delivery(tmp_path / "csv", train, test, line_end)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "700"}):
        loaded_df = load_csv_folder(spark, folder, str(tmp_path / "project"))
    expected = [
        ("train", record_no, *row) for record_no, row in enumerate(train, start=1)
    ]
    assert_rows_equal(
        loaded_df,
        expected
        + [
            ("test", record_no, *row, None)
            for record_no, row in enumerate(test, start=1)
        ],
    )
    assert_rows_equal(Tables(spark, str(tmp_path / "project")).train, train)


@pytest.mark.parametrize(
    "name, added, problem",
    [
        (TEST_FILE, None, "lacks"),
        (TRAIN_FILE, '5,"never closed\n6,more\n', "never closed"),
        (TRAIN_FILE, '5,stray"\n' + "between\n" * 200 + '6,stray"\n', "too long"),
        (TRAIN_FILE, '-1,inf,,,,,,,,,"a\nb",,,1\n', "infinite"),
        (TEMPLATE_FILE, "-1,0.5\n", "id_order"),
    ],
    ids=["absent", "unclosed", "stray", "infinite", "template"],
)
def test_rejects_invalid_csv_folder(spark, tmp_path, monkeypatch, name, added, problem):
    monkeypatch.setattr(csv_records, "MAX_RECORD_BYTES", 1_000)
    valid_folder = write_delivery(
        tmp_path / "sound",
        make_respondent_rows(5, labelled=True),
        make_respondent_rows(4, labelled=False),
    )
    for file_name in get_file_columns(SPEC):
        if file_name != name or added:
            content = (tmp_path / valid_folder / file_name).read_bytes()
            (tmp_path / file_name).write_bytes(
                content + added.encode() if file_name == name else content
            )
    with pytest.raises(DataError, match=problem):
        load_csv_folder(spark, str(tmp_path))


def test_header_only_files_yield_no_rows(spark, tmp_path):
    loaded_df = load_csv_folder(spark, write_delivery(tmp_path, [], []))
    assert (
        loaded_df.columns == ["split", "record_no", "id", *SPEC.raw, LABEL]
        and loaded_df.count() == 0
    )
