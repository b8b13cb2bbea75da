"""Parsing and validation of deliveries: untrusted external sets of train, test and template CSV files.

Files are represented as one row per text line (``delivery_id``, ``file_name``, ``line_no``,
``line_text``), so a single job can validate any number of deliveries of any size.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gapfold.functions import sql
from gapfold.functions.cells import (
    unquote_cell,
    parse_integer,
    parse_number,
    split_csv_line,
    null_if_missing,
)
from gapfold.functions.numeric import failed_checks
from gapfold.operators.fingerprints import fingerprint_agg
from gapfold.operators.lookups import join_lookup
from gapfold.operators.ordering import with_line_position
from gapfold.operators.reshape import explode_values, summarize, with_sql
from gapfold.runtime import create_literal_df, materialized
from gapfold.sources import files
from gapfold.spec import TableSpec

TRAIN_FILE = "train.csv"
TEST_FILE = "test.csv"
TEMPLATE_FILE = "sample_submission.csv"

ERROR_COUNT_COLUMNS = (
    "n_malformed",
    "n_missing_ids",
    "n_duplicate_ids",
    "n_bad_labels",
    "n_infinite",
)

_FILE_KEY = ["delivery_id", "file_name"]


def get_file_columns(spec: TableSpec) -> dict[str, list[str]]:
    """Return the expected columns of each required file."""
    return {
        TRAIN_FILE: ["id", *spec.raw, spec.label],
        TEST_FILE: ["id", *spec.raw],
        TEMPLATE_FILE: ["id", spec.label],
    }


def read_delivery_folders(spark: SparkSession, folders: Mapping[int, str]) -> DataFrame:
    """Read the CSV files in each delivery's folder as numbered lines.

    All folders are read in one scan, and a large file spans multiple input splits. Lines are numbered within
    their split, then offset by the line counts of the preceding splits.
    """
    records = [
        {"delivery_id": int(key), "folder": files.get_qualified_uri(spark, folder)}
        for key, folder in folders.items()
    ]
    scheme_pattern = "^[^:]*:/+"
    folder_lookup = create_literal_df(
        spark, "delivery_id bigint, folder string", records
    )
    raw_lines = spark.read.text(
        sorted(set(folders.values())), pathGlobFilter="*.csv", recursiveFileLookup=True
    ).select(
        F.regexp_replace("_metadata.file_path", f"{scheme_pattern}|/[^/]*$", "").alias(
            "folder"
        ),
        F.col("_metadata.file_name"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.monotonically_increasing_id().alias("serial"),
        F.col("value").alias("line_text"),
    )
    folder_lookup = folder_lookup.withColumn(
        "folder", F.regexp_replace("folder", scheme_pattern, "")
    )
    lines = materialized(
        join_lookup(raw_lines, folder_lookup, ["folder"]).drop("folder")
    )
    split_key = [*_FILE_KEY, "split_start"]
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy(*_FILE_KEY).orderBy("split_start")
    )
    offsets = (
        lines.groupBy(*split_key)
        .agg(F.count("*").alias("lines"), F.max("serial").alias("last"))
        .select(*split_key, (cumulative_lines - F.col("last")).alias("shift"))
    )
    return lines.join(offsets, split_key).select(
        *_FILE_KEY, (F.col("serial") + F.col("shift")).alias("line_no"), "line_text"
    )


def _filter_data_lines(lines: DataFrame, *file_names: str) -> DataFrame:
    return lines.filter(
        F.col("file_name").isin(*file_names)
        & (F.col("line_no") > 1)
        & (F.col("line_text") != "")
    )


def _case_by_file_name(values: Mapping[str, str | int]) -> str:
    cases = " ".join(
        f"WHEN {sql.literal(name)} THEN {sql.literal(value)}"
        for name, value in values.items()
    )
    return f"CASE file_name {cases} END"


def parse_rows(lines: DataFrame, spec: TableSpec) -> DataFrame:
    """Parse the data lines of the required files into typed columns. Columns that a file lacks are null.

    A line is ``malformed`` if its cell count is wrong or a cell cannot be parsed as its column's type.
    """
    file_columns = get_file_columns(spec)
    parsers = {
        "id": parse_integer,
        **dict.fromkeys([*spec.numeric, spec.label], parse_number),
    }
    column_names = file_columns[TRAIN_FILE]
    cell_indexes = {
        name: _case_by_file_name(
            {
                file: columns.index(name)
                for file, columns in file_columns.items()
                if name in columns
            }
        )
        for name in column_names
    }
    count_mismatch = f"size(cells) != {_case_by_file_name({file: len(columns) for file, columns in file_columns.items()})}"
    type_mismatches = [
        f"({name} IS NOT NULL AND _typed_{name} IS NULL)" for name in parsers
    ]
    steps = [
        {"cells": split_csv_line("line_text")},
        {name: f"get(cells, {index})" for name, index in cell_indexes.items()},
        {name: unquote_cell(name) for name in column_names},
        {name: null_if_missing(name) for name in column_names}
        | {"line_no": sql.with_split_codegen("line_no")},
        {f"_typed_{name}": parse(name) for name, parse in parsers.items()},
        {"malformed": " OR ".join([count_mismatch, *type_mismatches])}
        | {name: f"_typed_{name}" for name in parsers},
    ]
    return reduce(with_sql, steps, _filter_data_lines(lines, *file_columns)).selectExpr(
        *_FILE_KEY, "line_no", "malformed", *column_names
    )


def _find_first_id_mismatch(ids: DataFrame) -> DataFrame:
    """Return the first 1-based position where test and template ids differ, per delivery; no row if they match."""
    is_test = F.col("file_name") == TEST_FILE
    unmatched = (
        with_line_position(
            ids.select(*_FILE_KEY, "line_no", "id"), "position", _FILE_KEY, "line_no"
        )
        .groupBy("delivery_id", "position", "id")
        .agg((F.bool_or(is_test) & F.bool_or(~is_test)).alias("matched"))
        .filter(~F.col("matched"))
    )
    return unmatched.groupBy("delivery_id").agg(
        (F.min("position") + 1).alias("first_difference")
    )


def validate(lines: DataFrame, rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Return one row per delivery and required file with its header check, error counts, fingerprint and status.

    ``rows`` is the materialized result of :func:`parse_rows`. Counts are null for a file that is missing or
    has the wrong header. ``faults`` lists a file's failed checks, and a delivery is ``accepted`` if
    all of its files pass.
    """
    headers = {
        file: ",".join(columns) for file, columns in get_file_columns(spec).items()
    }
    is_header = F.expr(f"line_no = 1 AND line_text <=> {_case_by_file_name(headers)}")
    file_summaries = lines.groupBy(*_FILE_KEY).agg(
        F.bool_or(is_header).alias("header_ok"),
        fingerprint_agg(lines, ["line_no", "line_text"]).alias("fingerprint"),
    )

    has_invalid_label = (
        f"file_name = '{TRAIN_FILE}' AND ({spec.label} IN (0, 1)) IS NOT TRUE"
    )
    count_exprs = {
        "n_rows": "count(*)",
        "n_malformed": "count_if(malformed)",
        "n_missing_ids": "count_if(NOT malformed AND id IS NULL)",
        "n_bad_labels": f"count_if(NOT malformed AND {has_invalid_label})",
        "n_infinite": f"count_if(NOT malformed AND ({' OR '.join(map(sql.is_infinite, spec.numeric))}))",
    }
    id_counts = summarize(
        with_sql(rows, {"sound_id": "IF(malformed, NULL, id)"}),
        [*_FILE_KEY, "sound_id"],
        **count_exprs,
    )
    sum_exprs = {name: f"sum({name})" for name in count_exprs}
    file_counts = summarize(
        id_counts,
        _FILE_KEY,
        n_duplicate_ids="sum(IF(sound_id IS NULL, 0, n_rows - 1))",
        **sum_exprs,
    )

    header_ok = F.col("header_ok")
    checks = {
        "header": header_ok,
        **{
            name.removeprefix("n_"): F.zeroifnull(name) == 0
            for name in ERROR_COUNT_COLUMNS
        },
        "id_order": (F.col("file_name") != TEMPLATE_FILE)
        | F.isnull("first_difference"),
    }
    return (
        explode_values(lines.select("delivery_id").distinct(), "file_name", headers)
        .join(file_summaries, _FILE_KEY, "left")
        .join(file_counts, _FILE_KEY, "left")
        .join(
            _find_first_id_mismatch(rows.filter(F.col("file_name") != TRAIN_FILE)),
            "delivery_id",
            "left",
        )
        .fillna({"header_ok": False})
        .withColumns(
            {
                name: F.when(header_ok, F.zeroifnull(name))
                for name in ("n_rows", *ERROR_COUNT_COLUMNS)
            }
        )
        .withColumn("faults", failed_checks(checks))
        .withColumn(
            "accepted",
            F.bool_and(F.size("faults") == 0).over(Window.partitionBy("delivery_id")),
        )
        .select(
            *_FILE_KEY,
            "header_ok",
            "n_rows",
            *ERROR_COUNT_COLUMNS,
            "accepted",
            "faults",
            "fingerprint",
        )
    )


def get_invalid_files(report: DataFrame) -> DataFrame:
    """Return the rows of a :func:`validate` report that caused their delivery to be rejected."""
    return report.filter(F.size("faults") > 0).drop("accepted")


def compare_id_order(lines: DataFrame) -> DataFrame:
    """Check that each delivery's template lists the test ids in the same order, comparing them as strings."""
    ids = _filter_data_lines(lines, TEST_FILE, TEMPLATE_FILE).withColumn(
        "id", F.substring_index("line_text", ",", 1)
    )
    is_test = F.col("file_name") == TEST_FILE
    n_test = F.col("n_test")
    n_template = F.col("n_template")
    id_stats = (
        ids.groupBy("delivery_id", "id")
        .agg(
            F.count_if(is_test).alias("n_test"),
            F.count_if(~is_test).alias("n_template"),
        )
        .groupBy("delivery_id")
        .agg(
            F.bool_or(F.greatest(n_test, n_template) > 1).alias("repeats"),
            F.bool_or(F.least(n_test, n_template) == 0).alias("one_sided"),
            F.sum(n_test).alias("n_test"),
            F.sum(n_template).alias("n_template"),
        )
    )
    status = (
        F.when(F.least(n_test, n_template) == 0, "absent")
        .when(F.col("repeats"), "duplicate_ids")
        .when(n_test != n_template, "row_count")
        .when(F.col("one_sided"), "id_set")
        .when(F.isnotnull("first_difference"), "id_order")
        .otherwise("ok")
    )
    return (
        lines.select("delivery_id")
        .distinct()
        .join(id_stats, "delivery_id", "left")
        .join(_find_first_id_mismatch(ids), "delivery_id", "left")
        .fillna(0, ["n_test", "n_template"])
        .select(
            "delivery_id",
            n_test,
            n_template,
            status.alias("verdict"),
            "first_difference",
        )
    )
