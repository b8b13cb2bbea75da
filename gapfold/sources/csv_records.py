"""Parallel record reader for CSV files whose quoted fields may span multiple lines.

Spark's CSV source supports such fields (``multiLine``), but then reads each file in a single task. This module reads
files as splittable text instead. Every quote opens a field, closes one, or is half of an escaped pair, so a line starts
a record if and only if an even number of quotes precedes it. Each input split numbers its records for both possible
starting parities, and a prefix sum over the splits determines which one applies.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gapfold.errors import DataError
from gapfold.operators.lookups import join_lookup
from gapfold.operators.reshape import summarize, union_with_source, with_sql
from gapfold.operators.validation import require_empty
from gapfold.runtime import materialized
from gapfold.sources import files

# Larger records are assumed to be text between two stray quotes, and are rejected before their lines are merged.
MAX_RECORD_BYTES = 64 << 20

_SPLIT_KEY = ["file_name", "part", "split_start"]
_RECORD_KEY = ["file_name", "line_no"]


def _read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text lines, splitting on LF only so that carriage returns inside fields are preserved."""
    return spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_name").alias("part"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.monotonically_increasing_id().alias("serial"),
        F.col("value").alias("text"),
        F.expr(
            """(octet_length(value) - octet_length(replace(value, '"'))) % 2"""
        ).alias("flips"),
    )


def _add_quote_parity(lines: DataFrame) -> DataFrame:
    """Add the ``parity`` of preceding quotes within each split, and running counts of non-blank lines per parity."""
    running_window = (
        Window.partitionBy(*_SPLIT_KEY)
        .orderBy("serial")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    parity = (F.sum("flips").over(running_window) - F.col("flips")) % 2
    parity_df = lines.withColumns(
        {"parity": parity, "blank": F.col("text").isin("", "\r")}
    )
    count_exprs = {
        "n_even": "count_if(parity = 0 AND NOT blank)",
        "n_odd": "count_if(parity = 1 AND NOT blank)",
    }
    return parity_df.withColumns(
        {name: F.expr(expr).over(running_window) for name, expr in count_exprs.items()}
    )


def _compute_split_offsets(lines: DataFrame) -> DataFrame:
    """Return each split's ``flips``, whether it starts ``inside`` a quoted field, and record offset (``before``)."""
    preceding_window = (
        Window.partitionBy("file_name")
        .orderBy(*_SPLIT_KEY[1:])
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    splits_df = summarize(
        lines, _SPLIT_KEY, flips="sum(flips)", n_even="max(n_even)", n_odd="max(n_odd)"
    )
    splits_df = splits_df.withColumn(
        "inside", F.zeroifnull(F.sum("flips").over(preceding_window)) % 2
    )
    n_record_starts = F.expr("IF(inside = 0, n_even, n_odd)")
    return splits_df.select(
        *_SPLIT_KEY,
        "flips",
        "inside",
        F.zeroifnull(F.sum(n_record_starts).over(preceding_window)).alias("before"),
    )


def read_records(spark: SparkSession, folder: str, names: Sequence[str]) -> DataFrame:
    """Read the named files in ``folder`` as one row per CSV record: ``file_name``, ``line_no`` and ``line_text``.

    The header is record 1, and blank lines between records are skipped. A file may also be a directory of part files,
    read in name order. Records end in LF or CRLF. Raises DataError if a file is missing, a quote is never closed,
    or a multiline record exceeds :data:`MAX_RECORD_BYTES`.
    """
    if missing_files := [
        name for name in names if not files.exists(spark, f"{folder}/{name}")
    ]:
        raise DataError(f"{folder} lacks {missing_files}")
    lines = union_with_source(
        {name: _read_lines(spark, f"{folder}/{name}") for name in names}, "file_name"
    )
    lines = materialized(_add_quote_parity(lines))
    splits_df = materialized(_compute_split_offsets(lines))
    unclosed_quotes_df = summarize(splits_df, ["file_name"], flips="sum(flips)").filter(
        "flips % 2 = 1"
    )
    require_empty(unclosed_quotes_df.select("file_name"), "a quote is never closed")

    record_exprs = {
        "line_no": "before + IF(inside = 0, n_even, n_odd)",
        "alone": "parity = inside AND flips = 0",
    }
    numbered_df = with_sql(
        join_lookup(lines, splits_df.drop("flips"), _SPLIT_KEY), record_exprs
    )
    fragments_df = numbered_df.filter("NOT alone")
    record_sizes_df = summarize(
        fragments_df, _RECORD_KEY, n_bytes="sum(octet_length(text) + 1)"
    )
    require_empty(
        record_sizes_df.filter(F.col("n_bytes") > MAX_RECORD_BYTES),
        "a record is too long; look for a stray quote",
    )
    sorted_lines_expr = (
        "sort_array(collect_list(struct(part, split_start, serial, text))).text"
    )
    multiline_df = summarize(
        fragments_df, _RECORD_KEY, text=f"array_join({sorted_lines_expr}, '\\n')"
    )
    records_df = (
        numbered_df.filter("alone AND NOT blank")
        .select(*_RECORD_KEY, "text")
        .union(multiline_df)
    )
    return records_df.select(
        *_RECORD_KEY, F.regexp_replace("text", r"\r\z", "").alias("line_text")
    )
