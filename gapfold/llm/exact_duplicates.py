"""Exact duplicate detection using most-significant-digit (MSD) radix partitioning of the text bytes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapfold.errors import SettingsError
from gapfold.functions import sql
from gapfold.llm.frames import (
    salted_join,
    keeping_only_result,
    materialize_with_row_ids,
    text_bytes,
    unwrap_rows,
)
from gapfold.operators.reshape import summarize, union_all

# Texts with a common prefix are likely to keep matching, so the radix digit widens by this factor on each pass.
PREFIX_GROWTH_FACTOR = 8
MAX_PREFIX_BYTES = 1 << 20


def _split_buckets_by_prefix(df: DataFrame, width: int, may_end: bool) -> DataFrame:
    """Split each ``bucket`` by the next ``width`` bytes of ``rest``. Both columns are set to null for resolved rows."""
    group_keys = ["bucket", "digit"]
    with_digit = df.withColumns(
        {
            "digit": F.substring("rest", 1, width),
            "rest": F.expr(f"substring(rest, {width + 1})"),
        }
    )
    bucket_stats = summarize(
        with_digit,
        group_keys,
        n_rows="count(*)",
        last_row="max(struct(doc_id, row_no))",
    )
    multi_row_buckets = materialize_with_row_ids(
        bucket_stats.filter("n_rows > 1"), "next_bucket"
    )
    is_resolved = f"n_rows IS NULL OR ({may_end} AND length(digit) < {width})"
    bucketed = salted_join(
        with_digit,
        multi_row_buckets,
        group_keys,
        "left",
        spread_by="row_no",
        sizes=multi_row_buckets,
    ).selectExpr(
        "row",
        "doc_id",
        "IF(n_rows IS NULL, doc_id, last_row.doc_id) AS keep_id",
        "coalesce(n_rows, 1) AS group_size",
        "n_rows IS NULL OR row_no = last_row.row_no AS kept",
        f"IF({is_resolved}, NULL, next_bucket) AS bucket",
        f"IF({is_resolved}, NULL, rest) AS rest",
    )
    return materialize_with_row_ids(bucketed, "row_no")


@keeping_only_result
def exact_duplicate_groups(docs: DataFrame, first_digit_bytes: int = 256) -> DataFrame:
    """Group identical texts, returning ``docs`` without ``text`` and with ``keep_id``, ``group_size`` and ``kept``.

    All rows start in one bucket, and each pass splits the buckets by the next bytes of the text. A row is resolved
    once it is the only row in its bucket or the bucket's texts are exhausted; only the unread bytes of unresolved
    rows carry over to the next pass. Texts are compared byte by byte, so hash collisions cannot affect the result.
    The number of passes is logarithmic in the longest common prefix up to one megabyte, plus one per megabyte beyond.

    Exactly one row per group is ``kept``: one with the largest ``doc_id``, which is the group's ``keep_id``.
    Null text is treated as empty, and a null id sorts before all others. Repeated rows are counted separately. Other
    columns pass through unless an output column has the same name. Empty input produces no rows.
    """
    if first_digit_bytes < 1:
        raise SettingsError("a digit has at least one byte")
    passthrough_columns = [
        sql.quoted(name) for name in docs.columns if name.lower() != "text"
    ]
    pending = docs.select(
        F.struct(*passthrough_columns).alias("row"),
        "doc_id",
        F.xxhash64("doc_id", F.octet_length("text")).alias("row_no"),
        F.lit(0).cast("bigint").alias("bucket"),
        text_bytes().alias("rest"),
    )
    resolved_dfs, width = [], first_digit_bytes
    while not resolved_dfs or not pending.isEmpty():
        # Repeated rows only get unique ids when the first pass is materialized, so no group may be finalized before then.
        bucketed = _split_buckets_by_prefix(pending, width, may_end=bool(resolved_dfs))
        resolved_dfs.append(bucketed.filter("bucket IS NULL"))
        pending = bucketed.filter("bucket IS NOT NULL").select(
            "row", "doc_id", "row_no", "bucket", "rest"
        )
        width = min(width * PREFIX_GROWTH_FACTOR, MAX_PREFIX_BYTES)
    return unwrap_rows(
        union_all(resolved_dfs),
        **{name: F.col(name) for name in ("keep_id", "group_size", "kept")},
    )
