"""Storage for fold predictions, where a fold's latest write fully replaces its earlier writes."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapfold.functions.numeric import is_finite
from gapfold.operators.lookups import LookupTable, join_lookup
from gapfold.operators.new_rows import find_new_rows
from gapfold.operators.predictions import FOLD_KEY, WRITE_KEY, get_latest_writes
from gapfold.operators.reshape import summarize, union_all
from gapfold.runtime import create_literal_df, get_shuffle_partitions
from gapfold.sources.versions import Output

# Target rows per task. A load that touches more rows than this (incoming plus stored) is shuffled in packed batches.
ROWS_PER_TASK = 1 << 20
# Hash buckets per ROWS_PER_TASK rows of a fold. Using several buckets per task reduces skew.
SLICES_PER_TASK = 16

_ROW_KEY = ["write_no", "id", "split"]
_WRITE_SCHEMA = "run_id string, random_state int, fold int, written_at timestamp"
_ROW_SCHEMA = f"{_WRITE_SCHEMA}, split string, id bigint, prediction double"
_INDEX_SCHEMA = f"""
    {_WRITE_SCHEMA}, split string, n bigint, n_finite bigint, finite_sum double, location string
"""


def split_row_count(split: str) -> Column:
    """Return an aggregate over the index that counts the rows of one split."""
    return F.sum(F.when(F.col("split") == split, F.col("n")).otherwise(0))


def not_finite() -> Column:
    """Return an aggregate over the index that counts NaN and infinite predictions."""
    return F.sum(F.col("n") - F.col("n_finite"))


def finite_mean(condition: Column | bool = True) -> Column:
    """Return an aggregate over the index that averages the finite predictions; null if there are none."""
    return F.try_divide(
        *[
            F.sum(F.when(F.lit(condition), F.col(name)))
            for name in ("finite_sum", "n_finite")
        ]
    )


def _get_latest_writes(predictions: DataFrame, index: DataFrame) -> DataFrame:
    """Return each fold's latest write, whether stored or incoming.

    ``arriving`` flags writes with incoming rows, and ``n`` is an upper bound on the row count. ``write_no`` is a
    compact surrogate key for shuffling and sorting that increases with the fold key.
    """
    incoming_writes = get_latest_writes(predictions, n="count(*)").withColumn(
        "arriving_at", F.col("written_at")
    )
    latest_writes = summarize(
        union_all([incoming_writes, index.select(*WRITE_KEY, "n")]),
        FOLD_KEY,
        written_at="max(written_at)",
        arriving="max(arriving_at) <=> max(written_at)",
        n="sum(n)",
    )
    return latest_writes.orderBy(*FOLD_KEY).withColumn(
        "write_no", F.monotonically_increasing_id()
    )


def _added_in_ranges(
    incoming: DataFrame, stored: DataFrame | None, writes: LookupTable
) -> DataFrame:
    new_rows = incoming.select(*_ROW_KEY, "prediction").dropDuplicates(_ROW_KEY)
    if stored is not None:
        new_rows = new_rows.join(
            stored.select(*_ROW_KEY).hint("merge"), _ROW_KEY, "left_anti"
        )
    partitioned = writes.onto(new_rows, ["write_no"]).repartitionByRange(
        "write_no", "id"
    )
    return partitioned.sortWithinPartitions("write_no", "id").drop(
        "write_no", "arriving", "n"
    )


def _partition_new_rows(
    incoming: DataFrame, stored: DataFrame | None, writes: LookupTable, n_tasks: int
) -> DataFrame:
    """Return the new rows, hash-bucketed by fold size to avoid a sampling pass. A small fold stays in one task."""
    n_buckets = f"ceil(n * {SLICES_PER_TASK}D / {ROWS_PER_TASK})"
    bucket = F.expr(f"hash(write_no, pmod(xxhash64(id), {n_buckets}))").alias("bucket")
    incoming = incoming.select(*_ROW_KEY, bucket, "prediction")
    stored = stored and stored.select(*_ROW_KEY, bucket)
    new_rows = find_new_rows(
        incoming,
        stored,
        _ROW_KEY,
        "bucket",
        max(n_tasks, get_shuffle_partitions(incoming.sparkSession)),
    )
    return writes.onto(new_rows, ["write_no"]).drop("write_no", "arriving", "n")


class FoldStore:
    """Incremental store: each load appends one folder of new rows and a new index of every fold's current write.

    Rows are clustered by fold and id, and the index lists each fold's files so readers can skip the rest.
    A large fold spans many files, while thousands of small folds share one. Replacing a fold writes only its own rows.
    """

    def __init__(self, output: Output):
        self.spark = output.spark
        self._output = output

    def index(self) -> DataFrame:
        """Return row counts and sums for the current writes, per split and data file (``location``)."""
        version = self._output.latest()
        return (
            version.read("index")
            if version
            else create_literal_df(self.spark, _INDEX_SCHEMA)
        )

    def _rows_at(self, entries: DataFrame) -> DataFrame:
        """Read all rows of the files referenced by the index ``entries``, including superseded rows."""
        locations = [
            row.location for row in entries.select("location").distinct().collect()
        ]
        if not locations:
            return create_literal_df(self.spark, _ROW_SCHEMA)
        return self.spark.read.schema(_ROW_SCHEMA).parquet(
            *[f"{self._output.folder}/{location}" for location in locations]
        )

    def read(self, folds: Column | str = "true") -> DataFrame:
        """Read the current rows of the folds matching a predicate on run, seed or fold; all folds by default."""
        entries = self.index().filter(folds)
        return join_lookup(
            self._rows_at(entries).filter(folds),
            entries.select(*WRITE_KEY),
            WRITE_KEY,
            "left_semi",
        )

    def _not_yet_stored(
        self, predictions: DataFrame, writes: LookupTable, index: DataFrame
    ) -> DataFrame:
        """Return the deduplicated, unstored rows of the current ``writes``, sorted by fold and id within partitions."""
        incoming = writes.onto(predictions, WRITE_KEY)
        stored = None
        if self._output.latest() is not None:
            candidate_rows = self._rows_at(
                index.join(writes.table.filter("arriving"), WRITE_KEY, "left_semi")
            )
            stored = writes.onto(candidate_rows, WRITE_KEY).filter("arriving")
        n_rows = writes.table.filter("arriving").agg(F.sum("n")).first()[0] or 0
        if n_rows > ROWS_PER_TASK:
            return _partition_new_rows(
                incoming, stored, writes, math.ceil(n_rows / ROWS_PER_TASK)
            )
        return _added_in_ranges(incoming, stored, writes)

    def load(self, predictions: DataFrame) -> None:
        """Load predictions in any order, ignoring superseded writes and rows that are already stored.

        Loading is idempotent, and a single write may span several loads.
        """
        index = self.index()
        version = self._output.draft()
        writes = LookupTable(_get_latest_writes(predictions, index))
        new_rows = version.write(
            "rows", self._not_yet_stored(predictions, writes, index)
        )
        finite_prediction = F.when(is_finite("prediction"), F.col("prediction"))
        new_entries = summarize(
            new_rows.withColumn(
                "location",
                F.concat(F.lit(f"{version.name}/rows/"), "_metadata.file_name"),
            ),
            [*WRITE_KEY, "split", "location"],
            n=F.count("*"),
            n_finite=F.count(finite_prediction),
            finite_sum=F.sum(finite_prediction),
        )
        version.write(
            "index",
            index.join(writes.table, WRITE_KEY, "left_semi").unionByName(new_entries),
        )
        version.commit()
