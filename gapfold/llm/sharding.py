"""Split rows into contiguous shards of near-equal size using global prefix sums and only built-in Spark functions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gapfold.errors import SettingsError
from gapfold.llm.frames import stored, text_bytes, unwrap_rows, wrap_rows
from gapfold.operators.reshape import summarize
from gapfold.runtime import create_literal_df, get_shuffle_partitions


def record_size() -> Column:
    """Return the UTF-8 byte length of ``text`` (zero if null), plus one for the separator."""
    return F.length(text_bytes()).cast("bigint") + 1


def _partition_offsets(partitioned_df: DataFrame) -> tuple[DataFrame, int]:
    """Return the byte and row offsets of each ``part``, one row per shuffle partition, and the total byte count."""
    totals_df = summarize(
        partitioned_df, ["part"], n_bytes="sum(size)", n_rows="count(*)"
    )
    offsets, n_bytes, n_rows = [], 0, 0
    for partition in sorted(totals_df.collect()):
        offsets.append(
            {"part": partition.part, "bytes_before": n_bytes, "rows_before": n_rows}
        )
        n_bytes = n_bytes + partition.n_bytes
        n_rows = n_rows + partition.n_rows
    return (
        create_literal_df(
            partitioned_df.sparkSession,
            "part int, bytes_before bigint, rows_before bigint",
            offsets,
        ),
        n_bytes,
    )


def assign_shards(
    docs_df: DataFrame,
    n_shards: int,
    order: Sequence[str] = ("doc_id",),
    size: Column | None = None,
) -> DataFrame:
    """Add ``size``, a zero-based ``shard`` and ``slot``, the row's consecutive index within its shard.

    Rows are sorted by ``order``, and their cumulative size is split into ``n_shards`` equal ranges. Each row is
    assigned to the shard containing its midpoint, so a shard's size differs from the mean by at most the largest row
    size. A row's offset is the total of the preceding range partitions plus a running sum within its own, so no task
    has to hold a whole shard. ``size`` must be a positive integer and defaults to :func:`record_size`.

    Nulls sort first, ties are broken by size, and duplicate rows each get their own slot. Some shards may be empty if
    there are few rows or one very large row. Other columns are preserved unless an output column has the same name.
    Empty input gives empty output.
    """
    if n_shards < 1:
        raise SettingsError("there must be at least one shard")
    wrapped_df = wrap_rows(
        docs_df,
        key=F.struct(*order),
        size=(record_size() if size is None else size).cast("bigint"),
    )
    partitioned_df = wrapped_df.repartitionByRange(
        get_shuffle_partitions(docs_df.sparkSession), "key", "size"
    )
    partitioned_df = stored(partitioned_df.withColumn("part", F.spark_partition_id()))
    offsets_df, n_bytes = _partition_offsets(partitioned_df)

    running_window = (
        Window.partitionBy("part")
        .orderBy("key", "size")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    sharded_df = (
        partitioned_df.join(F.broadcast(offsets_df), "part")
        .withColumns(
            {
                "byte_end": F.col("bytes_before") + F.sum("size").over(running_window),
                "position": F.col("rows_before") + F.count("*").over(running_window),
            }
        )
        .withColumn(
            "twice_middle",
            (2 * F.col("byte_end") - F.col("size")).cast("decimal(20, 0)"),
        )
        .withColumn(
            "shard", F.expr(f"int(twice_middle * {n_shards} DIV {2 * max(n_bytes, 1)})")
        )
    )
    shard_starts_df = summarize(sharded_df, ["shard"], first_position="min(position)")
    slot = F.col("position") - F.col("first_position")
    return unwrap_rows(
        sharded_df.join(F.broadcast(shard_starts_df), "shard"),
        size=F.col("size"),
        shard=F.col("shard"),
        slot=slot,
    )


def write_shards(sharded_df: DataFrame, output_dir: str) -> None:
    """Write the output of :func:`assign_shards` to a new ``output_dir``, with one ``shard=N`` partition per shard.

    A large shard spans several Parquet files, each sorted by ``slot``.
    """
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        output_dir
    )
