"""Deduplicate a large load and anti-join it against stored rows, using one shuffle of serialized Arrow tables."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapfold.operators.reshape import union_all
from gapfold.workers import rechunk_batches, ship_package

ROWS_PER_CHUNK = 1 << 20


def _deduplicate_by_key(rows: pa.Table, key: Sequence[str]) -> pa.Table:
    """Keep the first row per key, with ``_stored`` true if it is true for any row with that key."""
    indexed = rows.select([*key, "_stored"]).append_column(
        "_at", pa.array(np.arange(len(rows)))
    )
    groups = indexed.group_by(list(key), use_threads=False).aggregate(
        [("_at", "min"), ("_stored", "any")]
    )
    return (
        rows.drop_columns("_stored")
        .take(groups["_at_min"])
        .append_column("_stored", groups["_stored_any"])
    )


def _serialize_table(rows: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(
        sink, rows.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")
    ) as writer:
        writer.write_table(rows)
    return sink.getvalue().to_pybytes()


def find_new_rows(
    arriving: DataFrame,
    stored: DataFrame | None,
    key: Sequence[str],
    bucket: str,
    n_tasks: int,
) -> DataFrame:
    """Return one ``arriving`` row per ``key`` not in ``stored``. As in a join, keys containing nulls never match.

    The integer ``bucket`` column must be derived from the key and is dropped from the result. It assigns rows to one
    of ``n_tasks`` partitions, each of which is held in memory and returned sorted by key. Rows are deduplicated
    map-side before the shuffle.
    """
    chunk_size = ROWS_PER_CHUNK
    output_cols = arriving.drop(bucket).columns

    def serialize_by_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in rechunk_batches(batches, chunk_size):
            rows = _deduplicate_by_key(chunk.combine_chunks(), key)
            partition_ids = rows["_task"].to_numpy().astype(np.min_scalar_type(n_tasks))
            rows = (
                rows.drop_columns("_task")
                .take(partition_ids.argsort(kind="stable"))
                .combine_chunks()
            )
            unique_partition_ids, sizes = np.unique(partition_ids, return_counts=True)
            payloads = [
                _serialize_table(rows.slice(end - size, size))
                for size, end in zip(sizes, sizes.cumsum())
            ]
            yield pa.record_batch(
                {"task": unique_partition_ids.astype(np.int32), "parcel": payloads}
            )

    def extract_new_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = [
            pa.ipc.open_stream(payload.as_buffer()).read_all()
            for batch in batches
            for payload in batch["parcel"]
        ]
        if tables:
            rows = _deduplicate_by_key(
                pa.concat_tables(tables, promote_options="default").combine_chunks(),
                key,
            )
            new_rows = rows.filter(pc.invert(rows["_stored"])).select(output_cols)
            yield from new_rows.sort_by(
                [(name, "ascending") for name in key]
            ).to_batches(1 << 14)

    ship_package(arriving.sparkSession)
    input_dfs = [arriving.withColumn("_stored", F.lit(False))]
    if stored is not None:
        input_dfs.append(
            stored.dropna(subset=list(key)).withColumn("_stored", F.lit(True))
        )
    combined_df = union_all(
        df.withColumn("_task", F.pmod(bucket, F.lit(n_tasks))) for df in input_dfs
    )
    serialized_df = combined_df.select(*output_cols, "_stored", "_task").mapInArrow(
        serialize_by_partition, "task int, parcel binary"
    )
    return serialized_df.repartitionById(n_tasks, "task").mapInArrow(
        extract_new_rows, arriving.drop(bucket).schema.toNullable()
    )
