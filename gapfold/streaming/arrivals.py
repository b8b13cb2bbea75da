"""Streaming Parquet file sources and restart-safe sinks."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from gapfold.sources.versions import Output, Version

# Builds the next version's tables from a micro-batch and the previous version, if any.
BatchUpdateFn = Callable[[DataFrame, Version | None], Mapping[str, DataFrame]]


def read_file_stream(
    spark: SparkSession,
    input_dir: str,
    schema: StructType | str,
    files_per_batch: int = 1000,
) -> DataFrame:
    """Stream Parquet files from a directory and its subdirectories using an explicit schema."""
    reader = spark.readStream.schema(schema).options(
        maxFilesPerTrigger=files_per_batch, recursiveFileLookup=True
    )
    return reader.parquet(input_dir)


def replay_as_stream(df: DataFrame, staging: Output, n_batches: int = 3) -> DataFrame:
    """Replay a stored table's rows, unchanged, as several micro-batches for a backfill.

    The table is staged only once, so a restarted job sees the same files and does not reprocess them.
    """
    version = staging.latest()
    if version is None:
        version = staging.draft()
        version.write(
            "files",
            df.withColumn("part", F.pmod(F.hash(*df.columns), F.lit(n_batches))),
            ["part"],
        )
        version.commit()
    files_per_batch = max(
        1, math.ceil(len(version.read("files").inputFiles()) / n_batches)
    )
    return read_file_stream(
        df.sparkSession, f"{version.path}/files", df.schema, files_per_batch
    )


def _run_available_now(writer: DataStreamWriter, output_dir: str) -> None:
    writer.option("checkpointLocation", f"{output_dir}/checkpoint").trigger(
        availableNow=True
    ).start().awaitTermination()


def append_to_table(stream_df: DataFrame, output_dir: str) -> DataFrame:
    """Append all available rows to a Parquet table, exactly once across restarts, and return the table."""
    path = f"{output_dir}/rows"
    _run_available_now(
        stream_df.writeStream.format("parquet").option("path", path), output_dir
    )
    return stream_df.sparkSession.read.schema(stream_df.schema).parquet(path)


def publish_each_batch(
    stream_df: DataFrame, output: Output, update_fn: BatchUpdateFn
) -> Version | None:
    """Publish one version of ``output`` per available micro-batch and return the latest version.

    Spark replays the last micro-batch after a crash. Each version records its batch ID, so a
    batch that was published before the crash is not applied twice.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        previous = output.latest()
        if previous is None or previous.manifest["batch"] < batch_id:
            output.publish(update_fn(batch_df, previous), batch=batch_id)

    _run_available_now(stream_df.writeStream.foreachBatch(process_batch), output.folder)
    return output.latest()
