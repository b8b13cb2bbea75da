"""Spark session helpers: shared scratch storage, checkpointing and concurrent actions."""

from __future__ import annotations

import json
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any, TypeVar

from pyspark import RDD, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from gapfold.errors import SettingsError

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_ACTIONS = 8

# Performance tuning only; the jobs run on any session.
SESSION_SETTINGS = {
    # Folds reuse the same generated code, so enlarge the codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a call site for every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}

_temp_tables: ContextVar[list[tuple[SparkSession, str]]] = ContextVar("working_tables")


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with :data:`SESSION_SETTINGS`, overridden or extended by ``settings``."""
    return (
        SparkSession.builder.appName("gapfold")
        .config(map=SESSION_SETTINGS | dict(settings or {}))
        .getOrCreate()
    )


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session falls back to a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise SettingsError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="gapfold-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_dir(spark: SparkSession) -> str:
    """Return a new, unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/gapfold-{spark.sparkContext.applicationId}/{uuid.uuid4().hex}"


def new_temp_dir(spark: SparkSession) -> str:
    """Return a :func:`new_scratch_dir` path that :func:`releasing_tables` deletes along with the temporary tables."""
    path = new_scratch_dir(spark)
    _temp_tables.get([]).append((spark, path))
    return path


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if given, otherwise a new path under the shared directory."""
    return str(output_dir).rstrip("/") if output_dir else new_scratch_dir(spark)


def checkpoint_df(frame: DataFrame) -> DataFrame:
    """Checkpoint an aggregated DataFrame to shared storage so it is computed once and survives executor loss."""
    get_shared_dir(frame.sparkSession)
    checkpointed_df = frame.checkpoint()
    checkpoint_file = (
        checkpointed_df._jdf.queryExecution().analyzed().rdd().getCheckpointFile()
    )
    if checkpoint_file.isDefined():
        _temp_tables.get([]).append((frame.sparkSession, checkpoint_file.get()))
    return checkpointed_df


def materialized(frame: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Materialize row-level data as Parquet on shared storage, enabling column and partition pruning on read."""
    spark = frame.sparkSession
    path = new_scratch_dir(spark)
    frame.write.partitionBy(*partition_by).parquet(path)
    _temp_tables.get([]).append((spark, path))
    stored_df = spark.read.schema(frame.schema).parquet(path)
    return stored_df.select(*frame.columns) if partition_by else stored_df


def _delete_path(spark: SparkSession, path: str) -> None:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
        hadoop_path, True
    )


@contextmanager
def releasing_tables() -> Iterator[None]:
    """Delete the temporary tables created within a block or decorated function when it exits.

    This covers the results of :func:`materialized` and :func:`checkpoint_df`, including those created in actions run
    by :func:`map_concurrently`. Published outputs and tables created earlier are never deleted.
    """
    created_tables: list[tuple[SparkSession, str]] = []
    token = _temp_tables.set(created_tables)
    try:
        yield
    finally:
        _temp_tables.reset(token)
        for spark, path in created_tables:
            _delete_path(spark, path)


def release_checkpoint(spark: SparkSession, rdd: RDD) -> None:
    """Delete the checkpoint files written for ``rdd`` in this session, if any."""
    if path := rdd.getCheckpointFile():
        _delete_path(spark, path)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, preferring the AQE initial partition count if set."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def spread(frame: DataFrame, *keys: str) -> DataFrame:
    """Repartition ``frame`` to the shuffle partition count, to parallelize a later step that multiplies its rows."""
    return frame.repartition(get_shuffle_partitions(frame.sparkSession), *keys)


def create_literal_df(
    spark: SparkSession, schema: str, records: Iterable[Mapping] = ()
) -> DataFrame:
    """Create a small DataFrame from records and a DDL schema. Extra keys are dropped; missing keys become null.

    Unlike ``createDataFrame``, this needs no Python workers.
    """
    struct_type = StructType.fromDDL(schema)
    records_json = json.dumps(
        [{name: record.get(name) for name in struct_type.names} for record in records]
    )
    return spark.range(1, numPartitions=1).select(
        F.inline(F.from_json(F.lit(records_json), ArrayType(struct_type)))
    )


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one independent Spark action per item concurrently and return the results in input order.

    Iterative fits leave executors idle between their short jobs, so running several improves cluster utilization.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results."""
    return map_concurrently(spark, lambda action: action(), actions)
