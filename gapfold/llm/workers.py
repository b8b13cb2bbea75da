"""Executor setup for Python tasks: ship this package and limit the Arrow batch size."""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from gapfold.workers import ship_package

# Processing a text batch uses a few dozen times its size in memory, so Spark's default of 64 MB is too large.
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = "4m"

Tool = TypeVar("Tool")


def configure_executors(spark: SparkSession) -> None:
    """Ship the package to the executors once, and limit the Arrow batch size unless the session already does."""
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)
    ship_package(spark)


@lru_cache(maxsize=1)
def kept_in_worker(make: Callable[[str], Tool], definition: str) -> Tool:
    """Return ``make(definition)``, cached across tasks until the worker runs a UDF from :func:`make_arrow_udf`."""
    return make(definition)


def make_arrow_udf(
    spark: SparkSession, func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create a vectorized UDF that calls ``func`` on batches of rows as Arrow arrays."""
    configure_executors(spark)

    def wrapper(*arrays):
        kept_in_worker.cache_clear()
        return func(*arrays)

    udf = F.arrow_udf(wrapper, return_type)
    # Prevent predicate pushdown of filters on the result, which would evaluate the UDF twice.
    return udf.asNondeterministic()
