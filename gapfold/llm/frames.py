"""DataFrame utilities shared by the corpus operators."""

from __future__ import annotations

import functools
import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import copy_context
from typing import ParamSpec

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gapfold.runtime import materialized, releasing_tables, get_shuffle_partitions

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Keys with fewer rows than this do not benefit from salting.
MIN_ROWS_PER_SALT = 100

Arguments = ParamSpec("Arguments")


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    if spark.conf.get(SHUFFLE_CLEANUP_SETTING, None) is not None:
        yield
        return
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.unset(SHUFFLE_CLEANUP_SETTING)


def stored(frame: DataFrame) -> DataFrame:
    """Materialize ``frame`` as a new table in the shared directory and release its shuffle files immediately."""
    with _shuffle_cleanup_enabled(frame.sparkSession):
        return materialized(frame)


def keeping_only_result(
    operator: Callable[Arguments, DataFrame],
) -> Callable[Arguments, DataFrame]:
    """Decorate an operator to materialize its result and then delete the intermediate tables created by that call."""

    @functools.wraps(operator)
    def wrapper(*args: Arguments.args, **kwargs: Arguments.kwargs) -> DataFrame:
        caller_context = copy_context()
        with releasing_tables():
            return caller_context.run(stored, operator(*args, **kwargs))

    return wrapper


def materialize_with_row_ids(frame: DataFrame, name: str) -> DataFrame:
    """Materialize ``frame`` with a unique id per row. Materializing keeps the ids stable across task retries."""
    return stored(frame.withColumn(name, F.monotonically_increasing_id()))


def valid_utf8_text() -> Column:
    """Return the ``text`` column as valid UTF-8, treating null as empty."""
    return F.coalesce(F.make_valid_utf8("text"), F.lit(""))


def text_bytes() -> Column:
    """Return the ``text`` column as binary, treating null as empty."""
    return F.coalesce(F.col("text"), F.lit("")).cast("binary")


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even if ``func`` references it inside a lambda."""
    return F.transform(F.array(value), func)[0]


def wrap_rows(rows: DataFrame, **working_columns: Column) -> DataFrame:
    """Nest all columns in a ``row`` struct alongside ``working_columns`` to avoid column name collisions."""
    return rows.select(
        F.struct("*").alias("row"),
        *[value.alias(name) for name, value in working_columns.items()],
    )


def unwrap_rows(rows: DataFrame, **result_columns: Column) -> DataFrame:
    """Restore the columns nested by :func:`wrap_rows` and add ``result_columns``, replacing any with the same name."""
    columns = {
        name.lower(): F.col("row")[name].alias(name)
        for name in rows.schema["row"].dataType.names
    }
    return rows.select(
        *(
            columns
            | {name: value.alias(name) for name, value in result_columns.items()}
        ).values()
    )


def with_struct_fields(rows: DataFrame, result: Column) -> DataFrame:
    """Add the fields of the ``result`` struct to ``rows`` as columns, replacing any with the same name."""
    wrapped = wrap_rows(rows, result=result)
    return unwrap_rows(
        wrapped,
        **{
            name: F.col("result")[name]
            for name in wrapped.schema["result"].dataType.names
        },
    )


def _salt_count(sizes: DataFrame, on: Sequence[str]) -> Column | None:
    """Return an expression for the number of salts per join key, or ``None`` if no key is skewed.

    Fewer keys than there are partitions can exceed the average partition size, so only that many are collected.
    """
    n_partitions = get_shuffle_partitions(sizes.sparkSession)
    key_hash = F.xxhash64(*on)
    large_keys = sizes.filter(F.col("n_rows") > MIN_ROWS_PER_SALT).select(
        key_hash, "n_rows"
    )
    top_keys = large_keys.orderBy(F.desc("n_rows")).limit(n_partitions).collect()
    if not top_keys:
        return None
    rows_per_salt = max(
        MIN_ROWS_PER_SALT, sizes.agg(F.sum("n_rows")).first()[0] / n_partitions
    )
    hot_key_entries = [
        F.lit(item)
        for key, n_rows in top_keys
        if n_rows > rows_per_salt
        for item in (key, math.ceil(n_rows / rows_per_salt))
    ]
    return (
        F.coalesce(
            F.create_map(*hot_key_entries).cast("map<bigint, int>")[key_hash], F.lit(1)
        )
        if hot_key_entries
        else None
    )


def salted_join(
    rows: DataFrame,
    facts: DataFrame,
    on: Sequence[str],
    how: str,
    spread_by: str,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` to ``facts`` (one row per key) when both sides are large and the join key may be skewed.

    Rows with a hot key are salted by a hash of ``spread_by``, and the matching ``facts`` row is replicated per salt.
    ``sizes`` holds ``n_rows`` per key and is computed from ``rows`` if not provided.
    """
    n_salts = _salt_count(
        rows.groupBy(*on).agg(F.count("*").alias("n_rows")) if sizes is None else sizes,
        on,
    )
    if n_salts is None:
        # Spark uses radix sort for a single numeric key; adding even a constant salt column would disable it.
        return rows.join(facts.hint("merge"), list(on), how)
    salted_rows = rows.withColumn("salt", F.pmod(F.hash(spread_by), n_salts))
    salted_facts = facts.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return salted_rows.join(salted_facts.hint("merge"), [*on, "salt"], how).drop("salt")
