"""Skew-aware joins between a large table and a lookup table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

from gapfold.functions import sql
from gapfold.runtime import checkpoint_df

BROADCAST_SETTING = "spark.gapfold.maxBroadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 << 20

# A key with more than this share of the rows is hot. There are at most 1 / HOT_KEY_SHARE such keys.
HOT_KEY_SHARE = 0.001


def _byte_size_sql(value_sql: str, data_type: DataType) -> str:
    if isinstance(data_type, StructType):
        return " + ".join(
            [
                "8",
                *[
                    _byte_size_sql(
                        f"{value_sql}.{sql.quoted(field.name)}", field.dataType
                    )
                    for field in data_type
                ],
            ]
        )
    if isinstance(data_type, ArrayType):
        return f"coalesce(aggregate({value_sql}, 8L, (total, item) -> total + {_byte_size_sql('item', data_type.elementType)}), 8)"
    return (
        f"8 + coalesce(octet_length({value_sql}), 0)"
        if isinstance(data_type, StringType)
        else "8"
    )


def get_broadcast_limit(spark: SparkSession) -> int:
    return int(spark.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES)))


def table_bytes(df: DataFrame) -> Column:
    """Return an aggregate expression estimating the size of ``df`` in bytes. Supports scalars, structs and arrays."""
    row_bytes_sql = " + ".join(
        _byte_size_sql(sql.quoted(field.name), field.dataType) for field in df.schema
    )
    return F.expr(f"coalesce(sum({row_bytes_sql}), 0)")


def fits_broadcast(df: DataFrame) -> Column:
    """Return an aggregate expression that is true if ``df`` is within the broadcast limit."""
    return table_bytes(df) <= get_broadcast_limit(df.sparkSession)


def is_hot_key(df: DataFrame, on: Sequence[str]) -> Column:
    """Return a predicate matching every hot key of ``df``, detected with a frequent-items sketch.

    False positives are possible but stay within the ``1 / HOT_KEY_SHARE`` bound. The predicate can be applied to
    any table whose key columns have the same names and types.
    """
    key_hash_sql = f"xxhash64({', '.join(on)})"
    hot_hashes = (
        df.selectExpr(f"{key_hash_sql} AS key")
        .freqItems(["key"], HOT_KEY_SHARE)
        .first()[0]
    )
    return F.expr(
        f"{key_hash_sql} IN ({sql.literals(hot_hashes)})" if hot_hashes else "false"
    )


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str,
    n_salts: Column,
    spread_by: str,
) -> DataFrame:
    """Run a salted shuffle join: hash ``spread_by`` into ``n_salts`` salts and replicate the lookup rows per salt."""
    salted_df = df.withColumn("_salt", F.pmod(F.hash(spread_by), n_salts))
    salted_lookup_df = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return salted_df.join(salted_lookup_df.hint("merge"), [*on, "_salt"], how).drop(
        "_salt"
    )


class LookupTable:
    """A table with one or a few rows per key, checkpointed and sized once for joins with large tables."""

    def __init__(self, table: DataFrame):
        self.table = checkpoint_df(table)
        self._small = self.table.agg(fits_broadcast(self.table)).first()[0]

    def onto(self, df: DataFrame, on: Sequence[str], how: str = "inner") -> DataFrame:
        """Join to ``df`` without shuffling hot keys. Supports 'inner', 'left', 'left_semi' and 'left_anti'.

        A lookup table within the broadcast limit is broadcast in full. Otherwise, hot keys use a broadcast join and
        the rest a shuffle join. Hot keys are detected in ``df`` because a key with no lookup match can also be hot.
        """
        if self._small:
            return df.join(F.broadcast(self.table), list(on), how)
        is_hot = is_hot_key(df, on)
        hot_joined_df = df.filter(is_hot).join(
            F.broadcast(self.table.filter(is_hot)), list(on), how
        )
        return hot_joined_df.union(
            df.filter(~is_hot).join(self.table.hint("merge"), list(on), how)
        )


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a one-off join of ``df`` with ``lookup_df``; see :meth:`LookupTable.onto`."""
    return LookupTable(lookup_df).onto(df, on, how)
