"""Content fingerprints that are independent of row order and partitioning."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapfold.functions import sql
from gapfold.operators.reshape import union_with_source
from gapfold.spec import digest


def _canonical_column_sql(name: str, dtype: str) -> str:
    column = sql.quoted(name)
    if dtype in ("float", "double"):
        return sql.observed(f"double({column})")
    return f"bigint({column})" if dtype in ("tinyint", "smallint", "int") else column


def fingerprint_agg(df: DataFrame, columns: Sequence[str]) -> Column:
    """Return an aggregate expression that hashes the column names, their order and the multiset of rows.

    Each row gets two independent 64-bit hashes, which are summed without overflow. Spark's hash skips
    nulls, so every value is preceded by a null flag. NaN is treated as null. The digest detects accidental
    changes but does not protect against deliberate tampering.
    """
    dtypes = dict(df.dtypes)
    values = [_canonical_column_sql(name, dtypes[name]) for name in columns]
    hash_args = ", ".join(f"{value} IS NULL, {value}" for value in values)
    sums = ", ".join(
        f"sum(CAST(xxhash64({salt}, {hash_args}) AS decimal(28,0)))" for salt in (1, 2)
    )
    return F.expr(
        f"sha2(concat_ws(':', '{digest(list(columns))}', count(*), {sums}), 256)"
    )


def fingerprint(df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute ``n_rows`` and the ``fingerprint`` of all non-grouping columns for each group."""
    content_hash = fingerprint_agg(
        df, [name for name in df.columns if name not in group_cols]
    )
    return df.groupBy(*group_cols).agg(
        F.count("*").alias("n_rows"), content_hash.alias("fingerprint")
    )


def collect_fingerprints(tables: Mapping[str, DataFrame]) -> dict[str, dict]:
    """Collect the row count and fingerprint of a few named tables in one Spark query, for use in a manifest."""
    rows = union_with_source(
        {name: fingerprint(df) for name, df in tables.items()}, "name"
    ).collect()
    return {
        row.name: {"n_rows": row.n_rows, "fingerprint": row.fingerprint} for row in rows
    }
