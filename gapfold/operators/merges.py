"""Schema migration, upserts and patches for any table with a unique key."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

from gapfold.functions.sql import quoted
from gapfold.operators.reshape import with_sql


def conform_to_schema(
    df: DataFrame, schema: str, old_names: Mapping[str, str] | None = None
) -> DataFrame:
    """Select and cast the columns of ``df`` to match the DDL ``schema`` exactly.

    ``old_names`` maps a column to its former name, which is used only if the current one is missing.
    Missing columns are filled with nulls and extra columns are dropped.
    """

    def build_cast_sql(field: StructField) -> str:
        source_cols = [
            name
            for name in (field.name, (old_names or {}).get(field.name))
            if name in df.columns
        ]
        value_sql = quoted(source_cols[0]) if source_cols else "NULL"
        return f"CAST({value_sql} AS {field.dataType.simpleString()}) AS {quoted(field.name)}"

    return df.selectExpr(*map(build_cast_sql, StructType.fromDDL(schema)))


def empty_strings_to_null(df: DataFrame) -> DataFrame:
    """Replace empty strings with null in all string columns."""
    return with_sql(
        df,
        {
            name: f"nullif({quoted(name)}, '')"
            for name, dtype in df.dtypes
            if dtype == "string"
        },
    )


def _nest_as_struct(
    df: DataFrame, key_cols: Sequence[str], struct_col: str
) -> DataFrame:
    return df.selectExpr(*map(quoted, key_cols), f"struct(*) AS {struct_col}")


def upsert(
    target_df: DataFrame,
    source_df: DataFrame,
    key_cols: Sequence[str],
    preserve: Sequence[str] = (),
) -> DataFrame:
    """Upsert ``source_df`` into ``target_df`` by key, recording each row's outcome in ``action``.

    Columns in ``preserve`` keep their existing value when the source value is null.
    """

    def build_merge_sql(name: str) -> str:
        column = quoted(name)
        use_old = f"_new.{column} IS NULL" if name in preserve else "_new IS NULL"
        return (
            column
            if name in key_cols
            else f"IF({use_old}, _old.{column}, _new.{column}) AS {column}"
        )

    action_sql = "CASE WHEN _new IS NULL THEN 'kept' WHEN _old IS NULL THEN 'inserted' ELSE 'updated' END AS action"
    joined_df = _nest_as_struct(target_df, key_cols, "_old").join(
        _nest_as_struct(source_df, key_cols, "_new"), list(key_cols), "full"
    )
    return joined_df.selectExpr(*map(build_merge_sql, target_df.columns), action_sql)


def apply_patch(
    target_df: DataFrame, changes_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Update rows matched by key with the non-null values in ``changes_df``. No rows are inserted.

    Columns that exist only in ``changes_df`` are appended.
    """
    patch_exprs = {
        name: f"coalesce(_change.{quoted(name)}, {quoted(name) if name in target_df.columns else 'NULL'})"
        for name in changes_df.columns
        if name not in key_cols
    }
    return with_sql(
        target_df.join(
            _nest_as_struct(changes_df, key_cols, "_change"), list(key_cols), "left"
        ),
        patch_exprs,
    ).drop("_change")
