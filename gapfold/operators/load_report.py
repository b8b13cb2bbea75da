"""Data quality report for a typed but unvalidated load: violation counts and the first failing record per rule."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapfold.errors import DataError
from gapfold.functions import sql
from gapfold.operators.ordering import top_n_per_group
from gapfold.operators.reshape import (
    summarize,
    summary_window,
    union_all,
    union_with_source,
)
from gapfold.operators.validation import require_columns
from gapfold.spec import TableSpec

# (split, rule name, column name)
Rule = tuple[str, str, str]


def _count_violations(
    df: DataFrame, rules: Mapping[Rule, tuple[str, str]]
) -> DataFrame:
    """Return one row per rule, even if ``df`` is empty.

    Each rule maps to two SQL expressions: a row's violation count and its first failing record number.
    """
    results = sql.array(
        sql.struct(
            **dict(zip(("split", "rule", "column_name"), map(sql.literal, rule))),
            n_violations=f"coalesce(sum({count_sql}), 0)",
            first_record_no=f"min(IF({count_sql} > 0, bigint({record_no_sql}), NULL))",
        )
        for rule, (count_sql, record_no_sql) in rules.items()
    )
    return df.selectExpr(f"{results} AS results").selectExpr("inline(results)")


def _count_cell_violations(split: str, df: DataFrame, spec: TableSpec) -> DataFrame:
    conditions = {("missing_id", "id"): "id IS NULL"} | {
        ("infinite", name): sql.is_infinite(name) for name in spec.numeric
    }
    if split == "train":
        conditions["missing_label", spec.label] = f"{spec.label} IS NULL"
        conditions["bad_label", spec.label] = f"{spec.label} NOT IN (0, 1)"
    return _count_violations(
        df,
        {
            (split, *rule): (f"int({condition})", "record_no")
            for rule, condition in conditions.items()
        },
    )


def _count_id_violations(
    tables: Mapping[str, DataFrame], template_df: DataFrame
) -> DataFrame:
    """Count duplicate ids and ids found in only one of test and the template. Hot ids are reduced map-side."""
    ids_by_split = {
        split: df.select("id", "record_no").dropna(subset="id")
        for split, df in tables.items()
    }
    first_duplicates = {
        f"{split}_again": top_n_per_group(
            ids_by_split[split], ["id"], ["record_no"], 2
        ).filter("place = 2")
        for split in ids_by_split
    }
    sources = ids_by_split | first_duplicates | {"template": template_df.select("id")}
    id_stats_df = summarize(
        union_with_source(sources, "source"),
        ["id"],
        **{f"n_{name}": f"count_if(source = '{name}')" for name in sources},
        **{
            f"first_{name}": f"min(IF(source = '{name}', record_no, NULL))"
            for name in sources
        },
    )
    rules = {
        (split, "duplicate_id", "id"): (
            f"greatest(n_{split} - 1, 0)",
            f"first_{split}_again",
        )
        for split in ids_by_split
    }
    rules["test", "not_in_template", "id"] = (
        "IF(n_template = 0, n_test, 0)",
        "first_test",
    )
    rules["template", "not_in_test", "id"] = "IF(n_test = 0, n_template, 0)", "NULL"
    return _count_violations(id_stats_df, rules)


def load_report(
    tables: Mapping[str, DataFrame], template_df: DataFrame, spec: TableSpec
) -> DataFrame:
    """Report ``n_violations`` and ``first_record_no`` per ``split``, ``rule`` and ``column_name``.

    The report always lists every rule. The 'train' and 'test' tables must have a unique ``record_no`` followed by
    their declared columns; a schema mismatch raises an error. Every occurrence of an id after the first counts as a
    duplicate. The load is ``accepted`` if there are no violations.
    """
    for split, df in tables.items():
        if df.columns[:1] != ["record_no"]:
            raise DataError(
                f"the first column of {split} must be record_no, found {df.columns}"
            )
        require_columns(df.drop("record_no"), spec, labelled=split == "train")
    report_df = union_all(
        [
            *[_count_cell_violations(*item, spec) for item in tables.items()],
            _count_id_violations(tables, template_df),
        ]
    )
    return report_df.withColumn(
        "accepted", F.max("n_violations").over(summary_window([], "n_violations")) == 0
    )
