"""Test helpers: small table builders, assertions and plain-Python reference implementations."""

import math
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from gapfold.models.trees import TreeSettings
from gapfold.phone_use import LABEL
from gapfold.sources.tables import SCHEMAS

SMALL_TREE_SETTINGS = TreeSettings(n_trees=2, depth=3)


@contextmanager
def settings(spark, values: dict):
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def _to_arrow_table(schema: str, rows) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def create_df(spark, schema: str, rows) -> DataFrame:
    """Create a DataFrame from tuples or dicts; omitted values become null."""
    return spark.createDataFrame(_to_arrow_table(schema, rows), schema)


def write_tables(folder: Path, like: str | None = None, **tables) -> str:
    """Write the input tables to ``folder`` as Parquet. Omitted tables are copied from ``like``, or left empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        should_copy = like and name not in tables
        table = (
            pq.read_table(f"{like}/{name}.parquet")
            if should_copy
            else _to_arrow_table(schema, tables.get(name, []))
        )
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def read_parquet_rows(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def stored(folder: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{folder}/{name}.parquet")


def local(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def _iter_operators(plan):
    node_type = plan.getClass().getSimpleName()
    if node_type == "AdaptiveSparkPlanExec" or node_type.endswith("QueryStageExec"):
        yield from _iter_operators(
            plan.executedPlan() if node_type == "AdaptiveSparkPlanExec" else plan.plan()
        )
        return
    yield plan
    for index in range(plan.children().size()):
        yield from _iter_operators(plan.children().apply(index))


def collect_plan_metrics(df: DataFrame, operator: str, metric: str) -> list[int]:
    """Execute ``df`` and return ``metric`` for each ``operator`` node in its physical plan."""
    df.collect()
    nodes = _iter_operators(df._jdf.queryExecution().executedPlan())
    return [
        node.metrics().apply(metric).value()
        for node in nodes
        if node.nodeName() == operator
    ]


def _sort_key(value):
    if isinstance(value, (list, tuple)):
        return (2, [_sort_key(item) for item in value])
    if isinstance(value, float):
        return (1, 0) if math.isnan(value) else (2, round(value, 6))
    if isinstance(value, datetime):
        return (2, value.timestamp())
    return (0, 0) if value is None else (2, value)


def _is_close(found, expected) -> bool:
    if isinstance(found, (list, tuple)) and isinstance(expected, (list, tuple)):
        return len(found) == len(expected) and all(map(_is_close, found, expected))
    if isinstance(found, float) and isinstance(expected, (int, float)):
        both_nan = math.isnan(found) and math.isnan(expected)
        return both_nan or math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-11)
    return _sort_key(found) == _sort_key(expected)


def _to_sorted_tuples(rows) -> list[tuple]:
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=_sort_key,
    )


def assert_rows_equal(found, expected) -> None:
    """Assert that two DataFrames or lists of tuples contain the same rows, ignoring order."""
    found = _to_sorted_tuples(found)
    expected = _to_sorted_tuples(expected)
    for row, expected_row in zip(found, expected):
        assert _is_close(row, expected_row), f"found {row}, expected {expected_row}"
    assert len(found) == len(expected)


def assert_matches_sql(result_df: DataFrame, sql: str, folder: str) -> None:
    """Assert that the schema and rows match DuckDB's result for ``sql`` over the tables in ``folder``."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        expected = connection.sql(sql).to_arrow_table()
    schema = from_arrow_schema(expected.schema)
    assert result_df.dtypes == [
        (field.name, field.dataType.simpleString()) for field in schema
    ]
    assert_rows_equal(result_df, [row.values() for row in expected.to_pylist()])


def pairwise_auc(labels, scores) -> float | None:
    """Compute AUC by brute force, comparing every positive with every negative."""
    positives = [score for label, score in zip(labels, scores) if label == 1]
    negatives = [score for label, score in zip(labels, scores) if label == 0]
    if not positives or not negatives or not all(map(math.isfinite, scores)):
        return None
    wins = sum((pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives)
    return wins / (len(positives) * len(negatives))


def assert_balanced_folds(pdf: pd.DataFrame, n_folds: int) -> None:
    """Assert that fold sizes differ by at most 1, overall and within each class."""
    for subset in (pdf, pdf[pdf[LABEL] == 0], pdf[pdf[LABEL] == 1]):
        sizes = subset.fold.value_counts()
        assert (
            sorted(sizes.index) == list(range(n_folds))
            and sizes.max() - sizes.min() <= 1
        )


def assert_valid_run(pdf: pd.DataFrame, folder: str, min_auc: float) -> float:
    """Assert that every train and test row has exactly one probability, and return the out-of-fold AUC."""
    oof = pdf[pdf.split == "oof"]
    train = stored(folder, "survey_train")
    assert sorted(zip(oof.id, oof[LABEL])) == sorted(zip(train.id, train[LABEL]))
    assert sorted(pdf.id[pdf.split == "test"]) == sorted(
        stored(folder, "survey_test").id
    )
    assert pdf.prediction.between(0, 1).all()
    auc = pairwise_auc(list(oof[LABEL]), list(oof.prediction))
    assert auc >= min_auc
    return auc
