"""Tests that counting missing values per row does not generate an overflow check for each feature."""

from gapfold.operators.features import derive_features
from gapfold.phone_use import SPEC


def test_counts_missing_values_without_overflow_checks(spark, capsys):
    values = {name: "1D" for name in SPEC.numeric} | {
        name: "'yes'" for name in SPEC.raw if name not in SPEC.numeric
    }
    column_exprs = [
        f"IF(id > {index}, NULL, {value}) AS {name}"
        for index, (name, value) in enumerate(values.items())
    ]
    df = spark.range(len(values) + 1).selectExpr("id", *column_exprs)
    counts = derive_features(df, SPEC, ["missing_count", "missing_ratio"]).select(
        "missing_count", "missing_ratio"
    )
    counts.explain("codegen")
    assert "addExact" not in capsys.readouterr().out and [
        dtype for _, dtype in counts.dtypes
    ] == ["smallint", "double"]
    assert sorted(counts.collect()) == [
        (count, count / len(values)) for count in range(len(values) + 1)
    ]
