"""Sparse one-hot vectors with one slot per vocabulary token."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapfold.errors import DataError
from gapfold.functions import sql

# Cap the model size: MLlib does not partition a model, and sends all of it to every task in every iteration.
MAX_MODEL_INPUTS = 1 << 21


def with_one_hot_vector(
    rows: DataFrame, name: str, token_counts: Mapping[str, int], *leading: str
) -> DataFrame:
    """Add the vector column ``name``: the ``leading`` vectors followed by a one-hot encoding of each token column.

    Tokens never share a slot. Raises ``DataError`` if the total vocabulary size exceeds ``MAX_MODEL_INPUTS``.
    """
    if sum(token_counts.values()) > MAX_MODEL_INPUTS:
        raise DataError(
            f"a model cannot hold more than {MAX_MODEL_INPUTS} tokens; there are {dict(token_counts)}"
        )
    nominal_cols = {
        f"_sized_{column}": (
            column,
            {"ml_attr": {"type": "nominal", "num_vals": count}},
        )
        for column, count in token_counts.items()
    }
    one_hot_cols = [f"_slots_{column}" for column in token_counts]
    df = rows.select(
        "*",
        *[
            F.col(column).alias(alias, metadata=meta)
            for alias, (column, meta) in nominal_cols.items()
        ],
    )
    if one_hot_cols:
        df = (
            OneHotEncoder(
                inputCols=list(nominal_cols), outputCols=one_hot_cols, dropLast=False
            )
            .fit(df)
            .transform(df)
        )
    assembled_df = VectorAssembler(
        inputCols=[*leading, *one_hot_cols], outputCol=name
    ).transform(df)
    # Drop the per-slot names that VectorAssembler puts in the column metadata; later steps would copy them repeatedly.
    return assembled_df.select(
        *map(sql.quoted, rows.columns),
        F.col(name).alias(name, metadata={"ml_attr": {}}),
    )
