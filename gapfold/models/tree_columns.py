"""Vectorized, columnar inference for gradient-boosted trees, for large scoring jobs.

MLlib converts every row to a vector and back several times, which takes longer than traversing the trees.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml import Transformer
from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapfold.functions import sql
from gapfold.workers import ship_package

# Every split is evaluated for every row, which is only efficient for shallow trees.
MAX_LEAVES = 64

_NODE_PATTERN = re.compile(r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)")


class _Tree(NamedTuple):
    """A decision tree. ``splits`` lists its nodes in preorder, as (feature index, threshold) or None for a leaf."""

    splits: Sequence[tuple[int, float] | None]
    values: np.ndarray

    def leaves(self, columns: Sequence[np.ndarray]) -> np.ndarray | np.uint8:
        """Return the leaf index for each row."""
        stack, leaf_index = [], len(self.values)
        for split in reversed(self.splits):
            if split is None:
                leaf_index -= 1
                stack.append(np.uint8(leaf_index))
            else:
                left, right = stack.pop(), stack.pop()
                stack.append(
                    right
                    - (columns[split[0]] <= split[1]).view(np.uint8) * (right - left)
                )
        return stack.pop()


def _trees(model: GBTClassificationModel) -> Iterator[_Tree]:
    """Parse the trees from the model's debug string.

    The string has full-precision numbers and takes one JVM call, whereas walking the nodes takes thousands.
    """
    for text, weight in zip(
        re.split(r"Tree \d+ \(weight", model.toDebugString)[1:],
        model.treeWeights,
        strict=True,
    ):
        nodes = _NODE_PATTERN.findall(text)
        splits = [
            (int(feature_index), float(threshold)) if feature_index else None
            for feature_index, threshold, _ in nodes
        ]
        yield _Tree(
            splits, weight * np.array([float(value) for *_, value in nodes if value])
        )


@dataclass(frozen=True)
class ColumnTrees:
    """Columnar scorer for a model's ``trees``. ``names`` lists the input columns, which must be non-null."""

    trees: Sequence[_Tree]
    names: Sequence[str]

    @classmethod
    def of(cls, model: Transformer, input_cols: Sequence[str]) -> ColumnTrees | None:
        """Build a scorer, or return None unless the model consists of shallow boosted trees with numeric splits only."""
        if not isinstance(model, GBTClassificationModel):
            return None
        trees = list(_trees(model))
        is_supported = all(
            len(tree.splits) == 2 * len(tree.values) - 1 < 2 * MAX_LEAVES
            for tree in trees
        )
        return cls(trees, input_cols) if is_supported else None

    def score(self, df: DataFrame) -> DataFrame:
        """Add a ``prediction`` column with the probability of label 1."""

        def predict_proba(*inputs: pa.Array) -> pa.Array:
            columns = [column.to_numpy() for column in inputs]
            margins = np.zeros(len(inputs[0]))
            for tree in self.trees:
                margins += tree.values.take(tree.leaves(columns))
            with np.errstate(over="ignore"):
                return pa.array(1 / (1 + np.exp(-2 * margins)))

        ship_package(df.sparkSession)
        return df.withColumn(
            "prediction",
            F.arrow_udf(predict_proba, "double")(*map(sql.quoted, self.names)),
        )
