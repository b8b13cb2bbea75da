"""Additive model training for large tables, using Newton's method on the penalized log loss over cached input blocks.

The basis expansion is several times wider than the inputs, so tasks compute it in small row batches and never store
it. Only the loss, gradient and Hessian are sent to the driver. The result is a standard MLlib model.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterator, Sequence
from operator import add
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.linalg import DenseVector
from pyspark.ml.wrapper import JavaWrapper
from pyspark.sql import DataFrame

from gapfold.errors import DataError
from gapfold.models.classifiers import MISSING_SENTINEL, with_input_array
from gapfold.workers import rechunk_batches, ship_package

ROWS_PER_BLOCK = 1 << 15
ROWS_PER_TASK = 1 << 19

# Small enough for a batch's basis matrix to fit in the CPU cache.
_ROW_BATCH_SIZE = 1 << 10
# Convergence tolerance: stop after a step whose predicted decrease in mean loss is below this value.
_MIN_LOSS_DECREASE = 1e-10


class Ramp(NamedTuple):
    """Basis function rising from 0 at ``low`` to 1 at ``high`` for feature ``place``, with ``median`` imputation."""

    place: int
    low: float
    high: float
    median: float


class _Block(NamedTuple):
    """A block of training rows. ``inputs`` holds one array per feature, each in the smallest dtype that fits."""

    inputs: Sequence[np.ndarray]
    labels: np.ndarray
    weights: np.ndarray

    def _bases(
        self, ramps: Sequence[Ramp], indicator_features: Sequence[int]
    ) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield each row batch's slice and basis matrix: ramp values, missing-value indicators and an intercept."""
        inputs = np.array(self.inputs, float)
        is_missing = inputs == MISSING_SENTINEL
        feature_indices = [ramp.place for ramp in ramps]
        for feature_idx, median in {ramp.place: ramp.median for ramp in ramps}.items():
            inputs[feature_idx, is_missing[feature_idx]] = median
        lows, highs = (
            np.array([[ramp.low, ramp.high] for ramp in ramps])
            .reshape(-1, 2, 1)
            .swapaxes(0, 1)
        )
        for start in range(0, len(self.labels), _ROW_BATCH_SIZE):
            rows = slice(start, start + _ROW_BATCH_SIZE)
            ramp_values = (
                (inputs[feature_indices, rows] - lows) / (highs - lows)
            ).clip(0, 1)
            yield rows, np.vstack(
                [
                    ramp_values,
                    is_missing[indicator_features, rows],
                    np.ones(ramp_values.shape[1]),
                ]
            )

    def sums(
        self, ramps: Sequence[Ramp], indicator_features: Sequence[int], coef: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the block's total weight and its weighted loss, gradient and Hessian at the coefficients ``coef``."""
        loss, gradient, hessian = 0.0, 0.0, 0.0
        for rows, basis in self._bases(ramps, indicator_features):
            logits = coef @ basis
            labels = self.labels[rows]
            weights = self.weights[rows].astype(float)
            softplus = np.logaddexp(0, logits)
            probabilities = np.exp(logits - softplus)
            loss += weights @ (softplus - labels * logits)
            gradient += basis @ (weights * (probabilities - labels))
            basis *= np.sqrt(weights * probabilities * (1 - probabilities))
            hessian += basis @ basis.T
        return self.weights.sum(dtype=float), loss, gradient, hessian


def _downcast(values: np.ndarray) -> np.ndarray:
    """Downcast binary arrays to int8; return other arrays contiguous, with their dtype unchanged."""
    return (
        values.astype(np.int8)
        if ((values == 0) | (values == 1)).all()
        else np.ascontiguousarray(values)
    )


def _blocks(train_df: DataFrame, n_tasks: int) -> RDD[_Block]:
    rows_per_block = ROWS_PER_BLOCK

    def serialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in rechunk_batches(batches, rows_per_block):
            inputs = (
                chunk["_inputs"]
                .combine_chunks()
                .flatten()
                .to_numpy()
                .reshape(len(chunk), -1)
            )
            labels = chunk["label"].to_numpy()
            weights = chunk["weight"].to_numpy()
            if (
                np.isnan(inputs).any()
                or not (
                    np.isin(labels, (0, 1)) & np.isfinite(weights) & (weights >= 0)
                ).all()
            ):
                raise DataError(
                    "an additive model needs numbers, labels of 0 or 1, and finite weights from 0 up"
                )
            block = _Block(
                list(map(_downcast, inputs.T)), _downcast(labels), _downcast(weights)
            )
            yield pa.record_batch({"block": [pickle.dumps(block)]})

    input_df = with_input_array(train_df).selectExpr(
        "_inputs", "double(label) AS label", "double(weight) AS weight"
    )
    return (
        input_df.mapInArrow(serialize_blocks, "block binary")
        .repartition(n_tasks)
        .rdd.map(lambda row: pickle.loads(row.block))
    )


def fit_in_blocks(
    estimator: LogisticRegression,
    train_df: DataFrame,
    n_rows: int,
    ramps: Sequence[Ramp],
    indicator_features: Sequence[int],
) -> LogisticRegressionModel:
    """Fit ``estimator`` on the ``ramps`` and missing-value indicators, with an L2 penalty and no standardization.

    A step that fails to reduce the loss is halved. Each attempt takes one pass and counts as an iteration.
    """
    ship_package(train_df.sparkSession)
    penalty = np.append(
        np.full(len(ramps) + len(indicator_features), estimator.getRegParam()), 0
    )
    blocks = _blocks(train_df, math.ceil(n_rows / ROWS_PER_TASK)).persist(
        StorageLevel.MEMORY_AND_DISK_DESER
    )

    def evaluate_objective(coef: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        block_sums = blocks.map(
            lambda block: block.sums(ramps, indicator_features, coef)
        )
        weight, loss, gradient, hessian = block_sums.treeReduce(
            lambda acc, x: tuple(map(add, acc, x))
        )
        return (
            loss / weight + penalty @ coef**2 / 2,
            gradient / weight + penalty * coef,
            hessian / weight + np.diag(penalty),
        )

    best_coef = np.zeros(len(penalty))
    step = np.zeros(len(penalty))
    best_loss = math.inf
    try:
        for _ in range(estimator.getMaxIter() + 1):
            loss, gradient, hessian = evaluate_objective(best_coef + step)
            if not loss <= best_loss:
                step = step / 2
                continue
            best_coef, best_loss, step = (
                best_coef + step,
                loss,
                -np.linalg.lstsq(hessian, gradient)[0],
            )
            if -gradient @ step / 2 < _MIN_LOSS_DECREASE:
                best_coef = best_coef + step
                break
    finally:
        blocks.unpersist()
    # Call MLlib's public JVM constructor directly, since PySpark does not expose it.
    constructor_args = estimator.uid, DenseVector(best_coef[:-1]), float(best_coef[-1])
    java_model = JavaWrapper._new_java_obj(
        "org.apache.spark.ml.classification.LogisticRegressionModel", *constructor_args
    )
    return estimator._copyValues(LogisticRegressionModel(java_model))
