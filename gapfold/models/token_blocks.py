"""Factorization machine training for large tables, reproducing ``FMClassifier`` updates on cached blocks of token IDs.

Each iteration is a single aggregation over the blocks. Only the gradient is collected to the driver, and only the
coefficients are broadcast. A longer run includes every shorter one, so a single run provides the checkpoints for all
iteration counts. The results are MLlib models.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterator, Mapping, Sequence
from itertools import accumulate, pairwise
from operator import add
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml.classification import FMClassificationModel, FMClassifier
from pyspark.ml.linalg import DenseMatrix, DenseVector
from pyspark.ml.wrapper import JavaWrapper
from pyspark.sql import DataFrame

from gapfold.errors import DataError
from gapfold.functions import sql
from gapfold.models.indicators import with_one_hot_vector
from gapfold.workers import rechunk_batches, ship_package

ROWS_PER_BLOCK = 1 << 16
ROWS_PER_TASK = 1 << 19

# Decay rates for the first and second moment estimates, and the denominator's epsilon, matching MLlib's AdamW.
_ADAM_BETAS = (0.9, 0.999)
_ADAM_EPSILON = 1e-8


class _Block(NamedTuple):
    """A block of training rows: ``tokens`` with shape (columns, rows), and their ``labels``."""

    tokens: np.ndarray
    labels: np.ndarray

    def gradient(self, weights: np.ndarray, starts: Sequence[int]) -> np.ndarray:
        """Return the gradient of the summed log loss, with the same shape as ``weights``.

        ``weights`` has one row per token (its factors, then its linear weight) and a final row for the intercept.
        """
        factors = weights[:, :-1]
        tokens = self.tokens.astype(np.intp)
        terms = np.column_stack(
            [factors, weights[:, -1] - (factors * factors).sum(axis=1) / 2]
        )
        sums = np.zeros((len(self.labels), weights.shape[1]))
        for token_ids, start in zip(tokens, starts):
            sums += terms[start:].take(token_ids, axis=0)
        sums = np.ascontiguousarray(sums.T)
        with np.errstate(over="ignore"):
            errors = (
                1
                / (
                    1
                    + np.exp(
                        -weights[-1, -1] - sums[-1] - (sums[:-1] ** 2).sum(axis=0) / 2
                    )
                )
                - self.labels
            )
        row_grads = [*(sums[:-1] * errors), errors]
        grad = np.zeros_like(weights)
        for token_ids, (start, end) in zip(tokens, pairwise(starts)):
            grad[start:end] = np.transpose(
                [
                    np.bincount(token_ids, row_grad, end - start)
                    for row_grad in row_grads
                ]
            )
        grad[:, :-1] -= factors * grad[:, -1:]
        grad[-1, -1] = errors.sum()
        return grad


def _blocks(
    rows: DataFrame, token_counts: Mapping[str, int], n_tasks: int
) -> RDD[_Block]:
    """Pack rows into blocks within each partition, then repartition the blocks evenly.

    The target block size is at least the model's token count, capped at ``ROWS_PER_TASK``.
    """
    token_cols = list(token_counts)
    token_dtype = np.min_scalar_type(max(token_counts.values()))
    block_size = max(ROWS_PER_BLOCK, min(ROWS_PER_TASK, sum(token_counts.values())))

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in rechunk_batches(batches, block_size):
            labels = chunk["label"].to_numpy()
            if not np.isin(labels, (0, 1)).all():
                raise DataError("a token classifier needs labels of 0 or 1")
            tokens = np.array(
                [chunk[name].to_numpy() for name in token_cols], token_dtype
            )
            yield pa.record_batch(
                {"block": [pickle.dumps(_Block(tokens, labels.astype(np.int8)))]}
            )

    packed_df = rows.select(*map(sql.quoted, token_cols), "label").mapInArrow(
        pack_blocks, "block binary"
    )
    return packed_df.repartition(n_tasks).rdd.map(lambda row: pickle.loads(row.block))


def _build_fm_model(
    weights: np.ndarray, like: FMClassificationModel, length: int
) -> FMClassificationModel:
    """Build an MLlib model from ``weights`` using a public JVM constructor that PySpark does not wrap."""
    factors = weights[:-1, :-1]
    args = (
        float(weights[-1, -1]),
        DenseVector(weights[:-1, -1]),
        DenseMatrix(*factors.shape, factors.ravel(), True),
    )
    java_model = JavaWrapper._new_java_obj(
        "org.apache.spark.ml.classification.FMClassificationModel", like.uid, *args
    )
    return like._copyValues(FMClassificationModel(java_model), {like.maxIter: length})


def fit_iteration_checkpoints(
    learner: FMClassifier,
    rows: DataFrame,
    token_counts: Mapping[str, int],
    n_rows: int,
    lengths: Sequence[int],
) -> dict[int, FMClassificationModel]:
    """Return the model ``learner`` would fit for each iteration count in ``lengths``, full-batch and unregularized.

    ``rows`` must contain ``label`` and the token columns. ``n_rows`` is its approximate row count.
    """
    sc = rows.sparkSession.sparkContext
    ship_package(rows.sparkSession)
    # With maxIter=0, MLlib returns its random initialization, which depends only on the seed and the token count.
    dummy_df = rows.sparkSession.range(1, numPartitions=1).selectExpr(
        "0 AS label", "0 AS token"
    )
    initial_model = learner.fit(
        with_one_hot_vector(
            dummy_df, "features", {"token": sum(token_counts.values())}
        ),
        {learner.maxIter: 0},
    )
    weights = np.pad(initial_model.factors.toArray(), ((0, 1), (0, 1)))
    offsets = [0, *accumulate(token_counts.values())]
    moments = np.zeros((2, *weights.shape))
    blocks = _blocks(rows, token_counts, math.ceil(n_rows / ROWS_PER_TASK)).persist(
        StorageLevel.MEMORY_AND_DISK_DESER
    )

    def compute_mean_gradient(current_weights: np.ndarray) -> np.ndarray:
        weights_bc = sc.broadcast(current_weights)
        block_grads = blocks.map(
            lambda block: (block.gradient(weights_bc.value, offsets), len(block.labels))
        )
        try:
            grad_sum, row_count = block_grads.treeReduce(
                lambda left, right: tuple(map(add, left, right))
            )
            return grad_sum / row_count
        finally:
            weights_bc.destroy()

    checkpoints = {0: weights}
    try:
        for iteration in range(1, max(lengths) + 1):
            grad = compute_mean_gradient(weights)
            for moment, beta, term in zip(moments, _ADAM_BETAS, (grad, grad * grad)):
                moment[:] = beta * moment + (1 - beta) * term
            m_hat, v_hat = (
                moment / (1 - beta**iteration)
                for moment, beta in zip(moments, _ADAM_BETAS)
            )
            weights = weights - learner.getStepSize() * m_hat / (
                np.sqrt(v_hat) + _ADAM_EPSILON
            )
            if iteration in lengths:
                checkpoints[iteration] = weights
    finally:
        blocks.unpersist()
    return {
        length: _build_fm_model(checkpoints[length], initial_model, length)
        for length in lengths
    }
