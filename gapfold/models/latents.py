"""Principal components of numeric and categorical features, aligned across folds.

PCA runs on the numeric features and the one-hot encoded categorical features. With high-cardinality categories the
covariance matrix is huge but sparse, so it is kept as a DataFrame. Spark multiplies it by a small block of vectors at a
time, and the components are computed in the span of those products (block Lanczos iteration).

Principal components are unique only up to sign, and those with similar variance only up to rotation. Without alignment,
the per-fold encoders would disagree and cancel out when averaged. Each fold's components are therefore rotated, within
their own span, onto those of the first fold (the orthogonal Procrustes problem). An encoder's components depend only on
its own training rows. The first fold only sets the coordinate system and breaks ties for the last component.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapfold.functions import sql
from gapfold.operators.reshape import summarize
from gapfold.runtime import create_literal_df, materialized

# Oversampling the directions reveals ties for the last component and speeds up convergence.
_N_EXTRA_DIRECTIONS = 8
# A component above this fraction of the last requested one's variance is tied with it: resampling might swap the two.
_EIGENVALUE_TIE_RATIO = 0.8
# A component has converged when its residual is below this fraction of the largest eigenvalue.
_TOLERANCE = 1e-4
_MAX_MATRIX_PRODUCTS = 20

# One matrix per fit, with one direction vector per row.
Directions = Sequence[np.ndarray]


def _sum_pairwise_products(rows: DataFrame, n_dense: int) -> DataFrame:
    """Sum the pairwise products of values into ``total``, grouped by ``fit_no``, ``slot`` and ``other``."""
    dense_indices = range(n_dense)
    sum_exprs = {
        pair: f"sum(_values[{pair[0]}] * _values[{pair[1]}])"
        for pair in combinations_with_replacement(dense_indices, 2)
    }
    matrix_expr = sql.array(
        sql.array(sum_exprs[min(i, j), max(i, j)] for j in dense_indices)
        for i in dense_indices
    )
    grouped_df = summarize(rows, ["fit_no", "_slots"], matrix=matrix_expr)
    exploded_df = grouped_df.selectExpr(
        "*", "posexplode_outer(_slots) AS (place, slot)"
    )
    slot_sums_expr = f"matrix[IF(place < {n_dense}, place, 0)] AS sums"
    pairs_df = exploded_df.selectExpr(
        "fit_no", "slot", slot_sums_expr, "posexplode_outer(_slots) AS (at, other)"
    )
    return summarize(
        pairs_df,
        ["fit_no", "slot", "other"],
        total=f"sum(sums[IF(at < {n_dense}, at, 0)])",
    )


class Covariances:
    """Per-fit covariance matrices, computed in one pass over rows with ``fit_no``, ``_values`` and ``_slots``.

    Slot 0 must be 1 in every row, as must all values after the first ``n_dense``. This allows rows with the same slots
    to be aggregated before they are exploded into slot pairs. ``sizes`` gives the number of slots for each fit. The
    data collected or broadcast is linear in the number of slots, never quadratic.
    """

    def __init__(self, rows: DataFrame, sizes: Sequence[int], n_dense: int):
        self._sums = materialized(_sum_pairwise_products(rows, n_dense))
        totals = [np.zeros(size) for size in sizes]
        for row in self._sums.filter("other = 0").collect():
            totals[row.fit_no][row.slot] = row.total
        self._n_rows = [max(fit_totals[0], 1) for fit_totals in totals]
        self.means = [
            fit_totals / n_rows for fit_totals, n_rows in zip(totals, self._n_rows)
        ]

    def times(self, directions: Directions) -> Directions:
        """Multiply each fit's directions by its covariance matrix, using a single join for all fits."""
        records = [
            {"fit_no": fit_no, "other": slot, "parts": values}
            for fit_no, fit_directions in enumerate(directions)
            for slot, values in enumerate(fit_directions.T.tolist())
            if values
        ]
        directions_df = create_literal_df(
            self._sums.sparkSession,
            "fit_no int, other int, parts array<double>",
            records,
        )
        sums_expr = sql.array(
            f"sum(total * get(parts, {i}))" for i in range(max(map(len, directions)))
        )
        products_df = summarize(
            self._sums.join(F.broadcast(directions_df), ["fit_no", "other"]),
            ["fit_no", "slot"],
            sums=sums_expr,
        )
        products = [
            -np.outer(fit_directions @ mean, mean)
            for fit_directions, mean in zip(directions, self.means)
        ]
        for fit_no, slot, values in products_df.collect():
            products[fit_no][:, slot] += (
                np.array(values[: len(directions[fit_no])]) / self._n_rows[fit_no]
            )
        return products


def _orthonormalize(directions: np.ndarray) -> np.ndarray:
    """Return an orthonormal basis for the rows of ``directions``, dropping numerically negligible components."""
    _, singular_values, basis = np.linalg.svd(directions, full_matrices=False)
    return basis[singular_values > _TOLERANCE / 2]


class _SubspaceSearch:
    """Iteration state for one fit: the best ``axes`` in the current subspace and the ``next`` search directions."""

    def __init__(self, n_slots: int, n_axes: int):
        self._n_axes = n_axes
        self._tried = self._products = self.axes = np.zeros((0, n_slots))
        self.next = _orthonormalize(
            np.random.default_rng(0).normal(
                size=(n_axes + _N_EXTRA_DIRECTIONS, n_slots)
            )
        )

    def advance(self, products: np.ndarray) -> None:
        """Run one iteration with the covariance ``products`` of :attr:`next`, which becomes empty on convergence."""
        self._tried, self._products = np.vstack([self._tried, self.next]), np.vstack(
            [self._products, products]
        )
        eigenvalues, eigenvectors = np.linalg.eigh(self._tried @ self._products.T)
        top_indices = np.argsort(-eigenvalues)[: self._n_axes + _N_EXTRA_DIRECTIONS]
        axes = eigenvectors.T[top_indices] @ self._tried
        axis_products = eigenvectors.T[top_indices] @ self._products
        residuals = (axis_products - eigenvalues[top_indices, None] * axes) / max(
            eigenvalues.max(), _TOLERANCE
        )
        n_tied = np.sum(
            eigenvalues[top_indices[self._n_axes :]]
            > _EIGENVALUE_TIE_RATIO * eigenvalues[top_indices[self._n_axes - 1]]
        )
        self.axes = axes[: self._n_axes + n_tied]
        converged = (
            np.linalg.norm(residuals[: len(self.axes)], axis=1).max() < _TOLERANCE
        )
        self.next = residuals[:0] if converged else _orthonormalize(residuals)


def compute_principal_axes(
    matmul: Callable[[Directions], Directions], sizes: Sequence[int], n_axes: int
) -> Directions:
    """Return each fit's top ``n_axes`` principal axes, plus any that tie with the last one.

    ``matmul`` multiplies directions by the per-fit covariance matrices, like :meth:`Covariances.times`.
    """
    searches = [_SubspaceSearch(n_slots, n_axes) for n_slots in sizes]
    for _ in range(_MAX_MATRIX_PRODUCTS):
        for search, products in zip(
            searches, matmul([search.next for search in searches])
        ):
            search.advance(products)
        if not any(len(search.next) for search in searches):
            break
    axes_per_fit = [search.axes for search in searches]
    return [
        axes
        * np.sign(
            np.take_along_axis(axes, np.abs(axes).argmax(axis=1, keepdims=True), 1)
        )
        for axes in axes_per_fit
    ]


def align_axes(axes: Directions, shared_slots: np.ndarray, n_axes: int) -> Directions:
    """Return, per fit, the orthonormal rows in the span of its ``axes`` closest to the first fit's top ``n_axes``.

    Category levels are indexed differently in each fit. ``shared_slots`` has one row per input common to all fits,
    giving that input's slot in each fit.
    """
    shared_loadings = [
        fit_axes[:, slots] for fit_axes, slots in zip(axes, shared_slots.T)
    ]
    svds = [
        np.linalg.svd(shared_loadings[0][:n_axes] @ loadings.T, full_matrices=False)
        for loadings in shared_loadings
    ]
    return [svd.U @ svd.Vh @ fit_axes for svd, fit_axes in zip(svds, axes)]
