"""Fit the imputers of all folds together by minimizing the Huber loss on masked cells.

Each round is one aggregation over the training rows of every fold: it samples new masks and sums the loss gradient per
fold, field and weight. The Huber loss never has more curvature than the squared loss, so the Gram matrix of the inputs
bounds its Hessian, and preconditioning the gradient with it gives a step that needs no learning rate (Huber's method
of modified residuals). The step size decays over the rounds to average out the mask sampling noise.

Only per-weight sums are collected to the driver, and only weights are broadcast. ``MAX_MODEL_INPUTS`` caps their count.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapfold.errors import DataError, SettingsError
from gapfold.functions import sql
from gapfold.functions.numeric import huber_loss
from gapfold.functions.patterns import field_bits
from gapfold.models.imputer import DesignLayout, Imputer, ImputerInputs, ImputerSettings
from gapfold.models.indicators import MAX_MODEL_INPUTS
from gapfold.models.latents import (
    Covariances,
    Directions,
    align_axes,
    compute_principal_axes,
)
from gapfold.operators.cell_masks import CellMasker
from gapfold.operators.reshape import summarize, with_sql
from gapfold.operators.vocabularies import FIRST_TOKEN, MISSING_TOKEN, VocabularyEncoder
from gapfold.runtime import create_literal_df, releasing_tables, run_concurrently
from gapfold.workers import ship_package

# A round must lower the holdout loss by more than this to count as an improvement.
MIN_IMPROVEMENT = 1e-12

# Training row count, across all fits, at which the per-row work outweighs the startup overhead of a Python pass.
MIN_BATCHED_ROWS = 50_000


@dataclass
class FitHistory:
    """One fit's losses per round (None if no cell was masked) and the weights of its ``best_round`` (1-based)."""

    best_weights: np.ndarray
    best_round: int = 0
    training_curve: list[float | None] = field(default_factory=list)
    holdout_curve: list[float | None] = field(default_factory=list)

    def record(
        self,
        weights: np.ndarray,
        training_loss: float | None,
        holdout_loss: float | None,
    ) -> None:
        """Record a round and track the best weights. Without a holdout loss, every round counts as an improvement."""
        best_loss = self.holdout_curve[self.best_round - 1] if self.best_round else None
        self.training_curve.append(training_loss)
        self.holdout_curve.append(holdout_loss)
        if best_loss is None or holdout_loss < best_loss - MIN_IMPROVEMENT:
            self.best_weights, self.best_round = weights, len(self.holdout_curve)

    def is_over(self, settings: ImputerSettings) -> bool:
        n_rounds = len(self.holdout_curve)
        return (
            n_rounds >= settings.max_rounds
            or n_rounds - self.best_round >= settings.patience
        )


def _compute_gram_matrices(
    rows: DataFrame, keys: Sequence[str], values_col: str, shape: tuple[int, ...]
) -> np.ndarray:
    """Return Gram matrices of the first ``shape[-1]`` entries of ``values_col``, indexed by the integer ``keys``."""
    factors_df = rows.selectExpr(
        *keys,
        values_col,
        f"posexplode(slice({values_col}, 1, {shape[-1]})) AS (place, factor)",
    )
    products = sql.array(f"sum(factor * {values_col}[{j}])" for j in range(shape[-1]))
    matrices = np.zeros(shape)
    for *index, sums in summarize(
        factors_df.filter("factor != 0"), [*keys, "place"], sums=products
    ).collect():
        matrices[tuple(index)] = sums
    return matrices


def _fit_weights_sql(weights: Mapping[int, np.ndarray]) -> str:
    """Return SQL for the per-field weights of a row's ``fit_no``. A literal avoids copying them into every row."""
    per_fit = [
        sql.array(map(sql.doubles, weights.get(fit_no, [])))
        for fit_no in range(max(weights) + 1)
    ]
    return f"{sql.array(per_fit)}[fit_no]"


class _Descent:
    """Descent passes over materialized, standardized rows with ``fit_no``, ``id``, ``holdout`` and raw core fields."""

    def __init__(
        self,
        rows: DataFrame,
        design: DesignLayout,
        masker: CellMasker,
        settings: ImputerSettings,
    ):
        self.spark = rows.sparkSession
        self._rows = rows
        self._design = design
        self._masker = masker
        self._settings = settings

    def _of_fits(self, fits: Sequence[int], repeats: Sequence[int]) -> DataFrame:
        """Filter to the given fits. ``repeats`` is joined in as data so every round reuses the same generated code."""
        records = [{"fit_no": fit_no, "repeats": repeats} for fit_no in fits]
        fits_df = create_literal_df(
            self.spark, "fit_no int, repeats array<int>", records
        )
        return self._rows.join(F.broadcast(fits_df), "fit_no")

    def _masked(self, fits: Sequence[int], round_no: int) -> DataFrame:
        """Explode to one row per mask, with its ``hidden`` bitmask. Holdout masks are the same in every round."""
        n_masks = self._settings.masks_per_row
        n_holdout_masks = self._settings.holdout_masks
        rows = self._of_fits(
            fits, list(range(round_no * n_masks, (round_no + 1) * n_masks))
        )
        repeats = f"IF(holdout, sequence(-{n_holdout_masks}, -1), repeats)"
        return self._masker.hide(
            rows.selectExpr("*", f"explode({repeats}) AS repeat_no"), "training"
        )

    def _hidden_cells(self, fits: Sequence[int], round_no: int) -> DataFrame:
        """Return one assembled row per masked ``field``, with its ``target``."""
        masked_df = self._masked(fits, round_no)
        bits = field_bits(self._design.core)
        targets = sql.array(
            f"IF({sql.has_bit('hidden', bit)}, _z_{name}, NULL)"
            for name, bit in bits.items()
        )
        # Split codegen: masking and assembly in one generated method would be too large for the JVM to compile.
        columns = [
            f"{sql.with_split_codegen('fit_no')} AS fit_no",
            "holdout",
            "_values",
            "_level_slots",
        ]
        assembled_df = self._design.assemble(masked_df, "hidden").selectExpr(
            *columns, f"{targets} AS targets"
        )
        cells_df = assembled_df.selectExpr(
            "*", "posexplode_outer(targets) AS (field, target)"
        )
        return cells_df.filter("target IS NOT NULL").drop("targets")

    def _grams(self, n_fits: int) -> np.ndarray:
        cells_df = self._hidden_cells(range(n_fits), 0).filter("NOT holdout")
        size = self._design.n_dense
        return _compute_gram_matrices(
            cells_df,
            ["fit_no", "field"],
            "_values",
            (n_fits, len(self._design.core), size, size),
        )

    def curvatures(self, n_fits: int) -> np.ndarray:
        """Return the Gram matrix of the dense inputs per fit and field, averaged over the first round's cells."""
        grams = self._grams(n_fits)
        return grams / np.maximum(grams[..., :1, :1], 1)

    def _errors(self, weights: Mapping[int, np.ndarray], round_no: int) -> DataFrame:
        """Return masked cells with their prediction ``error``. The sum is unrolled because a loop gets no codegen."""
        n_dense = self._design.n_dense
        field_weights = f"{_fit_weights_sql(weights)}[field]"
        terms = [f"_values[{i}] * _weights[{i}]" for i in range(n_dense)]
        terms += [
            f"{field_weights}[_level_slots[{i}]]"
            for i in range(self._design.n_categories)
        ]
        cells_df = with_sql(
            self._hidden_cells(list(weights), round_no),
            {"_weights": f"slice({field_weights}, 1, {n_dense})"},
        )
        columns = [
            "fit_no",
            "holdout",
            f"{sql.with_split_codegen('field')} AS field",
            "_values",
            "_level_slots",
        ]
        return cells_df.selectExpr(*columns, f"target - {sql.total(terms)} AS error")

    def _slot_sums(self, weights: Mapping[int, np.ndarray], round_no: int) -> DataFrame:
        """Aggregate negative gradients (``pulls``), cell counts and losses per slot.

        A cell counts once in the slot of each of its levels, and once in slot 0, which holds all dense gradients.
        """
        delta = sql.literal(float(self._settings.delta))
        terms_df = self._errors(weights, round_no).selectExpr(
            "*",
            f"greatest(-{delta}, least({delta}, error)) AS pull",
            "explode_outer(IF(holdout, array(0), array(0) || _level_slots)) AS slot",
        )
        dense_sums = [
            f"sum(_values[{i}] * pull) FILTER (WHERE slot = 0)"
            for i in range(self._design.n_dense)
        ]
        return summarize(
            terms_df,
            ["fit_no", "holdout", "field", "slot"],
            pulls=f"IF(slot = 0 AND NOT holdout, {sql.array(dense_sums)}, array(sum(pull)))",
            n="count(*)",
            loss=F.sum(huber_loss("error", self._settings.delta)),
        )

    def measure(
        self, weights: Mapping[int, np.ndarray], round_no: int
    ) -> dict[int, np.ndarray]:
        """Return each fit's negative gradient, cell count and loss sums, indexed by holdout flag, field and slot.

        Among the dense slots, only the intercept has a cell count and loss.
        """
        sums = {
            fit_no: np.zeros((3, 2, *fit_weights.shape))
            for fit_no, fit_weights in weights.items()
        }
        for row in self._slot_sums(weights, round_no).collect():
            field_sums = sums[row.fit_no][:, int(row.holdout), row.field]
            field_sums[0, row.slot : row.slot + len(row.pulls)] = row.pulls
            field_sums[1:, row.slot] = row.n, row.loss
        return sums

    def step(
        self,
        weights: np.ndarray,
        curvatures: np.ndarray,
        neg_grads: np.ndarray,
        counts: np.ndarray,
    ) -> np.ndarray:
        """Return the weight update that minimizes the upper bound on one fit's loss.

        Dense weights are solved jointly. Each level is updated independently, by the part of its gradient that the
        intercept does not explain. Level updates are damped because all categorical features are updated at once.
        """
        size = self._design.n_dense
        ridge = self._settings.ridge
        n_cells = counts[:, :1]
        penalized = neg_grads - ridge * weights
        dense_step = np.linalg.solve(
            curvatures * n_cells[..., None] + ridge * np.eye(size),
            penalized[:, :size, None],
        )
        explained = counts * neg_grads[:, :1] / np.maximum(n_cells, 1)
        level_step = (
            (penalized - explained) / (counts + ridge) / (self._design.n_categories + 1)
        )
        return np.hstack([dense_step[..., 0], level_step[:, size:]])


class _BatchedDescent(_Descent):
    """Vectorized variant for large inputs: the same sums over the same masks, via matrix products on Arrow batches."""

    def _summed(
        self,
        masked_df: DataFrame,
        shapes: Mapping[int, tuple[int, ...]],
        add_batch: Callable[[np.ndarray, int, pa.RecordBatch], None],
    ) -> dict[int, np.ndarray]:
        """Accumulate each fit's rows into an array of its shape with ``add_batch``. Tasks emit only nonzero entries."""

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            totals = {fit_no: np.zeros(shape) for fit_no, shape in shapes.items()}
            for batch in batches:
                fits = batch["fit_no"].to_numpy()
                for fit_no in np.unique(fits).tolist():
                    add_batch(
                        totals[fit_no],
                        fit_no,
                        (
                            batch
                            if (fits == fit_no).all()
                            else batch.filter(fits == fit_no)
                        ),
                    )
            for fit_no, acc in totals.items():
                cells = np.flatnonzero(acc)
                yield pa.record_batch(
                    {
                        "fit_no": np.full(len(cells), fit_no),
                        "cell": cells,
                        "total": acc.take(cells),
                    }
                )

        ship_package(self.spark)
        columns = [
            "fit_no",
            "holdout",
            "hidden",
            "_level_slots",
            *[f"_z_{name}" for name in self._design.numeric],
        ]
        partial_df = masked_df.select(*columns).mapInArrow(
            sum_partition, "fit_no bigint, cell bigint, total double"
        )
        sums = {fit_no: np.zeros(shape) for fit_no, shape in shapes.items()}
        for fit_no, cell, total in summarize(
            partial_df, ["fit_no", "cell"], total="sum(total)"
        ).collect():
            sums[fit_no].flat[cell] = total
        return sums

    def _grams(self, n_fits: int) -> np.ndarray:
        design = self._design

        def add_batch(grams: np.ndarray, _fit_no: int, batch: pa.RecordBatch) -> None:
            values, _, is_target = design.assemble_batch(batch)
            for gram, row_mask in zip(grams, is_target):
                selected = values.compress(row_mask, axis=1)
                gram += selected @ selected.T

        shapes = dict.fromkeys(
            range(n_fits), (len(design.core), design.n_dense, design.n_dense)
        )
        return np.array(
            list(
                self._summed(
                    self._masked(range(n_fits), 0).filter("NOT holdout"),
                    shapes,
                    add_batch,
                ).values()
            )
        )

    def measure(
        self, weights: Mapping[int, np.ndarray], round_no: int
    ) -> dict[int, np.ndarray]:
        design = self._design
        n_dense = self._design.n_dense
        delta = self._settings.delta

        def add_batch(sums: np.ndarray, fit_no: int, batch: pa.RecordBatch) -> None:
            (values, targets, is_target), fit_weights = (
                design.assemble_batch(batch),
                weights[fit_no],
            )
            holdout = batch["holdout"].to_numpy(zero_copy_only=False)
            slots = (
                batch["_level_slots"]
                .flatten()
                .to_numpy()
                .reshape(len(batch), design.n_categories)
                .T
            )
            predictions = fit_weights[:, :n_dense] @ values + sum(
                fit_weights.take(idx, axis=1) for idx in slots
            )
            errors = np.where(is_target, targets - predictions, 0)
            clipped_errors = errors.clip(-delta, delta)
            terms = np.array(
                [
                    clipped_errors,
                    is_target,
                    clipped_errors * (errors - clipped_errors / 2),
                ]
            )
            sums[..., 0] += (terms @ np.array([~holdout, holdout], float).T).swapaxes(
                1, 2
            )
            sums[0, 0, :, 1:n_dense] += (clipped_errors * ~holdout) @ values[1:].T
            cells = np.flatnonzero(is_target & ~holdout)
            fields, rows = np.divmod(cells, len(batch))
            flat_idx = fields * fit_weights.shape[1] + slots.take(rows, axis=1)
            for total, term in zip(sums[:, 0], terms):
                np.add.at(
                    total.reshape(-1),
                    flat_idx.ravel(),
                    np.tile(term.take(cells), len(flat_idx)),
                )

        shapes = {
            fit_no: (3, 2, *fit_weights.shape)
            for fit_no, fit_weights in weights.items()
        }
        return self._summed(self._masked(list(weights), round_no), shapes, add_batch)


def _run_descent(
    descent: _Descent, shapes: Sequence[tuple[int, int]], settings: ImputerSettings
) -> list[FitHistory]:
    """Train all fits until each stops. One pass evaluates the current weights and computes the next step's gradient."""
    weights = {fit_no: np.zeros(shape) for fit_no, shape in enumerate(shapes)}
    histories = [FitHistory(fit_weights) for fit_weights in weights.values()]
    curvatures, sums = run_concurrently(
        descent.spark,
        lambda: descent.curvatures(len(shapes)),
        lambda: descent.measure(weights, 0),
    )
    for round_no in range(1, settings.max_rounds + 1):
        weights = {
            fit_no: fit_weights
            + min(1, 3 / round_no)
            * descent.step(fit_weights, curvatures[fit_no], *sums[fit_no][:2, 0])
            for fit_no, fit_weights in weights.items()
            if not histories[fit_no].is_over(settings)
        }
        if not weights:
            break
        sums = descent.measure(weights, round_no)
        for fit_no, fit_weights in weights.items():
            _, n_cells, losses = sums[fit_no][..., 0].sum(axis=-1).tolist()
            histories[fit_no].record(
                fit_weights,
                *[loss / n if n else None for loss, n in zip(losses, n_cells)],
            )
    return histories


def _remove_self_dependence(weights: np.ndarray, design: DesignLayout) -> np.ndarray:
    """Merge a field's missingness interactions into the main effects, so it is always predicted as if masked."""
    merged = weights.copy()
    for field_weights, name in zip(merged, design.core):
        for main, interaction in design.own_products(name):
            field_weights[[main, interaction]] = (
                field_weights[main] + field_weights[interaction],
                0,
            )
    return merged


def _find_shared_slots(inputs: Sequence[ImputerInputs]) -> np.ndarray:
    """Return each fit's slot, with one row per numeric feature, missing-value level and level common to all fits."""
    per_fit = [fit.first_slots for fit in inputs]
    offsets = {
        name: np.array([first_slots[name] for first_slots in per_fit])
        for name in per_fit[0]
    }
    shared_df = VocabularyEncoder.side_by_side([fit.levels for fit in inputs]).filter(
        "forall(position, own -> own IS NOT NULL)"
    )
    level_slots = [
        offsets[name] + FIRST_TOKEN + pos
        for name, pos in shared_df.select("feature", "position").collect()
    ]
    numeric_slots = [
        [slot] * len(inputs) for slot in range(1, 1 + len(inputs[0].moments))
    ]
    return np.array(
        [
            *numeric_slots,
            *[offset + MISSING_TOKEN for offset in offsets.values()],
            *level_slots,
        ]
    )


@releasing_tables()
def _compute_latent_axes(
    rows: DataFrame,
    inputs: Sequence[ImputerInputs],
    weights: Sequence[np.ndarray],
    n_axes: int,
) -> Directions:
    """Return each fit's aligned principal axes. The intercept entry centers the latents on the fit's training rows."""
    design = inputs[0].design
    sizes = [fit.n_slots for fit in inputs]
    predictions = [
        design.guess(f"{sql.array(map(sql.doubles, field_weights))}[fit_no]")
        for field_weights in zip(*weights)
    ]
    completed_df = design.completed(design.assemble(rows, "0"), predictions)
    covariances, shared_slots = run_concurrently(
        rows.sparkSession,
        lambda: Covariances(completed_df, sizes, 1 + len(design.numeric)),
        lambda: _find_shared_slots(inputs),
    )
    aligned = align_axes(
        compute_principal_axes(covariances.times, sizes, n_axes), shared_slots, n_axes
    )
    for axes, mean in zip(aligned, covariances.means):
        axes[:, 0] -= axes @ mean
    return aligned


def fit_imputers(
    rows: DataFrame,
    inputs: Sequence[ImputerInputs],
    masker: CellMasker,
    settings: ImputerSettings,
) -> tuple[list[Imputer], list[FitHistory]]:
    """Fit one imputer per item of ``inputs``, on the ``rows`` whose ``fit_no`` is that item's index.

    The rows must be materialized and standardized by their item, and also have ``id``, the raw core fields and a
    ``holdout`` flag.
    """
    design = inputs[0].design
    shapes = [(len(design.core), fit.n_slots) for fit in inputs]
    if (
        sum((n_fields + settings.latent_size) * n_slots for n_fields, n_slots in shapes)
        > MAX_MODEL_INPUTS
    ):
        raise DataError(
            f"the imputers cannot hold more than {MAX_MODEL_INPUTS} weights; their shapes are {shapes}"
        )
    max_latents = (
        len(design.numeric) + min(fit.n_slots for fit in inputs) - design.n_dense
    )
    if settings.latent_size > max_latents:
        raise SettingsError(
            f"there cannot be more latents than the {max_latents} numeric features and levels"
        )
    descent = (_Descent if rows.count() < MIN_BATCHED_ROWS else _BatchedDescent)(
        rows, design, masker, settings
    )
    histories = _run_descent(descent, shapes, settings)
    weights = [
        _remove_self_dependence(history.best_weights, design) for history in histories
    ]
    imputers = [
        Imputer(fit, fit_weights.tolist()) for fit, fit_weights in zip(inputs, weights)
    ]
    if settings.latent_size:
        axes = _compute_latent_axes(rows, inputs, weights, settings.latent_size)
        imputers = [
            replace(imputer, axes=fit_axes.tolist())
            for imputer, fit_axes in zip(imputers, axes)
        ]
    return imputers, histories
