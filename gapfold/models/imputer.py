"""Per-fold imputers that predict the core fields from the other raw features.

Each core field has a linear model over standardized numeric features, availability flags and category levels.
Interactions between a core value and another field's missingness let the weights adapt to the missingness pattern. A
field is only a training target while masked, so its own value never leaks into its reconstruction. The weights are
fitted in :mod:`gapfold.models.imputer_fitting`.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate, permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from gapfold.errors import SettingsError
from gapfold.functions import sql
from gapfold.functions.patterns import field_bits
from gapfold.operators.reconstruction import impute_missing, latent_columns
from gapfold.operators.reshape import with_sql
from gapfold.operators.vocabularies import VocabularyEncoder
from gapfold.sources import files


@dataclass(frozen=True)
class ImputerSettings:
    """Imputer hyperparameters. A ``latent_size`` of 0 disables latents.

    The Huber loss is quadratic up to ``delta`` standard deviations and linear beyond. Each round samples
    ``masks_per_row`` new masks. Training stops after ``max_rounds``, or after ``patience`` rounds without improvement
    in the holdout loss, which uses ``holdout_masks`` fixed masks. ``ridge`` is the L2 penalty on each weight,
    expressed as an equivalent number of training cells.
    """

    delta: float = 1.0
    max_rounds: int = 8
    patience: int = 3
    ridge: float = 10.0
    holdout_fraction: float = 0.1
    masks_per_row: int = 2
    holdout_masks: int = 3
    latent_size: int = 0

    def __post_init__(self) -> None:
        counts = [
            self.max_rounds,
            self.patience,
            self.masks_per_row,
            self.holdout_masks,
            self.latent_size + 1,
        ]
        if min(counts) < 1 or not (self.delta > 0 and self.ridge > 0):
            raise SettingsError(f"imputer settings out of range: {self}")


@dataclass(frozen=True)
class DesignLayout:
    """Layout of a design matrix row: feature ``_values`` and the ``_slots`` (indices) of their weights.

    Dense values come first: the intercept, the ``numeric`` features, their availability flags and the interaction
    terms. Each of the ``n_categories`` categorical features then adds a 1 in the slot of its level.
    """

    core: Sequence[str]
    numeric: Sequence[str]
    n_categories: int

    @property
    def _dense(self) -> list[str]:
        values = {name: f"coalesce(_seen_{name}, 0D)" for name in self.numeric}
        available = {name: f"double(_seen_{name} IS NOT NULL)" for name in self.numeric}
        interactions = [
            f"IF(_seen_{other} IS NULL, {values[name]}, 0D)"
            for name, other in permutations(self.core, 2)
        ]
        return ["1D", *values.values(), *available.values(), *interactions]

    @property
    def n_dense(self) -> int:
        return len(self._dense)

    def assemble(self, standardized_df: DataFrame, mask_col: str) -> DataFrame:
        """Add ``_values`` and ``_slots``, treating the cells in the ``mask_col`` bitmask as missing."""
        visible = {f"_seen_{name}": f"_z_{name}" for name in self.numeric}
        for name, bit in field_bits(self.core).items():
            visible[f"_seen_{name}"] = (
                f"IF({sql.has_bit(mask_col, bit)}, NULL, _z_{name})"
            )
        values = sql.array([*self._dense, *["1D"] * self.n_categories])
        slots = f"concat(sequence(0, {self.n_dense - 1}), _level_slots)"
        return with_sql(
            with_sql(standardized_df, visible), {"_values": values, "_slots": slots}
        )

    def assemble_batch(
        self, batch: pa.RecordBatch
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """NumPy equivalent of :meth:`assemble` for an Arrow batch with a ``hidden`` bitmask column.

        Returns the dense values, the core fields' z-scores, and flags for the core cells that are observed but masked.
        Each matrix has one column per input row.
        """
        columns = [batch[f"_z_{name}"] for name in self.numeric]
        core_idx = list(map(self.numeric.index, self.core))
        z_scores = np.array([column.fill_null(0).to_numpy() for column in columns])
        visible = np.array(
            [column.is_valid().to_numpy(zero_copy_only=False) for column in columns]
        )
        bits = np.array(list(field_bits(self.core).values()))[:, None]
        is_target = visible[core_idx] & (batch["hidden"].to_numpy() & bits != 0)
        visible[core_idx] &= ~is_target
        values = np.where(visible, z_scores, 0)
        interactions = [values[i] * ~visible[j] for i, j in permutations(core_idx, 2)]
        return (
            np.array([np.ones(len(batch)), *values, *visible, *interactions]),
            z_scores[core_idx],
            is_target,
        )

    def guess(self, weights: str) -> str:
        """Return SQL that predicts a z-score as the dot product of an assembled row and the ``weights`` array."""
        return sql.sum_over(
            "at",
            self.n_dense + self.n_categories,
            f"_values[at] * {weights}[_slots[at]]",
        )

    def own_products(self, field: str) -> list[tuple[int, int]]:
        """Return the slots of each other core value and of its interaction with the missingness of ``field``."""
        offset = 1 + 2 * len(self.numeric)
        pairs = enumerate(permutations(self.core, 2), offset)
        return [
            (1 + self.numeric.index(name), slot)
            for slot, (name, other) in pairs
            if other == field
        ]

    def completed(
        self, assembled_df: DataFrame, predictions: Sequence[str]
    ) -> DataFrame:
        """Reduce ``_values`` and ``_slots`` to the inputs of the latent projection: intercept, z-scores and levels.

        Missing or masked core fields are filled with their ``predictions``, and other missing numeric features with 0.
        """
        fill_values = dict(zip(self.core, predictions))
        z_scores = [
            f"coalesce(_seen_{name}, {fill_values.get(name, '0D')})"
            for name in self.numeric
        ]
        values = sql.array(["1D", *z_scores, *["1D"] * self.n_categories])
        return with_sql(
            assembled_df,
            {
                "_values": values,
                "_slots": f"concat(sequence(0, {len(z_scores)}), _level_slots)",
            },
        )

    def latent(self, axis: str) -> str:
        """Return SQL that projects a :meth:`completed` row onto ``axis``, an array with one entry per slot."""
        return sql.sum_over(
            "at",
            1 + len(self.numeric) + self.n_categories,
            f"_values[at] * {axis}[_slots[at]]",
        )


@dataclass(frozen=True)
class ImputerInputs:
    """A training fold's mean and standard deviation per numeric feature, and its vocabulary per categorical feature."""

    core: Sequence[str]
    moments: Mapping[str, Sequence[float]]
    levels: VocabularyEncoder

    @property
    def design(self) -> DesignLayout:
        return DesignLayout(self.core, list(self.moments), len(self.levels.values))

    @property
    def n_slots(self) -> int:
        return self.design.n_dense + sum(self.levels.token_counts().values())

    @property
    def first_slots(self) -> dict[str, int]:
        """The slot of token 0 for each categorical feature. Its remaining tokens occupy the following slots."""
        sizes = self.levels.token_counts().values()
        return dict(
            zip(self.levels.values, accumulate(sizes, initial=self.design.n_dense))
        )

    def z_score(self, name: str) -> str:
        mean, std = map(sql.literal, self.moments[name])
        return f"({sql.observed(name)} - {mean}) / {std}"

    def in_original_units(self, z_score: str, name: str) -> str:
        mean, std = map(sql.literal, self.moments[name])
        return f"{z_score} * {std} + {mean}"

    def standardize(self, df: DataFrame) -> DataFrame:
        """Add ``_z_<name>`` for each numeric feature, and ``_level_slots``. No two levels share a slot."""
        slots = sql.array(
            f"{name}_token + {offset}" for name, offset in self.first_slots.items()
        )
        z_scores = {f"_z_{name}": self.z_score(name) for name in self.moments}
        return with_sql(
            self.levels.tokens(df),
            z_scores | {"_level_slots": f"CAST({slots} AS array<int>)"},
        )

    def assemble(self, df: DataFrame, mask_col: str) -> DataFrame:
        return self.design.assemble(self.standardize(df), mask_col)


@dataclass(frozen=True)
class Imputer:
    """One fold's model: ``weights`` per core field and optional latent ``axes``, each with one entry per slot.

    Latents are projections of a row's numeric and categorical features after imputing its missing core fields.
    """

    inputs: ImputerInputs
    weights: Sequence[Sequence[float]]
    axes: Sequence[Sequence[float]] = ()

    def reconstruct(self, df: DataFrame, mask_col: str = "0") -> DataFrame:
        """Add ``recon_<field>`` in original units for every core field, and ``latent`` if fitted.

        ``mask_col`` names a bitmask column of fields to treat as missing. A field never observed
        in training is reconstructed as its default mean.
        """
        design = self.inputs.design
        core = self.inputs.core
        predictions = {
            f"_guess_{name}": design.guess(sql.doubles(weights))
            for name, weights in zip(core, self.weights)
        }
        encoded_df = with_sql(self.inputs.assemble(df, mask_col), predictions)
        output_exprs = [
            f"{self.inputs.in_original_units(f'_guess_{name}', name)} AS recon_{name}"
            for name in core
        ]
        if self.axes:
            encoded_df = design.completed(encoded_df, list(predictions))
            output_exprs.append(
                f"{sql.array(design.latent(sql.doubles(axis)) for axis in self.axes)} AS latent"
            )
        return encoded_df.selectExpr(*map(sql.quoted, df.columns), *output_exprs)

    def impute(self, df: DataFrame) -> DataFrame:
        """Add the classifier features: the imputed core fields, their flags, and one column per latent."""
        imputed_df = impute_missing(self.reconstruct(df), self.inputs.core)
        return with_sql(
            imputed_df,
            {
                name: f"latent[{i}]"
                for i, name in enumerate(latent_columns(len(self.axes)))
            },
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        self.inputs.levels.save(folder)
        inputs = {"core": self.inputs.core, "moments": self.inputs.moments}
        state = {"inputs": inputs, "weights": self.weights, "axes": self.axes}
        files.create_json(spark, f"{folder}/imputer.json", state)

    @classmethod
    def load(cls, spark: SparkSession, folder: str, n_imputers: int = 1) -> Imputer:
        state = files.read_json(spark, f"{folder}/imputer.json")
        return cls(
            ImputerInputs(
                **state.pop("inputs"),
                levels=VocabularyEncoder.load(spark, folder, n_imputers),
            ),
            **state,
        )


def join_shared_lookups(
    df: DataFrame, imputers: Sequence[Imputer]
) -> tuple[DataFrame, list[Imputer]]:
    """Join each category's lookup once for all ``imputers``. Return the result and imputers that reuse those joins."""
    if not imputers:
        return df, []
    joined_df, encoders = VocabularyEncoder.look_up_together(
        df, [imp.inputs.levels for imp in imputers]
    )
    return joined_df, [
        replace(imp, inputs=replace(imp.inputs, levels=enc))
        for imp, enc in zip(imputers, encoders)
    ]
