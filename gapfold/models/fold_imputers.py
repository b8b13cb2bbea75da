"""Per-fold imputers, stored with the fold table that identifies their training rows."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame

from gapfold.functions import sql
from gapfold.models.folds import FIT_COLUMNS, FitKey, Folds
from gapfold.models.imputer import (
    Imputer,
    ImputerInputs,
    ImputerSettings,
    join_shared_lookups,
)
from gapfold.models.imputer_fitting import fit_imputers
from gapfold.operators.cell_masks import CellMasker
from gapfold.operators.reshape import explode_training_folds, summarize, union_all
from gapfold.operators.sampling import mark_holdout
from gapfold.operators.scaling import compute_fold_moments
from gapfold.operators.vocabularies import category_levels
from gapfold.runtime import (
    map_concurrently,
    create_literal_df,
    materialized,
    run_concurrently,
)
from gapfold.sources.versions import Output, Version

LOSSES_SCHEMA = (
    "random_state int, fold int, round int, training_loss double, holdout_loss double"
)


def _fit_imputer_inputs(folds: Folds) -> dict[FitKey, ImputerInputs]:
    """Compute each fit's scaling statistics and category levels from its training rows only."""
    spec = folds.spec
    encoders = folds.encoders(folds.rows, category_levels(spec))
    moments = {
        (FitKey(seed, row.fold), row.feature): (row.mean, row.std)
        for seed in folds.seeds
        for row in compute_fold_moments(
            folds.of_seed(seed), spec.numeric, folds.n_folds
        ).collect()
    }
    return {
        fit: ImputerInputs(
            spec.core,
            {name: moments[fit, name] for name in spec.numeric},
            encoders[fit],
        )
        for fit in folds.fits
    }


def _build_training_rows(folds: Folds, holdout_fraction: float) -> DataFrame:
    """Materialize every fit's training rows, without labels and with a random ``holdout`` flag."""

    def build_seed_rows(seed: int) -> DataFrame:
        seed_df = folds.of_seed(seed).select("id", *FIT_COLUMNS, *folds.spec.raw)
        return mark_holdout(
            explode_training_folds(seed_df, folds.n_folds), holdout_fraction, seed
        )

    return materialized(union_all(map(build_seed_rows, folds.seeds)), FIT_COLUMNS)


def _standardize_per_fit(
    train_df: DataFrame, inputs: Mapping[FitKey, ImputerInputs]
) -> DataFrame:
    """Standardize each fit's training rows with that fit's statistics and tag them with ``fit_no``."""

    def standardize_fit(fit_no: int, fit: FitKey) -> DataFrame:
        fit_inputs = inputs[fit]
        columns = [
            f"{fit_no} AS fit_no",
            "id",
            "holdout",
            *fit_inputs.core,
            *[f"_z_{name}" for name in fit_inputs.moments],
        ]
        return fit_inputs.standardize(train_df.filter(fit.is_own)).selectExpr(
            *columns, "_level_slots"
        )

    return materialized(
        union_all(standardize_fit(*indexed_fit) for indexed_fit in enumerate(inputs))
    )


@dataclass(frozen=True)
class FoldImputers:
    """One stored imputer per fit, with the fold table they were trained on."""

    version: Version
    by_fit: Mapping[FitKey, Imputer]

    @property
    def fold_table(self) -> DataFrame:
        return self.version.read("folds")

    @classmethod
    def load(cls, output: Output, version_name: str | None = None) -> FoldImputers:
        """Load the imputers of the named version, defaulting to the current version."""
        spark = output.spark
        version = (
            Version(spark, f"{output.folder}/{version_name}")
            if version_name
            else output.current()
        )
        fits = [FitKey(*fit) for fit in version.manifest["fits"]]
        imputers = map_concurrently(
            spark,
            lambda fit: Imputer.load(spark, f"{version.path}/{fit.name}", len(fits)),
            fits,
        )
        return cls(version, dict(zip(fits, imputers)))

    @classmethod
    def fit(
        cls,
        output: Output,
        folds: Folds,
        masker: CellMasker,
        settings: ImputerSettings,
        **details: object,
    ) -> FoldImputers:
        """Fit and publish one imputer per fold, each using only its own training rows, without labels.

        Per-round losses are written to the ``losses`` table. The manifest records each fit's best round under
        ``selection``.
        """
        version = output.draft()
        inputs, train_df, _ = run_concurrently(
            folds.spark,
            lambda: _fit_imputer_inputs(folds),
            lambda: _build_training_rows(folds, settings.holdout_fraction),
            lambda: version.write("folds", folds.table),
        )
        standardized_df = _standardize_per_fit(train_df, inputs)
        (imputers, histories), row_counts = run_concurrently(
            folds.spark,
            lambda: fit_imputers(
                standardized_df, list(inputs.values()), masker, settings
            ),
            summarize(
                standardized_df,
                ["fit_no"],
                n_fit="count_if(NOT holdout)",
                n_holdout="count_if(holdout)",
            ).collect,
        )
        by_fit = dict(zip(folds.fits, imputers))
        map_concurrently(
            folds.spark,
            lambda fit: by_fit[fit].save(folds.spark, f"{version.path}/{fit.name}"),
            by_fit,
        )
        losses = [
            {
                "random_state": seed,
                "fold": fold,
                "round": round_no,
                "training_loss": training_loss,
                "holdout_loss": holdout_loss,
            }
            for (seed, fold), history in zip(folds.fits, histories)
            for round_no, (training_loss, holdout_loss) in enumerate(
                zip(history.training_curve, history.holdout_curve), start=1
            )
        ]
        version.write("losses", create_literal_df(folds.spark, LOSSES_SCHEMA, losses))
        selections = [
            {
                "n_fit": n_fit,
                "n_holdout": n_holdout,
                "holdout_curve": history.holdout_curve,
                "best_round": history.best_round,
            }
            for (_, n_fit, n_holdout), history in zip(sorted(row_counts), histories)
        ]
        version.commit(
            fits=folds.fits,
            settings=asdict(settings),
            mask_distribution={
                f"{bits:0{len(masker.fields)}b}": count
                for bits, count in masker.patterns.items()
            },
            selection={
                fit.name: selection for fit, selection in zip(folds.fits, selections)
            },
            **details,
        )
        return cls(version, by_fit)

    def out_of_fold(self, df: DataFrame, mask_expr: str = "0") -> DataFrame:
        """Reconstruct each row with the imputer that matches its ``random_state`` and ``fold``."""
        return union_all(
            imputer.reconstruct(df.filter(fit.is_own), mask_expr)
            for fit, imputer in self.by_fit.items()
        )

    def by_every_fold(self, df: DataFrame) -> DataFrame:
        """Reconstruct unlabelled rows with every imputer in a single scan. ``fold`` identifies the imputer used."""
        encoded_df, imputers = join_shared_lookups(df, list(self.by_fit.values()))
        result_cols = [f"_by_imputer_{index}" for index in range(len(imputers))]
        for fit, imputer, result_col in zip(self.by_fit, imputers, result_cols):
            reconstructed_df = imputer.reconstruct(encoded_df)
            result_struct = sql.struct(
                **{
                    name: name
                    for name in reconstructed_df.columns[len(encoded_df.columns) :]
                },
                fold=str(fit.fold),
            )
            encoded_df = reconstructed_df.selectExpr(
                *map(sql.quoted, encoded_df.columns), f"{result_struct} AS {result_col}"
            )
        return encoded_df.selectExpr(
            *map(sql.quoted, df.columns), f"inline({sql.array(result_cols)})"
        )
