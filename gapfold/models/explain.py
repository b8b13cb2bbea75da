"""Permutation feature importance for a trained run."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapfold.errors import StorageError
from gapfold.models.folds import Dataset, FitKey, Folds
from gapfold.models.recipes import build_model_features
from gapfold.models.runs import StoredRun
from gapfold.models.tree_columns import ColumnTrees
from gapfold.operators.importance import permutation_importance
from gapfold.operators.reshape import union_all
from gapfold.runtime import map_concurrently, run_concurrently

# Tree models use columnar scoring for permuted inputs when a fold has at least this many validation rows.
MIN_ROWS_FOR_COLUMNAR_SCORING = 20_000


def compute_fold_importance(
    run: StoredRun, dataset: Dataset, repeats: int = 5, seed: int = 42
) -> DataFrame:
    """Compute each input's permutation importance for every saved fold model, on its full validation set.

    Derived features are permuted independently, not recomputed from permuted source columns. A feature's encoding
    depends only on its own value, so a large fold is encoded once and the encoded values are permuted.
    """
    manifest, spec = run.state.manifest, dataset.spec
    if manifest["data_hashes"]["train"] != dataset.fingerprints["train"]:
        raise StorageError(f"run {run.run_id} was trained on other data")
    models, folds = run_concurrently(
        run.spark,
        lambda: run.models(spec),
        lambda: Folds(
            dataset.train,
            run.fold_table,
            spec,
            manifest["random_states"],
            manifest["n_splits"],
        ),
    )

    def compute_importance(fit: FitKey) -> DataFrame:
        classifier = models.classifiers[fit]
        features = list(classifier.inputs.features)
        validation_df = build_model_features(
            folds.validation(fit), spec, models.imputers.get(fit)
        ).select("id", spec.label, *features)
        scorer = classifier.score
        is_large = folds.n_validation(fit) >= MIN_ROWS_FOR_COLUMNAR_SCORING
        if (
            is_large
            and not classifier.basis
            and (trees := ColumnTrees.of(classifier.model, features))
        ):
            validation_df = classifier.inputs.as_numbers(validation_df)
            scorer = trees.score
        importance_df = permutation_importance(
            validation_df, scorer, features, spec.label, repeats, seed
        )
        return importance_df.withColumns(
            {"random_state": F.lit(fit.seed), "fold": F.lit(fit.fold)}
        )

    return union_all(map_concurrently(run.spark, compute_importance, folds.fits))
