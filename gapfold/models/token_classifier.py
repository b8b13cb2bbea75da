"""A classifier that treats every distinct feature value as a token.

A factorization machine learns a weight and a small embedding per token, ignoring numeric magnitude. It
captures effects of exact values that trees smooth over, which makes it useful in a blend.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.ml.classification import FMClassificationModel, FMClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapfold.errors import SettingsError
from gapfold.functions.numeric import logit_cross_entropy
from gapfold.models.folds import Dataset, FitKey, Folds, assign_folds, scoring_columns
from gapfold.models.indicators import with_one_hot_vector
from gapfold.models.runs import build_result_tables
from gapfold.models.token_blocks import fit_iteration_checkpoints
from gapfold.operators.auc import roc_auc
from gapfold.operators.reshape import (
    explode_values,
    explode_training_folds,
    union_all,
    union_with_source,
)
from gapfold.operators.sampling import mark_holdout, sample_size
from gapfold.operators.scorecards import ClassifierGate
from gapfold.operators.vocabularies import (
    VocabularyEncoder,
    exact_value_exprs,
    fit_vocabularies,
)
from gapfold.runtime import (
    checkpoint_df,
    map_concurrently,
    materialized,
    run_concurrently,
)
from gapfold.sources.versions import Version
from gapfold.sources.workspace import Workspace, utc_now
from gapfold.spec import digest

# At or above this many training rows, the per-row cost outweighs the startup overhead of a Python pass.
MIN_BLOCKED_ROWS = 50_000

_SCORED_KEYS = ("fold", "split", "id", "label", "bits")


@dataclass(frozen=True)
class TokenSettings:
    """Token classifier settings. ``lengths`` are the candidate iteration counts, compared on the holdout set.

    Set ``only_fold`` for a single-fold probe run, or ``sample_rows`` for a smoke run.
    """

    factors: int = 4
    step_size: float = 0.03
    lengths: tuple[int, ...] = (4, 8, 16)
    holdout_fraction: float = 0.1
    unlabelled_values: bool = False
    n_folds: int = 5
    seed: int = 42
    only_fold: int | None = None
    sample_rows: int | None = None

    def __post_init__(self) -> None:
        if self.only_fold is not None and not 0 <= self.only_fold < self.n_folds:
            raise SettingsError(f"there is no fold {self.only_fold}")

    @property
    def mode(self) -> str:
        if self.sample_rows is not None:
            return "smoke"
        return "full" if self.only_fold is None else "probe"


def _score(model: FMClassificationModel, features_df: DataFrame) -> DataFrame:
    outputs = {
        "prediction": vector_to_array("probability")[1],
        "logit": vector_to_array("rawPrediction")[1],
    }
    return (
        model.transform(features_df)
        .withColumns(outputs)
        .select(*_SCORED_KEYS, *outputs)
    )


def _fit_fold(
    features_df: DataFrame,
    settings: TokenSettings,
    token_counts: Mapping[str, int],
    n_rows: int,
    n_tasks: int,
) -> tuple[FMClassificationModel, DataFrame]:
    """Select the iteration count on the holdout set, then refit on all ``n_rows`` training rows.

    Returns the model and its training history. Small datasets use MLlib; large ones use block-based training.
    """
    estimator = FMClassifier(
        factorSize=settings.factors,
        stepSize=settings.step_size,
        tol=0.0,
        seed=settings.seed,
    )
    use_blocks = n_rows >= MIN_BLOCKED_ROWS

    def fit_models(
        df: DataFrame, lengths: Sequence[int]
    ) -> dict[int, FMClassificationModel]:
        if use_blocks:
            return fit_iteration_checkpoints(
                estimator, df, token_counts, n_rows, lengths
            )
        return {
            length: estimator.fit(df, {estimator.maxIter: length}) for length in lengths
        }

    train_df = features_df.filter(F.col("split") == "train")
    train_df = train_df if use_blocks else train_df.coalesce(n_tasks).persist()
    try:
        models, holdout_df = fit_models(
            train_df.filter(~F.col("holdout")), settings.lengths
        ), train_df.filter("holdout")
        holdout_df = (
            materialized(holdout_df.select(*_SCORED_KEYS, "features"))
            if use_blocks
            else holdout_df
        )
        scored_df = union_all(
            _score(models[length], holdout_df).withColumn("length", F.lit(length))
            for length in settings.lengths
        )
        losses = scored_df.groupBy("fold", "length").agg(
            F.avg(logit_cross_entropy(F.col("logit"), F.col("label"))).alias(
                "holdout_loss"
            )
        )
        history = checkpoint_df(
            losses.join(
                roc_auc(scored_df, ["length"]).select(
                    "length", F.col("auc").alias("holdout_auc")
                ),
                "length",
            )
        )
        best_row = history.orderBy(
            F.desc_nulls_last("holdout_auc"), "holdout_loss", "length"
        ).first()
        length = best_row.length if best_row else min(settings.lengths)
        return fit_models(train_df, [length])[length], history.withColumn(
            "selected", F.col("length") == length
        )
    finally:
        train_df.unpersist()


def _tokenize(
    folds: Folds,
    test_df: DataFrame,
    encoder: VocabularyEncoder,
    settings: TokenSettings,
) -> DataFrame:
    """Encode the 'train', 'valid' and 'test' rows of each selected fold with that fold's vocabulary."""
    train_df = explode_training_folds(folds.rows, folds.n_folds)
    splits = {
        "train": mark_holdout(
            train_df, settings.holdout_fraction, settings.seed, folds.spec.label
        ),
        "valid": folds.rows,
        "test": explode_values(test_df, "fold", range(folds.n_folds)),
    }
    df = union_with_source(splits, "split")
    if settings.only_fold is not None:
        df = df.filter(F.col("fold") == settings.only_fold)
    columns = [
        "fold",
        "split",
        "holdout",
        *scoring_columns(folds.spec),
        *[f"{name}_token" for name in folds.spec.raw],
    ]
    return materialized(encoder.tokens(df).select(*columns), ["fold"])


def cross_validate_tokens(
    workspace: Workspace,
    data: Dataset,
    settings: TokenSettings = TokenSettings(),
    gate: ClassifierGate = ClassifierGate(),
) -> Version:
    """Cross-validate the token classifier and publish it as a run.

    In addition to ``oof``, ``test`` and ``metrics``, the run contains its ``folds``, ``vocabularies``, training
    ``history``, ``fold_metrics``, the ``gate`` decision and each fold's model.
    """
    spark = workspace.spark
    seeds = [settings.seed]
    started_at = utc_now()
    run_id = (
        f"tokens-{settings.mode}-{digest([asdict(settings), data.fingerprints])[:10]}"
    )
    version = workspace.output("runs", run_id).draft()
    size = (
        None if settings.sample_rows is None else sample_size(rows=settings.sample_rows)
    )
    folds_df = version.write("folds", assign_folds(data, settings.n_folds, seeds, size))
    folds = Folds(data.train, folds_df, data.spec, seeds, settings.n_folds)
    fits = [fit for fit in folds.fits if settings.only_fold in (None, fit.fold)]

    value_exprs = exact_value_exprs(data.spec)
    vocab_df = fit_vocabularies(
        folds.rows,
        value_exprs,
        folds.n_folds,
        data.test if settings.unlabelled_values else None,
    )
    vocabularies = version.write(
        "vocabularies",
        vocab_df.filter(F.col("with_test") == settings.unlabelled_values),
    )
    encoder = VocabularyEncoder(vocabularies, value_exprs)
    tokens_df = _tokenize(folds, data.test, encoder, settings)
    token_counts = {fit.name: encoder.for_fold(fit.fold).token_counts() for fit in fits}

    def run_fold(fit: FitKey) -> tuple[DataFrame, DataFrame]:
        features_df = with_one_hot_vector(
            tokens_df.filter(F.col("fold") == fit.fold),
            "features",
            token_counts[fit.name],
        )
        model, history = _fit_fold(
            features_df,
            settings,
            token_counts[fit.name],
            folds.n_training(fit),
            folds.n_tasks(fit),
        )
        predictions, _ = run_concurrently(
            spark,
            lambda: materialized(
                _score(model, features_df.filter(F.col("split") != "train"))
            ),
            lambda: model.save(f"{version.path}/models/{fit.name}"),
        )
        return predictions, history

    predictions, history = map(union_all, zip(*map_concurrently(spark, run_fold, fits)))
    predictions = predictions.withColumn("random_state", F.lit(settings.seed))
    fold_metrics = roc_auc(predictions.filter(F.col("split") == "valid"), ["fold"])
    version.write_all(
        build_result_tables(predictions, data, seeds)
        | {"history": history, "fold_metrics": fold_metrics}
    )
    gate_metrics = version.read("metrics").select(
        F.lit(settings.mode).alias("mode"),
        F.lit(len(fits)).alias("n_splits"),
        (F.col("n") / data.fingerprints["train"]["n_rows"]).alias("coverage"),
        F.col("oof_auc").alias("auc"),
        "core_incomplete_auc",
    )
    version.write("gate", gate.decide(gate_metrics))
    return version.commit(
        run_id=run_id,
        slug=f"tokens-{settings.mode}",
        status="completed",
        started_at=started_at,
        ended_at=utc_now(),
        settings=asdict(settings),
        config_hash=digest(asdict(settings)),
        random_states=seeds,
        n_splits=settings.n_folds,
        only_fold=settings.only_fold,
        completed_folds=[fit.name for fit in fits],
        slots=token_counts,
        git_sha=workspace.code_version,
        feature_groups="raw",
        data_hashes=data.fingerprints,
    )
