"""Augment training folds with masked copies so that their missingness resembles the test table's."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gapfold.errors import SettingsError
from gapfold.functions.draws import uniform_to_index, uniform
from gapfold.functions.patterns import complete_bitmask, presence_bitmask
from gapfold.operators.features import mask_fields
from gapfold.operators.missingness import (
    cross_join_test_patterns,
    can_mask_to_target,
    count_patterns,
    share_ratio,
)
from gapfold.operators.ordering import with_shuffled_position
from gapfold.operators.reshape import explode_training_folds
from gapfold.operators.sampling import rounded_share
from gapfold.runtime import checkpoint_df, spread

_FIT_KEY = ["random_state", "fold"]
_POOL_KEY = ["random_state", "own_fold", "bits"]
_N_INTERVAL_BUCKETS = 1024
_COPIES_PER_BLOCK = 1 << 16


@dataclass(frozen=True)
class MaskingSettings:
    """Settings for how many masked copies to generate, which fields to mask and which rows to copy.

    By default, only rows with all ``fields`` present are copied. With ``compatible_sources``, a row is
    eligible if it has every field present in the sampled pattern. With ``weighted``, a copy's weight is
    proportional to its pattern's importance; otherwise it is 1, the same as an original row.
    """

    fields: tuple[str, ...]
    fraction: float = 0.2
    compatible_sources: bool = False
    weighted: bool = False

    def __post_init__(self) -> None:
        if not 0 <= self.fraction <= 1:
            raise SettingsError("the masking fraction must lie within [0, 1]")


def _find_pools_by_target(
    rows: DataFrame, test: DataFrame, masking: MaskingSettings, n_folds: int
) -> DataFrame:
    """Return the eligible source pools for each fold and ``target`` pattern, with the fold's training row count ``n``.

    A pool is the set of ``rows`` in one other fold that share a missingness pattern. ``importance`` omits the
    test table size, a constant factor that cancels out in both probabilities and weights.
    """
    pools = explode_training_folds(
        count_patterns(rows, masking.fields, _FIT_KEY), n_folds
    )
    pools_with_totals = pools.withColumn(
        "n", F.sum("rows").over(Window.partitionBy(*_FIT_KEY))
    )
    n_train = F.sum(F.expr("IF(bits = target, rows, 0)")).over(
        Window.partitionBy(*_FIT_KEY, "target")
    )
    compatible_pools = (
        cross_join_test_patterns(
            pools_with_totals, count_patterns(test, masking.fields), masking.fields
        )
        .filter(can_mask_to_target())
        .withColumn("importance", share_ratio(F.col("n_test"), n_train, F.col("n")))
    )
    if masking.compatible_sources:
        return compatible_pools
    return compatible_pools.filter(F.col("bits") == complete_bitmask(masking.fields))


def _build_sampling_intervals(pools: DataFrame, fraction: float) -> DataFrame:
    """Assign each (target, pool) pair in a fold a subinterval of [0, 1) whose width is its sampling probability.

    A target's probability is split across its pools by size, so every eligible row is equally likely.
    Small pools whose rows are each copied many times get multiple ``salts`` to avoid join skew.
    """
    fit_window = Window.partitionBy(*_FIT_KEY)
    ordered_window = fit_window.orderBy("target", "own_fold", "bits")
    pool_fraction = F.col("rows") / F.sum("rows").over(
        Window.partitionBy(*_FIT_KEY, "target")
    )
    copies_per_source = F.sum(F.expr("n_copies * (upper - lower) / rows")).over(
        Window.partitionBy(*_POOL_KEY)
    )
    return (
        pools.withColumn(
            "upper", F.sum(F.col("importance") * pool_fraction).over(ordered_window)
        )
        .withColumn("upper", F.col("upper") / F.max("upper").over(fit_window))
        .withColumn("lower", F.lag("upper", default=0.0).over(ordered_window))
        .withColumn("n_copies", rounded_share(fraction))
        .withColumn("salts", 1 + F.floor(copies_per_source / _COPIES_PER_BLOCK))
    )


def _generate_copy_numbers(options: DataFrame) -> DataFrame:
    """Generate ``copy_no`` from 1 to ``n_copies`` for each fold, in blocks distributed across all tasks."""
    n_copies = F.col("n_copies")
    start = F.col("start")
    blocks = (
        options.filter(n_copies > 0)
        .select(*_FIT_KEY, n_copies)
        .distinct()
        .withColumn(
            "start", F.explode(F.sequence(F.lit(1), n_copies, F.lit(_COPIES_PER_BLOCK)))
        )
    )
    copy_numbers = F.sequence(start, F.least(start + _COPIES_PER_BLOCK - 1, n_copies))
    return spread(blocks, *_FIT_KEY, "start").select(
        *_FIT_KEY, F.explode(copy_numbers).alias("copy_no")
    )


def _number_source_rows(
    rows: DataFrame, options: DataFrame, masking: MaskingSettings
) -> DataFrame:
    """Number the rows within each eligible pool and replicate them once per ``salt``."""
    keyed_df = rows.withColumnRenamed("fold", "own_fold").withColumn(
        "bits", presence_bitmask(masking.fields)
    )
    eligible_df = keyed_df.join(
        F.broadcast(options.select(*_POOL_KEY, "salts").distinct()), _POOL_KEY
    )
    numbered_df = with_shuffled_position(
        eligible_df, "source_no", _POOL_KEY, uniform("pool", "random_state", "id")
    )
    return numbered_df.withColumn(
        "salt", F.expr("explode(sequence(0, salts - 1))")
    ).drop("salts")


def generate_masked_copies(
    rows: DataFrame, test: DataFrame, masking: MaskingSettings, n_folds: int
) -> DataFrame:
    """Generate the masked copies for every training fold in one job.

    ``rows`` are raw labelled rows with their ``random_state`` and validation ``fold``. In the result,
    ``fold`` is the fold that trains on the copy, ``copy_no`` starts at 1, ``id`` and ``own_fold`` come from
    the source row, ``bits`` is the applied pattern and ``weight`` is the training weight.

    Patterns are sampled by how over-represented they are in ``test``, and source rows are sampled with
    replacement. Source rows are numbered once within their pool and each copy is matched to its source by an
    equi-join on that number, so rows are never replicated per fold or pattern.
    """
    intervals = checkpoint_df(
        _build_sampling_intervals(
            _find_pools_by_target(rows, test, masking, n_folds), masking.fraction
        )
    )
    # Every bucket of [0, 1) is equally likely, so this join is not skewed even if one pattern dominates.
    buckets = F.explode(
        F.sequence(
            uniform_to_index(F.col("lower"), _N_INTERVAL_BUCKETS),
            uniform_to_index(F.col("upper"), _N_INTERVAL_BUCKETS),
        )
    )
    samples = (
        _generate_copy_numbers(intervals)
        .withColumn("draw", uniform("pattern", *_FIT_KEY, "copy_no"))
        .withColumn("cell", uniform_to_index(F.col("draw"), _N_INTERVAL_BUCKETS))
        .join(
            intervals.withColumn("cell", buckets).hint("shuffle_hash"),
            [*_FIT_KEY, "cell"],
        )
        .filter((F.col("lower") <= F.col("draw")) & (F.col("draw") < F.col("upper")))
        .withColumn(
            "source_no",
            uniform_to_index(uniform("source", *_FIT_KEY, "copy_no"), F.col("rows")),
        )
    )
    weight = F.lit(1.0)
    if masking.weighted:
        mean_importance_df = samples.groupBy(*_FIT_KEY).agg(
            F.avg("importance").alias("mean_importance")
        )
        samples = samples.join(F.broadcast(mean_importance_df), _FIT_KEY)
        weight = (
            F.col("importance")
            / F.col("mean_importance")
            * F.col("n")
            / (F.col("n") + F.col("n_copies"))
        )

    join_keys = ["source_no", "salt", *_POOL_KEY]
    copies = (
        samples.withColumn("salt", F.col("copy_no") % F.col("salts"))
        .select(*join_keys, "fold", "copy_no", "target", weight.alias("weight"))
        .join(_number_source_rows(rows, intervals, masking).hint("merge"), join_keys)
        .withColumn("bits", F.col("target"))
        .drop("source_no", "salt", "target")
    )
    return mask_fields(copies, masking.fields, F.col("bits"))


def union_with_copies(originals: DataFrame, copies: DataFrame) -> DataFrame:
    """Union the original rows (weight 1, null ``copy_no``) with their copies.

    ``id`` is not unique in the result, so never use it as a join key.
    """
    return originals.withColumn("weight", F.lit(1.0)).unionByName(
        copies, allowMissingColumns=True
    )
