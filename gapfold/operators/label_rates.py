"""Target encoding: replace each category level with its smoothed, cross-fitted positive label rate.

The optimal split on a categorical feature separates the levels with low label rates from the rest. A tree that reads
the rate as a number can therefore separate any number of levels, which it cannot do with arbitrarily ordered codes.

To prevent target leakage, a rate must never depend on the label it helps predict. Labelled rows are counted once per
*group*: a fold of one seed's split, or part of a fold when there are few folds. Each fit uses the groups of its
training folds, and a training row also excludes its own group. All rates are derived from this one table of counts.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gapfold.errors import SettingsError
from gapfold.functions import sql
from gapfold.operators.lookups import (
    HOT_KEY_SHARE,
    get_broadcast_limit,
    is_hot_key,
    salted_join,
)
from gapfold.operators.reshape import summarize, with_sql
from gapfold.runtime import materialized
from gapfold.sources import files

# Minimum number of groups used to cross-fit the training rows of a fit.
MIN_INNER_GROUPS = 4

_HOT_LEVEL_SALTS = 256
_SCHEMA = "feature string, level string, n array<bigint>, positives array<bigint>, rates array<double>"


@dataclass(frozen=True)
class RateSettings:
    """Cross-fitting and smoothing settings. Each level is smoothed with ``prior_rows`` rows at the overall rate."""

    seeds: Sequence[int]
    n_folds: int
    prior_rows: float = 20.0

    def __post_init__(self) -> None:
        if self.n_folds < 2 or not self.seeds or self.prior_rows <= 0:
            raise SettingsError(
                f"label rates need a seed, two or more folds and a positive prior: {self}"
            )

    @property
    def fits(self) -> list[tuple[int, int]]:
        """The seed and fold of every fit, in the same order as a level's ``rates``."""
        return [(seed, fold) for seed in self.seeds for fold in range(self.n_folds)]

    @property
    def parts(self) -> int:
        """The number of groups per fold."""
        return math.ceil(MIN_INNER_GROUPS / (self.n_folds - 1))

    def group(self, fold: str) -> str:
        """Return SQL for the group index of a row with ``random_state`` and ``id`` whose validation fold is ``fold``."""
        seed_index = (
            f"(array_position(array({sql.literals(self.seeds)}), random_state) - 1D)"
        )
        part = (
            f"floor({sql.uniform('rate group', 'random_state', 'id')} * {self.parts})"
        )
        return f"int(({seed_index} * {self.n_folds} + {fold}) * {self.parts} + {part})"

    def groups_of(self, seed: int, fold: int) -> list[int]:
        """Return the indices of a fit's training groups."""
        train_folds = [
            i
            for i, (fit_seed, fit_fold) in enumerate(self.fits)
            if fit_seed == seed and fit_fold != fold
        ]
        return [
            i * self.parts + part for i in train_folds for part in range(self.parts)
        ]

    def summed(self, counts_col: str, seed: int, fold: int) -> str:
        """Return SQL that sums the array column ``counts_col`` over a fit's training groups.

        Doubles represent these counts exactly and avoid the per-row cost of integer overflow checks.
        """
        return f"({' + '.join(f'double({counts_col}[{group}])' for group in self.groups_of(seed, fold))})"

    def smoothed(self, positives: str, n: str, overall_rate: str) -> str:
        prior = sql.literal(float(self.prior_rows))
        return f"({positives} + {prior} * {overall_rate}) / ({n} + {prior})"


@dataclass(frozen=True)
class LabelRates:
    """Target encodings for all fits of a cross-validation.

    ``table`` has one row per ``feature`` and ``level``, with the counts ``n`` and ``positives`` per group and ``rates``
    per fit. ``totals`` holds the same two counts over all rows, and ``n_bytes`` each feature's measured size in the table.
    """

    table: DataFrame
    evidence: RateSettings
    totals: Mapping[str, Sequence[int]]
    overall: Sequence[float]
    n_bytes: Mapping[str, int]

    @classmethod
    def fit(
        cls,
        rows: DataFrame,
        features: Sequence[str],
        label: str,
        evidence: RateSettings,
    ) -> LabelRates:
        """Fit in one pass over rows with ``random_state``, ``fold``, ``id`` and non-null string ``features``."""
        groups = range(len(evidence.fits) * evidence.parts)
        feature_levels = sql.array(
            sql.struct(feature=sql.literal(name), level=name) for name in features
        )
        counts = materialized(
            summarize(
                rows.selectExpr(
                    f"{evidence.group('fold')} AS own",
                    f"{label} AS label",
                    f"inline({feature_levels})",
                ),
                ["feature", "level"],
                n=sql.array(f"count_if(own = {group})" for group in groups),
                positives=sql.array(
                    f"count_if(own = {group} AND label = 1)" for group in groups
                ),
            )
        )
        sums = {
            name: sql.array(f"sum({name}[{group}])" for group in groups)
            for name in ("n", "positives")
        }
        row_bytes = (
            f"octet_length(feature) + octet_length(level) + {16 * (len(groups) + 2)}L"
        )
        feature_stats = summarize(
            counts, ["feature"], n_bytes=f"sum({row_bytes})", **sums
        ).collect()
        totals = {
            name: feature_stats[0][name] if feature_stats else [0] * len(groups)
            for name in sums
        }

        overall, rates = [], []
        for fit in evidence.fits:
            n, positives = (
                sum(totals[name][group] for group in evidence.groups_of(*fit))
                for name in sums
            )
            overall.append(positives / n if n else 0.5)
            level_counts = evidence.summed("positives", *fit), evidence.summed(
                "n", *fit
            )
            rates.append(evidence.smoothed(*level_counts, sql.literal(overall[-1])))
        n_bytes = dict.fromkeys(features, 0) | {
            row.feature: row.n_bytes for row in feature_stats
        }
        return cls(
            with_sql(counts, {"rates": sql.array(rates)}),
            evidence,
            totals,
            overall,
            n_bytes,
        )

    @property
    def features(self) -> list[str]:
        return list(self.n_bytes)

    def save(self, path: str) -> None:
        self.table.write.parquet(f"{path}/levels")
        state = {
            "totals": self.totals,
            "overall": self.overall,
            "n_bytes": self.n_bytes,
        }
        files.create_json(
            self.table.sparkSession,
            f"{path}/rates.json",
            {"evidence": asdict(self.evidence), **state},
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LabelRates:
        state = files.read_json(spark, f"{path}/rates.json")
        return cls(
            spark.read.schema(_SCHEMA).parquet(f"{path}/levels"),
            RateSettings(**state.pop("evidence")),
            **state,
        )

    def _is_frequent(self, name: str, key_col: str) -> Column:
        """Return whether ``key_col`` was a hot key in training. There are at most 1 / HOT_KEY_SHARE such keys."""
        is_hot = f"aggregate(n, 0L, (total, count) -> total + count) > {sql.literal(HOT_KEY_SHARE * sum(self.totals['n']))}"
        hot_levels = self.table.filter(f"feature = {sql.literal(name)} AND {is_hot}")
        hot_hashes = hot_levels.selectExpr("xxhash64(feature || ':' || level)")
        return F.xxhash64(key_col).isin(
            [key_hash for (key_hash,) in hot_hashes.collect()]
        )

    def _joined(
        self, rows: DataFrame, features: Sequence[str], stats: Sequence[str]
    ) -> DataFrame:
        """Add ``_<stat>_<feature>`` columns with one join per feature. Levels unseen in the labelled rows get null.

        The smallest features share one broadcast, as long as their combined size fits the broadcast limit. The rest
        use a shuffle join that salts the hot keys seen in training and, for batch input, those in ``rows``.
        """
        by_size = sorted(features, key=self.n_bytes.get)
        limit = get_broadcast_limit(rows.sparkSession)
        small = [
            name
            for name, total in zip(by_size, accumulate(map(self.n_bytes.get, by_size)))
            if total <= limit
        ]
        joined = keyed = with_sql(
            rows,
            {
                f"_key_{name}": f"{sql.literal(f'{name}:')} || {name}"
                for name in features
            },
        )
        for name in features:
            key = f"_key_{name}"
            lookup = self.table.filter(
                f"feature IN ({sql.literals(small if name in small else [name])})"
            ).selectExpr(
                f"feature || ':' || level AS {key}",
                *[f"{stat} AS _{stat}_{name}" for stat in stats],
            )
            if name in small:
                joined = joined.join(F.broadcast(lookup), key, "left")
            else:
                is_hot = self._is_frequent(name, key) | (
                    F.lit(False) if rows.isStreaming else is_hot_key(keyed, [key])
                )
                joined = salted_join(
                    joined,
                    lookup,
                    [key],
                    "left",
                    F.when(is_hot, _HOT_LEVEL_SALTS).otherwise(1),
                    "id",
                )
        added_cols = [f"_{stat}_{name}" for name in features for stat in stats]
        return joined.selectExpr(*map(sql.quoted, rows.columns), *added_cols)

    def looked_up(self, rows: DataFrame, features: Sequence[str]) -> DataFrame:
        """Add the columns required by :meth:`rate`, for all fits at once. Supports streaming DataFrames."""
        return self._joined(rows, features, ["rates"])

    def rate(self, name: str, fit_index: int | str) -> str:
        """Return SQL for a validation or test row's rate in the given fit. Unseen levels get the overall rate."""
        return f"coalesce(_rates_{name}[{fit_index}], array({sql.literals(self.overall)})[{fit_index}])"

    def with_evidence(self, rows: DataFrame, features: Sequence[str]) -> DataFrame:
        """Add the columns required by :meth:`cross_fitted_rate`.

        ``own_fold`` must hold the validation fold of each row, or of the original row if it is a copy.
        """
        return with_sql(
            self._joined(rows, features, ["n", "positives"]),
            {"_group": self.evidence.group("own_fold")},
        )

    def cross_fitted_rate(self, name: str, fit_index: int) -> str:
        """Return SQL for a training row's rate in the given fit, excluding all labels from the row's own group."""
        fit = self.evidence.fits[fit_index]

        def overall_count_sql(stat: str) -> str:
            total = sum(
                self.totals[stat][group] for group in self.evidence.groups_of(*fit)
            )
            return f"{total}D - array({sql.literals(self.totals[stat])})[_group]"

        def level_count_sql(stat: str) -> str:
            return f"coalesce({self.evidence.summed(f'_{stat}_{name}', *fit)} - _{stat}_{name}[_group], 0)"

        overall_rate = f"coalesce(try_divide({overall_count_sql('positives')}, {overall_count_sql('n')}), 0.5D)"
        return self.evidence.smoothed(
            level_count_sql("positives"), level_count_sql("n"), overall_rate
        )
