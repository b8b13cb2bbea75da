"""Mask observed cells so that an imputer can be trained and evaluated against known values.

``bits`` is the bitmask of a row's observed fields, and ``hidden`` is the subset of those fields to mask.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapfold.errors import SettingsError
from gapfold.functions import sql
from gapfold.functions.draws import uniform
from gapfold.functions.patterns import (
    complete_bitmask,
    has_all_bits,
    field_bits,
    bitmask_to_string,
    presence_bitmask,
)
from gapfold.operators.missingness import compute_pattern_distribution
from gapfold.operators.ordering import top_n_per_group
from gapfold.operators.reshape import explode_values, union_all, with_sql


@dataclass(frozen=True)
class CellMasker:
    """Samples masks that follow the test table's missingness distribution.

    ``patterns`` maps presence patterns to their frequency. Each row masks the observed fields that are missing from
    its sampled pattern. If there are none, it masks between ``min_hidden`` and ``max_hidden`` random fields.
    """

    fields: tuple[str, ...]
    patterns: Mapping[int, int]
    seed: int
    min_hidden: int = 1
    max_hidden: int = 3

    @classmethod
    def imitating(
        cls,
        test_df: DataFrame,
        fields: Sequence[str],
        seed: int,
        min_hidden: int = 1,
        max_hidden: int = 3,
    ) -> CellMasker:
        if not 1 <= min_hidden <= max_hidden:
            raise SettingsError("expected 1 <= min_hidden <= max_hidden")
        counts = compute_pattern_distribution(
            test_df, fields, min_hidden, max_hidden
        ).select("bits", "rows")
        return cls(tuple(fields), dict(counts.collect()), seed, min_hidden, max_hidden)

    def texts(self) -> dict[str, Column]:
        """Return the string columns ``observed_pattern`` and ``mask_pattern``, where '0' marks a masked field."""
        width = len(self.fields)
        return {
            "observed_pattern": bitmask_to_string("bits", width),
            "mask_pattern": bitmask_to_string(
                complete_bitmask(self.fields) - F.col("hidden"), width
            ),
        }

    def _draw(self, namespace: str, key: str) -> str:
        return sql.uniform(f"{namespace}:{key}", self.seed, "repeat_no", "id")

    def _with_imitated(self, df: DataFrame, namespace: str) -> DataFrame:
        """Add ``_imitated``: the observed fields that are missing from a pattern sampled by frequency."""
        patterns = sorted(self.patterns)
        bounds = accumulate(self.patterns[pattern] for pattern in patterns)
        cases = " ".join(
            f"WHEN _ticket < {bound} THEN ~{pattern}"
            for pattern, bound in zip(patterns, bounds)
        )
        sampled = with_sql(
            df,
            {
                "_ticket": f"{self._draw(namespace, 'pattern')} * {sum(self.patterns.values())}"
            },
        )
        return with_sql(
            sampled,
            {"_imitated": f"bits & CASE WHEN balanced THEN 0 {cases} ELSE 0 END"},
        )

    def _with_quota(self, df: DataFrame, namespace: str) -> DataFrame:
        """Add ``_count``, the number of fields to mask, and ``_candidates``, the fields to sample them from."""
        upper = f"IF(balanced, {self.max_hidden}, least({self.max_hidden}, bit_count(bits)))"
        lower = f"least({self.min_hidden}, {upper})"
        random_count = f"double({lower}) + floor({self._draw(namespace, 'count')} * (1D + {upper} - {lower}))"
        candidates = "IF(_imitated > 0, _imitated, bits)"
        count = f"least(bit_count({candidates}), IF(_imitated > 0, {upper}, {random_count}))"
        return with_sql(df, {"_candidates": candidates, "_count": count})

    def _with_picks(
        self, df: DataFrame, namespace: str, field_counts: Sequence[int]
    ) -> DataFrame:
        """Add ``hidden`` by giving each candidate an exponential random key and selecting the ``_count`` smallest.

        This is weighted sampling without replacement, where doubling a key's scale halves its weight. Ranks are summed
        as doubles because integer overflow checks would cost more than the sampling itself.
        """
        bits = field_bits(self.fields)

        def sampling_key_sql(name: str, scale: int) -> str:
            exponential = (
                f"-log1p(-{self._draw(namespace, name)}) * IF(balanced, {scale}, 1)"
            )
            return f"IF({sql.has_bit('_candidates', bits[name])}, {exponential}, double('inf'))"

        def rank_sql(key: str) -> str:
            return (
                " + ".join(f"double({other} < {key})" for other in keys if other != key)
                or "0"
            )

        keys = {
            f"_clock_{i}": sampling_key_sql(*args)
            for i, args in enumerate(zip(self.fields, field_counts))
        }
        selected_bits = [
            f"IF({rank_sql(key)} < _count, {bit}, 0)"
            for key, bit in zip(keys, bits.values())
        ]
        return with_sql(with_sql(df, keys), {"hidden": " | ".join(selected_bits)}).drop(
            *keys
        )

    def hide(
        self,
        df: DataFrame,
        namespace: str,
        balance_share: float = 0.0,
        field_counts: Sequence[int] | None = None,
    ) -> DataFrame:
        """Add ``bits``, ``balanced`` and ``hidden`` to rows with ``id`` and ``repeat_no``, without a shuffle.

        A ``balance_share`` fraction of the rows ignores the patterns and samples fields with weight 1 / count.
        """
        balanced = F.expr(self._draw(namespace, "balance")) < balance_share
        masks = df.withColumns(
            {"bits": presence_bitmask(self.fields), "balanced": balanced}
        )
        masks = self._with_quota(self._with_imitated(masks, namespace), namespace)
        masks = self._with_picks(
            masks, namespace, field_counts or [1] * len(self.fields)
        )
        return masks.drop("_ticket", "_imitated", "_candidates", "_count")

    def _hidden_counts(self) -> list[Column]:
        return [
            F.count_if(F.expr(sql.has_bit("hidden", bit)))
            for bit in field_bits(self.fields).values()
        ]

    def validation_bank(
        self, df: DataFrame, repeats: int = 3, min_cells: int = 50
    ) -> DataFrame:
        """Build deterministic masks per row and ``repeat_no``, so all imputers are evaluated on the same cells.

        If a field has fewer than ``min_cells`` masked cells in a ``fold``, it is also masked in
        additional rows of repeat 0, which are flagged as ``topped_up``.
        """
        masks = self.hide(explode_values(df, "repeat_no", range(repeats)), "validation")
        bits = list(field_bits(self.fields).values())
        shortfall_exprs = [min_cells - count for count in self._hidden_counts()]
        shortfalls = (
            masks.groupBy("fold")
            .agg(
                F.map_from_arrays(F.lit(bits), F.array(*shortfall_exprs)).alias(
                    "lacking"
                )
            )
            .select("fold", F.explode("lacking").alias("bit", "lacking"))
            .filter(F.col("lacking") > 0)
        )
        candidates = (
            self.hide(df.withColumn("repeat_no", F.lit(0)), "validation")
            .join(F.broadcast(shortfalls), "fold")
            .filter(has_all_bits(F.col("bits") - F.col("hidden"), F.col("bit")))
        )
        # Small enough to broadcast: at most min_cells rows per fold and field.
        extra_masks = (
            top_n_per_group(
                candidates,
                ["fold", "bit"],
                [uniform("top-up", self.seed, "bit", "id"), "id"],
                min_cells,
            )
            .filter(F.col("place") <= F.col("lacking"))
            .groupBy("id", "repeat_no")
            .agg(F.bit_or("bit").alias("_more"))
        )
        return (
            masks.join(F.broadcast(extra_masks), ["id", "repeat_no"], "left")
            .withColumns(
                {
                    "hidden": F.col("hidden") + F.zeroifnull("_more"),
                    "topped_up": F.isnotnull("_more"),
                }
            )
            .drop("_more", "balanced")
        )

    def balanced_bank(
        self, df: DataFrame, repeats: int = 3, balance_share: float = 0.2
    ) -> DataFrame:
        """Build masks in which each repeat biases a fraction of the rows toward the fields masked least so far.

        ``field_counts`` is 1 plus each field's number of masked cells in the previous repeats.
        """
        counts = [1] * len(self.fields)
        mask_dfs = []
        for repeat_no in range(repeats):
            if mask_dfs:
                counts = [
                    old + new
                    for old, new in zip(
                        counts, mask_dfs[-1].agg(*self._hidden_counts()).first()
                    )
                ]
            masks = self.hide(
                df.withColumn("repeat_no", F.lit(repeat_no)),
                "balanced",
                balance_share,
                counts,
            )
            mask_dfs.append(
                masks.withColumn("field_counts", F.lit(counts).cast("array<bigint>"))
            )
        return union_all(mask_dfs)
