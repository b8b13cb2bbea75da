"""Compare the ids of many groups with their expected ids, without cross joining groups and ids."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapfold.operators.lookups import join_lookup
from gapfold.operators.ordering import top_n_per_group, with_position
from gapfold.operators.reshape import row_count, summarize, union_all, with_sql
from gapfold.runtime import checkpoint_df, materialized

_BITS_PER_WORD = 64


def _with_expected_count(
    groups: DataFrame, expected: DataFrame, scope_cols: Sequence[str]
) -> DataFrame:
    """Add the expected id count ``n_due``. Scopes (such as splits) are few, so their counts are safe to broadcast."""
    expected_counts = summarize(expected, scope_cols, n_due="count(*)")
    return groups.join(F.broadcast(expected_counts), list(scope_cols), "left").fillna(
        {"n_due": 0}
    )


def compute_id_coverage(
    df: DataFrame, expected: DataFrame, group_cols: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Compute ``n_ids``, ``n_missing`` and ``n_extra`` per group, plus any ``extra_aggs``.

    Ids in ``df`` must be unique within each group. ``expected`` contains ``id`` and the subset of ``group_cols``
    that determines which ids are expected. Missing ids are counted by subtraction and never enumerated.
    """
    scope_cols = [name for name in expected.columns if name != "id"]
    counts = (
        df.join(expected.withColumn("_due", F.lit(True)), [*scope_cols, "id"], "left")
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("n_ids"),
            F.count_if(F.isnull("_due")).alias("n_extra"),
            *extra_aggs,
        )
    )
    n_missing = F.expr("n_due - n_ids + n_extra")
    return (
        _with_expected_count(counts, expected, scope_cols)
        .withColumn("n_missing", n_missing)
        .drop("n_due")
    )


def _collect_smallest_ids(
    df: DataFrame, group_cols: Sequence[str], limit: int, output_col: str
) -> DataFrame:
    return (
        top_n_per_group(df, group_cols, ["id"], limit)
        .groupBy(*group_cols)
        .agg(F.sort_array(F.collect_list("id")).alias(output_col))
    )


def _build_id_bitmaps(
    df: DataFrame,
    indexed_ids: DataFrame,
    group_cols: Sequence[str],
    scope_cols: Sequence[str],
) -> DataFrame:
    """Return, per group, one bitmap row (``ticks``) for each non-empty ``word`` and one row for each extra ``id``."""
    joined = (
        df.select(*group_cols, "id")
        .distinct()
        .join(indexed_ids, [*scope_cols, "id"], "left")
    )
    keyed = with_sql(
        joined,
        {
            "word": f"position DIV {_BITS_PER_WORD}",
            "id": "IF(position IS NULL, id, NULL)",
        },
    )
    return summarize(
        keyed,
        [*group_cols, "word", "id"],
        ticks=f"bit_or(shiftleft(1L, int(position % {_BITS_PER_WORD})))",
    )


def _find_first_missing_positions(
    bitmaps: DataFrame, groups: DataFrame, group_cols: Sequence[str], limit: int
) -> DataFrame:
    """Return unset bitmap positions for each group, including at least its first ``limit``.

    The first 64 unset positions always fall in word 0, in a non-empty word, or in the word right after one.
    """
    words = bitmaps.filter("word IS NOT NULL").select(*group_cols, "word", "ticks")
    next_words = with_sql(words, {"word": "word + 1", "ticks": "0"})
    first_words = groups.selectExpr(*group_cols, "0 AS word", "0 AS ticks")
    candidates = summarize(
        union_all([words, next_words, first_words]),
        [*group_cols, "word"],
        ticks="bit_or(ticks)",
    )
    unset_bits = (
        f"filter(sequence(0, {_BITS_PER_WORD - 1}), bit -> getbit(ticks, bit) = 0)"
    )
    return (
        top_n_per_group(
            candidates.filter(F.bit_count("ticks") < _BITS_PER_WORD),
            group_cols,
            ["word"],
            limit,
        )
        .selectExpr(
            *group_cols, "word", f"explode(slice({unset_bits}, 1, {limit})) AS bit"
        )
        .selectExpr(*group_cols, f"word * {_BITS_PER_WORD} + bit AS position")
    )


def diff_id_sets(
    df: DataFrame, expected: DataFrame, group_cols: Sequence[str], max_examples: int = 5
) -> DataFrame:
    """Return the counts and smallest examples of missing and extra ids for groups that differ from ``expected``.

    Expected ids are indexed in ascending order, and each group sets its positions in a bitmap of 64-bit
    words. The cost therefore scales with the ids a group contains, regardless of how many are missing.
    """
    scope_cols = [name for name in expected.columns if name != "id"]
    indexed_ids = materialized(with_position(expected, "position", scope_cols, ["id"]))
    bitmaps = materialized(_build_id_bitmaps(df, indexed_ids, group_cols, scope_cols))
    counts = summarize(
        bitmaps,
        group_cols,
        n_found="coalesce(sum(bit_count(ticks)), 0)",
        n_extra="count(id)",
    )
    mismatched = checkpoint_df(
        _with_expected_count(counts, expected, scope_cols)
        .selectExpr(*group_cols, "n_due - n_found AS n_missing", "n_extra")
        .filter("n_missing + n_extra > 0")
    )
    gaps = checkpoint_df(
        _find_first_missing_positions(bitmaps, mismatched, group_cols, max_examples)
    )
    join_keys = [*scope_cols, "position"]
    missing_ids = join_lookup(
        gaps, indexed_ids.join(gaps.select(*join_keys).distinct(), join_keys), join_keys
    )
    empty_array = F.array().cast("array<bigint>")
    return (
        mismatched.join(
            _collect_smallest_ids(
                missing_ids, group_cols, max_examples, "first_missing"
            ),
            group_cols,
            "left",
        )
        .join(
            _collect_smallest_ids(
                bitmaps.filter("id IS NOT NULL"),
                group_cols,
                max_examples,
                "first_extra",
            ),
            group_cols,
            "left",
        )
        .withColumns(
            {
                name: F.coalesce(name, empty_array)
                for name in ("first_missing", "first_extra")
            }
        )
    )


def compare_with_base(
    df: DataFrame,
    base: DataFrame,
    group_cols: Sequence[str],
    join_keys: Sequence[str],
    conditions: Mapping[str, Column],
) -> DataFrame:
    """Compare every group of ``df`` with one ``base`` table. Join keys must be unique in each group and in ``base``.

    Returns ``n_common``, ``n_only_base`` and ``n_only_other``, plus the number of matched rows that satisfy
    each of the ``conditions``. Conditions refer to the base table's columns with the prefix ``base_``.
    """
    prefixed = base.select(
        *join_keys,
        *[
            F.col(name).alias(f"base_{name}")
            for name in base.columns
            if name not in join_keys
        ],
    )
    is_matched = F.isnotnull("_paired")
    return (
        df.join(prefixed.withColumn("_paired", F.lit(True)), list(join_keys), "left")
        .groupBy(*group_cols)
        .agg(
            F.count_if(is_matched).alias("n_common"),
            F.count_if(~is_matched).alias("n_only_other"),
            *[
                F.count_if(is_matched & condition).alias(name)
                for name, condition in conditions.items()
            ],
        )
        .withColumn("n_only_base", row_count(base) - F.col("n_common"))
    )
