"""Vocabularies fitted on each training fold and stored as DataFrames so that they scale to any cardinality.

A vocabulary has one row per ``fold``, ``feature`` and value, with the value in ``number_value`` or
``text_value``. ``position`` is a zero-based index per feature: numbers sort by value, strings by code point.
"""

from __future__ import annotations

import copy
from collections import Counter
from collections.abc import Collection, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gapfold.functions import sql
from gapfold.operators.lookups import (
    get_broadcast_limit,
    is_hot_key,
    salted_join,
    table_bytes,
)
from gapfold.operators.ordering import with_position
from gapfold.operators.reshape import explode_values, summarize, union_all, with_sql
from gapfold.runtime import create_literal_df, materialized
from gapfold.sources import files
from gapfold.spec import TableSpec

# Reserved token ids; fitted values start at FIRST_TOKEN.
MISSING_TOKEN = 0
UNSEEN_TOKEN = 1
FIRST_TOKEN = 2

_HOT_VALUE_SALT_BUCKETS = 256
# Hot keys cannot be detected up front in a stream, so every key is salted across a few buckets.
_STREAM_SALT_BUCKETS = 16
# Up to this many distinct values are indexed with a plain window, which skips the sampling needed for bucketing.
_LOW_CARDINALITY_THRESHOLD = 50_000

_VOCABULARY_SCHEMA = "fold int, with_test boolean, feature string, position bigint, number_value double, text_value string"

# Maps each feature to the SQL expression for its value, which is null when missing.
ValueExpressions = Mapping[str, str]


def exact_value_exprs(spec: TableSpec) -> dict[str, str]:
    """Return the value expression for each raw feature: numbers unchanged, strings trimmed, null if missing."""
    numeric_exprs = {name: sql.observed(name) for name in spec.numeric}
    return numeric_exprs | {name: sql.trim_to_null(name) for name in spec.categorical}


def category_levels(spec: TableSpec) -> dict[str, str]:
    """Return the value expression for each raw categorical feature: untrimmed, null if blank."""
    return {name: sql.level_or_null(name) for name in spec.categorical}


def _get_string_features(df: DataFrame, values: ValueExpressions) -> set[str]:
    return {
        name
        for name, dtype in with_sql(df, values).dtypes
        if name in values and dtype == "string"
    }


def fit_vocabularies(
    df: DataFrame,
    values: ValueExpressions,
    n_folds: int,
    unlabelled_df: DataFrame | None = None,
    n_rows: int | None = None,
) -> DataFrame:
    """Fit each fold's vocabulary of non-null ``values`` in a single pass over ``df``.

    A value is excluded from a fold's vocabulary if it occurs only in that fold's validation rows. If
    ``unlabelled_df`` is given, each fold gets a second vocabulary, flagged ``with_test``, that includes its values.
    Pass ``n_rows``, the combined row count of both inputs, to skip the distinct value count for small inputs.
    """
    if not values:
        return create_literal_df(df.sparkSession, _VOCABULARY_SCHEMA)
    string_features = _get_string_features(df, values)
    feature_structs = sql.array(
        sql.struct(
            feature=sql.literal(name),
            number_value="0D" if name in string_features else expression,
            text_value=expression if name in string_features else "''",
        )
        for name, expression in values.items()
    )
    value_cols = ["number_value", "text_value"]
    source_df = df if unlabelled_df is None else union_all([df, unlabelled_df])
    non_null_df = source_df.selectExpr("fold", f"inline({feature_structs})").dropna(
        subset=value_cols
    )
    occurrence_aggs = {
        "lowest": "min(fold)",
        "highest": "max(fold)",
        "in_test": "bool_or(fold IS NULL)",
    }
    distinct_df = summarize(non_null_df, ["feature", *value_cols], **occurrence_aggs)
    is_low_cardinality = (
        n_rows is not None and n_rows * len(values) <= _LOW_CARDINALITY_THRESHOLD
    )
    if not is_low_cardinality:
        distinct_df = materialized(distinct_df)
        is_low_cardinality = distinct_df.count() <= _LOW_CARDINALITY_THRESHOLD
    with_test_flags = [False] if unlabelled_df is None else [False, True]
    in_training = (F.col("lowest") != F.col("fold")) | (
        F.col("highest") != F.col("fold")
    )
    entries_df = explode_values(
        explode_values(distinct_df, "fold", range(n_folds)),
        "with_test",
        with_test_flags,
    ).filter(in_training | (F.col("with_test") & F.col("in_test")))
    partition_cols = ["fold", "with_test", "feature"]
    is_string = F.col("feature").isin(list(string_features))
    if is_low_cardinality:
        window = Window.partitionBy(*partition_cols).orderBy(*value_cols)
        indexed_df = entries_df.withColumn(
            "position", F.row_number().over(window).cast("bigint") - 1
        )
    else:
        indexed_df = with_position(
            entries_df.select(*partition_cols, *value_cols),
            "position",
            partition_cols,
            value_cols,
        )
    return indexed_df.select(
        *partition_cols,
        "position",
        F.when(~is_string, F.col("number_value")).alias("number_value"),
        F.when(is_string, F.col("text_value")).alias("text_value"),
    )


def vocabulary_sizes(vocabularies: DataFrame) -> DataFrame:
    """Return the ``size`` per vocabulary and feature, including the reserved tokens."""
    return vocabularies.groupBy("fold", "with_test", "feature").agg(
        (F.count("*") + FIRST_TOKEN).alias("size")
    )


class VocabularyEncoder:
    """Encodes values using one stored vocabulary per fold, selected by each row's ``fold`` column.

    Feature vocabularies are broadcast, smallest first, while their cumulative size fits the broadcast limit, which is
    shared by the ``n_encoders`` encoders in a query plan. The rest use a shuffle join with hot keys salted.
    """

    def __init__(
        self, vocabularies: DataFrame, values: ValueExpressions, n_encoders: int = 1
    ):
        self.values = values
        self._vocabularies = vocabularies
        self._fold: int | str = "fold"
        self._place: int | None = None
        stats_df = summarize(
            vocabularies,
            ["feature", "fold"],
            size="count(*)",
            n_bytes=table_bytes(vocabularies),
        )
        self._sizes, n_bytes = {}, Counter()
        for row in stats_df.collect():
            self._sizes[row.feature, row.fold] = row.size
            n_bytes[row.feature] += row.n_bytes
        features_by_size = sorted(n_bytes, key=n_bytes.get)
        limit = get_broadcast_limit(vocabularies.sparkSession) / n_encoders
        self._large = {
            name
            for name, total in zip(
                features_by_size, accumulate(map(n_bytes.get, features_by_size))
            )
            if total > limit
        }

    def for_fold(
        self, fold: int, features: Collection[str] | None = None
    ) -> VocabularyEncoder:
        """Return an encoder that applies one fold's vocabulary to every row, optionally limited to ``features``."""
        encoder = copy.copy(self)
        encoder.values = {
            name: expression
            for name, expression in self.values.items()
            if features is None or name in features
        }
        encoder._vocabularies = self._vocabularies.filter(f"fold = {fold}")
        encoder._sizes = {
            key: size for key, size in self._sizes.items() if key[1] == fold
        }
        encoder._fold = fold
        return encoder

    def save(self, path: str) -> None:
        """Save a single-fold encoder returned by :meth:`for_fold`."""
        self._vocabularies.write.parquet(f"{path}/vocabularies")
        metadata = {"values": self.values, "fold": self._fold}
        files.create_json(
            self._vocabularies.sparkSession, f"{path}/encoder.json", metadata
        )

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, n_encoders: int = 1
    ) -> VocabularyEncoder:
        metadata = files.read_json(spark, f"{path}/encoder.json")
        vocabularies = spark.read.schema(_VOCABULARY_SCHEMA).parquet(
            f"{path}/vocabularies"
        )
        return cls(vocabularies, metadata["values"], n_encoders).for_fold(
            metadata["fold"]
        )

    @staticmethod
    def side_by_side(encoders: Sequence[VocabularyEncoder]) -> DataFrame:
        """Merge the vocabularies of :meth:`for_fold` encoders into one row per ``feature`` and value.

        ``position`` is an array with one element per encoder, null where that encoder lacks the value.
        """
        tagged_dfs = [
            encoder._vocabularies.withColumn("owner", F.lit(index))
            for index, encoder in enumerate(encoders)
        ]
        positions_expr = sql.array(
            f"max(IF(owner = {index}, position, NULL))"
            for index in range(len(encoders))
        )
        return summarize(
            union_all(tagged_dfs),
            ["feature", "number_value", "text_value"],
            position=positions_expr,
        )

    @classmethod
    def look_up_together(
        cls, df: DataFrame, encoders: Sequence[VocabularyEncoder]
    ) -> tuple[DataFrame, list[VocabularyEncoder]]:
        """Join ``df`` once per feature for any number of :meth:`for_fold` encoders with the same value expressions.

        Returns ``df`` with the looked-up positions, and copies of the encoders that read those columns instead of
        joining again. Also supports streaming DataFrames.
        """
        merged_df = materialized(
            cls.side_by_side(encoders).withColumn("fold", F.lit(0))
        )
        merged_encoder = cls(merged_df, encoders[0].values).for_fold(0)
        bound_encoders = list(map(copy.copy, encoders))
        for index, encoder in enumerate(bound_encoders):
            encoder._place = index
        position_exprs = [
            f"_position_{name} AS _positions_{name}" for name in merged_encoder.values
        ]
        return (
            merged_encoder._with_positions(df).selectExpr(
                *map(sql.quoted, df.columns), *position_exprs
            ),
            bound_encoders,
        )

    def token_counts(self) -> dict[str, int]:
        """Return the number of possible token ids in each :meth:`tokens` column. Requires a :meth:`for_fold` encoder."""
        return {
            f"{name}_token": self._sizes.get((name, self._fold), 0) + FIRST_TOKEN
            for name in self.values
        }

    def _with_positions(self, df: DataFrame) -> DataFrame:
        key_exprs = {
            f"_value_{name}": expression for name, expression in self.values.items()
        }
        joined_df = keyed_df = with_sql(df, key_exprs | {"_fold": str(self._fold)})
        if self._place is not None:
            return with_sql(
                keyed_df,
                {
                    f"_position_{name}": f"_positions_{name}[{self._place}]"
                    for name in self.values
                },
            )
        dtypes = dict(keyed_df.dtypes)
        for name in self.values:
            join_keys = ["_fold", f"_value_{name}"]
            value_col = (
                "text_value" if dtypes[f"_value_{name}"] == "string" else "number_value"
            )
            lookup_df = self._vocabularies.filter(
                f"feature = {sql.literal(name)}"
            ).selectExpr(
                "fold AS _fold",
                f"{value_col} AS _value_{name}",
                f"position AS _position_{name}",
            )
            if name not in self._large:
                joined_df = joined_df.join(F.broadcast(lookup_df), join_keys, "left")
            elif df.isStreaming:
                joined_df = salted_join(
                    joined_df,
                    lookup_df,
                    join_keys,
                    "left",
                    F.lit(_STREAM_SALT_BUCKETS),
                    spread_by="id",
                )
            else:
                salt_buckets = F.when(
                    is_hot_key(keyed_df, join_keys), _HOT_VALUE_SALT_BUCKETS
                ).otherwise(1)
                joined_df = salted_join(
                    joined_df,
                    lookup_df,
                    join_keys,
                    "left",
                    salt_buckets,
                    spread_by="id",
                )
        return joined_df

    def tokens(self, df: DataFrame, suffix: str = "_token") -> DataFrame:
        """Add a token column per feature: 0 if missing, 1 if unseen, and 2 or higher for fitted values."""
        token_exprs = [
            f"IF(_value_{name} IS NULL, {MISSING_TOKEN}, coalesce(_position_{name} + {FIRST_TOKEN}, {UNSEEN_TOKEN}))"
            f" AS {name}{suffix}"
            for name in self.values
        ]
        return self._with_positions(df).selectExpr(
            *map(sql.quoted, df.columns), *token_exprs
        )

    def codes(self, df: DataFrame, suffix: str = "_code") -> DataFrame:
        """Add an ordinal code column per feature: 0 to k - 1 for the k fitted values, and k if missing or unseen."""

        def build_code_expr(name: str) -> str:
            size_exprs = [
                f"IF(_fold = {fold}, {size}, NULL)"
                for (feature, fold), size in self._sizes.items()
                if feature == name
            ]
            return f"coalesce({', '.join([f'_position_{name}', *size_exprs])}, 0) AS {name}{suffix}"

        return self._with_positions(df).selectExpr(
            *map(sql.quoted, df.columns), *map(build_code_expr, self.values)
        )
