"""Quality filtering: two rule-based checks, followed by an isolation forest over heuristic text statistics."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gapfold.errors import SettingsError
from gapfold.functions.draws import uniform
from gapfold.llm.arrays import (
    TokenizedWords,
    as_numpy,
    as_struct,
    flatten_lists,
    list_sums,
    offsets_to_parent_indices,
)
from gapfold.llm.frames import stored, valid_utf8_text, with_struct_fields
from gapfold.llm.isolation_forest import IsolationForest
from gapfold.llm.workers import make_arrow_udf
from gapfold.operators.lookups import fits_broadcast
from gapfold.operators.reshape import summarize

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8
SYMBOLS = r"[#*$%&|<>]"

STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_upper_words",
    "n_letterless_words",
    "n_irregular_words",
    "n_stutter_words",
    "n_lines",
)
# Isolation forest features, as a mapping from numerator statistic to denominator statistic.
_RATIO_DENOMINATORS = {
    "n_words": "word_chars",
    "n_symbols": "n_words",
    "n_dup_lines": "n_lines",
    "n_repeat_words": "n_words",
    "n_upper_words": "n_words",
    "n_letterless_words": "n_words",
    "n_irregular_words": "n_words",
    "n_stutter_words": "n_words",
}
_STATISTICS_SCHEMA = ", ".join(f"{name} bigint" for name in STATISTICS)

# Matches letters, optionally joined by hyphens or apostrophes and surrounded by ordinary prose punctuation.
_PROSE_WORD = (
    r"""^[("'“‘«¿¡]?[\pL\pM]+(?:[-'’][\pL\pM]+)*[)"'”’»]?[.,;:!?]?[)"'”’»]?$"""
)

# Number of equal-width steps between 0 and 1 used to bin the scores of labelled rows.
_SCORE_STEPS = 10_000

Counts = TypeVar("Counts", Column, np.ndarray)


@dataclass(frozen=True)
class ForestSettings:
    """Isolation forest settings.

    The forest is trained on at most ``sample_rows`` rows, labelled rows first; no other step uses sampling.
    ``rows_per_tree`` is small because low-quality documents form clusters that mask each other in a large tree.
    Texts whose feature ratios differ by at most ``resolution`` in total are treated as equivalent.
    ``default_threshold`` is used if the labels lack good or bad examples.
    """

    n_trees: int = 200
    rows_per_tree: int = 32
    resolution: float = 0.1
    sample_rows: int = 10_000
    default_threshold: float = 0.75
    seed: int = 42

    def __post_init__(self) -> None:
        if self.n_trees < 1 or min(self.rows_per_tree, self.sample_rows) < 2:
            raise SettingsError(f"forest settings out of range: {self}")


def _line_counts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return, per text, the number of non-blank lines and how many of those duplicate an earlier line."""
    lines, offsets = flatten_lists(pc.split_pattern(texts, "\n"))
    has_word = as_numpy(pc.binary_length(pc.ascii_ltrim_whitespace(lines))) > 0
    keys = np.sort(
        (
            offsets_to_parent_indices(offsets) << 32
            | as_numpy(lines.dictionary_encode().indices)
        )[has_word]
    )
    return list_sums(has_word, offsets), np.bincount(
        keys[1:][keys[1:] == keys[:-1]] >> 32, minlength=len(texts)
    )


def _count_words_in_repeats(words: TokenizedWords) -> np.ndarray:
    hashes, is_full_window = words.windows(REPEAT_WINDOW)
    keys = hashes + offsets_to_parent_indices(words.offsets)
    sorted_keys = np.sort(keys[is_full_window])
    duplicate_keys = pa.array(sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]])
    starts = np.flatnonzero(is_full_window & as_numpy(pc.is_in(keys, duplicate_keys)))
    in_repeat = np.zeros(len(keys), bool)
    for offset in range(REPEAT_WINDOW):
        in_repeat[starts + offset] = True
    return list_sums(in_repeat, words.offsets)


def _count_consecutive_duplicate_words(words: TokenizedWords) -> np.ndarray:
    return list_sums(
        np.diff(
            offsets_to_parent_indices(words.offsets) << 32 | words.codes, prepend=-1
        )
        == 0,
        words.offsets,
    )


def _measure(texts: pa.Array) -> pa.StructArray:
    words, (n_lines, n_dup_lines) = TokenizedWords.of(texts), _line_counts(texts)
    return as_struct(
        n_words=words.counts,
        word_chars=words.total(pc.utf8_length(words.distinct)),
        n_symbols=words.total(pc.count_substring_regex(words.distinct, SYMBOLS)),
        n_dup_lines=n_dup_lines,
        n_repeat_words=_count_words_in_repeats(words),
        n_upper_words=words.total(
            pc.match_substring_regex(words.distinct, r"\p{Lu}{3}")
        ),
        n_letterless_words=words.counts
        - words.total(pc.match_substring_regex(words.distinct, r"\pL")),
        n_irregular_words=words.counts
        - words.total(pc.match_substring_regex(words.distinct, _PROSE_WORD)),
        n_stutter_words=_count_consecutive_duplicate_words(words),
        n_lines=n_lines,
    )


def _build_features(statistics: pa.StructArray) -> np.ndarray:
    """Normalize the statistics by word, character or line count, so length alone never makes a document an outlier."""
    counts = {name: as_numpy(statistics.field(name)) for name in STATISTICS}
    return np.column_stack(
        [
            counts[numerator] / np.maximum(counts[denominator], 1)
            for numerator, denominator in _RATIO_DENOMINATORS.items()
        ]
    )


def _fails_base_rules(n_words: Counts, n_repeat_words: Counts) -> Counts:
    return (n_words < MIN_WORDS) | (100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words)


def has_enough_words() -> Column:
    """Return whether ``text`` meets the minimum word count, to recheck texts shortened after quality filtering."""
    return valid_utf8_text().rlike(rf"\A\s*+(?:\S++\s*+){{{MIN_WORDS}}}")


def compute_quality_statistics(docs_df: DataFrame) -> DataFrame:
    """Add the :data:`STATISTICS` columns, computed over each full ``text``. Words are split on ASCII whitespace.

    ``word_chars`` counts the code points in words and ``n_symbols`` the :data:`SYMBOLS`. ``n_lines`` counts non-blank
    lines and ``n_dup_lines`` those that duplicate an earlier line. ``n_repeat_words`` counts the words in 8-word
    windows that occur more than once. The remaining statistics count words that contain three consecutive uppercase
    letters, contain no letter, do not match the prose pattern, or repeat the previous word.

    All statistics are zero for a null or empty text. Other columns are preserved unless a statistic has the same name.
    """
    return with_struct_fields(
        docs_df,
        make_arrow_udf(docs_df.sparkSession, _measure, _STATISTICS_SCHEMA)(
            valid_utf8_text()
        ),
    )


def compute_training_statistics(
    docs_df: DataFrame,
    labels_df: DataFrame,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Return ``doc_id`` and :func:`compute_quality_statistics` for the documents that :meth:`QualityFilter.fit` needs.

    These are all labelled documents plus about ``sample_rows`` sampled by id and text, including nulls. To avoid
    shuffling text, rows are filtered before computing statistics if the labelled ids are small enough to broadcast,
    and afterwards otherwise.
    """
    labelled_ids_df = (
        labels_df.filter("quality IN (0, 1)")
        .selectExpr("doc_id", "true AS labelled")
        .distinct()
    )
    is_sampled = (
        uniform("forest", settings.seed, "doc_id", "text") * docs_df.count()
        < settings.sample_rows
    )
    texts = docs_df.select("doc_id", "text", is_sampled.alias("drawn"))

    def filter_training_rows(df: DataFrame, ids_df: DataFrame) -> DataFrame:
        return df.join(ids_df, "doc_id", "left").filter("labelled OR drawn")

    if labelled_ids_df.agg(fits_broadcast(labelled_ids_df)).first()[0]:
        return compute_quality_statistics(
            filter_training_rows(texts, F.broadcast(labelled_ids_df))
        ).select("doc_id", *STATISTICS)
    return filter_training_rows(
        compute_quality_statistics(texts), labelled_ids_df
    ).select("doc_id", *STATISTICS)


def calibrate_threshold(
    score_counts: Iterable[tuple[float, int, int]], default: float
) -> float:
    """Return the score above which to reject rows, given (score, good row count, bad row count) tuples.

    The threshold minimizes misclassifications, breaks ties by keeping the most rows, and lies midway between two scores.
    """
    scores, n_good, n_bad = np.array(sorted(score_counts), float).reshape(-1, 3).T
    if not n_good.any() or not n_bad.any():
        return default
    errors = np.cumsum(n_bad) + n_good.sum() - np.cumsum(n_good)
    best_idx = np.flatnonzero(errors == errors.min())[-1]
    return float(scores[best_idx] + np.append(scores, 1.0)[best_idx + 1]) / 2


@dataclass(frozen=True)
class QualityFilter:
    """Rejects documents that fail the base rules or have an anomaly score above ``threshold``."""

    forest: IsolationForest
    threshold: float

    @classmethod
    def fit(
        cls,
        stats_df: DataFrame,
        labels_df: DataFrame,
        settings: ForestSettings = ForestSettings(),
    ) -> QualityFilter:
        """Fit on :func:`compute_quality_statistics` output and ``labels_df`` (``doc_id``, ``quality`` of 0 or 1).

        Only rows that pass the base rules are used. The forest is unsupervised; the threshold is calibrated on all
        labelled rows. Null labels and ids are ignored, and conflicting labels resolve to the good label.
        """
        deduped_labels_df = summarize(
            labels_df.filter("quality IN (0, 1)"), ["doc_id"], quality="max(quality)"
        )
        passing_df = stats_df.filter(
            ~_fails_base_rules(F.col("n_words"), F.col("n_repeat_words"))
        )
        training_df = passing_df.select(
            "doc_id", F.struct(*STATISTICS).alias("statistics")
        )
        training_df = stored(training_df.join(deduped_labels_df, "doc_id", "left"))

        sample_key = F.xxhash64(F.lit(settings.seed), "doc_id", "statistics")
        sample = (
            training_df.orderBy(F.isnull("quality"), sample_key)
            .limit(settings.sample_rows)
            .select("statistics")
            .toArrow()
        )
        features = _build_features(sample["statistics"].combine_chunks())
        forest_shape = settings.n_trees, settings.rows_per_tree
        forest = IsolationForest.fit(
            features, *forest_shape, settings.seed, settings.resolution
        )

        score = cls(forest, settings.default_threshold)._verdicts_of(
            training_df.sparkSession, F.col("statistics")
        )["anomaly"]
        scored_df = training_df.filter("quality IS NOT NULL").withColumn(
            "score", F.round(score * _SCORE_STEPS) / _SCORE_STEPS
        )
        score_counts_df = summarize(
            scored_df,
            ["score"],
            n_good="count_if(quality = 1)",
            n_bad="count_if(quality = 0)",
        )
        return cls(
            forest,
            calibrate_threshold(
                map(tuple, score_counts_df.collect()), settings.default_threshold
            ),
        )

    def _verdicts(self, statistics: pa.StructArray) -> pa.StructArray:
        base_failed = _fails_base_rules(
            as_numpy(statistics.field("n_words")),
            as_numpy(statistics.field("n_repeat_words")),
        )
        anomaly_scores = self.forest.anomaly_scores(_build_features(statistics))
        return as_struct(
            base_failed=base_failed,
            kept=~base_failed & (anomaly_scores <= self.threshold),
            anomaly=anomaly_scores,
        )

    def _verdicts_of(self, spark: SparkSession, statistics: Column) -> Column:
        return make_arrow_udf(
            spark, self._verdicts, "base_failed boolean, kept boolean, anomaly double"
        )(statistics)

    def judge(self, stats_df: DataFrame) -> DataFrame:
        """Add ``base_failed``, ``kept`` and the ``anomaly`` score to the output of :func:`compute_quality_statistics`.

        A text fails the base rules if it has fewer than 20 words (including null and empty texts) or more than 30% of
        its words are in repeated windows. A score equal to the threshold is kept. Rows are scored independently, so
        duplicate rows, null ids and empty input need no special handling. Other columns are preserved unless an output
        column has the same name.
        """
        return with_struct_fields(
            stats_df, self._verdicts_of(stats_df.sparkSession, F.struct(*STATISTICS))
        )

    def keep(self, docs_df: DataFrame) -> DataFrame:
        """Return the rows that :meth:`judge` would keep, unchanged. Statistics are recomputed to avoid a shuffle."""

        def passes_filter(texts: pa.Array) -> pa.Array:
            return self._verdicts(_measure(texts)).field("kept")

        return docs_df.filter(
            make_arrow_udf(docs_df.sparkSession, passes_filter, "boolean")(
                valid_utf8_text()
            )
        )
