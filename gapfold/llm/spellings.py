"""Group the rare spelling variants in a corpus under their frequent canonical forms."""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapfold.errors import SettingsError
from gapfold.llm.frames import salted_join, keeping_only_result, stored, valid_utf8_text
from gapfold.llm.trie_frontier import one_edit_neighbours
from gapfold.operators.reshape import summarize

_LETTER = "[A-Za-zÀ-ÿ]"


@dataclass(frozen=True)
class SpellingSettings:
    """Thresholds for grouping spelling variants.

    A word needs at least ``min_length`` code points and ``min_count`` occurrences. A canonical form must be at least
    ``dominance`` times as frequent as its variant.
    """

    min_length: int = 6
    min_count: int = 5
    dominance: int = 5

    def __post_init__(self) -> None:
        if self.min_length < 1 or self.dominance < 2:
            raise SettingsError(f"spelling settings out of range: {self}")


def extract_words(docs_df: DataFrame, min_length: int = 1) -> DataFrame:
    """Return ``doc_id`` and ``word`` for each maximal run of ``min_length`` or more Latin-1 letters, with A-Z lowercased.

    Null and empty texts produce no rows. Duplicate rows are not deduplicated.
    """
    lowercase_text = F.translate(
        valid_utf8_text(), string.ascii_uppercase, string.ascii_lowercase
    )
    words = F.regexp_extract_all(
        lowercase_text, F.lit(f"{_LETTER}{{{min_length},}}+"), 0
    )
    # A plain explode would make Spark evaluate the regex twice per text, to filter out texts with no match.
    return docs_df.select("doc_id", F.explode_outer(words).alias("word")).filter(
        F.isnotnull("word")
    )


def _resolve_roots(forms_df: DataFrame) -> DataFrame:
    """Return the ``root`` of each ``word`` that has a form, using pointer jumping to double the hops per iteration."""
    pointers_df = forms_df.dropna(subset="form").select(
        "word", F.col("form").alias("root")
    )
    while True:
        joined_df = stored(
            salted_join(
                pointers_df,
                pointers_df.toDF("root", "beyond"),
                ["root"],
                "left",
                spread_by="word",
            )
        )
        pointers_df = joined_df.select(
            "word", F.coalesce("beyond", "root").alias("root")
        )
        if joined_df.dropna(subset="beyond").isEmpty():
            return pointers_df


@keeping_only_result
def group_spellings(
    occurrences: DataFrame, settings: SpellingSettings = SpellingSettings()
) -> DataFrame:
    """Return one row per distinct ``word`` that meets the length and frequency thresholds, with its count ``n``.

    ``n_near`` counts the word's neighbours: words one code point insertion, deletion or substitution away. ``form`` is
    the most frequent neighbour, with ties going to the first in code point order, and ``form_n`` is its count. Both are
    null unless that neighbour meets the ``dominance`` ratio. ``root`` is the end of the chain of forms, or the word
    itself if it has no form.

    Null and empty words are ignored, as are other columns. Duplicate rows count as separate occurrences. There is no
    maximum word length. Empty input gives empty output.
    """
    counts_df = summarize(
        occurrences.filter(F.length("word") >= settings.min_length),
        ["word"],
        n="count(*)",
    )
    words_df = stored(counts_df.filter(F.col("n") >= settings.min_count))
    top_neighbour_df = summarize(
        one_edit_neighbours(words_df),
        ["word"],
        n_near="count(*)",
        top="min(struct(-near_n AS n, near))",
    )
    is_dominant = -F.col("top.n") >= settings.dominance * F.col("n")
    forms_df = stored(
        words_df.join(top_neighbour_df.hint("merge"), "word", "left").select(
            "word",
            F.when(is_dominant, F.col("top.near")).alias("form"),
            "n",
            F.zeroifnull("n_near").alias("n_near"),
            F.when(is_dominant, -F.col("top.n")).alias("form_n"),
        )
    )
    resolved_df = forms_df.join(_resolve_roots(forms_df).hint("merge"), "word", "left")
    return resolved_df.select(
        "word",
        "form",
        F.coalesce("root", "word").alias("root"),
        "n",
        "n_near",
        "form_n",
    )
