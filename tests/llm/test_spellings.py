"""Test spelling groups against a brute-force enumeration of every single-character edit of each word."""

import random
import re
from collections import Counter

import pytest

from gapfold.llm import jobs
from gapfold.llm.spellings import SpellingSettings, group_spellings, extract_words
from tests.llm.corpus import documents, with_edge_case_rows
from tests.support import assert_rows_equal, create_df, read_parquet_rows


def extract_letter_runs(text: str | None) -> list[str]:
    lowercased = re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")
    return re.findall("[a-zÀ-ÿ]+", lowercased)


def brute_force_spellings(
    words, settings: SpellingSettings = SpellingSettings()
) -> list[tuple]:
    candidate_counts = Counter(
        word for word in words if len(word) >= settings.min_length
    )
    counts = {
        word: n for word, n in candidate_counts.items() if n >= settings.min_count
    }
    letters = {"", *"".join(counts)}
    neighbors = {}
    corrections = {}
    for word, n in counts.items():
        splits = [
            (word[:position], word[position + skip :])
            for position in range(len(word) + 1)
            for skip in (0, 1)
        ]
        neighbors[word] = {
            prefix + letter + suffix for prefix, suffix in splits for letter in letters
        } & counts.keys() - {word}
        most_frequent = min(
            neighbors[word],
            key=lambda neighbor: (-counts[neighbor], neighbor),
            default=None,
        )
        corrections[word] = (
            most_frequent
            if most_frequent and counts[most_frequent] >= settings.dominance * n
            else None
        )

    def find_root(word: str) -> str:
        return find_root(corrections[word]) if corrections[word] else word

    return [
        (
            word,
            corrections[word],
            find_root(word),
            n,
            len(neighbors[word]),
            counts.get(corrections[word]),
        )
        for word, n in counts.items()
    ]


@pytest.mark.parametrize("alphabet, longest", [("ab", 9), ("aéÉ😀z", 4)])
def test_dense_vocabulary_matches_brute_force(spark, as_if_large, alphabet, longest):
    rng = random.Random(longest)
    settings = SpellingSettings(min_length=1, min_count=2, dominance=2)
    words = [
        "".join(rng.choices(alphabet, k=rng.randint(0, longest))) for _ in range(6_000)
    ]
    words_df = create_df(
        spark, "word string, n string", [(word, "other") for word in [*words, None]]
    )
    assert_rows_equal(
        group_spellings(words_df, settings), brute_force_spellings(words, settings)
    )


def test_handles_correction_chains_ties_long_words_and_edge_cases(spark):
    long_word = "".join(random.Random(1).choices("abc", k=30_000))
    typo = long_word[:9_000] + long_word[9_001:]
    word_counts = {
        "Gardens": 625,
        "garden": 125,
        "warden": 25,
        "wardem": 5,
        "harden": 4,
        "ÉCOLES": 5,
        "écoles": 24,
    }
    word_counts |= {"batter": 25, "butter": 25, "better": 5, long_word: 25, typo: 5}
    rows = with_edge_case_rows(
        ["none", *[f"{word}, " * n for word, n in word_counts.items()]]
    )
    expected = [
        ("gardens", None, "gardens", 625, 1, None),
        ("garden", "gardens", "gardens", 125, 2, 625),
        ("warden", "garden", "gardens", 25, 2, 125),
        ("wardem", "warden", "gardens", 5, 1, 25),
        ("Écoles", None, "Écoles", 5, 1, None),
        ("écoles", None, "écoles", 24, 1, None),
        ("batter", None, "batter", 25, 2, None),
        ("butter", None, "butter", 25, 2, None),
        ("better", "batter", "batter", 5, 2, 25),
        (long_word, None, long_word, 25, 1, None),
        (typo, long_word, long_word, 5, 1, 25),
    ]
    assert_rows_equal(group_spellings(extract_words(documents(spark, rows))), expected)


def test_empty_input_returns_no_rows(spark):
    assert group_spellings(extract_words(documents(spark, []))).collect() == []


def test_job_matches_brute_force(spark, small):
    words = [
        word
        for row in read_parquet_rows(small, "documents")
        for word in extract_letter_runs(row["text"])
    ]
    assert_rows_equal(
        jobs.spelling_variants(spark, small), brute_force_spellings(words)
    )
