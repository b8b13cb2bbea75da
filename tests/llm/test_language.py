import math
import zlib
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from gapfold.errors import DataError
from gapfold.llm import jobs
from gapfold.llm.language import LanguageModel, LanguageSettings, ngram_counts
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    documents,
    generate_text,
    with_edge_case_rows,
)
from tests.support import assert_rows_equal, read_parquet_rows

SCHEMA = "lang string, text string"


def buckets(text):
    padded = f" {text.lower()} " if text else ""
    counts = Counter()
    for start in range(len(padded)):
        hash_value = 1
        for character in padded[start : start + 3]:
            hash_value = (hash_value + ord(character)) * 0x9E3779B1 % 2**32
            counts[hash_value >> 16] += 1
    return counts


def test_sparse_counts_match_brute_force_across_blocks():
    texts = ["Ab", "", generate_text(15_000, 1), "ü😀", *["x"] * 12_000]
    actual = [Counter() for _ in texts]
    for block in ngram_counts(pa.array(texts), LanguageSettings()):
        for row, bucket, count in zip(*block):
            actual[row][bucket] += count
    assert actual == [buckets(text) for text in texts]


def test_scores_match_reference_naive_bayes(spark):
    train_rows = [
        ("aa", "abab abba"),
        ("aa", "abab abba"),
        ("cc", "cbc bccb"),
        (None, "ab"),
        ("dd", None),
    ]
    model = LanguageModel.fit(documents(spark, train_rows, SCHEMA))

    def joint_score(language, text):
        samples = [sample for lang, sample in train_rows if lang == language]
        bucket_counts = sum(map(buckets, samples), Counter())
        total = bucket_counts.total() + 0.5 * 2**16
        return len(samples) * math.prod(
            ((bucket_counts[bucket] + 0.5) / total) ** n
            for bucket, n in buckets(text).items()
        )

    texts = ["b", "ab", "Cb", "z"]
    joint_scores = [
        {language: joint_score(language, text) for language in ("aa", "cc")}
        for text in texts
    ]
    predictions = {
        row.text: row
        for row in model.predict(documents(spark, list(enumerate(texts)))).collect()
    }
    assert model.languages == ("aa", "cc")
    for text, scores in zip(texts, joint_scores):
        assert predictions[text].lang_pred == max(scores, key=scores.get)
        assert predictions[text].score == pytest.approx(
            max(scores.values()) / sum(scores.values()), rel=1e-4
        )


def test_handles_edge_case_rows_and_does_not_truncate_long_text(spark):
    model = LanguageModel.fit(
        documents(spark, [("b2", "bbb"), ("b1", "bbb"), ("a", "aaa")], SCHEMA)
    )
    rows = with_edge_case_rows(["a" * 400_000 + "b" * 600_000])
    predictions = model.predict(documents(spark, rows)).collect()
    assert len(predictions) == len(rows) and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert all(
        (row.lang_pred == "und") == (not any(map(str.isalpha, row.text or "")))
        for row in predictions
    )
    assert {(row.lang_pred, row.score) for row in predictions if row.doc_id == 0} == {
        ("b1", 0.5)
    }
    assert_colliding_columns_preserved(predictions)


def test_predicts_undetermined_without_training_rows(spark):
    model = LanguageModel.fit(documents(spark, [], SCHEMA))
    assert_rows_equal(
        model.predict(documents(spark, [(1, "text")])).select("lang_pred", "score"),
        [("und", 0.0)],
    )
    assert model.predict(documents(spark, [])).collect() == []


def test_fit_rejects_too_many_languages(spark):
    with pytest.raises(DataError):
        LanguageModel.fit(
            documents(spark, [("a", "x"), ("b", "y")], SCHEMA),
            LanguageSettings(max_languages=1),
        )


def test_held_out_accuracy(spark, small):
    labels = {
        row["doc_id"]: row["lang"] for row in read_parquet_rows(small, "documents")
    }
    held_out = jobs.identify_languages(spark, small).filter("held_out").collect()
    assert 0.25 < len(held_out) / len(labels) < 0.42
    assert sum(row.lang_pred == labels[row.doc_id] for row in held_out) > 0.96 * len(
        held_out
    )


def test_job_matches_reference_naive_bayes_trained_without_held_out_rows(spark, tiny):
    docs = [
        row | {"counts": buckets(row["text"])}
        for row in read_parquet_rows(tiny, "documents")
    ]
    held_out_ids = {
        row["doc_id"]
        for row in docs
        if zlib.crc32(str(row["doc_id"]).encode()) % 3 == 1
    }
    n_docs = Counter()
    bucket_counts = defaultdict(Counter)
    for row in docs:
        if row["doc_id"] not in held_out_ids:
            n_docs[row["lang"]] += 1
            bucket_counts[row["lang"]].update(row["counts"])

    def log_joint(language, counts):
        total = bucket_counts[language].total() + 0.5 * 2**16
        log_likelihoods = [
            n * math.log((bucket_counts[language][bucket] + 0.5) / total)
            for bucket, n in counts.items()
        ]
        return math.log(n_docs[language]) + sum(log_likelihoods)

    def predict_language(row):
        has_letter = any(map(str.isalpha, row["text"]))
        return (
            max(
                sorted(bucket_counts),
                key=lambda language: log_joint(language, row["counts"]),
            )
            if has_letter
            else "und"
        )

    expected = [
        (row["doc_id"], row["doc_id"] in held_out_ids, predict_language(row))
        for row in docs
    ]
    assert_rows_equal(jobs.identify_languages(spark, tiny).drop("score"), expected)
