"""Tests for PII detection and redaction. All names, addresses, numbers and credentials are synthetic."""

import hashlib
import itertools
import random
import re

import numpy as np
import pytest

from gapfold.llm import jobs
from gapfold.llm.label_model import LabelerReliabilities, train_classifier
from gapfold.llm.pii import Candidates, SpanModel
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    documents,
    generate_text,
    with_edge_case_rows,
)
from tests.support import assert_rows_equal, read_parquet_rows


def digits(text):
    return [int(character) for character in text if character.isdigit()]


def passes_luhn(text):
    return (
        sum(
            sum(divmod(digit * (1 + position % 2), 10))
            for position, digit in enumerate(digits(text)[::-1])
        )
        % 10
        == 0
    )


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda text: max(map(int, text.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda text: 16 <= len(digits(text)) <= 19 and passes_luhn(text),
    ),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda text: 8 <= len(digits(text)) <= 15),
}

PII_EXAMPLES = [
    ("Write to ", "kim.doe [at] example [dot] org", " today", "spelled_email"),
    ("client ", "2001:db8:85a3::8a2e:370:7334", " logged in", "ipv6"),
    ("my amex is ", "3782 822463 10005", ".", "other_card"),
    ("paid with ", "4111 1111 1111 1111", " 12/27", "other_card"),
    ("call me on ", "(415) 555-0134", ", please", "local_phone"),
    ("Telefon: ", "030 5550 1234", "", "local_phone"),
    ("IBAN ", "DE89 3704 0044 0532 0130 00", " thanks", "bank_account"),
    ("SSN: ", "123-45-6789", "", "national_id"),
    ("😀 password=", "0f1e2d3c4b5a697887", " end", "secret"),
    ("uses ", "AKIA" + "Q7" * 8, " to log in", "secret"),
    ("who lives at ", "12 Elm Street", ", Springfield", "address"),
    ("Dear ", "Maria Schneider", ",", "person"),
    ("ask Dr. ", "Quillfeather", " about it", "person"),
]
NON_PII_EXAMPLES = [
    "Order 123-45-6789 ships on 2024-05-17 at 10:30:15.",
    "Fixed in commit 9fceb02d0ae598e95dc970b74767f19372d61af8 of The Great Project.",
    "They met in New York near Martin Park, at 1 000 000 feet.",
    "Anna Anna Anna",
]


def find_reference_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_DETECTORS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def model(spark):
    texts = [*["".join(case[:3]) for case in PII_EXAMPLES], *NON_PII_EXAMPLES]
    return SpanModel.fit(documents(spark, with_edge_case_rows(texts * 20)))


def test_validated_spans_match_reference_detectors(spark, model):
    fragments = [*"a_@.-+ (0)9é😀\n", "a@b.c", "1.2.3.4", "256", "007"]
    fragments += ["4111 1111 1111 1111", "+1 (555) ", "555-0100"]
    rng = random.Random(1)
    rows = with_edge_case_rows(
        ["".join(rng.choices(fragments, k=rng.randint(1, 60))) for _ in range(1_500)]
    )
    actual = model.find(documents(spark, rows)).collect()
    assert len(actual) == len(rows)
    for row in actual:
        assert sorted(
            (s.kind, s.start, s.end) for s in row.spans if s.checked
        ) == sorted(find_reference_spans(row.text))
    assert_colliding_columns_preserved(actual)


def test_labeler_votes_add_spans_and_redaction_replaces_them(spark, model):
    cases = {
        f"{prefix}{span}{suffix}": f"{prefix}[{kind.upper()}]{suffix}"
        for prefix, span, suffix, kind in PII_EXAMPLES
    }
    cases |= {
        text: text for text in [*NON_PII_EXAMPLES, generate_text(200, 1), "", None]
    }
    cases |= {
        "a@b.c and +1 (415) 555-0134!": "[EMAIL] and [PHONE]!",
        "x 1.2.3.4@b.c y": "x [EMAIL] y",
        "+49 30 5550 123@b.c y": "[PHONE] y",
    }
    long_runs = f"{'a' * 200_000} {'7' * 200_000} {'1 ' * 100_000}x "
    cases[long_runs + "a@b" + ".c" * 50_000] = long_runs + "[EMAIL]"
    cases["é a@b.c " * 20_000] = "é [EMAIL] " * 20_000
    redacted = model.redact(documents(spark, list(enumerate(cases)))).collect()
    assert [row.text for row in sorted(redacted, key=lambda row: row.doc_id)] == list(
        cases.values()
    )
    assert_colliding_columns_preserved(redacted)


def test_materialized_candidates_give_same_redaction_without_rerunning_regexes(
    spark, model
):
    docs_df = documents(
        spark,
        with_edge_case_rows(
            [*["".join(case[:3]) for case in PII_EXAMPLES], *NON_PII_EXAMPLES]
        ),
    )
    redacted_df = model.redact(Candidates.of(docs_df).stored())
    assert_rows_equal(redacted_df, model.redact(docs_df))
    assert "regexp" not in redacted_df._jdf.queryExecution().optimizedPlan().toString()


def test_empty_input_returns_no_rows(spark):
    docs_df = documents(spark, [])
    for source in (docs_df, Candidates.of(docs_df).stored()):
        assert SpanModel.fit(source).find(source).collect() == []


def test_expectation_maximization_recovers_reliabilities_without_labels():
    is_positive_labeler = np.array([True, True, True, False])
    hit_rates = np.array([0.85, 0.6, 0.4, 0.5])
    error_rates = np.array([0.1, 0.02, 0.05, 0.03])
    votes = np.array(list(itertools.product([0.0, 1.0], repeat=4)))
    rates_by_class = np.where(
        [is_positive_labeler, ~is_positive_labeler], hit_rates, error_rates
    )
    positive_likelihood, negative_likelihood = (
        np.where(votes, rates, 1 - rates).prod(axis=1) for rates in rates_by_class
    )
    estimated = LabelerReliabilities.estimate(
        votes,
        1e7 * (0.3 * positive_likelihood + 0.7 * negative_likelihood),
        is_positive_labeler,
    )
    assert [estimated.share, *estimated.hits, *estimated.errors] == pytest.approx(
        [0.3, *hit_rates, *error_rates], abs=0.005
    )


def test_classifier_learns_from_features_unused_by_labelers():
    features = np.array([[1.0, 1.0], [1.0, 0.0]])
    weights = train_classifier(
        features, np.array([1e4, 1e4]), np.array([0.9, 0.2]), supports=np.array([True])
    )
    assert 1 / (1 + np.exp(-weights[0] - features @ weights[1:])) == pytest.approx(
        [0.9, 0.2], abs=0.005
    )


def test_job_matches_reference_detectors_without_python_udfs_or_shuffles(spark, small):
    result_df = jobs.personal_data_spans(spark, small)
    actual = result_df.collect()
    texts = {
        row["doc_id"]: row["text"] for row in read_parquet_rows(small, "documents")
    }

    def build_expected_row(doc_id):
        spans = find_reference_spans(texts[doc_id])
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        counts = [
            sum(span[0] == kind for span in spans) for kind in REFERENCE_DETECTORS
        ]
        return doc_id, *counts, hashlib.sha256(serialized_spans.encode()).hexdigest()

    assert_rows_equal([row[:6] for row in actual], map(build_expected_row, texts))
    assert all(
        re.search("[0-9]|AKIA", texts[row.doc_id]) for row in actual if row.spans
    )
    assert all(
        "secret" in row.spans
        for row in actual
        if re.search("AKIA|password=|token = ", texts[row.doc_id])
    )
    assert not re.search(
        "Python|Arrow|Exchange",
        result_df._jdf.queryExecution().executedPlan().toString(),
    )
