"""Test passage removal against a brute-force window index, and the column-wise suffix array against a naive sort."""

import hashlib
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from gapfold.errors import SettingsError
from gapfold.llm import collection_bwt, fragments, jobs
from gapfold.llm.arrays import to_byte_buffers
from gapfold.llm.repeated_passages import RepeatSettings, remove_repeated_passages
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    documents,
    mutate_text,
    generate_text,
    with_edge_case_rows,
)
from tests.support import assert_rows_equal, read_parquet_rows


def brute_force_deduplicate(rows, window: int) -> list[tuple]:
    """Return the ``doc_id``, size in bytes, removed spans and remaining bytes of each row."""
    encoded_rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_by_window = {}
    for doc_id, data in sorted(row for row in encoded_rows if row[0] is not None):
        for start in range(len(data) - window + 1):
            first_doc_by_window.setdefault(data[start : start + window], doc_id)
    results = []
    for doc_id, data in encoded_rows:
        removal_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if (
                doc_id is not None
                and first_doc_by_window[data[start : start + window]] < doc_id
            ):
                removal_mask[start : start + window] = b"\1" * window
        removed_spans = [match.span() for match in re.finditer(b"\1+", removal_mask)]
        results.append(
            (
                doc_id,
                len(data),
                removed_spans,
                bytes(
                    byte
                    for byte, is_removed in zip(data, removal_mask)
                    if not is_removed
                ),
            )
        )
    return results


def assert_matches_brute_force(spark, rows, settings: RepeatSettings) -> list:
    result_rows = remove_repeated_passages(documents(spark, rows), settings).collect()
    actual = [
        (row.doc_id, row.n_bytes, list(map(tuple, row.removed)), bytes(row.kept_bytes))
        for row in result_rows
    ]
    assert_rows_equal(actual, brute_force_deduplicate(rows, settings.window))
    return result_rows


@pytest.mark.parametrize(
    "alphabet, longest, block", [("a", 9, 4), ("ab", 30, 7), ("abc\0é", 300, 1 << 17)]
)
def test_suffix_and_lcp_arrays_match_naive_sort(
    tmp_path, monkeypatch, alphabet, longest, block
):
    monkeypatch.setattr(collection_bwt, "RECORDS_PER_BLOCK", block)
    rng = random.Random(longest)
    strings = [
        "".join(rng.choices(alphabet, k=rng.randint(0, longest))).encode()
        for _ in range(12)
    ] * 2
    data, offsets = to_byte_buffers(pa.array(strings))
    suffix_array, lcp_array = collection_bwt.build_suffix_and_lcp_arrays(
        data, offsets, (tmp_path / "columns").as_uri()
    )
    suffixes = [
        bytes(data[start : offsets[np.searchsorted(offsets, start, "right")]])
        for start in suffix_array
    ]
    assert sorted(suffix_array) == list(range(len(data))) and suffixes == sorted(
        suffixes
    )
    assert list(lcp_array) == [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *suffixes], suffixes)
    ]
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize("window, width", [(5, 2), (12, 9), (7, 7)])
def test_each_window_is_in_one_fragment_and_equal_windows_share_an_anchor(
    monkeypatch, window, width
):
    monkeypatch.setattr(fragments, "WINDOWS_PER_STEP", 16)
    rng = random.Random(window)
    texts = [
        "",
        "a" * 90,
        *["".join(rng.choices("ab", k=rng.randint(0, 80))) for _ in range(60)],
        "b",
    ]
    data, offsets = to_byte_buffers(pa.array(texts))
    actual = fragments.Fragments.of(data, offsets, window, width)
    anchor_by_window = {}
    window_starts = []
    for start, anchor, content in zip(
        actual.start, actual.anchor, actual.contents(data).to_pylist()
    ):
        assert len(content) < 2 * window
        for shift in range(len(content) - window + 1):
            assert (
                anchor_by_window.setdefault(content[shift : shift + window], anchor)
                == anchor
            )
            window_starts.append(start + shift)
    assert window_starts == [
        position
        for text_start, text_end in zip(offsets, offsets[1:])
        for position in range(text_start, text_end - window + 1)
    ]


def test_duplicates_shared_passages_and_edge_cases_match_brute_force(
    spark, as_if_large
):
    text = generate_text(200, 1)
    passage = generate_text(60, 2)
    long_text = generate_text(60_000, 3)
    texts = [
        text,
        text,
        mutate_text(text, 9, 4),
        long_text,
        f"{generate_text(20, 5)} {long_text[7:]}",
        "ab" * 900,
        "ba" * 40,
    ]
    texts += [
        f"{generate_text(30, seed)}{passage[seed:]}{generate_text(9, -seed)}{passage[:48]}"
        for seed in range(10, 60)
    ]
    texts += [
        "x" + "é" * 25 + "ü",
        "y" + "é" * 25 + "ö",
        text[:49],
        text[:50],
        generate_text(20, 6) * 3,
    ]
    actual = assert_matches_brute_force(
        spark, with_edge_case_rows(texts), RepeatSettings()
    )
    assert_colliding_columns_preserved(actual)
    assert {
        row.text for row in actual if row.doc_id == texts.index("y" + "é" * 25 + "ö")
    } == {"y�"}


@pytest.mark.parametrize(
    "settings",
    [RepeatSettings(9, 3, 2_000), RepeatSettings(12, 12), RepeatSettings(2, 1)],
)
def test_two_letter_alphabet_with_hot_anchors_matches_brute_force(spark, settings):
    rng = random.Random(settings.window)
    rows = [
        (rng.randint(-40, 40), "".join(rng.choices("ab", k=rng.randint(0, 60))))
        for _ in range(90)
    ]
    assert_matches_brute_force(spark, rows, settings)


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [(1, None), (2, "short")],
        [(1, generate_text(40, 1)), (2, generate_text(40, 2))],
    ],
)
def test_input_without_repeats_matches_brute_force(spark, rows):
    assert_matches_brute_force(spark, rows, RepeatSettings())


def test_rejects_anchor_wider_than_window():
    with pytest.raises(SettingsError):
        RepeatSettings(window=10)


def test_job_matches_brute_force(spark, small):
    rows = [
        (row["doc_id"], row["text"]) for row in read_parquet_rows(small, "documents")
    ]
    expected = [
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(removed_spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, size, removed_spans, kept_bytes in brute_force_deduplicate(rows, 50)
    ]
    assert_rows_equal(jobs.repeated_passages(spark, small), expected)
