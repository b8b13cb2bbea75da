import math
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from gapfold.errors import DataError
from gapfold.llm import jobs
from gapfold.llm.bin_packing import best_fit_decreasing, plan_bins, reduce_by_dominance
from gapfold.llm.byte_bpe import TextEncoder
from gapfold.llm.packing import assemble_sequences, pack_pieces, tokenize_into_pieces
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    documents,
    generate_text,
    with_edge_case_rows,
)
from tests.support import assert_rows_equal, read_parquet_rows

FRAGMENTS = [
    *" \n\t\r\v.,!'s1aé \x85 　\x1c漢😀<|",
    "  ",
    "'ll",
    " the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer_file():
    return jobs.tokenizer_path(jobs.BYTE_BPE_FILE)


@pytest.fixture(scope="module", params=[jobs.BYTE_BPE_FILE, "word_bpe_49k.json"])
def encoders(request):
    tokenizer_json = Path(jobs.tokenizer_path(request.param)).read_text()
    return TextEncoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


def optimal_bin_count(lengths, capacity):
    """Return the minimum number of bins, using dynamic programming over subsets of items."""
    best = [(0, capacity)]
    for subset in range(1, 1 << len(lengths)):
        transitions = [
            (best[subset ^ 1 << item], length)
            for item, length in enumerate(lengths)
            if subset >> item & 1
        ]
        best.append(
            min(
                (n, used + size) if used + size <= capacity else (n + 1, size)
                for (n, used), size in transitions
            )
        )
    return best[-1][0]


def count_planned_items(plan):
    counts_per_pattern = [
        Counter({length: n * pattern.count(length) for length in pattern})
        for pattern, n in plan.items()
    ]
    return sum(counts_per_pattern, Counter())


def expected_pieces(rows, tokenizer_file, capacity):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for piece_index, end in enumerate(
            range(len(ids) % capacity or capacity, len(ids) + 1, capacity)
        ):
            start = max(end - capacity, 0)
            yield doc_id, piece_index, start, end - start, np.array(
                ids[start:end], "<u4"
            ).tobytes()


def assert_efficient_packing(pieces, capacity):
    sequence_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= capacity and sorted(
        sequence_lengths
    ) == list(range(len(sequence_lengths)))
    assert len(sequence_lengths) <= 1.03 * math.ceil(
        sequence_lengths.total() / capacity
    )


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join), max_size=5)
)
def test_per_word_encoding_matches_reference_tokenizer(encoders, texts):
    encoder, tokenizer = encoders
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [
        text_ids.tolist() for text_ids in np.split(ids, offsets[1:])[:-1]
    ] == expected


@settings(max_examples=400, deadline=None, database=None)
@given(st.lists(st.integers(1, 20) | st.integers(4, 11), max_size=9))
def test_dominance_reduction_preserves_optimal_bin_count(lengths):
    fixed_bins, remainder = reduce_by_dominance(Counter(lengths), 20)
    assert count_planned_items(fixed_bins) + Counter(remainder) == Counter(
        lengths
    ) and all(sum(pattern) <= 20 for pattern in fixed_bins)
    assert fixed_bins.total() + optimal_bin_count(
        list(Counter(remainder).elements()), 20
    ) == optimal_bin_count(lengths, 20)


def test_dominance_reduction_packs_single_items_pairs_and_triples():
    fixed_bins, remainder = reduce_by_dominance(
        Counter([99, 70, 30, 60, 35, 40, 33, 25]), 100
    )
    assert (
        fixed_bins == {(99,): 1, (70, 30): 1, (60, 40): 1, (35, 33, 25): 1}
        and not remainder
    )


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(st.integers(1, 20), max_size=60))
def test_histogram_best_fit_matches_per_item_best_fit(lengths):
    loads = []
    for length in sorted(lengths, reverse=True):
        best_fit_load = max(
            (load for load in loads if load + length <= 20), default=None
        )
        loads.append(
            length
            if best_fit_load is None
            else loads.pop(loads.index(best_fit_load)) + length
        )
    plan = best_fit_decreasing(Counter(lengths), 20)
    assert count_planned_items(plan) == Counter(lengths) and sorted(
        map(sum, plan.elements())
    ) == sorted(loads)


def test_plan_size_is_bounded_for_billions_of_items():
    histogram = {length: 10**11 // (length + 100) for length in range(1, 1025)}
    plan = plan_bins(histogram, 1024)
    assert count_planned_items(plan) == histogram and len(plan) <= 4 * 1024


def test_packed_sequences_preserve_document_token_ids(
    spark, tokenizer_file, as_if_large
):
    rows = with_edge_case_rows(
        [
            *[generate_text(seed, seed) for seed in range(60)],
            " a" * 63,
            " a" * 64,
            generate_text(50_000, 1),
        ]
    )
    packed_df = pack_pieces(
        tokenize_into_pieces(documents(spark, rows), tokenizer_file, 64, end_id=2), 64
    )
    pieces = packed_df.collect()
    assert_rows_equal(
        [piece[:5] for piece in pieces], expected_pieces(rows, tokenizer_file, 64)
    )
    assert_efficient_packing(pieces, 64)
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert all(
        sequences[piece.sequence_id][4 * piece.offset :].startswith(piece.ids)
        for piece in pieces
    )


def test_packing_preserves_extra_columns_and_rejects_invalid_lengths(spark):
    assert_colliding_columns_preserved(
        pack_pieces(documents(spark, [(3,), (5,)], "length int"), 8).collect()
    )
    with pytest.raises(DataError):
        pack_pieces(documents(spark, [(3,), (9,), (None,)], "length int"), 8)


def test_empty_input_returns_no_rows(spark, tokenizer_file):
    assert (
        pack_pieces(
            tokenize_into_pieces(documents(spark, []), tokenizer_file, 8, end_id=2), 8
        ).collect()
        == []
    )


def test_job_packs_every_document(spark, tiny, tokenizer_file):
    pieces = jobs.pack_documents(spark, tiny).collect()
    rows = [
        (row["doc_id"], row["text"]) for row in read_parquet_rows(tiny, "documents")
    ]
    expected = [
        (*piece[:4], zlib.crc32(piece[4]))
        for piece in expected_pieces(rows, tokenizer_file, 1024)
    ]
    assert_rows_equal([piece[:5] for piece in pieces], expected)
    assert_efficient_packing(pieces, 1024)
