import hashlib
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from gapfold.llm import jobs
from gapfold.llm.piece_encoding import AlignedEncoder, PieceModel
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    documents,
    generate_text,
    with_edge_case_rows,
)
from tests.support import assert_rows_equal, create_df, read_parquet_rows

NORMALIZERS = [
    ("nmt_nfkc", True, True),
    ("nmt_nfkc_cf", True, False),
    ("nfkc", False, True),
]
FRAGMENTS = [*" \n\t\x00\x01aeA1ﬁ㍿Ⅷｶﾞ́̈ 　​¨▁�😀𠜎漢한", "  ", "the", "<s>", "한"]


@pytest.fixture(scope="module")
def model_file():
    return jobs.tokenizer_path(jobs.PIECE_MODEL_FILE)


def with_normalizer(
    model_proto: bytes,
    rule_name: str,
    add_dummy_prefix: bool,
    remove_extra_whitespaces: bool,
) -> bytes:
    """Return the model with an appended ``NormalizerSpec`` message that applies a built-in SentencePiece character map."""
    spec = SentencePieceNormalizer(rule_name=rule_name).serialized_normalizer_spec()
    spec += bytes(
        [3 * 8, add_dummy_prefix, 4 * 8, remove_extra_whitespaces, 5 * 8, True]
    )
    return (
        model_proto
        + bytes(
            [
                3 * 8 + 2,
                len(spec) & 127 | 128,
                len(spec) >> 7 & 127 | 128,
                len(spec) >> 14,
            ]
        )
        + spec
    )


@pytest.fixture(scope="module", params=[None, *NORMALIZERS])
def encoders(request, model_file):
    model_proto = Path(model_file).read_bytes()
    model_proto = (
        with_normalizer(model_proto, *request.param) if request.param else model_proto
    )
    return AlignedEncoder(model_proto), SentencePieceProcessor(model_proto=model_proto)


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join))
def test_ids_and_spans_match_sentencepiece(encoders, text):
    encoder, processor = encoders
    ids, offsets = encoder.encode(text.encode(), add_marks=False)
    assert ids.tolist() == processor.encode(text)
    assert (
        list(zip(offsets, offsets[1:]))
        == processor.encode_as_offset_mapping(text.encode())["offsets"]
    )


def test_spans_use_byte_offsets_before_normalization(model_file):
    encoder = AlignedEncoder(
        with_normalizer(Path(model_file).read_bytes(), "nmt_nfkc", True, True)
    )
    text = "  ﬁne   ｄａｙ ".encode()
    _, offsets = encoder.encode(text, add_marks=False)
    assert [text[start:end].decode() for start, end in zip(offsets, offsets[1:])] == [
        "ﬁne",
        "   ｄａｙ",
    ]


def test_edge_case_rows_round_trip_with_contiguous_spans_covering_text(
    spark, model_file
):
    processor = SentencePieceProcessor(model_file=model_file)
    model = PieceModel(spark, model_file)
    rows = with_edge_case_rows([generate_text(5, 1), generate_text(100_000, 2)])
    actual = (
        model.encode(documents(spark, rows))
        .withColumn("decoded", model.decoded("ids"))
        .collect()
    )
    assert len(actual) == len(rows)
    for row in actual:
        assert row.ids == processor.encode(row.text or "", add_bos=True, add_eos=True)
        assert (
            row.decoded
            == processor.decode(row.ids)
            == (row.text or "").replace("▁", " ")
        )
        assert [*row.starts, len((row.text or "").encode())] == [0, *row.ends]
    assert_colliding_columns_preserved(actual)


def test_null_ids_decode_to_empty_string(spark, model_file):
    ids_df = create_df(
        spark, "ids array<int>", [(None,), ([],), ([1, None, 3 + ord("a"), 2],)]
    )
    assert_rows_equal(
        ids_df.select(PieceModel(spark, model_file).decoded("ids")),
        [("",), ("",), ("a",)],
    )


def test_empty_input_returns_no_rows(spark, model_file):
    assert PieceModel(spark, model_file).encode(documents(spark, [])).collect() == []


def test_job_matches_sentencepiece(spark, tiny, model_file):
    processor = SentencePieceProcessor(model_file=model_file)
    expected = []
    for row in read_parquet_rows(tiny, "documents"):
        ids = processor.encode(row["text"], add_bos=True, add_eos=True)
        digests = [
            hashlib.sha256(data).hexdigest()
            for data in (np.array(ids, "<u4"), processor.decode(ids).encode())
        ]
        expected.append((row["doc_id"], len(ids), *digests, len(row["text"].encode())))
    assert_rows_equal(jobs.piece_round_trip(spark, tiny), expected)
