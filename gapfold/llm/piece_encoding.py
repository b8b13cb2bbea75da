"""SentencePiece encoding and decoding, with every piece aligned to its byte offsets in the original text."""

from __future__ import annotations

import io
from collections import defaultdict
from collections.abc import Sequence
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from sentencepiece import SentencePieceProcessor

from gapfold.llm.arrays import (
    as_lists,
    as_numpy,
    as_struct,
    flatten_lists,
    lengths_to_offsets,
)
from gapfold.llm.frames import valid_utf8_text, with_struct_fields
from gapfold.llm.normalization import CharacterMap, Normalizer
from gapfold.llm.workers import make_arrow_udf

# Protobuf field numbers in a SentencePiece model file, one line per message: model, piece, trainer spec, normalizer spec.
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_PIECE_TEXT, _PIECE_TYPE = 1, 3
_WHITESPACE_AS_SUFFIX = 24
_CHARACTER_MAP = 2
_ADD_DUMMY_PREFIX = 3
_REMOVE_EXTRA_WHITESPACES = 4
_ESCAPE_WHITESPACES = 5
_USER_DEFINED_TYPE = 4

# Protobuf wire types, and the byte sizes of the fixed-width types.
_VARINT, _BYTES = 0, 2
_WIRE_TYPE_SIZES = {1: 8, 5: 4}


def _read_varint(stream: io.BytesIO) -> int:
    byte = stream.read(1)[0]
    return byte if byte < 0x80 else byte & 0x7F | _read_varint(stream) << 7


def _fields(message: bytes) -> dict[int, list]:
    """Parse a protobuf message into lists of values by field number. For a singular field, the last value takes precedence."""
    stream = io.BytesIO(message)
    fields = defaultdict(list)
    while stream.tell() < len(message):
        field_number, wire_type = divmod(_read_varint(stream), 8)
        value = (
            _read_varint(stream)
            if wire_type == _VARINT
            else stream.read(_WIRE_TYPE_SIZES.get(wire_type) or _read_varint(stream))
        )
        fields[field_number].append(value)
    return fields


def _load_normalizer(model: bytes) -> Normalizer:
    model_fields = _fields(model)
    trainer_spec, normalizer_spec = (
        _fields(b"".join(model_fields[field_number]))
        for field_number in (_TRAINER, _NORMALIZER)
    )
    pieces = map(_fields, model_fields[_PIECES])
    return Normalizer(
        CharacterMap(normalizer_spec.get(_CHARACTER_MAP, [b""])[-1]),
        protected=[
            piece[_PIECE_TEXT][-1]
            for piece in pieces
            if piece[_PIECE_TYPE] == [_USER_DEFINED_TYPE]
        ],
        add_dummy_space=bool(normalizer_spec.get(_ADD_DUMMY_PREFIX, [True])[-1]),
        dummy_space_last=bool(trainer_spec.get(_WHITESPACE_AS_SUFFIX, [False])[-1]),
        collapse_spaces=bool(
            normalizer_spec.get(_REMOVE_EXTRA_WHITESPACES, [True])[-1]
        ),
        escape_spaces=bool(normalizer_spec.get(_ESCAPE_WHITESPACES, [True])[-1]),
    )


def _disable_normalization(model: bytes) -> bytes:
    """Disable the model's built-in normalization by appending a normalizer spec that overrides the existing one."""
    fields_to_clear = {
        _CHARACTER_MAP: _BYTES,
        _ADD_DUMMY_PREFIX: _VARINT,
        _REMOVE_EXTRA_WHITESPACES: _VARINT,
    }
    overrides = b"".join(
        bytes([field_number * 8 + wire_type, 0])
        for field_number, wire_type in fields_to_clear.items()
    )
    return model + bytes([_NORMALIZER * 8 + _BYTES, len(overrides)]) + overrides


def _to_int_list_array(lists: Sequence[np.ndarray]) -> pa.Array:
    return as_lists(
        np.concatenate([*lists, np.empty(0, np.int32)], dtype=np.int32),
        lengths_to_offsets(list(map(len, lists))),
    )


class AlignedEncoder:
    """Normalizes text while tracking alignment, segments it with the model, and maps pieces back to the original offsets."""

    def __init__(self, model: bytes):
        self._decoder = SentencePieceProcessor(model_proto=model)
        self._segmenter = segmenter = SentencePieceProcessor(
            model_proto=_disable_normalization(model)
        )
        self._normalizer = _load_normalizer(model)
        self._piece_bytes = np.array(
            [
                (
                    1
                    if segmenter.is_byte(id_)
                    else len(segmenter.id_to_piece(id_).encode())
                )
                for id_ in range(len(segmenter))
            ]
        )
        self._unknown = segmenter.unk_id()
        special_ids = (segmenter.bos_id(), segmenter.eos_id())
        self._begin, self._end = (
            np.array([token_id] if token_id >= 0 else [], np.int32)
            for token_id in special_ids
        )

    def encode(self, text: bytes, add_marks: bool) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of ``text`` and their ``len(ids) + 1`` boundaries as byte offsets into it."""
        normalized, alignment = self._normalizer.normalize(text)
        ids = np.array(self._segmenter.encode(normalized), np.int32)
        lengths = self._piece_bytes[ids]
        if (ids == self._unknown).any():
            lengths = [
                len(piece.encode())
                for piece in self._segmenter.encode_as_pieces(normalized.decode())
            ]
        bounds = alignment[lengths_to_offsets(lengths)]
        if not add_marks:
            return ids, bounds
        bos_bounds = np.repeat(bounds[0], len(self._begin))
        eos_bounds = np.repeat(bounds[-1], len(self._end))
        return np.concatenate([self._begin, ids, self._end]), np.concatenate(
            [bos_bounds, bounds, eos_bounds]
        )

    def encode_batch(
        self, texts: pa.Array, add_marks: bool, with_decoded: bool
    ) -> pa.Array:
        encoded = [
            self.encode(text, add_marks)
            for text in as_numpy(texts.cast(pa.large_binary()))
        ]
        id_lists = _to_int_list_array([ids for ids, _ in encoded])
        return as_struct(
            ids=id_lists,
            starts=_to_int_list_array([bounds[:-1] for _, bounds in encoded]),
            ends=_to_int_list_array([bounds[1:] for _, bounds in encoded]),
            **({"decoded": self.decode_batch(id_lists)} if with_decoded else {}),
        )

    def decode_batch(self, id_lists: pa.Array) -> pa.Array:
        ids, offsets = flatten_lists(id_lists)
        non_null_offsets = lengths_to_offsets(as_numpy(ids.is_valid()))[offsets]
        ids_per_row = np.split(as_numpy(ids.drop_null()), non_null_offsets[1:])[:-1]
        return pa.array(
            [
                self._decoder.decode(row_ids.tolist()) if len(row_ids) else ""
                for row_ids in ids_per_row
            ],
            pa.string(),
        )


@lru_cache(maxsize=2)
def _get_encoder(model: bytes) -> AlignedEncoder:
    return AlignedEncoder(model)


class PieceModel:
    """A SentencePiece model loaded from a local ``model_file`` and broadcast to the executors."""

    def __init__(self, spark: SparkSession, model_file: str):
        self._spark = spark
        self._model = spark.sparkContext.broadcast(Path(model_file).read_bytes())

    def encode(self, docs: DataFrame, add_marks: bool = True) -> DataFrame:
        """Encode each full ``text``, adding its token ``ids`` and their span offsets ``starts`` and ``ends`` to ``docs``.

        The ids match the ``sentencepiece`` library with sampling disabled; ``add_marks`` adds the BOS and EOS tokens.
        Spans are contiguous, end-exclusive UTF-8 byte ranges in the original text. BOS and EOS have empty spans.
        When a character is split into several pieces, its span is assigned to the last one.

        A null text is treated as empty and yields only BOS and EOS. Rows are encoded independently, without a shuffle,
        so duplicate rows, null ids and empty inputs need no special handling. Other columns are preserved unless an
        output column overwrites them.
        """
        return with_struct_fields(docs, self.encoded(add_marks))

    def encoded(self, add_marks: bool = True, with_decoded: bool = False) -> Column:
        """Return the output columns of :meth:`encode` as one struct; ``with_decoded`` adds the round-trip ``decoded`` text."""
        model = self._model
        encode_udf = make_arrow_udf(
            self._spark,
            lambda texts: _get_encoder(model.value).encode_batch(
                texts, add_marks, with_decoded
            ),
            "ids array<int>, starts array<int>, ends array<int>"
            + (", decoded string" if with_decoded else ""),
        )
        return encode_udf(valid_utf8_text())

    def decoded(self, ids: Column | str) -> Column:
        """Decode an array of ids with ``sentencepiece``. BOS, EOS and null ids are skipped; a null array yields an empty string."""
        model = self._model
        return make_arrow_udf(
            self._spark,
            lambda id_lists: _get_encoder(model.value).decode_batch(id_lists),
            "string",
        )(ids)
