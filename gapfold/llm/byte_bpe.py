"""Batch tokenization with a ``tokenizers`` file, encoding each distinct word only once."""

from __future__ import annotations

import json
from array import array

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from gapfold.llm.arrays import as_binary, as_numpy, to_byte_buffers

ID_TYPE = np.dtype("<u4")

# Limits for each worker's cache of token ids by word, about 100 MB when full.
MAX_CACHED_WORDS = 700_000
MAX_CACHED_WORD_BYTES = 32

_WHITESPACE = b" \t\n\r"
_PUNCTUATION = b".,;:!?"
# The symbol that represents a space in a byte-level vocabulary.
_SPACE_SYMBOL = "Ġ"


def _byte_mask(byte_values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


_IS_BLANK = _byte_mask(_WHITESPACE)
_IS_BREAK = _byte_mask(_WHITESPACE + _PUNCTUATION)
_IS_ALPHANUMERIC = _byte_mask(bytes(code for code in range(128) if chr(code).isalnum()))


def _find_word_starts(data: np.ndarray) -> np.ndarray:
    """Return the positions where the byte-level pre-tokenizer always splits, regardless of context.

    These are whitespace after a non-whitespace character, and punctuation after an ASCII letter or digit.
    In UTF-8, non-ASCII whitespace starts with one of the bytes C2, E1, E2 and E3.
    """
    candidates = np.flatnonzero(_IS_BREAK[data])
    prev1, prev2, prev3 = (
        data.take(candidates - lag, mode="clip") for lag in (1, 2, 3)
    )
    follows_non_whitespace = (
        (prev1 > 0x20) & (prev2 != 0xC2) & ((prev3 < 0xE1) | (prev3 > 0xE3))
    )
    return candidates[
        _IS_ALPHANUMERIC[prev1] | (_IS_BLANK[data[candidates]] & follows_non_whitespace)
    ]


def _is_plain_byte_level_bpe(definition: dict) -> bool:
    """Check whether the tokenizer is a plain byte-level BPE, where a word's token ids do not depend on context."""
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    model = definition["model"]
    added_tokens = definition.get("added_tokens", [])
    return (
        pre_tokenizer.items()
        >= {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}.items()
        and model.get("type") == "BPE"
        and not (definition.get("normalizer") or model.get("dropout"))
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
        and not any(
            _IS_BREAK[byte]
            for token in added_tokens
            for byte in token["content"].encode()
        )
    )


class TextEncoder:
    """Batch encoder matching ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation or padding."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._merge = self._tokenizer.model.tokenize
        self._by_word = _is_plain_byte_level_bpe(json.loads(definition))
        self._remembered: dict[bytes, bytes] = {}

    def _learn(self, word: bytes) -> bytes:
        if self._by_word and word[:1] == b" " and word[1:].isalpha():
            ids = [token.id for token in self._merge(_SPACE_SYMBOL + word[1:].decode())]
        else:
            ids = self._tokenizer.encode(word.decode(), add_special_tokens=False).ids
        packed_ids = array("I", ids).tobytes()
        if (
            len(word) <= MAX_CACHED_WORD_BYTES
            and len(self._remembered) < MAX_CACHED_WORDS
        ):
            self._remembered[word] = packed_ids
        return packed_ids

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and each text's offsets into them."""
        data, text_offsets = to_byte_buffers(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_offsets] = True
        if self._by_word:
            is_boundary[_find_word_starts(data)] = True
        boundaries = np.flatnonzero(is_boundary)
        words = as_binary(data, boundaries).dictionary_encode()
        get_cached = self._remembered.get
        packed_ids = pa.array(
            [
                get_cached(word) or self._learn(word)
                for word in as_numpy(words.dictionary)
            ],
            pa.large_binary(),
        )
        ids, word_offsets = to_byte_buffers(packed_ids.take(words.indices))
        return (
            ids.view(np.uint32),
            word_offsets[np.searchsorted(boundaries, text_offsets)] // ID_TYPE.itemsize,
        )
