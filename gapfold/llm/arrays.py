"""Batches of texts as flat NumPy arrays, for use inside tasks.

A list per text is one array of values and one of ``offsets``: text ``i`` owns ``offsets[i]:offsets[i + 1]``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# 2^64 divided by the golden ratio, the usual multiplier for scrambling bits.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Zero, followed by the running total of ``lengths``."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """For each value, the number of the list that holds it."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def list_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of each list of integers or booleans."""
    return np.diff(lengths_to_offsets(values)[offsets])


def hash_ids(ids: np.ndarray) -> np.ndarray:
    """A 32-bit hash of each 64-bit integer, which spreads ids of any pattern evenly."""
    return ((ids.view(np.uint64) * _HASH_MULTIPLIER) >> np.uint64(32)).view(np.int64)


def as_numpy(values: pa.Array) -> np.ndarray:
    return values.to_numpy(zero_copy_only=False)


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[pa.Array, np.ndarray]:
    """The values and offsets of Arrow lists; a null list is empty."""
    return pc.list_flatten(lists), lengths_to_offsets(
        as_numpy(pc.list_value_length(lists).fill_null(0))
    )


def as_lists(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def as_struct(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_byte_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes and offsets of strings or binaries without nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def as_binary(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """The inverse of :func:`bytes_of`."""
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


@dataclass(frozen=True)
class TokenizedWords:
    """The words of some texts, as ``codes`` into their ``distinct`` values. ASCII white space separates words."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedWords:
        parts, offsets = flatten_lists(pc.ascii_split_whitespace(texts))
        real = as_numpy(pc.binary_length(parts)) > 0
        encoded = parts.dictionary_encode()
        return cls(
            encoded.dictionary,
            as_numpy(encoded.indices)[real],
            lengths_to_offsets(real)[offsets],
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def total(self, of_distinct: pa.Array) -> np.ndarray:
        """Per text, the sum over its words of a number given per distinct word."""
        return list_sums(as_numpy(of_distinct)[self.codes], self.offsets)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Per word, a 64-bit hash of the ``width`` words from there on, and whether its text has as many left."""
        n_words = len(self.codes)
        spellings = as_numpy(self.distinct.cast(pa.large_binary()))
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, spellings), np.uint64, len(spellings)
        )[self.codes]
        left = np.repeat(self.offsets[1:], self.counts) - np.arange(n_words)
        hashes = np.zeros(n_words, np.uint64)
        for step in range(width):
            reach = max(n_words - step, 0)
            hashes[:reach] += word_hashes[step:] * (left[:reach] > step)
            hashes ^= hashes >> np.uint64(29)
            hashes *= _HASH_MULTIPLIER
        return hashes.view(np.int64), left >= width
