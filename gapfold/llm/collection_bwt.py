"""External-memory suffix array construction for many short strings, column by column with sequential I/O.

This is the Bauer-Cox-Rosone (BCR) algorithm, extended to longest common prefixes (LCP). Each iteration extends each
string's longest suffix by one symbol. It reads the previous Burrows-Wheeler transform (BWT) from a file, merges in the
new suffixes, and writes the next file; the same pass computes the next iteration's insert positions. Strings are never
compared directly, and an iteration keeps only one block of the file and a few numbers per string in memory.

Each record represents one suffix: the low byte holds the preceding symbol, and the higher bits hold the length of its
LCP with the previous suffix in sorted order.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow import fs

from gapfold.llm.arrays import lengths_to_offsets

RECORDS_PER_BLOCK = 1 << 17

# Precedes the first symbol of every string. This byte never occurs in valid UTF-8.
_START_SENTINEL = 0xFF
_SYMBOLS = np.arange(256, dtype=np.uint8)


@dataclass(frozen=True)
class _Insertions:
    """One iteration's new suffixes and the LCP updates they cause, sorted by output position."""

    places: np.ndarray
    strings: np.ndarray
    altered: np.ndarray
    common: np.ndarray


def _range_minima(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the minimum of each ``values[start:end]``, or ``values[start]`` if empty. Requires ``end < len(values)``."""
    return np.minimum.reduceat(values, np.column_stack([starts, ends]).ravel())[::2]


class _InsertionScanner:
    """Computes the next iteration's insertions from the blocks of the current one.

    By the LF mapping, the n-th suffix preceded by a symbol extends to the n-th suffix that starts with it. The LCP of
    two adjacent extended suffixes is one, for that symbol, plus the minimum LCP between the two original suffixes.
    """

    def __init__(self) -> None:
        self._n_seen = np.zeros(len(_SYMBOLS), np.int64)
        self._least_since = np.full(len(_SYMBOLS), -1)
        self._was_new = np.zeros(len(_SYMBOLS), bool)
        self._found = [(_SYMBOLS[:0], *[self._n_seen[:0]] * 3)]

    def read(
        self, records: np.ndarray, is_new: np.ndarray, string_ids: np.ndarray
    ) -> None:
        """Process the next block. ``string_ids`` identifies the source string of each new suffix in it."""
        symbols = records.astype(np.uint8)
        padded_records = np.append(records, ~records.dtype.type(0))
        sort_order = np.argsort(symbols, kind="stable")
        ends = np.searchsorted(symbols, _SYMBOLS, "right", sort_order)
        starts = np.append(0, ends[:-1])
        is_present = starts < ends
        sorted_is_new = is_new[sort_order]
        follows_new = np.append(False, sorted_is_new[:-1])
        follows_new[starts[is_present]] = self._was_new[is_present]

        affected = np.flatnonzero(sorted_is_new | follows_new)
        positions = sort_order[affected]
        symbol = symbols[positions]
        rank = affected - starts[symbol]
        lcp = (
            _range_minima(
                padded_records,
                np.where(rank, sort_order[affected - 1] + 1, 0),
                positions + 1,
            )
            >> 8
        ).astype(np.int64)
        lcp = np.where(rank, lcp, np.minimum(lcp, self._least_since[symbol]))
        record_string_ids = np.full(len(records), -1, np.int32)
        record_string_ids[is_new] = string_ids
        self._found.append(
            (symbol, self._n_seen[symbol] + rank, lcp + 1, record_string_ids[positions])
        )

        last_indices = ends[is_present] - 1
        np.minimum(self._least_since, int(records.min()) >> 8, out=self._least_since)
        self._least_since[is_present] = (
            _range_minima(
                padded_records,
                sort_order[last_indices] + 1,
                np.full(len(last_indices), len(records)),
            )
            >> 8
        )
        self._was_new[is_present] = sorted_is_new[last_indices]
        self._n_seen += ends - starts

    def insertions(self, n_active: int, new_string_ids: np.ndarray) -> _Insertions:
        """Return insertions for the extended suffixes and for the empty suffixes of ``new_string_ids``.

        The new empty suffixes are placed after those of the ``n_active`` strings already added.
        """
        symbol, rank, lcp, string_ids = map(np.concatenate, zip(*self._found))
        sort_order = np.argsort(symbol, kind="stable")
        n_empty = n_active + len(new_string_ids)
        positions = np.append(
            np.arange(n_active, n_empty),
            (n_empty + lengths_to_offsets(self._n_seen)[symbol] + rank)[sort_order],
        )
        string_ids = np.append(new_string_ids, string_ids[sort_order])
        lcp = np.append(np.zeros_like(new_string_ids), lcp[sort_order])
        return _Insertions(
            positions[string_ids >= 0], string_ids[string_ids >= 0], positions, lcp
        )


def _merge(
    source: pa.NativeFile,
    sink: pa.NativeFile,
    size: int,
    insertions: _Insertions,
    symbols: np.ndarray,
    record_dtype: np.dtype,
) -> _InsertionScanner:
    """Run one iteration: copy ``source`` to ``sink``, merging in ``insertions`` and their preceding ``symbols``."""
    scanner = _InsertionScanner()
    for block_start in range(0, size, RECORDS_PER_BLOCK):
        bounds = block_start, min(size, block_start + RECORDS_PER_BLOCK)
        insert_slice, update_slice = (
            slice(*np.searchsorted(positions, bounds))
            for positions in (insertions.places, insertions.altered)
        )
        insert_positions = insertions.places[insert_slice] - block_start
        update_positions = insertions.altered[update_slice] - block_start
        records = np.empty(bounds[1] - block_start, record_dtype)
        is_new = np.zeros(bounds[1] - block_start, bool)
        records[insert_positions], is_new[insert_positions] = (
            symbols[insert_slice],
            True,
        )
        records[~is_new] = np.frombuffer(
            source.read((len(records) - len(insert_positions)) * record_dtype.itemsize),
            record_dtype,
        )
        records[update_positions] = insertions.common[update_slice] << 8 | records[
            update_positions
        ].astype(np.uint8)
        sink.write(records.view(np.uint8))
        scanner.read(records, is_new, insertions.strings[insert_slice])
    return scanner


@contextmanager
def _task_temp_dir(parent_uri: str) -> Iterator[fs.FileSystem]:
    """Create a temporary directory unique to this task attempt, and delete it on exit."""
    filesystem, parent_path = fs.FileSystem.from_uri(
        re.sub("^s3[an]:", "s3:", parent_uri)
    )
    folder = f"{parent_path}-{uuid.uuid4().hex}"
    filesystem.create_dir(folder)
    try:
        yield fs.SubTreeFileSystem(folder, filesystem)
    finally:
        filesystem.delete_dir(folder)


def _build_bwt(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, folder: fs.FileSystem
) -> np.ndarray:
    """Build the BWT and LCP records for all suffixes. The strings must be sorted by descending length."""
    record_dtype = np.min_scalar_type((int(lengths[0]) + 1) << 8)
    scanner = _InsertionScanner()
    size = 0
    n_active = 0
    folder.open_output_stream(f"column-{lengths[0] + 1}").close()
    for column in range(lengths[0], -1, -1):
        insertions = scanner.insertions(n_active, np.flatnonzero(lengths == column))
        n_active = len(insertions.strings)
        size += n_active
        symbols = (
            data[starts[insertions.strings] + column - 1]
            if column
            else np.full(n_active, _START_SENTINEL)
        )
        previous_path = f"column-{column + 1}"
        with folder.open_input_file(previous_path) as source, folder.open_output_stream(
            f"column-{column}"
        ) as sink:
            scanner = _merge(source, sink, size, insertions, symbols, record_dtype)
        folder.delete_file(previous_path)
    with folder.open_input_file("column-0") as bwt_file:
        return np.frombuffer(bwt_file.read(), record_dtype)


def build_suffix_and_lcp_arrays(
    data: np.ndarray, offsets: np.ndarray, scratch_uri: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array of ``data`` and each suffix's LCP with the previous one, in bytes.

    ``offsets`` split ``data`` into one or more strings, which must not contain the byte 0xFF. Suffixes stop at the end
    of their string. Intermediate files are written to a temporary directory whose path starts with ``scratch_uri``.
    """
    longest_first = np.argsort(-np.diff(offsets), kind="stable")
    starts = offsets[longest_first]
    lengths = np.diff(offsets)[longest_first]
    with _task_temp_dir(scratch_uri) as folder:
        records = _build_bwt(data, starts, lengths, folder)

    n_strings = len(starts)
    index_dtype = np.min_scalar_type(len(records) + len(starts))
    lf_mapping = np.empty(len(records), index_dtype)
    suffix_array = np.empty(len(records), index_dtype)
    sort_order = np.argsort(records.astype(np.uint8), kind="stable")
    lf_mapping[sort_order] = np.arange(
        n_strings, n_strings + len(records), dtype=index_dtype
    )
    positions = np.arange(n_strings)
    ends = starts + lengths
    for length in range(1, lengths[0] + 1):
        positions = lf_mapping[positions[: np.count_nonzero(lengths >= length)]]
        suffix_array[positions] = ends[: len(positions)] - length
    return suffix_array[n_strings:], records[n_strings:] >> 8
