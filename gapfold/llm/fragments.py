"""Split texts into short, overlapping fragments so that identical byte windows get the same key.

A window's anchor (its minimizer) is the minimum hash of its fixed-width substrings, so it depends only on the window's
bytes. Adjacent windows usually share an anchor, and a fragment is a run of such windows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from gapfold.llm.arrays import as_binary, lengths_to_offsets, offsets_to_parent_indices

# Sized so that the hashes for one step fit in the CPU cache.
WINDOWS_PER_STEP = 1 << 15

# Multiplier from the SplitMix64 finalizer.
_HASH_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)


def _mix_hashes(hashes: np.ndarray) -> np.ndarray:
    hashes ^= hashes >> np.uint64(31)
    hashes *= _HASH_MULTIPLIER
    return hashes


def _window_min_hashes(data: np.ndarray, window: int, width: int) -> np.ndarray:
    """Return the minimum hash of the ``width``-byte substrings in each sliding window of ``data``."""
    word_size = 8 if width >= 8 else 1
    words = np.ndarray(
        len(data) - word_size + 1, f"<u{word_size}", data, strides=1
    ).astype(np.uint64)
    hashes = np.zeros(len(data) - width + 1, np.uint64)
    for offset in (*range(0, width - word_size, word_size), width - word_size):
        hashes += words[offset : offset + len(hashes)]
        _mix_hashes(hashes)
    n_covered, n_candidates = 1, window - width + 1
    while step := min(n_covered, n_candidates - n_covered):
        hashes = np.minimum(hashes[:-step], hashes[step:])
        n_covered = n_covered + step
    return hashes


@dataclass(frozen=True)
class Fragments:
    """Byte ranges in a batch of texts, each with its ``anchor`` and the index of the ``text`` that contains it."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    anchor: np.ndarray

    @classmethod
    def of(
        cls, data: np.ndarray, offsets: np.ndarray, window: int, width: int
    ) -> Fragments:
        """Split texts into fragments shorter than two windows, with each window in exactly one fragment."""
        n_windows = max(len(data) - window + 1, 0)
        window_start_limits = np.maximum(offsets[1:] - window + 1, offsets[:-1])
        is_run_start = np.zeros(len(data) + 1, bool)
        is_run_start[offsets] = is_run_start[window_start_limits] = True
        min_hashes = np.zeros(1, np.uint64)
        anchors = [np.zeros(0, np.uint64)]
        for chunk_start in range(0, n_windows, WINDOWS_PER_STEP):
            prev_hash = min_hashes[-1]
            min_hashes = _window_min_hashes(
                data[chunk_start : chunk_start + WINDOWS_PER_STEP + window - 1],
                window,
                width,
            )
            chunk_mask = is_run_start[chunk_start : chunk_start + len(min_hashes)]
            chunk_mask |= min_hashes != np.append(prev_hash, min_hashes[:-1])
            anchors.append(min_hashes[chunk_mask])
        run_starts = np.flatnonzero(is_run_start[:n_windows])
        run_ends = np.append(run_starts, n_windows)[1:]
        text_indices = np.searchsorted(offsets, run_starts, "right") - 1

        # Runs that cross a text boundary produce no fragments; long runs in periodic text are split into several.
        max_windows = window - width + 1
        fragment_offsets = lengths_to_offsets(
            np.where(
                run_starts < window_start_limits[text_indices],
                -((run_starts - run_ends) // max_windows),
                0,
            )
        )
        run_indices = offsets_to_parent_indices(fragment_offsets)
        start = (
            run_starts[run_indices]
            + (np.arange(len(run_indices)) - fragment_offsets[run_indices])
            * max_windows
        )
        anchor = _mix_hashes(_mix_hashes(np.concatenate(anchors))).view(np.int64)
        return cls(
            text_indices[run_indices],
            start,
            np.minimum(start + max_windows, run_ends[run_indices]) + window - 1,
            anchor[run_indices],
        )

    def __getitem__(self, index: np.ndarray | slice) -> Fragments:
        return Fragments(
            self.text[index], self.start[index], self.end[index], self.anchor[index]
        )

    def __len__(self) -> int:
        return len(self.start)

    def contents(self, data: np.ndarray) -> pa.BinaryArray:
        """Return the bytes of each fragment. Requires at least one fragment."""
        lengths = self.end - self.start
        padded = np.pad(data[self.start[0] : self.end[-1]], (0, lengths.max()))
        rows = sliding_window_view(padded, lengths.max())[self.start - self.start[0]]
        return as_binary(
            rows[np.arange(lengths.max()) < lengths[:, None]],
            lengths_to_offsets(lengths),
        ).cast(pa.binary())
