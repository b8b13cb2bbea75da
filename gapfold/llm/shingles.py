"""Word shingle sets and exact Jaccard similarity between them."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gapfold.errors import SettingsError
from gapfold.llm.arrays import (
    TokenizedWords,
    as_lists,
    as_numpy,
    flatten_lists,
    lengths_to_offsets,
    offsets_to_parent_indices,
)

# Cell budget shared by the two binary incidence matrices that are multiplied to compute intersection sizes.
_MATRIX_CELLS = 1 << 22


@dataclass(frozen=True)
class SimilaritySettings:
    """Two sets of ``n_words``-word shingles match when their Jaccard similarity is at least ``percent`` percent."""

    n_words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.n_words < 1 or not 0 < self.percent <= 100:
            raise SettingsError(f"similarity out of range: {self}")

    @property
    def radius(self) -> float:
        """The maximum Jaccard distance between matching sets."""
        return 1 - self.percent / 100


@dataclass(frozen=True)
class ShingleSets:
    """One set of 64-bit shingle hashes per text.

    If the full set sizes are given in ``whole_sizes``, each set can be delta-encoded as its symmetric difference from
    a common reference set. Two deltas have the same symmetric difference as the full sets they encode.
    """

    values: np.ndarray
    offsets: np.ndarray
    whole_sizes: np.ndarray | None = None

    @classmethod
    def of_texts(cls, texts: pa.Array, n_words: int) -> ShingleSets:
        """Build sorted sets from ASCII-lowercased texts. Texts under ``n_words`` words give one shingle, blank ones none."""
        words = TokenizedWords.of(pc.ascii_lower(texts))
        hashes, is_shingle_start = words.windows(n_words)
        is_shingle_start[words.offsets[:-1][words.counts > 0]] = True
        shingles = cls(hashes, words.offsets).keeping(is_shingle_start)
        for start, end in pairwise(shingles.offsets):
            shingles.values[start:end].sort()
        is_first_occurrence = np.ones(len(shingles.values), bool)
        is_first_occurrence[1:] = shingles.values[1:] != shingles.values[:-1]
        is_first_occurrence[shingles.offsets[:-1][shingles.sizes > 0]] = True
        return shingles.keeping(is_first_occurrence)

    @classmethod
    def of_points(cls, points: pa.Table) -> ShingleSets:
        """Build sets from the columns ``shingles`` (full or delta-encoded) and ``n_shingles`` (full set sizes)."""
        values, offsets = flatten_lists(points["shingles"])
        return cls(as_numpy(values), offsets, as_numpy(points["n_shingles"]))

    def to_arrow(self) -> pa.ListArray:
        return as_lists(self.values, self.offsets)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @cached_property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def n_shingles(self) -> np.ndarray:
        return self.sizes if self.whole_sizes is None else self.whole_sizes

    def keeping(self, mask: np.ndarray) -> ShingleSets:
        """Return the same sets with their values filtered by the boolean ``mask``."""
        return ShingleSets(self.values[mask], lengths_to_offsets(mask)[self.offsets])

    def take(self, indices: np.ndarray) -> ShingleSets:
        offsets = lengths_to_offsets(self.sizes[indices])
        shifts = np.repeat(self.offsets[indices] - offsets[:-1], self.sizes[indices])
        return ShingleSets(
            self.values[np.arange(offsets[-1]) + shifts],
            offsets,
            self.n_shingles[indices],
        )

    def _incidence(self, shingles: np.ndarray) -> np.ndarray:
        """Return the binary incidence matrix with one row per set and one column per value of the sorted ``shingles``."""
        in_range_indices = np.flatnonzero(
            (self.values >= shingles[0]) & (self.values <= shingles[-1])
        )
        columns = np.searchsorted(shingles, self.values[in_range_indices])
        is_match = shingles[columns] == self.values[in_range_indices]
        matrix = np.zeros((len(self), len(shingles)), np.float32)
        matrix[
            offsets_to_parent_indices(self.offsets)[in_range_indices[is_match]],
            columns[is_match],
        ] = 1
        return matrix

    def compare(self, other: ShingleSets) -> tuple[np.ndarray, np.ndarray]:
        """Return the pairwise intersection and union sizes between these sets and those in ``other``."""
        common_shingles = np.sort(
            as_numpy(
                pc.unique(
                    pc.filter(
                        self.values, pc.is_in(self.values, pa.array(other.values))
                    )
                )
            )
        )
        intersection_sizes = np.zeros((len(self), len(other)), np.int64)
        chunk_size = max(1, _MATRIX_CELLS // (len(self) + len(other)))
        for start in range(0, len(common_shingles), chunk_size):
            shingles = common_shingles[start : start + chunk_size]
            intersection_sizes += (
                self._incidence(shingles) @ other._incidence(shingles).T
            ).astype(np.int64)
        intersection_sizes += (
            (self.n_shingles - self.sizes)[:, None] + (other.n_shingles - other.sizes)
        ) // 2
        return (
            intersection_sizes,
            self.n_shingles[:, None] + other.n_shingles - intersection_sizes,
        )
