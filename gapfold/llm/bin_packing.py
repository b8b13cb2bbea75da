"""Bin packing on a histogram of lengths: dominance reduction, then best-fit decreasing.

Items of equal length are interchangeable, so runtime depends on the capacity and not on the number of items.
A *pattern* lists the item lengths in one bin, and a *plan* maps each pattern to its number of bins.
"""

from __future__ import annotations

import bisect
from collections import Counter, defaultdict
from collections.abc import Mapping

import numpy as np

Pattern = tuple[int, ...]


def _find_dominant_pattern(length: int, counts: np.ndarray) -> Pattern | None:
    """Return a provably dominant pattern of up to three items containing an item of ``length``, or None.

    A bin dominates another if the other's items can be grouped so that each group is no longer than a distinct item
    of the first. Swapping groups for items then turns any packing into one that is no worse and contains the first
    bin, so a dominant pattern is part of some optimal packing (Martello and Toth, 1990).
    """
    free_space = len(counts) - 1 - length
    available = counts[: free_space + 1] - (np.arange(free_space + 1) == length)
    candidates = np.repeat(np.arange(free_space + 1), np.minimum(available, 3))
    if not len(candidates):
        return (length,)
    largest = int(candidates[-1])
    if (
        largest == free_space
        or len(candidates) == 1
        or candidates[:2].sum() > free_space
    ):
        return (length, largest)
    if len(candidates) > 2 and candidates[:3].sum() <= free_space:
        return None

    # At most two more items fit. Pair each candidate with the longest preceding one that fits in the same bin.
    pair_indices = (
        np.minimum(
            np.searchsorted(candidates, free_space - candidates, "right"),
            np.arange(len(candidates)),
        )
        - 1
    )
    has_pair = pair_indices >= 0
    if (candidates + candidates[pair_indices])[has_pair].max() <= largest:
        return (length, largest)
    if (
        has_pair[-1]
        and candidates[pair_indices[-1]] == candidates[pair_indices[has_pair]].max()
    ):
        return (length, largest, int(candidates[pair_indices[-1]]))
    return None


def reduce_by_dominance(
    histogram: Mapping[int, int], capacity: int
) -> tuple[Counter[Pattern], dict[int, int]]:
    """Return the bins that can be fixed without losing optimality, and the histogram of the remaining items.

    Removing items only removes alternatives, so a dominant pattern is repeated until its items run out.
    """
    counts = np.zeros(capacity + 1, np.int64)
    counts[list(histogram)] = list(histogram.values())
    fixed_bins: Counter[Pattern] = Counter()
    previous_total = None
    while previous_total != fixed_bins.total():
        previous_total = fixed_bins.total()
        for length in range(capacity, 0, -1):
            while counts[length] and (
                pattern := _find_dominant_pattern(length, counts)
            ):
                n_bins = int(
                    min(counts[item] // pattern.count(item) for item in pattern)
                )
                np.subtract.at(counts, list(pattern), n_bins)
                fixed_bins[pattern] += n_bins
    return fixed_bins, {
        int(length): int(counts[length]) for length in np.flatnonzero(counts)
    }


def best_fit_decreasing(
    histogram: Mapping[int, int], capacity: int
) -> Counter[Pattern]:
    """Assign each item, longest first, to the fullest bin it fits in, processing identical bins as a batch."""
    bins_by_free_space: dict[int, list[tuple[Pattern, int]]] = defaultdict(list)
    free_spaces: list[int] = []

    def add_bins(pattern: Pattern, n_bins: int) -> None:
        if n_bins:
            free_space = capacity - sum(pattern)
            bisect.insort(free_spaces, free_space)
            bins_by_free_space[free_space].append((pattern, n_bins))

    add_bins((), sum(histogram.values()))
    for length, n_remaining in sorted(histogram.items(), reverse=True):
        while n_remaining:
            free_space = free_spaces.pop(bisect.bisect_left(free_spaces, length))
            pattern, n_bins = bins_by_free_space[free_space].pop()
            # A bin that receives an item remains the best fit until no more items of this length fit.
            items_per_bin = min(free_space // length, n_remaining)
            n_filled = min(n_bins, n_remaining // items_per_bin)
            add_bins(pattern + (length,) * items_per_bin, n_filled)
            add_bins(pattern, n_bins - n_filled)
            n_remaining -= n_filled * items_per_bin
    plan: Counter[Pattern] = Counter()
    for groups in bins_by_free_space.values():
        for pattern, n_bins in groups:
            plan[pattern] += n_bins
    del plan[()]
    return plan


def plan_bins(histogram: Mapping[int, int], capacity: int) -> Counter[Pattern]:
    """Return the number of bins to fill with each pattern. Item lengths must be between 1 and ``capacity``."""
    fixed_bins, remainder = reduce_by_dominance(histogram, capacity)
    return fixed_bins + best_fit_decreasing(remainder, capacity)
