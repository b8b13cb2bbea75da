"""Find the minimum-cost edits that make a conversation's roles match ``(s?(ua)+)?``, using Wagner-Fischer alignment.

Turns are encoded by role initial: ``s``, ``u``, ``a``, or ``x`` for any other role. Uppercase marks a truncated turn,
and ``-`` a turn that must be deleted. An edit script lists the operations in order: ``D`` (delete), ``I`` (insert),
``K`` (keep) and ``R`` (change role).
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

DELETE_COST = 4
INSERT_COST = 3
ROLE_CHANGE_COST = 3
TRUNCATED_COST = 3

# Every optimal alignment keeps the middle of three alternating turns: any other edit there requires a second adjacent
# edit, and the two cost more than one insertion outside. The input can therefore be split between "ua" and a following
# "u", and each segment aligned independently. The only exception is a later system turn, where it may be cheaper to
# delete everything before it.
_SEGMENT_PATTERN = re.compile(r".+?(?:(?<=ua)(?=u)|$)", re.IGNORECASE)


def _truncation_penalty(turn: str) -> int:
    return TRUNCATED_COST * turn.isupper()


def _match_turn(turn: str, n_remaining: int) -> tuple[str, int]:
    """Return the edit and cost to align a turn with the first of the last ``n_remaining`` symbols of ``uaua...ua``."""
    return (
        ("K", _truncation_penalty(turn))
        if turn.lower() == "ua"[n_remaining % 2]
        else ("R", ROLE_CHANGE_COST + _truncation_penalty(turn))
    )


class _AlignmentTable:
    """DP table: ``rows[i][n]`` is the minimum cost of aligning ``turns[i:]`` to the last ``n`` symbols of a target.

    Targets of all lengths share their suffixes, so one table filled backwards serves them all. Each row is pruned to
    Ukkonen's band: the cells whose cost does not exceed an upper bound. The bound is the lower of the cost of one
    complete alignment and the row's best cell plus two insertions, which can substitute for any other cell in the row.
    """

    def __init__(self, turns: str):
        self.turns = turns
        baseline_cost = sum(
            _match_turn(turn, i)[1] for i, turn in enumerate(turns)
        ) + INSERT_COST * (len(turns) % 2)
        self.rows: list[dict[int, int]] = [{} for _ in turns] + [
            {n: n * INSERT_COST for n in range(3)}
        ]
        for i in reversed(range(len(turns))):
            row, next_row = self.rows[i], self.rows[i + 1]
            for n_remaining in range(min(next_row), max(next_row) + 4):
                row[n_remaining] = min(
                    total_cost for _, total_cost in self._moves(i, n_remaining)
                )
            upper_bound = min(baseline_cost, min(row.values()) + 2 * INSERT_COST)
            self.rows[i] = {
                n_remaining: cost
                for n_remaining, cost in row.items()
                if cost <= upper_bound
            }

    def _moves(self, turn_idx: int, n_remaining: int) -> Iterator[tuple[str, float]]:
        """Yield the possible edits from a cell in alphabetical order, each with its minimum total cost."""
        if turn_idx < len(self.turns):
            yield "D", DELETE_COST + self.rows[turn_idx + 1].get(n_remaining, math.inf)
        yield "I", INSERT_COST + self.rows[turn_idx].get(n_remaining - 1, math.inf)
        if turn_idx < len(self.turns):
            edit, cost = _match_turn(self.turns[turn_idx], n_remaining)
            yield edit, cost + self.rows[turn_idx + 1].get(n_remaining - 1, math.inf)

    def backtrace(self, turn_idx: int, n_remaining: int) -> str:
        """Return the lexicographically smallest minimum-cost edit script starting from the given cell."""
        edits = []
        while turn_idx < len(self.turns) or n_remaining:
            edits.append(
                next(
                    edit
                    for edit, total_cost in self._moves(turn_idx, n_remaining)
                    if total_cost == self.rows[turn_idx][n_remaining]
                )
            )
            turn_idx, n_remaining = turn_idx + (edits[-1] != "I"), n_remaining - (
                edits[-1] != "D"
            )
        return "".join(edits)


@lru_cache(maxsize=1 << 14)
def align_stretch(turns: str, may_open_with_system: bool) -> tuple[int, str]:
    """Return the best cost and edit script over all feasible target lengths. Only a system turn can match the ``s``."""
    table = _AlignmentTable(turns)
    candidates = [
        (cost, 0, length) for length, cost in table.rows[0].items() if length % 2 == 0
    ]
    for i, turn in enumerate(turns):
        if may_open_with_system and turn.lower() == "s":
            prefix_cost, suffix_costs = (
                i * DELETE_COST + _truncation_penalty(turn),
                table.rows[i + 1].items(),
            )
            candidates += [
                (prefix_cost + cost, i + 1, length)
                for length, cost in suffix_costs
                if length and length % 2 == 0
            ]
    min_cost = min(candidates)[0]
    scripts = (
        ("K".rjust(start, "D") if start else "") + table.backtrace(start, length)
        for cost, start, length in candidates
        if cost == min_cost
    )
    return min_cost, min(scripts)


def _align_segments(turns: str) -> tuple[int, str]:
    """Align each segment independently. The result may start in the first segment or in any with a system turn."""
    segments = _SEGMENT_PATTERN.findall(turns) or [""]
    costs, scripts = zip(*(align_stretch(segment, False) for segment in segments))
    total_cost, candidates = sum(costs), []
    for i, (start, cumulative_cost) in enumerate(
        zip(accumulate(map(len, segments), initial=0), accumulate(costs))
    ):
        if not i or "s" in segments[i].lower():
            cost, script = align_stretch(segments[i], True)
            candidates.append(
                (
                    start * DELETE_COST + cost + total_cost - cumulative_cost,
                    start,
                    script,
                    i + 1,
                )
            )
    min_cost = min(candidates)[0]
    best_candidates = [
        candidate[1:] for candidate in candidates if candidate[0] == min_cost
    ]
    return min_cost, min(
        "D" * start + first_script + "".join(scripts[next_idx:])
        for start, first_script, next_idx in best_candidates
    )


def align_turns(turns: str) -> tuple[int, str]:
    """Return a conversation's minimum alignment cost and the lexicographically smallest edit script with that cost."""
    cost, script = _align_segments(turns.replace("-", ""))
    turn_edits = re.finditer("I*[DKR]", script)
    full_script = (
        "".join("D" if turn == "-" else next(turn_edits)[0] for turn in turns)
        + script[len(script.rstrip("I")) :]
    )
    return cost + DELETE_COST * turns.count("-"), full_script
