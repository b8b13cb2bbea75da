"""Test conversation repair against an exhaustive search over edits. All chat turns here are synthetic."""

import hashlib
import random
from collections import defaultdict
from itertools import pairwise, product

from gapfold.llm import conversations, jobs
from gapfold.llm.conversations import repair_conversations
from gapfold.llm.turn_alignment import align_stretch, align_turns
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    documents,
)
from tests.support import assert_rows_equal, read_parquet_rows

SCHEMA = "conv_id bigint, turn bigint, role string, text string"
ROLES = {"u": "user", "a": "assistant"}


def find_min_cost_repair(turns: str) -> tuple[int, str, str]:
    """Return the minimum cost, edit script and resulting role initials, trying every edit for every previous role."""
    next_role = {"": "u", "s": "u", "u": "a", "a": "u"}
    best = {"": (0, "", ""), "a": (0, "", ""), "u": (3, "I", "a"), "s": (6, "II", "ua")}

    def prepend_edit(cost: int, edits: str, initials: str, suffix: tuple) -> tuple:
        return cost + suffix[0], edits + suffix[1], initials + suffix[2]

    for turn in reversed(turns):
        best_without_insert = {}
        for prev_role, expected_role in next_role.items():
            candidates = [prepend_edit(4, "D", "", best[prev_role])]
            truncation_cost = 3 * turn.isupper()
            if turn != "-":
                candidates.append(
                    prepend_edit(
                        3 + truncation_cost, "R", expected_role, best[expected_role]
                    )
                )
            if turn.lower() == expected_role or (prev_role, turn.lower()) == ("", "s"):
                candidates.append(
                    prepend_edit(truncation_cost, "K", turn.lower(), best[turn.lower()])
                )
            best_without_insert[prev_role] = min(candidates)
        best = best_without_insert
        for _ in range(2):
            best = {
                prev_role: min(
                    best_without_insert[prev_role],
                    prepend_edit(3, "I", expected_role, best[expected_role]),
                )
                for prev_role, expected_role in next_role.items()
            }
    return best[""]


def reference_repair(rows) -> tuple[tuple, list[tuple]]:
    """Return the report and repaired (role, text) pairs for one conversation's (turn, role, text) rows."""
    rows = sorted(
        ((turn is not None, turn), role or "", text or "") for turn, role, text in rows
    )
    defects, encoded_turns, seen = [], "", set()
    for _, role, text in rows:
        stripped = text.strip(" \t\n\v\f\r")
        initial = role[:1] if role[:1] in tuple("sua") else "x"
        defect = (
            "b"
            if not stripped
            else (
                "d"
                if (role, text) in seen
                else "t" if stripped[-1] not in ".!?" else ""
            )
        )
        seen.add((role, text))
        defects.append(defect)
        encoded_turns += {"": initial, "t": initial.upper()}.get(defect, "-")
    cost, edit_script, initials = find_min_cost_repair(encoded_turns)
    source_rows = iter(rows)
    initials = iter(initials)
    repaired = []
    for edit in edit_script:
        _, role, text = (None, None, "") if edit == "I" else next(source_rows)
        if edit != "D":
            initial = next(initials)
            repaired.append((role if edit == "K" else ROLES[initial], text))
    turn_numbers = {turn for (has_turn, turn), _, _ in rows if has_turn}
    n_gaps = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    n_invalid_transitions = sum(
        prev[1][:1] + curr[1][:1] not in ("su", "ua", "au")
        for prev, curr in pairwise(rows)
    )
    digest = hashlib.sha256("\n".join(map(":".join, repaired)).encode()).hexdigest()
    return (
        n_gaps,
        *map(defects.count, "bdt"),
        n_invalid_transitions,
        cost,
        edit_script,
        digest,
    ), repaired


def repair_by_conversation(rows) -> dict:
    grouped = defaultdict(list)
    for conv_id, *turn in rows:
        grouped[conv_id].append(turn)
    return {conv_id: reference_repair(turns) for conv_id, turns in grouped.items()}


def to_numbered_turns(expected: dict) -> list[tuple]:
    return [
        (conv_id, index, *turn)
        for conv_id, (_, turns) in expected.items()
        for index, turn in enumerate(turns)
    ]


def test_alignment_matches_hand_computed_edit_scripts():
    expected = {
        "": (0, ""),
        "sua": (0, "KKK"),
        "s": (4, "D"),
        "u-": (7, "KDI"),
        "au": (6, "IKKI"),
        "uu": (3, "KR"),
    }
    expected |= {
        "U": (4, "D"),
        "xsua": (4, "DKKK"),
        "ssua": (4, "DKKK"),
        "uUa": (4, "KDK"),
    }
    assert {turns: align_turns(turns) for turns in expected} == expected


def test_alignment_matches_exhaustive_search():
    rng = random.Random(1)
    short_cases = [
        "".join(turns)
        for size in range(5)
        for turns in product("suaxSUAX-", repeat=size)
    ]
    long_cases = [
        "".join(rng.choices(["ua", "UA", *"uaUAsx-"], k=rng.randint(5, 30)))
        for _ in range(1_500)
    ]
    for turns in [*short_cases, *long_cases]:
        assert align_turns(turns) == find_min_cost_repair(turns)[:2], turns
    for turns in [
        "u" * 5_000,
        "U" * 5_000,
        "uaau" * 60,
        *[turns.replace("-", "") for turns in long_cases[:300]],
    ]:
        assert align_stretch(turns, True) == find_min_cost_repair(turns)[:2]


def test_repairs_edge_case_rows_and_conversation_spanning_many_tasks(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(conversations, "TURNS_PER_BLOCK", 64)
    rng = random.Random(2)
    roles = ["user", "assistant"] * 4 + ["system", "tool", "admin", "User", "", None]
    texts = [*EDGE_CASE_TEXTS, "Yes. \n"]
    rows = [
        (
            rng.choice([None, *range(40)]),
            rng.choice([None, *range(-1, 9)]),
            rng.choice(roles),
            rng.choice(texts),
        )
        for _ in range(150)
    ]
    rows += [
        (rng.randrange(40), rng.randrange(9), rng.choice(roles), f"Point {n}!")
        for n in range(150)
    ]
    turn_numbers = [turn for turn in range(3_000) if turn % 11]
    rows += [
        (99, turn, roles[turn % 2], f"Step {turn % 2_900}" + "." * (turn % 7))
        for turn in turn_numbers
    ]
    rows += [
        *rows[:9],
        (100, 0, "user", "word " * 200_000 + "?"),
        (101, None, "user", " "),
    ]
    repair = repair_conversations(documents(spark, rows, SCHEMA))
    expected = repair_by_conversation(rows)
    assert_rows_equal(
        repair.report(),
        [(conv_id, *report) for conv_id, (report, _) in expected.items()],
    )
    turns = repair.turns.collect()
    assert_rows_equal([turn[:4] for turn in turns], to_numbered_turns(expected))
    assert_colliding_columns_preserved([turn for turn in turns if turn.edit != "I"])


def test_empty_input_returns_no_conversations(spark):
    repair = repair_conversations(documents(spark, [], SCHEMA))
    assert repair.report().collect() == repair.turns.collect() == []


def test_job_matches_reference_on_sample_conversations(spark, small):
    expected = repair_by_conversation(
        row.values() for row in read_parquet_rows(small, "conversations")
    )
    assert_rows_equal(
        jobs.repaired_conversations(spark, small).drop("edit"),
        to_numbered_turns(expected),
    )
