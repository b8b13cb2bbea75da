"""Find all word pairs at edit distance one by breadth-first traversal of a trie stored as a table, one join per level.

A search state consists of a ``word``, the ``position`` consumed so far, the current ``node`` (identified by its prefix)
and the number of ``edits`` used. Each level's edges are joined to the states on their node. A state follows an edge
that matches its next letters exactly, or uses its single edit on an edge that is one edit away. A state that reaches a
leaf has found a neighbour.

Three optimizations keep the frontier small:

- There is one trie per word ``length``. A word searches the trie of its own length for substitutions and, with
  ``spare`` set to 1, the next shorter trie for deletions. Insertions follow from deletions by symmetry.
- A single edit always leaves one half of a word unchanged. Words therefore search a forward and a ``backward`` trie
  starting from the midpoint, where fan-out is low and no node holds many words.
- Edges are path-compressed up to the next branch, so a very long word needs no more levels than a short one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapfold.llm.frames import salted_join, stored
from gapfold.operators.reshape import explode_values, summarize, union_all, with_sql

_NODE_KEY_COLUMNS = ["backward", "length", "node"]
_AT_LEAF = "char_length(node) = length"


def _common_prefix_length(left: str, right: str) -> str:
    """Build SQL that binary searches for the common prefix length, in code points, of two equal-length strings."""
    candidate_length = "agreed + shiftleft(1, power)"
    search_step = f"(agreed, power) -> IF(left({left}, {candidate_length}) = left({right}, {candidate_length}), {candidate_length}, agreed)"
    return f"""CASE WHEN {left} = {right} THEN char_length({left}) WHEN left({left}, 1) != left({right}, 1) THEN 0
               ELSE aggregate(sequence(int(log2(char_length({left}))), 0, -1), 0, {search_step}) END"""


def _initial_frontier(words_df: DataFrame) -> DataFrame:
    exploded_df = explode_values(
        explode_values(words_df, "backward", [False, True]), "spare", [0, 1]
    )
    oriented_df = with_sql(
        exploded_df,
        {
            "word": "IF(backward, reverse(word), word)",
            "length": "char_length(word) - spare",
        },
    )
    states_df = with_sql(
        oriented_df, {"position": "int((length + int(backward)) DIV 2)", "edits": "0"}
    )
    return with_sql(states_df, {"node": "left(word, position)"})


def _child_edges(frontier_df: DataFrame) -> DataFrame:
    """Return the next level of trie edges: one ``label`` per node and next letter, with the word count on leaf edges.

    A node's subtree consists of the words that reached it in their own trie without an edit.
    """
    suffix_exprs = {
        "rest": "substr(word, position + 1)",
        "letter": "substr(word, position + 1, 1)",
    }
    suffixes_df = with_sql(frontier_df.filter("edits = 0 AND spare = 0"), suffix_exprs)
    branches_df = summarize(
        suffixes_df,
        [*_NODE_KEY_COLUMNS, "letter"],
        least="min(rest)",
        greatest="max(rest)",
        leaf_n="max(n)",
    )
    return branches_df.selectExpr(
        *_NODE_KEY_COLUMNS,
        f"left(least, {_common_prefix_length('least', 'greatest')}) AS label",
        "leaf_n",
    )


def _advance_frontier(frontier_df: DataFrame) -> DataFrame:
    """Advance the states by one trie level. Substitutions are tried in one direction only, towards the greater word."""
    joined_df = salted_join(
        frontier_df,
        _child_edges(frontier_df),
        _NODE_KEY_COLUMNS,
        "inner",
        spread_by="word",
    )
    joined_df = with_sql(
        joined_df,
        {
            "ahead": "substr(word, position + 1, char_length(label))",
            "stride": "char_length(label)",
        },
    )
    joined_df = joined_df.filter(
        "ahead = label OR edits = 0 AND (spare = 1 OR ahead < label)"
    )
    joined_df = with_sql(
        joined_df,
        {
            "agreed": _common_prefix_length("ahead", "label"),
            "spent": "int(ahead != label)",
        },
    )
    matches_after_edit = "substr(word, position + agreed + 2, stride - agreed - 1 + spare) = substr(label, agreed + 2 - spare)"
    state_updates = {
        "node": "node || label",
        "position": "position + stride + spent * spare",
        "edits": "edits + spent",
    }
    advanced_df = with_sql(
        joined_df.filter(f"spent = 0 OR {matches_after_edit}"), state_updates
    )
    return advanced_df.filter(f"NOT ({_AT_LEAF}) OR edits + spare > 0").select(
        *frontier_df.columns, "leaf_n"
    )


def one_edit_neighbours(words_df: DataFrame) -> DataFrame:
    """Return ``word``, ``near`` and ``near_n`` for all ordered pairs one insertion, deletion or substitution apart.

    ``words_df`` must be materialized and hold distinct, non-empty ``word`` values with their counts ``n``. A node has
    at most one edge per letter, so the work per word is bounded by its length times the alphabet size. Skewed nodes are
    salted across tasks.
    """
    frontier_df = _initial_frontier(words_df.select("word", "n"))
    leaf_dfs = []
    while not leaf_dfs or not frontier_df.isEmpty():
        level_df = stored(_advance_frontier(frontier_df))
        leaf_dfs.append(level_df.filter(_AT_LEAF))
        frontier_df = level_df.filter(f"NOT ({_AT_LEAF})").drop("leaf_n")
    forward_exprs = {
        name: f"IF(backward, reverse({name}), {name})" for name in ("word", "node")
    }
    pairs_df = with_sql(union_all(leaf_dfs), forward_exprs)
    return pairs_df.select(
        F.expr("stack(2, word, node, leaf_n, node, word, n) AS (word, near, near_n)")
    ).distinct()
