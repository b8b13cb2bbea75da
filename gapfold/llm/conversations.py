"""Repair conversations so that user and assistant turns alternate, after an optional system turn.

Turns are sorted, validated and rewritten as DataFrame rows, so a conversation of any length is distributed across
tasks. Only single-character codes for each turn are aggregated into one row, which is on the order of the audit's size.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapfold.llm.arrays import (
    as_numpy,
    as_struct,
    to_byte_buffers,
    flatten_lists,
    lengths_to_offsets,
    offsets_to_parent_indices,
)
from gapfold.llm.frames import (
    materialize_with_row_ids,
    stored,
    unwrap_rows,
    valid_utf8_text,
    wrap_rows,
)
from gapfold.llm.turn_alignment import align_turns
from gapfold.llm.workers import make_arrow_udf, configure_executors
from gapfold.operators.reshape import summarize

FAULT_TYPES = ("blank", "duplicate", "truncated")
TURNS_PER_BLOCK = 1 << 12

_WHITESPACE = " \t\n\v\f\r"
_SENTENCE_TERMINATORS = (".", "!", "?")
_VALID_ROLE_TRANSITIONS = ("su", "ua", "au")


def _number_turns(turns: DataFrame) -> DataFrame:
    """Assign each turn a ``serial`` that increases within a conversation and is contiguous within each of its blocks."""
    sort_keys = ["conv_id", "turn", "role", "text"]
    normalized = turns.withColumns(
        {
            "role": F.coalesce(F.make_valid_utf8("role"), F.lit("")),
            "text": valid_utf8_text(),
        }
    )
    # Range partitioning on a text prefix preserves the sort order and keeps the sampled bounds small.
    sorted_turns = normalized.repartitionByRange(
        *sort_keys[:-1], F.substring("text", 1, 256)
    ).sortWithinPartitions(*sort_keys)
    return materialize_with_row_ids(
        wrap_rows(sorted_turns, conv_id=F.col("conv_id")), "serial"
    )


def _flag_faults(ordered: DataFrame) -> DataFrame:
    """Label each turn with its role ``initial`` and the first of the :data:`FAULT_TYPES` that applies."""
    role, text = F.col("row.role"), F.col("row.text")
    first_occurrences = ordered.groupBy("conv_id", role, F.sha2(text, 256)).agg(
        F.min("serial").alias("serial")
    )
    last_char = F.right(F.rtrim(text, F.lit(_WHITESPACE)), F.lit(1))
    initial = F.left(role, F.lit(1))
    turn_features = ordered.select(
        "conv_id",
        "serial",
        last_char.alias("ending"),
        F.when(initial.isin(*"sua"), initial).otherwise("x").alias("initial"),
    )
    fault = (
        F.when(F.col("ending") == "", "blank")
        .when(F.isnull("is_first"), "duplicate")
        .when(~F.col("ending").isin(*_SENTENCE_TERMINATORS), "truncated")
    )
    first_flags = first_occurrences.select(
        "serial", F.lit(True).alias("is_first")
    ).hint("merge")
    return turn_features.join(first_flags, "serial", "left").withColumn("fault", fault)


def _summarize_conversations(turns: DataFrame) -> DataFrame:
    """Aggregate each conversation into fault counts and ``blocks``, each with its first serial and two codes per turn."""
    letter_expr = "CASE WHEN fault IS NULL THEN initial WHEN fault = 'truncated' THEN upper(initial) ELSE '-' END"
    blocks = summarize(
        turns.withColumn("block", F.expr(f"serial DIV {TURNS_PER_BLOCK}")),
        ["conv_id", "block"],
        members=f"sort_array(collect_list(struct(serial, initial, {letter_expr} AS letter)))",
        **{name: f"count_if(fault = '{name}')" for name in FAULT_TYPES},
    )
    codes_expr = "array_join(members.initial, '') AS initials, array_join(members.letter, '') AS letters"
    blocks_expr = (
        f"sort_array(collect_list(struct(members[0].serial AS serial, {codes_expr})))"
    )
    return summarize(
        blocks,
        ["conv_id"],
        **{name: f"sum({name})" for name in FAULT_TYPES},
        blocks=blocks_expr,
    )


def _align_conversations(initials: pa.Array, letters: pa.Array) -> pa.StructArray:
    illegal_counts = [
        len(roles) - 1 - sum(map(roles.count, _VALID_ROLE_TRANSITIONS))
        for roles in initials.to_pylist()
    ]
    alignments = [align_turns(turns) for turns in letters.to_pylist()]
    return as_struct(
        illegal=pa.array(illegal_counts, pa.int64()),
        cost=pa.array([cost for cost, _ in alignments], pa.int64()),
        audit=pa.array([audit for _, audit in alignments], pa.string()),
    )


def _expand_repaired_turns(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Expand the repair plans into one row per output turn. Inserted turns get a negative ``serial``."""
    for batch in batches:
        (edits, audit_offsets), blocks = (
            to_byte_buffers(batch["audit"]),
            flatten_lists(batch["blocks"])[0],
        )
        block_offsets = to_byte_buffers(blocks.field("letters"))[1]
        serials = ~np.arange(len(edits))
        keep_mask = edits != ord("D")
        serial_shifts = as_numpy(blocks.field("serial")) - block_offsets[:-1]
        serials[edits != ord("I")] = (
            np.arange(block_offsets[-1])
            + serial_shifts[offsets_to_parent_indices(block_offsets)]
        )
        output_offsets = lengths_to_offsets(keep_mask)[audit_offsets]
        conv_indices = offsets_to_parent_indices(output_offsets)
        positions = np.arange(output_offsets[-1])
        yield pa.record_batch(
            {
                "conv_id": batch["conv_id"].take(conv_indices),
                "turn": positions - output_offsets[conv_indices],
                "serial": serials[keep_mask],
                "edit": edits[keep_mask].astype(np.int32),
                "by_user": (output_offsets[conv_indices + 1] - positions) % 2 == 0,
            }
        )


def _left_join_conversations(first: DataFrame, second: DataFrame) -> DataFrame:
    """Left join two DataFrames with one row per conversation, using null-safe equality on ``conv_id``."""
    right = second.withColumnRenamed("conv_id", "other_id").hint("merge")
    return first.join(
        right, F.col("conv_id").eqNullSafe(F.col("other_id")), "left"
    ).drop("other_id")


def _hash_conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def iter_lines() -> Iterator[tuple]:
        nonlocal id_type
        for batch in batches:
            id_type = batch["conv_id"].type
            yield from zip(batch["conv_id"].to_pylist(), batch["line"].to_pylist())

    def compute_digest(conv_id: object, conv_lines: Iterator[tuple]) -> dict:
        hasher = hashlib.sha256()
        for _, line in conv_lines:
            hasher.update(line)
        return {"conv_id": conv_id, "digest": hasher.hexdigest()}

    id_type = None
    for rows in batched(
        (compute_digest(*group) for group in groupby(iter_lines(), itemgetter(0))),
        TURNS_PER_BLOCK,
    ):
        yield pa.RecordBatch.from_pylist(
            rows, pa.schema({"conv_id": id_type, "digest": pa.string()})
        )


def _conv_id_ddl(rows: DataFrame) -> str:
    return f"conv_id {rows.schema['conv_id'].dataType.simpleString()}"


def empty_digest() -> Column:
    return F.sha2(F.lit(""), 256)


@dataclass(frozen=True)
class RepairResult:
    """The result of :func:`repair_conversations`."""

    audits: DataFrame
    turns: DataFrame

    def report(self) -> DataFrame:
        """Return the audits with ``repaired_sha256``, the digest of the repaired turns as ``role:text`` lines.

        Hashing is inherently sequential, so each conversation is streamed through a single task, one batch at a time.
        """
        line = F.expr("IF(turn = 0, '', '\\n') || role || ':' || text").cast("binary")
        lines = self.turns.select("conv_id", "turn", line.alias("line"))
        sorted_lines = lines.repartition("conv_id").sortWithinPartitions(
            "conv_id", "turn"
        )
        joined = _left_join_conversations(
            self.audits,
            sorted_lines.mapInArrow(
                _hash_conversations, f"{_conv_id_ddl(lines)}, digest string"
            ),
        )
        return joined.withColumn(
            "repaired_sha256", F.coalesce("digest", empty_digest())
        ).drop("digest")


def repair_conversations(turns: DataFrame) -> RepairResult:
    """Find and apply the minimum-cost edits for each ``conv_id`` in a DataFrame of ``turn``, ``role`` and ``text``.

    Each turn is assigned the first fault that applies: blank (only ASCII whitespace), duplicate (same role and text as
    an earlier turn) or truncated (no sentence terminator at the end). Blank and duplicate turns are always deleted;
    see :mod:`gapfold.llm.turn_alignment` for the edit costs.

    ``audits`` has one row per conversation: ``gaps`` in its turn numbers, the fault counts, the number of ``illegal``
    role transitions, and the ``cost`` and ``audit`` (edit script) of its repair, with ties broken alphabetically.
    ``turns`` has the repaired rows, renumbered from 0, each with its ``edit``. Inserted turns have empty text and nulls
    in the pass-through columns.

    A null role or text is treated as empty. Null turn numbers sort first and do not count as gaps; ``gaps`` is null on
    64-bit overflow. Turns with the same number are ordered by role and text, so a repeated row is a duplicate. Rows
    with a null ``conv_id`` form one conversation. Texts are read in full regardless of length. Empty input produces
    empty results, and other columns pass through unless an output column has the same name.
    """
    spark = turns.sparkSession
    configure_executors(spark)
    ordered = _number_turns(turns)
    align_udf = make_arrow_udf(
        spark, _align_conversations, "illegal bigint, cost bigint, audit string"
    )
    alignment = align_udf(
        *[F.array_join(f"blocks.{name}", "") for name in ("initials", "letters")]
    )
    repair_plans = stored(
        _summarize_conversations(_flag_faults(ordered))
        .withColumn("aligned", alignment)
        .select("*", "aligned.*")
    )

    gaps_expr = "IF(count(turn) = 0, 0, try_subtract(bigint(max(turn)) - (count(DISTINCT turn) - 1), min(turn)))"
    gap_counts = summarize(
        ordered.select("conv_id", "row.turn"), ["conv_id"], gaps=gaps_expr
    )
    audits = _left_join_conversations(
        gap_counts,
        repair_plans.select("conv_id", *FAULT_TYPES, "illegal", "cost", "audit"),
    )

    edit_schema = f"{_conv_id_ddl(repair_plans)}, turn bigint, serial bigint, edit int, by_user boolean"
    turn_edits = repair_plans.select("conv_id", "blocks", "audit").mapInArrow(
        _expand_repaired_turns, edit_schema
    )
    edit = F.char("edit")
    repaired = unwrap_rows(
        turn_edits.join(ordered.drop("conv_id").hint("merge"), "serial", "left"),
        conv_id=F.col("conv_id"),
        turn=F.col("turn"),
        role=F.when(edit == "K", F.col("row.role"))
        .when(F.col("by_user"), "user")
        .otherwise("assistant"),
        text=F.coalesce("row.text", F.lit("")),
        edit=edit,
    )
    return RepairResult(audits, repaired)
