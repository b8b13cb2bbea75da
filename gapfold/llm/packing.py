"""Sequence packing for tokenized documents: minimize the sequence count and split only documents that exceed the capacity."""

from __future__ import annotations

import itertools
import math
from collections import Counter
from collections.abc import Iterator, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gapfold.errors import DataError, SettingsError
from gapfold.functions import sql
from gapfold.llm.arrays import as_binary, lengths_to_offsets, offsets_to_parent_indices
from gapfold.llm.bin_packing import Pattern, plan_bins
from gapfold.llm.byte_bpe import ID_TYPE, TextEncoder
from gapfold.llm.frames import (
    materialize_with_row_ids,
    unwrap_rows,
    valid_utf8_text,
    wrap_rows,
)
from gapfold.llm.workers import kept_in_worker, configure_executors
from gapfold.runtime import create_literal_df, get_shuffle_partitions

_SLOT_SCHEMA = "length bigint, first_rank bigint, n_pieces bigint, per_sequence bigint, first_sequence bigint, place bigint"


def _tokenize_and_chunk(
    batch: pa.RecordBatch, encoder: TextEncoder, capacity: int, end_id: int
) -> pa.RecordBatch:
    ids, offsets = encoder.encode(batch["text"])
    ids = np.insert(ids, offsets[1:], end_id).astype(ID_TYPE, copy=False)
    offsets = offsets + np.arange(len(offsets))
    piece_offsets = lengths_to_offsets(-(-np.diff(offsets) // capacity))
    doc_indices = offsets_to_parent_indices(piece_offsets)
    piece_indices = np.arange(len(doc_indices))
    ends = offsets[doc_indices + 1] - capacity * (
        piece_offsets[doc_indices + 1] - 1 - piece_indices
    )
    bounds = np.append(0, ends)
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(doc_indices),
            "piece": (piece_indices - piece_offsets[doc_indices]).astype(np.int32),
            "start": bounds[:-1] - offsets[doc_indices],
            "length": np.diff(bounds),
            "ids": as_binary(ids.view(np.uint8), bounds * ID_TYPE.itemsize).cast(
                pa.binary()
            ),
        }
    )


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each full ``text``, append ``end_id`` and split the ids into pieces of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset within the document), ``length`` and ``ids``
    (little-endian unsigned 32-bit integers). Only the first piece of a document can be shorter than ``capacity``.
    ``tokenizer_file`` is a local file in the ``tokenizers`` library format and is broadcast to the executors.

    A null or empty text yields one piece containing only the end id. Duplicate rows and rows with null ids are
    processed like any other row. Other columns are ignored, and an empty input returns no rows.
    """
    if capacity < 1:
        raise SettingsError("a sequence holds at least one token")
    spark = docs.sparkSession
    configure_executors(spark)
    tokenizer_json = spark.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _tokenize_and_chunk(
                batch,
                kept_in_worker(TextEncoder, tokenizer_json.value),
                capacity,
                end_id,
            )
            for batch in batches
        )

    texts = docs.select(F.col("doc_id").cast("bigint"), valid_utf8_text().alias("text"))
    return texts.mapInArrow(
        tokenize_batches,
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )


def _slots(plan: Mapping[Pattern, int]) -> Iterator[dict]:
    """Yield one slot per pattern and distinct piece length, with the range of piece ranks assigned to it."""
    next_rank_by_length: Counter[int] = Counter()
    first_sequence = 0
    for pattern, n_sequences in sorted(plan.items(), reverse=True):
        offset = 0
        for length, group in itertools.groupby(pattern):
            per_sequence = len(list(group))
            yield {
                "length": length,
                "first_rank": next_rank_by_length[length],
                "n_pieces": n_sequences * per_sequence,
                "per_sequence": per_sequence,
                "first_sequence": first_sequence,
                "place": offset,
            }
            next_rank_by_length[length] += n_sequences * per_sequence
            offset += length * per_sequence
        first_sequence += n_sequences


def _rank_within_length(
    pieces: DataFrame, histogram: Mapping[int, int], capacity: int
) -> DataFrame:
    """Add a consecutive ``rank`` within each piece length. Frequent lengths are salted so they are ranked in parallel."""
    rows_per_salt = max(
        1.0, sum(histogram.values()) / get_shuffle_partitions(pieces.sparkSession) / 2
    )
    n_salts = [
        math.ceil(histogram.get(length, 1) / rows_per_salt)
        for length in range(capacity + 1)
    ]
    salted = pieces.withColumn(
        "lot",
        F.expr(f"pmod(xxhash64(row_no), array({sql.literals(n_salts)})[int(length)])"),
    )
    preceding_count = F.sum("count").over(
        Window.partitionBy("length").orderBy("lot")
    ) - F.col("count")
    # Small enough to broadcast: at most capacity + 2 * shuffle partitions rows.
    rank_offsets = (
        salted.groupBy("length", "lot")
        .count()
        .select("length", "lot", preceding_count.alias("n_before"))
    )
    local_rank = F.row_number().over(
        Window.partitionBy("length", "lot").orderBy("row_no")
    )
    return salted.join(F.broadcast(rank_offsets), ["length", "lot"]).withColumn(
        "rank", F.col("n_before") + local_rank - 1
    )


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a zero-based ``sequence_id`` and an ``offset`` in that sequence, contiguous from 0.

    The whole table is solved as one bin packing instance. Only its ``length`` histogram (at most ``capacity`` entries)
    is collected to the driver. :func:`gapfold.llm.bin_packing.plan_bins` turns it into a few patterns per length,
    which are broadcast, and each piece is assigned a slot by its rank among pieces of the same length.

    Pieces of equal length, including duplicate rows, are interchangeable and each get their own position. A length
    that is null or outside 1 to ``capacity`` raises ``DataError``. Other columns are preserved unless an output column
    overwrites them. An empty input returns no rows.
    """
    length = F.col("length").cast("bigint")
    rows = materialize_with_row_ids(
        wrap_rows(pieces, length=F.when(length.between(1, capacity), length)), "row_no"
    )
    histogram = dict(rows.groupBy("length").count().collect())
    if None in histogram:
        raise DataError(f"{histogram[None]} pieces have no length from 1 to {capacity}")
    slots = create_literal_df(
        pieces.sparkSession, _SLOT_SCHEMA, _slots(plan_bins(histogram, capacity))
    )
    assigned = (
        _rank_within_length(rows, histogram, capacity)
        .join(F.broadcast(slots), "length")
        .filter("rank >= first_rank AND rank < first_rank + n_pieces")
    )
    return unwrap_rows(
        assigned,
        sequence_id=F.expr("first_sequence + (rank - first_rank) DIV per_sequence"),
        offset=F.expr("place + length * ((rank - first_rank) % per_sequence)"),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed pieces into one row per sequence, with ``sequence_id``, ``ids``, ``doc_ids`` and ``offsets``."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select(
            "sequence_id",
            F.aggregate(
                "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )
