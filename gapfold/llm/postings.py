"""Counting of shingle occurrences across texts without shuffling one row per shingle.

A posting records that a text contains a shingle. Stored as its own row, it takes several times the disk space of the
word it represents. Each task therefore hash-partitions a batch's postings into buckets and shuffles them as packets:
rows with one array per column. The number of buckets scales with the input so that each bucket stays small.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from gapfold.llm.arrays import (
    as_lists,
    as_numpy,
    list_sums,
    offsets_to_parent_indices,
    hash_ids,
)
from gapfold.llm.frames import salted_join, keeping_only_result, stored
from gapfold.llm.shingles import ShingleSets
from gapfold.llm.workers import configure_executors
from gapfold.operators.lookups import LookupTable
from gapfold.operators.reshape import summarize
from gapfold.runtime import get_shuffle_partitions

# Target and maximum postings per bucket. Very frequent shingles can skew a bucket, but no task loads more than the maximum.
POSTINGS_PER_BUCKET = 1 << 19
MAX_BUCKET_POSTINGS = 1 << 21

# Spark buffers a fixed number of rows regardless of row size, so packets and their batches are kept small.
_POSTINGS_PER_PACKET = 256
_PACKETS_PER_BATCH = 256

# The low bits of a shingle hash select its hash slice; each pass handles the slices in ``lots``. The other bits select its bucket.
_HASH_SLICE_BITS = 10
N_HASH_SLICES = 1 << _HASH_SLICE_BITS

ColumnArrays = dict[str, np.ndarray]


def _n_buckets(spark: SparkSession, n_shingles: int, lots: range) -> int:
    return max(
        get_shuffle_partitions(spark),
        math.ceil(n_shingles * len(lots) / N_HASH_SLICES / POSTINGS_PER_BUCKET),
    )


def _shingle_sets_in_slices(texts: pa.Array, n_words: int, lots: range) -> ShingleSets:
    shingle_sets = ShingleSets.of_texts(texts, n_words)
    return shingle_sets.keeping(
        np.isin(np.arange(N_HASH_SLICES), lots)[
            shingle_sets.values & (N_HASH_SLICES - 1)
        ]
    )


def _group_by_key(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort by ``keys``, and the offsets of each group of equal keys in that order."""
    order = np.lexsort(keys[::-1]) if len(keys) > 1 else np.argsort(keys[0])
    is_group_start = np.arange(len(order)) == 0
    for key in keys:
        sorted_key = key[order]
        is_group_start[1:] |= sorted_key[1:] != sorted_key[:-1]
    return order, np.append(np.flatnonzero(is_group_start), len(order))


def _pack_by_bucket(buckets: np.ndarray, columns: ColumnArrays) -> pa.Table:
    order, offsets = _group_by_key(buckets)
    offsets = np.union1d(offsets, np.arange(0, len(order), _POSTINGS_PER_PACKET))
    list_columns = {
        name: as_lists(values[order], offsets) for name, values in columns.items()
    }
    packets = pa.table({"bucket": buckets[order[offsets[:-1]]], **list_columns})
    return pa.Table.from_batches(packets.to_batches(_PACKETS_PER_BATCH), packets.schema)


def _unpack_columns(packets: pa.Table, *names: str) -> ColumnArrays:
    return {name: as_numpy(pc.list_flatten(packets[name])) for name in names}


def _packet_schema(**element_types: str) -> str:
    return ", ".join(
        [
            "bucket bigint",
            *[
                f"{name} array<{element_type}>"
                for name, element_type in element_types.items()
            ],
        ]
    )


def _count_keys(keys: ColumnArrays, n_buckets: int) -> pa.Table:
    """Return packets of the distinct ``keys`` with their count ``n``, hash-partitioned by the first key."""
    order, offsets = _group_by_key(*keys.values())
    distinct_keys = {name: values[order[offsets[:-1]]] for name, values in keys.items()}
    buckets = hash_ids(next(iter(distinct_keys.values()))) % n_buckets
    return _pack_by_bucket(
        buckets, distinct_keys | {"n": np.diff(offsets).astype(np.int32)}
    )


def _sum_counts(partial_counts: DataFrame, by: Sequence[str], name: str) -> DataFrame:
    """Sum the partial counts in the packets from :func:`_count_keys`, returning one row per key."""

    def sum_bucket(packets: pa.Table) -> pa.Table:
        *keys, counts = _unpack_columns(packets, *by, "n").values()
        order, offsets = _group_by_key(*keys)
        distinct_keys = [key[order[offsets[:-1]]].astype(np.int64) for key in keys]
        return pa.table(
            [*distinct_keys, list_sums(counts[order], offsets)], [*by, name]
        )

    return partial_counts.groupBy("bucket").applyInArrow(
        sum_bucket, ", ".join(f"{column} bigint" for column in [*by, name])
    )


def count_unique_shingles(
    texts: DataFrame, n_words: int, lots: range, n_shingles: int
) -> DataFrame:
    """Return ``n_private`` per ``doc_id``: a lower bound on its shingles in the hash slices ``lots`` that occur in no other row.

    ``n_shingles`` is the total size of all shingle sets. Shingles are deduplicated within each batch and truncated to
    32 bits before the shuffle. Hash collisions make shingles appear shared, which can only lower the bound.
    """
    configure_executors(texts.sparkSession)
    n_buckets = _n_buckets(texts.sparkSession, n_shingles, lots)

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shingle_sets = _shingle_sets_in_slices(batch["text"], n_words, lots)
            order, offsets = _group_by_key(shingle_sets.values)
            first_indices = order[offsets[:-1]]
            shingles = shingle_sets.values[first_indices]
            doc_ids = batch["doc_id"].take(
                offsets_to_parent_indices(shingle_sets.offsets)[first_indices]
            )
            postings = {
                "shingle": (shingles >> 32).astype(np.int32),
                "doc_id": as_numpy(doc_ids.fill_null(0)),
                "is_single": (np.diff(offsets) == 1) & as_numpy(doc_ids.is_valid()),
            }
            yield from _pack_by_bucket(
                (shingles >> _HASH_SLICE_BITS) % n_buckets, postings
            ).to_batches()

    def count_unique(packets: pa.Table) -> pa.Table:
        shingles, doc_ids, is_single = _unpack_columns(
            packets, "shingle", "doc_id", "is_single"
        ).values()
        order, offsets = _group_by_key(shingles)
        singleton_indices = order[offsets[:-1][np.diff(offsets) == 1]]
        return _count_keys(
            {"doc_id": doc_ids[singleton_indices[is_single[singleton_indices]]]},
            n_buckets,
        )

    schema = _packet_schema(shingle="int", doc_id="bigint", is_single="boolean")
    buckets = (
        texts.select("doc_id", "text")
        .mapInArrow(emit_postings, schema)
        .groupBy("bucket")
    )
    return _sum_counts(
        buckets.applyInArrow(count_unique, _packet_schema(doc_id="bigint", n="int")),
        ["doc_id"],
        "n_private",
    )


def _count_anchors_by_bucket(postings: DataFrame, n_buckets: int) -> DataFrame:
    def count_anchors(packets: pa.Table) -> pa.Table:
        shingles, points = _unpack_columns(packets, "shingle", "point").values()
        order, offsets = _group_by_key(shingles)
        points = points[order]
        group_sizes = np.diff(offsets).astype(np.int32)
        n_rows = np.repeat(group_sizes, group_sizes)
        anchors = np.repeat(np.minimum.reduceat(points, offsets[:-1]), group_sizes)
        is_shared = n_rows > 1
        return _count_keys(
            {
                "point": points[is_shared],
                "n_rows": n_rows[is_shared],
                "anchor": anchors[is_shared],
            },
            n_buckets,
        )

    schema = _packet_schema(point="bigint", n_rows="int", anchor="bigint", n="int")
    return _sum_counts(
        postings.groupBy("bucket").applyInArrow(count_anchors, schema),
        ["point", "n_rows", "anchor"],
        "n_alike",
    )


def _count_anchors_by_join(postings: DataFrame) -> DataFrame:
    """Compute the anchor counts for buckets of any size. A salted join spreads a frequent shingle's postings across tasks."""
    exploded = postings.selectExpr("inline(arrays_zip(shingle, point))")
    shared_stats = stored(
        summarize(exploded, ["shingle"], n_rows="count(*)", anchor="min(point)").filter(
            "n_rows > 1"
        )
    )
    joined = salted_join(
        exploded,
        shared_stats,
        ["shingle"],
        "inner",
        spread_by="point",
        sizes=shared_stats,
    )
    return summarize(joined, ["point", "n_rows", "anchor"], n_alike="count(*)")


@keeping_only_result
def shared_shingles(
    points: DataFrame, n_words: int, lots: range, n_shingles: int
) -> DataFrame:
    """Count the shingles in the hash slices ``lots`` that the ``text`` of each ``point`` shares with other points.

    ``n_alike`` is the number of a point's shingles that occur in ``n_rows`` points, the smallest of which is ``anchor``.
    A count may be split across two rows. ``n_shingles`` is the total size of all shingle sets.
    """
    configure_executors(points.sparkSession)
    n_buckets = _n_buckets(points.sparkSession, n_shingles, lots)

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shingle_sets = _shingle_sets_in_slices(batch["text"], n_words, lots)
            postings = {
                "shingle": shingle_sets.values,
                "point": np.repeat(as_numpy(batch["point"]), shingle_sets.sizes),
            }
            yield from _pack_by_bucket(
                (shingle_sets.values >> _HASH_SLICE_BITS) % n_buckets, postings
            ).to_batches()

    postings = stored(
        points.select("point", "text").mapInArrow(
            emit_postings, _packet_schema(shingle="bigint", point="bigint")
        )
    )
    bucket_sizes = summarize(postings, ["bucket"], n_postings="sum(size(point))")
    skewed_buckets = LookupTable(
        bucket_sizes.filter(f"n_postings > {MAX_BUCKET_POSTINGS}").select("bucket")
    )
    if skewed_buckets.table.isEmpty():
        return _count_anchors_by_bucket(postings, n_buckets)
    non_skewed_counts = _count_anchors_by_bucket(
        skewed_buckets.onto(postings, ["bucket"], "left_anti"), n_buckets
    )
    return non_skewed_counts.unionByName(
        _count_anchors_by_join(skewed_buckets.onto(postings, ["bucket"]))
    )
