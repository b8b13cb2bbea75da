"""Exact substring deduplication: use suffix arrays to remove passages that already occur in an earlier document.

A suffix array of the whole corpus would not fit in one task. Texts are therefore split into fragments such that equal
windows share an anchor, and Spark partitions the fragments by anchor into collections of bounded size. Each
collection's suffixes are sorted column by column (:mod:`gapfold.llm.collection_bwt`). Adjacent suffixes with a common
prefix of at least one window are duplicates, and are removed from all but the earliest document.

Hashes are only used to partition fragments, so the result is exact. Two lossless optimizations reduce the work:
identical fragments are deduplicated to the earliest, and a fragment enters a suffix array only if its anchor is shared.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapfold.errors import SettingsError
from gapfold.llm.arrays import (
    as_binary,
    as_lists,
    as_numpy,
    as_struct,
    to_byte_buffers,
    flatten_lists,
    lengths_to_offsets,
    offsets_to_parent_indices,
)
from gapfold.llm.collection_bwt import build_suffix_and_lcp_arrays
from gapfold.llm.fragments import Fragments
from gapfold.llm.frames import (
    keeping_only_result,
    stored,
    unwrap_rows,
    valid_utf8_text,
    wrap_rows,
)
from gapfold.llm.workers import make_arrow_udf, configure_executors
from gapfold.operators.lookups import LookupTable
from gapfold.runtime import new_scratch_dir, get_shuffle_partitions
from gapfold.sources import files

FRAGMENTS_PER_BATCH = 1 << 16
# Skew is detected per cell, a hash bucket of anchors that covers a small part of a collection.
CELLS_PER_COLLECTION = 64

_TEXT_KEY_COLUMNS = ["doc_id", "text_key"]
_SPAN_COLUMNS = [*_TEXT_KEY_COLUMNS, "start", "end"]
_SPAN_SCHEMA = "doc_id bigint, text_key bigint, start bigint, end bigint"
# A row with null anchor and content is a span already known to be a duplicate.
_FRAGMENT_SCHEMA = f"{_SPAN_SCHEMA}, anchor bigint, content binary"


@dataclass(frozen=True)
class RepeatSettings:
    """Deduplication settings. ``window`` is the minimum duplicate length in bytes; the others only affect performance.

    Wider anchors match by chance less often, but increase fragment overlap. A task uses about twenty times
    ``collection_bytes`` of memory, and writes one file per column of each collection.
    """

    window: int = 50
    anchor_width: int = 24
    collection_bytes: int = 8 << 20

    def __post_init__(self) -> None:
        if (
            not 0 < self.anchor_width <= self.window
            or self.window < 2
            or self.collection_bytes < 1
        ):
            raise SettingsError(f"repeat settings out of range: {self}")


def _group_sorted(keys: np.ndarray, *values: np.ndarray) -> list:
    """Return the distinct values of the sorted ``keys``, and each array in ``values`` grouped into one list per key."""
    distinct_keys, group_starts = np.unique(keys, return_index=True)
    return [
        distinct_keys,
        *[as_lists(column, np.append(group_starts, len(keys))) for column in values],
    ]


def _equals_lag(values: np.ndarray, distance: int = 1) -> np.ndarray:
    """Return a mask of the values that equal the value ``distance`` positions earlier."""
    is_equal = np.zeros(len(values), bool)
    is_equal[distance:] = values[distance:] == values[:-distance]
    return is_equal


def _emit_anchors(
    batches: Iterator[pa.RecordBatch], settings: RepeatSettings, n_buckets: int
) -> Iterator[pa.RecordBatch]:
    """Yield one row of anchors per bucket and batch. Within a bucket, 32-bit fingerprints (``marks``) are sufficient.

    Two documents in a batch are enough to show that an anchor is shared. Any further documents are spread over
    negative buckets, so no anchor becomes a hot key.
    """
    for batch in batches:
        batch = batch.sort_by("doc_id")
        fragments = Fragments.of(
            *to_byte_buffers(batch["content"]), settings.window, settings.anchor_width
        )
        doc_ids = as_numpy(batch["doc_id"])[fragments.text]
        order = np.argsort(fragments.anchor, kind="stable")
        order = order[
            ~(_equals_lag(fragments.anchor[order]) & _equals_lag(doc_ids[order]))
        ]
        known_shared = order[_equals_lag(fragments.anchor[order], distance=2)]
        buckets = (fragments.anchor >> 32) % n_buckets
        buckets[known_shared] = ~(fragments.text[known_shared] % n_buckets)
        order.sort()
        order = order[np.argsort(buckets[order], kind="stable")]
        bucket_columns = _group_sorted(
            buckets[order], doc_ids[order], fragments.anchor[order].astype(np.int32)
        )
        yield pa.record_batch(bucket_columns, ["bucket", "doc_ids", "marks"])


def _find_shared_anchors_in_bucket(parcels: pa.Table) -> pa.Table:
    doc_ids, fingerprints = (
        flatten_lists(parcels[name])[0].to_numpy() for name in ("doc_ids", "marks")
    )
    if parcels["bucket"][0].as_py() >= 0:
        _, codes, counts = np.unique(
            fingerprints, return_inverse=True, return_counts=True
        )
        doc_ids = doc_ids[counts[codes] > 1]
        fingerprints = fingerprints[counts[codes] > 1]
    order = np.lexsort([fingerprints, doc_ids])
    order = order[~(_equals_lag(fingerprints[order]) & _equals_lag(doc_ids[order]))]
    return pa.table({"doc_id": doc_ids[order], "mark": fingerprints[order]})


def _n_partitions(df: DataFrame, n_bytes: int, bytes_per_partition: int) -> int:
    return max(
        get_shuffle_partitions(df.sparkSession),
        math.ceil(n_bytes / bytes_per_partition),
    )


def _find_shared_fingerprints(texts: DataFrame, settings: RepeatSettings) -> DataFrame:
    """Return each document's shared anchor fingerprints (``marks``). Hash collisions may add a few false positives."""
    n_bytes = texts.agg(F.sum(F.length("content"))).first()[0] or 0
    n_buckets = _n_partitions(texts, n_bytes, 2 * settings.collection_bytes)
    emit_anchors = partial(_emit_anchors, settings=settings, n_buckets=n_buckets)
    anchors_df = texts.drop("text_key").mapInArrow(
        emit_anchors, "bucket bigint, doc_ids array<bigint>, marks array<int>"
    )
    shared_df = anchors_df.groupBy("bucket").applyInArrow(
        _find_shared_anchors_in_bucket, "doc_id bigint, mark int"
    )
    return stored(
        shared_df.groupBy("doc_id").agg(F.collect_list("mark").alias("marks"))
    )


def _deduplicate_fragments(fragments: pa.Table) -> tuple[pa.Table, pa.Table]:
    """Return the fragments from the earliest document for each distinct content, and the spans of the duplicates."""
    codes = as_numpy(fragments["content"].combine_chunks().dictionary_encode().indices)
    doc_ids = fragments["doc_id"].to_numpy()
    min_doc_ids = np.full(len(codes), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, codes, doc_ids)
    is_earliest = doc_ids == min_doc_ids[codes]
    return fragments.filter(is_earliest), fragments.select(_SPAN_COLUMNS).filter(
        ~is_earliest
    )


def _split_into_fragments(
    batches: Iterator[pa.RecordBatch], window: int, width: int
) -> Iterator[pa.RecordBatch]:
    """Split each ``content``, found at offset ``start`` in its text, into fragments. Filter by ``marks`` if present."""
    for batch in batches:
        data, offsets = to_byte_buffers(batch["content"])
        fragments = Fragments.of(data, offsets, window, width)
        shift = as_numpy(batch["start"]) - offsets[:-1]
        if "marks" in batch.schema.names:
            fragments = fragments[
                np.isin(
                    fragments.anchor.astype(np.int32),
                    as_numpy(flatten_lists(batch["marks"])[0]),
                )
            ]
        for chunk_start in range(0, len(fragments), FRAGMENTS_PER_BATCH):
            chunk = fragments[chunk_start : chunk_start + FRAGMENTS_PER_BATCH]
            columns = {name: batch[name].take(chunk.text) for name in _TEXT_KEY_COLUMNS}
            columns |= {
                "start": chunk.start + shift[chunk.text],
                "end": chunk.end + shift[chunk.text],
            }
            tables = _deduplicate_fragments(
                pa.table(
                    columns | {"anchor": chunk.anchor, "content": chunk.contents(data)}
                )
            )
            yield from pa.concat_tables(tables, promote_options="default").to_batches()


def _find_duplicate_windows(
    fragments: pa.Table, window: int, scratch_uri: str
) -> pa.RecordBatch:
    """Return spans whose windows also occur in an earlier document. Identical ``fragments`` must share a ``doc_id``."""
    encoded = fragments["content"].combine_chunks().dictionary_encode()
    data, offsets = to_byte_buffers(encoded.dictionary)
    doc_ids = np.empty(len(encoded.dictionary), np.int64)
    doc_ids[as_numpy(encoded.indices)] = fragments["doc_id"].to_numpy()

    suffix_array, lcp = build_suffix_and_lcp_arrays(data, offsets, scratch_uri)
    matches_previous = lcp >= window
    match_indices = np.flatnonzero(
        matches_previous | np.append(matches_previous[1:], False)
    )
    starts = suffix_array[match_indices].astype(np.int64)
    is_group_start = ~matches_previous[match_indices]
    match_doc_ids = doc_ids[np.searchsorted(offsets, starts, "right") - 1]
    min_doc_ids = np.minimum.reduceat(match_doc_ids, np.flatnonzero(is_group_start))[
        np.cumsum(is_group_start) - 1
    ]
    dup_starts = np.sort(starts[match_doc_ids > min_doc_ids])

    run_firsts = dup_starts[np.diff(dup_starts, prepend=-2) > 1]
    run_lasts = dup_starts[np.diff(dup_starts, append=len(data) + 2) > 1]
    spans = pa.record_batch(
        {"start": run_firsts, "end": run_lasts + window}
    ).to_struct_array()
    spans_by_content = pa.ListArray.from_arrays(
        np.searchsorted(run_firsts, offsets).astype(np.int32), spans
    )
    spans, span_offsets = flatten_lists(spans_by_content.take(encoded.indices))
    fragment_indices = offsets_to_parent_indices(span_offsets)
    shift = (fragments["start"].to_numpy() - offsets[as_numpy(encoded.indices)])[
        fragment_indices
    ]
    key_columns = {
        name: fragments[name].to_numpy()[fragment_indices] for name in _TEXT_KEY_COLUMNS
    }
    return pa.record_batch(
        key_columns
        | {name: as_numpy(spans.field(name)) + shift for name in ("start", "end")}
    )


def _filter_shared_anchor_fragments(fragments: pa.Table) -> pa.Table:
    """Return the fragments that share an anchor with another fragment. Only these can have a window in common."""
    codes = as_numpy(fragments["anchor"].combine_chunks().dictionary_encode().indices)
    return fragments.filter(np.bincount(codes)[codes] > 1)


def _search_collections(
    fragments_df: DataFrame, n_collections: int, window: int
) -> DataFrame:
    scratch_uri = files.get_qualified_uri(
        fragments_df.sparkSession, new_scratch_dir(fragments_df.sparkSession)
    )

    def find_duplicate_spans(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, max_buffer_rows = [], FRAGMENTS_PER_BATCH
        for batch in batches:
            buffer.append(
                batch.append_column(
                    "end", pc.add(batch["start"], pc.binary_length(batch["content"]))
                )
            )
            if sum(map(len, buffer)) > max_buffer_rows:
                deduped, duplicates = _deduplicate_fragments(
                    pa.Table.from_batches(buffer)
                )
                buffer = deduped.to_batches()
                max_buffer_rows = 2 * len(deduped) + FRAGMENTS_PER_BATCH
                yield from duplicates.to_batches()
        deduped, duplicates = _deduplicate_fragments(pa.Table.from_batches(buffer))
        yield from duplicates.to_batches()
        if len(candidates := _filter_shared_anchor_fragments(deduped)):
            yield _find_duplicate_windows(candidates, window, scratch_uri)

    # This is the largest shuffle, so minimize its payload: the anchor's upper 32 bits suffice within a collection.
    key_columns = {
        "collection": F.pmod("anchor", F.lit(n_collections)),
        "anchor": F.shiftright("anchor", 32).cast("int"),
    }
    keyed_df = fragments_df.drop("end").withColumns(key_columns)
    return keyed_df.groupBy("collection").applyInArrow(
        find_duplicate_spans, _SPAN_SCHEMA
    )


@keeping_only_result
def _find_repeated_spans(texts: DataFrame, settings: RepeatSettings) -> DataFrame:
    """Return the ``spans`` of each text with duplicates. Spans pack start and end into one integer and may overlap."""
    window = settings.window
    candidates_df = texts.join(
        _find_shared_fingerprints(texts, settings).hint("merge"), "doc_id"
    ).withColumn("start", F.lit(0))
    fragments_df = stored(
        candidates_df.mapInArrow(
            partial(_split_into_fragments, window=window, width=settings.anchor_width),
            _FRAGMENT_SCHEMA,
        )
    )
    is_unresolved = F.isnotnull("anchor")
    total_size = F.sum(F.col("end") - F.col("start"))
    n_bytes = fragments_df.filter(is_unresolved).agg(total_size).first()[0] or 0
    n_collections = _n_partitions(texts, n_bytes, settings.collection_bytes)

    # A short phrase in many contexts makes its anchor a hot key. Single windows, each its own anchor, spread evenly.
    bucketed_df = fragments_df.filter(is_unresolved).withColumn(
        "cell", F.pmod("anchor", F.lit(n_collections * CELLS_PER_COLLECTION))
    )
    cell_sizes_df = bucketed_df.groupBy("cell").agg(total_size.alias("size"))
    skewed_cells = LookupTable(
        cell_sizes_df.filter(F.col("size") > n_bytes / n_collections).select("cell")
    )
    unskewed_df, skewed_df = (
        skewed_cells.onto(bucketed_df, ["cell"], how).drop("cell")
        for how in ("left_anti", "left_semi")
    )
    windows_df = stored(
        skewed_df.mapInArrow(
            partial(_split_into_fragments, window=window, width=window),
            _FRAGMENT_SCHEMA,
        )
    )

    matches_df = stored(
        _search_collections(
            unskewed_df.unionByName(windows_df.filter(is_unresolved)),
            n_collections,
            window,
        )
    )
    spans_df = (
        fragments_df.union(windows_df)
        .filter(~is_unresolved)
        .select(*_SPAN_COLUMNS)
        .union(matches_df)
    )
    return spans_df.groupBy(*_TEXT_KEY_COLUMNS).agg(
        F.collect_set(F.shiftleft("start", 32) + F.col("end")).alias("spans")
    )


def _remove_spans(contents: pa.Array, spans: pa.ListArray) -> pa.StructArray:
    """Merge each text's overlapping or adjacent spans and remove those byte ranges."""
    (data, offsets), (packed_spans, span_offsets) = to_byte_buffers(
        contents
    ), flatten_lists(spans)
    text_prefixes = offsets_to_parent_indices(span_offsets) << 32
    packed_spans = as_numpy(packed_spans)
    starts = np.sort(text_prefixes + (packed_spans >> 32))
    ends = np.sort(text_prefixes + packed_spans.astype(np.uint32))
    is_run_start = starts > np.append(-1, ends)[:-1]
    text_indices = starts[is_run_start] >> 32
    run_starts = starts[is_run_start].astype(np.int32)
    run_ends = ends[np.roll(is_run_start, -1)].astype(np.int32)
    boundaries = np.column_stack(
        [run_starts + offsets[text_indices], run_ends + offsets[text_indices]]
    ).ravel()
    keep_mask = np.repeat(
        np.arange(len(boundaries) + 1) % 2 == 0,
        np.diff(boundaries, prepend=0, append=len(data)),
    )
    run_offsets = np.searchsorted(text_indices, np.arange(len(offsets)))
    return as_struct(
        kept=as_binary(
            data[keep_mask],
            offsets - lengths_to_offsets(run_ends - run_starts)[run_offsets],
        ).cast(pa.binary()),
        removed=pa.ListArray.from_arrays(
            run_offsets.astype(np.int32), as_struct(start=run_starts, end=run_ends)
        ),
    )


def remove_repeated_passages(
    docs_df: DataFrame, settings: RepeatSettings = RepeatSettings()
) -> DataFrame:
    """Remove from each ``text`` every byte of a window that also occurs in a document with a smaller ``doc_id``.

    Windows are matched against the original input and never cross document boundaries. Adds ``n_bytes`` (the input
    size), ``removed`` (``start`` and exclusive ``end`` of each maximal removed byte range) and ``kept_bytes``. ``text``
    is replaced by the kept bytes, with U+FFFD for any character split by a removal. ``docs_df`` is scanned four times,
    so it should be materialized.

    A null text is treated as empty, and invalid UTF-8 is first replaced by U+FFFD. Texts shorter than one window are
    retained, and texts of any length are searched in full. Rows with the same id, identical or not, are never
    deduplicated against each other. Rows with a null id are excluded from matching. Every input row is returned, and
    empty input gives empty output. Other columns are preserved unless an output column has the same name.
    """
    spark = docs_df.sparkSession
    configure_executors(spark)
    content = valid_utf8_text().cast("binary")
    wrapped_df = wrap_rows(
        docs_df.withColumn("text", content),
        doc_id=F.col("doc_id").cast("bigint"),
        text_key=F.xxhash64("text"),
    )
    spans_df = _find_repeated_spans(
        wrapped_df.dropna(subset="doc_id").select(
            *_TEXT_KEY_COLUMNS, F.col("row.text").alias("content")
        ),
        settings,
    )
    remove_spans_udf = make_arrow_udf(
        spark, _remove_spans, "kept binary, removed array<struct<start: int, end: int>>"
    )
    return unwrap_rows(
        wrapped_df.join(spans_df.hint("merge"), _TEXT_KEY_COLUMNS, "left").withColumn(
            "result", remove_spans_udf("row.text", "spans")
        ),
        text=F.make_valid_utf8(F.col("result.kept").cast("string")),
        n_bytes=F.length("row.text").cast("bigint"),
        removed=F.col("result.removed"),
        kept_bytes=F.col("result.kept"),
    )
