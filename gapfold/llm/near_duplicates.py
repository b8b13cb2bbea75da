"""Near-duplicate document grouping using an exact Jaccard similarity join over word shingles.

Links (near-duplicate pairs) are found by :func:`gapfold.llm.voronoi.voronoi_join`. Pivots alone cannot separate
unrelated texts, since all of them are at distance 1 from every pivot. Two lossless filters therefore partition the
data first, and those partitions become the join's initial regions. Both rely on the same bound: a set has at most
``max_missing = floor(radius * size)`` shingles that are absent from a linked set.

1. Singleton filter: a document with more than ``max_missing`` shingles that occur in no other document has no links.
2. Prefix filter: with shingles ordered from rare to frequent, linked sets share one of their first ``max_missing + 1``.

A shingle set takes about twice the disk space of its text. Candidates that pass the first filter are therefore stored
as text, one per distinct set, and their shingles are recomputed over a few passes that each release their files.
"""

from __future__ import annotations

import math
from itertools import pairwise

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gapfold.llm.arrays import as_struct
from gapfold.llm.components import connected_components
from gapfold.llm.frames import (
    salted_join,
    keeping_only_result,
    materialize_with_row_ids,
    stored,
    unwrap_rows,
    valid_utf8_text,
    wrap_rows,
)
from gapfold.llm.postings import N_HASH_SLICES, count_unique_shingles, shared_shingles
from gapfold.llm.shingles import ShingleSets, SimilaritySettings
from gapfold.llm.voronoi import MAX_REGION_LOAD, voronoi_join
from gapfold.llm.workers import make_arrow_udf
from gapfold.operators.lookups import join_lookup
from gapfold.operators.reshape import summarize, union_all

# The singleton filter needs only a sample of the shingles: those in a fixed fraction of the hash space, equal to this
# factor times the radius. Documents that the sample cannot rule out enter the join with their full shingle set.
WITNESS_MARGIN = 1.75

# Each pass over the candidate texts writes this fraction of the corpus's shingles to disk, or the minimum if larger.
PASS_FRACTION = 1 / 6
MIN_PASS_SHINGLES = 1 << 23


def _described(texts: DataFrame, similarity: SimilaritySettings) -> DataFrame:
    """Compute each row's ``n_shingles`` and the 128-bit ``digest`` of its shingle set (null for an empty set)."""

    def compute_sizes_and_digests(batch: pa.Array) -> pa.Array:
        sets = ShingleSets.of_texts(batch, similarity.n_words)
        digests = [
            xxhash.xxh3_128_digest(sets.values[a:b]) if b > a else None
            for a, b in pairwise(sets.offsets)
        ]
        return as_struct(n_shingles=sets.sizes, digest=pa.array(digests, pa.binary()))

    digest_udf = make_arrow_udf(
        texts.sparkSession,
        compute_sizes_and_digests,
        "n_shingles bigint, digest binary",
    )
    return texts.select("doc_id", "text_key", digest_udf("text").alias("set")).select(
        "doc_id", "text_key", "set.*"
    )


def _count_shingles(rows: DataFrame) -> int:
    return rows.agg(F.sum("n_shingles")).first()[0] or 0


def _prefilter_candidates(
    texts: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Return ``n_shingles`` and ``digest`` per row, nulling the digest of proven singletons (unique ids only)."""
    rows = stored(_described(texts, similarity))
    sampled_slices = range(
        min(
            N_HASH_SLICES, math.ceil(N_HASH_SLICES * WITNESS_MARGIN * similarity.radius)
        )
    )
    unique_ids = rows.groupBy("doc_id").count().filter("count = 1")
    unique_shingle_counts = (
        stored(
            count_unique_shingles(
                texts, similarity.n_words, sampled_slices, _count_shingles(rows)
            )
        )
        .join(unique_ids.hint("merge"), "doc_id", "left_semi")
        .withColumnRenamed("doc_id", "counted_id")
    )
    # Null ids use text_key as the join key to avoid skew; the second condition keeps them from matching.
    join_condition = (F.coalesce("doc_id", "text_key") == F.col("counted_id")) & F.col(
        "doc_id"
    ).isNotNull()
    is_singleton = f"100 * n_private > {100 - similarity.percent} * n_shingles"
    return rows.join(
        unique_shingle_counts.hint("merge"), join_condition, "left"
    ).selectExpr(
        "doc_id",
        "text_key",
        "n_shingles",
        f"IF({is_singleton}, NULL, digest) AS digest",
    )


def _attach_texts(points: DataFrame, texts: DataFrame, n_passes: int) -> DataFrame:
    """Materialize each ``point`` with its ``copies``, ``n_shingles`` and the ``text`` of its first row.

    Each pass shuffles only one hash bucket of the texts and releases its shuffle files before the next pass starts.
    """
    keyed_points = points.selectExpr(
        "struct(first_row.doc_id, first_row.text_key) AS key",
        "point",
        "copies",
        "n_shingles",
    )
    keyed_texts = texts.selectExpr("struct(doc_id, text_key) AS key", "text")

    def run_pass(pass_id: int) -> DataFrame:
        pass_texts, pass_points = (
            df.filter(F.pmod(F.xxhash64("key"), n_passes) == pass_id)
            for df in (keyed_texts, keyed_points)
        )
        return stored(
            pass_texts.join(pass_points.hint("shuffle_hash"), "key")
            .dropDuplicates(["key"])
            .drop("key")
        )

    return union_all(map(run_pass, range(n_passes)))


@keeping_only_result
def _assign_initial_regions(
    points: DataFrame, similarity: SimilaritySettings, n_shingles: int, n_passes: int
) -> DataFrame:
    """Assign a ``region`` to every ``point`` that may have a link, such that no link crosses regions.

    A shingle's anchor is the first point that contains it; each point connects to the anchors of its rarest shingles.
    Tied counts are peers in the window frame, so the result does not depend on their split across passes and rows.
    """
    shingle_counts = union_all(
        shared_shingles(
            points,
            similarity.n_words,
            range(pass_id, N_HASH_SLICES, n_passes),
            n_shingles,
        )
        for pass_id in range(n_passes)
    )
    frequency_window = Window.partitionBy("point").orderBy(
        F.desc("n_rows"), F.desc("anchor")
    )
    prefix_shingles = (
        shingle_counts.join(points.select("point", "n_shingles").hint("merge"), "point")
        .withColumn("n_from_here_on", F.sum("n_alike").over(frequency_window))
        .filter(f"100 * n_from_here_on >= {similarity.percent} * n_shingles")
    )
    members = connected_components(prefix_shingles.select("point", "anchor")).toDF(
        "point", "region"
    )
    return members.union(members.select("region", "region").distinct())


@keeping_only_result
def _find_links_in_regions(
    regions: DataFrame, points: DataFrame, similarity: SimilaritySettings, max_load: int
) -> DataFrame:
    """Run the similarity join within ``regions``. Shingle sets are materialized only for the duration of this call."""

    def compute_shingles(batch: pa.Array) -> pa.Array:
        return ShingleSets.of_texts(batch, similarity.n_words).to_arrow()

    shingles = make_arrow_udf(points.sparkSession, compute_shingles, "array<bigint>")(
        "text"
    ).alias("shingles")
    region_points = join_lookup(points, regions, ["point"]).select(
        "region", "point", "copies", shingles
    )
    return voronoi_join(region_points, similarity, max_load)


def _links(
    points: DataFrame,
    similarity: SimilaritySettings,
    max_load: int,
    shingles_per_pass: float,
) -> DataFrame:
    """Find links between ``points`` from their ``text``, in passes of about ``shingles_per_pass`` shingles."""
    n_shingles = _count_shingles(points)
    n_passes = max(1, math.ceil(n_shingles / shingles_per_pass))
    regions = _assign_initial_regions(points, similarity, n_shingles, n_passes)
    bucket = F.pmod(F.xxhash64("region"), n_passes)
    return union_all(
        _find_links_in_regions(
            regions.filter(bucket == pass_id), points, similarity, max_load
        )
        for pass_id in range(n_passes)
    )


def _group_points(points: DataFrame, links: DataFrame) -> DataFrame:
    """Return each ``digest`` with its ``n_links`` per copy and ``leader``, the first row of its connected component."""
    roots = connected_components(links.select("point", "reaches")).toDF("point", "root")
    degrees = summarize(links, ["point"], n_others="sum(n_links)")
    members = stored(
        points.join(roots.hint("merge"), "point", "left")
        .join(degrees.hint("merge"), "point", "left")
        .selectExpr(
            "digest",
            "first_row",
            "coalesce(root, point) AS root",
            "copies - 1 + coalesce(n_others, 0) AS n_links",
        )
    )
    leaders = summarize(members, ["root"], leader="min(first_row)")
    return salted_join(members, leaders, ["root"], "inner", spread_by="digest").select(
        "digest", "n_links", "leader"
    )


def _text_hash() -> Column:
    return F.xxhash64("text")


@keeping_only_result
def near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilaritySettings = SimilaritySettings(),
    max_load: int = MAX_REGION_LOAD,
) -> DataFrame:
    """Assign each row of ``docs`` (``doc_id``, ``text``) to its group, a connected component of near-duplicate links.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the group), ``n_links`` (the number of
    other rows it links to), ``is_first`` (true for exactly one row per group, which has that id) and ``text_key``
    (a hash that distinguishes rows with the same id). Shingles are compared by their 64-bit hashes.

    Null texts and texts without words have no links. Repeated rows count as duplicates of each other. Null ids sort
    last. Other columns are ignored, texts are not truncated, and empty input returns no rows.
    """
    texts = docs.select(
        F.col("doc_id").cast("bigint"),
        valid_utf8_text().alias("text"),
        _text_hash().alias("text_key"),
    )
    rows = materialize_with_row_ids(_prefilter_candidates(texts, similarity), "row_no")
    candidates = rows.filter("digest IS NOT NULL")
    distinct_sets = summarize(
        candidates,
        ["digest", "n_shingles"],
        copies="count(*)",
        first_row="min(struct(doc_id IS NULL AS unnamed, doc_id, row_no, text_key))",
    )
    points = materialize_with_row_ids(distinct_sets, "point")
    n_shingles = _count_shingles(rows)
    shingles_per_pass = max(MIN_PASS_SHINGLES, PASS_FRACTION * n_shingles)
    points_with_text = _attach_texts(
        points, texts, max(1, round(n_shingles / shingles_per_pass))
    )
    links = _links(points_with_text, similarity, max_load, shingles_per_pass)

    sizes = points.selectExpr("digest", "copies AS n_rows")
    grouped = salted_join(
        candidates,
        _group_points(points, links),
        ["digest"],
        "inner",
        spread_by="row_no",
        sizes=sizes,
    )
    singletons = rows.filter("digest IS NULL").selectExpr(
        "doc_id",
        "n_shingles",
        "doc_id AS component_id",
        "0L AS n_links",
        "true AS is_first",
        "text_key",
    )
    return singletons.union(
        grouped.selectExpr(
            "doc_id",
            "n_shingles",
            "leader.doc_id",
            "n_links",
            "row_no = leader.row_no",
            "text_key",
        )
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Deduplicate ``docs`` by keeping the first row of each group; see :func:`near_duplicate_groups`.

    All columns are preserved. Rows with the same id and text are deduplicated even if the text has no words.
    """
    first_keys = (
        near_duplicate_groups(docs, similarity)
        .filter("is_first")
        .selectExpr("struct(doc_id, text_key) AS key")
    )
    keyed_docs = wrap_rows(
        docs,
        key=F.struct(
            F.col("doc_id").cast("bigint").alias("doc_id"),
            _text_hash().alias("text_key"),
        ),
    )
    return unwrap_rows(
        keyed_docs.dropDuplicates(["key"]).join(
            first_keys.hint("merge"), "key", "left_semi"
        )
    )
