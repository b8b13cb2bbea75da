"""Link dense clusters of near duplicates without pairwise comparisons.

A region's centroid is a pivot built from the shingles shared by a majority of a small sample of its points. For edited
copies of a text, it is the original text. By the triangle inequality, all points within half the link radius of the
centroid (its *ball*) link to each other, and only points within 1.5 radii (the ball's *window*) can link to one of
them. This holds for any centroid, so sampling affects how much work is saved but never the result.

Clusters too sparse for a ball still need pairwise comparison, but their points can be delta-encoded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gapfold.llm.shingles import SimilaritySettings
from gapfold.operators.lookups import join_lookup
from gapfold.operators.reshape import summarize, with_sql

# Values of the ``ring`` column, which buckets points by their distance from the centroid.
BALL, WINDOW, BEYOND = 0, 1, 2

# Approximate number of points sampled per region to compute its centroid.
CENTROID_SAMPLE_SIZE = 24


def _compute_centroids(points: DataFrame) -> DataFrame:
    """Return the ``centre`` of each region that has one. It is at most twice the mean size of the sampled sets."""
    sample = points.filter(
        f"pmod(xxhash64(point, region), n_points) < {CENTROID_SAMPLE_SIZE}"
    )
    sample_with_size = sample.withColumn(
        "n_voters", F.count("*").over(Window.partitionBy("region"))
    )
    sampled_shingles = sample_with_size.select(
        "region", "n_voters", F.explode("shingles").alias("shingle")
    )
    shingle_counts = summarize(
        sampled_shingles, ["region", "n_voters", "shingle"], n_votes="count(*)"
    )
    return summarize(
        shingle_counts.filter("2 * n_votes > n_voters"),
        ["region"],
        centre="collect_list(shingle)",
    )


def assign_rings(points: DataFrame, similarity: SimilaritySettings) -> DataFrame:
    """Add each point's ``ring``, given its ``shingles``, its ``region`` and that region's ``n_points``.

    Centroids are joined onto the points, so no task has to hold a whole region. Regions without a centroid are dropped.
    """
    union_size = "(bigint(size(shingles)) + size(centre) - n_shared)"
    distance = f"200 * ({union_size} - n_shared)"
    half_radius = f"{100 - similarity.percent} * {union_size}"
    ring = f"IF({distance} <= {half_radius}, {BALL}, IF({distance} <= 3 * {half_radius}, {WINDOW}, {BEYOND}))"
    return (
        join_lookup(points, _compute_centroids(points), ["region"])
        .withColumn("n_shared", F.size(F.array_intersect("shingles", "centre")))
        .select(*points.columns, F.expr(ring).alias("ring"))
    )


def delta_encode_shingles(points: DataFrame) -> DataFrame:
    """Replace ``shingles`` with their symmetric difference from the centroid of their ``region``, if it has one."""
    symmetric_diff = "coalesce(array_except(shingles, centre) || array_except(centre, shingles), shingles)"
    return with_sql(
        join_lookup(points, _compute_centroids(points), ["region"], "left"),
        {"shingles": symmetric_diff},
    ).drop("centre")


def find_dense_balls(points_with_rings: DataFrame) -> DataFrame:
    """Return regions with most points in their ball, with the ball's first point (``hub``) and total ``ball_copies``."""
    regions = summarize(
        points_with_rings,
        ["region"],
        dense=f"2 * count_if(ring = {BALL}) > count(*)",
        hub=f"min(IF(ring = {BALL}, point, NULL))",
        ball_copies=f"sum(IF(ring = {BALL}, copies, 0))",
        has_window=f"bool_or(ring = {WINDOW})",
    )
    return regions.filter("dense").drop("dense")
