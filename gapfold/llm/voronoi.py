"""Exact Jaccard similarity self-join using recursive Voronoi partitioning.

A few points in each region are chosen as pivots, and every point is assigned to the cell of its nearest pivot. If two
points in different cells are linked, the triangle inequality guarantees that each is at most twice the link radius
farther from the other's pivot than from its own. Points within that margin of a border form its window. A region
therefore splits into subregions: a self-join for each cell, and a join between the two sides of each border. Every
link belongs to exactly one subregion.

Spark splits regions until each fits in a task. The task applies the same step recursively: it emits each pivot's links
from the computed distances, removes the pivots, and stops when no pairs remain. Pivots cannot separate a dense cluster
of near-duplicates, so its ball is resolved first, in linear time (see :mod:`gapfold.llm.clouds`). Any other region that
they fail to separate falls back to an all-pairs block join. For that join, Spark replicates only each set's size and
its delta from the region's centre, rather than the full set. Within it, pivot distances and set sizes still resolve
many points without comparing their shingles.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapfold.llm.arrays import as_lists, lengths_to_offsets
from gapfold.llm.clouds import (
    BALL,
    WINDOW,
    delta_encode_shingles,
    find_dense_balls,
    assign_rings,
)
from gapfold.llm.components import merge_roots
from gapfold.llm.frames import stored
from gapfold.llm.shingles import ShingleSets, SimilaritySettings
from gapfold.llm.workers import configure_executors
from gapfold.operators.lookups import LookupTable, join_lookup
from gapfold.operators.reshape import summarize, union_all, with_sql

N_PIVOTS = 8

# Fixed overhead added to each point's shingle count, so that a limit on load also limits the number of points.
POINT_LOAD = 128
# Maximum load per task: 16 MB of shingles, or 16,000 points.
MAX_REGION_LOAD = 1 << 21
# Pivot partitioning has stalled if the subregions retain more than this fraction of the region's pairs.
STALL_RATIO = 0.7
# Below this cell size, an all-pairs comparison is cheaper than searching for a dense ball.
DENSE_CLUSTER_POINTS = 128

# Number of points per tile side in the block join within a task.
TILE_POINTS = 1024
# Tolerance applied to distance bounds to absorb floating-point error.
_EPSILON = 1e-9

# A point's join side: INSIDE points are compared with their whole cell, LEFT and RIGHT points with the opposite side.
INSIDE, LEFT, RIGHT = 0, 1, 2

_POINT_COLUMNS = ["region", "side", "point", "copies", "load", "n_shingles", "shingles"]
_LOAD_COLUMN = {"load": f"size(shingles) + {POINT_LOAD}"}
_N_PAIRS = f"pow(count_if(side = {INSIDE}), 2) / 2 + double(count_if(side = {LEFT})) * count_if(side = {RIGHT})"

# Parallel arrays holding the indices of each link's two endpoints.
Links = tuple[np.ndarray, np.ndarray]


def assign_cells_and_windows(
    distances: np.ndarray, radius: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's nearest pivot and a mask of the cells in which the point could have a link."""
    return (
        distances.argmin(axis=1),
        distances <= distances.min(axis=1, keepdims=True) + 2 * radius + _EPSILON,
    )


def _compute_distances_and_links(
    points: ShingleSets, others: ShingleSets, similarity: SimilaritySettings
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pairwise Jaccard distances between ``points`` and ``others``, and a mask of the linked pairs."""
    intersection, union = points.compare(others)
    return 1 - intersection / union, 100 * intersection >= similarity.percent * union


class _Region(NamedTuple):
    """Point indices for the two sides of a join within a task. A cell uses the same array for both sides."""

    left: np.ndarray
    right: np.ndarray

    @property
    def is_cell(self) -> bool:
        return self.left is self.right

    @property
    def n_pairs(self) -> int:
        return (
            len(self.left) * (len(self.left) - 1) // 2
            if self.is_cell
            else len(self.left) * len(self.right)
        )

    def parts(self, distances: np.ndarray, radius: float) -> Iterator[_Region]:
        """Yield the cells and borders that contain at least one pair, given each point's pivot ``distances``."""
        left_cells, left_windows = assign_cells_and_windows(
            distances[self.left], radius
        )
        right_cells, right_windows = assign_cells_and_windows(
            distances[self.right], radius
        )
        for left_cell, right_cell in itertools.product(
            np.unique(left_cells), np.unique(right_cells)
        ):
            if left_cell <= right_cell or not self.is_cell:
                left = self.left[
                    (left_cells == left_cell) & left_windows[:, right_cell]
                ]
                right_candidates = self.right[
                    (right_cells == right_cell) & right_windows[:, left_cell]
                ]
                right = (
                    left
                    if self.is_cell and left_cell == right_cell
                    else right_candidates
                )
                if _Region(left, right).n_pairs:
                    yield _Region(left, right)

    def tiles(self) -> Iterator[_Region]:
        lefts, rights = (
            np.split(side, range(TILE_POINTS, len(side), TILE_POINTS)) for side in self
        )
        pairs = (
            itertools.combinations_with_replacement(lefts, 2)
            if self.is_cell
            else itertools.product(lefts, rights)
        )
        return (tile for tile in itertools.starmap(_Region, pairs) if tile.n_pairs)

    def _tile_links(
        self, sets: ShingleSets, distances: np.ndarray, similarity: SimilaritySettings
    ) -> Links:
        """Return the tile's links, comparing sets only for points that the pivot and size filters leave unresolved."""
        left_sizes = sets.n_shingles[self.left, None]
        right_sizes = sets.n_shingles[self.right]
        percent = similarity.percent
        max_distance = similarity.radius + _EPSILON
        candidates = (100 * left_sizes >= percent * right_sizes) & (
            100 * right_sizes >= percent * left_sizes
        )
        candidates, linked = (
            np.triu(candidates, 1) if self.is_cell else candidates
        ), np.zeros_like(candidates)
        for left_dist, right_dist in zip(
            distances[self.left].T[..., None], distances[self.right].T
        ):
            candidates &= (left_dist - max_distance <= right_dist) & (
                right_dist <= left_dist + max_distance
            )
            linked |= right_dist < similarity.radius - _EPSILON - left_dist
        rows, columns = (
            np.flatnonzero((candidates & ~linked).any(axis=axis)) for axis in (1, 0)
        )
        if len(rows):
            intersection, union = sets.take(self.left[rows]).compare(
                sets.take(self.right[columns])
            )
            linked[np.ix_(rows, columns)] = 100 * intersection >= percent * union
        rows, columns = np.nonzero(linked & candidates)
        return self.left[rows], self.right[columns]

    def links(
        self, sets: ShingleSets, similarity: SimilaritySettings
    ) -> Iterator[Links]:
        """Yield the endpoints of every link in the region exactly once, in batches of bounded size."""
        if not self.n_pairs:
            return
        # Indices below are relative to ``members``, whose first entries are the pivots.
        rng = np.random.default_rng(self.n_pairs)
        n_left = len(self.left)
        members = np.concatenate(
            [rng.permutation(self.left), self.right[: 0 if self.is_cell else None]]
        )
        member_sets = sets.take(members)
        n_pivots = min(N_PIVOTS, math.ceil(math.sqrt(n_left)))
        distances, linked = _compute_distances_and_links(
            member_sets, member_sets.take(np.arange(n_pivots)), similarity
        )
        points, pivots = np.nonzero(linked)
        is_valid_pair = points > pivots if self.is_cell else points >= n_left
        yield members[pivots[is_valid_pair]], members[points[is_valid_pair]]

        left = np.arange(n_pivots, n_left)
        remaining = _Region(
            left, left if self.is_cell else np.arange(n_left, len(members))
        )
        subregions = list(remaining.parts(distances, similarity.radius))
        if (
            sum(subregion.n_pairs for subregion in subregions)
            <= STALL_RATIO * self.n_pairs
        ):
            batches = itertools.chain.from_iterable(
                subregion.links(member_sets, similarity) for subregion in subregions
            )
        else:
            batches = (
                tile._tile_links(member_sets, distances, similarity)
                for tile in remaining.tiles()
            )
        yield from ((members[src], members[dst]) for src, dst in batches)


def _join_in_task(region: pa.Table, similarity: SimilaritySettings) -> pa.Table:
    points, sides, copies = (
        region[name].to_numpy() for name in ("point", "side", "copies")
    )
    indices = np.arange(len(points))
    join_sides = (
        (indices, indices)
        if sides[0] == INSIDE
        else (indices[sides == LEFT], indices[sides == RIGHT])
    )
    roots = indices
    n_links = np.zeros(len(points), np.int64)
    for src, dst in _Region(*join_sides).links(
        ShingleSets.of_points(region), similarity
    ):
        roots = merge_roots(roots, src, dst)
        np.add.at(n_links, src, copies[dst])
        np.add.at(n_links, dst, copies[src])
    return pa.table(
        {"point": points, "reaches": points[roots], "n_links": n_links}
    ).filter(n_links > 0)


def _compute_region_loads(points: DataFrame, max_load: int) -> DataFrame:
    """Compute each region's load and the number of blocks per side, sizing blocks at under half of ``max_load``."""
    block_load = 0.45 * max_load
    return summarize(
        points,
        ["region"],
        n_points="count(*)",
        region_load="sum(load)",
        region_pairs=_N_PAIRS,
        has_pairs=f"bit_or(side) IN ({INSIDE}, {LEFT | RIGHT})",
        left_blocks=f"int(ceil(sum(IF(side = {RIGHT}, 0, load)) / {block_load}))",
        right_blocks=f"int(ceil(sum(IF(side = {LEFT}, 0, load)) / {block_load}))",
    )


def _find_oversized_regions(points: DataFrame, max_load: int) -> DataFrame:
    """Return the regions that exceed ``max_load`` and have enough points to split."""
    return _compute_region_loads(points, max_load).filter(
        f"region_load > {max_load} AND n_points > {N_PIVOTS}"
    )


def _assign_cells_by_pivots(points: DataFrame, radius: float, level: int) -> DataFrame:
    """Add each point's ``home`` cell and the cells it is ``near``. All blocks of a region use the same pivots."""
    n_blocks = F.col("left_blocks") + F.col("right_blocks")
    point_hash = F.xxhash64("point", F.lit(level))
    pivots_df = (
        points.groupBy(
            "region",
            n_blocks.alias("blocks"),
            F.pmod(point_hash, N_PIVOTS).alias("cell"),
        )
        .agg(
            F.min_by(
                F.struct("n_shingles", "shingles"), F.struct(point_hash, "point")
            ).alias("pivot")
        )
        .selectExpr(
            "region AS pivot_region",
            "explode(sequence(0, blocks - 1)) AS pivot_block",
            "cell",
            "pivot.*",
        )
    )
    salted_df = points.withColumn("block", F.pmod(F.hash("point"), n_blocks))

    def assign_cells(block: pa.Table, pivots: pa.Table) -> pa.Table:
        sets, pivot_sets = map(ShingleSets.of_points, (block, pivots.sort_by("cell")))
        cells, windows = assign_cells_and_windows(
            1 - np.divide(*sets.compare(pivot_sets)), radius
        )
        near_cells = as_lists(
            np.nonzero(windows)[1].astype(np.int32),
            lengths_to_offsets(windows.sum(axis=1)),
        )
        return block.append_column("home", pa.array(cells, pa.int32())).append_column(
            "near", near_cells
        )

    cogrouped = salted_df.groupBy("region", "block").cogroup(
        pivots_df.groupBy("pivot_region", "pivot_block")
    )
    return cogrouped.applyInArrow(
        assign_cells,
        f"{salted_df.schema.toNullable().toDDL()}, home int, near array<int>",
    ).drop("block")


def _explode_into_subregions(assigned_df: DataFrame) -> DataFrame:
    """Emit one row per point for its cell and for each nearby border, with the subregion key ``part`` and its side."""
    side_sql = f"""CASE WHEN side != {INSIDE} THEN side WHEN home < other THEN {LEFT} WHEN home > other THEN {RIGHT}
               ELSE {INSIDE} END"""
    subregion_sql = f"concat_ws('/', region, IF(side = {RIGHT}, other || '-' || home, home || '-' || other))"
    exploded_df = assigned_df.withColumn("other", F.explode("near")).withColumn(
        "side", F.expr(side_sql)
    )
    return exploded_df.withColumn("part", F.expr(subregion_sql))


def _resolve_dense_balls(
    points: DataFrame, similarity: SimilaritySettings
) -> tuple[list[DataFrame], DataFrame]:
    """Return the links within the dense balls of large cells, if any, and the regions containing all other links.

    Each such cell is reduced to the points outside its ball, plus the border between the ball and its window. Ring
    assignment requires full sets, so delta-encoded blocks are skipped here and joined in their own tasks.
    """
    has_full_sets_sql = f"bool_and(load = n_shingles + {POINT_LOAD})"
    cell_sizes_df = summarize(
        points.filter(f"side = {INSIDE}"),
        ["region"],
        n_points="count(*)",
        whole=has_full_sets_sql,
    )
    large_cells_df = cell_sizes_df.filter(
        f"whole AND n_points >= {DENSE_CLUSTER_POINTS}"
    ).drop("whole")
    if large_cells_df.isEmpty():
        return [], points
    rings_df = stored(
        assign_rings(join_lookup(points, large_cells_df, ["region"]), similarity)
    )
    ball_lookup = LookupTable(find_dense_balls(rings_df))
    members_df = ball_lookup.onto(rings_df, ["region"])
    links_df = members_df.filter(f"ring = {BALL}").selectExpr(
        "point", "hub AS reaches", "ball_copies - copies AS n_links"
    )
    near_sql = f"""CASE ring WHEN {BALL} THEN IF(has_window, array(1), array()) WHEN {WINDOW} THEN array(0, 1)
               ELSE array(1) END"""
    subregions_df = _explode_into_subregions(
        with_sql(members_df, {"home": f"IF(ring = {BALL}, 0, 1)", "near": near_sql})
    )
    remaining_df = subregions_df.withColumn("region", F.col("part")).select(
        *_POINT_COLUMNS
    )
    return [links_df], remaining_df.unionByName(
        ball_lookup.onto(points, ["region"], "left_anti")
    )


def _assign_random_blocks(points: DataFrame, max_load: int, level: int) -> DataFrame:
    """Delta-encode the sets and hash them into as few blocks as needed, pairing each with every opposite block."""
    encoded_df = stored(
        with_sql(delta_encode_shingles(points), _LOAD_COLUMN).select(*_POINT_COLUMNS)
    )
    block_sql = f"int(pmod(xxhash64(point, {level}), IF(side = {RIGHT}, right_blocks, left_blocks)))"
    opposite_blocks_sql = (
        f"sequence(0, IF(side = {RIGHT}, left_blocks, right_blocks) - 1)"
    )
    return with_sql(
        join_lookup(
            encoded_df, _compute_region_loads(encoded_df, max_load), ["region"]
        ),
        {"home": block_sql, "near": opposite_blocks_sql},
    )


def _split(points: DataFrame, radius: float, max_load: int, level: int) -> DataFrame:
    """Split oversized regions into subregions.

    The cost of pivot partitioning is estimated before any set is replicated. A region falls back to random blocks if
    its subregions would retain most of its pairs, if one would retain most of its load, or if they would need more
    than twice as much replication.
    """
    assigned_df = stored(
        _assign_cells_by_pivots(points.filter("has_pairs"), radius, level)
    )
    region_cols = [
        "region",
        "region_load",
        "region_pairs",
        "left_blocks",
        "right_blocks",
    ]
    stats_df = summarize(
        _explode_into_subregions(assigned_df),
        [*region_cols, "part"],
        load="sum(load)",
        n_pairs=_N_PAIRS,
    )
    stalled_sql = f"""greatest(sum(n_pairs) / region_pairs, max(load) / region_load) > {STALL_RATIO}
                  OR sum(load) > (left_blocks + right_blocks) * region_load"""
    flagged_df = join_lookup(
        assigned_df,
        summarize(stats_df, region_cols, stalled=stalled_sql).select(
            "region", "stalled"
        ),
        ["region"],
    )
    combined_df = union_all(
        [
            flagged_df.filter("NOT stalled"),
            _assign_random_blocks(flagged_df.filter("stalled"), max_load, level),
        ]
    )
    return (
        _explode_into_subregions(combined_df)
        .withColumn("region", F.col("part"))
        .select(*_POINT_COLUMNS)
    )


def voronoi_join(
    points: DataFrame, similarity: SimilaritySettings, max_load: int = MAX_REGION_LOAD
) -> DataFrame:
    """Find all links between points in the same ``region``, without materializing a row per pair.

    ``points`` must have ``region``, a unique ``point`` ID, a ``copies`` count and non-empty ``shingles``.
    The result has a few rows per linked point. ``reaches`` is a point in the same connected component, and these
    edges span the components. A point's ``n_links`` values sum to the total copies of all points linked to it.
    No task receives a region larger than ``max_load``, unless it has at most :data:`N_PIVOTS` very large points.
    """
    configure_executors(points.sparkSession)
    initial_cols = {
        "region": "string(region)",
        "side": str(INSIDE),
        "n_shingles": "bigint(size(shingles))",
        **_LOAD_COLUMN,
    }
    points = stored(with_sql(points, initial_cols).select(*_POINT_COLUMNS))
    ball_link_dfs, points = _resolve_dense_balls(points, similarity)
    task_sized_dfs = []
    while (oversized_df := _find_oversized_regions(points, max_load)).count():
        oversized_lookup = LookupTable(oversized_df)
        task_sized_dfs.append(oversized_lookup.onto(points, ["region"], "left_anti"))
        subregions_df = stored(
            _split(
                oversized_lookup.onto(points, ["region"]),
                similarity.radius,
                max_load,
                level=len(task_sized_dfs),
            )
        )
        new_link_dfs, points = _resolve_dense_balls(subregions_df, similarity)
        ball_link_dfs += new_link_dfs
    regions = (
        union_all([*task_sized_dfs, points]).select(*_POINT_COLUMNS).groupBy("region")
    )
    link_schema = "point bigint, reaches bigint, n_links bigint"
    return stored(
        union_all(
            [
                regions.applyInArrow(
                    lambda region: _join_in_task(region, similarity), link_schema
                ),
                *ball_link_dfs,
            ]
        )
    )
