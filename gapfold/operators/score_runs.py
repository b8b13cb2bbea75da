"""Count pairwise wins of positives over negatives in large groups by shuffling scores as sorted arrays.

Each task sorts its scores into a *sorted run* per group, collapsing ties into counts. The runs are checkpointed, split
at their group's quantiles and repartitioned by score range. Spark processes one row per run segment, not per score.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterator, Sequence
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gapfold.functions import sql
from gapfold.operators.reshape import summarize
from gapfold.runtime import checkpoint_df, get_shuffle_partitions
from gapfold.workers import rechunk_batches, ship_package

ROWS_PER_SORT = 1 << 21
ROWS_PER_RANGE = 1 << 19
# Number of scores sampled per range to estimate the quantiles.
SPLIT_POINTS_PER_RANGE = 256

# Distinct scores in ascending order, and the row count of each.
ScoreCounts = tuple[np.ndarray, np.ndarray]


def _count_scores(scores: np.ndarray) -> ScoreCounts:
    distinct_scores, counts = np.unique(scores, return_counts=True)
    return distinct_scores, counts.astype(np.min_scalar_type(counts.max(initial=0)))


def _merge_score_counts(pieces: Sequence[ScoreCounts]) -> ScoreCounts:
    """Merge the segments into one ascending sequence, which may contain duplicate scores."""
    scores, counts = map(np.concatenate, zip(*pieces))
    order = scores.argsort(kind="stable")
    return scores[order], counts[order].astype(np.int64)


def _count_half_wins(negatives: ScoreCounts, positives: ScoreCounts) -> int:
    """Return twice the number of pairs in which the positive scores higher, plus the number of ties.

    Counts of repeated scores are multiplied as Python integers to avoid overflow.
    """
    cumulative_negatives = np.append(0, negatives[1].cumsum())
    half_wins = sum(
        cumulative_negatives[negatives[0].searchsorted(positives[0], side)]
        for side in ("left", "right")
    )
    is_repeated = positives[1] > 1
    return int(half_wins[~is_repeated].sum()) + int(
        half_wins[is_repeated].astype(object) @ positives[1][is_repeated].astype(object)
    )


def _build_sorted_runs(rows: DataFrame, by: Sequence[str]) -> DataFrame:
    """Build a sorted ``run`` of per-class score counts and evenly spaced score samples (``marks``) per group and chunk."""
    chunk_rows = ROWS_PER_SORT
    stride = math.ceil(ROWS_PER_RANGE / SPLIT_POINTS_PER_RANGE)

    def sort_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in rechunk_batches(batches, chunk_rows):
            groups = chunk.group_by(list(by), use_threads=False).aggregate(
                [("score", "list"), ("kind", "list")]
            )
            output_cols = {"finite": [], "marks": [], "run": []}
            for group_lists in zip(groups["score_list"], groups["kind_list"]):
                scores, labels = (
                    list_scalar.values.to_numpy() for list_scalar in group_lists
                )
                run = [_count_scores(scores[labels == label]) for label in (0, 1)]
                samples = np.concatenate(
                    [
                        distinct_scores[len(distinct_scores) % stride // 2 :: stride]
                        for distinct_scores, _ in run
                    ]
                )
                output_cols["finite"].append(bool(np.isfinite(scores).all()))
                output_cols["marks"].append(samples[np.isfinite(samples)])
                output_cols["run"].append(pickle.dumps(run))
            yield from pa.table(
                {name: groups[name] for name in by} | output_cols
            ).to_batches()

    label_expr = (
        "CASE WHEN label = 1 THEN 1Y WHEN label != 1 THEN 0Y ELSE -1Y END AS kind"
    )
    scores_df = rows.selectExpr(
        *by, "coalesce(double(prediction), double('NaN')) AS score", label_expr
    )
    return scores_df.mapInArrow(
        sort_batches,
        _build_keyed_schema(
            rows, by, "finite boolean, marks array<double>, run binary"
        ),
    )


def _build_keyed_schema(
    rows: DataFrame, by: Sequence[str], value_ddl: str
) -> StructType:
    return StructType(
        [*rows.select(*by).schema.toNullable(), *StructType.fromDDL(value_ddl)]
    )


def _split_runs_by_range(
    runs: DataFrame, by: Sequence[str], n_ranges: int
) -> DataFrame:
    """Split each run into one segment (``piece``) per ``range``.

    All runs in a group use the same boundaries, so equal scores fall in the same range.
    """

    def split_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (
            batch.slice(index, 1) for batch in batches for index in range(len(batch))
        ):
            boundaries, class_segments = row["cuts"][0].as_py() or [], []
            for scores, counts in pickle.loads(row["run"][0].as_py()):
                split_indices = scores.searchsorted(boundaries)
                class_segments.append(
                    zip(
                        np.split(scores, split_indices), np.split(counts, split_indices)
                    )
                )
            pieces = [pickle.dumps(piece) for piece in zip(*class_segments)]
            repeated_cols = {
                name: pa.repeat(row[name][0], len(pieces)) for name in (*by, "finite")
            }
            yield pa.record_batch(
                repeated_cols | {"range": np.arange(len(pieces)), "piece": pieces}
            )

    keyed_df = runs.withColumn("_group", F.struct(*by))
    if n_ranges == 1:
        with_boundaries_df = keyed_df.withColumn(
            "cuts", F.array().cast("array<double>")
        )
    else:
        probabilities = sql.literals(index / n_ranges for index in range(1, n_ranges))
        samples_df = keyed_df.selectExpr("_group", "explode(marks) AS mark")
        boundaries_df = checkpoint_df(
            summarize(
                samples_df,
                ["_group"],
                cuts=f"percentile_approx(mark, array({probabilities}))",
            )
        )
        with_boundaries_df = keyed_df.join(F.broadcast(boundaries_df), "_group", "left")
    schema = _build_keyed_schema(runs, by, "finite boolean, range bigint, piece binary")
    return with_boundaries_df.select(*by, "finite", "cuts", "run").mapInArrow(
        split_runs, schema
    )


def count_wins_within_ranges(
    rows: DataFrame, by: Sequence[str], group_rows: int, n_tasks: int | None = None
) -> DataFrame:
    """Compute ``positives``, ``negatives``, ``half_wins`` and ``finite`` per group and ascending score ``range``.

    Expects a few groups of about ``group_rows`` rows each. This estimate affects load balancing, not correctness.
    """

    def count_range_wins(pieces: pa.Table) -> pa.Table:
        negatives, positives = map(
            _merge_score_counts, zip(*map(pickle.loads, pieces["piece"].to_pylist()))
        )
        counts = {
            "positives": [positives[1].sum()],
            "negatives": [negatives[1].sum()],
            "half_wins": pa.array(
                [Decimal(_count_half_wins(negatives, positives))], pa.decimal128(38, 0)
            ),
            "finite": [all(pieces["finite"].to_pylist())],
        }
        return pa.table({name: pieces[name][:1] for name in key_cols} | counts)

    ship_package(rows.sparkSession)
    key_cols = [*by, "range"]
    pieces_df = _split_runs_by_range(
        checkpoint_df(_build_sorted_runs(rows, by)),
        by,
        math.ceil(group_rows / ROWS_PER_RANGE),
    )
    partitioned_df = pieces_df.repartition(
        n_tasks or get_shuffle_partitions(rows.sparkSession), *key_cols
    )
    counts_ddl = (
        "positives bigint, negatives bigint, half_wins decimal(38,0), finite boolean"
    )
    return partitioned_df.groupBy(*key_cols).applyInArrow(
        count_range_wins, _build_keyed_schema(pieces_df, key_cols, counts_ddl)
    )
