"""Histogram-based boosting for large tables, building ``GBTClassifier`` trees from blocks of pre-binned rows.

Each tree level takes one aggregation over the cached blocks. Only the smaller child of each split is aggregated; its
sibling's histogram is obtained by subtraction from the parent. Multiple models can share the blocks and every pass over
them. The driver receives only per-node, per-bin sums and sends back only trees. The result is a standard MLlib model.
"""

from __future__ import annotations

import json
import math
import pickle
from collections.abc import Iterator, Mapping, Sequence
from typing import TYPE_CHECKING, Self

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, TaskContext
from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import DataFrame, Row, SparkSession

from gapfold.errors import DataError
from gapfold.models.boosting import ROUNDS_PER_BLOCK
from gapfold.models.classifiers import with_input_array
from gapfold.models.histograms import (
    NO_SPLIT,
    NODE_DTYPE,
    BinnedBlock,
    TreeLevel,
    compute_node_values,
    compute_bin_thresholds,
)
from gapfold.runtime import (
    release_checkpoint,
    releasing_tables,
    run_concurrently,
    new_temp_dir,
)
from gapfold.sources import files
from gapfold.workers import ship_package

if TYPE_CHECKING:
    from gapfold.models.trees import TreeSettings

ROWS_PER_BLOCK = 1 << 17
ROWS_PER_TASK = 1 << 19

# As in MLlib, bin thresholds are estimated from a sample of this many rows, or max_bins squared if that is larger.
MIN_ROWS_FOR_BOUNDS = 10_000

# Maximum treeReduce fan-in: with more tasks than this, partial sums are merged on the executors first.
MAX_MERGED_AT_ONCE = 32

# Variance reductions below this threshold are floating-point noise.
_MIN_GAIN = np.finfo(float).eps

_NODE_DATA_SQL = """
    int(tree) AS treeID,
    struct(
        int(id) AS id, prediction, double('NaN') AS impurity, array(weight, pull, double('NaN')) AS impurityStats,
        bigint(n_rows) AS rawCount, IF(left = id, -1, gain) AS gain, int(IF(left = id, -1, left)) AS leftChild,
        int(IF(left = id, -1, left + 1)) AS rightChild,
        struct(
            int(IF(left = id, -1, place)) AS featureIndex,
            IF(left = id, array(), array(threshold)) AS leftCategoriesOrThreshold, -1 AS numCategories
        ) AS split
    ) AS nodeData
"""


def _bounds(rows: DataFrame, n_rows: int, max_bins: int, seed: int) -> list[np.ndarray]:
    """Return the ascending upper bounds of every bin except the last, for each feature in ``inputs``.

    Uses the ``draw`` column when present: unlike ``sample``, a filter on it runs before the inputs are computed.
    """

    def compute_feature_bounds(group: pa.Table) -> pa.Table:
        bounds = compute_bin_thresholds(
            group["value"].to_numpy(), group["weight"].to_numpy(), min(max_bins, n_rows)
        )
        return pa.table(
            {
                "place": group["place"][:1],
                "bounds": pa.array([bounds], pa.list_(pa.float64())),
            }
        )

    fraction = min(1.0, max(MIN_ROWS_FOR_BOUNDS, max_bins**2) / n_rows)
    sample_df = (
        rows.filter(rows["draw"] < fraction)
        if "draw" in rows.columns
        else rows.sample(fraction, seed)
    )
    values_df = sample_df.selectExpr("weight", "posexplode(inputs) AS (place, value)")
    bounds_df = values_df.groupBy("place").applyInArrow(
        compute_feature_bounds, "place int, bounds array<double>"
    )
    return [np.array(row.bounds, float) for row in sorted(bounds_df.collect())]


def _blocks(
    rows: DataFrame, bounds: Sequence[np.ndarray], n_tasks: int
) -> RDD[BinnedBlock]:
    """Bin rows map-side and repartition them evenly in chunks. The shuffle keeps the input plan out of later passes."""
    n_bins = [len(thresholds) + 1 for thresholds in bounds]
    rows_per_block = ROWS_PER_BLOCK
    bin_dtype = np.min_scalar_type(max(n_bins) - 1)

    def bin_batch(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        inputs = batch["inputs"].flatten().to_numpy().reshape(len(batch), len(bounds))
        labels, weights = (
            batch[name].to_numpy(zero_copy_only=False) for name in ("label", "weight")
        )
        if not (
            np.isfinite(inputs).all()
            and np.isin(labels, (0, 1)).all()
            and np.isfinite(weights).all()
        ):
            raise DataError(
                "boosted trees need finite features and weights, and labels of 0 or 1"
            )
        if (weights < 0).any():
            raise DataError("row weights must not be negative")
        bins = np.array(
            [
                thresholds.searchsorted(values)
                for thresholds, values in zip(bounds, inputs.T)
            ],
            bin_dtype,
        )
        return bins, (2 * labels - 1).astype(np.int8), weights

    def serialize_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        slices = (
            batch.slice(start, rows_per_block)
            for batch in batches
            for start in range(0, len(batch), rows_per_block)
        )
        for chunk_idx, chunk in enumerate(slices):
            yield pa.record_batch(
                {
                    "source": [partition_id],
                    "number": [chunk_idx],
                    "part": [pickle.dumps(bin_batch(chunk))],
                }
            )

    def build_block(
        key: tuple[int, int], chunks: list[tuple[np.ndarray, ...]]
    ) -> BinnedBlock:
        bins, signs, weights = (
            np.concatenate(arrays, axis=-1) for arrays in zip(*chunks)
        )
        return BinnedBlock(
            key, n_bins, bins, signs, None if (weights == 1).all() else weights
        )

    def merge_chunks(partition: Iterator[Row]) -> Iterator[BinnedBlock]:
        chunks, n_buffered_rows = [], 0
        for partition_id, chunk_idx, payload in partition:
            chunks.append(pickle.loads(payload))
            n_buffered_rows += len(chunks[-1][1])
            if n_buffered_rows >= rows_per_block:
                yield build_block((partition_id, chunk_idx), chunks)
                chunks, n_buffered_rows = [], 0
        if chunks:
            yield build_block((partition_id, chunk_idx), chunks)

    chunks_df = rows.mapInArrow(
        serialize_chunks, "source bigint, number bigint, part binary"
    )
    repartitioned_df = chunks_df.repartitionById(
        n_tasks, (chunks_df["source"] + chunks_df["number"]).cast("int")
    )
    return repartitioned_df.sortWithinPartitions("source", "number").rdd.mapPartitions(
        merge_chunks
    )


def _leaves(first: int, sums: np.ndarray) -> np.ndarray:
    leaves = np.zeros(len(sums), NODE_DTYPE)
    leaves["left"], leaves["cut"], leaves["sums"] = (
        first + np.arange(len(sums)),
        NO_SPLIT,
        sums,
    )
    return leaves


class _Tree:
    """A regression tree grown level by level until ``wanted``, the nodes that need histograms, is empty."""

    def __init__(self, settings: TreeSettings, seed: Sequence[int]):
        self.nodes = _leaves(0, np.zeros((1, 3)))
        self.depth = 0
        self.wanted = np.array([0])
        self._settings = settings
        self._seed = seed
        self._draws = np.random.default_rng(seed)
        self._siblings = self._parents = None

    @property
    def level(self) -> TreeLevel:
        return TreeLevel(
            self.nodes, self.wanted, self._settings.row_fraction, self._seed
        )

    def _gains(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the residual variance reduction per node, feature and bin, or 0 for splits the settings disallow."""
        allowed = (np.minimum(left[0], right[0]) >= self._settings.min_leaf_rows) & (
            np.minimum(left[1], right[1]) > 0
        )
        _, n_nodes, n_features, _ = left.shape
        if self._settings.feature_fraction < 1:
            feature_ranks = self._draws.permuted(
                np.tile(np.arange(n_features), (n_nodes, 1)), axis=1
            )
            allowed &= (
                feature_ranks < math.ceil(self._settings.feature_fraction * n_features)
            )[..., None]
        with np.errstate(divide="ignore", invalid="ignore"):
            scaled_mean_diff = (left[2] / left[1] - right[2] / right[1]) / (
                left[1] + right[1]
            )
            return np.where(
                allowed, scaled_mean_diff * scaled_mean_diff * left[1] * right[1], 0
            )

    def split(self, sums: np.ndarray) -> None:
        """Split the ``wanted`` nodes and their siblings, given the histograms ``sums`` of the ``wanted`` nodes."""
        node_ids = self.wanted
        if self.depth:
            sibling_sums = self._parents - sums
            node_ids = np.append(node_ids, self._siblings)
            sums = np.hstack([sums, sibling_sums * (sibling_sums[0] > 0)])
        else:
            self.nodes["sums"] = sums[:, 0, 0].sum(axis=1)
        left = sums.cumsum(axis=3)
        right = left[..., -1:] - left
        gains = self._gains(left, right).reshape(len(node_ids), -1)
        splittable = np.flatnonzero(gains.max(axis=1) > _MIN_GAIN)
        best_splits = gains.argmax(axis=1)[splittable]
        split_features, split_bins = np.divmod(best_splits, sums.shape[3])
        child_sums = np.stack(
            [
                side[:, splittable, split_features, split_bins].T
                for side in (left, right)
            ],
            axis=1,
        )
        left_ids = len(self.nodes) + 2 * np.arange(len(splittable))
        for name, values in {
            "place": split_features,
            "cut": split_bins,
            "left": left_ids,
            "gain": gains[splittable, best_splits],
        }.items():
            self.nodes[name][node_ids[splittable]] = values
        self.nodes = np.append(
            self.nodes, _leaves(len(self.nodes), child_sums.reshape(-1, 3))
        )
        self.depth += 1
        smaller_child = child_sums[:, :, 0].argmin(axis=1)
        self.wanted, self._siblings, self._parents = (
            left_ids + smaller_child,
            left_ids + 1 - smaller_child,
            sums[:, splittable],
        )
        if self.depth == self._settings.depth:
            self.wanted = self.wanted[:0]


def _build_metadata_json(kind: str, **details: int) -> str:
    base_fields = {
        "class": f"org.apache.spark.ml.{kind}",
        "uid": "boosted_trees",
        "timestamp": 0,
        "sparkVersion": "4.1.0",
    }
    return json.dumps(
        base_fields
        | {"paramMap": {"impurity": "variance"}, "defaultParamMap": {}}
        | details
    )


@releasing_tables()
def _build_gbt_model(
    spark: SparkSession,
    trees: Sequence[np.ndarray],
    weights: Sequence[float],
    bounds: Sequence[np.ndarray],
) -> GBTClassificationModel:
    """Write the trees in MLlib's model format, without impurities, and load them; trees have no public constructor."""
    nodes = np.concatenate(trees)
    model_dir = new_temp_dir(spark)
    columns = {name: nodes[name] for name in ("place", "left", "gain")}
    columns |= dict(zip(("n_rows", "weight", "pull"), nodes["sums"].T)) | {
        "tree": np.repeat(np.arange(len(trees)), [len(tree) for tree in trees]),
        "id": np.concatenate([np.arange(len(tree)) for tree in trees]),
        "prediction": compute_node_values(nodes),
        "threshold": [
            0.0 if bin_idx == NO_SPLIT else bounds[feature_idx][bin_idx]
            for feature_idx, bin_idx in nodes[["place", "cut"]].tolist()
        ],
    }
    nodes_df = spark.createDataFrame(pa.table(columns)).selectExpr(
        f"inline(array(struct({_NODE_DATA_SQL})))"
    )
    trees_metadata = {
        "treeID": pa.array(range(len(trees)), pa.int32()),
        "metadata": [_build_metadata_json("regression.DecisionTreeRegressionModel")]
        * len(trees),
        "weights": weights,
    }
    metadata = _build_metadata_json(
        "classification.GBTClassificationModel",
        numFeatures=len(bounds),
        numTrees=len(trees),
    )
    run_concurrently(
        spark,
        lambda: nodes_df.coalesce(1).write.parquet(f"{model_dir}/data"),
        lambda: spark.createDataFrame(pa.table(trees_metadata))
        .coalesce(1)
        .write.parquet(f"{model_dir}/treesMetadata"),
        lambda: files.create_file(
            spark, f"{model_dir}/metadata/part-00000", metadata.encode()
        ),
    )
    return GBTClassificationModel.load(model_dir)


def _merge_sums(
    first: Mapping[int, np.ndarray], second: Mapping[int, np.ndarray]
) -> dict[int, np.ndarray]:
    return {model: sums + second[model] for model, sums in first.items()}


class BinnedBoosting:
    """Train one model per entry in ``settings`` on the same ``n_rows`` rows. All entries must share ``max_bins``.

    ``train_df`` must have ``features``, ``label`` and ``weight``. An optional uniform random ``draw`` column selects
    the sample for the bin thresholds. If ``feature_indices`` is given, each model uses only its own feature subset.
    Use as a context manager so that the cached blocks are released on exit.
    """

    def __init__(
        self,
        train_df: DataFrame,
        n_rows: int,
        settings: Sequence[TreeSettings],
        seed: int,
        feature_indices: Sequence[Sequence[int]] | None = None,
    ):
        self.spark = train_df.sparkSession
        self._settings = settings
        self._seed = seed
        ship_package(self.spark)
        columns = [
            "_inputs AS inputs",
            "double(label) AS label",
            "double(weight) AS weight",
        ]
        input_df = with_input_array(train_df).selectExpr(
            *columns, *{"draw"}.intersection(train_df.columns)
        )
        (max_bins,) = {config.max_bins for config in settings}
        self._bounds = _bounds(input_df, n_rows, max_bins, seed)
        self._places = feature_indices or [range(len(self._bounds))] * len(settings)
        self._blocks = _blocks(
            input_df.drop("draw"), self._bounds, math.ceil(n_rows / ROWS_PER_TASK)
        )
        self._merge_depth = max(
            1, math.ceil(math.log(self._blocks.getNumPartitions(), MAX_MERGED_AT_ONCE))
        )
        self._trees: list[list[np.ndarray]] = [[] for _ in settings]
        self._n_rounds = 0
        self._cached = []
        self._checkpoints = []

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_exc_info: object) -> None:
        self._release(n_kept=0)

    def _release(self, n_kept: int) -> None:
        while len(self._cached) > n_kept:
            self._cached.pop(0).unpersist()
        while len(self._checkpoints) > n_kept:
            release_checkpoint(self.spark, self._checkpoints.pop(0))

    def _weight(self, model: int, round_idx: int) -> float:
        return float(self._settings[model].learning_rate) if round_idx else 1.0

    def _measure(self, levels: Mapping[int, TreeLevel]) -> dict[int, np.ndarray]:
        feature_indices = self._places
        histograms = self._blocks.map(
            lambda block: {
                model: block.narrowed(feature_indices[model]).histograms(model, level)
                for model, level in levels.items()
            }
        )
        return histograms.treeReduce(_merge_sums, self._merge_depth)

    def _add_round(self, models: Sequence[int]) -> None:
        """Run one boosting round. Its first pass applies the previous round's trees and replaces the cached blocks."""
        self._cached.append(self._blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER))
        if self._n_rounds and self._n_rounds % ROUNDS_PER_BLOCK == 0:
            self._blocks.checkpoint()
            self._checkpoints.append(self._blocks)
        trees = {
            model: _Tree(
                self._settings[model], [self._seed % (1 << 64), self._n_rounds]
            )
            for model in models
        }
        while levels := {
            model: tree.level for model, tree in trees.items() if len(tree.wanted)
        }:
            for model, sums in self._measure(levels).items():
                trees[model].split(sums)
            self._release(n_kept=1)
        updates = {
            model: (
                tree.nodes,
                self._weight(model, self._n_rounds),
                self._places[model],
            )
            for model, tree in trees.items()
        }
        self._blocks = self._blocks.map(lambda block: block.with_trees(updates))
        for model, tree in trees.items():
            self._trees[model].append(tree.nodes)
        self._n_rounds += 1

    def grow_to(self, n_trees: int) -> None:
        """Grow every model to ``n_trees`` trees, capped at the ``n_trees`` in its own settings."""
        while models := [
            model
            for model, config in enumerate(self._settings)
            if self._n_rounds < min(n_trees, config.n_trees)
        ]:
            self._add_round(models)

    def model(self, number: int = 0, first: int = 0) -> GBTClassificationModel:
        """Build an MLlib model from the trees grown so far for model ``number``, starting at round ``first``."""
        trees = self._trees[number]
        weights = [
            self._weight(number, round_idx) for round_idx in range(first, len(trees))
        ]
        return _build_gbt_model(
            self.spark,
            trees[first:],
            weights,
            [self._bounds[idx] for idx in self._places[number]],
        )
