"""Distributed connected components for graphs of any size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapfold.llm.frames import salted_join, stored
from gapfold.llm.workers import configure_executors

# Approximate number of edges a task buffers at a time.
MAX_IN_MEMORY_EDGES = 1_000_000

_EDGE_SCHEMA = "node bigint, parent bigint"


def merge_roots(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return ``roots``, the smallest node reachable from each node, updated for new edges from ``src`` to ``dst``."""
    while (unmerged := roots[src] != roots[dst]).any():
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
        roots = roots.copy()
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots


def _to_star_edges(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    endpoints = np.concatenate(
        [column.to_numpy() for column in pa.Table.from_batches(batches).columns]
    )
    nodes, node_indices = np.unique(endpoints, return_inverse=True)
    parents = nodes[merge_roots(np.arange(len(nodes)), *node_indices.reshape(2, -1))]
    return pa.record_batch(
        {"node": nodes[parents != nodes], "parent": parents[parents != nodes]}
    )


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace a partition's edges with an edge from each node to the smallest node in its local component."""
    buffer, n_buffered = [], 0
    for batch in batches:
        buffer.append(batch)
        n_buffered += len(batch)
        if n_buffered >= MAX_IN_MEMORY_EDGES:
            yield _to_star_edges(buffer)
            buffer, n_buffered = [], 0
    if n_buffered:
        yield _to_star_edges(buffer)


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node is either a parent or the child of exactly one parent, but not both."""
    roles = edges.select(
        F.posexplode(F.array("parent", "node")).alias("is_child", "id")
    )
    role_counts = roles.groupBy("id").agg(
        F.expr("sum(is_child) + max(1 - is_child)").alias("n_roles")
    )
    return role_counts.filter("n_roles > 1").count() == 0


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node in its connected component.

    ``edges`` must have two bigint columns without nulls; direction, duplicates and self-loops are ignored. Each
    partition is first contracted locally. Every later iteration links each node to its grandparent (pointer jumping),
    so long chains shrink geometrically, then repartitions by child node and contracts again. The children of a node
    never need to be in the same partition.
    """
    configure_executors(edges.sparkSession)
    edges = stored(edges.mapInArrow(_contract_edges, _EDGE_SCHEMA))
    while not _is_star_forest(edges):
        grandparents = (
            edges.groupBy("node").agg(F.min("parent")).toDF("parent", "grandparent")
        )
        joined = salted_join(edges, grandparents, ["parent"], "left", spread_by="node")
        contracted = joined.select(
            "node", F.coalesce("grandparent", "parent").alias("parent")
        ).mapInArrow(_contract_edges, _EDGE_SCHEMA)
        edges = stored(
            contracted.repartition("node").mapInArrow(_contract_edges, _EDGE_SCHEMA)
        )
    return edges.toDF("node", "root")
