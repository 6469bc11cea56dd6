"""Distributed connected components for an edge list of any size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set

from morrowcast.llm.frames import map_arrow_partitions
from morrowcast.sources.scratch import ScratchSpace

MAX_EDGES_IN_MEMORY = 2_000_000


def union_roots(root: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the edges ``(left, right)`` into a copy of the union-find array ``root``.

    Returns the smallest index in each index's component.
    """
    root, left, right = root.copy(), root[left], root[right]
    while (left != right).any():
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while (root[root] != root).any():
            root = root[root]
        left, right = root[left], root[right]
    return root


def _to_star_edges(edges: list[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray]:
    """Replace ``edges`` with a direct edge from each node to the smallest node reachable through them."""
    endpoints = [column.to_numpy() for column in pa.Table.from_batches(edges).columns]
    nodes, node_indices = np.unique(np.concatenate(endpoints), return_inverse=True)
    root = union_roots(np.arange(len(nodes)), *node_indices.reshape(2, -1))
    has_parent = nodes[root] != nodes
    return nodes[has_parent], nodes[root[has_parent]]


def _contract_edges(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        buffered.append(batch)
        if sum(map(len, buffered)) >= MAX_EDGES_IN_MEMORY:
            yield _to_star_edges(buffered)
            # Carry over the last edge so that a node's edges stay connected when they span two chunks.
            buffered = [batch.slice(len(batch) - 1)]
    if buffered:
        yield _to_star_edges(buffered)


def connected_components(edges: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Label each ``node`` with its ``component``, the smallest reachable node. Those root nodes are omitted.

    ``edges`` must have two non-null long columns. Each iteration contracts the edges within every partition and then
    applies pointer jumping, so the number of iterations is logarithmic in the length of the longest chain. Edges are
    first contracted without a shuffle, which leaves a high-degree node with one edge per partition, and are then
    repartitioned by their larger endpoint. This distributes even a giant component across all tasks. Pointer jumping
    joins two materialized tables, so adaptive query execution can split its skewed keys.
    """
    edges = map_arrow_partitions(
        edges.toDF("a", "b").filter("a != b"), _contract_edges, "node long, parent long"
    )
    while True:
        star_edges = map_arrow_partitions(
            edges.repartition("node").sortWithinPartitions("node"),
            _contract_edges,
            "node long, parent long",
        )
        nodes = scratch.store(
            star_edges.groupBy("node").agg(collect_set("parent").alias("parents"))
        )
        grandparents = nodes.selectExpr(
            "node AS parent", "array_min(parents) AS grandparent"
        )
        parent_edges = nodes.selectExpr(
            "node", "size(parents) AS n_parents", "explode(parents) AS parent"
        )
        parent_edges = parent_edges.join(grandparents, "parent", "left")
        if parent_edges.filter("n_parents > 1 OR grandparent IS NOT NULL").isEmpty():
            return nodes.selectExpr("node", "parents[0] AS component")
        edges = parent_edges.selectExpr(
            "node", "coalesce(grandparent, parent) AS parent"
        )
