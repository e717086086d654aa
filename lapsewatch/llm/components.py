"""Compute connected components using task-local union-find and iterative graph contraction."""

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.llm.frames import salted_join
from lapsewatch.llm.words import mix64
from lapsewatch.sources.storage import checkpoint

EDGES_PER_TASK = 500_000


def union_find(left: np.ndarray, right: np.ndarray, num_nodes: int) -> np.ndarray:
    """Return the smallest node index in each node's connected component."""
    parents = np.arange(num_nodes)
    while not np.array_equal(
        left_roots := parents[left], right_roots := parents[right]
    ):
        np.minimum.at(
            parents,
            np.maximum(left_roots, right_roots),
            np.minimum(left_roots, right_roots),
        )
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
    return parents


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each ``node`` in the (``left``, ``right``) edges to ``group``, the representative node of its component.

    Each level ranks the nodes randomly and colocates each node's edges to lower-ranked nodes. The lowest-ranked node
    reachable within a task becomes the root. This removes a roughly constant fraction of nodes, so even a path graph
    needs only O(log n) levels. Range partitioning by edge instead of by node spreads high-degree nodes across tasks.
    """
    edges = checkpoint(edges.select("left", "right"))
    levels = []
    while num_edges := edges.count():
        level = checkpoint(
            _contract_edges(edges, len(levels), math.ceil(num_edges / edges_per_task))
        )
        levels.append(level.drop("others"))
        edges = level.select(
            F.explode("others").alias("left"), F.col("group").alias("right")
        )
    if not levels:
        return edges.toDF("node", "group")
    return reduce(
        lambda acc, components: merge_components(components, acc), reversed(levels)
    )


def merge_components(components: DataFrame, group_mapping: DataFrame) -> DataFrame:
    """Relabel (``node``, ``group``) rows using ``group_mapping``, whose ``node`` column holds the old group IDs."""
    renamed = group_mapping.select(
        F.col("node").alias("group"), F.col("group").alias("merged")
    )
    joined = salted_join(components, renamed, "group", "node", "left")
    return joined.select("node", F.coalesce("merged", "group").alias("group"))


def _contract_edges(edges: DataFrame, level: int, num_partitions: int) -> DataFrame:
    """Return each ``node`` with its smallest task-local root as ``group`` and its remaining roots as ``others``."""

    def hash_nodes(nodes: np.ndarray) -> np.ndarray:
        return mix64(mix64(nodes.view(np.uint64)) + np.uint64(level))

    def find_local_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            endpoints = np.concatenate([column.to_numpy() for column in batch.columns])
            _, first_indices, local_ids = np.unique(
                hash_nodes(endpoints), return_index=True, return_inverse=True
            )
            nodes = endpoints[first_indices]
            roots = union_find(*np.split(local_ids, 2), len(first_indices))
            yield pa.record_batch(
                {
                    "node": nodes,
                    "root": nodes[roots],
                    "alone": np.bincount(roots)[roots] == 1,
                }
            )

    schema = "node long, root long, alone boolean"
    forest = (
        edges.mapInArrow(find_local_roots, schema)
        .filter("node != root OR alone")
        .drop("alone")
    )
    partitioned = forest.repartitionByRange(
        num_partitions, "node", "root"
    ).sortWithinPartitions("node", "root")
    local_roots = partitioned.mapInArrow(find_local_roots, schema)
    roots = local_roots.groupBy("node").agg(
        F.min("root").alias("group"), F.collect_set("root").alias("roots")
    )
    return roots.select(
        "node", "group", F.array_remove("roots", F.col("group")).alias("others")
    )
