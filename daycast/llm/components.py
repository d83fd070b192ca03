"""Compute connected components using distributed union-find with bounded task sizes.

Each task builds a forest from its partition of the edges. A node that appears in multiple tasks creates edges between
its local roots, and this smaller edge set is resolved recursively. No task needs to hold an entire component.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    collect_set,
    explode,
    lit,
    min_by,
    pmod,
    xxhash64,
)

from daycast.llm.arrays import mix64
from daycast.session import materialize

EDGES_PER_TASK = 1_000_000


def connected_components(
    edges_df: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return ``node, component`` for each node in the ``left, right`` edges. A component's ID is its minimum node."""
    num_tasks = edges_df.sparkSession.sparkContext.defaultParallelism
    roots_df = materialize(
        _find_roots(
            materialize(edges_df), links_per_task, least_tasks=num_tasks, level=0
        )
    )
    labels_df = materialize(
        roots_df.groupBy("root").agg(F.min("node").alias("component"))
    )
    return roots_df.join(labels_df, "root").select("node", "component")


def union_find(num_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Map each node from 0 to ``num_nodes - 1`` to the minimum node in its connected component."""
    parent = np.arange(num_nodes)
    while (unmerged := left != right).any():
        left, right = left[unmerged], right[unmerged]
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        left, right = parent[left], parent[right]
    return parent


def _find_roots(
    edges_df: DataFrame, links_per_task: int, least_tasks: int, level: int
) -> DataFrame:
    """Return ``node, root`` for each node in ``edges_df``, with one root per component."""

    def build_forest(edges: pa.Table) -> pa.Table:
        endpoints = np.concatenate(
            [edges["left"].to_numpy(), edges["right"].to_numpy()]
        )
        # Minimum IDs resolve star graphs in one pass. Later levels use random priorities so that long chains don't
        # need one recursion level per edge.
        priorities = (
            mix64(endpoints.view(np.uint64) + np.uint64(level)).view(np.int64)
            if level
            else endpoints
        )
        node_priorities, indices, inverse = np.unique(
            priorities, return_index=True, return_inverse=True
        )
        root = union_find(len(indices), *np.split(inverse, 2))
        return pa.table(
            {
                "node": endpoints[indices],
                "root": endpoints[indices][root],
                "priority": node_priorities[root],
            }
        )

    num_tasks = max(least_tasks, math.ceil(edges_df.count() / links_per_task))
    bucket = pmod(xxhash64("left", "right"), lit(num_tasks))
    forest_df = edges_df.groupBy(bucket).applyInArrow(
        build_forest, "node long, root long, priority long"
    )
    if num_tasks == 1:
        return forest_df.select("node", "root")

    # A node has at most one root per task.
    local_roots_df = materialize(
        forest_df.groupBy("node").agg(
            min_by("root", "priority").alias("left"), collect_set("root").alias("roots")
        )
    )
    root_edges_df = (
        local_roots_df.select("left", explode("roots").alias("right"))
        .filter("left != right")
        .distinct()
    )
    roots_df = _find_roots(
        materialize(root_edges_df), links_per_task, 1, level + 1
    ).withColumnRenamed("node", "left")
    return local_roots_df.join(roots_df, "left", "left").select(
        "node", coalesce("root", "left").alias("root")
    )
