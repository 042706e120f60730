"""Distributed connected components, used to cluster near-duplicates.

Links (edges) have ``node`` and ``parent`` columns. Each task contracts its partition into stars
rooted at their minimum node ids. Between rounds, pointer jumping moves each node to its
grandparent, and the links are repartitioned by node. A high-degree node only appears as a parent,
so its links stay distributed across tasks, which avoids skew.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierwise.llm.batches import Batches
from tierwise.llm.frames import checkpoint_and_clean_shuffles

LINKS_SCHEMA = "node bigint, parent bigint"


def connected_components(links: DataFrame, links_per_task: int = 2**20) -> DataFrame:
    """Link each non-root node to its component's minimum node. Links with nulls are ignored."""
    links = checkpoint_and_clean_shuffles(
        links.select("node", "parent").filter("node != parent")
    )
    num_partitions = max(1, math.ceil(links.count() / links_per_task))
    forest = checkpoint_and_clean_shuffles(
        links.coalesce(num_partitions).mapInArrow(_contract_links, LINKS_SCHEMA)
    )
    while not _is_star_forest(forest):
        forest = checkpoint_and_clean_shuffles(
            _jump_pointers(forest)
            .repartition(num_partitions, "node")
            .mapInArrow(_contract_links, LINKS_SCHEMA)
        )
    return forest


def with_components(df: DataFrame, forest: DataFrame) -> DataFrame:
    """Join on ``id`` to add ``component_id`` and ``kept``, which is true for component roots."""
    return (
        df.join(forest.withColumnRenamed("node", "id").hint("merge"), "id", "left")
        .withColumns(
            {"component_id": F.coalesce("parent", "id"), "kept": F.isnull("parent")}
        )
        .drop("parent")
    )


def label_components(num_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Label each node in ``range(num_nodes)`` with the minimum node of its component."""
    roots = np.arange(num_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        is_unmerged = roots[left] != roots[right]
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
    return roots


def make_link_batch(nodes: np.ndarray, parents: np.ndarray) -> pa.RecordBatch:
    """Build a record batch of links, dropping self-loops."""
    has_parent = nodes != parents
    return pa.record_batch({"node": nodes[has_parent], "parent": parents[has_parent]})


def _contract_links(batches: Batches) -> Batches:
    endpoints = [
        np.stack([batch["node"].to_numpy(), batch["parent"].to_numpy()])
        for batch in batches
    ]
    if endpoints:
        nodes, node_indices = np.unique(
            np.hstack(endpoints).ravel(), return_inverse=True
        )
        yield make_link_batch(
            nodes, nodes[label_components(len(nodes), *node_indices.reshape(2, -1))]
        )


def _jump_pointers(forest: DataFrame) -> DataFrame:
    grandparents = forest.groupBy(F.col("node").alias("parent")).agg(
        F.min("parent").alias("grandparent")
    )
    joined = forest.join(
        checkpoint_and_clean_shuffles(grandparents).hint("merge"), "parent", "left"
    )
    return joined.select("node", F.coalesce("grandparent", "parent").alias("parent"))


def _is_star_forest(forest: DataFrame) -> bool:
    """Return True if no node has multiple parents, or both a parent and a child."""
    endpoints = forest.selectExpr(
        "stack(2, node, 1, 0, parent, 0, 1) AS (id, parents, has_child)"
    )
    node_counts = endpoints.groupBy("id").agg(
        F.expr("sum(parents) + max(has_child) AS ties")
    )
    return node_counts.filter("ties > 1").count() == 0
