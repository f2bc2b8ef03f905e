"""Distributed connected components for graphs whose edges do not fit on one machine.

Two steps alternate until every component is a star rooted at its smallest node. Each task contracts its local
edges into stars; then every edge is redirected from its parent to that parent's smallest parent. These are the
small-star and large-star steps of Kiveris et al. (2014), with small-star extended to all edges local to a task.
Edges are partitioned by their larger endpoint, so even very large components stay distributed across tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.arrays import rebatch_by_key
from riskloom.operators.skew import salted_join
from riskloom.session import materialize

EDGE_DDL = "node bigint, parent bigint"

_EDGES_PER_BATCH = 2**20


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return each ``node`` with the smallest node in its component as ``parent``. Root nodes have no row.

    ``edges_df`` holds undirected edges in the same two columns, without nulls. Every step is materialized to
    shared storage, so at most one step is recomputed if an executor is lost.
    """
    forest_df = materialize(edges_df)
    # Larger partitions contract more edges per iteration, so use only as many as parallelism and memory require.
    num_partitions = max(
        edges_df.sparkSession.sparkContext.defaultParallelism,
        math.ceil(forest_df.count() / _EDGES_PER_BATCH),
    )
    forest_df = _contract_edges(forest_df, num_partitions)
    while not _is_star_forest(forest_df):
        grandparents_df = (
            forest_df.groupBy("node")
            .agg(F.min("parent").alias("above"))
            .withColumnRenamed("node", "parent")
        )
        joined_df = salted_join(forest_df, grandparents_df, ["parent"], ["node"])
        forest_df = _contract_edges(
            joined_df.select("node", F.coalesce("above", "parent").alias("parent")),
            num_partitions,
        )
    return forest_df


def build_star_edges(src: np.ndarray, dst: np.ndarray) -> pa.RecordBatch:
    """Reduce edges ``(src[i], dst[i])`` to one edge per non-root node, pointing to its component's smallest node."""
    nodes, endpoints = np.unique(np.stack([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparent := root[root], root):
            root = grandparent
        endpoints = root[endpoints]
    is_child = root != np.arange(len(nodes))
    return pa.record_batch({"node": nodes[is_child], "parent": nodes[root[is_child]]})


def _contract_edges(edges_df: DataFrame, num_partitions: int) -> DataFrame:
    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table in rebatch_by_key(batches, "node", _EDGES_PER_BATCH):
            yield build_star_edges(table["node"].to_numpy(), table["parent"].to_numpy())

    partitioned_df = (
        edges_df.repartition("node")
        .coalesce(num_partitions)
        .sortWithinPartitions("node")
    )
    return materialize(partitioned_df.mapInArrow(contract_partition, EDGE_DDL))


def _is_star_forest(forest_df: DataFrame) -> bool:
    """Check that no node has multiple parents, or both a parent and children."""
    endpoints_df = forest_df.selectExpr(
        "stack(2, node, 1, 0, parent, 0, 1) as (id, parents, has_children)"
    )
    return (
        endpoints_df.groupBy("id")
        .agg(F.expr("sum(parents) + max(has_children) as ties"))
        .filter("ties > 1")
        .count()
        == 0
    )
