"""Distributed connected components, without collecting the graph to the driver.

Each task contracts the edges in its partition. Large-star and small-star steps (Kiveris et al.,
"Connected Components in MapReduce and Beyond") then merge components across partitions in a
logarithmic number of iterations.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.workspace import materialize, ship_package

EDGE_SCHEMA = "node bigint, root bigint"


def connected_components(
    edges: DataFrame, links_per_task: int = 1_000_000
) -> DataFrame:
    """Map each ``node`` to ``root``, the smallest node in its component. Roots have no own row.

    ``edges`` has two non-null id columns. Edges may be in any order and may contain duplicates.
    """
    ship_package(edges.sparkSession)
    edges = materialize(edges.toDF("node", "root"))
    while True:
        n_partitions = edges.count() // links_per_task + 1
        edges = materialize(
            edges.repartition(n_partitions).mapInArrow(_contract_partition, EDGE_SCHEMA)
        )
        if _is_star_forest(edges):
            return edges
        edges = materialize(_small_star(_large_star(edges)))


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Emit one edge from each non-root node to the smallest node reachable in the partition."""
    endpoints = [
        np.stack([column.to_numpy() for column in batch.columns]) for batch in batches
    ]
    if not endpoints:
        return
    nodes, node_indices = np.unique(
        np.concatenate(endpoints, axis=1), return_inverse=True
    )
    roots = np.arange(len(nodes))
    edges = node_indices.reshape(2, -1)
    while edges.size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        edges = roots[edges]
        edges = edges[:, edges[0] != edges[1]]
    is_child = nodes[roots] != nodes
    yield pa.record_batch({"node": nodes[is_child], "root": nodes[roots[is_child]]})


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has at most one root and no root has a root of its own."""
    roles = edges.selectExpr(
        "stack(2, node, 1, 0, root, 0, 1) AS (id, has_root, is_root)"
    )
    role_counts = roles.groupBy("id").agg(
        (F.sum("has_root") + F.max("is_root")).alias("n")
    )
    return role_counts.filter("n > 1").count() == 0


def _min_root_per_node(edges: DataFrame, join_key: str) -> DataFrame:
    # Materialize because Spark cannot split skewed keys when joining directly to an aggregate.
    return materialize(
        edges.groupBy(F.col("node").alias(join_key)).agg(F.min("root").alias("lowest"))
    )


def _large_star(edges: DataFrame) -> DataFrame:
    joined = edges.join(_min_root_per_node(edges, "root"), "root", "left")
    return joined.select("node", F.coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    joined = edges.join(_min_root_per_node(edges, "node"), "node")
    return joined.selectExpr(
        "if(root = lowest, node, root) AS node", "lowest AS root"
    ).distinct()
