"""Connected components using union-find over size-bounded partitions of an edge list."""

import math

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, xxhash64

from waypost.llm.steps import store, store_with_count
from waypost.operators import limits
from waypost.operators.graph import connected_components


def components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list of longs to its ``root``, the lowest node in its component.

    Edges are hash-partitioned into task-sized groups, and union-find reduces each partition to one tree per component.
    Trees from different partitions that share a node are merged by contracting the much smaller graph of their roots.
    """
    edges, num_edges = store_with_count(edges.toDF("one", "other"), "links")
    num_partitions = max(1, math.ceil(num_edges / limits.TASK_ROWS.of(edges)))
    grouped_edges = edges.groupBy(pmod(xxhash64("one", "other"), lit(num_partitions)))
    trees = store(
        grouped_edges.applyInArrow(_union_find, "node long, root long"), "trees"
    )
    if num_partitions == 1:
        return trees
    min_roots = store(
        trees.groupBy("node").agg(F.min("root").alias("leader")), "leaders"
    )
    root_edges = (
        trees.join(min_roots, "node")
        .filter("root != leader")
        .select("root", "leader")
        .distinct()
    )
    merged_roots = store(
        connected_components(root_edges).selectExpr("node AS leader", "component"),
        "joined-trees",
    )
    return store(
        min_roots.join(merged_roots, "leader", "left").selectExpr(
            "node", "nvl(component, leader) AS root"
        ),
        "roots",
    )


def _union_find(edges: pa.Table) -> pa.Table:
    parents: dict[int, int] = {}

    def find(node: int) -> int:
        while (parent := parents.setdefault(node, node)) != node:
            parents[node] = node = parents[parent]
        return node

    for src, dst in zip(edges["one"].to_pylist(), edges["other"].to_pylist()):
        low, high = sorted((find(src), find(dst)))
        parents[high] = low
    nodes = list(parents)
    return pa.table(
        {
            "node": pa.array(nodes, pa.int64()),
            "root": pa.array(map(find, nodes), pa.int64()),
        }
    )
