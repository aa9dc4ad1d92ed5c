"""Iterative graph algorithms. Each iteration is written to shared storage, so losing an executor costs at most one."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    inline,
    least,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
)

from waypost.operators import limits
from waypost.operators.skew import HotKeys, with_shuffle_hint
from waypost.sources.scratch import materialize_with_count, materialize_with_metric

MIN_EDGES_PER_PARTITION = 50_000


def symmetrize_edges(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return each edge in both directions, using a single scan."""
    both_directions = array(
        struct(src_col, dst_col),
        struct(col(dst_col).alias(src_col), col(src_col).alias(dst_col)),
    )
    return edges.select(
        inline(both_directions),
        *(name for name in edges.columns if name not in (src_col, dst_col)),
    )


@contextmanager
def kept_by_sender(
    edges: DataFrame, sender: str, hot: HotKeys, edge_count: int
) -> Iterator[DataFrame]:
    """Cache the edges partitioned by ``sender`` and ``_salt``, so joins on those keys shuffle only the other side.

    The edges are unpersisted when the context exits. Lost partitions are recomputed from their source tables.
    """
    partition_keys = [sender, "_salt"]
    partition_count = min(
        limits.SHUFFLE_PARTITIONS.of(edges), 1 + edge_count // MIN_EDGES_PER_PARTITION
    )
    cached_edges = (
        hot.salted(edges, sender)
        .repartition(partition_count, *partition_keys)
        .sortWithinPartitions(*partition_keys)
        .persist()
    )
    try:
        yield cached_edges
    finally:
        cached_edges.unpersist()


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of a two-column edge list with its ``component`` (minimum node id) and component ``size``.

    Each iteration labels every node with the lowest-hash node among itself and its neighbours, then contracts nodes
    with the same label into one. Hashing ensures that even a long chain shrinks by a constant factor per iteration.
    Isolated nodes can be passed as self-loops.
    """
    edges, edge_count = materialize_with_count(edges.toDF("one", "other"), "edges")
    label_history = []
    while edge_count or not label_history:
        symmetric_edges = symmetrize_edges(edges, "one", "other")
        min_hash_node = when(xxhash64("one") < xxhash64("other"), col("one")).otherwise(
            col("other")
        )
        labels, node_count = materialize_with_count(
            symmetric_edges.groupBy(col("one").alias("node")).agg(
                min_by(min_hash_node, xxhash64(min_hash_node)).alias("group")
            ),
            "groups",
        )
        label_history.append((labels, node_count))
        contracted = _contract_edges(
            edges, labels, HotKeys.find(symmetric_edges, "one", 2 * edge_count)
        )
        edges, edge_count = materialize_with_count(contracted, "edges")

    roots, _ = label_history.pop()
    for labels, node_count in reversed(label_history):
        parents = with_shuffle_hint(roots.toDF("group", "root"))
        joined = HotKeys.find(labels, "group", node_count).join(
            labels, parents, "group", "left"
        )
        roots = joined.select("node", coalesce("root", "group").alias("group"))
    roots, node_count = materialize_with_count(roots, "roots")
    components = roots.groupBy("group").agg(
        F.min("node").alias("component"), count("*").alias("size")
    )
    return (
        HotKeys.find(roots, "group", node_count)
        .join(roots, with_shuffle_hint(components), "group")
        .drop("group")
    )


def _contract_edges(edges: DataFrame, labels: DataFrame, hot: HotKeys) -> DataFrame:
    for endpoint in ("one", "other"):
        edges = hot.join(
            edges,
            with_shuffle_hint(labels.toDF(endpoint, f"{endpoint}_group")),
            endpoint,
        )
    label_columns = ("one_group", "other_group")
    cross_group_edges = edges.filter(col("one_group") != col("other_group"))
    return cross_group_edges.select(
        least(*label_columns).alias("one"), greatest(*label_columns).alias("other")
    ).distinct()


def page_rank(edges: DataFrame, damping: float, iterations: int) -> DataFrame:
    """Compute PageRank, returning ``node``, ``score``, ``in_degree`` and ``out_degree``.

    Expects distinct directed edges without self-loops. Dangling nodes distribute their score uniformly. The uniform
    term is the same for all nodes, so it is tracked as a scalar, derived from the score not propagated along edges.
    """
    edges, edge_count = materialize_with_count(edges.toDF("source", "node"), "edges")
    endpoints = edges.selectExpr(
        "inline(array(struct(source AS node, true AS outgoing), struct(node, false AS outgoing)))"
    )
    nodes, node_count = materialize_with_count(
        endpoints.groupBy("node").agg(
            count_if(~col("outgoing")).alias("in_degree"),
            count_if("outgoing").alias("out_degree"),
        ),
        "nodes",
    )
    hot = HotKeys.find(edges, "source", edge_count)
    weighted_edges = hot.join(
        edges,
        with_shuffle_hint(nodes.selectExpr("node AS source", "out_degree")),
        "source",
    ).select("source", "node", (damping / col("out_degree")).alias("weight"))
    with kept_by_sender(weighted_edges, "source", hot, edge_count) as cached_edges:
        incoming_scores, base_score = nodes.selectExpr(
            "node", "0D AS received"
        ), 1 / max(node_count, 1)
        for _ in range(iterations if node_count else 0):
            source_scores = with_shuffle_hint(
                hot.replicated(
                    incoming_scores.withColumnRenamed("node", "source"), "source"
                )
            )
            contribution = col("weight") * (coalesce("received", lit(0.0)) + base_score)
            totals = (
                cached_edges.join(source_scores, ["source", "_salt"], "left")
                .groupBy("node")
                .agg(F.sum(contribution).alias("received"))
            )
            incoming_scores, propagated_score = materialize_with_metric(
                totals, "scores", F.sum("received")
            )
            base_score = (1 - propagated_score) / node_count
    score = coalesce("received", lit(0.0)) + base_score
    scored_nodes = nodes.join(with_shuffle_hint(incoming_scores), "node", "left")
    return scored_nodes.select("node", score.alias("score"), "in_degree", "out_degree")
