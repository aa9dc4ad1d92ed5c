"""Prefix, positional and length filtering for exact set similarity joins (Xiao, Wang, Lin and Yu, 2008).

Shingles are ordered by ascending frequency. The overlap of two sets is at most the number of shingles from their first
shared one onwards, which bounds the size of a matching set. Near-duplicates just below the threshold differ in their
rare shingles, so their first shared shingle falls outside the prefix and the pair is pruned.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    floor,
    log,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from waypost.llm.steps import store
from waypost.operators.skew import join_in_blocks


def pairs_across_groups(nodes: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the candidate pairs (``node``, ``other``) that share a ``cluster`` but have a different ``root``.

    ``nodes`` also needs ``shingles`` and ``largest``, the root of the cluster's largest group. That group does not need
    to be on the probe side of the join.
    """
    prefixes = _prefix_tokens(nodes, threshold)
    other = struct("node", "root", "inside", "size", "partner_size").alias("other")
    prefix_index = prefixes.select(
        "token", _size_bucket(col("size")).alias("size_class"), other
    )
    size_buckets = sequence(
        _size_bucket(col("size") * float(threshold)), _size_bucket(col("partner_size"))
    )
    probes = prefixes.filter("NOT inside").withColumn(
        "size_class", explode(size_buckets)
    )
    pairs = (
        join_in_blocks(
            probes, prefix_index, ["token", "size_class"], spread_by=["other"]
        )
        .filter("other.inside OR root < other.root")
        .filter("size <= other.partner_size AND other.size <= partner_size")
    )
    return store(pairs.selectExpr("node", "other.node AS other").distinct(), "pairs")


def _prefix_tokens(nodes: DataFrame, threshold: Fraction) -> DataFrame:
    """Return each node's prefix tokens, with the maximum ``partner_size`` if that ``token`` is the first one shared."""
    in_largest = (col("root") == col("largest")).alias("inside")
    size = F.size("shingles").cast("long").alias("size")
    postings = (
        store(
            nodes.select("node", "cluster", "root", in_largest, size, "shingles"),
            "unsettled",
        )
        .withColumn("shingle", explode("shingles"))
        .select(
            "node",
            "root",
            "inside",
            "size",
            xxhash64("cluster", "shingle").alias("token"),
        )
    )
    shared_counts = postings.groupBy("token").agg(
        when(F.min("root") < F.max("root"), count("*")).alias("holders")
    )

    max_overlap = (
        row_number()
        .over(Window.partitionBy("node").orderBy(desc("holders"), "token"))
        .cast("long")
    )
    max_partner_size = max_overlap * (
        threshold.denominator + threshold.numerator
    ) / threshold.numerator - col("size")
    return store(
        postings.join(store(shared_counts.dropna(), "crossing"), "token")
        .withColumn("partner_size", floor(max_partner_size))
        .filter(
            col("partner_size") * threshold.denominator
            >= col("size") * threshold.numerator
        )
        .drop("holders"),
        "prefixes",
    )


def _size_bucket(size: Column) -> Column:
    """Map a size to a log-scale bucket about 2% wide, used as a join key to prune pairs with incompatible sizes."""
    return floor(50 * log(size))
