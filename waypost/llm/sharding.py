"""Sharding by balanced label propagation (Ugander and Backstrom, 2013), using only built-in Spark functions.

Linked items start evenly distributed. In each iteration, an item proposes a move to the shard with most of its
neighbours, and each shard accepts the highest-gain moves up to its capacity. Items without edges are then assigned,
largest first, by water-filling to balance the shards. Only aggregate loads are collected to the driver.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bool_or,
    col,
    desc,
    floor,
    get,
    lit,
    log,
    md5,
    octet_length,
    pmod,
    struct,
    unhex,
    when,
    xxhash64,
)

from waypost.llm.documents import text_or_empty, unwrap_rows, wrap_rows
from waypost.llm.steps import store, store_with_aggregate
from waypost.operators import limits
from waypost.operators.graph import symmetrize_edges

ROW_OVERHEAD_BYTES = 16

# During propagation, a shard may exceed an even share of the linked items by this fraction. Excess is reassigned later.
CAPACITY_SLACK = 0.1

# Propagation stops when two consecutive iterations together reduce the edge cut by less than this fraction.
MIN_IMPROVEMENT = 0.01

# Moves with equal gain are accepted in this many hash buckets, so no task has to rank a shard's moves individually.
REQUEST_BUCKETS = 1024


def shard_documents(docs: DataFrame, shards: int) -> DataFrame:
    """Add ``size``, ``shard`` and ``slot``, balancing shards by byte size and co-locating identical texts.

    ``size`` is the text's UTF-8 length plus ``ROW_OVERHEAD_BYTES``, and ``slot`` numbers each shard's rows from 0.
    Balance takes priority: a group of identical texts that exceeds its shard's capacity is split.

    Null text is treated as empty. Every row gets its own slot, even when ids are null or duplicated. Rows with the
    same id and text are treated as one item and share a shard. Empty input returns an empty result.
    """
    size = octet_length(text_or_empty()).cast("long") + ROW_OVERHEAD_BYTES
    item_id = xxhash64("doc_id", "text")
    digest = unhex(md5(text_or_empty()))
    metadata = docs.select(
        item_id.alias("id"), size.alias("size"), digest.alias("digest")
    )
    items = store(
        metadata.groupBy("id").agg(
            F.sum("size").alias("size"), F.min("digest").alias("digest")
        ),
        "items",
    )
    groups = items.groupBy("digest").agg(
        F.min("id").alias("other"), F.count("*").alias("copies")
    )
    edges = items.join(store(groups.filter("copies > 1"), "groups"), "digest").select(
        "id", "other"
    )

    assignments = store(
        assign_balanced_shards(items.select("id", "size"), edges, shards), "shards"
    )
    rows = wrap_rows(docs, id=item_id, size=size).join(assignments, "id")
    rows = _with_prefix_sum(rows, lit(1), "shard")
    return unwrap_rows(rows, size=col("size"), shard=col("shard"), slot=col("before"))


def assign_balanced_shards(
    items: DataFrame, edges: DataFrame, shards: int
) -> DataFrame:
    """Assign items to shards given a two-column edge list, and return each item's ``id`` and ``shard``.

    Items must have a unique ``id`` and a positive ``size``. Edges are undirected and deduplicated. Self-loops and edges
    to null or unknown ids are ignored.
    """
    if shards < 1:
        raise ValueError("shards must be positive")
    adjacency = symmetrize_edges(
        edges.toDF("id", "other").filter("id != other"), "id", "other"
    ).distinct()
    adjacency = store(
        adjacency.join(items.selectExpr("id AS other"), "other", "semi"), "ties"
    )
    items = items.select("id", "size").join(
        adjacency.selectExpr("id", "true AS linked").distinct(), "id", "left"
    )
    items, totals = store_with_aggregate(
        items, "items", array(F.sum("size"), F.sum(when(col("linked"), col("size"))))
    )
    target_load, avg_linked_load = ((total or 0) / shards for total in totals)

    initial_assignments = store(
        _fill_shards(items.filter("linked"), [0] * shards, tier=lit(0)), "placed"
    )
    assignments = _propagate_labels(
        initial_assignments,
        adjacency,
        shards,
        capacity=max(target_load, (1 + CAPACITY_SLACK) * avg_linked_load),
    )
    unassigned = items.filter("linked IS NULL").select("id", "size")
    loads = _compute_shard_loads(assignments, shards)
    if max(loads) > target_load:
        with_offsets = store(
            _with_prefix_sum(assignments, col("size"), "shard"), "stacked"
        )
        fits = col("before") + col("size") <= target_load
        assignments = with_offsets.filter(fits)
        unassigned = unassigned.union(with_offsets.filter(~fits).select("id", "size"))
        loads = _compute_shard_loads(assignments, shards)
    remaining_assignments = _fill_shards(
        unassigned, loads, tier=floor(log(4.0, "size"))
    )
    return assignments.select("id", "shard").union(
        remaining_assignments.select("id", "shard")
    )


def _propagate_labels(
    assignments: DataFrame, edges: DataFrame, shards: int, capacity: float
) -> DataFrame:
    """Run label propagation and return the assignments with the smallest edge cut across all iterations."""
    best_assignments, best_cuts = assignments, []
    while True:
        moves, cut_size = store_with_aggregate(
            _propose_moves(assignments, edges, downwards=len(best_cuts) % 2 == 0),
            "requests",
            F.sum("cut"),
        )
        if not cut_size:
            return assignments
        if not best_cuts or cut_size < best_cuts[-1]:
            best_assignments = assignments
        best_cuts.append(min([cut_size, *best_cuts[-1:]]))
        if len(best_cuts) > 2 and best_cuts[-1] > (1 - MIN_IMPROVEMENT) * best_cuts[-3]:
            return best_assignments
        assignments = store(
            _accept_moves(
                moves,
                [capacity - load for load in _compute_shard_loads(assignments, shards)],
            ),
            "placed",
        )


def _propose_moves(
    assignments: DataFrame, edges: DataFrame, downwards: bool
) -> DataFrame:
    """Return each item's ``cut`` edge count, the ``target`` shard that reduces it most, and that reduction (``gain``).

    Iterations alternate between moving towards lower and higher ids, so two neighbours cannot swap shards indefinitely.
    """
    is_eligible = (col("other") < col("id")) == downwards
    neighbour_counts = (
        edges.join(assignments.selectExpr("id AS other", "shard AS target"), "other")
        .groupBy("id", "target")
        .agg(F.count("*").alias("pull"), bool_or(is_eligible).alias("leads"))
    )
    is_cross_shard = col("target") != col("shard")
    best_move = F.max(
        when(
            is_cross_shard & col("leads"),
            struct("pull", xxhash64("id", "target"), "target"),
        )
    )
    return (
        neighbour_counts.join(assignments, "id")
        .groupBy("id", "size", "shard")
        .agg(
            F.sum(when(is_cross_shard, col("pull"))).alias("cut"),
            best_move["target"].alias("target"),
            (
                best_move["pull"]
                - F.sum(when(is_cross_shard, 0).otherwise(col("pull")))
            ).alias("gain"),
        )
    )


def _accept_moves(moves: DataFrame, free_capacity: Sequence[float]) -> DataFrame:
    """Apply the proposed moves in descending order of gain, up to each target shard's ``free_capacity``."""
    moves = moves.withColumn("lot", pmod(xxhash64("id"), lit(REQUEST_BUCKETS)))
    quota = lit(free_capacity)[col("target")]
    gain_window = Window.partitionBy("target").orderBy(desc("gain"), "lot")
    decisions = (
        moves.filter("gain > 0")
        .groupBy("target", "gain", "lot")
        .agg(F.sum("size").alias("bytes"))
        .filter(col("bytes") <= quota)
        .withColumn("granted", F.sum("bytes").over(gain_window) <= quota)
    )
    shard = when(col("granted"), col("target")).otherwise(col("shard"))
    return moves.join(decisions, ["target", "gain", "lot"], "left").select(
        "id", "size", shard.alias("shard")
    )


def _fill_shards(items: DataFrame, loads: Sequence[int], tier: Column) -> DataFrame:
    """Assign items to shards by water-filling on top of the existing ``loads``, one tier at a time, highest first."""
    with_offsets = store(
        _with_prefix_sum(items.withColumn("tier", tier), col("size"), "tier"), "stacked"
    )
    shard = lit(0)
    for tier_id, tier_size in sorted(
        with_offsets.groupBy("tier").sum("size").collect(), reverse=True
    ):
        bounds = list(accumulate(_water_filling_shares(loads, tier_size)))[:-1]
        in_tier = col("tier") == tier_id
        shard = when(
            in_tier, _bisect_right(bounds, col("before") + col("size") / 2)
        ).otherwise(shard)
        added_loads = _compute_shard_loads(
            with_offsets.filter(in_tier).withColumn("shard", shard), len(loads)
        )
        loads = [load + delta for load, delta in zip(loads, added_loads)]
    return with_offsets.select("id", "size", shard.alias("shard"))


def _water_filling_shares(loads: Sequence[int], total_size: int) -> list[float]:
    """Split ``total_size`` across shards so that the lowest loads are raised to a common level."""
    level = min(
        (total_size + total) / count
        for count, total in enumerate(accumulate(sorted(loads)), start=1)
    )
    return [max(level - load, 0.0) for load in loads]


def _bisect_right(bounds: list[float], value: Column) -> Column:
    """Count the sorted ``bounds`` that are less than or equal to ``value``, using binary search."""
    bounds_col = lit(bounds).cast("array<double>")
    steps = [1 << bit for bit in range(len(bounds).bit_length(), -1, -1)]

    def advance(count: Column, step: Column) -> Column:
        return when(get(bounds_col, count + step - 1) <= value, count + step).otherwise(
            count
        )

    return aggregate(lit(steps), lit(0), advance)


def _compute_shard_loads(assignments: DataFrame, shards: int) -> list[int]:
    loads = dict(assignments.groupBy("shard").sum("size").collect())
    return [loads.get(shard, 0) for shard in range(shards)]


def _with_prefix_sum(df: DataFrame, weight: Column, key: str) -> DataFrame:
    """Add ``before``, the exclusive prefix sum of ``weight`` per ``key``, ordered by hash bucket and then by id.

    The sum is computed in two stages: across buckets, then within each bucket.
    """
    df = df.withColumn(
        "lot",
        xxhash64("id").bitwiseAND(
            2 ** limits.SHUFFLE_PARTITIONS.of(df).bit_length() - 1
        ),
    )
    bucket_offset = F.sum("total").over(Window.partitionBy(key).orderBy("lot")) - col(
        "total"
    )
    buckets = (
        df.groupBy(key, "lot")
        .agg(F.sum(weight).alias("total"))
        .select(key, "lot", bucket_offset.alias("before"))
    )
    bucket_window = (
        Window.partitionBy(key, "lot")
        .orderBy("id")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    prefix_sum = col("before") + F.sum(weight).over(bucket_window) - weight
    return df.join(buckets, [key, "lot"]).withColumn("before", prefix_sum).drop("lot")
