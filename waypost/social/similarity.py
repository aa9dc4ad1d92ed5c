"""Exact set-similarity join on users' channel subscriptions, without generating all pairs of a channel's members.

It uses prefix filtering (Xiao et al., "Efficient similarity joins for near duplicate detection", 2008). If two users
share at least ``n`` channels, they still share one after dropping each user's ``n - 1`` most popular channels.
Candidate pairs are therefore generated from the rarer channels only, and the largest channels drop out of the join.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_xor,
    ceil,
    col,
    count,
    desc,
    expr,
    floor,
    greatest,
    least,
    lit,
    log2,
)

from waypost.functions.keys import PAIR, canonical_pair
from waypost.operators.overlap import with_shared_count
from waypost.operators.skew import HotKeys, join_in_blocks
from waypost.operators.spatial import rename_for_side
from waypost.social.channels import channel_sizes, memberships
from waypost.sources.scratch import materialize, materialize_with_count

TIERS_PER_DOUBLING = 8

# Prevents floating-point error from making a filter stricter than the exact threshold.
_TOLERANCE = 1e-9


def similar_subscribers(
    events: DataFrame, min_shared: int = 3, min_jaccard: float = 0.5
) -> DataFrame:
    """Return all user pairs with at least ``min_shared`` shared channels and ``min_jaccard`` Jaccard similarity."""
    members, member_count = materialize_with_count(memberships(events), "members")
    overlap_ratio = min_jaccard / (1 + min_jaccard)

    def required_overlap(lower_bound: Column) -> Column:
        return greatest(ceil(lower_bound - _TOLERANCE), lit(min_shared))

    # Bucket channels into popularity tiers to avoid sorting all of a user's channels in a single task.
    tiers = channel_sizes(members).select(
        "channel_id", floor(TIERS_PER_DOUBLING * log2("members")).alias("tier")
    )
    tiered_members = HotKeys.find(members, "channel_id", member_count).join(
        members, tiers, "channel_id"
    )
    user_window = Window.partitionBy("user_id")
    prefix_tiers = (
        tiered_members.groupBy("user_id", "tier")
        .agg(
            count("*").alias("in_tier"),
            expr("bit_xor(shiftleft(1L, hash(channel_id) & 63))").alias("bits"),
        )
        .select(
            "user_id",
            "tier",
            F.sum("in_tier").over(user_window).alias("channels"),
            bit_xor("bits").over(user_window).alias("signature"),
            F.sum("in_tier").over(user_window.orderBy(desc("tier"))).alias("from_here"),
        )
        .filter(col("from_here") >= required_overlap(min_jaccard * col("channels")))
    )
    prefixes = HotKeys.find(members, "user_id", member_count).join(
        tiered_members, prefix_tiers, ["user_id", "tier"]
    )
    prefixes = materialize(prefixes.drop("tier"), "prefixes")

    # The right side is the user with fewer channels. A larger fraction must overlap, so a shorter prefix is enough.
    short_prefixes = prefixes.filter(
        col("from_here") >= required_overlap(2 * overlap_ratio * col("channels"))
    )
    total_channels = col("left_channels") + col("right_channels")
    # Each differing signature bit implies at least one channel that only one of the two users has.
    min_unshared = bit_count(col("left_signature").bitwiseXOR(col("right_signature")))
    max_overlap = least(
        "left_from_here", "right_from_here", (total_channels - min_unshared) / 2
    )
    candidates = (
        join_in_blocks(
            rename_for_side(prefixes, "left", ["channel_id"]),
            rename_for_side(short_prefixes, "right", ["channel_id"]),
            ["channel_id"],
            ["user_right"],
        )
        .filter(
            (col("right_channels") <= col("left_channels"))
            & (col("user_left") != col("user_right"))
        )
        .filter(max_overlap >= required_overlap(overlap_ratio * total_channels))
        .select(*canonical_pair(*PAIR), total_channels.alias("total"))
        .distinct()
    )
    return (
        with_shared_count(
            materialize(candidates, "candidates"),
            members,
            "channel_id",
            "shared_channels",
        )
        .select(
            *PAIR,
            "shared_channels",
            expr("shared_channels / (total - shared_channels)").alias("jaccard")
        )
        .filter(
            (col("shared_channels") >= min_shared) & (col("jaccard") >= min_jaccard)
        )
    )
