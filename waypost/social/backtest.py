"""Backtest friend recommendations: measure whether a shared channel makes nearby users more likely to make contact."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, col, count, expr, lit

from waypost.functions.clock import timestamp_literal
from waypost.functions.events import happened_before
from waypost.functions.geo import POSITION, distance_between
from waypost.functions.keys import PAIR
from waypost.operators.overlap import (
    find_hot_users,
    popular_item_bit,
    count_shared_bits,
    join_both_sides,
    with_shared_count,
)
from waypost.operators.patches import Patches, may_be_within_radius, all_within_radius
from waypost.operators.skew import HotKeys, join_in_blocks
from waypost.operators.spatial import rename_for_side, radius_join, radius_self_join
from waypost.social.channels import memberships
from waypost.social.contacts import direct_messages
from waypost.social.positions import NEARBY_KM, last_positions
from waypost.sources.scratch import materialize

# Number of largest channels whose pairs are counted arithmetically instead of being enumerated.
LARGE_CHANNELS = 10


def friend_backtest(
    events: DataFrame, cutoff: date, radius_km: float = NEARBY_KM
) -> DataFrame:
    """Compute conversion rates for nearby pairs with no contact before ``cutoff``, by whether they shared a channel.

    A pair converts if either user later messages the other. Nearby pairs are counted, not enumerated. The few pairs
    that have ever messaged are enumerated to adjust the counts.
    """
    past_events = events.filter(happened_before(cutoff))
    positions = materialize(
        last_positions(past_events).select("user_id", *POSITION), "positions"
    )
    members = materialize(memberships(past_events), "members")

    messages = direct_messages(events)
    contacts = messages.groupBy(*PAIR).agg(
        (F.min("time_utc") >= timestamp_literal(cutoff)).alias("met_later")
    )
    nearby_contacts = materialize(
        join_both_sides(contacts, positions, find_hot_users(messages))
        .filter(distance_between("left_", "right_") <= radius_km)
        .select(*PAIR, "met_later"),
        "near-contacts",
    )
    adjustments = with_shared_count(
        nearby_contacts, members, "channel_id", "shared"
    ).selectExpr(
        "shared > 0 AS shares_channel",
        "if(met_later, 0, -1) AS pairs",
        "if(met_later, 1, 0) AS converted",
    )
    return (
        _count_nearby_pairs(positions, members, radius_km)
        .withColumn("converted", lit(0))
        .unionByName(adjustments)
        .groupBy("shares_channel")
        .agg(F.sum("pairs").alias("pairs"), F.sum("converted").alias("converted"))
        .filter(col("pairs") > 0)
        .withColumn("conversion_rate", col("converted") / col("pairs"))
    )


def _count_nearby_pairs(
    positions: DataFrame, members: DataFrame, radius_km: float
) -> DataFrame:
    """Return partial ``pairs`` counts that sum to the number of nearby pairs for each ``shares_channel`` value.

    Users are grouped by spatial patch and large-channel bitmask. Patch pairs entirely within the radius are counted by
    multiplying their sizes; only boundary pairs are compared point by point. User pairs that share only smaller
    channels are then enumerated and reclassified as sharing a channel.
    """
    channel_bit = popular_item_bit(members, "channel_id", LARGE_CHANNELS)
    channel_masks = members.groupBy("user_id").agg(bit_or(channel_bit).alias("mask"))
    users = materialize(
        positions.join(channel_masks, "user_id", "left").fillna(0, ["mask"]), "masks"
    )

    small_channel_members = HotKeys.find(members, "user_id").join(
        members.filter(channel_bit == 0), users, "user_id"
    )
    adjustments = (
        radius_self_join(small_channel_members, radius_km, ["channel_id"])
        .filter(count_shared_bits("mask") == 0)
        .select(*PAIR)
        .distinct()
        .selectExpr("inline(array(struct(true, 1), struct(false, -1)))")
    )
    return pair_counts_by_mask(users, radius_km).union(adjustments)


def pair_counts_by_mask(users: DataFrame, radius_km: float) -> DataFrame:
    """Return ``shares_channel`` and ``pairs`` for each pair of patches or points entirely within the radius."""
    patches = Patches.of(users, radius_km, alike_in=["mask"])
    circles = patches.circles.withColumn("user_id", col("patch"))
    extents = col("left_extent_km") + col("right_extent_km")
    is_ordered = col("user_left") <= col("user_right")
    patch_pairs = radius_join(
        rename_for_side(circles, "left"),
        rename_for_side(circles, "right"),
        radius_km + 2 * patches.reach_km,
        condition=is_ordered,
    ).filter(may_be_within_radius(extents, radius_km))

    point_aggs = [F.min("user_id").alias("user_id"), count("*").alias("users")]
    points = materialize(
        patches.members.groupBy("patch", "mask", *POSITION).agg(*point_aggs), "spots"
    )
    boundary_pairs = patch_pairs.filter(~all_within_radius(extents, radius_km)).select(
        "left_patch", "right_patch"
    )
    left_points = boundary_pairs.join(rename_for_side(points, "left"), "left_patch")
    point_pairs = (
        join_in_blocks(
            left_points,
            rename_for_side(points, "right"),
            ["right_patch"],
            spread_by=["user_right"],
        )
        .filter(is_ordered | (col("left_patch") != col("right_patch")))
        .filter(distance_between("left_", "right_") <= radius_km)
    )

    pair_count = expr(
        "if(user_left = user_right, left_users * (left_users - 1) DIV 2, left_users * right_users)"
    )
    columns = [
        (count_shared_bits("mask") > 0).alias("shares_channel"),
        pair_count.alias("pairs"),
    ]
    return (
        patch_pairs.filter(all_within_radius(extents, radius_km))
        .select(*columns)
        .union(point_pairs.select(*columns))
    )
