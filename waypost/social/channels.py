"""Channels and their members. Subscribing creates a permanent membership; posting and reacting do not create one."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    broadcast,
    coalesce,
    col,
    collect_list,
    count_distinct,
    desc,
    explode,
    expr,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    when,
)

from waypost.functions.events import SUBSCRIPTION
from waypost.mobility.profile import current_city
from waypost.operators.events import distinct_events, events_of_type
from waypost.operators.overlap import shared_items
from waypost.operators.ranking import top_per_group
from waypost.operators.skew import HotKeys, join_in_blocks
from waypost.social.contacts import contact_pairs
from waypost.sources.scratch import materialize, materialize_with_count

MEMBERSHIP_KEY = ["channel_id", "user_id"]

# HLL sketches with 2**13 buckets use at most 8 KB and have about 1.1% relative error. They are much smaller for
# channels with under a few hundred members.
PEER_SKETCH_PRECISION = 13
LARGE_CHANNEL_THRESHOLD = 256
MAX_BROADCAST_SKETCHES = 10_000


def subscriptions(events: DataFrame) -> DataFrame:
    """Return the subscription events that have a channel ID, without deduplicating them."""
    return events_of_type(events, SUBSCRIPTION).filter(col("channel_id").isNotNull())


def memberships(events: DataFrame, min_events: int = 1) -> DataFrame:
    """Return the distinct (channel, user) pairs with at least ``min_events`` subscription events."""
    event_counts = (
        subscriptions(events)
        .groupBy(*MEMBERSHIP_KEY)
        .agg(count_distinct("event_id").alias("events"))
    )
    return (
        event_counts.filter(col("events") >= min_events)
        if min_events > 1
        else event_counts
    ).drop("events")


def channel_sizes(members: DataFrame, name: str = "members") -> DataFrame:
    return members.groupBy("channel_id").agg(F.count("*").alias(name))


def channel_members(events: DataFrame) -> DataFrame:
    """Return each membership with its subscription count, first and last subscription times, and channel size."""
    members, member_count = materialize_with_count(
        distinct_events(subscriptions(events), *MEMBERSHIP_KEY, "time_utc")
        .groupBy(*MEMBERSHIP_KEY)
        .agg(
            F.count("*").alias("subscriptions"),
            F.min("time_utc").alias("first_subscribed_at"),
            F.max("time_utc").alias("last_subscribed_at"),
        ),
        "members",
    )
    hot_keys = HotKeys.find(members, "channel_id", member_count)
    return hot_keys.join(members, channel_sizes(members, "channel_size"), "channel_id")


def channel_pair_counts(events: DataFrame) -> DataFrame:
    """Count the member pairs in each channel and how many of them are contacts.

    Pairs are not enumerated: the total is n(n - 1) / 2, and contacted pairs come from the much smaller contacts table.
    """
    members = materialize(memberships(events), "members")
    contacts = materialize(contact_pairs(events), "contacts")
    contacted_counts = channel_sizes(
        shared_items(contacts, members, "channel_id"), "contacted_pairs"
    )
    return (
        channel_sizes(members)
        .withColumn("pairs", expr("members * (members - 1) DIV 2"))
        .join(contacted_counts, "channel_id", "left")
        .fillna(0, ["contacted_pairs"])
        .withColumn("uncontacted_pairs", col("pairs") - col("contacted_pairs"))
    )


def channel_overlap(members: DataFrame) -> DataFrame:
    """Return the shared member count and Jaccard index for each pair of channels with a common member.

    Every self-join match contributes to an output row. Users with very many channels are split across tasks to limit
    skew. ``members``, the result of :func:`memberships`, is scanned several times.
    """
    members_with_size = HotKeys.find(members, "channel_id").join(
        members, channel_sizes(members), "channel_id"
    )
    left, right = (
        members_with_size.withColumnsRenamed(
            {"channel_id": f"channel_{side}", "members": f"{side}_members"}
        )
        for side in ("left", "right")
    )
    return (
        join_in_blocks(left, right, ["user_id"], spread_by=["channel_right"])
        .filter(col("channel_left") < col("channel_right"))
        .groupBy("channel_left", "channel_right")
        .agg(
            F.count("*").alias("shared_members"),
            F.max("left_members").alias("left_members"),
            F.max("right_members").alias("right_members"),
        )
        .withColumn(
            "jaccard",
            expr("shared_members / (left_members + right_members - shared_members)"),
        )
    )


def city_top_channels(
    events: DataFrame, cities: DataFrame, count: int = 10
) -> DataFrame:
    """Return each city's top channels by members last seen there, with its share of each channel's located members."""
    city_counts = (
        HotKeys.find(subscriptions(events), "user_id")
        .join(memberships(events), current_city(events, cities), "user_id")
        .groupBy(col("act_city").alias("city"), "channel_id")
        .agg(F.count("*").alias("members"))
        .withColumn(
            "local_share",
            col("members") / F.sum("members").over(Window.partitionBy("channel_id")),
        )
    )
    ranked = top_per_group(
        city_counts, ["city"], [desc("members"), "channel_id"], count, "channel_rank"
    )
    return ranked.select("city", "channel_id", "members", "channel_rank", "local_share")


def channel_peer_estimate(events: DataFrame) -> DataFrame:
    """Estimate how many other users share a channel with each member by merging the channels' HLL sketches.

    To avoid shuffling a large channel's sketch once per member, the sketches of the largest channels are broadcast
    and joined only after aggregating by user.
    """
    members, member_count = materialize_with_count(memberships(events), "members")
    sketches = materialize(
        members.groupBy("channel_id").agg(
            F.count("*").alias("members"),
            hll_sketch_agg("user_id", PEER_SKETCH_PRECISION).alias("audience"),
        ),
        "channel-sketches",
    )
    large_sketches = broadcast(
        sketches.filter(col("members") > LARGE_CHANNEL_THRESHOLD)
        .orderBy(desc("members"), "channel_id")
        .limit(MAX_BROADCAST_SKETCHES)
        .drop("members")
    )
    small_sketches = sketches.drop("members").join(
        large_sketches, "channel_id", "left_anti"
    )
    user_sketches = (
        HotKeys.find(members, "channel_id", member_count)
        .join(members, small_sketches, "channel_id", "left")
        .groupBy("user_id")
        .agg(
            F.count("*").alias("channels"),
            when(F.count("audience") > 0, hll_union_agg("audience")).alias(
                "small_audiences"
            ),
            collect_list(when(col("audience").isNull(), col("channel_id"))).alias(
                "large_channels"
            ),
        )
    )
    # The row with a null channel_id carries the merged sketch of the user's small channels.
    approx_user_count = hll_sketch_estimate(
        hll_union_agg(coalesce("audience", "small_audiences"))
    )
    return (
        user_sketches.withColumn(
            "channel_id",
            explode(array_append("large_channels", lit(None).cast("long"))),
        )
        .join(large_sketches, "channel_id", "left")
        .groupBy("user_id", "channels")
        .agg(greatest(approx_user_count - 1, lit(0)).alias("peers_estimate"))
    )
