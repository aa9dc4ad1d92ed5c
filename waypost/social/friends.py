"""Friend recommendations: users who share a channel, were last seen nearby and have never messaged each other."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, col, count, count_if, desc, lit, when

from waypost.functions.clock import local_time, processed_at
from waypost.functions.events import EVENT_ORDER, MESSAGE, SUBSCRIPTION, happened_before
from waypost.functions.geo import has_position
from waypost.functions.keys import PAIR
from waypost.operators.events import events_of_type
from waypost.operators.graph import symmetrize_edges
from waypost.operators.nearest_city import with_city
from waypost.operators.overlap import popular_item_bit, count_shared_bits
from waypost.operators.ranking import first_per_group
from waypost.operators.skew import HotKeys
from waypost.operators.spatial import radius_self_join
from waypost.social.channels import memberships, subscriptions
from waypost.social.contacts import contact_pairs, direct_messages, uncontacted_pairs
from waypost.social.positions import NEARBY_KM, POSITION_COLUMNS, last_positions
from waypost.sources.scratch import materialize, materialize_with_count

FRIEND_COLUMNS = (*POSITION_COLUMNS, "channel_id", "recipient_id")
_POINT_COLUMNS = ("user_id", "latitude", "longitude")

# Number of highest-degree accounts to encode in a bitmask.
HUB_ACCOUNTS = 16


def channel_pairs(
    events: DataFrame,
    positions: DataFrame | None = None,
    radius_km: float = NEARBY_KM,
    min_events: int = 1,
    involving: DataFrame | None = None,
) -> DataFrame:
    """Return pairs of nearby users who share a channel, with ``shared_channels`` and ``distance_km``.

    The join key combines channel and grid cell, so neither a large channel nor a dense area alone explodes the join.
    ``positions`` defaults to the users' last positions; any extra columns are returned as ``left_*`` and ``right_*``.
    ``involving``, a table of distinct ``user_id``, limits the computation to pairs that include one of these users.
    """
    if positions is None:
        positions = last_positions(events).select(*_POINT_COLUMNS)
    flag_column = None
    if involving is not None:
        flag_column = "wanted"
        flags = involving.withColumn(flag_column, lit(True))
        positions = positions.join(flags, "user_id", "left").fillna(
            False, [flag_column]
        )
    members, member_count = materialize_with_count(
        memberships(events, min_events), "members"
    )
    member_positions = HotKeys.find(members, "user_id", member_count).join(
        members, positions, "user_id"
    )
    matches = radius_self_join(
        materialize(member_positions, "seats"), radius_km, ["channel_id"], flag_column
    )
    matches = matches.drop(
        "channel_id",
        "left_latitude",
        "left_longitude",
        "right_latitude",
        "right_longitude",
    )
    # A pair's matches come from different tasks, so map-side aggregation would not help. Partitioning by the pair
    # alone lets a later join with the contacts reuse the shuffle.
    return (
        matches.repartition(*PAIR)
        .groupBy(*matches.columns)
        .agg(count("*").alias("shared_channels"))
    )


def recommended_pairs(
    events: DataFrame,
    radius_km: float = NEARBY_KM,
    min_events: int = 1,
    involving: DataFrame | None = None,
) -> DataFrame:
    """Return the pairs to recommend. The strict rule, ``min_events=2``, requires repeat subscriptions by both users."""
    pairs = channel_pairs(
        events, radius_km=radius_km, min_events=min_events, involving=involving
    )
    return uncontacted_pairs(pairs, events).select(
        *PAIR, "shared_channels", "distance_km"
    )


def pairs_involving(pairs: DataFrame, users: DataFrame) -> DataFrame:
    """Filter ``pairs`` to those with one of ``users`` on either side. A pair matching on both is returned once."""
    left, right = (users.select(col("user_id").alias(side)) for side in PAIR)
    right_only_matches = pairs.join(right, "user_right", "left_semi").join(
        left, "user_left", "left_anti"
    )
    return pairs.join(left, "user_left", "left_semi").unionByName(right_only_matches)


def friend_recommendation(
    events: DataFrame,
    cities: DataFrame,
    radius_km: float = NEARBY_KM,
    min_events: int = 1,
    as_of: datetime | None = None,
) -> DataFrame:
    """Build the friend mart: recommended pairs, both positions' timestamps and time zones, and the processing time."""
    positions = with_city(last_positions(events), cities).select(
        *_POINT_COLUMNS, "timezone", "time_utc"
    )
    positions = positions.withColumn("local_time", local_time())
    return uncontacted_pairs(
        channel_pairs(events, positions, radius_km, min_events), events
    ).select(
        *PAIR,
        "left_timezone",
        "right_timezone",
        "left_time_utc",
        "right_time_utc",
        col("left_local_time").alias("local_time"),
        processed_at(as_of).alias("processed_dttm"),
    )


def pairs_with_mutual_contacts(
    events: DataFrame, radius_km: float = NEARBY_KM
) -> DataFrame:
    """Return :func:`recommended_pairs` with ``mutual_contacts``, the number of contacts the two users share."""
    features = Ties.of(events)
    return features.listed_pairs(radius_km).join(features.contacts, PAIR, "left_anti")


def compact_event_log(events: DataFrame, cutoffs: Sequence[date]) -> DataFrame:
    """Compact ``events``, preserving the contacts, memberships and last positions before each of ``cutoffs``.

    Keeps the first message per user pair, the first subscription per user and channel, and each user's latest
    geotagged message in each interval between cutoffs.
    """
    first_time = F.min("time_utc").alias("time_utc")
    contacts = (
        direct_messages(events)
        .groupBy(*PAIR)
        .agg(first_time)
        .toDF("user_id", "recipient_id", "time_utc")
    )
    members = subscriptions(events).groupBy("user_id", "channel_id").agg(first_time)
    interval_id = sum(happened_before(cutoff).cast("int") for cutoff in cutoffs).alias(
        "stretch"
    )
    geotagged = (
        events_of_type(events, MESSAGE)
        .filter(has_position())
        .select(*POSITION_COLUMNS, interval_id)
    )
    latest = first_per_group(
        geotagged.drop("event_type"),
        ["user_id", "stretch"],
        list(map(desc, EVENT_ORDER)),
    )
    return (
        latest.drop("stretch")
        .unionByName(contacts, allowMissingColumns=True)
        .withColumn("event_type", lit(MESSAGE))
        .unionByName(
            members.withColumn("event_type", lit(SUBSCRIPTION)),
            allowMissingColumns=True,
        )
    )


@dataclass(frozen=True)
class Ties:
    """Channels and contacts of users with a position. Both are treated as items (``thing``), so one join counts both.

    The most popular items would match most pairs in a dense area, so they are excluded from that join. ``users``
    stores them in the ``hubs`` and ``channels`` bitmasks, along with the contact count (``contacts``). ``seats`` has
    one row per user and remaining item.
    """

    contacts: DataFrame
    users: DataFrame
    seats: DataFrame

    @classmethod
    def of(cls, events: DataFrame, large_channel_count: int = 0) -> "Ties":
        contacts = materialize(contact_pairs(events), "contacts")
        contact_items = (
            symmetrize_edges(contacts, *PAIR)
            .toDF("user_id", "thing")
            .withColumn("is_channel", lit(False))
        )
        members = materialize(memberships(events), "members")
        channel_items = members.selectExpr(
            "user_id", "channel_id AS thing", "true AS is_channel"
        )
        items = contact_items.withColumn(
            "bit", popular_item_bit(contact_items, "thing", HUB_ACCOUNTS)
        ).union(
            channel_items.withColumn(
                "bit", popular_item_bit(channel_items, "thing", large_channel_count)
            )
        )
        is_channel = col("is_channel")
        summaries = items.groupBy("user_id").agg(
            bit_or(when(is_channel, 0).otherwise(col("bit"))).alias("hubs"),
            bit_or(when(is_channel, col("bit")).otherwise(0)).alias("channels"),
            count_if(~is_channel).alias("contacts"),
        )
        users = materialize(
            last_positions(events).select(*_POINT_COLUMNS).join(summaries, "user_id"),
            "users",
        )
        long_tail_items = items.filter(col("bit") == 0).drop("bit")
        user_items = HotKeys.find(long_tail_items, "user_id").join(
            long_tail_items, users.drop("contacts"), "user_id"
        )
        return cls(contacts, users, materialize(user_items, "seats"))

    def listed_pairs(self, radius_km: float) -> DataFrame:
        """Return nearby pairs, including contacts, that share a channel and at least one item not in the bitmasks."""
        shared_bit_counts = [
            count_shared_bits(name).alias(name) for name in ("hubs", "channels")
        ]
        return (
            radius_self_join(self.seats, radius_km, ["thing", "is_channel"])
            .select(*PAIR, "is_channel", "distance_km", *shared_bit_counts)
            .repartition(*PAIR)
            .groupBy(*PAIR)
            .agg(
                (count_if("is_channel") + F.max("channels")).alias("shared_channels"),
                (count_if(~col("is_channel")) + F.max("hubs")).alias("mutual_contacts"),
                F.min("distance_km").alias("distance_km"),
            )
            .filter(col("shared_channels") > 0)
        )
