"""Contacts: pairs of distinct users where at least one has sent the other a message."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, inline, least, struct, when

from waypost.functions.events import EVENT_ORDER, is_direct_message
from waypost.functions.geo import distance_between
from waypost.functions.keys import PAIR, canonical_pair
from waypost.operators.overlap import find_hot_users, join_both_sides
from waypost.social.positions import last_positions
from waypost.sources.scratch import materialize


def direct_messages(events: DataFrame) -> DataFrame:
    """Return direct messages keyed by user pair, including duplicates. ``from_left`` gives the direction."""
    from_left = (col("user_id") < col("recipient_id")).alias("from_left")
    return events.filter(is_direct_message()).select(
        *canonical_pair("user_id", "recipient_id"), from_left, *EVENT_ORDER
    )


def contact_pairs(events: DataFrame) -> DataFrame:
    """Return the distinct contact pairs, with the lower id on the left."""
    return direct_messages(events).select(*PAIR).distinct()


def uncontacted_pairs(pairs: DataFrame, events: DataFrame) -> DataFrame:
    """Filter ``pairs`` to those who have never messaged each other. Expects the lower id on the left."""
    return pairs.join(contact_pairs(events), PAIR, "left_anti")


def contact_edges(events: DataFrame) -> DataFrame:
    """Return contact edges in both directions, with sent and received counts and the first and last message times."""
    pair_stats = (
        direct_messages(events)
        .distinct()
        .groupBy(*PAIR)
        .agg(
            count_if("from_left").alias("sent"),
            count_if(~col("from_left")).alias("received"),
            F.min("time_utc").alias("first_at"),
            F.max("time_utc").alias("last_at"),
        )
    )
    column_swaps = {
        "user_left": "user_right",
        "user_right": "user_left",
        "sent": "received",
        "received": "sent",
    }
    reversed_edge = struct(
        *(col(source).alias(name) for name, source in column_swaps.items())
    )
    return pair_stats.select(
        inline(array(struct(*column_swaps), reversed_edge)), "first_at", "last_at"
    )


def first_contacts(events: DataFrame) -> DataFrame:
    """Return each contact pair's initiator, first message time and first reply time. ``events`` may be a stream."""
    message = struct(*EVENT_ORDER)
    left_initiated = col("by_right").isNull() | (col("by_left") < col("by_right"))
    return (
        direct_messages(events)
        .groupBy(*PAIR)
        .agg(
            F.min(when(col("from_left"), message)).alias("by_left"),
            F.min(when(~col("from_left"), message)).alias("by_right"),
        )
        .select(
            *PAIR,
            when(left_initiated, col("user_left"))
            .otherwise(col("user_right"))
            .alias("initiator_id"),
            least("by_left.time_utc", "by_right.time_utc").alias("first_at"),
            when(left_initiated, col("by_right.time_utc"))
            .otherwise(col("by_left.time_utc"))
            .alias("answered_at"),
        )
    )


def pair_positions(events: DataFrame) -> DataFrame:
    """Return every contact pair with both users' last positions, where known, and the distance between them."""
    columns = ("latitude", "longitude", "timezone", "time_utc")
    positions = materialize(
        last_positions(events).select("user_id", *columns), "positions"
    )
    return join_both_sides(
        contact_pairs(events),
        positions,
        find_hot_users(direct_messages(events)),
        "left",
    ).select(
        *PAIR,
        *(f"{side}_{name}" for side in ("left", "right") for name in columns),
        distance_between("left_", "right_").alias("distance_km"),
    )
