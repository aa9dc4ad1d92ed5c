"""Match offers by location and time. Offers without a valid centre and a finite, positive radius never match."""

import math
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from waypost.functions.clock import timestamp_literal
from waypost.functions.events import MESSAGE
from waypost.functions.geo import has_position, round_to_metres
from waypost.mobility.trajectories import Trajectories
from waypost.operators.events import distinct_events, events_of_type
from waypost.operators.ranking import top_per_group
from waypost.operators.spatial import circle_join
from waypost.social.positions import last_positions
from waypost.sources import schemas

# Grid cell sizes for offers at neighbourhood, regional and continental scale.
GRID_EDGES_KM = (4, 64, 1024)


def match_offers(points: DataFrame, offers: DataFrame) -> DataFrame:
    """Join each point to every offer whose geofence contains it and that is active at the point's ``time_utc``.

    The result has the remaining columns of both inputs, plus ``distance_km`` and ``distance_m``.
    """
    radius = col("radius_km")
    valid_offers = offers.filter(
        has_position() & (radius > 0) & (radius < math.inf)
    ).select(*schemas.OFFERS)
    geofences = valid_offers.withColumnsRenamed(
        {"latitude": "left_latitude", "longitude": "left_longitude"}
    )
    points = points.withColumnsRenamed(
        {"latitude": "right_latitude", "longitude": "right_longitude"}
    )
    timestamp = col("time_utc")
    is_active = (col("valid_from") <= timestamp) & (
        col("valid_to").isNull() | (timestamp < col("valid_to"))
    )
    return (
        circle_join(geofences, points, "radius_km", GRID_EDGES_KM)
        .filter(is_active)
        .withColumn("distance_m", round_to_metres("distance_km"))
    )


def offer_matches(
    events: DataFrame, offers: DataFrame, as_of: date | datetime, top_n: int = 3
) -> DataFrame:
    """Return the ``top_n`` nearest offers that are active at ``as_of`` and cover each user's last message position."""
    positions = last_positions(events).select(
        "user_id", "latitude", "longitude", timestamp_literal(as_of).alias("time_utc")
    )
    nearest_offers = top_per_group(
        match_offers(positions, offers),
        ["user_id"],
        ["distance_m", "offer_id"],
        top_n,
        "offer_rank",
    )
    return nearest_offers.select(
        "user_id", "offer_id", "partner_id", "offer_rank", "distance_m"
    )


def offer_reach(events: DataFrame, offers: DataFrame) -> DataFrame:
    """Count the distinct events and users inside each offer's geofence during its validity period."""
    points = distinct_events(
        events.filter(has_position()), "user_id", "time_utc", "latitude", "longitude"
    )
    reach = (
        match_offers(points, offers)
        .groupBy("offer_id")
        .agg(
            count("*").alias("events"),
            count_distinct("user_id").alias("users"),
            F.min("time_utc").alias("first_at"),
        )
    )
    return (
        offers.select("offer_id", "partner_id")
        .join(reach, "offer_id", "left")
        .fillna(0, ["events", "users"])
    )


def traveller_offers(trajectories: Trajectories, offers: DataFrame) -> DataFrame:
    """Return the offers matching each user's last event, if that event was outside their home city."""
    travellers = trajectories.users.select(
        "user_id",
        "home_city",
        col("last.city").alias("act_city"),
        "last.time_utc",
        "last.latitude",
        "last.longitude",
    ).filter(col("act_city") != col("home_city"))
    return match_offers(travellers, offers).select(
        "user_id", "offer_id", "home_city", "act_city", "category", "distance_km"
    )


def offer_alerts(events: DataFrame, offers: DataFrame) -> DataFrame:
    """Return the nearest offer matching the location and time of each geotagged message."""
    messages = events_of_type(events, MESSAGE).filter(has_position())
    matches = match_offers(
        messages.select("event_id", "user_id", "time_utc", "latitude", "longitude"),
        offers,
    )
    nearest_offers = top_per_group(
        matches, ["event_id"], ["distance_m", "offer_id"], 1, "offer_rank"
    )
    return nearest_offers.select("event_id", "user_id", "offer_id", "distance_m")
