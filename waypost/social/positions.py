"""Last known user positions, radius search and nearest-neighbour search."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, row_number, xxhash64

from waypost.functions.events import MESSAGE
from waypost.functions.geo import POSITION, has_position, round_to_metres
from waypost.functions.keys import PAIR
from waypost.operators.events import events_of_type
from waypost.operators.ranking import latest_per_user, top_per_group
from waypost.operators.skew import HotKeys
from waypost.operators.spatial import (
    rename_for_side,
    circle_join,
    radius_self_join,
    with_search_radius,
)
from waypost.sources.scratch import materialize, materialize_with_count

POSITION_COLUMNS = (
    "user_id",
    "event_id",
    "event_type",
    "time_utc",
    "latitude",
    "longitude",
    "timezone",
)

# Maximum distance at which two users count as nearby.
NEARBY_KM = 1.0

# Grid cell sizes for search radii ranging from a few metres in dense areas to half the globe.
SEARCH_EDGES_KM = tuple(0.004 * 8**level for level in range(8))


def last_positions(events: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Return each user's position from their latest message with valid coordinates.

    ``known`` is a previous result to update incrementally. Its rows are kept unless ``events`` has a later message.
    """
    messages = (
        events_of_type(events, MESSAGE)
        .filter(has_position())
        .select(*POSITION_COLUMNS)
        .drop("event_type")
    )
    return latest_per_user(messages if known is None else messages.unionByName(known))


def nearby_pairs(positions: DataFrame, radius_km: float = NEARBY_KM) -> DataFrame:
    """Return all pairs of users whose positions are at most ``radius_km`` apart."""
    points = materialize(
        positions.select("user_id", "latitude", "longitude"), "positions"
    )
    return radius_self_join(points, radius_km).select(*PAIR, "distance_km")


def nearest_users(positions: DataFrame, k: int = 5) -> DataFrame:
    """Return each user's ``k`` nearest neighbours, ranked by distance in whole metres and then by id.

    Users with identical coordinates share one search, and only the lowest ids among them can be returned as
    neighbours. A million users snapped to a city centre therefore cost no more to search than ``k + 1`` of them.
    """
    position_key = xxhash64(*POSITION).alias("spot")
    users, user_count = materialize_with_count(
        positions.select("user_id", *POSITION, position_key), "positions"
    )
    eligible = top_per_group(users.drop("spot"), POSITION, ["user_id"], k + 1, "place")
    eligible = materialize(with_search_radius(eligible, k), "search-radii")

    # Pad the radius by one metre to include all users tied with the furthest neighbour.
    searches = eligible.filter(col("place") == 1).select(
        *POSITION, (col("radius_km") + 0.001).alias("radius_km")
    )
    matches = circle_join(
        rename_for_side(searches, "left"),
        rename_for_side(eligible.select("user_id", *POSITION), "right"),
        "left_radius_km",
        SEARCH_EDGES_KM,
    ).select(
        *(col(f"left_{name}").alias(name) for name in POSITION),
        col("user_right").alias("neighbour_id"),
        round_to_metres("distance_km").alias("distance_m"),
    )
    nearest = top_per_group(
        matches, POSITION, ["distance_m", "neighbour_id"], k + 1, "place"
    ).select("*", position_key)
    return (
        HotKeys.find(users, "spot", user_count)
        .join(users, nearest, ["spot", *POSITION])
        .filter(col("user_id") != col("neighbour_id"))
        .withColumn(
            "neighbour_rank",
            row_number().over(Window.partitionBy("user_id").orderBy("place")),
        )
        .filter(col("neighbour_rank") <= k)
        .select("user_id", "neighbour_id", "neighbour_rank", "distance_m")
    )
