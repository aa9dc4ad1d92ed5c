"""Build the user profile mart, or compute its components individually."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    lit,
    size,
    sort_array,
    struct,
)

from waypost.functions.clock import local_time
from waypost.functions.events import EVENT_ORDER
from waypost.functions.geo import has_position
from waypost.mobility.trajectories import HOME_STAY, TRAJECTORY_COLUMNS, Trajectories
from waypost.operators.nearest_city import locate_events
from waypost.operators.ranking import latest_per_user
from waypost.operators.spread import Spread
from waypost.operators.timeline import Timeline, latest


def travel_count_column() -> Column:
    return size("travel_array").cast("long").alias("travel_count")


def user_profile(
    events: DataFrame,
    cities: DataFrame,
    home_stay: timedelta = HOME_STAY,
    box_deg: float | None = None,
    spread: Spread | None = None,
) -> DataFrame:
    """Return one row per located user: current city, home city, visited cities and local time of the last event.

    If ``box_deg`` is set, only events within that many degrees of a city centre on both axes are located. Pass a
    precomputed ``spread`` to skip counting and sampling the events.
    """
    return Trajectories.of(
        events, cities, ["timezone"], home_stay, box_deg, spread
    ).users.select(
        "user_id",
        col("last.city").alias("act_city"),
        "home_city",
        travel_count_column(),
        "travel_array",
        local_time("last.time_utc", "last.timezone").alias("local_time"),
    )


def current_city(events: DataFrame, cities: DataFrame) -> DataFrame:
    """Return the city and local time of each user's latest geotagged event. Only those events are looked up."""
    latest_events = latest_per_user(
        events.filter(has_position()).select(*TRAJECTORY_COLUMNS)
    )
    return locate_events(latest_events, cities).select(
        "user_id", col("city").alias("act_city"), local_time().alias("local_time")
    )


def visited_cities(events: DataFrame, cities: DataFrame) -> DataFrame:
    """Return one row per user and city in which the user has an event."""
    return locate_events(events, cities).select("user_id", "city").distinct()


def travel_count(user_cities: DataFrame) -> DataFrame:
    """Count each user's :func:`visited_cities`."""
    return user_cities.groupBy("user_id").agg(count("*").alias("travel_count"))


def travel_array(user_cities: DataFrame) -> DataFrame:
    """Collect each user's :func:`visited_cities` into an array sorted by name."""
    return user_cities.groupBy("user_id").agg(
        sort_array(collect_list("city")).alias("travel_array")
    )


def travel_array_running(events: DataFrame, cities: DataFrame) -> DataFrame:
    """Return the user's cumulative set of visited cities as of each located event.

    The set changes only on a first visit, so it is computed once per user and city, ordered just before that visit's
    event, and forward-filled.
    """
    points = locate_events(events, cities).select("user_id", *EVENT_ORDER, "city")
    running_cities = collect_list("city").over(
        Window.partitionBy("user_id").orderBy("first")
    )
    first_visits = (
        points.groupBy("user_id", "city")
        .agg(F.min(struct(*EVENT_ORDER)).alias("first"))
        .select(
            "user_id",
            "first.*",
            lit(False).alias("is_event"),
            sort_array(running_cities).alias("visited"),
        )
    )
    is_event = lit(True).alias("is_event")
    combined = points.select("user_id", *EVENT_ORDER, is_event).unionByName(
        first_visits, allowMissingColumns=True
    )
    return (
        Timeline(events.select("*", is_event), order=[*EVENT_ORDER, "is_event"])
        .scan_distinct(combined, travel_array=latest("visited"))
        .filter("is_event")
        .select("event_id", "user_id", "travel_array", travel_count_column())
    )
