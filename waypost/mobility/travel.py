"""Reports on travel frequency, destinations and routes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    sort_array,
    struct,
    try_divide,
    when,
)

from waypost.functions.clock import elapsed_days, month_start
from waypost.functions.geo import distance_between
from waypost.mobility.homes import home_city
from waypost.mobility.trajectories import Trajectories
from waypost.operators.ranking import rank_cities
from waypost.operators.timeline import running_count


def travel_frequency(trajectories: Trajectories) -> DataFrame:
    """Return each user's number of moves between cities, total distance and move rate over the observed period."""
    is_move = col("city") != col("previous_city")
    return (
        trajectories.milestones.groupBy("user_id")
        .agg(
            count_if(is_move).alias("trips"),
            F.sum(
                when(is_move, distance_between("previous_", "")).otherwise(0.0)
            ).alias("trip_km"),
            elapsed_days(F.min("time_utc"), F.max("time_utc")).alias("days_observed"),
        )
        .withColumn("trips_per_30_days", try_divide(30 * col("trips"), "days_observed"))
    )


def top_destinations(trajectories: Trajectories, top: int | None = None) -> DataFrame:
    """Rank cities by the number of arrivals from other cities."""
    arrivals = trajectories.moves.groupBy("city").agg(
        count("*").alias("arrivals"), count_distinct("user_id").alias("visitors")
    )
    return rank_cities(arrivals, "arrivals", "destination_rank", top)


def city_flows(trajectories: Trajectories) -> DataFrame:
    """Count moves by month, origin and destination, with each destination's share of the origin's departures."""
    flows = trajectories.moves.groupBy(
        month_start().alias("month_start"),
        col("previous_city").alias("from_city"),
        col("city").alias("to_city"),
    ).agg(count("*").alias("moves"), count_distinct("user_id").alias("travellers"))
    departures = F.sum("moves").over(Window.partitionBy("month_start", "from_city"))
    return flows.withColumn("share", col("moves") / departures)


def frequent_routes(trajectories: Trajectories, min_travellers: int = 2) -> DataFrame:
    """Return routes of three consecutive stays travelled by at least ``min_travellers`` users."""
    route_cols = {
        "first_city": "previous_city",
        "second_city": "city",
        "third_city": "next_city",
    }
    return (
        trajectories.moves.filter(~col("is_open"))
        .groupBy(*(col(source).alias(name) for name, source in route_cols.items()))
        .agg(
            count("*").alias("journeys"), count_distinct("user_id").alias("travellers")
        )
        .filter(col("travellers") >= min_travellers)
    )


def trips_from_home(trajectories: Trajectories) -> DataFrame:
    """Return each trip from a user's home city with its start time, return time and cities in first-arrival order."""
    timeline = trajectories.timeline
    stays = trajectories.stays.select(
        "user_id", "time_utc", "event_id", "previous_city", "city"
    )
    stays_with_home = timeline.hot_keys.join(stays, home_city(trajectories), "user_id")
    # A running count of departures assigns the same trip number to a trip's stays and the home stay that ends it.
    trip_stays = timeline.scan(
        stays_with_home, trip_no=running_count(col("previous_city") == col("home_city"))
    )

    trip_key = ("user_id", "trip_no", "home_city")
    is_home = col("city") == col("home_city")
    stops = sort_array(collect_list(when(~is_home, struct("arrival", "city"))))
    return (
        trip_stays.filter(col("trip_no") > 0)
        .groupBy(*trip_key, "city")
        .agg(F.min(struct("time_utc", "event_id")).alias("arrival"))
        .groupBy(*trip_key)
        .agg(
            F.min("arrival.time_utc").alias("started_at"),
            F.min(when(is_home, col("arrival.time_utc"))).alias("returned_at"),
            stops["city"].alias("route"),
        )
    )
