"""Assign each event to its nearest city, with no distance limit."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count

from waypost.functions.clock import local_time
from waypost.functions.geo import distance_between
from waypost.operators.events import distinct_events
from waypost.operators.nearest_city import locate_events, with_nearest_city

PLACE_COLUMNS = ("user_id", "time_utc", "latitude", "longitude", "timezone")


def nearest_city(events: DataFrame, cities: DataFrame) -> DataFrame:
    """Return each event with its nearest city, distance to the city centre and local time (null where unknown)."""
    return (
        with_nearest_city(distinct_events(events, *PLACE_COLUMNS), cities)
        .select(
            "event_id",
            "user_id",
            "time_utc",
            col("nearest.city").alias("act_city"),
            distance_between("", "nearest.").alias("distance_km"),
            coalesce("timezone", "nearest.timezone").alias("timezone"),
        )
        .withColumn("local_time", local_time())
    )


def project_events(events: DataFrame, cities: DataFrame) -> DataFrame:
    """Return the id, user, time and location columns of located events."""
    return locate_events(distinct_events(events, *PLACE_COLUMNS), cities).select(
        "event_id",
        "user_id",
        "time_utc",
        col("city").alias("act_city"),
        "latitude",
        "longitude",
        "timezone",
    )


def city_spread(events: DataFrame, cities: DataFrame) -> DataFrame:
    """Return the mean and maximum event distance from each city centre. Large values suggest unlisted towns."""
    return (
        with_nearest_city(
            distinct_events(events, "latitude", "longitude"),
            cities,
            keep_unplaced=False,
        )
        .select("nearest.city", distance_between("", "nearest.").alias("km"))
        .groupBy("city")
        .agg(
            count("*").alias("events"),
            avg("km").alias("mean_km"),
            F.max("km").alias("max_km"),
        )
    )
