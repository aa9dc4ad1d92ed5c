"""Data quality checks for the event log and its location data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    greatest,
    lit,
    try_divide,
)

from waypost.functions.clock import elapsed_hours, iana_zone, utc_day
from waypost.functions.events import EVENT_TYPES
from waypost.functions.geo import distance_between, has_position, lacks_position
from waypost.operators.events import distinct_events
from waypost.operators.timeline import Timeline, lag


def event_quality_report(events: DataFrame) -> DataFrame:
    """Count rows, distinct events and distinct events failing each quality check, per daily load."""
    no_position = col("latitude").isNull() & col("longitude").isNull()
    days_late = greatest(datediff("load_date", utc_day()), lit(0))
    quality_flags = {
        "no_position": no_position,
        "bad_position": lacks_position() & ~no_position,
        "unknown_type": ~col("event_type").isin(*EVENT_TYPES),
        "bad_timezone": col("timezone").isNotNull() & iana_zone("timezone").isNull(),
        "late": days_late > 0,
    }
    return (
        events.withColumns({**quality_flags, "days_late": days_late})
        .groupBy("event_id", "load_date", "days_late", *quality_flags)
        .count()
        .groupBy("load_date")
        .agg(
            F.sum("count").alias("row_count"),
            count("*").alias("events"),
            *(count_if(name).alias(name) for name in quality_flags),
            F.max("days_late").alias("max_days_late"),
        )
    )


def impossible_travel(
    events: DataFrame, min_km: float = 100.0, max_kmh: float = 1000.0
) -> DataFrame:
    """Return events over ``min_km`` from the user's previous position that imply a speed above ``max_kmh``."""
    columns = ("event_id", "time_utc", "latitude", "longitude")
    # No deduplication is needed: a duplicate follows its original at distance 0, so it is never flagged.
    with_previous = Timeline(events).scan(
        events.filter(has_position()).select("user_id", *columns),
        **{f"previous_{name}": lag(name) for name in columns},
    )
    return (
        with_previous.withColumn("distance_km", distance_between("previous_", ""))
        .filter(col("distance_km") > min_km)
        .withColumn(
            "speed_kmh",
            try_divide("distance_km", elapsed_hours("previous_time_utc", "time_utc")),
        )
        .filter(coalesce(col("speed_kmh") > max_kmh, lit(True)))
        .select("event_id", "user_id", "previous_event_id", "distance_km", "speed_kmh")
    )


def heavy_points(events: DataFrame, one_in_n: int = 5_000) -> DataFrame:
    """Return heavy hitters: exact coordinates reported by at least ``1 / one_in_n`` of events with a valid position.

    These are typically default or snapped locations. Counts are exact because events must be deduplicated anyway,
    and a sketch cannot distinguish duplicate rows from distinct events at the same coordinates.
    """
    counts = (
        distinct_events(events.filter(has_position()), "latitude", "longitude")
        .groupBy("latitude", "longitude")
        .agg(count("*").alias("events_estimate"))
    )
    return counts.filter(
        col("events_estimate") * one_in_n
        >= counts.agg(F.sum("events_estimate")).scalar()
    )
