"""Ingest the event log and the city list into the raw layer."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if

from waypost.functions.clock import utc_day
from waypost.functions.events import MESSAGE, is_type
from waypost.functions.geo import has_position
from waypost.operators.events import distinct_events
from waypost.operators.nearest_city import with_city
from waypost.sources.city_csv import validate_lines, extract_valid_cities
from waypost.sources.event_store import EventStore
from waypost.sources.lake import Lake, check_no_path_overlap, write_mart
from waypost.sources.readers import read_events
from waypost.sources.scratch import materialize


def land_events(spark: SparkSession, source_path: str, lake: Lake) -> DataFrame:
    """Overwrite the lake's event table with the deduplicated log from ``source_path``.

    Returns totals per UTC day, computed from the written data, for reconciliation with the source system.
    """
    check_no_path_overlap(spark, lake.events, source_path)
    store = EventStore(spark, lake)
    store.land(read_events(spark, source_path))
    return (
        store.table.read()
        .groupBy(utc_day().alias("event_date"))
        .agg(
            count("*").alias("events"),
            count_distinct("user_id").alias("users"),
            count_if(is_type(MESSAGE)).alias("messages"),
            count_if(has_position()).alias("positioned"),
            F.min("time_utc").alias("first_time"),
            F.max("time_utc").alias("last_time"),
        )
    )


def ingest_cities(lines: DataFrame, lake: Lake) -> DataFrame:
    """Overwrite the lake's city list with the valid CSV lines and return it. Invalid lines are quarantined."""
    validated = validate_lines(lines)
    write_mart(
        validated.filter(col("reason").isNotNull()).select(
            "line_no", "line_text", "reason"
        ),
        lake.rejected_city_lines,
    )
    return write_mart(extract_valid_cities(validated), lake.cities)


def rezone_events(
    events: DataFrame, old_cities: DataFrame, new_lines: DataFrame, lake: Lake
) -> DataFrame:
    """Report how a new version of the city CSV would reassign historical events.

    Writes the events whose city changes. Returns event and user counts per old and new city, including unchanged ones.
    """
    zoned = distinct_events(
        events.filter(has_position()), "user_id", "latitude", "longitude"
    )
    for column, cities in (
        ("old_city", old_cities),
        ("new_city", extract_valid_cities(validate_lines(new_lines))),
    ):
        zoned = with_city(zoned, cities).withColumnRenamed("city", column)
    zoned = materialize(zoned.drop("latitude", "longitude"), "rezoned")

    city_changed = ~col("old_city").eqNullSafe(col("new_city"))
    write_mart(zoned.filter(city_changed), lake.rezoned_events)
    return zoned.groupBy("old_city", "new_city", city_changed.alias("changed")).agg(
        count("*").alias("events"), count_distinct("user_id").alias("users")
    )
