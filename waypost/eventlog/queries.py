"""Built-in event log queries that read from a directory of source tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from waypost.eventlog import quality
from waypost.functions.clock import (
    calendar_keys,
    elapsed_days,
    local_time,
    processed_at,
)
from waypost.functions.events import SUBSCRIPTION
from waypost.functions.keys import PAIR, surrogate_key
from waypost.operators.events import distinct_events, events_of_type
from waypost.social.contacts import direct_messages
from waypost.sources.inputs import Inputs


def raw_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw event log, including duplicates, after schema validation and type casting."""
    return Inputs(spark, data_dir).events


def keyed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a unique surrogate key to every row of the log, including duplicates."""
    return Inputs(spark, data_dir).events.select(
        surrogate_key().alias("event_key"), "event_id", "load_date"
    )


def subscription_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct events whose type is exactly 'subscription'."""
    events = events_of_type(Inputs(spark, data_dir).events, SUBSCRIPTION)
    return distinct_events(events, "user_id", "time_utc", "channel_id")


def message_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each direct message with its conversation key: the pair of user ids, lower id first."""
    return distinct_events(direct_messages(Inputs(spark, data_dir).events), *PAIR)


def device_local_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's local time in the time zone reported by its device."""
    events = distinct_events(Inputs(spark, data_dir).events, "time_utc", "timezone")
    return events.withColumn("local_time", local_time())


def event_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reporting year, month and ISO week of each event."""
    return distinct_events(Inputs(spark, data_dir).events, "time_utc").withColumns(
        calendar_keys()
    )


def account_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of days between each user's first and last event."""
    days_observed = elapsed_days(F.min("time_utc"), F.max("time_utc"))
    return (
        Inputs(spark, data_dir)
        .events.groupBy("user_id")
        .agg(days_observed.alias("days_observed"))
    )


def load_audit(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Return the row count of each daily load with this run's processing timestamp."""
    load_counts = (
        Inputs(spark, data_dir)
        .events.groupBy("load_date")
        .agg(count("*").alias("row_count"))
    )
    return load_counts.withColumn("processed_dttm", processed_at(as_of))


def event_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicates, late events, invalid coordinates and unknown event types or time zones per daily load."""
    return quality.event_quality_report(Inputs(spark, data_dir).events)


def impossible_travel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events over 100 km from the user's previous position that imply a speed above 1000 km/h."""
    return quality.impossible_travel(Inputs(spark, data_dir).events)


def heavy_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact coordinates reported by at least one in 5,000 events with a valid position."""
    return quality.heavy_points(Inputs(spark, data_dir).events)
