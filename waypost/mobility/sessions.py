"""Sessionize events by user and city. Events in other cities do not interrupt a session."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from waypost.functions.clock import interval_literal, time_bucket

SESSION_GAP = timedelta(minutes=30)
SESSION_KEY = ["user_id", "city"]


def single_event_sessions(points: DataFrame) -> DataFrame:
    """Convert deduplicated, located events into single-event sessions for :func:`merge_sessions`."""
    return points.selectExpr(
        *SESSION_KEY, "time_utc AS started_at", "time_utc AS ended_at", "1L AS events"
    )


def merge_sessions(sessions: DataFrame, max_gap: timedelta = SESSION_GAP) -> DataFrame:
    """Merge sessions that overlap or are at most ``max_gap`` apart, summing their event counts.

    Sessions that start in the same ``max_gap``-wide time bucket always merge, so they are pre-aggregated. The window
    then processes at most one row per bucket, however active the user is.
    """
    session_aggs = [
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("events").alias("events"),
    ]
    window = Window.partitionBy(*SESSION_KEY).orderBy("started_at")
    idle_time = col("started_at") - F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        sessions.groupBy(*SESSION_KEY, time_bucket("started_at", max_gap))
        .agg(*session_aggs)
        .withColumn("after_break", idle_time > interval_literal(max_gap))
        .withColumn(
            "session_no",
            count_if("after_break").over(
                window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .groupBy(*SESSION_KEY, "session_no")
        .agg(*session_aggs)
        .drop("session_no")
    )
