"""Exact audience metrics per city, for ad planning."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    hour,
    inline,
    lead,
    least,
    lit,
    month,
    struct,
    weekday,
    when,
    year,
)

from waypost.functions.clock import local_time, month_start, utc_day
from waypost.functions.events import EVENT_ORDER
from waypost.functions.geo import has_position
from waypost.operators.events import distinct_events
from waypost.operators.nearest_city import locate_events, with_city
from waypost.operators.skew import HotKeys


def local_hour_activity(events: DataFrame, cities: DataFrame) -> DataFrame:
    """Count events and users per city, local weekday (1 is Monday) and local hour, excluding unknown time zones."""
    return (
        distinct_events(
            locate_events(events, cities),
            "user_id",
            "city",
            local_time().alias("local_time"),
        )
        .groupBy(
            "city",
            (weekday(utc_day("local_time")) + 1).alias("local_weekday"),
            hour("local_time").alias("local_hour"),
        )
        .agg(
            count("local_time").alias("events"),
            count_distinct("user_id").alias("users"),
        )
        # Drop null hours by filtering on the count, so predicate pushdown does not repeat the time zone conversion.
        .filter(col("events") > 0)
    )


def zone_rolling_active_users(
    events: DataFrame, cities: DataFrame, lookbacks: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Count rolling active users (by default over 1, 7 and 28 days) for each city and day with events.

    Each active day adds +1 for the user, then -1 when the lookback expires or on their next active day, whichever is
    first. A running sum of these deltas gives exact distinct counts without exploding rows for every day of the
    lookback. Partitions of both windows hold at most one row per calendar day.
    """
    active_days = (
        locate_events(events, cities)
        .select("city", "user_id", utc_day().alias("day"))
        .distinct()
    )
    next_day = lead("day").over(Window.partitionBy("city", "user_id").orderBy("day"))
    increment = struct(col("day").alias("activity_date"), lit(0).alias("expired_span"))
    decrements = [
        struct(
            least(date_add("day", days), "next_day").alias("activity_date"),
            lit(days).alias("expired_span"),
        )
        for days in lookbacks
    ]
    daily_users = count_if(col("expired_span") == 0)
    columns = {days: f"users_{days}d" for days in lookbacks}
    window = Window.partitionBy("city").orderBy("activity_date")
    return (
        active_days.withColumn("next_day", next_day)
        .select("city", inline(array(increment, *decrements)))
        .groupBy("city", "activity_date")
        .agg(
            daily_users.alias("arrived"),
            *(
                (daily_users - count_if(col("expired_span") == days)).alias(name)
                for days, name in columns.items()
            ),
        )
        .withColumns({name: F.sum(name).over(window) for name in columns.values()})
        .filter(col("arrived") > 0)
        .drop("arrived")
    )


def zone_audience_totals(events: DataFrame, cities: DataFrame) -> DataFrame:
    """Count events and distinct users by city, month and event type, with all subtotals; null means all values."""
    dimensions = ("city", "month_start", "event_type")
    # The cube expands its input eightfold, so pre-aggregate to one row per user and combination of dimensions.
    return (
        distinct_events(
            locate_events(events, cities).withColumn("month_start", month_start()),
            "user_id",
            *dimensions,
        )
        .groupBy("user_id", *dimensions)
        .count()
        .cube(*dimensions)
        .agg(F.sum("count").alias("events"), count_distinct("user_id").alias("users"))
    )


def registration_cohorts(events: DataFrame, cities: DataFrame) -> DataFrame:
    """Compute monthly retention by registration month and the user's first city at or after registration."""
    registrations = (
        events.filter(col("registration_id").isNotNull())
        .groupBy("user_id")
        .agg(F.min("time_utc").alias("registered_at"))
    )
    history = events.select("user_id", *EVENT_ORDER, "latitude", "longitude")
    geotagged_event = when(
        has_position(), struct(*EVENT_ORDER, "latitude", "longitude")
    )
    active_months = (
        HotKeys.find(events, "user_id")
        .join(history, registrations, "user_id")
        .filter(col("time_utc") >= col("registered_at"))
        .groupBy(
            "user_id",
            month_start("registered_at").alias("cohort_month"),
            month_start().alias("month"),
        )
        .agg(F.min(geotagged_event).alias("first_seen"))
        .withColumn(
            "first_seen", F.min("first_seen").over(Window.partitionBy("user_id"))
        )
        .select("cohort_month", "month", "first_seen.latitude", "first_seen.longitude")
    )
    month_offset = (
        12 * (year("month") - year("cohort_month"))
        + month("month")
        - month("cohort_month")
    )
    # Registration counts as activity, so the whole cohort is active in its first month.
    cohort_users = F.max("active_users").over(
        Window.partitionBy("city", "cohort_month")
    )
    return (
        with_city(active_months, cities)
        .groupBy("city", "cohort_month", month_offset.alias("month_offset"))
        .agg(count("*").alias("active_users"))
        .select(
            "city",
            "cohort_month",
            "month_offset",
            cohort_users.alias("cohort_users"),
            "active_users",
        )
        .withColumn("retention", col("active_users") / col("cohort_users"))
    )
