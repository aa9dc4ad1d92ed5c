"""Infer users' home cities using the long-stay rule or the first-move rule."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lag,
    lead,
    max_by,
    row_number,
    when,
)

from waypost.functions.clock import interval_literal, elapsed_days, month_start
from waypost.mobility.trajectories import Trajectories, home_city_agg


def home_city(trajectories: Trajectories, include_open_stay: bool = True) -> DataFrame:
    """Return the home city of each user who has one. ``include_open_stay=False`` considers only completed stays."""
    long_stays = trajectories.stays.filter("is_long")
    if not include_open_stay:
        long_stays = long_stays.filter(~col("is_open"))
    return long_stays.groupBy("user_id").agg(home_city_agg().alias("home_city"))


def first_move_home_city(trajectories: Trajectories) -> DataFrame:
    """Return the origin of each user's first move, if the move follows an inactivity gap of at least ``home_stay``."""
    gap = col("time_utc") - col("previous_time_utc")
    return trajectories.moves.filter(
        (col("stay_no") == 2) & (gap >= interval_literal(trajectories.home_stay))
    ).select(
        "user_id",
        col("previous_city").alias("home_city"),
        col("time_utc").alias("moved_at"),
        elapsed_days("previous_time_utc", "time_utc").alias("days_in_city"),
    )


def home_with_visits(trajectories: Trajectories) -> DataFrame:
    """Return one row per user and visited city, including home, for users who have a home city."""
    visits = trajectories.stays.groupBy("user_id", "city").agg(
        count("*").alias("stays"),
        F.min("arrived_at").alias("first_arrived_at"),
        F.max(when(col("is_long"), col("stay_no"))).alias("last_long_stay"),
    )
    # Each user's window partition has at most one row per city.
    home_city_col = max_by("city", "last_long_stay").over(Window.partitionBy("user_id"))
    return (
        visits.withColumn("home_city", home_city_col)
        .filter(col("home_city").isNotNull())
        .select("user_id", "home_city", "city", "stays", "first_arrived_at")
    )


def home_city_history(trajectories: Trajectories) -> DataFrame:
    """Return each user's home city history. A period runs from its first long stay until the next period starts."""
    # Long stays do not overlap, so the date range bounds the size of each user's window partition.
    user_window = Window.partitionBy("user_id").orderBy("arrived_at", "event_id")
    return (
        trajectories.stays.filter("is_long")
        .withColumn("earlier_home", lag("city").over(user_window))
        .filter(~col("city").eqNullSafe(col("earlier_home")))
        .select(
            "user_id",
            row_number().over(user_window).cast("long").alias("period_no"),
            col("city").alias("home_city"),
            col("arrived_at").alias("valid_from"),
            lead("arrived_at").over(user_window).alias("valid_to"),
        )
    )


def resident_visitor_mix(trajectories: Trajectories) -> DataFrame:
    """Count each city's monthly active users, split into residents, visitors and users with no known home."""
    # At most one row per user, city and month, so no user can skew the join.
    monthly_users = trajectories.points.select(
        "user_id", "city", month_start().alias("month_start")
    ).distinct()
    return (
        monthly_users.join(home_city(trajectories), "user_id", "left")
        .groupBy("city", "month_start")
        .agg(
            count_if(col("home_city") == col("city")).alias("residents"),
            count_if(col("home_city") != col("city")).alias("visitors"),
            count_if(col("home_city").isNull()).alias("unsettled"),
        )
    )
