"""Reports on city stays and transitions between consecutive events."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    date_from_unix_date,
    date_sub,
    explode,
    inline,
    lead,
    lit,
    percentile_approx,
    sequence,
    struct,
    unix_date,
    when,
)

from waypost.functions.clock import elapsed_days, elapsed_seconds, utc_day
from waypost.functions.geo import distance_between
from waypost.mobility.trajectories import Trajectories
from waypost.operators.timeline import lag

QUANTILES = {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99}


def previous_event(trajectories: Trajectories) -> DataFrame:
    """Return each located event with the city and time of the user's previous located event."""
    columns = ("event_id", "user_id", "time_utc", "city")
    return trajectories.timeline.scan_distinct(
        trajectories.points.select(*columns),
        previous_city=lag("city"),
        previous_date=lag("time_utc"),
    ).select(*columns, "previous_city", "previous_date")


def city_change_gaps(trajectories: Trajectories) -> DataFrame:
    """Extend :func:`previous_event` with the inactivity gap in days before each city change."""
    gap_days = when(
        col("city") != col("previous_city"), elapsed_days("previous_date", "time_utc")
    )
    return previous_event(trajectories).withColumn("gap_days", gap_days)


def city_changes(trajectories: Trajectories) -> DataFrame:
    """Return every move, numbered per user, with the distance between the two events' coordinates."""
    return trajectories.moves.select(
        "event_id",
        "user_id",
        (col("stay_no") - 1).alias("change_no"),
        "time_utc",
        "previous_city",
        "city",
        distance_between("previous_", "").alias("distance_km"),
    )


def city_stays(trajectories: Trajectories) -> DataFrame:
    """Return every stay with its duration in days."""
    days = elapsed_days("arrived_at", "ended_at").alias("days_in_city")
    return trajectories.stays.select(
        "user_id",
        "stay_no",
        "city",
        "arrived_at",
        "ended_at",
        days,
        "is_open",
        "is_long",
    )


def long_stays(trajectories: Trajectories) -> DataFrame:
    """Return stays that meet the minimum duration for a home city."""
    return city_stays(trajectories).filter("is_long").drop("is_long")


def stay_length_quantiles(
    trajectories: Trajectories, accuracy: int = 10_000
) -> DataFrame:
    """Return duration quantiles of completed stays per city, with a relative rank error of at most ``1 / accuracy``."""
    quantiles = percentile_approx(
        elapsed_seconds("arrived_at", "ended_at"), list(QUANTILES.values()), accuracy
    )
    return (
        trajectories.stays.filter(~col("is_open"))
        .groupBy("city")
        .agg(count("*").alias("stays"), quantiles.alias("lengths"))
        .select(
            "city",
            "stays",
            *(
                col("lengths")[index].alias(name)
                for index, name in enumerate(QUANTILES)
            ),
        )
    )


def city_daily_presence(trajectories: Trajectories) -> DataFrame:
    """Count, per city and day, the users whose stay covers that day and how many of them were active.

    Exploding stays into days would produce O(users * days) rows. Instead, each stay contributes +1 to its city on its
    first day and -1 after its last, and a running sum gives the daily count.
    """
    first_day = utc_day("arrived_at")
    last_day = utc_day("ended_at")
    stays = trajectories.stays.select(
        "user_id", "city", first_day.alias("first_day"), last_day.alias("last_day")
    )
    is_multi_day = (col("first_day") < col("last_day")).cast("int")
    # A user's stays in one city can overlap only on their first or last day. Those boundary days use a distinct user
    # count, and the running sum covers only the days strictly inside a stay.
    boundaries = array(
        struct(
            col("first_day").alias("day"),
            is_multi_day.alias("begun"),
            lit(0).alias("ended"),
        ),
        struct(
            col("last_day").alias("day"),
            lit(0).alias("begun"),
            is_multi_day.alias("ended"),
        ),
    )
    daily_deltas = (
        stays.select("user_id", "city", inline(boundaries))
        .groupBy("city", "day")
        .agg(
            count_distinct("user_id").alias("at_an_end"),
            F.sum("begun").alias("begun"),
            F.sum("ended").alias("ended"),
        )
    )
    city_window = Window.partitionBy("city").orderBy("day")
    boundary_day_count = col("staying_on") - col("begun") + col("at_an_end")
    daily_presence = (
        daily_deltas.withColumns(
            {
                "staying_on": F.sum(col("begun") - col("ended")).over(city_window),
                "until": coalesce(date_sub(lead("day").over(city_window), 1), "day"),
            }
        )
        .withColumn(
            "presence_date", explode(sequence(unix_date("day"), unix_date("until")))
        )
        .withColumn("presence_date", date_from_unix_date("presence_date"))
        .withColumn(
            "present_users",
            when(col("presence_date") == col("day"), boundary_day_count).otherwise(
                col("staying_on")
            ),
        )
        .filter(col("present_users") > 0)
        .select("city", "presence_date", "present_users")
    )
    daily_active_users = trajectories.points.groupBy(
        "city", utc_day().alias("presence_date")
    ).agg(count_distinct("user_id").alias("active_users"))
    return daily_presence.join(
        daily_active_users, ["city", "presence_date"], "left"
    ).fillna(0, ["active_users"])
