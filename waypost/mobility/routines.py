"""Infer users' home and work locations from night-time and working-hours activity."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, struct, weekday, when

from waypost.functions.clock import local_time, utc_day
from waypost.functions.geo import (
    MAP_CELL,
    cell_centre,
    has_position,
    haversine_km,
    map_cell,
)
from waypost.operators.events import distinct_events
from waypost.operators.nearest_city import with_city

# Inclusive ranges of local hours. Hours outside DAY_HOURS count as night; WORK_HOURS apply Monday to Friday only.
DAY_HOURS = (7, 19)
WORK_HOURS = (9, 16)

_KINDS = ("home", "work")


def home_work_places(events: DataFrame, cities: DataFrame) -> DataFrame:
    """Return each user's home and work cells, the number of active local dates in each, and the commute distance.

    Cells are ranked by most dates, then most events, then lowest coordinates. Events with no time zone are skipped.
    """
    located_events = with_city(events.filter(has_position()), cities)
    hour = F.hour("local_time")
    day = utc_day("local_time")
    kind_col = when(~hour.between(*DAY_HOURS), "home").when(
        hour.between(*WORK_HOURS) & (weekday(day) < 5), "work"
    )
    cell_stats = (
        distinct_events(
            located_events, "user_id", *map_cell(), local_time().alias("local_time")
        )
        .groupBy("user_id", kind_col.alias("kind"), *MAP_CELL)
        .agg(count_distinct(day).alias("days"), count("*").alias("events"))
    )

    def top_cell_agg(kind: str) -> Column:
        sort_key = struct(-col("days"), -col("events"), *MAP_CELL, "days")
        return F.min(when(col("kind") == kind, sort_key)).alias(kind)

    top_cells = (
        cell_stats.groupBy("user_id")
        .agg(*map(top_cell_agg, _KINDS))
        .dropna(how="all", subset=list(_KINDS))
    )
    return top_cells.select(
        "user_id",
        *(
            col(kind)[name].alias(f"{kind}_{name}")
            for kind in _KINDS
            for name in (*MAP_CELL, "days")
        ),
        haversine_km(
            *(cell_centre(col(kind)[axis]) for kind in _KINDS for axis in MAP_CELL)
        ).alias("commute_km"),
    )
