"""Encounter detection: users who were in the same place at about the same time."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, explode, sequence

from waypost.functions.clock import interval_literal, time_bucket, utc_day
from waypost.functions.geo import POSITION, distance_between, has_position
from waypost.functions.keys import PAIR
from waypost.operators.events import distinct_events
from waypost.operators.grid import CELL, Grid, filter_by_bounding_box, with_coarse_boxes
from waypost.operators.patches import (
    enclosing_circles,
    may_be_within_radius,
    all_within_radius,
)
from waypost.operators.sieve import split_by_bloom_filter
from waypost.operators.skew import HotKeys, join_in_blocks
from waypost.operators.spatial import rename_for_side, radius_join
from waypost.social.positions import NEARBY_KM
from waypost.sources.scratch import materialize

ENCOUNTER_GAP = timedelta(minutes=30)

# Grid cell and time bucket sizes, as multiples of the radius and gap. Chosen so a visit spans two join keys on average.
CELL_RADII = 8.0
SLOT_GAPS = 6

# A visit is one user in one grid cell during one period. Longitudes 180 and -180 share a cell, hence `eastern`.
_VISIT_KEY = ["user_right", "right_cell", "right_period", "right_eastern"]
_LEFT_EVENT_COLUMNS = [
    "user_left",
    "left_event_id",
    "left_time_utc",
    "left_latitude",
    "left_longitude",
]


def encounters(
    events: DataFrame, radius_km: float = NEARBY_KM, gap: timedelta = ENCOUNTER_GAP
) -> DataFrame:
    """Return user pairs with events at most ``radius_km`` and ``gap`` apart, summarizing the left user's matches.

    A direct self-join of events would be quadratic for even one busy account, so each event is first joined to other
    users' nearby visits. A visit entirely within the radius is a confirmed match; only the remaining visits need an
    exact check of their positions. ``events`` is read several times, so it should be cheap to scan.
    """
    grid = Grid(CELL_RADII * radius_km)
    bucket_size = SLOT_GAPS * gap
    geotagged = events.filter(has_position()).select(
        "event_id", "user_id", "time_utc", *POSITION
    )
    point_count = geotagged.count()
    # Duplicates do not affect visits and are dropped at the end. Only hot keys justify a shuffle to deduplicate early.
    if HotKeys.find(geotagged, "event_id", point_count).salts:
        geotagged = materialize(
            distinct_events(geotagged, "user_id", "time_utc", *POSITION), "points"
        )
    points = grid.place(geotagged).withColumn(
        "slot", time_bucket("time_utc", bucket_size)
    )

    # A period is two gaps long, so any time between `since` and `until` is within one gap of the first or last event.
    visit_keys = [
        col("user_id"),
        col(CELL),
        time_bucket("time_utc", 2 * gap),
        col("longitude") > 0,
    ]
    visit_events = points.withColumns(dict(zip(_VISIT_KEY, visit_keys)))
    time_bounds = [
        (F.min("time_utc") - interval_literal(gap)).alias("since"),
        (F.max("time_utc") + interval_literal(gap)).alias("until"),
    ]

    buckets = explode(
        sequence(time_bucket("since", bucket_size), time_bucket("until", bucket_size))
    )
    visits = _prefix_position_columns(
        enclosing_circles(visit_events, _VISIT_KEY, time_bounds), "middle"
    ).withColumn("slot", buckets)
    # This is the largest shuffle. Drop the columns that can be derived from `since` and recompute them afterwards.
    visit_cells = with_coarse_boxes(
        grid.cover(visits, col("extent_km") + radius_km, "middle_")
    )
    visit_cells = visit_cells.withColumn("length", col("until") - col("since")).drop(
        "until", "right_period"
    )
    period = time_bucket(col("since") + interval_literal(gap), 2 * gap)
    matches = (
        join_in_blocks(
            visit_cells,
            rename_for_side(points, "left", keep=[CELL, "slot"]),
            [CELL, "slot"],
            ["left_event_id"],
        )
        .filter(
            (col("user_left") < col("user_right"))
            & (col("left_time_utc") >= col("since"))
        )
        .withColumn("right_period", period)
    )
    candidates = materialize(
        filter_by_bounding_box(matches, "middle_", "left_")
        .filter(col("left_time_utc") - col("since") <= col("length"))
        .withColumn("distance_km", distance_between("left_", "middle_"))
        .filter(may_be_within_radius(col("extent_km"), radius_km))
        .select(
            *_VISIT_KEY,
            *_LEFT_EVENT_COLUMNS,
            all_within_radius(col("extent_km"), radius_km).alias("sure"),
        ),
        "candidates",
    )

    unverified = candidates.filter(~col("sure"))
    unverified_keys = unverified.select(*_VISIT_KEY)
    bloom_matches = split_by_bloom_filter(
        visit_events, unverified_keys, point_count
    ).suspects
    visit_positions = (
        bloom_matches.groupBy(*_VISIT_KEY, *POSITION)
        .agg(*time_bounds)
        .join(unverified_keys.distinct(), _VISIT_KEY, "left_semi")
    )
    match_columns = [*PAIR, "left_event_id", "left_time_utc"]
    return (
        match_visit_positions(
            unverified, materialize(visit_positions, "spots"), radius_km
        )
        .select(*match_columns)
        .union(candidates.filter("sure").select(*match_columns))
        .distinct()
        .groupBy(*PAIR)
        .agg(
            count("*").alias("left_events"),
            count_distinct(utc_day("left_time_utc")).alias("encounter_days"),
            F.min("left_time_utc").alias("first_at"),
            F.max("left_time_utc").alias("last_at"),
        )
    )


def match_visit_positions(
    candidates: DataFrame, positions: DataFrame, radius_km: float
) -> DataFrame:
    """Join candidate events to visit positions within the radius and time range. Large visits are split among tasks."""
    return radius_join(
        candidates,
        _prefix_position_columns(positions, "right"),
        radius_km,
        _VISIT_KEY,
        _in_time_range(),
    )


def _in_time_range() -> Column:
    return col("left_time_utc").between(col("since"), col("until"))


def _prefix_position_columns(df: DataFrame, prefix: str) -> DataFrame:
    return df.withColumnsRenamed({name: f"{prefix}_{name}" for name in POSITION})
