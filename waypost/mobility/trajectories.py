"""Order each user's located events and segment them into stays.

A *stay* is a run of consecutive events in one city. It lasts from its first event until the next stay begins; the
final, *open* stay lasts until the user's last event. A user's *home* is the city of their latest *long* stay.
"""

from collections.abc import Sequence
from datetime import timedelta
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    max_by,
    nullif,
    sort_array,
    struct,
    when,
)

from waypost.functions.clock import interval_literal
from waypost.locating.boxes import in_closest_box
from waypost.operators.nearest_city import locate_events
from waypost.operators.spread import Spread
from waypost.operators.timeline import Timeline, lead, lag, running_count
from waypost.sources.scratch import materialize

# Minimum stay duration for a city to qualify as a user's home.
HOME_STAY = timedelta(days=27)

DETAILS = ("latitude", "longitude", "timezone")
TRAJECTORY_COLUMNS = ("event_id", "user_id", "time_utc", *DETAILS)


def home_city_agg() -> Column:
    """Return an aggregate that selects the home city from a user's stays or milestones (null if no stay is long)."""
    return max_by("city", when(col("is_long"), col("stay_no")))


class Trajectories:
    """Located events for all users. One instance can be reused across reports.

    ``points`` has ``user_id``, ``time_utc``, ``event_id`` and ``city``. Duplicates are allowed: they sort next to the
    original row and have the same city, so they do not affect stays.
    """

    def __init__(
        self,
        points: DataFrame,
        timeline: Timeline | None = None,
        home_stay: timedelta = HOME_STAY,
    ):
        self.points = points
        self.timeline = timeline or Timeline(points)
        self.home_stay = home_stay

    @classmethod
    def of(
        cls,
        events: DataFrame,
        cities: DataFrame,
        details: Sequence[str] = DETAILS,
        home_stay: timedelta = HOME_STAY,
        box_deg: float | None = None,
        spread: Spread | None = None,
    ) -> "Trajectories":
        """Build trajectories from all events with a valid position or, if ``box_deg`` is set, inside a city's box.

        ``details`` lists extra columns to carry through the shuffle. Distances need the coordinates and local times
        need the time zone; most reports need neither. Pass a precomputed ``spread`` to skip counting and sampling.
        """
        located_events = (
            locate_events(events, cities)
            if box_deg is None
            else in_closest_box(events, cities, box_deg)
        )
        points = located_events.select(
            "event_id", "user_id", "time_utc", "city", *details
        )
        return cls(points, Timeline(events, spread=spread), home_stay)

    @cached_property
    def milestones(self) -> DataFrame:
        """Events that start a stay (``is_arrival``) or are the user's last event (``is_last``).

        Each row has the preceding event's ``previous_*`` values and its stay's number, end time and ``is_long`` flag.
        """
        points = self.points
        if self.timeline.is_sliced:
            # Each sliced scan reads high-volume users twice, so reduce and materialize the input first.
            points = materialize(self.timeline.run_ends(points, "city"), "run-ends")
        lag_cols = [
            name
            for name in ("city", "time_utc", "latitude", "longitude")
            if name in points.columns
        ]
        flagged_points = self.timeline.scan(
            points,
            next_event_id=lead("event_id"),
            **{f"previous_{name}": lag(name) for name in lag_cols},
        ).withColumns(
            {
                "is_arrival": ~col("city").eqNullSafe(col("previous_city")),
                "is_last": col("next_event_id").isNull(),
            }
        )
        stay_boundaries = self.timeline.scan(
            flagged_points.filter(col("is_arrival") | col("is_last")),
            stay_no=running_count(col("is_arrival")),
            next_city=lead("city"),
            next_time_utc=lead("time_utc"),
        )
        ended_at = coalesce("next_time_utc", "time_utc")
        return stay_boundaries.withColumns(
            {
                "next_city": nullif("next_city", "city"),
                "ended_at": ended_at,
                "is_long": col("is_arrival")
                & (ended_at - col("time_utc") >= interval_literal(self.home_stay)),
            }
        )

    @cached_property
    def stays(self) -> DataFrame:
        """One row per stay, represented by its first event, with ``previous_city`` and ``next_city``."""
        return self.milestones.filter("is_arrival").withColumns(
            {"arrived_at": col("time_utc"), "is_open": col("next_city").isNull()}
        )

    @cached_property
    def moves(self) -> DataFrame:
        """Events whose city differs from that of the user's previous event."""
        return self.stays.filter(col("previous_city").isNotNull())

    @cached_property
    def users(self) -> DataFrame:
        """One row per user: ``home_city``, the sorted ``travel_array`` and the ``last`` event as a struct."""
        event_struct = struct(
            *(name for name in self.points.columns if name != "user_id")
        )
        return self.milestones.groupBy("user_id").agg(
            home_city_agg().alias("home_city"),
            sort_array(collect_set("city")).alias("travel_array"),
            F.max(when(col("is_last"), event_struct)).alias("last"),
        )
