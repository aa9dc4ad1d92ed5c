"""The zone mart. A zone is a city; events without one go to the null zone so totals reconcile with the event log."""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, count_if, greatest, when

from waypost.functions.clock import calendar_keys, month_start, week_start
from waypost.functions.events import activity_flags
from waypost.locating.boxes import in_every_box
from waypost.locating.imputation import impute_locations
from waypost.operators import limits
from waypost.operators.nearest_city import with_city
from waypost.operators.skew import HotKeys
from waypost.operators.spread import Spread

ZONE_COLUMNS = (
    "event_id",
    "user_id",
    "event_type",
    "time_utc",
    "latitude",
    "longitude",
    "reaction_id",
    "subscription_id",
    "registration_id",
)
PERIOD_KEY = ("zone_id", "year", "month", "week", "week_start")

# Maps mart measure names to activity flags. "user" counts registrations, i.e. new users.
_MEASURES = {
    "message": "messages",
    "reaction": "reactions",
    "subscription": "subscriptions",
    "user": "registrations",
}
_ADDITIVE_MEASURES = ("event", *_MEASURES)
_PARTIAL_AGG_KEY = ("user_id", "first_day", "_salt")


def zone_weekly_counts(
    events: DataFrame,
    cities: DataFrame,
    impute: bool = False,
    box_deg: float | None = None,
    spread: Spread | None = None,
) -> DataFrame:
    """Count events and active users per zone, calendar month and ISO week. A week spanning two months has two rows.

    With ``impute``, an event without a position uses that of the user's last geotagged message. With ``box_deg``, an
    event counts in every city whose bounding box of that many degrees contains it, instead of in the nearest city.

    A single shuffle by user and week serves both deduplication and the active user count. The task count scales with
    the input, keeping task size stable. Pass ``spread``, the distribution of events over users, to skip counting and
    sampling the input.
    """
    assign_city = (
        with_city if box_deg is None else partial(in_every_box, box_deg=box_deg)
    )
    # Group by the week's first day within the month, and derive the four calendar keys after aggregation.
    first_day = greatest(week_start(), month_start()).alias("first_day")
    flags = [flag.alias(name) for name, flag in activity_flags().items()]
    if impute:
        activity = assign_city(impute_locations(events, first_day, *flags), cities)
    else:
        activity = assign_city(events, cities).select(
            "event_id", "user_id", first_day, "city", *flags
        )

    event_count, split_points = spread or Spread.of(events, order=["event_id"])
    num_partitions = limits.task_count(events, event_count)
    if not impute and len(set(split_points)) < len(split_points):
        # One event's duplicates would overload a task and salting cannot split them, so deduplicate before the shuffle.
        activity = activity.distinct()
    hot_keys = HotKeys.from_cuts(split_points)
    salted = hot_keys.salted_by(activity, "user_id", "event_id").repartition(
        num_partitions, *_PARTIAL_AGG_KEY
    )
    return _aggregate_weekly_activity(salted if impute else salted.distinct(), hot_keys)


def _aggregate_weekly_activity(activity: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Pre-aggregate locally by user and salt, then sum per zone and week. Only hot users have multiple salts."""
    counts = {
        "week_event": F.count("*"),
        **{f"week_{name}": count_if(flag) for name, flag in _MEASURES.items()},
    }
    user_id = col("user_id")
    is_hot = hot_keys.contains("user_id")
    active_users = F.count(when(~is_hot, user_id)) + count_distinct(
        when(is_hot, user_id)
    )
    return (
        activity.groupBy("city", *_PARTIAL_AGG_KEY)
        .agg(*(count.alias(name) for name, count in counts.items()))
        .groupBy(col("city").alias("zone_id"), "first_day")
        .agg(
            *(F.sum(name).alias(name) for name in counts),
            active_users.alias("week_active_user"),
        )
        .withColumns(calendar_keys("first_day"))
        .select(*PERIOD_KEY, *counts, "week_active_user")
    )


def zone_month_totals(weekly_counts: DataFrame) -> DataFrame:
    """Add monthly totals to each weekly row. Active users are excluded because they are not additive."""
    window = Window.partitionBy("zone_id", "year", "month")
    return weekly_counts.withColumns(
        {
            f"month_{name}": F.sum(f"week_{name}").over(window)
            for name in _ADDITIVE_MEASURES
        }
    )


def zone_running_totals(weekly_counts: DataFrame) -> DataFrame:
    """Compute all-time running totals of each zone's weekly counts."""
    window = Window.partitionBy("zone_id").orderBy("year", "month", "week_start")
    return weekly_counts.select(
        *PERIOD_KEY,
        *(
            F.sum(f"week_{name}").over(window).alias(f"running_{name}")
            for name in _ADDITIVE_MEASURES
        ),
    )


def zone_events(
    events: DataFrame,
    cities: DataFrame,
    impute: bool = False,
    box_deg: float | None = None,
    spread: Spread | None = None,
) -> DataFrame:
    """Build the zone mart: weekly counts with monthly totals."""
    return zone_month_totals(
        zone_weekly_counts(events, cities, impute, box_deg, spread)
    )
