"""Activity rankings for cities and map cells."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    row_number,
    when,
)

from waypost.functions.events import MESSAGE, REACTION, SUBSCRIPTION, is_type
from waypost.functions.geo import has_position, map_cell
from waypost.operators.events import distinct_activity, distinct_events
from waypost.operators.nearest_city import locate_events
from waypost.operators.ranking import rank_cities

_ACTIVITY_EVENT_TYPES = {
    "messages": MESSAGE,
    "reactions": REACTION,
    "subscriptions": SUBSCRIPTION,
}


def rank_cities_by_activity(
    events: DataFrame, cities: DataFrame, top_n: int | None = None
) -> DataFrame:
    """Rank cities by total messages, reactions and subscriptions."""
    city_counts = (
        distinct_activity(locate_events(events, cities), "city")
        .groupBy("city")
        .agg(
            *(count_if(name).alias(name) for name in _ACTIVITY_EVENT_TYPES),
            count_distinct("user_id").alias("users"),
        )
        .withColumn("activity", sum(map(col, _ACTIVITY_EVENT_TYPES)))
    )
    return rank_cities(city_counts, "activity", "activity_rank", top_n)


def rank_cities_by_registrations(
    events: DataFrame, cities: DataFrame, top_n: int | None = None
) -> DataFrame:
    """Rank all cities with at least one event by registration count."""
    is_registration = col("registration_id").isNotNull()
    # Other events only keep their city in the ranking, so null their IDs to deduplicate per city before the shuffle.
    id_columns = [
        when(is_registration, col(name)).alias(name) for name in ("event_id", "user_id")
    ]
    city_counts = (
        locate_events(events, cities)
        .select("city", *id_columns)
        .distinct()
        .groupBy("city")
        .agg(
            count("event_id").alias("registrations"),
            count_distinct("user_id").alias("registered_users"),
        )
    )
    return rank_cities(city_counts, "registrations", "registration_rank", top_n)


def find_activity_hotspots(events: DataFrame, top_n: int = 100) -> DataFrame:
    """Return the ``top_n`` 0.01-degree cells by distinct users with a message, reaction or subscription."""
    activity_events = events.filter(
        has_position() & col("event_type").isin(*_ACTIVITY_EVENT_TYPES.values())
    )
    sort_columns = [
        desc("users"),
        desc(sum(map(col, _ACTIVITY_EVENT_TYPES))),
        "cell_lat",
        "cell_lon",
    ]
    return (
        distinct_events(activity_events, "user_id", "event_type", *map_cell())
        .groupBy("cell_lat", "cell_lon")
        .agg(
            count_distinct("user_id").alias("users"),
            *(
                count_if(is_type(event_type)).alias(name)
                for name, event_type in _ACTIVITY_EVENT_TYPES.items()
            ),
        )
        .orderBy(*sort_columns)
        .limit(top_n)
        .withColumn("hotspot_rank", row_number().over(Window.orderBy(*sort_columns)))
    )
