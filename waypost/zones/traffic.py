"""Message traffic between cities."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, explode, lit, when

from waypost.functions.events import is_direct_message
from waypost.functions.geo import has_position
from waypost.operators.nearest_city import locate_events
from waypost.operators.timeline import Timeline, latest

# Location updates sort before incoming messages with the same timestamp, so the as-of join is inclusive.
_EVENT_ORDER_COLUMNS = ("time_utc", "is_incoming", "event_id")


def _expand_events_by_participant(events: DataFrame) -> DataFrame:
    """Emit each event as a location update for its user, plus an incoming row for each direct message's recipient."""
    incoming_flags = when(is_direct_message(), lit([False, True])).otherwise(
        lit([False])
    )
    participant_id = when(col("is_incoming"), col("recipient_id")).otherwise(
        col("user_id")
    )
    return events.withColumn("is_incoming", explode(incoming_flags)).withColumn(
        "subject", participant_id
    )


def intercity_messages(events: DataFrame, cities: DataFrame) -> DataFrame:
    """Count geolocated direct messages by the sender's city and the recipient's last known city, if any.

    The as-of join is implemented by sorting messages into the recipient's location history, which avoids join fan-out.
    """
    timeline = Timeline(
        _expand_events_by_participant(events.filter(has_position())),
        "subject",
        _EVENT_ORDER_COLUMNS,
    )
    participant_events = _expand_events_by_participant(
        locate_events(events, cities)
    ).select("subject", *_EVENT_ORDER_COLUMNS, "user_id", "city")
    return (
        timeline.scan_distinct(
            participant_events, to_city=latest(when(~col("is_incoming"), col("city")))
        )
        .filter("is_incoming")
        .groupBy(col("city").alias("from_city"), "to_city")
        .agg(
            count("*").alias("messages"),
            count_distinct("user_id").alias("senders"),
            count_distinct("subject").alias("recipients"),
        )
    )
