"""Impute missing event coordinates. Most reactions and subscriptions have none but are still reported by location."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, struct, when

from waypost.functions.columns import ColumnOrName
from waypost.functions.events import MESSAGE, is_type
from waypost.functions.geo import has_position
from waypost.operators.timeline import SLICE_COLUMN, Timeline, latest


def impute_locations(events: DataFrame, *extra_cols: ColumnOrName) -> DataFrame:
    """Return one row per event, forward-filling a missing position from the user's last geotagged message.

    ``source_event_id`` identifies the event that supplied the position. It and the coordinates are null if there is
    none. Apart from ids and time, only ``extra_cols`` are carried through the shuffle.
    """
    position = when(
        has_position(),
        struct("latitude", "longitude", col("event_id").alias("source_event_id")),
    )
    projected = events.select(
        "event_id",
        "user_id",
        "time_utc",
        position.alias("_own"),
        is_type(MESSAGE).alias("_lends"),
        *extra_cols
    )
    return (
        Timeline(events)
        .scan_distinct(projected, _lent=latest(when(col("_lends"), col("_own"))))
        .withColumn("_source", coalesce("_own", "_lent"))
        .select("*", "_source.*")
        .drop("_own", "_lends", "_lent", "_source", SLICE_COLUMN)
    )
