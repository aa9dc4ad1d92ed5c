"""Event log filtering and deduplication shared by the reports."""

from pyspark.sql import DataFrame

from waypost.functions.columns import ColumnOrName
from waypost.functions.events import activity_flags, is_type


def events_of_type(events: DataFrame, event_type: str) -> DataFrame:
    """Return the events whose type exactly matches ``event_type``."""
    return events.filter(is_type(event_type))


def distinct_events(events: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Deduplicate events, returning ``event_id`` and ``columns``.

    Rows with the same id are exact duplicates, so only the selected columns need to be shuffled, and partial
    aggregation drops duplicates before the shuffle. Min, max and set aggregations are unaffected by duplicates and
    can skip this step.
    """
    return events.select("event_id", *columns).distinct()


def distinct_activity(events: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Deduplicate with :func:`distinct_events`, including ``user_id`` and a boolean flag for each activity metric."""
    flags = [flag.alias(name) for name, flag in activity_flags().items()]
    return distinct_events(events, "user_id", *columns, *flags)
