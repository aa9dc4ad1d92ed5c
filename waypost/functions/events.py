"""Event types and expressions for filtering, ordering and counting events."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import col

from waypost.functions.clock import timestamp_literal

# Values of `event_type`. Matching is exact and case-sensitive: 'Message' does not match 'message'.
MESSAGE = "message"
REACTION = "reaction"
SUBSCRIPTION = "subscription"
REGISTRATION = "registration"
EVENT_TYPES = (MESSAGE, REACTION, SUBSCRIPTION, REGISTRATION)

# Timestamps can tie and ids are not chronological, so the sort key needs both.
EVENT_ORDER = ("time_utc", "event_id")


def is_type(event_type: str) -> Column:
    return col("event_type") == event_type


def is_direct_message() -> Column:
    """Match messages sent to another user, excluding channel posts and messages to self."""
    return is_type(MESSAGE) & (col("recipient_id") != col("user_id"))


def happened_before(cutoff: date) -> Column:
    return col("time_utc") < timestamp_literal(cutoff)


def activity_flags() -> dict[str, Column]:
    """Map each activity metric to a predicate for the events that count towards it.

    Messages are identified by ``event_type``. The other metrics use their own id column, regardless of event type.
    """
    return {
        "messages": is_type(MESSAGE),
        "reactions": col("reaction_id").isNotNull(),
        "subscriptions": col("subscription_id").isNotNull(),
        "registrations": col("registration_id").isNotNull(),
    }
