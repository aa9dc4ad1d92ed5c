"""Predefined queries that stream the event log from a source data directory into a scratch lake."""

from pyspark.sql import DataFrame, SparkSession

from waypost.sources.inputs import Inputs
from waypost.streaming.friends import FriendSuggestions
from waypost.streaming.sinks import LiveTable
from waypost.streaming.source import read_event_stream
from waypost.streaming.stays import CityStays
from waypost.streaming.tables import (
    CurrentCities,
    FirstContacts,
    LocatedEvents,
    OfferAlerts,
    ZoneCounts,
    ZoneSessions,
)

LIVE_TABLES = (
    LocatedEvents,
    ZoneCounts,
    CurrentCities,
    CityStays,
    FirstContacts,
    FriendSuggestions,
    OfferAlerts,
    ZoneSessions,
)


def _catch_up(table_cls: type[LiveTable], inputs: Inputs) -> DataFrame:
    events = read_event_stream(inputs.spark, inputs.path("geo_events"))
    return table_cls(inputs.spark, inputs.scratch_lake()).catch_up(events)


def stream_locate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated events enriched with city and local time."""
    return _catch_up(LocatedEvents, Inputs(spark, data_dir))


def stream_zone_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily activity counts per zone, updated as late events arrive."""
    return _catch_up(ZoneCounts, Inputs(spark, data_dir))


def stream_current_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's current city, local time and visited cities."""
    return _catch_up(CurrentCities, Inputs(spark, data_dir))


def stream_city_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's stays and home city, updated when late events split a stay."""
    return _catch_up(CityStays, Inputs(spark, data_dir))


def stream_first_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first sender and first reply time for each contact pair."""
    return _catch_up(FirstContacts, Inputs(spark, data_dir))


def stream_friend_recommendation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return friend suggestions, added and removed as users move, subscribe and send messages."""
    return _catch_up(FriendSuggestions, Inputs(spark, data_dir))


def stream_offer_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nearest eligible offer for each incoming geotagged message."""
    return _catch_up(OfferAlerts, Inputs(spark, data_dir))


def stream_zone_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's activity sessions per city."""
    return _catch_up(ZoneSessions, Inputs(spark, data_dir))
