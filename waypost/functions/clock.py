"""Date and time helpers for UTC ``timestamp_ntz`` columns, independent of the session time zone."""

from datetime import date, datetime, timedelta, timezone
from functools import cache

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    convert_timezone,
    expr,
    floor,
    lit,
    month,
    trunc,
    weekofyear,
    year,
)

from waypost.functions.columns import ColumnOrName, as_column

SECONDS_PER_DAY = 86_400

# IANA names missing from Java's available zone ids, mapped to their canonical zones.
_ZONE_ALIASES = {
    "EST": "America/Panama",
    "GMT+0": "Etc/GMT",
    "GMT-0": "Etc/GMT",
    "HST": "Pacific/Honolulu",
    "MST": "America/Phoenix",
    "ROC": "Asia/Taipei",
}


@cache
def _get_jvm_zones() -> tuple[str, ...]:
    """Return the IANA time zone names supported by the JVM, which performs the conversion."""
    java = SparkSession.active()._jvm.java
    zone_ids = java.lang.String.join(",", java.time.ZoneId.getAvailableZoneIds()).split(
        ","
    )
    return tuple(sorted(name for name in zone_ids if not name.startswith("SystemV/")))


def iana_zone(column: str) -> Column:
    """Return the time zone in ``column`` if it exactly matches an IANA name, otherwise null.

    Without this check, Spark would accept offsets and abbreviations and fail the job on any other value.
    """
    in_list = ", ".join(f"'{name}'" for name in _get_jvm_zones())
    alias_cases = " ".join(
        f"WHEN {column} = '{name}' THEN '{zone}'"
        for name, zone in _ZONE_ALIASES.items()
    )
    return expr(f"CASE WHEN {column} IN ({in_list}) THEN {column} {alias_cases} END")


def local_time(
    time_utc: ColumnOrName = "time_utc", zone_col: str = "timezone"
) -> Column:
    """Convert UTC to DST-aware local time in the zone given by ``zone_col``. Unknown zones yield null."""
    return convert_timezone(lit("UTC"), iana_zone(zone_col), as_column(time_utc))


def timestamp_literal(value: date | datetime) -> Column:
    """Build a UTC ``timestamp_ntz`` literal. Dates map to midnight, and naive datetimes are treated as UTC."""
    if isinstance(value, datetime) and value.tzinfo is not None:
        value = value.astimezone(timezone.utc).replace(tzinfo=None)
    return lit(value.isoformat()).cast("timestamp_ntz")


def interval_literal(duration: timedelta) -> Column:
    """Build an interval literal of exactly ``duration``."""
    return expr(f"INTERVAL '{duration.total_seconds():.6f}' SECOND")


def processed_at(as_of: datetime | None = None) -> Column:
    """Return the run's UTC timestamp, fixed at call time so that task retries write the same value."""
    return timestamp_literal(as_of or datetime.now(timezone.utc))


def elapsed_seconds(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the seconds from ``start`` to ``end``, truncated to an integer."""
    return (as_column(end) - as_column(start)).cast("long")


def elapsed_days(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return :func:`elapsed_seconds` as fractional days."""
    return elapsed_seconds(start, end) / SECONDS_PER_DAY


def elapsed_hours(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the hours from ``start`` to ``end`` with microsecond precision."""
    return (as_column(end) - as_column(start)).cast("decimal(18,6)").cast(
        "double"
    ) / 3600


def time_bucket(time_utc: ColumnOrName, duration: timedelta) -> Column:
    """Return the index of the timestamp's fixed-width bucket. ``duration`` must be a whole number of seconds."""
    return floor(
        elapsed_seconds(timestamp_literal(date.min), time_utc)
        / duration.total_seconds()
    )


def utc_day(time_utc: ColumnOrName = "time_utc") -> Column:
    return as_column(time_utc).cast("date")


def month_start(time_utc: ColumnOrName = "time_utc") -> Column:
    return trunc(utc_day(time_utc), "month")


def week_start(time_utc: ColumnOrName = "time_utc") -> Column:
    """Return the Monday of the timestamp's ISO week."""
    return trunc(utc_day(time_utc), "week")


def calendar_keys(time_utc: ColumnOrName = "time_utc") -> dict[str, Column]:
    """Return the calendar ``year`` and ``month``, ISO ``week`` and ``week_start`` columns, keyed by name."""
    day = utc_day(time_utc)
    return {
        "year": year(day),
        "month": month(day),
        "week": weekofyear(day),
        "week_start": week_start(day),
    }
