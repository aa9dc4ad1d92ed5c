"""Column expressions match hand-computed values."""

import math
from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql.functions import lit

from tests.rows import event, make_events_df, values
from waypost.eventlog.queries import keyed_rows, load_audit
from waypost.functions import clock, geo


def evaluate(spark, *columns):
    return tuple(spark.range(1).select(*columns).first())


def test_haversine_distances(spark):
    cases = {
        (-33.865, 151.2094, -37.8136, 144.9631): 713.704668,
        (0, 0, 0, 1): 111.194927,
        (0, 0, 0, 180): 20015.086796,
        (0, 179.999, 0, -179.999): 0.222390,
        (89.999, 0, 89.999, 180): 0.222390,
        (0, 0, 0.00899, 0): 0.999642,
        (12, 34, 12, 34): 0.0,
        (None, 0, 0, 0): None,
        (0, 0, 0, math.nan): None,
        (math.inf, 0, 0, 0): None,
    }
    distances = evaluate(
        spark,
        *(
            geo.haversine_km(*(lit(value).cast("double") for value in case))
            for case in cases
        ),
    )
    assert distances == pytest.approx(tuple(cases.values()), abs=1e-6)


def test_has_position_requires_coordinates_in_range(spark):
    valid = [(0.0, 0.0), (90.0, 180.0), (-90.0, -180.0)]
    invalid = [
        (90.1, 0.0),
        (0.0, -180.1),
        (None, 0.0),
        (math.nan, 0.0),
        (0.0, -math.inf),
    ]
    events = make_events_df(spark, [event(1, at=point) for point in valid + invalid])
    assert values(events.filter(geo.has_position()), "event_id") == [(1,), (2,), (3,)]
    assert events.filter(geo.lacks_position()).count() == len(invalid)


def test_converts_utc_to_local_time(spark):
    new_year = datetime(2024, 1, 1)
    cases = [
        (datetime(2024, 4, 6, 15, 30), "Australia/Sydney", datetime(2024, 4, 7, 2, 30)),
        (datetime(2024, 4, 6, 16, 30), "Australia/Sydney", datetime(2024, 4, 7, 2, 30)),
        (
            datetime(2024, 3, 10, 2, 30),
            "Australia/Sydney",
            datetime(2024, 3, 10, 13, 30),
        ),
        (new_year, "Australia/Adelaide", datetime(2024, 1, 1, 10, 30)),
        (new_year, "Australia/Darwin", datetime(2024, 1, 1, 9, 30)),
        (new_year, "UTC", new_year),
        (new_year, "EST", datetime(2023, 12, 31, 19)),
        (new_year, "ROC", datetime(2024, 1, 1, 8)),
        *(
            (new_year, tz, None)
            for tz in (
                None,
                "",
                "PST",
                "+10:00",
                "australia/sydney",
                "SystemV/EST5",
                " UTC",
            )
        ),
    ]
    events = make_events_df(
        spark, [event(1, time_utc=utc, timezone=tz) for utc, tz, _ in cases]
    )
    actual = values(events.select("event_id", clock.local_time()))
    assert [local for _, local in actual] == [local for _, _, local in cases]


def test_calendar_keys_use_calendar_year_not_iso_week_year(spark):
    keys = clock.calendar_keys(clock.timestamp_literal(datetime(2024, 12, 31, 23, 59)))
    assert evaluate(spark, *keys.values()) == (2024, 12, 1, date(2024, 12, 30))


def test_elapsed_time_ignores_session_timezone_dst(spark):
    start = datetime(2024, 3, 9, 12, 0, 0, 900_000)
    bounds = clock.timestamp_literal(start), clock.timestamp_literal(
        start + timedelta(days=1, microseconds=-1)
    )
    days, hours = evaluate(
        spark, clock.elapsed_days(*bounds), clock.elapsed_hours(*bounds)
    )
    assert days == 86_399 / 86_400
    assert hours == pytest.approx(24 - 1 / 3.6e9, abs=1e-12)


def test_processing_timestamp_is_utc(spark, odd_dir):
    noon_in_brisbane = datetime(2025, 2, 1, 12, tzinfo=timezone(timedelta(hours=10)))
    assert set(
        values(load_audit(spark, odd_dir, noon_in_brisbane), "processed_dttm")
    ) == {(datetime(2025, 2, 1, 2),)}
    (now,) = evaluate(spark, clock.processed_at())
    assert abs(
        now.replace(tzinfo=timezone.utc) - datetime.now(timezone.utc)
    ) < timedelta(minutes=5)


def test_surrogate_keys_are_unique_across_duplicate_events(spark, odd_dir):
    row_count, key_count, event_count = (
        keyed_rows(spark, odd_dir)
        .selectExpr("count(*)", "count(DISTINCT event_key)", "count(DISTINCT event_id)")
        .first()
    )
    assert row_count == key_count > event_count
