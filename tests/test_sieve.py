"""Test that Bloom filtering has no false negatives and prunes unaffected events from the joins of an update."""

from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import pytest

from tests import rows
from tests.rows import event, values
from waypost.operators import limits
from waypost.operators.sieve import split_by_bloom_filter
from waypost.plans import incremental, loads
from waypost.plans.landing import land_events
from waypost.sources import schemas, upsert_table
from waypost.sources.lake import Lake

LOG_SIZE = 1000


@pytest.fixture
def lake(spark, configure, tmp_path) -> Lake:
    """Create a lake where every other event has a position and a pending delivery changes the first event's city."""
    configure(limits.TASK_ROWS.setting, 200)
    lake = Lake(tmp_path / "lake")
    events = rows.assign_ids(
        [event(user, at=None if user % 2 else "A") for user in range(LOG_SIZE)]
    )
    land_events(
        spark, rows.write(tmp_path / "log.parquet", events, schemas.EVENTS), lake
    )
    rows.write(Path(lake.cities, "geo.parquet"), rows.city_rows(), schemas.CITIES)
    rows.write(
        Path(lake.deliveries, "load.parquet"),
        [event(0, at="B", event_id=1, record_id=1)],
        schemas.DELIVERIES,
    )
    return lake


@contextmanager
def rows_searched(spark) -> Iterator[list[int]]:
    """Record the left-side row count of each semi or anti join within the context."""
    df_cls, row_counts = type(spark.range(0)), []
    original_join = df_cls.join

    def count_and_join(left_df, right_df, on=None, how=None):
        if how in ("left_semi", "left_anti"):
            row_counts.append(left_df.count())
        return original_join(left_df, right_df, on, how)

    with mock.patch.object(df_cls, "join", count_and_join):
        yield row_counts


@pytest.mark.usefixtures("tight_limits")
@pytest.mark.parametrize(
    "words, kind, most",
    [(1000, "bigint", 150), (1, "bigint", 2001), (1000, "int", 2001)],
)
def test_no_false_negatives_even_with_saturated_filter_or_mismatched_key_types(
    spark, configure, words, kind, most
):
    configure(limits.BROADCAST_ROWS.setting, words)
    key_rows = [(None,), *((key,) for key in range(-1000, 1000))]
    split = split_by_bloom_filter(
        spark.createDataFrame(key_rows, "id bigint"),
        spark.createDataFrame(key_rows[::20], f"id {kind}"),
    )
    candidates = values(split.suspects)
    assert set(key_rows[::20]) <= set(candidates) and len(candidates) <= most
    assert values(split.suspects.union(split.cleared)) == key_rows


def test_month_recompute_prunes_events_before_join(spark, lake):
    mart = incremental.ZoneEvents(spark, lake)
    mart.catch_up()
    loads.accept_loads(spark, lake)
    with rows_searched(spark) as row_counts:
        mart.catch_up()
    assert values(mart.read(), "zone_id", "week_event") == [
        (None, 500),
        ("A", 499),
        ("B", 1),
    ]
    assert max(row_counts) < LOG_SIZE / 10


def test_merge_prunes_stored_events_before_join(spark, lake):
    with rows_searched(spark) as row_counts, mock.patch.object(
        upsert_table, "COPY_SPLIT_BYTES", 16
    ):
        merged_df = loads.merge_daily_events(spark, lake)
    unchanged_rows = [
        (user + 1, None if user % 2 else 0.0) for user in range(1, LOG_SIZE)
    ]
    assert values(merged_df, "event_id", "longitude") == [(1, 10.0), *unchanged_rows]
    assert max(row_counts) < LOG_SIZE / 10
    assert spark.conf.get(upsert_table.SPLITS_SETTING, None) is None


def test_backfill_prunes_stored_events_before_join(spark, lake, tmp_path):
    fix = {
        "fix_id": 1,
        "event_id": 2,
        "latitude": 5.0,
        "longitude": 6.0,
        "computed_at": rows.START,
    }
    with rows_searched(spark) as row_counts:
        backfilled_df = loads.backfill_coordinates(
            spark, lake, rows.write(tmp_path / "fixes.parquet", [fix], schemas.FIXES)
        )
    assert values(backfilled_df.groupBy("position_source").count()) == [
        ("device", 500),
        ("fix", 1),
        ("none", 499),
    ]
    assert max(row_counts) < LOG_SIZE / 10
