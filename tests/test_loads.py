"""Test that daily loads, backfills and incremental tables are order-independent and recover from interruptions."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from tests import rows
from tests.comparison import assert_tables_equal, run_sql_definition
from tests.odd_world import LOAD_DATES
from tests.rows import event, values
from tests.stops import stopped_at
from waypost.plans import incremental, queries
from waypost.plans.landing import land_events, rezone_events
from waypost.plans.loads import (
    REQUIRED_FIELDS,
    accept_loads,
    backfill_coordinates,
    merge_daily_events,
)
from waypost.sources import filesystem, schemas
from waypost.sources.event_store import EventStore
from waypost.sources.inputs import Inputs
from waypost.sources.lake import Lake
from waypost.sources.upsert_table import UpsertTable

FIRST, SECOND, THIRD = LOAD_DATES
FIX = {
    "fix_id": 1,
    "event_id": 1,
    "latitude": 5.0,
    "longitude": 6.0,
    "computed_at": rows.START,
}


@pytest.fixture
def inputs(spark, odd_dir) -> Inputs:
    return Inputs(spark, odd_dir)


@pytest.fixture
def lake(spark, inputs, tmp_path) -> Lake:
    lake = Lake(
        tmp_path / "lake",
        cities=inputs.path("cities"),
        deliveries=inputs.path("event_deliveries"),
    )
    land_events(spark, inputs.path("geo_events"), lake)
    return lake


def test_landing_is_idempotent(spark, inputs, lake):
    land_events(spark, inputs.path("geo_events"), lake)
    assert_tables_equal(
        spark.read.parquet(lake.events).select(*schemas.EVENTS),
        run_sql_definition("distinct_events", inputs.folder),
    )


@pytest.mark.usefixtures("tight_limits")
def test_landing_deduplicates_heavily_repeated_event(spark, tmp_path):
    events = rows.assign_ids([event(user, user) for user in range(50)])
    lake = Lake(tmp_path / "lake")
    land_events(
        spark,
        rows.write(tmp_path / "log", events + events[:1] * 5000, schemas.EVENTS),
        lake,
    )
    assert values(spark.read.parquet(lake.events), "event_id") == [
        (event_id,) for event_id in range(1, 51)
    ]


def test_rezoning_writes_each_reassigned_event_once(spark, tmp_path):
    events = rows.assign_ids(
        [event(1, at="A"), event(2, at=(0, 4)), event(3, at="C"), event(4)]
    )
    lines = ["city,latitude,longitude,timezone", "A,0,0,UTC", "B,0,6,UTC"]
    city_lines_df = spark.createDataFrame(
        enumerate(lines, start=1), "line_no long, line_text string"
    )
    lake = Lake(tmp_path)
    for _ in range(2):
        rezone_events(
            rows.make_events_df(spark, events + events),
            rows.make_cities_df(spark),
            city_lines_df,
            lake,
        )
    rezoned = values(
        spark.read.parquet(lake.rezoned_events),
        "event_id",
        "user_id",
        "old_city",
        "new_city",
    )
    assert rezoned == [(2, 2, "A", "B"), (3, 3, "C", "B")]


@pytest.mark.parametrize(
    "records",
    [[], [event(None, event_id=9, load_date=FIRST)]],
    ids=["none", "rejected"],
)
def test_empty_or_rejected_loads_leave_recommendations_unchanged(
    spark, tmp_path, records
):
    events = [
        event(user, 0, "A", event_type, channel_id=9)
        for user in (1, 2)
        for event_type in ("message", "subscription")
    ]
    rows.write(tmp_path / "geo_events.parquet", rows.assign_ids(events), schemas.EVENTS)
    rows.write(
        tmp_path / "event_deliveries.parquet",
        rows.assign_ids(records, "record_id"),
        schemas.DELIVERIES,
    )
    changes_df = queries.friend_recommendation_changes(spark, str(tmp_path))
    assert (
        changes_df.columns == ["user_left", "user_right", "change_type"]
        and values(changes_df) == []
    )


def test_merge_handles_out_of_order_repeated_and_interrupted_loads(spark, inputs, lake):
    with stopped_at(UpsertTable, "_mark_finished"):
        merge_daily_events(spark, lake, [THIRD])
    for load_dates in ([FIRST], [SECOND, FIRST], [FIRST]):
        merged_df = merge_daily_events(spark, lake, load_dates)
    assert_tables_equal(
        merged_df, run_sql_definition("merge_daily_events", inputs.folder)
    )
    assert spark.read.parquet(lake.events).count() == merged_df.count()

    quarantined_df = spark.read.parquet(lake.rejected_records)
    incomplete_df = inputs.deliveries.subtract(
        inputs.deliveries.dropna(subset=REQUIRED_FIELDS)
    )
    assert values(quarantined_df, "record_id") == values(incomplete_df, "record_id")
    assert set(values(quarantined_df, "reason")) == {
        (f"missing {name}",) for name in REQUIRED_FIELDS
    }


def test_backfill_is_order_independent_and_idempotent(spark, inputs, lake, tmp_path):
    fixes = pq.read_table(inputs.path("position_fixes"))
    for name, batch in (("one", fixes[100:]), ("other", fixes[:100])):
        pq.write_table(batch, tmp_path / name)
        backfill_coordinates(spark, lake, str(tmp_path / name))
    files_before_rerun = sorted(Path(lake.events).rglob("*.parquet"))
    result_df = backfill_coordinates(spark, lake, str(tmp_path / "one"))

    assert sorted(Path(lake.events).rglob("*.parquet")) == files_before_rerun
    assert_tables_equal(
        result_df, run_sql_definition("backfill_coordinates", inputs.folder)
    )
    position_cols = ["latitude", "longitude"]
    assert_tables_equal(
        EventStore(spark, lake).read().drop(*position_cols),
        run_sql_definition("distinct_events", inputs.folder).drop_columns(
            position_cols
        ),
    )
    assert set(values(spark.read.parquet(lake.rejected_fixes), "reason")) == {
        ("invalid position",),
        ("unknown event",),
    }


def test_corrections_delete_stale_rows_from_incremental_tables(spark, tmp_path):
    lake = Lake(tmp_path / "lake")
    events = [
        event(1, 0, "A"),
        event(2, 0, "A"),
        event(3, 40, "B"),
        event(4, 70, "B"),
        event(4, 71, "C"),
    ]
    events += [
        event(user, event_type="subscription", channel_id=9) for user in (1, 2, 3, 4)
    ]
    rows.write(
        Path(lake.events, "log.parquet"), rows.assign_ids(events), schemas.EVENTS
    )
    rows.write(Path(lake.cities, "geo.parquet"), rows.city_rows(), schemas.CITIES)
    profiles, zones, positions, pairs = tables = [
        table_cls(spark, lake) for table_cls in incremental.INCREMENTAL_TABLES
    ]
    for table in tables:
        table.catch_up()

    # Reassign user 2's message to user 1, move user 3's to January, and clear the position of user 4's latest.
    corrections = [
        event(1, 0, "A", event_id=2),
        event(3, 1, "B", event_id=3),
        event(4, 71, event_id=5),
    ]
    records = rows.assign_ids(
        [{**record, "load_date": FIRST} for record in corrections], "record_id"
    )
    rows.write(Path(lake.deliveries, "records.parquet"), records, schemas.DELIVERIES)
    accept_loads(spark, lake)
    for table in tables:
        table.catch_up()

    assert values(profiles.read(), "user_id", "act_city") == [
        (1, "A"),
        (3, "B"),
        (4, "B"),
    ]
    assert values(zones.read().filter(col("month") > 1), "month", "zone_id") == [
        (3, None),
        (3, "B"),
    ]
    assert values(positions.read(), "user_id", "event_id") == [(1, 2), (3, 3), (4, 4)]
    assert values(pairs.changes()) == [(1, 2, "removed"), (3, 4, "added")]
    assert values(pairs.read()) == [(3, 4)]


def test_late_arriving_load_preserves_fixes_applied_to_newer_loads(spark, tmp_path):
    lake = Lake(tmp_path / "lake")
    land_events(spark, rows.write(tmp_path / "log.parquet", [], schemas.EVENTS), lake)
    records = rows.assign_ids(
        [event(1, event_id=1, load_date=FIRST), event(2, event_id=1, load_date=SECOND)],
        "record_id",
    )
    rows.write(Path(lake.deliveries, "records.parquet"), records, schemas.DELIVERIES)
    merge_daily_events(spark, lake, [SECOND])
    backfill_coordinates(
        spark, lake, rows.write(tmp_path / "fixes.parquet", [FIX], schemas.FIXES)
    )
    assert values(merge_daily_events(spark, lake, [FIRST]), "user_id", "latitude") == [
        (2, 5.0)
    ]


def test_load_is_visible_only_after_commit_and_reprocessed_on_new_records(
    spark, tmp_path
):
    lake = Lake(tmp_path / "lake")
    land_events(spark, rows.write(tmp_path / "log.parquet", [], schemas.EVENTS), lake)
    first, second = rows.assign_ids(
        rows.assign_ids([event(1, load_date=FIRST), event(2, load_date=FIRST)]),
        "record_id",
    )
    rows.write(Path(lake.deliveries, "first.parquet"), [first], schemas.DELIVERIES)
    with stopped_at(filesystem, "create_text"):
        accept_loads(spark, lake)
    assert EventStore(spark, lake).read().isEmpty()
    assert values(merge_daily_events(spark, lake), "event_id") == [(1,)]

    rows.write(Path(lake.deliveries, "second.parquet"), [second], schemas.DELIVERIES)
    assert values(merge_daily_events(spark, lake), "event_id") == [(1,), (2,)]


def test_backfill_triggers_full_refresh_of_incremental_tables(spark, tmp_path):
    lake = Lake(tmp_path / "lake")
    land_events(
        spark,
        rows.write(
            tmp_path / "log.parquet", rows.assign_ids([event(1)]), schemas.EVENTS
        ),
        lake,
    )
    positions = incremental.LastPositions(spark, lake)
    positions.catch_up()
    assert positions.read().isEmpty()

    backfill_coordinates(
        spark, lake, rows.write(tmp_path / "fixes.parquet", [FIX], schemas.FIXES)
    )
    positions.catch_up()
    assert values(positions.read(), "user_id", "latitude", "longitude") == [
        (1, 5.0, 6.0)
    ]
