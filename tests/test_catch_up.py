"""Incremental updates need few event log scans, keep tasks balanced, and handle edge-case rows."""

from pathlib import Path

import pytest

from tests import rows
from tests.odd_world import LOAD_DATES
from tests.rows import event, values
from tests.workload import (
    plans_run,
    find_scans,
    scratch_plans,
    shuffle_partition_counts,
)
from waypost.operators import limits
from waypost.operators.spread import SAMPLES_PER_TASK, Spread
from waypost.plans.incremental import IncrementalTable, UserProfiles, ZoneEvents
from waypost.plans.landing import land_events
from waypost.plans.loads import accept_loads
from waypost.sources import schemas
from waypost.sources.event_store import EventStore
from waypost.sources.lake import Lake, fingerprint
from waypost.sources.readers import read_parquet
from waypost.zones.mart import ZONE_COLUMNS

FIRST, SECOND, _ = LOAD_DATES
TASK_ROWS = 100

LOG = rows.assign_ids([event(user, at="A") for user in range(600)])
MOVE_RECORDS = [event(0, at="B", event_id=1, load_date=FIRST)]

# Synthetic edge cases: duplicates, null event IDs, user IDs and event types, and a NaN coordinate.
EDGE_CASE_LOG = 5 * [
    event(1, 0, "A", event_id=1),
    event(2, 0, "A", event_id=None),
    event(None, 0, "A", event_id=3),
    event(None, 0, "C", event_id=4),
    event(5, 40, "B", None, event_id=5),
    event(6, 0, (float("nan"), 0.0), None, event_id=6),
]
EDGE_CASE_RECORDS = [
    event(1, 0, "C", event_id=1, load_date=FIRST),
    event(1, 0, "B", event_id=1, load_date=SECOND),
    event(2, 1, "B", event_id=3, load_date=FIRST),
    event(5, 0, event_id=5, load_date=FIRST),
    event(None, 0, "A", event_id=6, load_date=FIRST),
]


@pytest.fixture(autouse=True)
def small_tasks(configure) -> None:
    configure(limits.TASK_ROWS.setting, TASK_ROWS)


def make_lake(base_dir: Path, log: list[dict], records: list[dict]) -> Lake:
    """Create a lake with a raw Parquet event log and deliveries in which every record appears twice."""
    return Lake(
        base_dir / "lake",
        events=rows.write(base_dir / "log.parquet", log, schemas.EVENTS),
        cities=rows.write(base_dir / "geo.parquet", rows.city_rows(), schemas.CITIES),
        deliveries=rows.write(
            base_dir / "records.parquet",
            2 * rows.assign_ids(records, "record_id"),
            schemas.DELIVERIES,
        ),
    )


def landed(spark, raw_lake: Lake) -> Lake:
    lake = Lake(raw_lake.root, cities=raw_lake.cities, deliveries=raw_lake.deliveries)
    land_events(spark, raw_lake.events, lake)
    return lake


def build_and_update(table: IncrementalTable) -> list[str]:
    """Build a table, apply all deliveries incrementally, and return the query plans of the incremental update."""
    table.catch_up()
    accept_loads(table.spark, table.lake)
    with plans_run(table.spark) as plans:
        table.catch_up()
    return plans


def test_recomputing_months_merges_load_with_log_once(spark, tmp_path):
    zones = ZoneEvents(spark, make_lake(tmp_path, LOG, MOVE_RECORDS))
    plans = build_and_update(zones)
    assert values(zones.read(), "zone_id", "week_event") == [("A", 599), ("B", 1)]
    assert len(find_scans(plans, zones.lake.events)) == 2
    assert sum("WindowGroupLimit" in plan for plan in plans) == 1


def test_zone_build_scans_log_twice_and_salts_hot_user(spark, tmp_path):
    log = LOG + 2 * [event(-1, at="B", event_id=10_000 + i) for i in range(900)]
    zones = ZoneEvents(spark, make_lake(tmp_path, log, []))
    with plans_run(spark) as plans:
        zones.catch_up()
    assert values(zones.read(), "zone_id", "week_event", "week_active_user") == [
        ("A", 600, 600),
        ("B", 900, 1),
    ]
    assert len(find_scans(plans, zones.lake.events)) == 2
    (num_partitions,) = [
        count for plan in plans for count in shuffle_partition_counts(plan, "_salt")
    ]
    assert len(log) / num_partitions <= TASK_ROWS


def test_landed_log_position_scans_are_pruned_to_affected_months(spark, tmp_path):
    zones = ZoneEvents(
        spark,
        landed(
            spark,
            make_lake(tmp_path, [*LOG, event(0, 40, "C", event_id=0)], MOVE_RECORDS),
        ),
    )
    scans = [
        scan
        for scan in find_scans(build_and_update(zones), zones.lake.events)
        if "latitude" in scan
    ]
    assert values(zones.read(), "zone_id", "week_event") == [
        ("A", 599),
        ("B", 1),
        ("C", 1),
    ]
    assert scans and all("= 202401" in scan for scan in scans)


def test_large_single_user_load_is_aggregated_in_small_partitions(spark, tmp_path):
    records = [event(-1, at="B", event_id=-i, load_date=FIRST) for i in range(2400)]
    zones = ZoneEvents(spark, make_lake(tmp_path, LOG, records))
    (num_partitions,) = [
        count
        for plan in build_and_update(zones)
        for count in shuffle_partition_counts(plan, "_salt")
    ]
    assert (len(LOG) + len(records)) / num_partitions <= TASK_ROWS
    assert {boundary.key for boundary in Spread.of(zones.store.outline()).cuts} == {-1}
    assert values(zones.read(), "zone_id", "week_event", "week_active_user") == [
        ("A", 600, 600),
        ("B", 2400, 1),
    ]


def test_heavily_duplicated_event_is_salted_and_replaced_by_correction(spark, tmp_path):
    store = EventStore(spark, make_lake(tmp_path, LOG + LOG[:1] * 1000, MOVE_RECORDS))
    accept_loads(spark, store.lake)
    scan_result = store.sift_once(ZONE_COLUMNS, [FIRST.isoformat()])
    assert set(scan_result.much_copied.salts) == {1}
    assert values(
        store.read(ZONE_COLUMNS, sifted=scan_result).groupBy("longitude").count()
    ) == [(0.0, 599), (10.0, 1)]


@pytest.mark.parametrize(
    "log, expected",
    [
        (
            EDGE_CASE_LOG,
            [
                (None, 1, 2, 1, 2),
                ("A", 1, 1, 1, 1),
                ("B", 1, 2, 2, 2),
                ("C", 1, 1, 1, 0),
            ],
        ),
        ([], [(None, 1, 1, 1, 1), ("B", 1, 2, 2, 2)]),
    ],
    ids=["odd", "empty"],
)
def test_zone_update_handles_edge_case_or_empty_log(spark, tmp_path, log, expected):
    zones = ZoneEvents(spark, make_lake(tmp_path, log, EDGE_CASE_RECORDS))
    build_and_update(zones)
    assert (
        values(
            zones.read(),
            "zone_id",
            "month",
            "week_event",
            "week_message",
            "week_active_user",
        )
        == expected
    )


@pytest.mark.parametrize("is_landed", [False, True], ids=["plain", "landed"])
def test_profile_update_scans_log_twice(spark, tmp_path, is_landed):
    lake = make_lake(tmp_path, LOG, MOVE_RECORDS)
    profiles = UserProfiles(spark, landed(spark, lake) if is_landed else lake)
    plans = build_and_update(profiles)
    assert values(profiles.read().groupBy("act_city").count()) == [("A", 599), ("B", 1)]
    assert len(find_scans(plans, profiles.lake.events)) == 2
    assert not find_scans(plans, "waypost-history")
    assert sum("WindowGroupLimit" in plan for plan in plans) == 1


def test_sampling_during_scan_detects_hot_users_and_duplicates_and_preserves_rows(
    spark, tmp_path, configure
):
    configure(limits.TASK_ROWS.setting, 4 * SAMPLES_PER_TASK)
    hot_user_events = [event(-1, at="A", event_id=10_000 + i) for i in range(4000)]
    records = [event(-2, at="B", event_id=-i, load_date=FIRST) for i in range(4000)]
    log = LOG + hot_user_events + LOG[-1:] * 4000
    store = EventStore(spark, make_lake(tmp_path, log, records))
    accept_loads(spark, store.lake)
    scan_result = store.sift_once(ZONE_COLUMNS, [FIRST.isoformat()])
    with plans_run(spark) as plans:
        row_count, boundaries = store.spread(scan_result.sample)
    assert not find_scans(plans, store.lake.events)
    assert row_count == pytest.approx(len(log) + len(records), rel=0.1)
    assert {boundary.key for boundary in boundaries} == {-2, -1, 599} and len(
        set(boundaries)
    ) < len(boundaries)
    assert store.read(ZONE_COLUMNS, sifted=scan_result).count() == len(log) + len(
        records
    )


@pytest.mark.parametrize(
    "log, records, expected",
    [
        (EDGE_CASE_LOG, EDGE_CASE_RECORDS, [(1, "B", ["B"]), (2, "B", ["A", "B"])]),
        ([], EDGE_CASE_RECORDS, [(1, "B", ["B"]), (2, "B", ["B"])]),
        (LOG[:1], [event(0, event_id=1, load_date=FIRST)], []),
    ],
    ids=["odd", "empty", "no history left"],
)
def test_profile_update_handles_edge_case_or_empty_log(
    spark, tmp_path, log, records, expected
):
    profiles = UserProfiles(spark, make_lake(tmp_path, log, records))
    build_and_update(profiles)
    assert values(profiles.read(), "user_id", "act_city", "travel_array") == expected


def test_profile_build_scans_log_twice_and_splits_hot_user(spark, tmp_path):
    hot_user_events = [event(-1, at="B", event_id=10_000 + i) for i in range(600)]
    profiles = UserProfiles(spark, make_lake(tmp_path, LOG + hot_user_events, []))
    with plans_run(spark) as plans, scratch_plans() as scratch:
        profiles.catch_up()
    assert values(profiles.read().groupBy("act_city").count()) == [("A", 600), ("B", 1)]
    assert len(find_scans(plans, profiles.lake.events)) == 2
    (num_partitions,) = shuffle_partition_counts(scratch["run-ends"][0], "_slice")
    assert len(LOG + hot_user_events) / num_partitions <= TASK_ROWS


def test_accept_loads_scans_deliveries_once_each_for_valid_and_invalid_records(
    spark, tmp_path
):
    lake = make_lake(tmp_path, [], EDGE_CASE_RECORDS)
    with plans_run(spark) as plans:
        accept_loads(spark, lake)
    assert len(find_scans(plans, lake.deliveries)) == 2


def test_load_checksum_covers_distinct_valid_records(spark, tmp_path):
    lake = make_lake(tmp_path, [], EDGE_CASE_RECORDS)
    valid_df = (
        read_parquet(spark, lake.deliveries, schemas.DELIVERIES)
        .dropna(subset="user_id")
        .distinct()
    )
    expected = {}
    for load_date in (SECOND, FIRST, SECOND):
        accept_loads(spark, lake, [load_date])
        expected[load_date.isoformat()] = fingerprint(
            valid_df.filter(valid_df.load_date == load_date)
        )
        assert EventStore(spark, lake).contents()["loads"] == expected


@pytest.mark.parametrize(
    "records, days",
    [
        ([], None),
        (EDGE_CASE_RECORDS[-1:], None),
        (MOVE_RECORDS, [SECOND]),
        (MOVE_RECORDS, []),
    ],
    ids=["empty", "all rejected", "another day", "no day"],
)
def test_delivery_without_valid_records_creates_no_load(spark, tmp_path, records, days):
    lake = make_lake(tmp_path, [], records)
    accept_loads(spark, lake, days)
    assert EventStore(spark, lake).contents()["loads"] == {}
