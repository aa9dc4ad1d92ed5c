"""Test the mart jobs: pre-write validation, reruns, and restarts of the daily refresh."""

from datetime import date
from pathlib import Path

import pytest

from tests import rows
from tests.rows import event, values
from tests.workload import (
    plans_run,
    find_scans,
    scratch_plans,
    shuffle_partition_counts,
)
from waypost.operators import limits
from waypost.plans import marts
from waypost.plans.incremental import UserProfiles
from waypost.plans.marts import Status
from waypost.sources import schemas
from waypost.sources.lake import Lake

MONDAY = date(2025, 2, 3)
FRIDAY = date(2025, 2, 7)
EVENTS = rows.assign_ids(
    [event(user, at="A") for user in (1, 2)]
    + [event(user, event_type="subscription", channel_id=9) for user in (1, 2)]
)

# Synthetic edge cases: null event IDs, users, event types and channels, and a NaN coordinate.
EDGE_CASE_EVENTS = [
    event(3, 0, "B", event_id=None),
    event(None, 0, "A", event_id=10),
    event(None, event_type="subscription", channel_id=9, event_id=11),
    event(3, event_type="subscription", event_id=12),
    event(4, 0, (float("nan"), 0.0), None, event_id=13),
]


@pytest.fixture
def lake(tmp_path) -> Lake:
    lake = Lake(tmp_path)
    rows.write(Path(lake.events, "first.parquet"), EVENTS, schemas.EVENTS)
    rows.write(Path(lake.cities, "geo.parquet"), rows.city_rows(), schemas.CITIES)
    return lake


def summary(outcomes) -> list[tuple]:
    return [(outcome.status, outcome.row_count) for outcome in outcomes]


def test_restart_skips_completed_marts_and_new_run_date_rebuilds_all(
    spark, lake, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(marts.RefreshFailed) as exc_info:
        patch.setattr(
            marts,
            "ZONE_EVENTS",
            marts.Mart(
                "zone_events", (), lambda events, cities: events.select("nothing")
            ),
        )
        marts.refresh_marts(spark, lake.root, MONDAY)
    assert summary(exc_info.value.outcomes) == [
        (Status.BUILT, 2),
        (Status.FAILED, None),
        (Status.BLOCKED, None),
    ]
    assert not Path(lake.friend_recommendation).exists()

    files_before_restart = sorted(Path(lake.user_profile).iterdir())
    assert summary(marts.refresh_marts(spark, lake.root, MONDAY)) == [
        (Status.KEPT, 2),
        (Status.BUILT, 2),
        (Status.BUILT, 1),
    ]
    assert sorted(Path(lake.user_profile).iterdir()) == files_before_restart

    late_events = [
        event(3, -40, "B", event_id=50),
        event(2, -40, "B", event_id=51, recipient_id=1),
    ]
    rows.write(Path(lake.events, "late.parquet"), late_events, schemas.EVENTS)
    assert summary(marts.refresh_marts(spark, lake.root, FRIDAY)) == [
        (Status.BUILT, 3),
        (Status.BUILT, 3),
        (Status.BUILT, 0),
    ]


def test_city_list_change_triggers_same_day_rebuild(spark, lake):
    profiles = UserProfiles(spark, lake)
    for centres in (rows.CENTRES, {"Only": (1, 1)}):
        rows.write(
            Path(lake.cities, "geo.parquet"), rows.city_rows(centres), schemas.CITIES
        )
        outcomes = marts.refresh_marts(spark, lake.root, MONDAY)
        profiles.catch_up()
    assert {outcome.status for outcome in outcomes} == {Status.BUILT}
    for df in (spark.read.parquet(lake.user_profile), profiles.read()):
        assert values(df, "act_city") == [("Only",), ("Only",)]


def test_missing_column_fails_refresh_before_any_write(spark, lake):
    incomplete_schema = {
        name: dtype for name, dtype in schemas.EVENTS.items() if name != "recipient_id"
    }
    rows.write(Path(lake.events, "first.parquet"), EVENTS, incomplete_schema)
    with pytest.raises(schemas.SchemaError, match="recipient_id"):
        marts.refresh_marts(spark, lake.root, MONDAY)
    assert not Path(lake.root, "processed").exists()


def test_rerun_with_city_csv_overwrites_previous_output(spark, lake, tmp_path):
    (tmp_path / "geo.csv").write_text(
        "city,latitude,longitude,timezone\nOnly,1,1,UTC\n"
    )
    for cities_path in (lake.cities, str(tmp_path / "geo.csv")):
        marts.USER_PROFILE.build(spark, lake.events, cities_path, lake.user_profile)
    assert values(spark.read.parquet(lake.user_profile), "user_id", "act_city") == [
        (1, "Only"),
        (2, "Only"),
    ]


def test_build_rejects_output_path_overlapping_input(spark, lake):
    with pytest.raises(ValueError, match="overlaps"):
        marts.ZONE_EVENTS.build(spark, lake.events, lake.cities, lake.root)


def test_refresh_counts_and_samples_events_once_and_still_splits_skewed_user(
    spark, lake, configure
):
    configure(limits.TASK_ROWS.setting, 100)
    subscriptions = [
        event(1, 0, "A", "subscription", channel_id=i, event_id=i)
        for i in range(100, 700)
    ]
    rows.write(Path(lake.events, "joins.parquet"), subscriptions, schemas.EVENTS)
    with plans_run(spark) as plans, scratch_plans() as plans_by_label:
        outcomes = marts.refresh_marts(spark, lake.root, MONDAY)
    assert [outcome.row_count for outcome in outcomes] == [2, 2, 1]
    # One scan each for the row count, sample, user histories, zones, channel members, last positions and contacts.
    assert len(find_scans(plans, lake.events)) == 7
    assert (
        "_slice" in plans_by_label["run-ends"][0]
        and "_salt" in plans_by_label["seats"][0]
    )
    (num_partitions,) = [
        count
        for plan in plans
        if "week_event" in plan
        for count in shuffle_partition_counts(plan, "_salt")
    ]
    assert len(subscriptions) / num_partitions <= 100


def test_noop_refresh_does_not_scan_events(spark, lake):
    marts.refresh_marts(spark, lake.root, MONDAY)
    with plans_run(spark) as plans:
        marts.refresh_marts(spark, lake.root, MONDAY)
    assert not find_scans(plans, lake.events)


def test_corrupt_event_file_is_reported_per_mart(spark, lake):
    # Simulate a truncated Parquet file.
    Path(lake.events, "torn.parquet").write_bytes(b"PAR1 and no footer")
    with pytest.raises(marts.RefreshFailed) as exc_info:
        marts.refresh_marts(spark, lake.root, MONDAY)
    assert [outcome.status for outcome in exc_info.value.outcomes] == [
        Status.FAILED,
        Status.FAILED,
        Status.BLOCKED,
    ]


@pytest.mark.parametrize(
    "log, expected",
    [(5 * (EVENTS + EDGE_CASE_EVENTS), [4, 3, 1]), ([], [0, 0, 0])],
    ids=["odd", "empty"],
)
def test_refresh_handles_edge_cases_and_empty_input(
    spark, lake, tight_limits, log, expected
):
    rows.write(Path(lake.events, "first.parquet"), log, schemas.EVENTS)
    assert [
        outcome.row_count for outcome in marts.refresh_marts(spark, lake.root, MONDAY)
    ] == expected
