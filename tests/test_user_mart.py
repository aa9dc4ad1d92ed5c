"""Tests that the user mart scales its task count with input size, keeping rows per task bounded."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.rows import (
    make_cities_df,
    city_rows,
    event,
    make_events_df,
    assign_ids,
    values,
    write,
)
from tests.workload import plan_text, shuffle_partition_counts
from waypost.mobility.trajectories import Trajectories
from waypost.operators import limits
from waypost.operators.timeline import SLICE_COLUMN, Timeline, lag
from waypost.plans.box_marts import BOX_USER_PROFILE, box_rule_marts
from waypost.plans.marts import USER_PROFILE
from waypost.sources import schemas
from waypost.sources.lake import Lake

TASK_ROWS = 200


def max_slice_size(df: DataFrame) -> int:
    return df.groupBy("user_id", SLICE_COLUMN).count().agg(F.max("count")).first()[0]


@pytest.mark.parametrize(
    ("mart", "users"), [(USER_PROFILE, 1500), (BOX_USER_PROFILE, 3000)]
)
def test_single_shuffle_scales_partitions_with_input_size(
    spark, configure, mart, users
):
    configure(limits.TASK_ROWS.setting, TASK_ROWS)
    records = [
        event(user, day, city)
        for user in range(users)
        for day, city in ((0, "A"), (30, "B"))
    ]
    profiles = mart.compute(make_events_df(spark, records), make_cities_df(spark))
    (num_partitions,) = shuffle_partition_counts(plan_text(profiles), "user_id")
    assert len(records) / num_partitions <= TASK_ROWS
    assert values(profiles, "user_id", "home_city", "act_city") == [
        (user, "A", "B") for user in range(users)
    ]


def test_slice_count_scales_with_history_length(spark, configure):
    configure(limits.TASK_ROWS.setting, TASK_ROWS)
    configure(limits.SHUFFLE_PARTITIONS.setting, 1)
    records = [event(1, i / 20, "ABC"[i // 1000]) for i in range(2100)]
    trajectories = Trajectories.of(
        make_events_df(spark, records), make_cities_df(spark)
    )
    assert (
        max_slice_size(
            trajectories.timeline.scan(trajectories.points, before=lag("city"))
        )
        <= TASK_ROWS
    )
    assert values(trajectories.users, "home_city", "travel_array") == [
        ("B", ["A", "B", "C"])
    ]


def test_user_over_task_row_limit_is_sliced_even_with_one_shuffle_partition(
    spark, configure
):
    configure(limits.TASK_ROWS.setting, TASK_ROWS)
    configure(limits.SHUFFLE_PARTITIONS.setting, 1)
    records = [event(0, day) for day in range(3 * TASK_ROWS)] + [
        event(user) for user in range(1, 2400)
    ]
    assert set(Timeline(make_events_df(spark, records)).hot_keys.salts) == {0}


def test_home_city_comparison_does_not_broadcast_users(spark, tmp_path):
    outside_box = (0.0, 10.5)
    histories = {
        1: ["A", "A"],
        2: ["A"],
        3: ["A", "A", outside_box, outside_box],
        4: [outside_box],
        None: ["C", "C"],
    }
    records = assign_ids(
        [
            event(user, 30 * n, place)
            for user, places in histories.items()
            for n, place in enumerate(places)
        ]
    )
    lake = Lake(
        tmp_path / "lake",
        events=write(tmp_path / "events.parquet", records + records, schemas.EVENTS),
        cities=write(tmp_path / "cities.parquet", city_rows(), schemas.CITIES),
    )
    comparison = box_rule_marts(spark, lake)
    assert values(comparison, "city", "same_home") == [
        (None, 1),
        ("A", 1),
        ("B", 0),
        ("C", 1),
    ]
    assert "Broadcast" not in plan_text(comparison)
