"""Tests that the zone mart scales its task count with input size, keeping rows per task bounded."""

import pytest

from tests.rows import make_cities_df, event, make_events_df, assign_ids, values
from tests.workload import plan_text, shuffle_partition_counts
from waypost.operators import limits
from waypost.plans.box_marts import BOX_ZONE_EVENTS
from waypost.zones.mart import zone_events

TASK_ROWS = 50


@pytest.mark.parametrize("size", [600, 2400])
def test_shuffle_partitions_scale_with_input_size(spark, configure, size):
    configure(limits.TASK_ROWS.setting, TASK_ROWS)
    mart = zone_events(
        make_events_df(spark, [event(i // 2, at="A") for i in range(size)]),
        make_cities_df(spark),
    )
    (num_partitions,) = shuffle_partition_counts(plan_text(mart), "event_id")
    assert size / num_partitions <= TASK_ROWS
    assert values(mart, "zone_id", "week_event", "week_active_user") == [
        ("A", size, size // 2)
    ]


@pytest.mark.usefixtures("tight_limits")
@pytest.mark.parametrize("copies", [1, 400])
def test_active_user_split_across_partitions_is_counted_once(spark, copies):
    records = assign_ids(
        [event(1, at=city) for city in "AB" * 100]
        + [event(2, at="A"), event(None, at="A"), event(3)]
    )
    mart = zone_events(
        make_events_df(spark, records + records[:1] * copies), make_cities_df(spark)
    )
    assert values(mart, "zone_id", "week_event", "week_active_user") == [
        (None, 1, 1),
        ("A", 102, 2),
        ("B", 100, 1),
    ]


def test_events_in_overlapping_boxes_count_in_both_within_task_row_limit(
    spark, configure
):
    configure(limits.TASK_ROWS.setting, TASK_ROWS)
    records = assign_ids([event(i // 2, at=(0.0, 0.004)) for i in range(600)])
    mart = BOX_ZONE_EVENTS.compute(
        make_events_df(spark, records + records),
        make_cities_df(spark, {"A": (0.0, 0.0), "B": (0.0, 0.008)}),
    )
    (num_partitions,) = shuffle_partition_counts(plan_text(mart), "event_id")
    assert 2 * len(records) / num_partitions <= TASK_ROWS
    assert values(mart, "zone_id", "week_event", "week_active_user") == [
        ("A", 600, 300),
        ("B", 600, 300),
    ]
