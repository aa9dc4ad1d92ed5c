"""Proximity reports match brute force on dense user clusters and scale subquadratically with cluster size."""

import random
from collections import Counter, defaultdict
from datetime import date
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import lit, spark_partition_id

from tests.geometry import distances_km, random_points_near
from tests.rows import (
    START,
    event,
    make_events_df,
    assign_ids,
    make_positions_df,
    values,
)
from tests.workload import scratch_plans
from waypost.functions.events import happened_before
from waypost.social.backtest import friend_backtest, pair_counts_by_mask
from waypost.social.meetings import encounters, match_visit_positions
from waypost.social.shortlist import large_channel_candidates, friend_shortlist

TOWN = (-33.9, 151.2)
CUTOFF = date(2024, 2, 1)


class Crowd:
    """A dense user cluster in a wider one, with hub accounts and channels of all sizes. Contacts are as of CUTOFF."""

    def __init__(self):
        rng = random.Random(4)
        points = (
            random_points_near([TOWN], 150, 0.03)
            + random_points_near([TOWN, (-16, 180), (90, 0)], 50, 0.6)
            + [TOWN] * 20
        )
        rng.shuffle(points)
        self.users = range(len(points))
        self.km = distances_km(points, points)
        self.channels = [
            {*rng.sample((0, 1, 2 + user % 60, 70 + user % 47), 3)}
            for user in self.users
        ]
        pre_cutoff = [rng.sample(self.users, 2) for _ in range(300)] + [
            (5, user) for user in self.users[6::2]
        ]
        pre_cutoff += [(200, user) for user in range(60)]
        post_cutoff = [rng.sample(self.users, 2) for _ in range(400)]
        self.late = {frozenset(pair) for pair in post_cutoff}
        self.contacts = defaultdict(set)
        for sender, recipient in pre_cutoff:
            self.contacts[sender].add(recipient)
            self.contacts[recipient].add(sender)
        self.log = [
            *(event(user, 0, point) for user, point in enumerate(points)),
            *(
                event(user, 0, None, "subscription", channel_id=c)
                for user in self.users
                for c in self.channels[user]
            ),
            *(
                event(sender, day, recipient_id=recipient)
                for day, pairs in ((1, pre_cutoff), (60, post_cutoff))
                for sender, recipient in pairs
            ),
        ]

    def are_near_strangers(self, left: int, right: int) -> bool:
        return (
            left != right
            and self.km[left, right] <= 1
            and right not in self.contacts[left]
        )


@pytest.mark.usefixtures("tight_limits")
def test_shortlists_match_brute_force(spark):
    crowd, expected = Crowd(), []
    for user in crowd.users:
        ranked = sorted(
            (
                -len(crowd.contacts[user] & crowd.contacts[candidate]),
                -len(shared),
                candidate,
            )
            for candidate in crowd.users
            if crowd.are_near_strangers(user, candidate)
            and (shared := crowd.channels[user] & crowd.channels[candidate])
        )
        expected += [
            (user, rank, candidate, -mutual, -shared)
            for rank, (mutual, shared, candidate) in enumerate(ranked[:10], 1)
        ]
    actual = friend_shortlist(
        make_events_df(spark, crowd.log).filter(happened_before(CUTOFF))
    )
    assert (
        values(
            actual,
            "user_id",
            "suggestion_rank",
            "candidate_id",
            "mutual_contacts",
            "shared_channels",
        )
        == expected
    )


@pytest.mark.usefixtures("tight_limits")
def test_backtest_matches_brute_force(spark):
    crowd = Crowd()
    pair_counts = Counter()
    converted_counts = Counter()
    for left, right in combinations(crowd.users, 2):
        if crowd.are_near_strangers(left, right):
            shares_channel = bool(crowd.channels[left] & crowd.channels[right])
            pair_counts[shares_channel] += 1
            converted_counts[shares_channel] += {left, right} in crowd.late
    actual = values(
        friend_backtest(make_events_df(spark, crowd.log), CUTOFF).drop(
            "conversion_rate"
        )
    )
    assert actual == [
        (shares_channel, pair_counts[shares_channel], converted_counts[shares_channel])
        for shares_channel in (False, True)
    ]


def test_pair_count_grows_subquadratically_in_dense_cluster(spark):
    def count_output_rows(num_users: int) -> np.ndarray:
        bitmasks = {
            "mask": lit(1),
            "channels": lit(1),
            "hubs": lit(0),
            "contacts": lit(0),
        }
        users = make_positions_df(
            spark, random_points_near([TOWN], num_users, 0.05)
        ).withColumns(bitmasks)
        return np.array(
            [
                large_channel_candidates(users, 10, 1.0).count(),
                pair_counts_by_mask(users, 1.0).count(),
            ]
        )

    small_counts = count_output_rows(1500)
    large_counts = count_output_rows(3000)
    assert (large_counts < 2.5 * small_counts).all() and (
        large_counts < 3000**2 / 30
    ).all()


@pytest.mark.usefixtures("tight_limits")
def test_encounters_with_hot_user_match_brute_force(spark):
    rng = random.Random(6)
    points = random_points_near([TOWN, (-16, 180)], 300, 1.5) + random_points_near(
        [TOWN], 60, 0.05
    )
    log = [
        event(rng.choice((20, rng.randrange(40))), rng.uniform(0.8, 1.2), point)
        for point in points
    ]
    times_by_pair = defaultdict(set)
    for i, j in np.argwhere(distances_km(points, points) <= 1):
        left, right = log[i], log[j]
        if (
            left["user_id"] < right["user_id"]
            and abs(left["time_utc"] - right["time_utc"]).total_seconds() <= 1800
        ):
            times_by_pair[left["user_id"], right["user_id"]].add(left["time_utc"])
    expected = [
        (
            *pair,
            len(times),
            len({time.date() for time in times}),
            min(times),
            max(times),
        )
        for pair, times in times_by_pair.items()
    ]
    assert values(encounters(make_events_df(spark, log))) == sorted(expected)


@pytest.mark.usefixtures("tight_limits")
@pytest.mark.parametrize("copies, is_flood", [(1, False), (500, True)])
def test_encounters_materialize_points_only_when_heavily_duplicated(
    spark, copies, is_flood
):
    half_hour = 1 / 48
    isolated_events = [event(user, user, TOWN) for user in range(10, 60)]
    log = assign_ids(
        [
            event(1, half_hour, TOWN),
            event(2, 0, TOWN),
            event(3, 2 * half_hour, TOWN),
            *isolated_events,
        ]
    )
    with scratch_plans() as plans:
        actual = encounters(make_events_df(spark, log + log[:1] * copies))
    assert values(actual, "user_left", "user_right", "left_events") == [
        (1, 2, 1),
        (1, 3, 1),
    ]
    assert ("points" in plans) == is_flood


def test_long_visit_matching_is_distributed_across_partitions(spark):
    visit_key = {
        name: lit(1)
        for name in ("user_right", "right_cell", "right_period", "right_eastern")
    }
    positions = make_positions_df(spark, random_points_near([TOWN], 40_000, 0.5)).drop(
        "user_id"
    )
    candidates = make_positions_df(spark, random_points_near([TOWN], 20, 0.5)).toDF(
        "user_left", "left_latitude", "left_longitude"
    )
    matches = match_visit_positions(
        candidates.withColumns({**visit_key, "left_time_utc": lit(START)}),
        positions.withColumns({**visit_key, "since": lit(START), "until": lit(START)}),
        radius_km=1.0,
    )
    partition_sizes = [
        count for _, count in matches.groupBy(spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 5
