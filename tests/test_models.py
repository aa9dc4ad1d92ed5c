"""Test that models beat simple baselines on held-out data, avoid data leakage, and handle small inputs."""

import math
import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from functools import cache

import numpy as np
import pandas as pd
import pytest

from tests.comparison import assert_tables_equal, run_sql_definition
from tests.geometry import vectors
from tests.rows import make_cities_df, event, make_events_df, make_positions_df, values
from waypost.functions.events import happened_before
from waypost.models import (
    channels,
    forecast,
    friend_links,
    inactivity,
    next_city,
    queries,
    segments,
)
from waypost.social.friends import recommended_pairs
from waypost.sources.inputs import Inputs

CUTOFF = pd.Timestamp(queries.CUTOFF)


@pytest.fixture
def folder(samples) -> str:
    return str(samples / "sf0.1")


@cache
def truth(name: str, folder: str) -> pd.DataFrame:
    return run_sql_definition(name, folder).to_pandas()


def area_under_curve(scores: pd.Series, is_positive) -> float:
    assert scores.between(0, 1).all()
    is_positive = np.asarray(is_positive)
    positives = is_positive.sum()
    negatives = (~is_positive).sum()
    return (scores.rank()[is_positive].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_next_city_beats_most_frequent_destination_baseline(spark, folder):
    events = truth("previous_event", folder).sort_values(["time_utc", "event_id"])
    train = events[events.time_utc < CUTOFF]
    holdout = events[events.time_utc >= CUTOFF]
    current_city = train.groupby("user_id").city.last()
    holdout = holdout[holdout.user_id.isin(current_city.index)]
    actual = (
        holdout[holdout.city != holdout.user_id.map(current_city)]
        .groupby("user_id")
        .city.first()
    )
    top_city, second_city = (
        train[train.previous_city.notna() & (train.city != train.previous_city)]
        .city.value_counts()
        .index[:2]
    )
    baseline = np.where(current_city[actual.index] == top_city, second_city, top_city)

    predictions = (
        queries.next_city_model(spark, folder)
        .toPandas()
        .set_index("user_id")
        .sort_index()
    )
    assert predictions.act_city.to_dict() == current_city.to_dict()
    assert (
        predictions.predicted_city.notna()
        & (predictions.predicted_city != predictions.act_city)
    ).all()
    assert (predictions.predicted_city[actual.index] == actual).sum() >= 1.2 * (
        baseline == actual
    ).sum()


def test_friend_link_scores_predict_future_contacts(spark, folder):
    scored_df = queries.friend_link_model(spark, folder)
    candidates_df = recommended_pairs(
        Inputs(spark, folder).events.where(happened_before(queries.CUTOFF))
    )
    assert_tables_equal(
        scored_df.drop("score"), candidates_df.select("user_left", "user_right")
    )
    scored_df, contacts = scored_df.toPandas(), set(
        truth("contact_pairs", folder).itertuples(index=False)
    )
    assert (
        area_under_curve(
            scored_df.score,
            [
                pair in contacts
                for pair in zip(scored_df.user_left, scored_df.user_right)
            ],
        )
        >= 0.65
    )


def test_inactivity_scores_predict_inactive_users(spark, folder):
    events = truth("raw_events", folder)
    recent = events[events.time_utc.between("2024-09-01", CUTOFF, inclusive="left")]
    holdout = events[events.time_utc.between(CUTOFF, "2025-01-01", inclusive="left")]
    scored_df = queries.inactivity_model(spark, folder).toPandas()
    assert (
        dict(zip(scored_df.user_id, scored_df.last_seen_at))
        == recent.groupby("user_id").time_utc.max().to_dict()
    )
    assert (
        area_under_curve(scored_df.score, ~scored_df.user_id.isin(holdout.user_id))
        >= 0.7
    )


def test_channel_recommendations_beat_popularity_baseline(spark, folder):
    members = truth("channel_members", folder)
    user_channels = defaultdict(set)
    train = members[members.first_subscribed_at < CUTOFF]
    for user, channel in zip(train.user_id, train.channel_id):
        user_channels[user].add(channel)
    member_counts = Counter(
        channel for subscribed in user_channels.values() for channel in subscribed
    )
    by_popularity = sorted(
        member_counts, key=lambda channel: (-member_counts[channel], channel)
    )
    baseline = {
        (user, channel)
        for user, subscribed in user_channels.items()
        for channel in [c for c in by_popularity if c not in subscribed][:10]
    }

    result_df = queries.channel_recommendation(spark, folder).toPandas()
    recommended = set(zip(result_df.user_id, result_df.channel_id))
    actual = set(zip(members.user_id, members.channel_id))
    assert sorted(zip(result_df.user_id, result_df.suggestion_rank)) == [
        (user, rank) for user in sorted(user_channels) for rank in range(1, 11)
    ]
    assert len(recommended) == len(result_df)
    assert all(
        channel in member_counts and channel not in user_channels[user]
        for user, channel in recommended
    )
    assert len(recommended & actual) >= 1.2 * len(baseline & actual)


def test_forecast_beats_seasonal_naive_baseline(spark, folder):
    events = truth("previous_event", folder)
    daily_users = (
        events.groupby([events.city, events.time_utc.dt.date])
        .user_id.nunique()
        .to_dict()
    )
    start = queries.FORECAST_START
    forecast_rows = values(queries.zone_activity_forecast(spark, folder))
    known_cities = sorted({city for city, day in daily_users if day < start})
    assert [row[:2] for row in forecast_rows] == [
        (city, start + timedelta(days=offset))
        for city in known_cities
        for offset in range(28)
    ]

    predicted = np.array([users for _, _, users in forecast_rows])
    actual = np.array(
        [daily_users.get((city, day), 0) for city, day, _ in forecast_rows]
    )
    baseline = np.array(
        [
            daily_users.get(
                (city, start + timedelta(days=(day - start).days % 7 - 7)), 0
            )
            for city, day, _ in forecast_rows
        ]
    )
    assert (predicted >= 0).all()
    assert ((predicted - actual) ** 2).sum() <= 0.85 * ((baseline - actual) ** 2).sum()


def test_segments_have_low_within_cluster_variance(spark, folder):
    result_df = queries.audience_segments(spark, folder)
    assert_tables_equal(
        result_df.drop("segment"), run_sql_definition("user_behaviour", folder)
    )
    rows = np.array(values(result_df))
    features = np.log1p(rows[:, 1:5])
    labels = rows[:, 5]
    assert set(labels) == set(range(5))
    centroids = np.array([features[labels == label].mean(axis=0) for label in range(5)])
    assert (
        np.linalg.norm(features[:, None] - centroids, axis=2).argmin(axis=1) == labels
    ).mean() >= 0.95
    assert ((features - centroids[labels]) ** 2).sum() <= 0.25 * (
        (features - features.mean(axis=0)) ** 2
    ).sum()


def test_learned_zones_converge_to_compact_clusters(spark, folder):
    zones = np.array(values(queries.learned_zones(spark, folder)))
    user_vectors = vectors(truth("last_positions", folder)[["latitude", "longitude"]])
    squared_distances = ((user_vectors[:, None] - vectors(zones[:, 1:3])) ** 2).sum(
        axis=2
    )
    labels = squared_distances.argmin(axis=1)
    cost = squared_distances.min(axis=1).sum()

    def compute_min_cluster_cost(points: np.ndarray) -> float:
        return 2 * (len(points) - np.linalg.norm(points.sum(axis=0)))

    assert zones[:, 0].tolist() == list(range(1, 21))
    assert zones[:, 3].tolist() == np.bincount(labels).tolist()
    assert cost <= 0.15 * compute_min_cluster_cost(user_vectors)
    assert (
        sum(
            compute_min_cluster_cost(user_vectors[labels == label])
            for label in range(20)
        )
        >= 0.98 * cost
    )


@pytest.mark.parametrize(
    "model",
    [
        next_city.next_city_model,
        forecast.zone_activity_forecast,
        lambda events, cities, cutoff: friend_links.friend_link_model(events, cutoff),
        lambda events, cities, cutoff: inactivity.inactivity_model(events, cutoff),
        lambda events, cities, cutoff: channels.channel_recommendation(events, cutoff),
    ],
    ids=["next city", "forecast", "friend links", "inactivity", "channels"],
)
def test_predictions_ignore_future_events_and_duplicates(spark, odd_dir, model):
    inputs = Inputs(spark, odd_dir)
    train_df = inputs.events.where(happened_before(queries.CUTOFF)).dropDuplicates(
        ["event_id"]
    )
    predictions = model(inputs.events, inputs.cities, queries.CUTOFF).toArrow()
    assert predictions.num_rows == predictions.drop_null().num_rows > 0
    assert_tables_equal(predictions, model(train_df, inputs.cities, queries.CUTOFF))


def test_next_city_predicts_different_city_for_stationary_user(spark):
    events_df = make_events_df(spark, [event(1, at="A")])
    cutoff = date(2024, 2, 1)
    assert values(
        next_city.next_city_model(events_df, make_cities_df(spark), cutoff)
    ) == [(1, "A", "B")]
    assert values(
        next_city.next_city_model(
            events_df, make_cities_df(spark, {"A": (0, 0)}), cutoff
        )
    ) == [(1, "A", None)]


def test_recommends_all_unsubscribed_channels_when_below_limit(spark):
    subscriptions = [(1, 10), (1, 20), (1, 30), (2, 30), (3, 40)]
    events_df = make_events_df(
        spark,
        [
            event(user, event_type="subscription", channel_id=channel)
            for user, channel in subscriptions
        ],
    )
    actual = values(channels.channel_recommendation(events_df, date(2024, 2, 1)))
    assert actual == [
        (1, 1, 40),
        (2, 1, 10),
        (2, 2, 20),
        (2, 3, 40),
        (3, 1, 30),
        (3, 2, 10),
        (3, 3, 20),
    ]


def test_recommends_remaining_channels_to_user_subscribed_to_almost_all(spark):
    subscriptions = [(1, channel) for channel in range(3, 20_000)] + [
        (2, channel) for channel in range(4)
    ]
    events_df = make_events_df(
        spark,
        [
            event(user, event_type="subscription", channel_id=channel)
            for user, channel in subscriptions
        ],
    )
    actual = values(channels.channel_recommendation(events_df, date(2024, 2, 1)))
    assert actual[:3] == [(1, 1, 0), (1, 2, 1), (1, 3, 2)]
    assert [row[:2] for row in actual[3:]] == [(2, rank) for rank in range(1, 11)]


@pytest.mark.usefixtures("tight_limits")
def test_channel_recommendations_match_brute_force_item_similarity(spark):
    rng = random.Random(2)
    user_channels = {
        user: {0, *rng.sample(range(150), rng.randint(0, 5))} for user in range(120)
    }
    user_channels |= {
        200 + n: set(rng.sample(range(1, 190), size))
        for n, size in enumerate((140, 90, 70, 1, 1, 2))
    }
    members = {
        c: {user for user in user_channels if c in user_channels[user]}
        for c in set().union(*user_channels.values())
    }
    half_weight_count = channels.HALF_WEIGHT_CHANNELS
    weights = {
        user: math.ceil(
            channels.FULL_WEIGHT
            * half_weight_count
            / (half_weight_count + len(subscribed))
        )
        for user, subscribed in user_channels.items()
    }

    def compute_similarity(source: int, target: int) -> float:
        return sum(map(weights.get, members[source] & members[target])) / (
            len(members[source]) + channels.SHRINKAGE
        )

    expected = []
    for user, subscribed in user_channels.items():
        ranked = sorted(
            (
                -max(compute_similarity(source, c) for source in subscribed),
                -len(members[c]),
                c,
            )
            for c in members.keys() - subscribed
        )
        expected += [
            (user, rank, entry[2]) for rank, entry in enumerate(ranked[:10], start=1)
        ]
    events = [
        event(user, event_type="subscription", channel_id=c)
        for user, subscribed in user_channels.items()
        for c in subscribed
    ]
    assert (
        values(
            channels.channel_recommendation(
                make_events_df(spark, events), date(2024, 2, 1)
            )
        )
        == expected
    )


def test_old_events_contribute_to_forecast(spark):
    def predict_users_by_city(num_old_users: int) -> dict[str, float]:
        events = [event(1, day, "A") for day in range(0, 300, 3)] + [
            event(user, 20, "B") for user in range(num_old_users)
        ]
        result_df = forecast.zone_activity_forecast(
            make_events_df(spark, events),
            make_cities_df(spark),
            date(2024, 10, 27),
            days=1,
        )
        return dict(values(result_df, "city", "predicted_users"))

    assert 0 < predict_users_by_city(5)["B"] < predict_users_by_city(50)["B"]


def test_inactivity_falls_back_to_base_rate_for_single_class(spark):
    events = [
        event(user, day)
        for user in (1, 2, 3)
        for day in (40, 40 + user, 100 + 5 * user)
    ]
    assert (
        values(
            inactivity.inactivity_model(
                make_events_df(spark, events), date(2024, 5, 1)
            ),
            "score",
        )
        == [(0.125,)] * 3
    )


@pytest.mark.parametrize("kinds", [1, 2, 3, 4])
def test_handles_fewer_distinct_feature_vectors_than_segments(spark, kinds):
    events = [event(user) for user in range(2 * kinds) for _ in range(1 + user // 2)]
    result_df = segments.audience_segments(
        make_events_df(spark, events), make_cities_df(spark)
    )
    assert values(result_df, "user_id", "segment") == [
        (user, user // 2) for user in range(2 * kinds)
    ]


def test_small_input_yields_one_zone_per_distinct_position(spark):
    zones_df = segments.learned_zones(
        make_positions_df(spark, [(1, 2), (1, 2), (-50, 180)])
    )
    assert values(zones_df) == [(1, -50, 180, 1), (2, 1, 2, 2)]


def test_positions_too_close_for_k_means_still_populate_every_zone(spark):
    zones_df = segments.learned_zones(
        make_positions_df(spark, [(10, 10 + step * 1e-7) for step in range(5)]), count=3
    )
    user_counts = [count for (count,) in values(zones_df, "users")]
    assert len(user_counts) == 3 and sum(user_counts) == 5
