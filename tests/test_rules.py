"""Test the marts' business rules against hand-computed results."""

from datetime import date, datetime, timedelta

from tests.rows import START, make_cities_df, event, make_events_df, values
from waypost.locating.imputation import impute_locations
from waypost.mobility.homes import home_city
from waypost.mobility.profile import user_profile
from waypost.mobility.sessions import merge_sessions, single_event_sessions
from waypost.mobility.trajectories import Trajectories
from waypost.mobility.travel import top_destinations, trips_from_home
from waypost.operators.nearest_city import locate_events
from waypost.social.friends import friend_recommendation, recommended_pairs
from waypost.social.similarity import similar_subscribers
from waypost.zones.audience import registration_cohorts
from waypost.zones.mart import zone_events, zone_running_totals
from waypost.zones.traffic import intercity_messages


def journeys(spark, *histories: str):
    """Build an events DataFrame with one user per history, numbered from 0. 'A@30' is an event in city A on day 30."""
    visits = [
        (user, *token.split("@"))
        for user, history in enumerate(histories)
        for token in history.split()
    ]
    return make_events_df(
        spark, [event(user, float(day), city) for user, city, day in visits]
    )


def make_trajectories(spark, *histories: str, **options) -> Trajectories:
    return Trajectories.of(
        journeys(spark, *histories), make_cities_df(spark), **options
    )


def test_home_and_current_city(spark):
    cases = {
        "A@0 B@27": ("A", "B", ["A", "B"]),
        "A@0 B@26.99999": (None, "B", ["A", "B"]),
        "C@0 B@30 A@60 A@61": ("B", "A", ["A", "B", "C"]),
        "A@0 A@29 B@30": ("A", "B", ["A", "B"]),
        "A@0 B@20 A@21 A@41": (None, "A", ["A", "B"]),
        "A@0 A@40": ("A", "A", ["A"]),
        "A@0": (None, "A", ["A"]),
        "B@5 A@5": (None, "A", ["A", "B"]),
    }
    profiles_df = user_profile(journeys(spark, *cases), make_cities_df(spark))
    actual = values(profiles_df, "user_id", "home_city", "act_city", "travel_array")
    assert [row[1:] for row in actual] == list(cases.values())


def test_home_city_rule_is_configurable(spark):
    trajectories = make_trajectories(
        spark, "A@0 B@10 B@50", "A@0 A@40", home_stay=timedelta(days=10)
    )
    assert values(home_city(trajectories, include_open_stay=False)) == [(0, "A")]


def test_trips_begin_at_home_and_list_each_city_once(spark):
    result_df = trips_from_home(
        make_trajectories(spark, "B@0 A@1 C@40 B@41 C@42 A@43 B@44", "A@0 B@1 A@2")
    )
    assert values(result_df) == [
        (0, 1, "A", START + timedelta(days=40), START + timedelta(days=43), ["C", "B"]),
        (0, 2, "A", START + timedelta(days=44), None, ["B"]),
    ]


def test_top_destinations_include_ties_with_equal_rank(spark):
    result_df = top_destinations(
        make_trajectories(spark, "A@0 B@1 A@2 B@3 A@4 C@5"), top=1
    )
    assert values(result_df) == [("A", 2, 1, 1), ("B", 2, 1, 1)]


def test_imputes_locations_only_from_earlier_messages(spark):
    events = [
        event(1, 0),
        event(1, 1, "A"),
        event(1, 2, "B", "reaction"),
        event(1, 3, (None, 5.0)),
        event(2, 4),
    ]
    result_df = impute_locations(make_events_df(spark, events))
    assert values(result_df, "event_id", "source_event_id") == [
        (1, None),
        (2, 2),
        (3, 3),
        (4, 2),
        (5, None),
    ]


def test_session_gap_is_inclusive_and_evaluated_per_city(spark):
    visits = [(0, "A"), (15, "B"), (30, "A"), (60.001, "A")]
    events_df = make_events_df(
        spark,
        [
            event(1, at=city, time_utc=START + timedelta(minutes=offset))
            for offset, city in visits
        ],
    )
    sessions_df = merge_sessions(
        single_event_sessions(locate_events(events_df, make_cities_df(spark)))
    )
    assert values(sessions_df, "city", "events") == [("A", 1), ("A", 2), ("B", 1)]


def test_weekly_aggregates_are_grouped_by_year_and_month(spark):
    days = [
        "2024-01-10",
        "2024-01-31",
        "2024-02-01",
        "2024-12-23",
        "2024-12-30",
        "2025-01-08",
    ]
    events_df = make_events_df(
        spark, [event(1, at="A", time_utc=datetime.fromisoformat(day)) for day in days]
    )
    mart_df = zone_events(events_df, make_cities_df(spark))
    assert values(mart_df, "year", "month", "week_start", "week", "month_event") == [
        (2024, 1, date(2024, 1, 8), 2, 2),
        (2024, 1, date(2024, 1, 29), 5, 2),
        (2024, 2, date(2024, 1, 29), 5, 1),
        (2024, 12, date(2024, 12, 23), 52, 2),
        (2024, 12, date(2024, 12, 30), 1, 2),
        (2025, 1, date(2025, 1, 6), 2, 1),
    ]
    running_totals = values(
        zone_running_totals(mart_df), "year", "month", "week_start", "running_event"
    )
    assert [row[-1] for row in running_totals] == [1, 2, 3, 4, 5, 6]


def make_subscription(user: int, channel: int | None, **columns) -> dict:
    return event(user, event_type="subscription", channel_id=channel, **columns)


def make_user_pair_events(user_left: int, *extra_events: dict) -> list[dict]:
    """Build events where ``user_left`` and ``user_left + 1`` share a dedicated channel and message user 0 from city A."""
    users = (user_left, user_left + 1)
    return [
        *(make_subscription(user, user_left) for user in users),
        *(event(user, 1, "A", recipient_id=0) for user in users),
        *extra_events,
    ]


def test_friend_recommendation_eligibility(spark):
    eligible_events = [
        *make_user_pair_events(10),
        *make_user_pair_events(20, make_subscription(20, 5), make_subscription(21, 5)),
        *make_user_pair_events(
            30, event(31, 2, "B", "reaction", recipient_id=30), event(31, 3)
        ),
        *make_user_pair_events(40, event(41, 2, (0.00899, 0))),
    ]
    ineligible_events = [
        *make_user_pair_events(50, event(50, recipient_id=51)),
        *make_user_pair_events(60, event(61, recipient_id=60)),
        *make_user_pair_events(70, event(71, 2, (0.009, 0))),
        *(
            make_subscription(80, 80),
            make_subscription(81, 80),
            event(80, at="A"),
            event(81),
        ),
        *(
            make_subscription(90, None),
            make_subscription(91, None),
            event(90, at="A", channel_id=9),
            event(91, at="A", channel_id=9),
        ),
    ]
    events_df = make_events_df(spark, eligible_events + ineligible_events)
    cities_df = make_cities_df(spark, timezone="Australia/Darwin")
    mart_df = friend_recommendation(events_df, cities_df, as_of=START)
    assert values(
        mart_df, "user_left", "user_right", "local_time", "processed_dttm"
    ) == [
        (user_left, user_left + 1, datetime(2024, 1, 2, 9, 30), START)
        for user_left in (10, 20, 30, 40)
    ]


def test_min_events_threshold_ignores_duplicates(spark):
    distinct_events = make_user_pair_events(
        10, make_subscription(10, 10), make_subscription(11, 10)
    )
    duplicated_events = make_user_pair_events(
        20,
        *[
            make_subscription(20, 7, event_id=900),
            make_subscription(21, 7, event_id=901),
        ]
        * 2
    )
    assert values(
        recommended_pairs(
            make_events_df(spark, distinct_events + duplicated_events), min_events=2
        )
    ) == [(10, 11, 1, 0.0)]


def test_similar_subscribers_meet_shared_channel_and_jaccard_thresholds(spark):
    user_channels = {1: "abc", 2: "abcdef", 3: "abcdefg", 4: "ab", 5: "ab"}
    events = [
        event(user, event_type="subscription", channel_id=ord(c))
        for user, subscribed in user_channels.items()
        for c in subscribed * 2
    ]
    assert values(similar_subscribers(make_events_df(spark, events))) == [
        (1, 2, 3, 0.5),
        (2, 3, 6, 6 / 7),
    ]


def test_cohort_uses_first_city_at_or_after_registration(spark):
    events = [
        event(user, 10, event_type="registration", registration_id=user)
        for user in (1, 2, 3)
    ]
    events += [
        event(1, 5, "C"),
        event(1, 11, "A"),
        event(1, 70, "B"),
        event(2, 10, "A"),
        event(4, 10, "A"),
    ]
    january = date(2024, 1, 1)
    assert values(
        registration_cohorts(make_events_df(spark, events), make_cities_df(spark))
    ) == [
        (None, january, 0, 1, 1, 1.0),
        ("A", january, 0, 2, 2, 1.0),
        ("A", january, 2, 2, 1, 0.5),
    ]


def test_message_destination_is_last_known_city_of_recipient(spark):
    recipient_events = [event(2, 2, "B"), event(2, 4, "A"), event(2, 4, "C")]
    messages = [event(1, day, "A", recipient_id=2) for day in (1, 2, 3, 4)] + [
        event(1, 5, "A", recipient_id=1)
    ]
    actual = values(
        intercity_messages(
            make_events_df(spark, messages + recipient_events), make_cities_df(spark)
        )
    )
    assert actual == [("A", None, 1, 1, 1), ("A", "B", 2, 1, 1), ("A", "C", 1, 1, 1)]
