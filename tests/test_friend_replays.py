"""The friend model summarizes the event log once, and its point-in-time replays match results from the full log."""

import random
from collections import defaultdict
from datetime import timedelta

from tests import rows
from tests.rows import event, make_events_df, values
from tests.workload import plan_text, scratch_plans
from waypost.functions.events import happened_before
from waypost.models.friend_links import activity_before, friend_link_model
from waypost.social.friends import compact_event_log, pairs_with_mutual_contacts
from waypost.sources import schemas

DAYS = [rows.START.date() + timedelta(days=offset) for offset in (70, 160)]


def make_moving_user_events() -> list[dict]:
    rng, users = random.Random(2), range(25)
    log = [
        event(user, rng.randrange(400) / 2, rng.choice(["A", "B", None]))
        for user in users
        for _ in range(12)
    ]
    log += [
        event(user, rng.randrange(200), recipient_id=rng.choice(users))
        for user in users
        for _ in range(6)
    ]
    log += [
        event(user, rng.randrange(200), "C", "subscription", channel_id=n % 3)
        for user in users
        for n in range(5)
    ]
    return rows.assign_ids(
        [*log, *(event(99, day) for day in range(200)), event(100, 70)]
    )


def test_compacted_log_gives_same_suggestions_as_full_log(spark):
    events = make_events_df(spark, make_moving_user_events() * 2)
    for before_cutoff in map(happened_before, DAYS):
        expected = values(pairs_with_mutual_contacts(events.filter(before_cutoff)))
        assert (
            expected
            and values(
                pairs_with_mutual_contacts(
                    compact_event_log(events, DAYS).filter(before_cutoff)
                )
            )
            == expected
        )


def test_activity_matches_brute_force(spark):
    log = make_moving_user_events()
    ages_by_key = defaultdict(set)
    for row in log:
        for cutoff in DAYS:
            if (age := (cutoff - row["time_utc"].date()).days) > 0:
                ages_by_key[row["user_id"], cutoff].add(age)
    expected = sorted(
        (*key, sum(age <= 90 for age in ages), min(ages))
        for key, ages in ages_by_key.items()
    )
    assert values(activity_before(make_events_df(spark, log * 2), DAYS * 2)) == expected


def test_replays_do_not_rescan_log(spark, tmp_path):
    events = spark.read.parquet(
        rows.write(
            tmp_path / "whole-log.parquet", make_moving_user_events(), schemas.EVENTS
        )
    )
    with scratch_plans() as plans:
        scores = friend_link_model(events, DAYS[1], [DAYS[1] - DAYS[0]])
    log_readers = [
        label
        for label, write_plans in plans.items()
        for plan in write_plans
        if "whole-log" in plan
    ]
    assert log_readers == ["history", "activity"] and "whole-log" not in plan_text(
        scores
    )
