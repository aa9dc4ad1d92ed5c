"""Link prediction: the probability that two suggested friends start messaging each other."""

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from datetime import date, timedelta
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    col,
    datediff,
    greatest,
    inline,
    least,
    lit,
    log,
    log1p,
    struct,
    when,
)

from waypost.functions.clock import utc_day
from waypost.functions.events import happened_before
from waypost.functions.keys import PAIR, bit_mask
from waypost.models.learning import fit_logistic_regression
from waypost.operators.overlap import join_both_sides
from waypost.operators.skew import HotKeys
from waypost.social.contacts import contact_pairs
from waypost.social.friends import compact_event_log, pairs_with_mutual_contacts
from waypost.sources.scratch import materialize

# Offsets before the cutoff at which training snapshots are taken.
TRAINING_OFFSETS = (timedelta(days=90), timedelta(days=150), timedelta(days=210))
RECENT_ACTIVITY_WINDOW = timedelta(days=90)


def friend_link_model(
    events: DataFrame,
    cutoff: date,
    training_offsets: Sequence[timedelta] = TRAINING_OFFSETS,
) -> DataFrame:
    """Return a ``score`` from 0 to 1 for each candidate pair from the friend suggestion rule as of ``cutoff``.

    Training examples are the rule's candidates at several earlier snapshots, labelled by whether the pair messaged
    before the cutoff. One logistic regression is fitted to all of them. With no positive examples, every pair gets
    the same score. The event log is aggregated once for all snapshots.
    """
    past_events = events.filter(happened_before(cutoff))
    snapshot_dates = [cutoff, *(cutoff - offset for offset in training_offsets)]
    history = materialize(compact_event_log(past_events, snapshot_dates), "history")
    activity = materialize(activity_before(past_events, snapshot_dates), "activity")
    # One snapshot's jobs are too short to saturate a cluster. Copy the context so threads inherit the scratch scope.
    inherit_properties = inheritable_thread_target(events.sparkSession)
    with ThreadPoolExecutor() as pool:
        scoring_future, *training_futures = (
            pool.submit(
                copy_context().run,
                inherit_properties(_candidate_features_as_of),
                history,
                activity,
                day,
            )
            for day in snapshot_dates
        )
    positive_pairs = contact_pairs(history).withColumn("wrote", lit(True))
    training_pairs = reduce(
        DataFrame.unionByName, (future.result() for future in training_futures)
    )
    examples = materialize(
        training_pairs.join(positive_pairs, PAIR, "left").fillna(False, ["wrote"]),
        "examples",
    )
    features = {
        "mutual_contacts": log1p("mutual_contacts"),
        "quieter_user": log1p(least("left_active_days", "right_active_days")),
        "longer_silence": log(greatest("left_quiet_days", "right_quiet_days")),
    }
    score = fit_logistic_regression(examples, "wrote", features)
    return scoring_future.result().select(*PAIR, score.alias("score"))


def activity_before(events: DataFrame, snapshot_dates: Sequence[date]) -> DataFrame:
    """Compute activity features per user for each snapshot ``day`` after their first event.

    ``active_days`` counts recent days with activity, and ``quiet_days`` counts days since the last event.
    """

    def aggregate_activity(day: date) -> Column:
        age = when(happened_before(day), datediff(lit(day), col("event_day")))
        # Count distinct days with bitmaps to avoid shuffling one row per day.
        age_buckets = [
            age.between(start, min(start + 63, RECENT_ACTIVITY_WINDOW.days))
            for start in range(0, RECENT_ACTIVITY_WINDOW.days + 1, 64)
        ]
        active_days = sum(
            bit_count(bit_or(when(in_bucket, bit_mask(age)).otherwise(0)))
            for in_bucket in age_buckets
        )
        return struct(
            lit(day).alias("day"),
            active_days.alias("active_days"),
            F.min(age).alias("quiet_days"),
        )

    summaries = array(*map(aggregate_activity, dict.fromkeys(snapshot_dates))).alias(
        "summaries"
    )
    user_activity = (
        events.withColumn("event_day", utc_day()).groupBy("user_id").agg(summaries)
    )
    return user_activity.select("user_id", inline("summaries")).dropna(
        subset=["quiet_days"]
    )


def _candidate_features_as_of(
    events: DataFrame, activity: DataFrame, day: date
) -> DataFrame:
    """Return candidate pairs as of ``day``, with each user's recent active days and days since their last event."""
    pairs = pairs_with_mutual_contacts(events.filter(happened_before(day)))
    # No skew handling needed: if a user is near many others, those are near each other too, so no key dominates.
    return join_both_sides(
        pairs, activity.filter(col("day") == day).drop("day"), HotKeys()
    )
