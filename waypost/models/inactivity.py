"""Churn prediction for recently active users."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    datediff,
    explode,
    lit,
    log1p,
    when,
)

from waypost.functions.clock import utc_day
from waypost.functions.events import happened_before
from waypost.models.learning import fit_logistic_regression
from waypost.sources.scratch import materialize

# Two months: both the lookback window for selecting users to score and the inactivity period that counts as churn.
PERIOD = timedelta(days=61)
LOOKBACK_DAYS = (14, 60, 180)


def inactivity_model(
    events: DataFrame, cutoff: date, period: timedelta = PERIOD
) -> DataFrame:
    """Score users active in the ``period`` before ``cutoff`` by the probability of no events in the following period.

    The model is a logistic regression trained on a snapshot taken one period earlier.
    """
    daily_activity = (
        events.filter(happened_before(cutoff))
        .groupBy("user_id", utc_day().alias("day"))
        .agg(F.max("time_utc").alias("seen_at"))
    )
    days_ago = datediff("as_of", "day")
    age = when(days_ago > 0, days_ago)
    snapshots = materialize(
        daily_activity.withColumn(
            "as_of", explode(array(lit(cutoff - period), lit(cutoff)))
        )
        .groupBy("user_id", "as_of")
        .agg(
            F.max("seen_at").alias("last_seen_at"),
            (F.min(days_ago) > 0).alias("fell_silent"),
            F.min(age).alias("quiet_days"),
            F.max(age).alias("known_days"),
            count(age).alias("active_days"),
            *(
                count_if(age <= lookback).alias(f"active_in_{lookback}")
                for lookback in LOOKBACK_DAYS
            ),
        )
        .filter(col("quiet_days") <= period.days),
        "snapshots",
    )

    # Normalize inactivity by the user's typical gap: an inactive week is a signal for a daily user, not a monthly one.
    typical_gap = (col("known_days") - col("quiet_days") + 30) / col("active_days")
    count_columns = (
        "quiet_days",
        "known_days",
        "active_days",
        *(f"active_in_{lookback}" for lookback in LOOKBACK_DAYS),
    )
    features = {
        **{name: log1p(name) for name in count_columns},
        "missed_days": log1p(col("quiet_days") / typical_gap),
    }
    score = fit_logistic_regression(
        snapshots.filter(col("as_of") < cutoff), "fell_silent", features
    )
    return snapshots.filter(col("as_of") == cutoff).select(
        "user_id", "last_seen_at", score.alias("score")
    )
