"""Predict the next city each user will travel to."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, when

from waypost.functions.clock import elapsed_days, timestamp_literal
from waypost.functions.events import happened_before
from waypost.mobility.trajectories import Trajectories
from waypost.operators.ranking import first_per_group
from waypost.sources.scratch import materialize

HALF_LIFE_DAYS = 180

# Scoring weights, relative to one recent transition by the user from their current city to the destination.
STAY_WEIGHT = 0.5
DWELL_WEIGHT = 3.0
POPULATION_WEIGHT = 3.0


def next_city_model(events: DataFrame, cities: DataFrame, cutoff: date) -> DataFrame:
    """Return each located user's current city and most likely next city, excluding the current one.

    Uses a per-user Markov chain smoothed with global transition probabilities. A destination's score combines the
    user's transitions to it from their current city, their stays and share of dwell time there (which favours their
    home city), and the global transition probability from the current city. Older stays have less weight.
    """
    stays = Trajectories.of(
        events.filter(happened_before(cutoff)), cities, details=()
    ).stays
    recency_weight = F.pow(
        0.5, elapsed_days("ended_at", timestamp_literal(cutoff)) / HALF_LIFE_DAYS
    )
    # After this aggregation, each user has at most one row per city pair, regardless of their event count.
    transitions = materialize(
        stays.groupBy("user_id", "previous_city", "city").agg(
            F.sum(recency_weight).alias("stays"),
            F.sum(recency_weight * elapsed_days("arrived_at", "ended_at")).alias(
                "days"
            ),
            F.max("is_open").alias("is_current"),
        ),
        "legs",
    )
    current_cities = transitions.filter("is_current").select(
        "user_id", col("city").alias("act_city")
    )
    global_transitions = (
        transitions.filter(col("previous_city").isNotNull())
        .groupBy(col("previous_city").alias("act_city"), "city")
        .count()
        .select(
            "act_city",
            "city",
            (col("count") / F.sum("count").over(Window.partitionBy("act_city"))).alias(
                "share"
            ),
        )
    )

    from_current_city = when(col("previous_city") == col("act_city"), 1.0).otherwise(
        0.0
    )
    dwell_share = col("days") / (F.sum("days").over(Window.partitionBy("user_id")) + 1)
    user_candidates = (
        transitions.join(current_cities, "user_id")
        .groupBy("user_id", "act_city", "city")
        .agg(
            F.sum(col("stays") * (from_current_city + STAY_WEIGHT)).alias("habit"),
            F.sum("days").alias("days"),
        )
        .select(
            "user_id",
            "act_city",
            "city",
            (col("habit") + DWELL_WEIGHT * dwell_share).alias("habit"),
        )
        .filter(col("city") != col("act_city"))
        .join(global_transitions, ["act_city", "city"], "left")
    )
    # Among unvisited cities, only the most common destination from the current city can rank first.
    global_candidates = current_cities.join(
        first_per_group(global_transitions, ["act_city"], [desc("share"), "city"]),
        "act_city",
    )
    candidates = user_candidates.unionByName(
        global_candidates, allowMissingColumns=True
    ).fillna(0.0, ["habit", "share"])
    predictions = first_per_group(
        candidates,
        ["user_id"],
        [desc(col("habit") + POPULATION_WEIGHT * col("share")), "city"],
    )

    # Fall back to the most popular cities for users who never moved and whose city has no outgoing transitions.
    popularity = global_transitions.groupBy("city").agg(F.sum("share").alias("appeal"))
    top_cities = (
        cities.select("city")
        .join(popularity, "city", "left")
        .orderBy(desc("appeal"), "city")
        .limit(2)
        .collect()
    )
    fallbacks = [when(col("act_city") != row.city, row.city) for row in top_cities]
    return current_cities.join(
        predictions.select("user_id", "city"), "user_id", "left"
    ).select(
        "user_id", "act_city", coalesce("city", *fallbacks).alias("predicted_city")
    )
