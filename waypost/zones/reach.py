"""Audience estimates from HyperLogLog sketches, which have a fixed size and can be merged without rereading events."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    lit,
    row_number,
    sequence,
    substring,
)

from waypost.functions.clock import month_start
from waypost.operators import limits
from waypost.operators.events import distinct_events
from waypost.operators.nearest_city import locate_events
from waypost.sources.scratch import materialize

# Base-2 logarithms of the sketches' bucket counts: standard errors of 0.8% and 0.4%. An overlap is a difference of
# estimates, so it needs the higher precision.
REACH_PRECISION = 14
OVERLAP_PRECISION = 16


def build_monthly_audience_sketches(events: DataFrame, cities: DataFrame) -> DataFrame:
    """Compute the exact event count and an HLL sketch of user IDs per city and month."""
    return (
        distinct_events(
            locate_events(events, cities),
            "user_id",
            "city",
            month_start().alias("month_start"),
        )
        .groupBy("city", "month_start")
        .agg(
            count("*").alias("events"),
            hll_sketch_agg("user_id", REACH_PRECISION).alias("audience"),
        )
    )


def estimate_zone_reach(sketches: DataFrame) -> DataFrame:
    """Return event counts and estimated users per city for each month ('2024-03'), year ('2024') and 'all' time."""
    month = col("month_start").cast("string")
    periods = array(substring(month, 1, 7), substring(month, 1, 4), lit("all"))
    return (
        sketches.withColumn("period", explode(periods))
        .groupBy("city", "period")
        .agg(
            F.sum("events").alias("events"),
            hll_sketch_estimate(hll_union_agg("audience")).alias("users_estimate"),
        )
    )


def estimate_city_audience_overlap(events: DataFrame, cities: DataFrame) -> DataFrame:
    """Estimate the audience intersection and union sizes for each pair of cities with users.

    Events are aggregated to one sketch per city in a single pass; only the sketches are self-joined.
    """
    sketch = hll_sketch_agg("user_id", OVERLAP_PRECISION).alias("audience")
    sketches = materialize(
        locate_events(events, cities).groupBy("city").agg(sketch), "audiences"
    )
    city_indices = sketches.select(
        "city", row_number().over(Window.orderBy("city")).alias("place")
    )
    audiences = sketches.withColumn("users", hll_sketch_estimate("audience")).join(
        city_indices, "city"
    )
    left, right = (
        audiences.toDF(*(f"{name}_{side}" for name in audiences.columns))
        for side in ("left", "right")
    )
    return (
        right.repartition(limits.SHUFFLE_PARTITIONS.of(events), "place_right")
        .withColumn("place_left", explode(sequence(lit(0), col("place_right") - 1)))
        .join(left, "place_left")
        .withColumn(
            "union", hll_sketch_estimate(hll_union("audience_left", "audience_right"))
        )
        .withColumn("combined_estimate", greatest("union", "users_left", "users_right"))
        .select(
            "city_left",
            "city_right",
            expr("greatest(users_left + users_right - combined_estimate, 0)").alias(
                "shared_estimate"
            ),
            "combined_estimate",
        )
    )
