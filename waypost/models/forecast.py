"""Forecast daily active users per city."""

from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_distinct,
    date_add,
    datediff,
    get,
    lit,
    pmod,
    posexplode,
    try_divide,
    when,
)

from waypost.functions.clock import utc_day
from waypost.functions.events import happened_before
from waypost.operators.nearest_city import locate_events
from waypost.sources.scratch import materialize

# Exponential decay half-lives for a city's share of network activity and for the network trend, respectively.
HALF_LIFE_DAYS = 42
TREND_HALF_LIFE_DAYS = 91

# History length at which the slope is shrunk by about half. Shorter histories are shrunk more, longer ones barely.
TREND_PRIOR_DAYS = 56

# Number of observed users at which a city's weekly seasonality has the same weight as the network's.
SEASONALITY_PRIOR_USERS = 300


def zone_activity_forecast(
    events: DataFrame, cities: DataFrame, start: date, days: int = 28
) -> DataFrame:
    """Forecast daily active users for ``days`` days from ``start``, for each city with activity before ``start``.

    Most cities have too little data to estimate a trend or weekly seasonality, so both are fitted network-wide. The
    network forecast is scaled by each city's recent share and adjusted for the city's own seasonality, with more
    shrinkage for smaller cities. The full history is used, with exponentially decaying weights.
    """
    daily_users = materialize(
        locate_events(events.filter(happened_before(start)), cities)
        .groupBy("city", datediff(lit(start), utc_day()).alias("age"))
        .agg(count_distinct("user_id").alias("users")),
        "daily-users",
    )
    totals = dict(daily_users.groupBy("age").sum("users").collect())
    ages = np.arange(1, max(totals, default=1) + 1)
    fitted, forecast = _fit_seasonal_trend(
        ages, np.array([totals.get(age, 0) for age in ages]), days
    )

    # Weekday indices are relative to the weekday of `start`.
    exposure = np.bincount(
        -ages % 7, weights=fitted * 0.5 ** (ages / HALF_LIFE_DAYS), minlength=7
    )
    weighted_users = col("users") * F.pow(0.5, col("age") / HALF_LIFE_DAYS)
    weekday_totals = [
        F.sum(when(pmod(-col("age"), lit(7)) == weekday, weighted_users).otherwise(0.0))
        for weekday in range(7)
    ]

    def get_weekday_value(values: Column) -> Column:
        return get(values, col("ahead") % 7)

    share = coalesce(try_divide("observed", lit(float(exposure.sum()))), lit(0.0))
    expected = share * get_weekday_value(lit(exposure.tolist()))
    city_seasonality = (
        get_weekday_value(col("by_weekday")) + SEASONALITY_PRIOR_USERS
    ) / (expected + SEASONALITY_PRIOR_USERS)
    return (
        daily_users.groupBy("city")
        .agg(
            F.sum(weighted_users).alias("observed"),
            array(*weekday_totals).alias("by_weekday"),
        )
        .select("*", posexplode(lit(forecast.tolist())).alias("ahead", "network_users"))
        .select(
            "city",
            date_add(lit(start), "ahead").alias("forecast_date"),
            (col("network_users") * share * city_seasonality).alias("predicted_users"),
        )
    )


def _fit_seasonal_trend(
    ages: np.ndarray, totals: np.ndarray, horizon: int
) -> tuple[np.ndarray, np.ndarray]:
    """Fit a linear trend with multiplicative weekday factors; return fitted values and a ``horizon``-day forecast."""
    offsets = np.concatenate([-ages, np.arange(horizon)])
    weights = 0.5 ** (ages / TREND_HALF_LIFE_DAYS)
    mean_offset = np.average(-ages, weights=weights)
    level = np.average(totals, weights=weights)
    slope = (
        weights
        @ ((-ages - mean_offset) * totals)
        / (weights @ (-ages - mean_offset) ** 2 + TREND_PRIOR_DAYS**3 / 12)
    )
    trend = np.maximum(level + slope * (offsets - mean_offset), 0.1 * level)
    observed, expected = (
        np.bincount(-ages % 7, weights * values, minlength=7)
        for values in (totals, trend[: len(ages)])
    )
    predictions = trend * ((observed + 1) / (expected + 1))[offsets % 7]
    return predictions[: len(ages)], predictions[len(ages) :]
