"""Entry points that run the models on a directory of source tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from waypost.models import (
    channels,
    forecast,
    friend_links,
    inactivity,
    next_city,
    segments,
)
from waypost.social.positions import last_positions
from waypost.sources.inputs import Inputs

# Default start dates of the holdout periods, so that predictions can be evaluated against actuals.
CUTOFF = date(2024, 11, 1)
FORECAST_START = date(2025, 1, 1)


def next_city_model(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict the city each user is most likely to travel to next."""
    inputs = Inputs(spark, data_dir)
    return next_city.next_city_model(inputs.events, inputs.cities, cutoff)


def friend_link_model(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict the probability that each suggested pair starts messaging."""
    return friend_links.friend_link_model(Inputs(spark, data_dir).events, cutoff)


def channel_recommendation(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Recommend ten channels to each subscriber."""
    return channels.channel_recommendation(Inputs(spark, data_dir).events, cutoff)


def inactivity_model(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict the churn probability of each recently active user."""
    return inactivity.inactivity_model(Inputs(spark, data_dir).events, cutoff)


def zone_activity_forecast(
    spark: SparkSession, data_dir: str, start: date = FORECAST_START
) -> DataFrame:
    """Forecast daily active users per city for four weeks from ``start``."""
    inputs = Inputs(spark, data_dir)
    return forecast.zone_activity_forecast(inputs.events, inputs.cities, start)


def audience_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into five segments by activity and travel."""
    inputs = Inputs(spark, data_dir)
    return segments.audience_segments(inputs.events, inputs.cities)


def learned_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users' latest positions into twenty advertising zones."""
    return segments.learned_zones(last_positions(Inputs(spark, data_dir).events))
