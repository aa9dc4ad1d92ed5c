"""Event geolocation queries over a directory of source tables."""

from pyspark.sql import DataFrame, SparkSession

from waypost.locating import boxes, imputation, nearest
from waypost.sources.inputs import Inputs


def nearest_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's nearest city, distance to the city centre and local time."""
    inputs = Inputs(spark, data_dir)
    return nearest.nearest_city(inputs.events, inputs.cities)


def project_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the id, user, time and location columns of events matched to a city."""
    inputs = Inputs(spark, data_dir)
    return nearest.project_events(inputs.events, inputs.cities)


def city_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean and maximum distance of each city's events from its centre."""
    inputs = Inputs(spark, data_dir)
    return nearest.city_spread(inputs.events, inputs.cities)


def box_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each event to every city whose centre is within 0.01 degrees on both axes."""
    inputs = Inputs(spark, data_dir)
    return boxes.box_join(inputs.events, inputs.cities)


def nearest_city_in_box(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw row with a surrogate key and the nearest city within 0.01 degrees."""
    inputs = Inputs(spark, data_dir)
    return boxes.nearest_city_in_box(inputs.events, inputs.cities)


def box_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how many of each city's events are within 0.01 degrees of its centre on both axes."""
    inputs = Inputs(spark, data_dir)
    return boxes.box_coverage(inputs.events, inputs.cities)


def impute_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's position, forward-filled from the user's last geotagged message if missing."""
    return imputation.impute_locations(Inputs(spark, data_dir).events).drop("time_utc")
