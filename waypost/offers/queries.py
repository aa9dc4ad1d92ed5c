"""Entry points that run partner offer queries on a directory of source tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from waypost.functions.geo import POSITION
from waypost.mobility.trajectories import Trajectories
from waypost.offers import matching
from waypost.sources.inputs import Inputs


def offer_matches(
    spark: SparkSession, data_dir: str, as_of: date = date(2025, 2, 1)
) -> DataFrame:
    """Return the three nearest offers that are active on ``as_of`` and cover each user's last known position."""
    inputs = Inputs(spark, data_dir)
    return matching.offer_matches(inputs.events, inputs.offers, as_of)


def offer_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the events and users that each offer could have reached."""
    inputs = Inputs(spark, data_dir)
    return matching.offer_reach(inputs.events, inputs.offers)


def traveller_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return matching offers for users outside their home city."""
    inputs = Inputs(spark, data_dir)
    return matching.traveller_offers(
        Trajectories.of(inputs.events, inputs.cities, POSITION), inputs.offers
    )
