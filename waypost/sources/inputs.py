"""Access to a folder of source tables, each stored as ``<name>.parquet``."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from waypost.sources import schemas
from waypost.sources.lake import Lake
from waypost.sources.readers import read_parquet


@dataclass(frozen=True)
class Inputs:
    """The source tables in a folder. Each is opened and has its schema validated on first access."""

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        return f"{str(self.folder).rstrip('/')}/{table}.parquet"

    def scratch_lake(self) -> Lake:
        """Create an empty scratch lake that reads its source tables from this folder without copying them."""
        return Lake.scratch(
            self.spark,
            events=self.path("geo_events"),
            cities=self.path("cities"),
            offers=self.path("partner_offers"),
            deliveries=self.path("event_deliveries"),
        )

    @cached_property
    def events(self) -> DataFrame:
        return read_parquet(self.spark, self.path("geo_events"), schemas.EVENTS)

    @cached_property
    def cities(self) -> DataFrame:
        return read_parquet(self.spark, self.path("cities"), schemas.CITIES)

    @cached_property
    def city_lines(self) -> DataFrame:
        return read_parquet(self.spark, self.path("city_csv_lines"), schemas.TEXT_LINES)

    @cached_property
    def deliveries(self) -> DataFrame:
        return read_parquet(
            self.spark, self.path("event_deliveries"), schemas.DELIVERIES
        )

    @cached_property
    def offers(self) -> DataFrame:
        return read_parquet(self.spark, self.path("partner_offers"), schemas.OFFERS)
