"""Data lake layout and the writer for full-refresh tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, xxhash64

from waypost.sources import filesystem
from waypost.sources.scratch import create_scratch_folder


class Lake:
    """Table paths under a lake root. Source table paths can be overridden to point to external locations."""

    def __init__(
        self,
        root: str,
        events: str | None = None,
        cities: str | None = None,
        offers: str | None = None,
        deliveries: str | None = None,
    ):
        self.root = root = str(root).rstrip("/")

        self.deliveries = deliveries or f"{root}/incoming/event_deliveries"

        self.events = events or f"{root}/raw/events"
        self.cities = cities or f"{root}/raw/geo"
        self.offers = offers or f"{root}/raw/partner_offers"
        self.loads = f"{root}/raw/event_loads"
        self.replaced_events = f"{root}/raw/replaced_events"

        self.rejected_records = f"{root}/quarantine/event_records"
        self.rejected_city_lines = f"{root}/quarantine/city_lines"
        self.rejected_fixes = f"{root}/quarantine/position_fixes"

        self.user_profile = f"{root}/processed/user_profile"
        self.zone_events = f"{root}/processed/zone"
        self.box_user_profile = f"{root}/processed/box_user_profile"
        self.box_zone_events = f"{root}/processed/box_zone"
        self.last_positions = f"{root}/processed/last_positions"
        self.audience_sketches = f"{root}/processed/audience_sketches"

        self.friend_recommendation = f"{root}/analysis/friend_recommendation"
        self.friend_changes = f"{root}/analysis/friend_changes"
        self.rezoned_events = f"{root}/analysis/rezoned_events"

    @classmethod
    def scratch(cls, spark: SparkSession, **source_paths: str) -> "Lake":
        """Create an empty lake in the shared scratch space."""
        return cls(create_scratch_folder(spark, "lake"), **source_paths)

    def incremental(self, name: str) -> str:
        """Return the path of a table that is updated incrementally from the daily loads."""
        return f"{self.root}/incremental/{name}"

    def live(self, name: str) -> str:
        """Return the path of a table that is updated by a streaming query."""
        return f"{self.root}/live/{name}"


def check_no_path_overlap(
    spark: SparkSession, output_path: str, *input_paths: str
) -> None:
    """Raise :class:`ValueError` if overwriting ``output_path`` would destroy input data."""
    for path in input_paths:
        if filesystem.overlaps(spark, output_path, path):
            raise ValueError(f"The output {output_path} overlaps the input {path}")


def write_mart(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at ``path``, so reruns are idempotent, and return a DataFrame that reads it."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def checksum(df: DataFrame) -> Column:
    """Return an aggregate expression for an order-independent checksum. Assumes that the rows are distinct."""
    return bit_xor(xxhash64(*df.columns))


def fingerprint(df: DataFrame) -> str:
    """Compute the :func:`checksum` of an entire table."""
    return str(df.agg(checksum(df)).first()[0])
