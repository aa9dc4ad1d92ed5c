"""Entry points that run the batch jobs on a directory of source tables. Each writes to its own scratch lake."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_set

from waypost.plans import box_marts, incremental, landing, loads, marts
from waypost.social.positions import last_positions
from waypost.sources.inputs import Inputs
from waypost.sources.lake import Lake, write_mart


def _build(mart: marts.Mart, inputs: Inputs, output_path: str) -> DataFrame:
    return mart.build(
        inputs.spark, inputs.path("geo_events"), inputs.path("cities"), output_path
    )


def _prepare_lake(inputs: Inputs) -> Lake:
    lake = Lake.scratch(inputs.spark, deliveries=inputs.path("event_deliveries"))
    landing.land_events(inputs.spark, inputs.path("geo_events"), lake)
    return lake


def _build_incrementally(
    table_cls: type[incremental.IncrementalTable], inputs: Inputs
) -> DataFrame:
    """Build a table from the event log, then apply the loads in two batches: the backlog, then the latest load."""
    lake = inputs.scratch_lake()
    table = table_cls(inputs.spark, lake)
    table.catch_up()
    load_dates = sorted(inputs.deliveries.agg(collect_set("load_date")).first()[0])
    for batch_dates in filter(None, (load_dates[:-1], load_dates[-1:])):
        loads.accept_loads(inputs.spark, lake, batch_dates)
        table.catch_up()
    return table.read()


def user_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the user mart: current city, home, visited cities and local time."""
    return _build(
        marts.USER_PROFILE, Inputs(spark, data_dir), Lake.scratch(spark).user_profile
    )


def zone_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the zone mart: activity per city, week and month."""
    return _build(
        marts.ZONE_EVENTS, Inputs(spark, data_dir), Lake.scratch(spark).zone_events
    )


def friend_recommendation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the friend mart: nearby users who share a channel and have never messaged each other."""
    return _build(
        marts.FRIEND_RECOMMENDATION,
        Inputs(spark, data_dir),
        Lake.scratch(spark).friend_recommendation,
    )


def box_rule_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the user and zone marts using the bounding-box rule, and report the differences per city."""
    return box_marts.box_rule_marts(spark, Inputs(spark, data_dir).scratch_lake())


def position_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the snapshot of each user's last position and read it back."""
    return write_mart(
        last_positions(Inputs(spark, data_dir).events),
        Lake.scratch(spark).last_positions,
    )


def refresh_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate the raw layer, run the daily refresh, and return each mart's row count."""
    inputs = Inputs(spark, data_dir)
    lake = _prepare_lake(inputs)
    write_mart(inputs.cities, lake.cities)
    row_counts = [
        (outcome.mart, outcome.row_count)
        for outcome in marts.refresh_marts(spark, lake.root)
    ]
    return spark.createDataFrame(row_counts, "mart string, row_count bigint")


def land_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the deduplicated event log and return daily totals."""
    return landing.land_events(
        spark, Inputs(spark, data_dir).path("geo_events"), Lake.scratch(spark)
    )


def ingest_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the hand-edited city CSV as a typed, validated table."""
    return landing.ingest_cities(
        Inputs(spark, data_dir).city_lines, Lake.scratch(spark)
    )


def rezone_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each event's city assignment between the current city list and the new CSV."""
    inputs = Inputs(spark, data_dir)
    return landing.rezone_events(
        inputs.events, inputs.cities, inputs.city_lines, Lake.scratch(spark)
    )


def merge_daily_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the event log, upsert all daily loads, and return the full table."""
    inputs = Inputs(spark, data_dir)
    return loads.merge_daily_events(spark, _prepare_lake(inputs))


def backfill_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the event log and backfill missing positions from the computed position fixes."""
    inputs = Inputs(spark, data_dir)
    return loads.backfill_coordinates(
        spark, _prepare_lake(inputs), inputs.path("position_fixes")
    )


def user_profile_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user mart after applying the daily loads, recomputing only the affected users."""
    return _build_incrementally(incremental.UserProfiles, Inputs(spark, data_dir))


def zone_events_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the zone mart after applying the daily loads, recomputing only the affected months."""
    return _build_incrementally(incremental.ZoneEvents, Inputs(spark, data_dir))


def last_positions_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's last position after applying the daily loads."""
    return _build_incrementally(incremental.LastPositions, Inputs(spark, data_dir))


def friend_recommendation_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the net friend recommendations added or removed across all daily loads."""
    inputs = Inputs(spark, data_dir)
    lake = inputs.scratch_lake()
    friend_pairs = incremental.FriendPairs(spark, lake)
    friend_pairs.catch_up()
    base_version = friend_pairs.table.version
    loads.accept_loads(spark, lake)
    friend_pairs.catch_up()
    return friend_pairs.changes(since=base_version)
