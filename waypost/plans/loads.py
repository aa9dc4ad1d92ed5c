"""Update the event table with daily loads of new, late and corrected events, and with backfilled positions."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, concat_ws, lit, struct, when

from waypost.functions.geo import POSITION, has_position, lacks_position
from waypost.operators.sieve import split_by_bloom_filter
from waypost.sources import schemas
from waypost.sources.event_store import EventStore, write_by_load
from waypost.sources.lake import Lake, write_mart
from waypost.sources.readers import read_parquet
from waypost.sources.scratch import materialize, materialize_with_count, scratch_scope

REQUIRED_FIELDS = ("event_id", "user_id", "event_type", "time_utc")


def accept_loads(
    spark: SparkSession, lake: Lake, load_dates: Sequence[date] | None = None
) -> None:
    """Validate the delivered loads for ``load_dates`` (all by default) and make them visible to readers.

    Records missing a required field are quarantined with a reason. A load may gain records but not lose them.
    """
    records = read_parquet(spark, lake.deliveries, schemas.DELIVERIES)
    if load_dates is not None:
        records = records.filter(col("load_date").isin(*load_dates))
    missing = concat_ws(
        ", ", *(when(col(column).isNull(), column) for column in REQUIRED_FIELDS)
    )
    rejected = (
        records.filter(missing != "")
        .distinct()
        .withColumn("reason", concat(lit("missing "), missing))
    )
    write_by_load(rejected, lake.rejected_records)
    EventStore(spark, lake).accept(
        _nullify_invalid_positions(records.dropna(subset=REQUIRED_FIELDS)).distinct()
    )


def merge_daily_events(
    spark: SparkSession, lake: Lake, load_dates: Sequence[date] | None = None
) -> DataFrame:
    """Accept loads and upsert them into the event table. Returns the table, with invalid positions as nulls.

    The order and grouping of runs do not matter, and neither does applying a load twice.
    """
    store = EventStore(spark, lake)
    with scratch_scope(spark):
        accept_loads(spark, lake, load_dates)
        store.merge()
    return _nullify_invalid_positions(store.read())


def backfill_coordinates(spark: SparkSession, lake: Lake, fixes_path: str) -> DataFrame:
    """Backfill events that have no device position from their latest valid position fix.

    The table tracks the fix applied to each event, so fixes can arrive in any order and reruns are idempotent. Rejected
    fixes are quarantined under their source file name. Returns every event's position with its ``position_source``.
    """
    raw_fixes = read_parquet(spark, fixes_path, schemas.FIXES)
    fixes = raw_fixes.distinct()
    fix_event_ids = raw_fixes.select("event_id")
    store = EventStore(spark, lake)
    with scratch_scope(spark):
        store.merge()
        candidates = split_by_bloom_filter(store.table.read(), fix_event_ids).suspects
        target_events = _with_fix_column(candidates).join(
            fix_event_ids.distinct(), "event_id", "left_semi"
        )
        target_events = materialize(target_events.hint("rebalance"), "targets")
        write_mart(
            _rejected_fixes(fixes, target_events),
            f"{lake.rejected_fixes}/source={_folder_name(fixes_path)}",
        )
        updated_events, updated_count = materialize_with_count(
            _apply_latest_fixes(target_events, fixes), "fixed"
        )
        if updated_count:
            store.amend(updated_events)

    source = (
        when(col("position_fix").isNotNull(), "fix")
        .when(has_position(), "device")
        .otherwise("none")
    )
    events = _nullify_invalid_positions(_with_fix_column(store.table.read()))
    return events.select(
        "event_id", "user_id", *POSITION, source.alias("position_source")
    )


def _rejected_fixes(fixes: DataFrame, events: DataFrame) -> DataFrame:
    reason = when(lacks_position(), "invalid position").when(
        col("user_id").isNull(), "unknown event"
    )
    validated = fixes.join(
        events.select("event_id", "user_id"), "event_id", "left"
    ).withColumn("reason", reason)
    return validated.dropna(subset=["reason"]).select(*schemas.FIXES, "reason")


def _apply_latest_fixes(events: DataFrame, fixes: DataFrame) -> DataFrame:
    """Apply the latest valid fix to events with no position or an older fix. Returns only the updated events."""
    valid_fixes = fixes.filter(has_position()).select(
        "event_id",
        struct(struct("computed_at", "fix_id").alias("position_fix"), *POSITION).alias(
            "new"
        ),
    )
    return (
        events.join(
            valid_fixes.groupBy("event_id").agg(F.max("new").alias("new")), "event_id"
        )
        .filter(lacks_position() | (col("position_fix") < col("new.position_fix")))
        .withColumns(
            {column: col("new")[column] for column in (*POSITION, "position_fix")}
        )
        .drop("new")
    )


def _nullify_invalid_positions(events: DataFrame) -> DataFrame:
    return events.withColumns(
        {column: when(has_position(), col(column)) for column in POSITION}
    )


def _with_fix_column(events: DataFrame) -> DataFrame:
    """Add a null ``position_fix`` column if missing. The event table only has it after the first backfill."""
    if "position_fix" in events.columns:
        return events
    return events.withColumn(
        "position_fix",
        lit(None).cast("struct<computed_at: timestamp_ntz, fix_id: bigint>"),
    )


def _folder_name(path: str) -> str:
    return "".join(
        c if c.isalnum() or c in ".-" else "_"
        for c in path.rstrip("/").rpartition("/")[2]
    )
