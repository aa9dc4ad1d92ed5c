"""Command-line interface with one subcommand per job, run via ``python -m waypost`` or ``spark-submit``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from waypost.catalog import all_queries
from waypost.plans import landing, loads, marts
from waypost.plans.box_marts import BOX_MARTS
from waypost.plans.incremental import INCREMENTAL_TABLES
from waypost.session import build_session
from waypost.sources.city_csv import read_lines
from waypost.sources.event_store import EventStore
from waypost.sources.lake import Lake, write_mart
from waypost.sources.readers import read_cities
from waypost.sources.schemas import SchemaError
from waypost.sources.upsert_table import UnfinishedUpdate
from waypost.streaming.queries import LIVE_TABLES
from waypost.streaming.source import read_event_stream
from waypost.zones.reach import build_monthly_audience_sketches, estimate_zone_reach

log = logging.getLogger("waypost")

MARTS = {mart.name: mart for mart in (*marts.MARTS, *BOX_MARTS)}
INCREMENTAL_BY_NAME = {table.name: table for table in INCREMENTAL_TABLES}
LIVE_BY_NAME = {table.name: table for table in LIVE_TABLES}


def _show(df: DataFrame) -> None:
    df.show(20, truncate=40)


def land_events(spark: SparkSession, args: argparse.Namespace) -> None:
    """Overwrite raw/events with the deduplicated source log and show the latest daily totals."""
    _show(
        landing.land_events(spark, args.source, Lake(args.lake)).orderBy(
            "event_date", ascending=False
        )
    )


def ingest_cities(spark: SparkSession, args: argparse.Namespace) -> None:
    """Overwrite raw/geo with the valid rows of a city CSV."""
    log.info(
        "%d cities",
        landing.ingest_cities(read_lines(spark, args.csv), Lake(args.lake)).count(),
    )


def rezone(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the events that a new city CSV would reassign and show the top reassignments by event count."""
    lake = Lake(args.lake)
    events = EventStore(spark, lake).read()
    cities = read_cities(spark, lake.cities)
    reassignments = landing.rezone_events(
        events, cities, read_lines(spark, args.csv), lake
    ).filter("changed")
    _show(reassignments.orderBy("events", ascending=False))


def merge_loads(spark: SparkSession, args: argparse.Namespace) -> None:
    """Validate daily loads and upsert them into raw/events."""
    job = loads.accept_loads if args.accept_only else loads.merge_daily_events
    job(spark, Lake(args.lake, deliveries=args.deliveries), args.dates)


def backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Backfill missing event coordinates from computed positions."""
    _show(
        loads.backfill_coordinates(spark, Lake(args.lake), args.fixes)
        .groupBy("position_source")
        .count()
    )


def refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild the three marts from the raw layer, or resume the day's interrupted run."""
    marts.refresh_marts(spark, args.lake, args.date, args.force)


def build(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build one mart from explicit input and output paths."""
    log.info(
        "%s: %d rows",
        args.mart,
        MARTS[args.mart].build(spark, args.events, args.cities, args.output).count(),
    )


def reach(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write an audience sketch per city and month, and show the largest estimated audiences for a period."""
    lake = Lake(args.lake)
    if not args.from_stored:
        events = EventStore(spark, lake).read()
        cities = read_cities(spark, lake.cities)
        write_mart(
            build_monthly_audience_sketches(events, cities), lake.audience_sketches
        )
    estimates = estimate_zone_reach(spark.read.parquet(lake.audience_sketches))
    _show(
        estimates.filter(estimates.period == args.period).orderBy(
            "users_estimate", ascending=False
        )
    )


def catch_up(spark: SparkSession, args: argparse.Namespace) -> None:
    """Bring an incremental table up to date with the accepted loads."""
    INCREMENTAL_BY_NAME[args.table](spark, Lake(args.lake)).catch_up(args.rebuild)


def stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stream event files from an input directory into a live table."""
    events = read_event_stream(spark, args.inbox, args.files_per_batch)
    trigger_interval = timedelta(seconds=args.every) if args.every else None
    LIVE_BY_NAME[args.table](spark, Lake(args.lake)).start(
        events, trigger_interval
    ).awaitTermination()


def query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a built-in query on a directory of source tables, and show or write its result."""
    result = all_queries()[args.name](
        spark, args.data, *([args.date] if args.date else [])
    )
    if args.output:
        result.write.parquet(args.output)
    else:
        _show(result)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="waypost",
        description="Location analytics on a social network's event log.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(func: Callable, **path_options: str) -> argparse.ArgumentParser:
        command = subparsers.add_parser(
            func.__name__.replace("_", "-"), help=func.__doc__, description=func.__doc__
        )
        command.set_defaults(run=func)
        for name, help_text in path_options.items():
            command.add_argument(
                f"--{name}", required=True, metavar="PATH", help=help_text
            )
        return command

    lake_help = "root of the lake"
    add_command(land_events, lake=lake_help, source="the event log, as Parquet")
    add_command(ingest_cities, lake=lake_help, csv="the city list")
    add_command(rezone, lake=lake_help, csv="the new city list")
    add_command(backfill, lake=lake_help, fixes="computed positions, as Parquet")

    command = add_command(merge_loads, lake=lake_help)
    command.add_argument(
        "--deliveries",
        metavar="PATH",
        help="the records (default: incoming/event_deliveries)",
    )
    command.add_argument(
        "--dates",
        nargs="+",
        type=date.fromisoformat,
        help="the loads to apply (default: all)",
    )
    command.add_argument(
        "--accept-only",
        action="store_true",
        help="make the loads visible, but rewrite nothing yet",
    )

    command = add_command(refresh, lake=lake_help)
    command.add_argument(
        "--date",
        type=date.fromisoformat,
        help="the day of the run (default: today in UTC)",
    )
    command.add_argument(
        "--force",
        action="store_true",
        help="also rebuild the marts that are finished for that day",
    )

    command = add_command(
        build,
        events="the event log, as Parquet",
        cities="the city list, as Parquet or CSV",
        output="the mart",
    )
    command.add_argument("mart", choices=MARTS)

    command = add_command(reach, lake=lake_help)
    command.add_argument(
        "--period",
        default="all",
        help="a month (2024-03), a year (2024) or all (the default)",
    )
    command.add_argument(
        "--from-stored",
        action="store_true",
        help="use the stored sketches, and read no events",
    )

    command = add_command(catch_up, lake=lake_help)
    command.add_argument("table", choices=INCREMENTAL_BY_NAME)
    command.add_argument("--rebuild", action="store_true", help="build the table whole")

    command = add_command(
        stream, lake=lake_help, inbox="the folder in which event files arrive"
    )
    command.add_argument("table", choices=LIVE_BY_NAME)
    command.add_argument(
        "--every",
        type=float,
        metavar="SECONDS",
        help="keep running (default: stop when caught up)",
    )
    command.add_argument("--files-per-batch", type=int, metavar="N")

    command = add_command(query, data="the folder of source tables")
    command.add_argument(
        "name", choices=all_queries(), metavar="NAME", help="one of: %(choices)s"
    )
    command.add_argument(
        "--date",
        type=date.fromisoformat,
        help="the cutoff or day, for a query that has one",
    )
    command.add_argument(
        "--output", metavar="PATH", help="a new folder for the result, as Parquet"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand. Return exit code 1 if an input is missing or invalid, or a mart refresh fails."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if (
        args.run is query
        and args.date
        and len(inspect.signature(all_queries()[args.name]).parameters) < 3
    ):
        parser.error(f"{args.name} takes no --date")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    try:
        args.run(build_session(f"waypost {args.run.__name__}"), args)
    except (
        SchemaError,
        UnfinishedUpdate,
        FileNotFoundError,
        marts.RefreshFailed,
    ) as error:
        log.error("%s", error)
        return 1
    return 0
