"""Build the three daily marts, individually or as part of the daily refresh."""

import json
import logging
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import date, datetime, timezone
from enum import Enum
from functools import cache, partial
from threading import Lock

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from waypost.mobility.profile import user_profile
from waypost.mobility.trajectories import TRAJECTORY_COLUMNS
from waypost.operators.spread import Spread
from waypost.social.friends import FRIEND_COLUMNS, friend_recommendation
from waypost.sources import filesystem, schemas
from waypost.sources.event_store import EventStore
from waypost.sources.lake import Lake, check_no_path_overlap, fingerprint, write_mart
from waypost.sources.readers import read_cities, read_events
from waypost.sources.scratch import scratch_scope
from waypost.zones.mart import ZONE_COLUMNS, zone_events

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Mart:
    """A daily mart definition: its required input columns and its transformation of events and cities."""

    name: str
    event_columns: Sequence[str]
    compute: Callable[..., DataFrame]
    city_columns: Sequence[str] = tuple(schemas.CITIES)
    # Whether `compute` accepts a precomputed `spread` (event distribution by user) to skip counting and sampling.
    takes_spread: bool = False

    def build(
        self, spark: SparkSession, events_path: str, cities_path: str, output_path: str
    ) -> DataFrame:
        """Validate the inputs, overwrite the mart and read it back. The cities may be Parquet or CSV."""
        check_no_path_overlap(spark, output_path, events_path, cities_path)
        events = read_events(spark, events_path, self.event_columns)
        return self.write(
            events, read_cities(spark, cities_path, self.city_columns), output_path
        )

    def write(
        self, events: DataFrame, cities: DataFrame, output_path: str, **options: object
    ) -> DataFrame:
        with scratch_scope(events.sparkSession):
            return write_mart(self.compute(events, cities, **options), output_path)


USER_PROFILE = Mart("user_profile", TRAJECTORY_COLUMNS, user_profile, takes_spread=True)
ZONE_EVENTS = Mart(
    "zone_events",
    ZONE_COLUMNS,
    zone_events,
    ("city", "latitude", "longitude"),
    takes_spread=True,
)
FRIEND_RECOMMENDATION = Mart(
    "friend_recommendation", FRIEND_COLUMNS, friend_recommendation
)
MARTS = (USER_PROFILE, ZONE_EVENTS, FRIEND_RECOMMENDATION)


class Status(Enum):
    BUILT = "built"
    KEPT = "already built for this day"
    FAILED = "failed"
    BLOCKED = "not started, because an earlier mart failed"


@dataclass(frozen=True)
class RefreshResult:
    """The result of refreshing one mart. ``row_count`` is read back from the mart's output directory."""

    mart: str
    status: Status
    row_count: int | None = None
    error: Exception | None = None


class RefreshFailed(RuntimeError):
    """Raised when at least one mart fails to build. ``outcomes`` holds the result for each mart."""

    def __init__(self, outcomes: Sequence[RefreshResult]):
        super().__init__(
            "; ".join(f"{outcome.mart}: {outcome.status.value}" for outcome in outcomes)
        )
        self.outcomes = list(outcomes)


def refresh_marts(
    spark: SparkSession,
    lake_root: str,
    run_date: date | None = None,
    force: bool = False,
) -> list[RefreshResult]:
    """Rebuild the marts from the raw layer: users and zones in parallel, then friends if both succeeded.

    Marts already built for ``run_date`` (today in UTC by default) are skipped, so a restart builds only the rest,
    unless ``force`` is set or the lake's jobs have since changed the events or the cities. Every run processes the
    full history, so missed days need no backfill.
    """
    lake = Lake(lake_root)
    store = EventStore(spark, lake)
    events = store.read(
        list(dict.fromkeys(column for mart in MARTS for column in mart.event_columns))
    )
    cities = read_cities(spark, lake.cities)
    run_date_iso = (run_date or datetime.now(timezone.utc).date()).isoformat()
    signature = json.dumps(
        {"run_date": run_date_iso, "cities": fingerprint(cities), **store.contents()}
    )
    get_spread = cache(partial(Spread.of, events))
    spread_lock = Lock()

    def get_compute_options(mart: Mart) -> dict[str, Spread]:
        # The first mart to acquire the lock counts and samples the log; the other waits for the cached result.
        with spread_lock:
            return {"spread": get_spread()} if mart.takes_spread else {}

    def refresh_mart(mart: Mart, path: str) -> RefreshResult:
        # The marker file is inside the mart directory, so overwriting the data also deletes the marker.
        marker = f"{path}/_BUILT"
        try:
            status = Status.KEPT
            if (
                force
                or not filesystem.exists(spark, marker)
                or filesystem.read_text(spark, marker) != signature
            ):
                mart.write(events, cities, path, **get_compute_options(mart))
                filesystem.create_text(spark, marker, signature)
                status = Status.BUILT
            row_count = spark.read.parquet(path).count()
        except Exception as error:
            log.exception("%s: %s", mart.name, Status.FAILED.value)
            return RefreshResult(mart.name, Status.FAILED, error=error)
        log.info("%s: %s, %d rows", mart.name, status.value, row_count)
        return RefreshResult(mart.name, status, row_count)

    with ThreadPoolExecutor() as pool:
        parallel_jobs = (
            (USER_PROFILE, lake.user_profile),
            (ZONE_EVENTS, lake.zone_events),
        )
        futures = [
            pool.submit(inheritable_thread_target(spark)(refresh_mart), *job)
            for job in parallel_jobs
        ]
    outcomes = [future.result() for future in futures]
    if any(outcome.error for outcome in outcomes):
        outcomes.append(RefreshResult(FRIEND_RECOMMENDATION.name, Status.BLOCKED))
    else:
        outcomes.append(refresh_mart(FRIEND_RECOMMENDATION, lake.friend_recommendation))
    for outcome in outcomes:
        if outcome.error:
            raise RefreshFailed(outcomes) from outcome.error
    return outcomes
