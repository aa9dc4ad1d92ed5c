"""Live table definitions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, explode, lit, sort_array, struct

from waypost.functions.clock import interval_literal, local_time, utc_day
from waypost.functions.columns import ColumnOrName
from waypost.functions.events import MESSAGE, activity_flags
from waypost.functions.geo import has_position
from waypost.functions.keys import PAIR
from waypost.mobility.profile import travel_count_column
from waypost.mobility.sessions import (
    SESSION_GAP,
    SESSION_KEY,
    merge_sessions,
    single_event_sessions,
)
from waypost.mobility.trajectories import TRAJECTORY_COLUMNS
from waypost.offers.matching import offer_alerts
from waypost.operators.events import events_of_type
from waypost.operators.nearest_city import locate_events, with_city
from waypost.social.contacts import first_contacts
from waypost.sources import schemas
from waypost.sources.readers import read_parquet
from waypost.sources.scratch import materialize_with_metric
from waypost.sources.upsert_table import Partitioning, by_bucket, by_month_of
from waypost.streaming.sinks import (
    AppendOnlyLiveTable,
    AggregatingLiveTable,
    UpsertLiveTable,
)

_POINT_COLUMNS = ("user_id", "time_utc", "latitude", "longitude")


def _deduplicate_events(events: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Deduplicate events by ID across micro-batches. The state store holds only the IDs."""
    return events.select("event_id", *columns).dropDuplicates(["event_id"])


class LocatedEvents(AppendOnlyLiveTable):
    """Deduplicated events enriched with city and local time."""

    name = "located_events"

    def prepare(self, events: DataFrame) -> DataFrame:
        return _deduplicate_events(events, *_POINT_COLUMNS, "event_type", "timezone")

    def rows(self, batch: DataFrame) -> DataFrame:
        return with_city(batch, self.cities()).select(
            "event_id",
            "user_id",
            "event_type",
            "time_utc",
            col("city").alias("act_city"),
            local_time().alias("local_time"),
        )


class OfferAlerts(AppendOnlyLiveTable):
    """The nearest eligible partner offer for each geotagged message. Offers are reloaded for each batch."""

    name = "offer_alerts"

    def prepare(self, events: DataFrame) -> DataFrame:
        return _deduplicate_events(
            events_of_type(events, MESSAGE).filter(has_position()),
            *_POINT_COLUMNS,
            "event_type"
        )

    def rows(self, batch: DataFrame) -> DataFrame:
        return offer_alerts(
            batch, read_parquet(self.spark, self.lake.offers, schemas.OFFERS)
        )


class ZoneCounts(AggregatingLiveTable):
    """Activity counts per zone and UTC day. Late events count toward their event date."""

    name = "zone_counts"
    key = ["zone_id", "event_date"]

    def partitioning(self) -> Partitioning:
        return by_month_of(col("event_date"))

    def prepare(self, events: DataFrame) -> DataFrame:
        counts = [
            flag.cast("int").alias(name) for name, flag in activity_flags().items()
        ]
        return _deduplicate_events(
            events, utc_day().alias("event_date"), "latitude", "longitude", *counts
        )

    def rows(self, batch: DataFrame) -> DataFrame:
        return with_city(batch, self.cities()).withColumns(
            {"zone_id": col("city"), "events": lit(1)}
        )

    def fold(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*self.key).agg(
            *(F.sum(name).alias(name) for name in ("events", *activity_flags()))
        )


class CurrentCities(AggregatingLiveTable):
    """Each user's current city, local time and visited cities. Duplicates have no effect, so no IDs are tracked."""

    name = "current_cities"
    key = ["user_id"]

    def prepare(self, events: DataFrame) -> DataFrame:
        return events.filter(has_position()).select(*TRAJECTORY_COLUMNS)

    def rows(self, batch: DataFrame) -> DataFrame:
        return locate_events(batch, self.cities()).selectExpr(
            "user_id",
            "time_utc AS last_seen_at",
            "event_id",
            "city AS act_city",
            "timezone",
            "array(city) AS travel_array",
        )

    def fold(self, df: DataFrame) -> DataFrame:
        last_seen = struct("last_seen_at", "event_id", "act_city", "timezone")
        return (
            df.withColumn("visited", explode("travel_array"))
            .groupBy("user_id")
            .agg(
                F.max(last_seen).alias("last"),
                sort_array(collect_set("visited")).alias("travel_array"),
            )
            .select("user_id", "last.*", "travel_array", travel_count_column())
            .withColumn("local_time", local_time("last_seen_at"))
        )

    def read(self) -> DataFrame:
        return (
            super()
            .read()
            .select(
                "user_id",
                "act_city",
                "last_seen_at",
                "local_time",
                "travel_array",
                "travel_count",
            )
        )


class ZoneSessions(AggregatingLiveTable):
    """Each user's sessions per city, including open sessions. A late event can merge two existing sessions."""

    name = "zone_sessions"
    key = [*SESSION_KEY, "started_at"]

    def partitioning(self) -> Partitioning:
        return by_month_of(col("ended_at"))

    def reopened(self, updates: DataFrame) -> DataFrame:
        cutoffs, first_month = materialize_with_metric(
            updates.groupBy(*SESSION_KEY).agg(
                (F.min("started_at") - interval_literal(SESSION_GAP)).alias("since")
            ),
            "reach",
            F.min(by_month_of(col("since")).value),
        )
        existing = self.table.read(cutoffs.select(*SESSION_KEY), first_month)
        return (
            existing.join(cutoffs, SESSION_KEY)
            .filter(col("ended_at") >= col("since"))
            .drop("since")
        )

    def prepare(self, events: DataFrame) -> DataFrame:
        return _deduplicate_events(events.filter(has_position()), *_POINT_COLUMNS)

    def rows(self, batch: DataFrame) -> DataFrame:
        return single_event_sessions(locate_events(batch, self.cities()))

    def fold(self, df: DataFrame) -> DataFrame:
        return merge_sessions(df)


class FirstContacts(UpsertLiveTable):
    """The first sender and first reply time for each contact pair. The stream emits the updated pairs."""

    name = "first_contacts"
    key = PAIR

    def partitioning(self) -> Partitioning:
        return by_bucket(self.spark, "user_right")

    def prepare(self, events: DataFrame) -> DataFrame:
        return first_contacts(events)

    def create(self, batch: DataFrame, batch_id: int) -> None:
        self.table.create(batch, batch_id)

    def update(self, batch: DataFrame, batch_id: int) -> None:
        self.table.revise(batch_id, batch)
