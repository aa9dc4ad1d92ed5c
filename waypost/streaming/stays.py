"""The live table of city stays, which late events can split, extend or shorten."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from waypost.functions.clock import utc_day
from waypost.functions.geo import has_position
from waypost.mobility.trajectories import Trajectories
from waypost.operators.nearest_city import locate_events
from waypost.operators.skew import HotKeys
from waypost.sources.scratch import materialize
from waypost.sources.upsert_table import Partitioning, by_month_of
from waypost.streaming.sinks import BatchLog, UpsertLiveTable

_POINT_COLUMNS = ("user_id", "event_id", "time_utc", "city")

# The partition for open stays sorts after every month, since any later event can affect them.
_OPEN_PARTITION = 2**31 - 1


class CityStays(UpsertLiveTable):
    """Each user's stays, partitioned by end month. The stay that determines the home city is flagged.

    A batch cannot affect stays that ended before the user's earliest event in it. The stay in progress at that time
    represents its earlier events. Located events are stored next to the table, and only those from that time onward
    are resegmented into stays.
    """

    name = "city_stays"
    key = ["user_id", "first_event_id"]

    def partitioning(self) -> Partitioning:
        name, month = by_month_of(col("ended_at"))
        return Partitioning(
            name, when(col("is_open"), _OPEN_PARTITION).otherwise(month)
        )

    def prepare(self, events: DataFrame) -> DataFrame:
        return events.filter(has_position()).select(
            "user_id", "event_id", "time_utc", "latitude", "longitude"
        )

    def create(self, batch: DataFrame, batch_id: int) -> None:
        self.table.create(_build_stays(self._remember(batch, batch_id)), batch_id)

    def update(self, batch: DataFrame, batch_id: int) -> None:
        new_events = self._remember(batch, batch_id)
        cutoffs = materialize(
            new_events.groupBy("user_id").agg(F.min("time_utc").alias("since")),
            "touched-users",
        )
        first_day, first_month = cutoffs.agg(
            F.min(utc_day("since")), F.min(by_month_of(col("since")).value)
        ).first()
        hot_keys = HotKeys.find(new_events, "user_id")
        existing = hot_keys.join(
            self.table.read(cutoffs.select("user_id"), first_month), cutoffs, "user_id"
        )
        affected_stays = materialize(
            existing.filter("is_open OR ended_at >= since"), "reopened"
        )

        starts = affected_stays.filter("arrived_at < since").select(
            "user_id", "first_event_id", "arrived_at", "city"
        )
        recent_events = self._history.read().filter(col("day") >= lit(first_day))
        replay_events = hot_keys.join(recent_events, cutoffs, "user_id").filter(
            col("time_utc") >= col("since")
        )
        points = materialize(
            replay_events.select(*_POINT_COLUMNS).union(starts), "points"
        )
        self.table.revise(batch_id, _build_stays(points), replaced=affected_stays)

    def read(self) -> DataFrame:
        stays = super().read()
        start = struct("arrived_at", "first_event_id")
        homes = (
            stays.filter("is_long")
            .groupBy("user_id")
            .agg(F.max(start)["first_event_id"].alias("first_event_id"))
        )
        flagged = stays.join(
            homes.withColumn("is_home", lit(True)), self.key, "left"
        ).fillna(False, ["is_home"])
        return flagged.drop("is_long", "is_open")

    @property
    def _history(self) -> BatchLog:
        return BatchLog(self.spark, f"{self.path}_events")

    def _remember(self, batch: DataFrame, batch_id: int) -> DataFrame:
        # Parquet statistics on the day column let reads skip files from earlier batches.
        return self._history.write(
            locate_events(batch, self.cities()).select(
                *_POINT_COLUMNS, utc_day().alias("day")
            ),
            batch_id,
        )


def _build_stays(points: DataFrame) -> DataFrame:
    return Trajectories(points).stays.selectExpr(
        "user_id",
        "event_id AS first_event_id",
        "city",
        "arrived_at",
        "ended_at",
        "is_long",
        "is_open",
    )
