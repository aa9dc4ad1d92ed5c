"""Incremental tables that recompute only the rows affected by each daily load."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, lit, when

from waypost.functions.geo import has_position
from waypost.functions.keys import PAIR
from waypost.mobility.profile import user_profile
from waypost.mobility.trajectories import TRAJECTORY_COLUMNS
from waypost.operators.spread import Spread
from waypost.social.friends import FRIEND_COLUMNS, pairs_involving, recommended_pairs
from waypost.social.positions import POSITION_COLUMNS, last_positions
from waypost.sources.event_store import LoadState, EventStore, EventSplit, missing_loads
from waypost.sources.lake import Lake, fingerprint, write_mart
from waypost.sources.readers import read_cities
from waypost.sources.scratch import materialize, materialize_with_count, scratch_scope
from waypost.sources.upsert_table import Partitioning, UpsertTable, by_bucket, by_month
from waypost.zones.mart import ZONE_COLUMNS, zone_events


class IncrementalTable(ABC):
    """A persisted table that tracks its applied loads and can apply all pending loads in one update."""

    name: str
    uses_cities = False

    def __init__(self, spark: SparkSession, lake: Lake):
        self.spark = spark
        self.lake = lake
        self.store = EventStore(spark, lake)
        self.table = UpsertTable(
            spark, lake.incremental(self.name), self.partitioning()
        )

    def catch_up(self, rebuild: bool = False) -> None:
        """Bring the table up to date with all accepted loads, including those not yet merged into the event table.

        A full rebuild runs on first use, after the event log is landed or backfilled, and after the city list changes
        if the table depends on it.
        """
        applied_state = self.table.resume()
        target_state = self.store.contents()
        if self.uses_cities:
            target_state["edition"] += f" with cities {fingerprint(self._cities())}"
        with scratch_scope(self.spark):
            if (
                rebuild
                or applied_state is None
                or applied_state["edition"] != target_state["edition"]
            ):
                self.build(target_state)
            elif pending_loads := missing_loads(applied_state, target_state):
                self.apply(pending_loads, target_state)

    def read(self) -> DataFrame:
        return self.table.read()

    def partitioning(self) -> Partitioning:
        return by_bucket(self.spark, "user_id")

    @abstractmethod
    def build(self, load_state: LoadState) -> None:
        """Build the table from the full event history."""

    @abstractmethod
    def apply(self, load_dates: Sequence[str], load_state: LoadState) -> None:
        """Incrementally apply the loads with the given ISO dates."""

    def _touched_users(
        self, load_dates: Sequence[str], split: EventSplit | None = None
    ) -> DataFrame:
        """Return the distinct users of the delivered events and of the event versions they supersede."""
        return materialize(
            self.store.touched_versions(load_dates, split).select("user_id").distinct(),
            "touched-users",
        )

    def _cities(self) -> DataFrame:
        return read_cities(self.spark, self.lake.cities)


class UserProfiles(IncrementalTable):
    """The user profile mart. A late event can split any stay, so affected users are recomputed from full history."""

    name = "user_profile"
    uses_cities = True

    def build(self, load_state: LoadState) -> None:
        events = self.store.read(TRAJECTORY_COLUMNS)
        self.table.overwrite(
            user_profile(events, self._cities(), spread=self.store.spread()), load_state
        )

    def apply(self, load_dates: Sequence[str], load_state: LoadState) -> None:
        split = self.store.sift_once(TRAJECTORY_COLUMNS, load_dates)
        affected_users = self._touched_users(load_dates, split)
        history = self.store.read(
            TRAJECTORY_COLUMNS, users=affected_users, sifted=split
        ).filter(has_position())
        spread = self.store.spread(split.sample)
        self.table.replace(
            affected_users,
            user_profile(history, self._cities(), spread=spread),
            load_state,
        )


class ZoneEvents(IncrementalTable):
    """The zone mart. Distinct user counts are not additive, so affected months are recomputed in full."""

    name = "zone_events"
    uses_cities = True

    def partitioning(self) -> Partitioning:
        return by_month(col("year"), col("month"))

    def build(self, load_state: LoadState) -> None:
        events = self.store.read(ZONE_COLUMNS)
        self.table.overwrite(
            zone_events(events, self._cities(), spread=self.store.spread()), load_state
        )

    def apply(self, load_dates: Sequence[str], load_state: LoadState) -> None:
        # A landed log is partitioned by month, so defer reading most columns until partitions can be pruned.
        split = (
            None
            if self.store.table.version
            else self.store.sift_once(ZONE_COLUMNS, load_dates)
        )
        month_expr = self.store.table.partitioning.value
        affected_months = (
            self.store.touched_versions(load_dates, split)
            .agg(collect_set(month_expr))
            .first()[0]
        )
        events = self.store.read(ZONE_COLUMNS, months=affected_months, sifted=split)
        if split:
            spread = self.store.spread(split.sample)
        else:
            spread = Spread.of(self.store.outline(affected_months), order=["event_id"])
        self.table.restate(
            affected_months,
            zone_events(events, self._cities(), spread=spread),
            load_state,
        )


class LastPositions(IncrementalTable):
    """Each user's last position. History is rescanned only for users whose stored message was corrected."""

    name = "last_positions"

    def build(self, load_state: LoadState) -> None:
        self.table.overwrite(
            last_positions(self.store.read(POSITION_COLUMNS)), load_state
        )

    def apply(self, load_dates: Sequence[str], load_state: LoadState) -> None:
        existing = self.table.read()
        updates = materialize(self.store.latest_records(load_dates), "changes")
        stale_users, stale_user_count = materialize_with_count(
            existing.join(updates, "event_id", "left_semi").select("user_id"),
            "unseated",
        )
        affected_users = updates.select("user_id").union(stale_users)

        candidates = updates.select(*POSITION_COLUMNS)
        if stale_user_count:
            candidates = candidates.unionByName(
                self.store.read(POSITION_COLUMNS, users=stale_users)
            )
        valid_existing = existing.join(affected_users, "user_id", "left_semi").join(
            stale_users, "user_id", "left_anti"
        )
        self.table.replace(
            affected_users, last_positions(candidates, known=valid_existing), load_state
        )


class FriendPairs(IncrementalTable):
    """Recommended friend pairs. Each update also writes a changelog of added and removed pairs."""

    name = "friend_pairs"

    def partitioning(self) -> Partitioning:
        return by_bucket(self.spark, "user_left")

    def changes(self, since: int | None = None) -> DataFrame:
        """Return the pairs ``added`` or ``removed`` after table version ``since``, by default in the latest update.

        The initial build records every pair as added. Pairs with no net change are omitted.
        """
        latest_version = self.table.version
        versions = range(
            latest_version if since is None else since + 1, latest_version + 1
        )
        reader = self.spark.read.schema(
            "user_left bigint, user_right bigint, change_type string"
        )
        net_change = F.sum(when(col("change_type") == "added", 1).otherwise(-1))
        return (
            reader.parquet(
                *(
                    self._changes_path(version)
                    for version in versions
                    if self.table.has_finished(version)
                )
            )
            .groupBy(*PAIR)
            .agg(
                when(net_change > 0, "added")
                .when(net_change < 0, "removed")
                .alias("change_type")
            )
            .dropna()
        )

    def build(self, load_state: LoadState) -> None:
        pairs = recommended_pairs(self.store.read(FRIEND_COLUMNS)).select(*PAIR)
        if self.table.resume() is not None:
            self._settle(self.table.read(), pairs, load_state)
            return
        added = write_mart(
            pairs.withColumn("change_type", lit("added")),
            self._changes_path(self.table.version + 1),
        )
        self.table.overwrite(added.select(*PAIR), load_state)

    def apply(self, load_dates: Sequence[str], load_state: LoadState) -> None:
        # A pair can only be affected by an event from one of its two users.
        affected_users = self._touched_users(load_dates)
        pairs = recommended_pairs(
            self.store.read(FRIEND_COLUMNS), involving=affected_users
        ).select(*PAIR)
        self._settle(
            pairs_involving(self.table.read(), affected_users), pairs, load_state
        )

    def _settle(
        self, old_pairs: DataFrame, new_pairs: DataFrame, load_state: LoadState
    ) -> None:
        diff = (
            old_pairs.withColumn("change_type", lit("removed"))
            .unionByName(new_pairs.withColumn("change_type", lit("added")))
            .groupBy(*PAIR)
            .agg(when(count("*") == 1, F.max("change_type")).alias("change_type"))
            .dropna()
        )
        changes = write_mart(diff, self._changes_path(self.table.version + 1))
        self.table.replace(
            changes.select(*PAIR),
            changes.filter(col("change_type") == "added").select(*PAIR),
            load_state,
        )

    def _changes_path(self, version: int) -> str:
        return f"{self.lake.friend_changes}/version={version}"


INCREMENTAL_TABLES = (UserProfiles, ZoneEvents, LastPositions, FriendPairs)
