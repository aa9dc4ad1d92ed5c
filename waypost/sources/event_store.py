"""The lake's event table and the daily loads that update it.

A load is first *accepted*, which only stores its records, at a cost proportional to its size. From then on it is
applied on top of the table at read time. It is later *merged*, which rewrites the affected monthly partitions.
Corrections can affect events of any age, so a large lake accepts daily and merges as often as it can afford.

For each event, the record with the latest ``load_date`` wins, with ties broken by the highest ``record_id``. Load
records always take precedence over the table.
"""

import sys
from collections.abc import Sequence
from datetime import date
from functools import cached_property
from typing import NamedTuple, TypedDict
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import array, col, collect_set, count_if, desc, month, year

from waypost.functions.events import EVENT_ORDER
from waypost.operators import limits
from waypost.operators.ranking import first_per_group
from waypost.operators.sieve import split_by_bloom_filter
from waypost.operators.skew import HotKeys
from waypost.operators.spread import SAMPLES_PER_TASK, Sample, Spread
from waypost.sources import filesystem, schemas
from waypost.sources.lake import Lake, checksum
from waypost.sources.readers import read_events
from waypost.sources.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metric,
)
from waypost.sources.upsert_table import UpsertTable, by_month

# Columns retained for a replaced version: enough to identify the users and months it contributed to.
_LOCATOR_COLUMNS = ("event_id", "user_id", "time_utc")

# A load is accepted once its folder contains a marker file named with this prefix, its date and its checksum.
_ACCEPTED_MARKER_PREFIX = "_accepted_"


class LoadState(TypedDict):
    """The event log edition and the loads that have been applied to a table."""

    # Regenerated on any change to the log other than a load.
    edition: str
    # Checksum of each load's records, keyed by the load's ISO date.
    loads: dict[str, str]


class EventSplit(NamedTuple):
    """Stored events, split into those that some loads may have updated (``suspects``) and the rest (``cleared``)."""

    suspects: DataFrame
    cleared: DataFrame
    # Event IDs with enough duplicates to skew a join of ``suspects``.
    much_copied: HotKeys
    # ID, user and time for a sample of the stored events. Its row count also includes the loads' records.
    sample: Sample | None = None


class EventStore:
    """Reads and updates a lake's events. A plain Parquet log is read-only; updates require :meth:`land` first."""

    def __init__(self, spark: SparkSession, lake: Lake):
        self.spark = spark
        self.lake = lake
        self.table = UpsertTable(
            spark, lake.events, by_month(year("time_utc"), month("time_utc"))
        )

    def contents(self) -> LoadState:
        """Return the edition and loads currently visible to :meth:`read`."""
        markers = filesystem.glob_names(
            self.spark, f"{self.lake.loads}/load_date=*/{_ACCEPTED_MARKER_PREFIX}*"
        )
        loads = dict(
            name.removeprefix(_ACCEPTED_MARKER_PREFIX).split("_") for name in markers
        )
        return LoadState(edition=self._merged()["edition"], loads=loads)

    def read(
        self,
        columns: Sequence[str] = tuple(schemas.EVENTS),
        users: DataFrame | None = None,
        months: Sequence[int] | None = None,
        sifted: EventSplit | None = None,
    ) -> DataFrame:
        """Return the current events, optionally filtered by ``users`` or ``months`` (e.g. 202403).

        ``columns`` must include ``event_id``. The table is filtered and split by Bloom filter before pending loads are
        applied, so only candidate matches are shuffled. This takes two table scans, or one if ``sifted`` is the
        result of :meth:`sift_once`.
        """

        def apply_filters(events: DataFrame) -> DataFrame:
            if months is not None:
                events = events.filter(self.table.partitioning.value.isin(*months))
            return (
                events if users is None else events.join(users, "user_id", "left_semi")
            ).select(*columns)

        stored = self._stored(columns, months)
        if not (pending_loads := self._unmerged()):
            return apply_filters(stored)
        changes = self.latest_records(pending_loads)
        candidates, unmatched, hot_keys, _ = sifted or self._sifted(
            stored, pending_loads
        )
        unchanged = hot_keys.join(
            apply_filters(candidates),
            changes.select("event_id"),
            "event_id",
            "left_anti",
        )
        return (
            apply_filters(changes)
            .unionByName(unchanged)
            .unionByName(apply_filters(unmatched))
        )

    def outline(
        self, months: Sequence[int] | None = None, sample: Sample | None = None
    ) -> DataFrame:
        """Return ID, user and time for a superset of :meth:`read`. Needs no join, so it is cheap to count or sample.

        The result includes versions superseded by pending loads and, for a plain log, the other months. Given a
        ``sample`` of the table, return a sample at the same rate without scanning the table.
        """
        stored = (
            sample.rows
            if sample
            else self._stored(_LOCATOR_COLUMNS, months).select(*_LOCATOR_COLUMNS)
        )
        if not (pending_loads := self._unmerged()):
            return stored
        pending_records = (
            self._records().filter(_in_loads(pending_loads)).select(*_LOCATOR_COLUMNS)
        )
        return stored.union(
            pending_records.sample(sample.rate, seed=1) if sample else pending_records
        )

    def spread(self, sample: Sample | None = None) -> Spread:
        """Estimate the distribution of events across users in one scan, or none given a :meth:`sift_once` sample."""
        if sample:
            return Spread.of(
                self.outline(sample=sample),
                row_count=sample.row_count,
                sample_rate=sample.rate,
            )
        events = self.outline()
        rate = _sample_rate(events)
        sampled, count = materialize_with_count(
            events.sample(rate, seed=1).hint("rebalance", "event_id"), "sample"
        )
        return Spread.of(sampled, row_count=round(count / rate), sample_rate=rate)

    def sift_once(
        self, columns: Sequence[str], load_dates: Sequence[str]
    ) -> EventSplit:
        """Split the table for reuse by :meth:`touched_versions` of ``load_dates`` and :meth:`read` of ``columns``.

        ``columns`` must include ID, user and time. A single scan materializes the Bloom filter matches, along with a
        sample for :meth:`spread`. The result is valid until a load is accepted or the table is written.
        """
        pending_loads = self._unmerged()
        # Reads only use the candidates when there are pending loads.
        stored = self._stored(columns).select(
            *(columns if pending_loads else _LOCATOR_COLUMNS)
        )
        ids = self._delivered_ids([*load_dates, *pending_loads])
        id_count, rate = ids.count(), _sample_rate(stored)
        # Force the Bloom filter even for a small table; otherwise the whole table would be copied.
        selected, unmatched = split_by_bloom_filter(
            stored, ids, row_count=sys.maxsize, key_count=id_count, sample_rate=rate
        )
        counts = array(count_if("is_suspect"), count_if("is_sampled"))
        selected, (candidate_count, sample_size) = materialize_with_metric(
            selected, "suspects", counts
        )
        candidates = selected.filter("is_suspect").select(*stored.columns)
        sample = Sample(
            selected.filter("is_sampled").select(*_LOCATOR_COLUMNS),
            rate,
            round(sample_size / rate) + id_count,
        )
        return EventSplit(
            candidates,
            unmatched,
            HotKeys.find(candidates, "event_id", candidate_count),
            sample,
        )

    def latest_records(self, load_dates: Sequence[str]) -> DataFrame:
        """Return the events whose latest version was delivered by one of the given loads."""
        versions = self._records().filter(col("load_date") >= min(load_dates))
        latest_versions = first_per_group(
            versions, ["event_id"], [desc("load_date"), desc("record_id")]
        )
        return latest_versions.filter(_in_loads(load_dates)).select(*schemas.EVENTS)

    def touched_versions(
        self, load_dates: Sequence[str], sifted: EventSplit | None = None
    ) -> DataFrame:
        """Return ID, user and time for all versions of the events in the given loads, including replaced versions."""
        candidates, _, hot_keys, _ = sifted or self._sifted(
            self._stored(_LOCATOR_COLUMNS), load_dates
        )
        versions = candidates.select(*_LOCATOR_COLUMNS).union(
            self._records().select(*_LOCATOR_COLUMNS)
        )
        if filesystem.exists(self.spark, self.lake.replaced_events):
            versions = versions.union(
                self.spark.read.schema(versions.schema).parquet(
                    self.lake.replaced_events
                )
            )
        return hot_keys.join(
            versions,
            self._delivered_ids(load_dates).distinct(),
            "event_id",
            "left_semi",
        )

    def land(self, events: DataFrame) -> None:
        """Overwrite the table with the deduplicated event log. Accepted loads still apply on top of it.

        A single range shuffle on time both co-locates duplicates and clusters the files by month.
        """
        # Grouping by a double would turn -0.0 into 0.0, and omitting a string column would force a sort.
        dedup_keys = [name for name, dtype in events.dtypes if dtype != "double"]
        event_count = events.count()
        if HotKeys.find(events, "event_id", event_count).salts:
            events = events.dropDuplicates(dedup_keys)
        by_time = events.repartitionByRange(
            limits.task_count(events, event_count), *EVENT_ORDER
        )
        self.table.overwrite(
            by_time.dropDuplicates(dedup_keys),
            LoadState(edition=uuid4().hex, loads={}),
            clustered=True,
        )

    def accept(self, records: DataFrame) -> None:
        """Store validated delivery records by load date. A load rewritten with additional records is reapplied."""
        load_dates = write_by_load(records, self.lake.loads)
        # Reading the loads back is cheaper than validating and deduplicating their records a second time.
        written = self._records().filter(
            col("load_date").isin(load_dates) | col("load_date").isNull()
        )
        for day, digest in (
            written.groupBy("load_date").agg(checksum(records)).collect()
        ):
            filesystem.create_text(
                self.spark,
                f"{self.lake.loads}/load_date={day}/{_ACCEPTED_MARKER_PREFIX}{day}_{digest}",
            )

    def merge(self) -> None:
        """Upsert the accepted loads that are not yet in the table, resuming any interrupted merge."""
        if self.table.resume() is None:
            raise FileNotFoundError(
                f"Land the event log in {self.lake.events} before amending it"
            )
        if not (pending_loads := self._unmerged()):
            return
        changes = materialize(self.latest_records(pending_loads), "changes")
        candidates = split_by_bloom_filter(
            self.table.read().select(*_LOCATOR_COLUMNS), changes.select("event_id")
        ).suspects
        replaced = candidates.join(changes, "event_id", "left_semi")
        replaced = materialize(replaced.hint("rebalance"), "replaced")
        # Lagging downstream tables still need these versions' users and months. Duplicates from a retry are harmless.
        replaced.write.mode("append").parquet(self.lake.replaced_events)
        affected_keys = replaced.union(changes.select(*_LOCATOR_COLUMNS)).select(
            "event_id", "time_utc"
        )
        self.table.replace(affected_keys, changes, self.contents())

    def amend(self, events: DataFrame) -> None:
        """Upsert existing events whose timestamps are unchanged. This starts a new edition of the log."""
        self.table.upsert(
            events,
            ["event_id"],
            LoadState(edition=uuid4().hex, loads=self._merged()["loads"]),
        )

    @cached_property
    def _much_copied(self) -> HotKeys:
        """Event IDs with enough duplicates to skew a join. A landed log is already deduplicated."""
        return (
            HotKeys()
            if self.table.version
            else HotKeys.find(self._stored(["event_id"]), "event_id")
        )

    def _sifted(self, stored: DataFrame, load_dates: Sequence[str]) -> EventSplit:
        return EventSplit(
            *split_by_bloom_filter(stored, self._delivered_ids(load_dates)),
            self._much_copied,
        )

    def _merged(self) -> LoadState:
        return (
            self.table.progress
            if self.table.version
            else LoadState(edition="plain", loads={})
        )

    def _unmerged(self) -> list[str]:
        return missing_loads(self._merged(), self.contents())

    def _stored(
        self, columns: Sequence[str], months: Sequence[int] | None = None
    ) -> DataFrame:
        return (
            self.table.read(months)
            if self.table.version
            else read_events(self.spark, self.lake.events, columns)
        )

    def _records(self) -> DataFrame:
        return self.spark.read.schema(schemas.to_ddl(schemas.DELIVERIES)).parquet(
            self.lake.loads
        )

    def _delivered_ids(self, load_dates: Sequence[str]) -> DataFrame:
        return self._records().filter(_in_loads(load_dates)).select("event_id")


def _in_loads(load_dates: Sequence[str]) -> Column:
    return col("load_date").isin(*map(date.fromisoformat, load_dates))


def _sample_rate(events: DataFrame) -> float:
    return min(1.0, SAMPLES_PER_TASK / limits.TASK_ROWS.of(events))


def missing_loads(current_state: LoadState, target_state: LoadState) -> list[str]:
    """Return the dates of the loads in ``target_state`` that are missing or differ in ``current_state``."""
    return [
        day
        for day, digest in target_state["loads"].items()
        if current_state["loads"].get(day) != digest
    ]


def write_by_load(records: DataFrame, path: str) -> list[date]:
    """Write one partition per load using dynamic partition overwrite, and return the load dates written."""
    observation = Observation()
    observed = records.hint("rebalance", "load_date").observe(
        observation, collect_set("load_date").alias("days")
    )
    observed.write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy("load_date").parquet(path)
    return observation.get["days"]
