"""Restartable upserts into a plain partitioned Parquet directory.

An update rewrites only the affected partitions. Their new content is fully staged and recorded in a journal next to
the table, then published with a dynamic partition overwrite. A failure before the journal entry is written leaves the
table unchanged; after that, the next run republishes the staged data. The entry also stores the caller's *progress*,
such as the last applied batch ID, so data and progress are always committed together.

Concurrent writers are not supported.
"""

import json
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from typing import Any, NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, pmod
from pyspark.sql.types import StructType

from waypost.operators.sieve import split_by_bloom_filter
from waypost.sources import filesystem
from waypost.sources.scratch import materialize_with_metric

BUCKETS_SETTING = "spark.waypost.tableBuckets"
DEFAULT_BUCKETS = 16

# Each write task sorts its rows by partition, and rows are many times larger in memory than in Parquet.
COPY_SPLIT_BYTES = 32 * 2**20
SPLITS_SETTING = "spark.sql.files.minPartitionNum"


class Partitioning(NamedTuple):
    """A table's partition column name and the expression that computes its integer value."""

    name: str
    value: Column


def by_bucket(spark: SparkSession, key: str) -> Partitioning:
    """Partition by hash bucket. The bucket count sets the rewrite granularity; many tasks write a large bucket."""
    num_buckets = int(spark.conf.get(BUCKETS_SETTING, str(DEFAULT_BUCKETS)))
    return Partitioning(f"bucket_of_{num_buckets}", pmod(F.hash(key), lit(num_buckets)))


def by_month(year: Column, month: Column) -> Partitioning:
    return Partitioning("year_month", year * 100 + month)


def by_month_of(timestamp: Column) -> Partitioning:
    day = timestamp.cast("date")
    return by_month(F.year(day), F.month(day))


class UnfinishedUpdate(RuntimeError):
    """A write to the table is in progress, or was interrupted and must be rerun."""


@dataclass(frozen=True)
class _JournalEntry:
    """One journal entry. ``staged`` and ``partitions`` are None if the whole table is overwritten in place."""

    version: int
    progress: Any
    schema: dict
    partitioned_by: str
    staged: str | None = None
    partitions: list[int] | None = None


def filter_by_keys(df: DataFrame, scope: DataFrame, how: str) -> DataFrame:
    """Filter ``df`` with a null-safe semi or anti join on all columns of ``scope``."""
    join_conditions = [
        col(name).eqNullSafe(col(f"_scope_{name}")) for name in scope.columns
    ]
    return df.join(
        scope.toDF(*(f"_scope_{name}" for name in scope.columns)), join_conditions, how
    )


class UpsertTable:
    """A journaled Parquet table. The writer must call :meth:`resume` before reading or modifying it."""

    def __init__(self, spark: SparkSession, path: str, partitioning: Partitioning):
        self.spark = spark
        self.path = path.rstrip("/")
        self.partitioning = partitioning
        self._journal = f"{self.path}_journal"

    @property
    def version(self) -> int:
        """The number of writes started; 0 for a directory that this class has never written."""
        entry, _ = self._last_note()
        return entry.version if entry else 0

    @property
    def progress(self) -> Any:
        """The progress committed with the table's data."""
        return self._finished_note().progress

    @property
    def schema(self) -> StructType:
        return StructType.fromJson(self._finished_note().schema)

    def has_finished(self, version: int) -> bool:
        """Return whether the given version was committed."""
        return filesystem.exists(self.spark, self._entry(version, "done"))

    def read(
        self,
        partitions: Sequence[int] | None = None,
        first_partition: int | None = None,
    ) -> DataFrame:
        """Read the whole table or selected partitions. The result is valid until the next write."""
        partition_col = self.partitioning.name
        df = self._scan(self.path, self._finished_note())
        df = (
            df
            if first_partition is None
            else df.filter(col(partition_col) >= first_partition)
        )
        return (
            df
            if partitions is None
            else df.filter(col(partition_col).isin(*partitions))
        ).drop(partition_col)

    def resume(self) -> Any:
        """Complete any interrupted update. Return the table's progress, or None if it needs a full write."""
        entry, is_committed = self._last_note()
        if entry is None or not (is_committed or entry.staged):
            return None
        if not is_committed:
            self._publish(entry)
        return entry.progress

    def overwrite(self, df: DataFrame, progress: Any, clustered: bool = False) -> None:
        """Replace the whole table with ``df``, which must not read from this table.

        Set ``clustered`` to skip the shuffle when ``df`` is already clustered by partition.
        """
        entry = _JournalEntry(
            self.version + 1, progress, df.schema.jsonValue(), self.partitioning.name
        )
        self._record(entry)
        self._write(self._arranged(df, clustered), self.path, "static")
        self._mark_finished(entry)

    def upsert(
        self,
        df: DataFrame,
        key: Sequence[str],
        progress: Any,
        combine: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Upsert ``df`` by ``key``. If given, ``combine`` merges the new rows with the matching existing rows."""
        df, partitions = materialize_with_metric(
            df, "upserts", collect_set(self.partitioning.value)
        )
        scope = df.select(*key)
        if combine:
            df = combine(
                filter_by_keys(self.read(partitions), scope, "left_semi").unionByName(
                    df
                )
            )
        self._update(scope, df, partitions, progress)

    def replace(self, scope: DataFrame, df: DataFrame, progress: Any) -> None:
        """Delete existing rows that match ``scope`` on all of its columns, and insert ``df``.

        The partitions to rewrite are derived from ``scope``, so it must cover every new row.
        """
        scope, partitions = materialize_with_metric(
            scope, "scope", collect_set(self.partitioning.value)
        )
        self._update(scope, df, partitions, progress)

    def restate(
        self,
        partitions: Sequence[int],
        df: DataFrame,
        progress: Any,
        kept: DataFrame | None = None,
    ) -> None:
        """Overwrite the given partitions with ``df`` plus the existing rows in ``kept``.

        ``kept`` is already clustered by partition, so it is copied without a shuffle.
        """
        staging_dir = f"staged-{uuid4().hex}"
        output_df = self._arranged(df)
        if kept is not None:
            output_df = output_df.unionByName(
                self._arranged(kept, clustered=True), allowMissingColumns=True
            )
        with self._small_splits(self.path):
            self._write(output_df, f"{self._journal}/{staging_dir}", "static")
        entry = _JournalEntry(
            self.version + 1,
            progress,
            df.schema.jsonValue(),
            self.partitioning.name,
            staging_dir,
            list(partitions),
        )
        self._record(entry)
        self._publish(entry)
        # Delete only this call's staged data. Data left by a failed run is published by `resume` but never deleted.
        fs, hadoop_path = filesystem.resolve_hadoop_path(
            self.spark, f"{self._journal}/{staging_dir}"
        )
        fs.delete(hadoop_path, True)

    def _update(
        self, scope: DataFrame, df: DataFrame, partitions: Sequence[int], progress: Any
    ) -> None:
        candidates, unmatched = split_by_bloom_filter(self.read(partitions), scope)
        df = filter_by_keys(candidates, scope, "left_anti").unionByName(
            df, allowMissingColumns=True
        )
        self.restate(partitions, df, progress, kept=unmatched)

    def _publish(self, entry: _JournalEntry) -> None:
        staging_path = f"{self._journal}/{entry.staged}"
        staged = self._scan(staging_path, entry)
        with self._small_splits(staging_path):
            self._write(staged, self.path, "dynamic")
        # A dynamic overwrite skips partitions that are now empty, so clear them explicitly.
        staged_partitions = filesystem.glob_names(self.spark, f"{staging_path}/*")
        for partition in (
            f"{entry.partitioned_by}={value}" for value in entry.partitions
        ):
            if partition not in staged_partitions:
                staged.drop(entry.partitioned_by).limit(0).write.mode(
                    "overwrite"
                ).parquet(f"{self.path}/{partition}")
        self._mark_finished(entry)

    @contextmanager
    def _small_splits(self, path: str) -> Iterator[None]:
        """Temporarily raise the input split count for a large directory so tasks can sort without spilling."""
        size_bytes = (
            filesystem.size(self.spark, path)
            if filesystem.exists(self.spark, path)
            else 0
        )
        num_splits = size_bytes // COPY_SPLIT_BYTES
        previous_setting = self.spark.conf.get(SPLITS_SETTING, None)
        if num_splits <= int(
            previous_setting or self.spark.sparkContext.defaultParallelism
        ):
            yield
            return
        self.spark.conf.set(SPLITS_SETTING, num_splits)
        try:
            yield
        finally:
            if previous_setting is None:
                self.spark.conf.unset(SPLITS_SETTING)
            else:
                self.spark.conf.set(SPLITS_SETTING, previous_setting)

    def _arranged(self, df: DataFrame, clustered: bool = False) -> DataFrame:
        df = df.withColumn(*self.partitioning)
        return df if clustered else df.hint("rebalance", self.partitioning.name)

    def _write(self, df: DataFrame, path: str, mode: str) -> None:
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", mode)
        writer.partitionBy(self.partitioning.name).parquet(path)

    def _scan(self, path: str, entry: _JournalEntry) -> DataFrame:
        if entry.partitioned_by != self.partitioning.name:
            raise ValueError(
                f"{self.path} is partitioned by {entry.partitioned_by}, not {self.partitioning.name}"
            )
        schema = StructType.fromJson(entry.schema).add(entry.partitioned_by, "integer")
        return self.spark.read.schema(schema).parquet(path)

    def _last_note(self) -> tuple[_JournalEntry | None, bool]:
        """Return the latest journal entry and whether it was committed."""
        filenames = filesystem.glob_names(self.spark, f"{self._journal}/*.json")
        if not filenames:
            return None, False
        entry = _JournalEntry(
            **json.loads(
                filesystem.read_text(self.spark, f"{self._journal}/{filenames[-1]}")
            )
        )
        return entry, self.has_finished(entry.version)

    def _finished_note(self) -> _JournalEntry:
        entry, is_committed = self._last_note()
        if entry is None:
            raise FileNotFoundError(f"{self.path} has not been written yet")
        if not is_committed:
            raise UnfinishedUpdate(f"The last write of {self.path} has not finished")
        return entry

    def _record(self, entry: _JournalEntry) -> None:
        filesystem.create_text(
            self.spark, self._entry(entry.version, "json"), json.dumps(asdict(entry))
        )

    def _mark_finished(self, entry: _JournalEntry) -> None:
        filesystem.create_text(self.spark, self._entry(entry.version, "done"))

    def _entry(self, version: int, suffix: str) -> str:
        return f"{self._journal}/{version:010d}.{suffix}"
