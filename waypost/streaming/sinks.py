"""Append-only and upsert streaming sinks. Both are idempotent when a micro-batch is replayed after a restart."""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import timedelta
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from waypost.sources.change_log import ChangeLog
from waypost.sources.lake import Lake
from waypost.sources.readers import read_cities
from waypost.sources.scratch import materialize, scratch_scope
from waypost.sources.upsert_table import Partitioning, by_bucket


@contextmanager
def _rebind_batch(spark: SparkSession, batch: DataFrame) -> Iterator[DataFrame]:
    """Yield the micro-batch as a DataFrame bound to ``spark``.

    A stateful query delivers batches in a separate session with adaptive query execution disabled. Writing from that
    session would skip skew join optimization and create one file per task and partition.
    """
    view_name = f"waypost_batch_{uuid4().hex}"
    batch.createGlobalTempView(view_name)
    try:
        yield spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


class LiveTable(ABC):
    """A streaming table in the lake's ``live`` directory, with its checkpoint stored alongside it."""

    name: str

    def __init__(self, spark: SparkSession, lake: Lake):
        self.spark = spark
        self.lake = lake
        self.path = lake.live(self.name)

    def start(
        self, events: DataFrame, interval: timedelta | None = None
    ) -> StreamingQuery:
        """Start the query from its checkpoint. Without a trigger ``interval``, process available data and stop."""

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            with scratch_scope(self.spark), _rebind_batch(self.spark, batch) as df:
                self.process(df, batch_id)

        trigger = (
            {"processingTime": f"{interval.total_seconds()} seconds"}
            if interval
            else {"availableNow": True}
        )
        writer = (
            self.prepare(events)
            .writeStream.outputMode("update")
            .foreachBatch(process_batch)
        )
        return (
            writer.option("checkpointLocation", f"{self.path}_checkpoint")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, events: DataFrame) -> DataFrame:
        """Process all available events and return the table."""
        self.start(events).awaitTermination()
        return self.read()

    def cities(self) -> DataFrame:
        """Read the city lookup table. It is reloaded for each batch so that updates apply without a restart."""
        return read_cities(self.spark, self.lake.cities)

    @abstractmethod
    def prepare(self, events: DataFrame) -> DataFrame:
        """Apply the streaming transformations, including any that need Spark's state store."""

    @abstractmethod
    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch of prepared rows. Must be idempotent."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current contents of the table."""


class BatchLog:
    """A Parquet directory with one partition per batch. A replayed batch overwrites its own partition."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def write(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write one batch and return a DataFrame that reads it back."""
        path = f"{self.path}/batch={batch_id}"
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def read(self) -> DataFrame:
        return self.spark.read.parquet(self.path).drop("batch")


class AppendOnlyLiveTable(LiveTable):
    """A live table whose rows never change once written."""

    def process(self, batch: DataFrame, batch_id: int) -> None:
        BatchLog(self.spark, self.path).write(self.rows(batch), batch_id)

    def read(self) -> DataFrame:
        return BatchLog(self.spark, self.path).read()

    @abstractmethod
    def rows(self, batch: DataFrame) -> DataFrame:
        """Return the rows to append for a batch."""


class UpsertLiveTable(LiveTable):
    """A live table upserted by a unique ``key``. The last applied batch ID is committed with the data."""

    key: list[str]

    def __init__(self, spark: SparkSession, lake: Lake):
        super().__init__(spark, lake)
        self.table = ChangeLog(spark, self.path, self.key, self.partitioning())

    def process(self, batch: DataFrame, batch_id: int) -> None:
        last_batch_id = self.table.resume()
        if last_batch_id == batch_id:
            # A replayed batch must still be consumed so that the state store is updated.
            batch.write.format("noop").mode("overwrite").save()
        elif last_batch_id is None and batch_id == 0:
            self.create(batch, batch_id)
        elif last_batch_id == batch_id - 1:
            self.update(batch, batch_id)
        else:
            raise RuntimeError(
                f"{self.path} is at batch {last_batch_id}, but its checkpoint is at batch {batch_id}"
            )

    def read(self) -> DataFrame:
        return self.table.read()

    def partitioning(self) -> Partitioning:
        return by_bucket(self.spark, "user_id")

    @abstractmethod
    def create(self, batch: DataFrame, batch_id: int) -> None:
        """Create the table from the first batch."""

    @abstractmethod
    def update(self, batch: DataFrame, batch_id: int) -> None:
        """Update the table with a subsequent batch."""


class AggregatingLiveTable(UpsertLiveTable):
    """A live table that merges each batch into its stored aggregates without rereading history."""

    def create(self, batch: DataFrame, batch_id: int) -> None:
        self.table.create(self.fold(self.rows(batch)), batch_id)

    def update(self, batch: DataFrame, batch_id: int) -> None:
        updates = materialize(self.fold(self.rows(batch)), "arrived")
        existing = materialize(self.reopened(updates), "reopened")
        self.table.revise(
            batch_id, self.fold(existing.unionByName(updates)), replaced=existing
        )

    def reopened(self, updates: DataFrame) -> DataFrame:
        """Return the existing rows that may need merging with the batch's aggregates."""
        return self.table.read(updates.select(*self.key))

    @abstractmethod
    def rows(self, batch: DataFrame) -> DataFrame:
        """Convert each prepared row to a partial aggregate in the table's schema."""

    @abstractmethod
    def fold(self, df: DataFrame) -> DataFrame:
        """Merge partial aggregates. Must be commutative and associative."""
