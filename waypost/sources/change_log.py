"""A keyed merge-on-read table: each batch appends only its changes instead of rewriting stored data.

The table consists of a partitioned base and one Parquet folder per later batch, holding its upserts and deletes.
Reads return the latest version of each key. Changes are compacted into the base only once they reach a significant
fraction of its size, which keeps the total rewrite cost proportional to the number of incoming rows.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, collect_set, desc, lit
from pyspark.sql.types import StructType

from waypost.operators import limits
from waypost.operators.ranking import first_per_group
from waypost.sources import filesystem
from waypost.sources.scratch import materialize_with_count
from waypost.sources.upsert_table import Partitioning, UpsertTable, filter_by_keys

# Compact once the changes reach this fraction of the base's size in bytes, or readers must open this many folders.
COMPACTION_RATIO = 0.25
MAX_PENDING_BATCHES = 1_000


class ChangeLog:
    """A single-writer table. The writer must call :meth:`resume` first and use increasing batch IDs."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        partitioning: Partitioning,
    ):
        self.spark = spark
        self.key = list(key)
        self.base = UpsertTable(spark, path, partitioning)
        self._folder = f"{self.base.path}_changes"
        self._made: list[str] = []

    def resume(self) -> int | None:
        """Finish any interrupted compaction. Return the last applied batch ID, or None if the table must be created."""
        return (
            None
            if self.base.resume() is None
            else max(self._pending(), default=self.base.progress)
        )

    def create(self, df: DataFrame, batch_id: int) -> None:
        self.base.overwrite(df, batch_id)

    def read(
        self, keys_df: DataFrame | None = None, first_partition: int | None = None
    ) -> DataFrame:
        """Return the current rows, optionally only those that match a row of ``keys_df`` on its key columns.

        ``keys_df`` is counted and broadcast if small, which avoids shuffling the base. Partitions below
        ``first_partition`` are pruned. The result is valid until the next write.
        """
        apply_key_filter = _scope_filter(keys_df)
        base_df = apply_key_filter(self.base.read(first_partition=first_partition))
        if not self._pending():
            return base_df
        changes = first_per_group(
            apply_key_filter(self._changes()), self.key, [desc("batch")]
        )
        upserts = changes.filter(~col("deleted")).select(*base_df.columns)
        if first_partition is not None:
            upserts = upserts.filter(self.base.partitioning.value >= first_partition)
        return filter_by_keys(
            base_df, changes.select(*self.key), "left_anti"
        ).unionByName(upserts)

    def revise(
        self, batch_id: int, df: DataFrame, replaced: DataFrame | None = None
    ) -> None:
        """Upsert ``df`` by key, and delete the ``replaced`` rows whose keys are not in ``df``."""
        changes = df.withColumn("deleted", lit(False))
        if replaced is not None:
            tombstones = replaced.select(*self.key, lit(True).alias("deleted"))
            changes = first_per_group(
                changes.unionByName(tombstones, allowMissingColumns=True),
                self.key,
                ["deleted"],
            )
        batch_path = self._batch_folder(batch_id)
        marker_path = f"{self._folder}/_done_{batch_id}"
        changes.hint("rebalance").write.mode("overwrite").parquet(batch_path)
        self._mark_done(marker_path)
        self._made += [marker_path, batch_path]
        if self._compaction_is_due(limits.COMPACT_BATCHES.of(df)):
            self.compact()

    def compact(self) -> None:
        """Merge pending changes into the affected partitions, then delete the change files this instance wrote."""
        if not (pending_batches := self._pending()):
            return
        changes = self._changes()
        partition_col = self.base.partitioning.value
        superseded = filter_by_keys(
            self.base.read(), changes.select(*self.key), "left_semi"
        )
        affected = superseded.unionByName(
            changes.filter(~col("deleted")).select(*superseded.columns)
        )
        partitions = affected.agg(collect_set(partition_col)).first()[0]
        merged = self.read(first_partition=min(partitions, default=None)).filter(
            partition_col.isin(partitions)
        )
        self.base.restate(partitions, merged, max(pending_batches))
        while self._made:
            fs, hadoop_path = filesystem.resolve_hadoop_path(
                self.spark, self._made.pop()
            )
            fs.delete(hadoop_path, True)

    def _compaction_is_due(self, min_batches: int) -> bool:
        pending_batches = self._pending()
        if len(pending_batches) < min_batches:
            return False
        pending_bytes = sum(
            filesystem.size(self.spark, self._batch_folder(batch_id))
            for batch_id in pending_batches
        )
        base_bytes = filesystem.size(self.spark, self.base.path)
        return (
            pending_bytes >= COMPACTION_RATIO * base_bytes
            or len(pending_batches) >= MAX_PENDING_BATCHES
        )

    def _pending(self) -> list[int]:
        """Return the IDs of committed batches not yet compacted into the base."""
        markers = filesystem.glob_names(self.spark, f"{self._folder}/_done_*")
        last_compacted = self.base.progress
        return [
            batch_id
            for name in markers
            if (batch_id := int(name.removeprefix("_done_"))) > last_compacted
        ]

    def _changes(self) -> DataFrame:
        schema = (
            StructType(list(self.base.schema))
            .add("deleted", "boolean")
            .add("batch", "long")
        )
        reader = self.spark.read.schema(schema).option("basePath", self._folder)
        return reader.parquet(*map(self._batch_folder, self._pending()))

    def _batch_folder(self, batch_id: int) -> str:
        return f"{self._folder}/batch={batch_id}"

    def _mark_done(self, marker_path: str) -> None:
        filesystem.create_text(self.spark, marker_path)


def _scope_filter(keys_df: DataFrame | None) -> Callable[[DataFrame], DataFrame]:
    if keys_df is None:
        return lambda df: df
    keys_df, key_count = materialize_with_count(keys_df.distinct(), "scope")
    keys_df = (
        broadcast(keys_df)
        if key_count <= limits.BROADCAST_ROWS.of(keys_df)
        else keys_df
    )
    return lambda df: filter_by_keys(df, keys_df, "left_semi")
