"""Skew handling for joins in which one key holds a large share of the rows.

Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a shuffle, and it detects
skew by input bytes. It therefore misses joins to a freshly computed aggregate (:class:`HotKeys`) and small groups
with a large join fan-out (:func:`join_in_blocks`).
"""

from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    spark_partition_id,
    struct,
    to_json,
    when,
    xxhash64,
)

from waypost.operators import limits

SLICES_PER_PARTITION = 4
MAX_SLICES = 32_768
SAMPLES_PER_SLICE = 32
MAX_SKEWED_GROUPS = 100_000


class SliceBoundary(NamedTuple):
    """The row that starts a hot key's next slice: the key value, plus the key and sort columns as JSON."""

    key: Any
    json: str


def sample_slice_boundaries(
    df: DataFrame,
    key: str,
    order: Sequence[str] = (),
    row_count: int | None = None,
    num_tasks: int = 0,
    sample_rate: float = 1.0,
) -> list[SliceBoundary]:
    """Return sorted boundaries that split each hot key into slices of roughly equal size.

    Other keys get no boundaries. The sample size depends on the number of slices, not on the data volume. Sampling
    only affects load balancing: any boundaries give the same results. If ``num_tasks`` exceeds the number of shuffle
    partitions, the number of slices is increased to match.

    ``df`` may itself be a random sample, drawn at ``sample_rate`` from a table of ``row_count`` rows.
    """
    row_count = df.count() if row_count is None else row_count
    if row_count <= limits.TASK_ROWS.of(df):
        return []
    num_slices = min(
        SLICES_PER_PARTITION * max(limits.SHUFFLE_PARTITIONS.of(df), num_tasks),
        MAX_SLICES,
    )
    columns = [key, *order]
    boundaries_df = (
        df.select(*columns)
        .sample(
            min(1.0, num_slices * SAMPLES_PER_SLICE / (row_count * sample_rate)), seed=0
        )
        .filter(col(key).isNotNull())
        .withColumn(
            "_place", row_number().over(Window.partitionBy(key).orderBy(*columns))
        )
        .filter(col("_place") % SAMPLES_PER_SLICE == 0)
        .orderBy(*columns)
        .limit(2 * num_slices)
        .select(
            key,
            to_json(
                struct(*columns), {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
            ),
        )
    )
    boundaries = [SliceBoundary(*row) for row in boundaries_df.collect()]
    boundaries_per_key = Counter(boundary.key for boundary in boundaries)
    min_boundaries = limits.HOT_SLICES.of(df)
    return [
        boundary
        for boundary in boundaries
        if boundaries_per_key[boundary.key] >= min_boundaries
    ]


@dataclass(frozen=True)
class HotKeys:
    """The few key values that are too frequent for a single task, and the number of salt buckets for each."""

    salts: Mapping[Any, int] = field(default_factory=dict)

    @classmethod
    def find(cls, df: DataFrame, key: str, row_count: int | None = None) -> "HotKeys":
        """Detect hot keys by sampling ``df``, which should be cheap to scan. Derived tables can reuse the result."""
        return cls.from_cuts(sample_slice_boundaries(df, key, row_count=row_count))

    @classmethod
    def from_cuts(cls, boundaries: Sequence[SliceBoundary]) -> "HotKeys":
        """Set each key's number of salt buckets to its slice count, rounded up to a power of two."""
        return cls(
            {
                key: 2 ** count.bit_length()
                for key, count in Counter(b.key for b in boundaries).items()
            }
        )

    def contains(self, key: str) -> Column:
        return col(key).isin(*self.salts)

    def salted(self, df: DataFrame, key: str) -> DataFrame:
        """Add ``_salt``, which distributes a hot key's rows across buckets and is 0 for all other keys.

        The salt is a hash of the row and its input partition id. This distributes both a key concentrated in one
        partition and duplicate rows from many partitions, and is deterministic across task retries.
        """
        hashable_cols = [df[name] for name, dtype in df.dtypes if "map<" not in dtype]
        return df.withColumn(
            "_salt",
            pmod(F.hash(spark_partition_id(), *hashable_cols), self._salt_count(key)),
        )

    def salted_by(self, df: DataFrame, key: str, column: str) -> DataFrame:
        """Like :meth:`salted`, but rows with the same key and ``column`` value get the same salt."""
        return df.withColumn("_salt", pmod(F.hash(column), self._salt_count(key)))

    def replicated(self, lookup: DataFrame, key: str) -> DataFrame:
        """Replicate each hot key's rows once per ``_salt`` value."""
        return lookup.withColumn(
            "_salt", explode(sequence(lit(0), self._salt_count(key) - 1))
        )

    def join(
        self,
        df: DataFrame,
        lookup: DataFrame,
        on: str | Sequence[str],
        how: str = "inner",
    ) -> DataFrame:
        """Perform a salted inner, left, semi or anti join, where ``df`` may be skewed on the first join key.

        ``lookup`` must have few rows per key, since its rows are replicated for hot keys.
        """
        keys = [on] if isinstance(on, str) else list(on)
        if not self.salts:
            return df.join(lookup, keys, how)
        return (
            self.salted(df, keys[0])
            .join(self.replicated(lookup, keys[0]), [*keys, "_salt"], how)
            .drop("_salt")
        )

    def _salt_count(self, key: str) -> Column:
        keys_by_count = defaultdict(list)
        for value, count in self.salts.items():
            keys_by_count[count].append(value)
        return coalesce(
            *(
                when(col(key).isin(keys), count)
                for count, keys in keys_by_count.items()
            ),
            lit(1),
        )


def with_shuffle_hint(df: DataFrame) -> DataFrame:
    """Add a sort-merge join hint so that neither side of the join is broadcast.

    Broadcasts go through the driver, so a join in a loop would collect the whole table there on every iteration.
    """
    return df.hint("merge")


def join_lookup(
    df: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join to a typically small lookup table, broadcasting it if its row count allows and salting otherwise."""
    max_broadcast_rows = limits.BROADCAST_ROWS.of(df)
    if lookup.limit(max_broadcast_rows + 1).count() <= max_broadcast_rows:
        return df.join(broadcast(lookup), key, how)
    return HotKeys.find(df, key).join(df, lookup, key, how)


def join_in_blocks(
    left: DataFrame, right: DataFrame, on: Sequence[str], spread_by: Sequence[str]
) -> DataFrame:
    """Perform a many-to-many inner join that splits skewed groups across tasks.

    The ``right`` rows of a skewed group are hashed into blocks by ``spread_by``, and the ``left`` rows are replicated
    to every block. ``right`` is read twice, so it should be cheap to scan. Only the ``MAX_SKEWED_GROUPS`` largest
    groups are split; with that many skewed groups, the load evens out across tasks anyway.
    """
    rows_per_block = limits.BLOCK_ROWS.of(right)
    max_blocks = SLICES_PER_PARTITION * limits.SHUFFLE_PARTITIONS.of(right)
    skewed_df = (
        right.groupBy(*on)
        .count()
        .filter(col("count") > rows_per_block)
        .orderBy(desc("count"))
        .limit(MAX_SKEWED_GROUPS)
        .select(
            *on,
            least(ceil(col("count") / rows_per_block), lit(max_blocks)).alias(
                "_blocks"
            ),
        )
    )
    skewed_groups = skewed_df.collect()
    if not skewed_groups:
        return left.join(right, list(on))

    block_counts = broadcast(
        right.sparkSession.createDataFrame(skewed_groups, skewed_df.schema)
    )
    num_blocks = coalesce("_blocks", lit(1))
    keys = [*on, "_block"]

    def repartition_by_block(df: DataFrame, block: Column) -> DataFrame:
        # Set the partition count explicitly, or AQE would coalesce these small inputs back into one task.
        with_block = (
            df.join(block_counts, list(on), "left")
            .withColumn("_block", block)
            .drop("_blocks")
        )
        return with_block.repartition(max_blocks, *keys)

    all_blocks = explode(sequence(lit(0), num_blocks - 1))
    hashed_block = pmod(xxhash64(*spread_by), num_blocks)
    return (
        repartition_by_block(left, all_blocks)
        .join(repartition_by_block(right, hashed_block), keys)
        .drop("_block")
    )
