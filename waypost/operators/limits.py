"""Size thresholds for choosing execution strategies. They affect query plans, never results."""

from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class Limit:
    """An integer Spark session setting with a default value."""

    setting: str
    default: int

    def of(self, df: DataFrame) -> int:
        """Return the value configured in the Spark session of ``df``, or the default."""
        return int(df.sparkSession.conf.get(self.setting, str(self.default)))


# Tables with at most this many rows are too small for key skew to cause straggler tasks.
TASK_ROWS = Limit("spark.waypost.taskRows", 500_000)

# A key is hot if it fills this many slices. Four slices equal an average shuffle partition; splitting smaller keys
# costs more than it saves.
HOT_SLICES = Limit("spark.waypost.hotSlices", 4)

# Block size for all-pairs joins within a group. Larger groups are split into blocks of this many rows.
BLOCK_ROWS = Limit("spark.waypost.blockRows", 1_000)

# Maximum number of rows in a broadcast lookup table.
BROADCAST_ROWS = Limit("spark.waypost.broadcastRows", 1_000_000)

# Maximum number of cities for which a broadcast lookup table is attempted.
LOOKUP_CITIES = Limit("spark.waypost.lookupCities", 5_000)

# Minimum number of batches between compactions of a live table.
COMPACT_BATCHES = Limit("spark.waypost.compactBatches", 8)

SHUFFLE_PARTITIONS = Limit("spark.sql.shuffle.partitions", 200)


def task_count(df: DataFrame, row_count: int) -> int:
    """Return a task count that uses every core and limits each task to about ``TASK_ROWS`` rows."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return cores * (1 + row_count // (cores * TASK_ROWS.of(df)))
