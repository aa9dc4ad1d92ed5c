"""Table statistics used to partition rows evenly across tasks."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from waypost.functions.events import EVENT_ORDER
from waypost.operators import limits
from waypost.operators.skew import SliceBoundary, sample_slice_boundaries

# Rows to sample per full task of input when the table size is unknown. Enough to estimate task size within 5%.
SAMPLES_PER_TASK = 2_048


class Sample(NamedTuple):
    """A random sample drawn at ``rate``, with the estimated row count of the full table."""

    rows: DataFrame
    rate: float
    row_count: int


class Spread(NamedTuple):
    """A table's row count and the slice boundaries of its hot keys.

    These statistics affect query plans but never results, so they can come from any table with roughly the same rows.
    """

    row_count: int
    cuts: list[SliceBoundary]

    @classmethod
    def of(
        cls,
        df: DataFrame,
        key: str = "user_id",
        order: Sequence[str] = EVENT_ORDER,
        row_count: int | None = None,
        sample_rate: float = 1.0,
    ) -> "Spread":
        """Compute statistics from ``df``, either a table that is cheap to scan or a sample drawn at ``sample_rate``."""
        row_count = round(df.count() / sample_rate) if row_count is None else row_count
        return cls(
            row_count,
            sample_slice_boundaries(
                df, key, order, row_count, limits.task_count(df, row_count), sample_rate
            ),
        )
