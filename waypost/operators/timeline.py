"""Skew-aware window functions over each user's history that split hot keys across tasks.

Hot keys are detected by sampling and range-partitioned along the sort order into equal-sized slices, regardless of
how their rows cluster in time. Windows are evaluated within each slice. State from other slices, such as the previous
row or a running count, comes from one summary row per slice. There are at most twice as many summaries as slice
boundaries, so they are broadcast. Without hot keys, this reduces to a plain window.

Each task sorts its rows in memory, so larger tables get more tasks and slices rather than larger ones.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_if,
    from_json,
    get,
    lit,
    max_by,
    min_by,
    struct,
    when,
)
from pyspark.sql.types import ArrayType

from waypost.functions.columns import ColumnOrName, as_column
from waypost.functions.events import EVENT_ORDER
from waypost.operators import limits
from waypost.operators.skew import HotKeys
from waypost.operators.spread import Spread

SLICE_COLUMN = "_slice"


@dataclass(frozen=True)
class Scan:
    """A window function decomposed so that it can be computed per slice."""

    # Computes a row's value from its own slice only.
    local: Callable[[WindowSpec], Column]
    # Aggregates a whole slice, given the rows' sort key.
    summary: Callable[[Column], Column]
    # Computes the value carried into a slice from the summaries of the key's other slices.
    carry: Callable[[Column, WindowSpec], Column]
    # Merges the local and carried values into the final result.
    combine: Callable[[Column, Column], Column] = coalesce


def _through_current_row(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def lag(value: ColumnOrName) -> Scan:
    """Build a scan for the previous row's value. The column must not contain nulls."""
    return Scan(
        local=lambda row_window: F.lag(value).over(row_window),
        summary=lambda sort_key: max_by(value, sort_key),
        carry=lambda last, slice_window: F.lag(last).over(slice_window),
    )


def lead(value: ColumnOrName) -> Scan:
    """Build a scan for the next row's value. The column must not contain nulls."""
    return Scan(
        local=lambda row_window: F.lead(value).over(row_window),
        summary=lambda sort_key: min_by(value, sort_key),
        carry=lambda first, slice_window: F.lead(first).over(slice_window),
    )


def latest(value: ColumnOrName) -> Scan:
    """Build a forward-fill scan: the last non-null value up to and including the current row."""
    return Scan(
        local=lambda row_window: F.last(value, ignorenulls=True).over(
            _through_current_row(row_window)
        ),
        summary=lambda sort_key: max_by(
            value, when(as_column(value).isNotNull(), sort_key)
        ),
        carry=lambda last, slice_window: F.last(last, ignorenulls=True).over(
            _preceding_rows(slice_window)
        ),
    )


def running_count(condition: Column) -> Scan:
    """Build a scan that counts the rows satisfying ``condition``, up to and including the current row."""
    return Scan(
        local=lambda row_window: count_if(condition).over(
            _through_current_row(row_window)
        ),
        summary=lambda sort_key: count_if(condition),
        carry=lambda count, slice_window: F.sum(count).over(
            _preceding_rows(slice_window)
        ),
        combine=lambda local_count, carried_count: local_count
        + coalesce(carried_count, lit(0)),
    )


class Timeline:
    """The sort order of each key's rows and the slice boundaries of the hot keys.

    Build it from a table that is cheap to scan, then apply it to any table with the same key and order columns. Rows
    that match on all of those columns must be exact duplicates. Results of a sliced timeline include a ``_slice``
    column; keep it between scans so that they share one shuffle.

    If a ``spread`` for the same key and order is provided, the constructor reads no data.
    """

    def __init__(
        self,
        df: DataFrame,
        key: str = "user_id",
        order: Sequence[str] = EVENT_ORDER,
        spread: Spread | None = None,
    ):
        self.key = key
        self.order = list(order)
        row_count, self._cuts = spread or Spread.of(df, key, order)
        self._tasks = (
            limits.task_count(df, row_count)
            if row_count > limits.TASK_ROWS.of(df)
            else 0
        )
        self.hot_keys = HotKeys.from_cuts(self._cuts)
        self._group = [key, SLICE_COLUMN] if self._cuts else [key]
        self._window = Window.partitionBy(*self._group).orderBy(*order)

    @property
    def is_sliced(self) -> bool:
        return bool(self._cuts)

    def scan(self, df: DataFrame, **scans: Scan) -> DataFrame:
        """Add one column per scan. On a sliced timeline, the rows of hot keys are read twice."""
        df = self._sliced(df)
        scanned = self._dealt(df).withColumns(
            {name: scan.local(self._window) for name, scan in scans.items()}
        )
        if not self.is_sliced:
            return scanned

        sort_key = struct(*self.order)
        slice_window = Window.partitionBy(self.key).orderBy(SLICE_COLUMN)
        carry_cols = {name: f"_carried_{name}" for name in scans}
        carry_df = (
            df.filter(self.hot_keys.contains(self.key))
            .groupBy(self.key, SLICE_COLUMN)
            .agg(
                *(
                    scan.summary(sort_key).alias(carry_cols[name])
                    for name, scan in scans.items()
                )
            )
            .withColumns(
                {
                    carry_cols[name]: scan.carry(col(carry_cols[name]), slice_window)
                    for name, scan in scans.items()
                }
            )
        )
        return (
            scanned.join(broadcast(carry_df), [self.key, SLICE_COLUMN], "left")
            .withColumns(
                {
                    name: scan.combine(col(name), col(carry_cols[name]))
                    for name, scan in scans.items()
                }
            )
            .select(*scanned.columns)
        )

    def scan_distinct(self, df: DataFrame, **scans: Scan) -> DataFrame:
        """Run :meth:`scan` and deduplicate, keeping the first row. Duplicates sort together, so this adds no shuffle.

        The scans must be backward-looking and unaffected by duplicates, which rules out :func:`running_count`.
        """
        sort_key = struct(*self.order)
        is_duplicate = sort_key.eqNullSafe(F.lag(sort_key).over(self._window))
        return (
            self.scan(df, **scans)
            .withColumn("_is_copy", is_duplicate)
            .filter(~col("_is_copy"))
            .drop("_is_copy")
        )

    def run_ends(self, df: DataFrame, column: str) -> DataFrame:
        """Drop rows whose ``column`` value equals that of both the previous and the next row within the slice."""
        value = col(column)
        mid_run = value.eqNullSafe(F.lag(value).over(self._window)) & value.eqNullSafe(
            F.lead(value).over(self._window)
        )
        return (
            self._dealt(self._sliced(df))
            .withColumn("_inside", mid_run)
            .filter(~col("_inside"))
            .drop("_inside")
        )

    def _dealt(self, df: DataFrame) -> DataFrame:
        """Repartition a large table by the window keys. Spark skips the shuffle if an earlier scan already did it."""
        return df.repartition(self._tasks, *self._group) if self._tasks else df

    def _sliced(self, df: DataFrame) -> DataFrame:
        """Add each row's slice id by binary search over the boundaries, with one projection per search tree level."""
        if not self.is_sliced or SLICE_COLUMN in df.columns:
            return df
        columns = [self.key, *self.order]
        if len(set(self._cuts)) < len(self._cuts):
            # Duplicates of one row fill a whole slice and cannot be split, so deduplicate before the shuffle.
            df = df.dropDuplicates(columns)

        boundaries_schema = ArrayType(df.select(*columns).schema)
        df = df.withColumns(
            {
                "_position": when(self.hot_keys.contains(self.key), struct(*columns)),
                SLICE_COLUMN: lit(0),
            }
        )
        for level in reversed(range(len(self._cuts).bit_length())):
            level_json = ",".join(
                boundary.json
                for boundary in self._cuts[2**level - 1 :: 2 ** (level + 1)]
            )
            boundary = get(
                from_json(lit(f"[{level_json}]"), boundaries_schema), col(SLICE_COLUMN)
            )
            df = df.withColumn(
                SLICE_COLUMN,
                col(SLICE_COLUMN) * 2
                + when(col("_position") >= boundary, 1).otherwise(0),
            )
        return df.drop("_position")
