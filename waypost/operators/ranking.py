"""Top-N rows per group.

Spark applies a filter on ``row_number`` both before and after the shuffle, so each input partition shuffles at
most ``top_n`` rows per group, regardless of group size.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, greatest, length, lit, sequence

from waypost.functions.columns import ColumnOrName, as_column
from waypost.functions.events import EVENT_ORDER


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    top_n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``top_n`` rows of each group, with their 1-based row number in ``rank_col``."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= top_n)


def first_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row of each group."""
    return top_per_group(df, keys, order, 1, "_place").drop("_place")


def page_of(rank: ColumnOrName) -> Column:
    """Return the page index of a 1-based rank. Page 0 holds 16 ranks, and each further page doubles the total."""
    return length(F.bin(greatest(as_column(rank) - 1, lit(15)))) - 4


def explode_pages_up_to(rank: ColumnOrName) -> Column:
    """Explode to one row per page up to that of ``rank``, so a join on page reads only the top of a long ranking."""
    return explode(sequence(lit(0), page_of(rank)))


def latest_per_user(events: DataFrame) -> DataFrame:
    """Return the latest event for each user."""
    return first_per_group(events, ["user_id"], [desc(name) for name in EVENT_ORDER])


def rank_cities(
    per_city: DataFrame, metric_col: str, rank_col: str, max_rank: int | None = None
) -> DataFrame:
    """Rank a table of one row per city by descending ``metric_col``, up to ``max_rank``. Ties share a rank."""
    ranked = per_city.withColumn(
        rank_col, F.rank().over(Window.orderBy(desc(metric_col)))
    )
    return ranked if max_rank is None else ranked.filter(col(rank_col) <= max_rank)
