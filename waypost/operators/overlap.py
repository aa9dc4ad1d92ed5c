"""Set intersections for given user pairs, without collecting any user's set into a single row."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    when,
)

from waypost.functions.keys import PAIR, canonical_pair
from waypost.operators.skew import HotKeys
from waypost.operators.spatial import rename_for_side


def find_hot_users(pairs: DataFrame) -> HotKeys:
    """Find the user ids that are hot keys in ``pairs``, counting both sides."""
    return HotKeys.find(pairs.select(explode(array(*PAIR)).alias("user_id")), "user_id")


def join_both_sides(
    pairs: DataFrame, per_user: DataFrame, hot_keys: HotKeys, how: str = "inner"
) -> DataFrame:
    """Join a table keyed by ``user_id`` to both users of each pair, as ``left_*`` and ``right_*`` columns."""
    for side in ("left", "right"):
        pairs = hot_keys.join(
            pairs, rename_for_side(per_user, side), f"user_{side}", how
        )
    return pairs


def shared_items(pairs: DataFrame, user_items: DataFrame, item_col: str) -> DataFrame:
    """Return one row per pair and item that both users have in ``user_items``.

    ``user_items`` must hold distinct rows of ``user_id`` and ``item_col``. Each pair is expanded by the items of the
    user who has fewer, so its cost is bounded by the smaller set. Both inputs are scanned several times.
    """
    with_counts = join_both_sides(
        pairs.select(*PAIR),
        user_items.groupBy("user_id").count(),
        find_hot_users(pairs),
    )
    left_has_fewer = col("left_count") <= col("right_count")
    ordered_pairs = with_counts.select(
        when(left_has_fewer, col("user_left"))
        .otherwise(col("user_right"))
        .alias("smaller"),
        when(left_has_fewer, col("user_right"))
        .otherwise(col("user_left"))
        .alias("larger"),
    )
    # Salting does not help here because either side of these joins can be skewed. Both sides come directly from a
    # shuffle, so adaptive query execution (AQE) splits the skewed partitions.
    candidates = ordered_pairs.join(
        user_items.select(col("user_id").alias("smaller"), item_col), "smaller"
    )
    shared = candidates.join(
        user_items.select(col("user_id").alias("larger"), item_col),
        ["larger", item_col],
        "left_semi",
    )
    return shared.select(*canonical_pair("smaller", "larger"), item_col)


def with_shared_count(
    pairs: DataFrame, user_items: DataFrame, item_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col`` with each pair's number of :func:`shared_items`, or 0 if there are none."""
    counts = (
        shared_items(pairs, user_items, item_col)
        .groupBy(*PAIR)
        .agg(count("*").alias(output_col))
    )
    return pairs.join(counts, PAIR, "left").fillna(0, [output_col])


def popular_item_bit(user_items: DataFrame, item_col: str, top_n: int) -> Column:
    """Map each of the ``top_n`` most frequent items to a distinct power of two, and all other items to 0.

    These bits combine into one bitmask per user, so two users can be compared on the most frequent items without a
    join.
    """
    top_items = (
        user_items.groupBy(item_col)
        .count()
        .orderBy(desc("count"))
        .limit(top_n)
        .collect()
    )
    return coalesce(
        *(
            when(col(item_col) == row[item_col], 2**i)
            for i, row in enumerate(top_items)
        ),
        lit(0),
    )


def count_shared_bits(mask_col: str) -> Column:
    """Count the popular items shared by both sides of a pair, given the unprefixed name of the bitmask column."""
    return bit_count(col(f"left_{mask_col}").bitwiseAND(col(f"right_{mask_col}"))).cast(
        "long"
    )
