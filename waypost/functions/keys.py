"""Canonical user-pair keys and surrogate row keys."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
)

from waypost.functions.columns import ColumnOrName

PAIR = ["user_left", "user_right"]


def canonical_pair(user_a: ColumnOrName, user_b: ColumnOrName) -> list[Column]:
    """Order two non-null user ids as ``user_left`` (lower) and ``user_right`` (higher)."""
    return [
        least(user_a, user_b).alias("user_left"),
        greatest(user_a, user_b).alias("user_right"),
    ]


def bit_mask(bit_index: Column) -> Column:
    """Return a 64-bit mask with only the bit at ``bit_index`` (modulo 64) set."""
    return call_function(
        "shiftleft", lit(1).cast("long"), bit_index.bitwiseAND(63).cast("int")
    )


def surrogate_key() -> Column:
    """Generate a unique id for each row without a shuffle.

    The id depends on the row's position within its partition. Add it immediately after a file scan, where a retried
    task reads the same rows in the same order.
    """
    return monotonically_increasing_id()
