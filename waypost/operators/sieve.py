"""A Bloom filter that pre-filters a large table before it is joined to a much smaller one.

The filter is a size-capped broadcast table of 64-bit words. Exceeding its capacity raises the false positive rate,
which increases shuffle volume but never changes the join result.
"""

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    lit,
    pmod,
    rand,
    shiftright,
    xxhash64,
)

from waypost.functions.keys import bit_mask
from waypost.operators import limits

KEYS_PER_WORD = 4

# Bit offsets into a key's hash. Each selects one bit to set in the key's word.
_HASH_BIT_OFFSETS = (46, 52, 58)


class BloomSplit(NamedTuple):
    """A table split into candidate matches (``suspects``) and definite non-matches (``cleared``)."""

    suspects: DataFrame
    cleared: DataFrame


def split_by_bloom_filter(
    df: DataFrame,
    keys_df: DataFrame,
    row_count: int | None = None,
    key_count: int | None = None,
    sample_rate: float = 0.0,
) -> BloomSplit:
    """Split ``df``, without shuffling it, by whether each row may match a row of ``keys_df`` on all key columns.

    Matching is null-safe. Both inputs are read more than once, so they must be deterministic and should be cheap to
    scan.

    If ``sample_rate`` is set, ``suspects`` also includes a random sample of all rows, taken in the same scan. The
    ``is_suspect`` and ``is_sampled`` columns then indicate why each row was included.
    """

    def select_candidates(source_df: DataFrame, is_candidate: Column) -> DataFrame:
        if not sample_rate:
            return source_df.filter(is_candidate).select(*df.columns)
        flags = (
            is_candidate.alias("is_suspect"),
            (rand(seed=0) < sample_rate).alias("is_sampled"),
        )
        return source_df.select(*df.columns, *flags).filter("is_suspect OR is_sampled")

    # Use only columns whose types match, because equal values of different types hash differently.
    on = [name for name, dtype in keys_df.dtypes if (name, dtype) in df.dtypes]
    if not on or (
        df.count() if row_count is None else row_count
    ) <= limits.TASK_ROWS.of(df):
        return BloomSplit(select_candidates(df, lit(True)), df.limit(0))

    key_count = keys_df.count() if key_count is None else key_count
    word_count = max(1, min(key_count // KEYS_PER_WORD, limits.BROADCAST_ROWS.of(df)))
    word_index = pmod(xxhash64(*on), lit(word_count)).alias("_word")
    mask = reduce(
        Column.bitwiseOR,
        (bit_mask(shiftright(xxhash64(*on), offset)) for offset in _HASH_BIT_OFFSETS),
    )
    bloom_filter = keys_df.groupBy(word_index).agg(bit_or(mask).alias("_bits"))
    probed = df.select("*", word_index).join(broadcast(bloom_filter), "_word", "left")
    is_candidate = col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    return BloomSplit(
        select_candidates(probed, is_candidate),
        probed.filter(~is_candidate).select(*df.columns),
    )
