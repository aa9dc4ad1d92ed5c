"""Pack tokenized documents into training sequences using bounded-space online best-fit bin packing.

Only documents longer than a sequence are split. The pieces are hashed into buckets of bounded size, called lanes, and
each lane has its own packer, so the result is independent of the input partitioning. Lanes are assigned to partitions
round-robin, because hash partitioning on so few keys would skew the load across tasks.
"""

import math
import struct
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    substring,
    transform,
    xxhash64,
)
from pyspark.sql.types import StructType

from waypost.llm.bpe import ID_BYTES
from waypost.llm.documents import bind_once, unwrap_rows, wrap_rows
from waypost.llm.memory import release_memory
from waypost.llm.steps import limit_arrow_batch_size, store_with_count
from waypost.operators import limits

SEQUENCE_TOKENS = 4096
MAX_OPEN_BINS = 8192
LANE_PIECES_PER_BIN = 2
LANE_SHIFT = 36


class BestFitPacker:
    """An online best-fit bin packer that keeps at most ``open_bins`` bins open.

    ``occupied`` is a bitmask in which bit ``n`` is set if an open bin has exactly ``n`` free slots. The best fit for an
    item is the lowest set bit at or above its length, and the fullest bin is the lowest set bit overall.
    """

    def __init__(self, capacity: int, open_bins: int) -> None:
        self.capacity = capacity
        self.spare_bins = open_bins
        self.occupied = 0
        self.bins_by_space: dict[int, list[int]] = defaultdict(list)
        self.bins_made = 0

    def place(self, length: int) -> tuple[int, int]:
        """Place an item and return its bin id and offset. Close the fullest bin if a new one would exceed the limit."""
        if fit_mask := self.occupied >> length:
            free_space = length + _lowest_set_bit(fit_mask)
            bin_id = self._take(free_space)
        else:
            if not self.spare_bins and length < self.capacity:
                self._take(_lowest_set_bit(self.occupied))
            free_space, bin_id = self.capacity, self.bins_made
            self.bins_made += 1
        if remaining := free_space - length:
            self.bins_by_space[remaining].append(bin_id)
            self.occupied |= 1 << remaining
            self.spare_bins -= 1
        return bin_id, self.capacity - free_space

    def _take(self, free_space: int) -> int:
        bin_id = self.bins_by_space[free_space].pop()
        if not self.bins_by_space[free_space]:
            self.occupied ^= 1 << free_space
        self.spare_bins += 1
        return bin_id


def _lowest_set_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1


def split_into_pieces(
    tokens: DataFrame, end_id: int, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Append ``end_id`` to each document's ``token_ids`` and split them into pieces of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece``, ``start``, ``length`` and ``token_ids``. Null or empty ``token_ids`` produce a single
    piece containing only ``end_id``. Every row is treated as a document, even if its id is null or duplicated.
    """
    terminated_ids = concat(
        coalesce("token_ids", lit(b"")), lit(struct.pack("<I", end_id))
    )
    step = capacity * ID_BYTES

    def split_ids(ids: Column) -> Column:
        return transform(
            sequence(lit(1), F.length(ids), lit(step)),
            lambda pos: substring(ids, pos, step),
        )

    return tokens.select(
        "doc_id",
        posexplode(bind_once(terminated_ids, split_ids)).alias("piece", "token_ids"),
    ).select(
        "doc_id",
        "piece",
        (col("piece").cast("long") * capacity).alias("start"),
        (F.length("token_ids") / ID_BYTES).cast("long").alias("length"),
        "token_ids",
    )


def pack(
    pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, open_bins: int = MAX_OPEN_BINS
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``doc_id``, ``piece`` and ``length``.

    Each lane is packed longest piece first, so short pieces fill the gaps; ties are broken by id and piece. Duplicate
    rows are packed too. Both columns are null if the length is null or outside the range 1 to ``capacity``.
    """
    if capacity < 1 or open_bins < 1:
        raise ValueError("capacity and open_bins must be positive")
    pieces, num_pieces = store_with_count(pieces, "pieces")
    num_lanes = max(1, math.ceil(num_pieces / (LANE_PIECES_PER_BIN * open_bins)))
    wrapped = wrap_rows(
        pieces,
        lane=pmod(xxhash64("doc_id", "piece"), lit(num_lanes)),
        length=col("length"),
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_lane, packer = None, None
        for batch in batches:
            release_memory()
            sequence_ids, offsets = [None] * len(batch), [None] * len(batch)
            for i, (lane, length) in enumerate(
                zip(batch["lane"].to_pylist(), batch["length"].to_pylist())
            ):
                if lane != current_lane:
                    current_lane = lane
                    packer = BestFitPacker(capacity, open_bins)
                if 0 < (length or 0) <= capacity:
                    bin_id, offsets[i] = packer.place(length)
                    sequence_ids[i] = (lane << LANE_SHIFT) + bin_id
            placement_cols = [
                pa.array(values, pa.int64()) for values in (sequence_ids, offsets)
            ]
            yield pa.record_batch(
                [batch["doc"], *placement_cols], ["doc", "sequence_id", "offset"]
            )

    packed = (
        limit_arrow_batch_size(wrapped)
        .repartitionById(
            min(num_lanes, limits.SHUFFLE_PARTITIONS.of(wrapped)),
            col("lane").cast("int"),
        )
        .sortWithinPartitions("lane", desc("length"), "doc.doc_id", "doc.piece")
        .mapInArrow(
            pack_partition,
            StructType([wrapped.schema["doc"]])
            .add("sequence_id", "long")
            .add("offset", "long"),
        )
    )
    return unwrap_rows(packed, sequence_id=col("sequence_id"), offset=col("offset"))


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence, with the concatenated ``token_ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    pieces = sort_array(collect_list(F.struct("offset", "doc_id", "token_ids")))
    sequences = (
        packed.filter(col("sequence_id").isNotNull())
        .groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
    )
    return sequences.select(
        "sequence_id",
        aggregate(
            "pieces.token_ids", lit(b""), lambda acc, ids: concat(acc, ids)
        ).alias("token_ids"),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
    )
