"""Test that the bitset packer matches naive best-fit and that packed sequences preserve every document's tokens."""

import math
import random
import struct

import pytest
from pyspark.sql.functions import (
    col,
    count_distinct,
    lit,
    shiftright,
    spark_partition_id,
)

from tests.llm.corpora import (
    collect_and_check,
    documents,
    edge_case_rows,
    sort_rows,
    prose,
)
from waypost.llm import bpe
from waypost.llm.packing import (
    LANE_PIECES_PER_BIN,
    LANE_SHIFT,
    BestFitPacker,
    assemble_sequences,
    split_into_pieces,
    pack,
)


def naive_best_fit_offsets(
    lengths: list[int], capacity: int, open_bins: int
) -> list[int]:
    bin_loads, offsets = [], []
    for length in lengths:
        load = max((load for load in bin_loads if load + length <= capacity), default=0)
        if load:
            bin_loads.remove(load)
        elif len(bin_loads) == open_bins and length < capacity:
            bin_loads.remove(max(bin_loads))
        offsets.append(load)
        if load + length < capacity:
            bin_loads.append(load + length)
    return offsets


@pytest.mark.parametrize("open_bins", [1, 3, 50])
def test_packer_matches_naive_best_fit(open_bins):
    lengths = random.Random(open_bins).choices(range(1, 41), k=2000)
    packer = BestFitPacker(40, open_bins)
    bin_loads = {}
    offsets = []
    for length in lengths:
        bin_id, offset = packer.place(length)
        assert offset == bin_loads.get(bin_id, 0)
        assert sum(map(len, packer.bins_by_space.values())) <= open_bins
        bin_loads[bin_id] = offset + length
        offsets.append(offset)
    assert offsets == naive_best_fit_offsets(lengths, 40, open_bins)


def test_packing_preserves_all_documents_and_is_near_optimal(
    spark, rng, vocabulary, tokenizer
):
    rows = [
        *((n, prose(rng, rng.randint(1, 90))) for n in range(600)),
        *edge_case_rows(rng),
    ]
    expected = []
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected += [
            (doc_id, ids[start : start + 256]) for start in range(0, len(ids), 256)
        ]

    pieces_df = split_into_pieces(
        bpe.encode(documents(spark, rows), vocabulary), end_id=1, capacity=256
    )
    sequences = assemble_sequences(
        pack(pieces_df, capacity=256, open_bins=256)
    ).collect()
    actual = []
    for sequence in sequences:
        ids = [token for (token,) in struct.iter_unpack("<I", sequence.token_ids)]
        assert len(ids) <= 256 and sequence.offsets[0] == 0
        bounds = zip(sequence.offsets, [*sequence.offsets[1:], len(ids)])
        actual += [
            (doc_id, ids[start:end])
            for doc_id, (start, end) in zip(sequence.doc_ids, bounds)
        ]
    assert sort_rows(actual) == sort_rows(expected)
    assert len(sequences) <= 1.03 * math.ceil(
        sum(len(ids) for _, ids in expected) / 256
    )


@pytest.mark.parametrize("lanes, lanes_per_task", [(6, [1] * 6), (16, [2] * 8)])
def test_lanes_are_evenly_distributed_across_tasks(spark, lanes, lanes_per_task):
    pieces_df = spark.range(lanes * LANE_PIECES_PER_BIN * 50).selectExpr(
        "id AS doc_id", "0 AS piece", "3L AS length"
    )
    packed_df = pack(pieces_df, capacity=8, open_bins=50).withColumn(
        "task", spark_partition_id()
    )
    lane_counts_df = packed_df.groupBy("task").agg(
        count_distinct(shiftright("sequence_id", LANE_SHIFT))
    )
    assert [count for _, count in lane_counts_df.collect()] == lanes_per_task


def test_splits_only_documents_exceeding_capacity(spark):
    tokens_df = spark.createDataFrame(
        [(1, bytes(12)), (2, bytes(16)), (3, None)], "doc_id long, token_ids binary"
    )
    pieces_df = split_into_pieces(tokens_df, end_id=1, capacity=4).select(
        "doc_id", "piece", "start", "length"
    )
    assert sorted(map(tuple, pieces_df.collect())) == [
        (1, 0, 0, 4),
        (2, 0, 0, 4),
        (2, 1, 4, 1),
        (3, 0, 0, 1),
    ]


def test_pack_handles_invalid_lengths_extra_columns_and_empty_input(spark):
    def pack_lengths(lengths: list[int | None]) -> list[tuple]:
        pieces_df = documents(spark, [(length, "") for length in lengths])
        pieces_df = pieces_df.withColumns(
            {"piece": lit(0), "length": col("doc_id"), "offset": lit("replaced")}
        )
        return collect_and_check(
            pack(pieces_df, capacity=8), "length", "sequence_id", "offset"
        )

    expected = [
        (0, None, None),
        (3, 0, 5),
        (5, 0, 0),
        (9, None, None),
        (None, None, None),
    ]
    assert pack_lengths([None, 0, 3, 5, 9]) == expected
    assert pack_lengths([]) == []
