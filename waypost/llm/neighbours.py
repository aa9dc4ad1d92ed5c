"""Exact top-k inner product search using a block matrix join and int8 quantisation.

Queries and vectors are hash-partitioned into blocks of bounded size, and each pair of blocks is cogrouped into a tile;
nothing is broadcast. Each tile multiplies int8 codes and uses the quantisation error to bound every true inner product
from above and below. A pair is a candidate only if its upper bound reaches its query's k-th largest lower bound.
Candidates are rescored in double precision within the tile, which avoids shuffling large numbers of ties. The per-tile
results are then merged with heaps. The bounds are guaranteed, so pruning never drops a true neighbour.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    exists,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from waypost.llm import arrays
from waypost.llm.steps import store_with_aggregate

NEIGHBOURS = 20
BLOCK_VALUES = 1 << 20

# Maximum number of inner products, or components of candidate pairs, that a task holds in memory at once.
WORKING_VALUES = 1 << 19
MERGED_ROWS = 10_000

_CODE_LIMIT = 127
_CANDIDATE_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)
_RANKED_SCHEMA = _CANDIDATE_SCHEMA.insert(1, pa.field("rank", pa.int32()))


def nearest_neighbours(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = NEIGHBOURS,
    block_values: int = BLOCK_VALUES,
) -> DataFrame:
    """Return up to ``k`` vectors with the largest inner product for each query, excluding the query's own id.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. Returns ``query_id``, a 1-based ``rank``,
    ``vec_id`` and ``score``. Ties are broken by ascending id.

    Rows are dropped if the id is null, or the vector is null, empty, zero or has a null or non-finite component.
    Duplicate ids keep the lexicographically smallest vector. Only vectors of the same dimension are compared. The
    result is empty if either input is empty.
    """
    if k < 1 or block_values < 1:
        raise ValueError("k and block_values must be positive")
    queries, num_query_blocks = _assign_blocks(queries, block_values, "query_block")
    vectors, num_vector_blocks = _assign_blocks(vectors, block_values, "vector_block")
    queries = queries.withColumn(
        "vector_block", explode(sequence(lit(0), lit(num_vector_blocks - 1)))
    )
    vectors = vectors.withColumn(
        "query_block", explode(sequence(lit(0), lit(num_query_blocks - 1)))
    )
    tile_keys = ["query_block", "vector_block", "dimensions"]
    return (
        queries.groupBy(*tile_keys)
        .cogroup(vectors.groupBy(*tile_keys))
        .applyInArrow(
            lambda left, right: _search_tile(left, right, k),
            "query_id long, vec_id long, score double",
        )
        .repartition("query_id")
        .sortWithinPartitions("query_id")
        .mapInArrow(
            lambda batches: _merge_top_k(batches, k),
            "query_id long, rank int, vec_id long, score double",
        )
    )


def _assign_blocks(
    df: DataFrame, block_values: int, block_col: str
) -> tuple[DataFrame, int]:
    """Return the valid, deduplicated rows with a block id in ``block_col``, and the number of blocks."""
    is_valid = forall("embedding", lambda x: F.abs(x) < math.inf) & exists(
        "embedding", lambda x: x != 0
    )
    df = df.filter(is_valid & col("vec_id").isNotNull()).select(
        col("vec_id").cast("long"), "embedding"
    )
    df = df.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    df, num_values = store_with_aggregate(
        df.withColumn("dimensions", size("embedding")), "vectors", F.sum("dimensions")
    )
    num_blocks = math.ceil((num_values or 1) / block_values)
    return (
        df.withColumn(block_col, pmod(xxhash64("vec_id"), lit(num_blocks)).cast("int")),
        num_blocks,
    )


@dataclass(frozen=True)
class QuantisedVectors:
    """Vectors approximated as ``scales`` times int8 ``codes``, with the L2 norms of the approximation and residual."""

    codes: np.ndarray
    scales: np.ndarray
    lengths: np.ndarray
    errors: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray) -> QuantisedVectors:
        scales = np.abs(vectors).max(axis=1) / _CODE_LIMIT
        scaled = vectors / scales[:, None]
        codes = np.rint(scaled).astype(np.int8)
        norms = np.linalg.norm(codes, axis=1) * scales
        errors = np.linalg.norm(scaled - codes, axis=1) * scales + 1e-9 * norms
        # NumPy's fast matrix multiplication needs floats, which represent these integers and their sums exactly.
        exact_dtype = (
            np.float32 if vectors.shape[1] * _CODE_LIMIT**2 <= 2**24 else np.float64
        )
        return cls(codes.astype(exact_dtype), scales, norms, errors)

    def product_bounds(self, other: QuantisedVectors) -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper bounds on each inner product, using the Cauchy-Schwarz inequality."""
        estimates = (self.codes @ other.codes.T) * np.outer(self.scales, other.scales)
        margins = np.column_stack([self.lengths + self.errors, self.errors]) @ np.stack(
            [other.errors, other.lengths]
        )
        return estimates - margins, estimates + margins


def _search_tile(queries: pa.Table, vectors: pa.Table, k: int) -> pa.Table:
    if not len(queries) or not len(vectors):
        return _CANDIDATE_SCHEMA.empty_table()
    (query_ids, query_matrix), (vec_ids, vec_matrix) = _as_matrix(queries), _as_matrix(
        vectors
    )
    quantised = QuantisedVectors.of(vec_matrix)
    batches = []
    chunk_size = max(1, WORKING_VALUES // len(vec_ids))
    kth_index = max(len(vec_ids) - k, 0)
    for start in range(0, len(query_ids), chunk_size):
        chunk_ids = query_ids[start : start + chunk_size]
        chunk = query_matrix[start : start + chunk_size]
        lower, upper = QuantisedVectors.of(chunk).product_bounds(quantised)
        is_self_match = chunk_ids[:, None] == vec_ids
        lower[is_self_match] = -np.inf
        rows, cols = np.nonzero(
            (upper >= np.partition(lower, kth_index)[:, kth_index, None])
            & ~is_self_match
        )

        scores = _exact_inner_products(chunk, rows, vec_matrix, cols)
        order = np.lexsort((vec_ids[cols], -scores, rows))
        pair_counts = np.bincount(rows)
        top = order[
            arrays.concat_ranges(
                arrays.lengths_to_offsets(pair_counts)[:-1], np.minimum(pair_counts, k)
            )
        ]
        batches.append(
            pa.record_batch(
                [chunk_ids[rows[top]], vec_ids[cols[top]], scores[top]],
                schema=_CANDIDATE_SCHEMA,
            )
        )
    return pa.Table.from_batches(batches)


def _as_matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    values = table["embedding"].combine_chunks().flatten().to_numpy()
    return table["vec_id"].to_numpy(), values.astype(np.float64).reshape(len(table), -1)


def _exact_inner_products(
    left: np.ndarray, rows: np.ndarray, right: np.ndarray, cols: np.ndarray
) -> np.ndarray:
    """Compute inner products with a fixed summation order, so identical vectors score the same in every tile."""
    scores = np.empty(len(rows))
    chunk_size = max(1, WORKING_VALUES // left.shape[1])
    for chunk in (
        slice(start, start + chunk_size) for start in range(0, len(rows), chunk_size)
    ):
        scores[chunk] = np.cumsum(left[rows[chunk]] * right[cols[chunk]], axis=1)[:, -1]
    return scores


def _merge_top_k(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """Stream the per-tile candidates, sorted by query, and keep each query's top ``k`` in a heap."""
    candidates = (
        row
        for batch in batches
        for row in zip(*(column.to_numpy().tolist() for column in batch.columns))
    )
    ranked = (
        (query_id, rank, vec_id, score)
        for query_id, rows in groupby(candidates, lambda row: row[0])
        for rank, (_, vec_id, score) in enumerate(
            heapq.nlargest(k, rows, lambda row: (row[2], -row[1])), start=1
        )
    )
    while chunk := list(islice(ranked, MERGED_ROWS)):
        yield pa.record_batch(list(zip(*chunk)), schema=_RANKED_SCHEMA)
