"""Test that quantisation error bounds hold and that nearest-neighbour search matches brute force exactly."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import lit

from waypost.llm.neighbours import QuantisedVectors, nearest_neighbours
from waypost.llm.queries import embedding_search, read_table

VECTORS_SCHEMA = "vec_id long, embedding array<float>"


def test_dot_product_bounds_are_valid_and_tight():
    rng = np.random.default_rng(0)
    left, right = (
        rng.normal(size=(200, 48)) * 10 ** rng.uniform(-20, 20, (200, 1))
        for _ in range(2)
    )
    lower, upper = QuantisedVectors.of(left).product_bounds(QuantisedVectors.of(right))
    assert (lower <= left @ right.T).all() and (left @ right.T <= upper).all()
    assert (
        upper - lower
        < 0.05 * np.outer(np.linalg.norm(left, axis=1), np.linalg.norm(right, axis=1))
    ).all()


def brute_force(rows: list[tuple], every: int, k: int) -> list[tuple]:
    valid_rows = [
        (v, n)
        for n, v in rows
        if v and None not in (n, *v) and any(v) and all(map(math.isfinite, v))
    ]
    vectors = {n: np.array(v) for v, n in sorted(valid_rows, reverse=True)}
    results = []
    for query_id, query in sorted(vectors.items()):
        if query_id % every == 0:
            candidates = {
                n: v
                for n, v in vectors.items()
                if n != query_id and len(v) == len(query)
            }
            scored = [(-np.cumsum(query * v)[-1], n) for n, v in candidates.items()]
            results += [
                (query_id, rank, n, -score)
                for rank, (score, n) in enumerate(sorted(scored)[:k], start=1)
            ]
    return results


@pytest.mark.parametrize("block_values", [700, 1 << 20])
def test_matches_brute_force_with_ties_and_edge_cases(spark, rng, block_values):
    def make_vector(length: int = 12) -> list[float]:
        return [rng.gauss(0, 1) * rng.choice([0.1, 1, 5]) for _ in range(length)]

    duplicate_vector = make_vector()
    rows = [
        (n, duplicate_vector if n % 3 == 0 else make_vector()) for n in range(-50, 250)
    ]
    rows += [
        (300, None),
        (305, []),
        (310, [0.0] * 12),
        (None, make_vector()),
        rows[55],
        (10, make_vector()),
    ]
    rows += [
        (315 + 5 * n, [invalid_value, *make_vector(11)])
        for n, invalid_value in enumerate([None, math.nan, math.inf])
    ]
    rows += [(400, make_vector(3)), (401, make_vector(3)), (405, make_vector(5000))]
    vectors_df = spark.createDataFrame(rows, VECTORS_SCHEMA)
    expected = brute_force(vectors_df.collect(), every=5, k=7)
    vectors_df = vectors_df.withColumns(
        {
            name: lit("mine")
            for name in ("score", "query_id", "dimensions", "query_block")
        }
    )
    result = nearest_neighbours(
        vectors_df.filter("vec_id % 5 = 0"), vectors_df, k=7, block_values=block_values
    )
    assert sorted(map(tuple, result.collect())) == expected


def test_handles_empty_inputs(spark):
    vectors_df = spark.createDataFrame([(1, [1.0]), (2, [2.0])], VECTORS_SCHEMA)
    empty_df = spark.createDataFrame([], VECTORS_SCHEMA)
    assert (
        nearest_neighbours(vectors_df, empty_df).collect()
        == nearest_neighbours(empty_df, vectors_df).collect()
        == []
    )


def test_full_recall_on_sample_data(spark, samples):
    data_dir = str(samples / "sf0.01")
    rows = (
        read_table(spark, data_dir, "embeddings")
        .select("vec_id", "embedding")
        .collect()
    )
    assert sorted(
        map(tuple, embedding_search(spark, data_dir).collect())
    ) == brute_force(rows, every=20, k=20)
