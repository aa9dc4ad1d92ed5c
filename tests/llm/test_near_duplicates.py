"""Test SuperMinHash signatures against their definition, and near-duplicate groups against an all-pairs comparison."""

from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from tests.llm.corpora import (
    collect_and_check,
    documents,
    edge_case_rows,
    sort_rows,
    prose,
)
from waypost.llm.arrays import lengths_to_offsets
from waypost.llm.near_duplicates import group_near_duplicates
from waypost.llm.prefix_filter import pairs_across_groups
from waypost.llm.superminhash import random_draws, compute_signatures
from waypost.llm.union_find import components


def random_elements(count: int, seed: int = 0) -> np.ndarray:
    return np.random.default_rng(seed).integers(0, 2**64, count, dtype=np.uint64)


def test_early_stopping_matches_full_permutation():
    slots = 24
    offsets = lengths_to_offsets([1, 0, 2, 7, 40, 300])
    elements = random_elements(offsets[-1])
    expected = np.full((6, slots), np.inf)
    for set_index, element in zip(
        np.repeat(range(6), np.diff(offsets)), elements[:, None]
    ):
        permutation = list(range(slots))
        for step in range(slots):
            (fraction,), (swap_index,) = random_draws(element, step, slots)
            permutation[step], permutation[swap_index] = (
                permutation[swap_index],
                permutation[step],
            )
            expected[set_index, permutation[step]] = min(
                expected[set_index, permutation[step]], step + fraction
            )
    assert np.array_equal(compute_signatures(elements, offsets, slots), expected)


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_minhash():
    unions = random_elements(40 * 1000).reshape(1000, 40)
    left, right = (
        compute_signatures(part.ravel(), np.arange(1001) * 30, 64)
        for part in (unions[:, :30], unions[:, 10:])
    )
    estimates = (left == right).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.01)
    assert estimates.var() < 0.7 * 0.5 * 0.5 / 64


def brute_force_components(n_nodes: int, edges) -> list[int]:
    groups = [{node} for node in range(n_nodes)]
    for src, dst in edges:
        merged = groups[src] | groups[dst]
        for node in merged:
            groups[node] = merged
    return [min(group) for group in groups]


def test_union_find_merges_trees_across_partitions(spark, rng, tight_limits):
    edges = [
        *((n, n + 1) for n in range(25)),
        *(tuple(rng.sample(range(30, 90), 2)) for _ in range(40)),
    ]
    roots = brute_force_components(90, edges)
    actual = components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert sorted(map(tuple, actual)) == sorted(
        {(node, roots[node]) for edge in edges for node in edge}
    )


def brute_force(rows: list[tuple], width: int) -> list[tuple]:
    rows, shingle_sets = sorted(rows, key=lambda row: (row[0] is None, row[0])), []
    for _, text in rows:
        words = (text or "").encode().lower().split()
        shingle_sets.append(
            {
                tuple(words[start : start + width])
                for start in range(max(len(words) - width + 1, bool(words)))
            }
        )
    pairs = combinations(range(len(rows)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if shingle_sets[a]
        and 9 * len(shingle_sets[a] & shingle_sets[b])
        >= 4 * (len(shingle_sets[a]) + len(shingle_sets[b]))
    ]
    root_ids = [rows[root][0] for root in brute_force_components(len(rows), edges)]
    return sort_rows(
        (doc_id, len(shingles), root_id, doc_id == root_id)
        for (doc_id, _), shingles, root_id in zip(rows, shingle_sets, root_ids)
    )


@pytest.mark.parametrize("width", [2, 5])
def test_groups_match_brute_force(spark, rng, width):
    def replace_random_words(words: list[str], n_edits: int) -> str:
        positions = rng.sample(range(len(words)), n_edits)
        return " ".join(
            prose(rng, 1) if i in positions else word for i, word in enumerate(words)
        )

    base_words = prose(rng, 150).split()
    word_stream = prose(rng, 400).split()
    unique_words = [f"w{n}" for n in range(400)]
    texts = [replace_random_words(base_words, n % 14) for n in range(100)]
    texts += [" ".join(word_stream[start : start + 100]) for start in range(0, 300, 8)]
    # One pair is exactly at the similarity threshold (80 of 100 shingles shared) and one is just below it (79).
    texts += [
        " ".join(unique_words[start : start + n + width - 1])
        for start, n in ((0, 100), (0, 80), (200, 100), (200, 79))
    ]
    texts += ["ONE", "É", "é", "two words", "TWO\t\nwords "]
    rng.shuffle(texts)
    rows = [*enumerate(texts), *edge_case_rows(rng)]
    result = group_near_duplicates(documents(spark, rows), width)
    assert collect_and_check(
        result, "doc_id", "n_shingles", "component_id", "kept"
    ) == brute_force(rows, width)


def test_excludes_pairs_just_below_similarity_threshold(spark):
    # Any two of these sets share 85 of 115 shingles, except that the first two share 95 of 105.
    rows = [
        (node, [*range(85), *range(100 * node + 100, 100 * node + 115)])
        for node in range(1, 500)
    ]
    nodes_df = spark.createDataFrame(
        [(0, [*range(85), *range(205, 220)]), *rows], "node long, shingles array<long>"
    )
    nodes_df = nodes_df.selectExpr("*", "0 AS cluster", "node AS root", "0 AS largest")
    assert [
        sorted(pair) for pair in pairs_across_groups(nodes_df, Fraction(4, 5)).collect()
    ] == [[0, 1]]


def test_handles_empty_input(spark):
    assert collect_and_check(group_near_duplicates(documents(spark, [])), "kept") == []
