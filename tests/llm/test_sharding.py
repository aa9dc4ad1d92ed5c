"""Shards are balanced with contiguous slots, and label propagation co-locates linked items."""

from collections import Counter, defaultdict

from tests.llm.corpora import (
    collect_and_check,
    documents,
    edge_case_rows,
    sort_rows,
    prose,
)
from waypost.llm.sharding import assign_balanced_shards, shard_documents


def shard_and_check(spark, rows: list[tuple], num_shards: int) -> list[tuple]:
    actual = collect_and_check(
        shard_documents(documents(spark, rows), num_shards),
        "doc_id",
        "text",
        "size",
        "shard",
        "slot",
    )
    assert sort_rows(row[:3] for row in actual) == sort_rows(
        (*row, len((row[1] or "").encode()) + 16) for row in rows
    )
    counts = Counter(row[3] for row in actual)
    assert sorted(row[3:] for row in actual) == [
        (shard, n) for shard in range(num_shards) for n in range(counts[shard])
    ]
    return actual


def test_colocates_duplicate_texts_unless_they_exceed_shard_capacity(spark, rng):
    hot_text = prose(rng, 40)
    texts = [prose(rng, rng.randint(1, 80)) for _ in range(900)]
    for num_hot_copies in (0, 500):
        shard_sizes, shards_by_text = Counter(), defaultdict(set)
        rows = list(enumerate(texts + texts[:60] * 2 + [hot_text] * num_hot_copies))
        for _, text, size, shard, _ in shard_and_check(spark, rows, 8):
            shard_sizes[shard] += size
            shards_by_text[text].add(shard)
        assert len(shard_sizes) == 8 and max(shard_sizes.values()) <= 1.01 * min(
            shard_sizes.values()
        )
        assert sum(len(shards_by_text[text]) > 1 for text in texts) <= (
            15 if num_hot_copies else 0
        )


def test_label_propagation_finds_planted_communities(spark, rng):
    edges = [
        (node, node // 20 * 20 + rng.randrange(20))
        for node in range(800)
        for _ in range(5)
    ]
    items = spark.createDataFrame(
        [(node, 10) for node in range(800)], "id long, size long"
    )
    assignments = assign_balanced_shards(
        items,
        spark.createDataFrame([*edges, (1, None), (2, 5000)], "a long, b long"),
        4,
    )
    shard_by_node = dict(assignments.collect())
    assert Counter(shard_by_node.values()) == dict.fromkeys(range(4), 200)
    # Random assignment would cut 75% of the edges.
    assert sum(shard_by_node[a] != shard_by_node[b] for a, b in edges) < 0.2 * len(
        edges
    )


def test_handles_edge_cases_more_shards_than_rows_and_empty_input(spark, rng):
    shard_and_check(spark, edge_case_rows(rng), 40)
    shard_and_check(spark, [], 1)
