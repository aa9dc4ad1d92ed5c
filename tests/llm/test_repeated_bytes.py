"""Test suffix ordering from prefix-free parsing, and substring deduplication against brute-force byte n-gram counts."""

from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    collect_and_check,
    documents,
    edge_case_rows,
    sort_rows,
    prose,
    find_true_runs,
)
from waypost.llm.prefix_free import suffix_order
from waypost.llm.repeated_bytes import HOT_ANCHOR_BYTES, remove_repeated_bytes

REPETITIVE_CHUNKS = st.lists(
    st.sampled_from([b"a", b"b", b"abaab", b"\x00", b"\xff", b"banana bandana "]),
    max_size=40,
)


@settings(max_examples=200, deadline=None)
@given(
    texts=st.lists(REPETITIVE_CHUNKS.map(b"".join), max_size=5),
    spacing=st.sampled_from([1, 3, 32]),
)
def test_suffix_order_matches_sorted_suffixes(texts, spacing):
    suffixes = [text[start:] for text in texts for start in range(len(text))]
    assert [
        suffixes[i] for i in suffix_order(texts, np.arange(len(suffixes)), spacing)
    ] == sorted(suffixes)


def brute_force(rows: list[tuple], min_bytes: int) -> list[tuple]:
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    counts = Counter(
        data[start : start + min_bytes]
        for _, data in texts
        for start in range(len(data) - min_bytes + 1)
    )
    results = []
    for doc_id, data in texts:
        removal_mask = [False] * len(data)
        for start in range(len(data) - min_bytes + 1):
            if counts[data[start : start + min_bytes]] > 1:
                removal_mask[start : start + min_bytes] = [True] * min_bytes
        results.append(
            (
                doc_id,
                len(data),
                sum(removal_mask),
                find_true_runs(removal_mask),
                bytes(b for b, removed in zip(data, removal_mask) if not removed),
            )
        )
    return sort_rows(results)


@pytest.mark.parametrize(
    "min_bytes, crowded_bytes",
    [(200, HOT_ANCHOR_BYTES), (200, 2000), (21, HOT_ANCHOR_BYTES)],
)
def test_matches_brute_force(spark, rng, min_bytes, crowded_bytes):
    passage = prose(rng, 70)
    ascii_text = prose(rng, 90).encode("ascii", "ignore").decode()
    repeated_text = prose(rng, 50)
    rows = edge_case_rows(rng)
    long_text = rows[4][1]
    texts = [
        f"{prose(rng, n % 19)} {passage[n % 7 : 500 - n]} {prose(rng, n % 23)}"
        for n in range(80)
    ]
    texts += [
        f"<{ascii_text[:200]}>",
        f"[{ascii_text[:200]}]",
        f"({ascii_text[200:399]})",
        f"#{ascii_text[200:399]}#",
    ]
    texts += [
        "z" * 200,
        "y" * 201,
        "é" * 3000,
        "abc" * 67,
        "cba" * 68,
        f"{repeated_text} and {repeated_text}",
        long_text[240_000:262_000],
    ]
    texts += [repeated_text[:120], repeated_text[120:]]
    rows += list(enumerate(texts))
    result = remove_repeated_bytes(documents(spark, rows), min_bytes, crowded_bytes)
    assert collect_and_check(
        result, "doc_id", "n_bytes", "n_removed", "spans", "kept"
    ) == brute_force(rows, min_bytes)


def test_whole_characters_expands_spans_to_utf8_boundaries(spark):
    # In UTF-8, the characters before "abcd" share their last byte, and the characters after it share their first byte.
    docs = documents(spark, [(1, "1éabcdñ1"), (2, "2©abcdü2")])
    assert collect_and_check(remove_repeated_bytes(docs, 4), "kept") == [
        (b"1\xc3\xb11",),
        (b"2\xc2\xbc2",),
    ]
    assert collect_and_check(
        remove_repeated_bytes(docs, 4, whole_characters=True), "kept"
    ) == [(b"11",), (b"22",)]


def test_handles_empty_input(spark):
    assert collect_and_check(remove_repeated_bytes(documents(spark, [])), "kept") == []
