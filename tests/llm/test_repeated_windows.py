"""Substring deduplication matches a brute-force reference that indexes every word window."""

import pytest

from tests.llm.corpora import (
    collect_and_check,
    documents,
    edge_case_rows,
    sort_rows,
    prose,
    find_true_runs,
    split_words,
)
from waypost.llm.repeated_windows import remove_repeated_windows


def brute_force(rows: list[tuple], window: int) -> list[tuple]:
    def sliding_windows(words: list[str]) -> list[tuple[str, ...]]:
        return [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]

    first_doc_ids = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: -row[0]
    ):
        first_doc_ids |= dict.fromkeys(sliding_windows(split_words(text)), doc_id)
    results = []
    for doc_id, text in rows:
        words = split_words(text)
        removed = [False] * len(words)
        for start, ngram in enumerate(sliding_windows(words)):
            if doc_id is not None and first_doc_ids[ngram] < doc_id:
                removed[start : start + window] = [True] * window
        results.append(
            (
                doc_id,
                len(words),
                sum(removed),
                find_true_runs(removed),
                [w for w, r in zip(words, removed) if not r],
            )
        )
    return sort_rows(results)


@pytest.mark.parametrize("window, sweeps", [(13, 2), (2, 1)])
def test_matches_brute_force(spark, rng, window, sweeps):
    passage = prose(rng, 55)
    texts = [
        f"{prose(rng, n % 17)}\n{passage if n % 3 else passage[:150]}\t{prose(rng, n % 5)}"
        for n in range(90)
    ]
    rows = list(enumerate(texts, start=-20))
    rows += [
        (100, "x " * 40),
        (101, "x\n" * 13),
        (102, "x " * 12),
        (103, passage.upper()),
        *edge_case_rows(rng),
    ]
    result = remove_repeated_windows(documents(spark, rows), window, sweeps)
    actual = collect_and_check(
        result, "doc_id", "n_words", "n_removed", "spans", "text"
    )
    assert sort_rows((*row[:4], split_words(row[4])) for row in actual) == brute_force(
        rows, window
    )


def test_preserves_nulls_and_whitespace_outside_removed_spans(spark):
    rows = [(1, "b c d"), (2, " a\nb  c d\n\ne\tf "), (3, None), (4, "b c d")]
    result = remove_repeated_windows(documents(spark, rows), window=3)
    assert collect_and_check(result, "doc_id", "text") == [
        (1, "b c d"),
        (2, " a\ne\tf "),
        (3, None),
        (4, ""),
    ]


def test_empty_input(spark):
    assert (
        collect_and_check(remove_repeated_windows(documents(spark, [])), "text") == []
    )
