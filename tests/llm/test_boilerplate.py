"""Test line deduplication against a brute-force reference that uses exact distinct site counts."""

from collections import defaultdict

import duckdb
import pytest

from tests.comparison import assert_tables_equal
from tests.llm.corpora import (
    collect_and_check,
    documents,
    edge_case_rows,
    sort_rows,
    prose,
)
from waypost.llm.boilerplate import remove_boilerplate
from waypost.llm.queries import LINE_DEDUP_SQL, line_dedup


def brute_force(rows: list[tuple], min_sites: int) -> list[tuple]:
    sites_by_line = defaultdict(set)
    for _, text, site in rows:
        for line in filter(str.strip, (text or "").split("\n")):
            sites_by_line[line.strip()] |= {site} - {None}
    results = []
    for doc_id, text, _ in rows:
        lines = [] if text is None else text.split("\n")
        retained_lines = [
            line for line in lines if len(sites_by_line[line.strip()]) < min_sites
        ]
        results.append(
            (
                doc_id,
                len(lines),
                len(lines) - len(retained_lines),
                text and "\n".join(retained_lines),
            )
        )
    return sort_rows(results)


@pytest.mark.parametrize("min_sites", [3, 1500])
def test_matches_brute_force_at_site_threshold(spark, rng, min_sites):
    # Near 1500 sites the sketch estimate is off by dozens, so only the exact recount can distinguish these lines.
    site_counts = [
        min_sites - 2,
        min_sites - 1,
        min_sites,
        min_sites + 1,
        2 * min_sites,
    ]
    rows = [
        (
            n,
            "\n".join(
                [
                    *(f"{' ' * (n % 2)}on {k} sites" for k in site_counts if n < k),
                    "",
                    prose(rng, 6),
                ]
            ),
            f"site{n}",
        )
        for n in range(2 * min_sites)
    ]
    common_line = f"on {2 * min_sites} sites"
    rows += [(8000 + n, "a footer of one site", "site0") for n in range(20)]
    rows += [
        (8100, f"on {min_sites - 1} sites\n{common_line}\r", None),
        (None, common_line, "site1"),
    ]
    rows += [
        (8101, f"{common_line}\nown\n" * 5000, "site1"),
        (8101, f"other\n{common_line}", "site1"),
    ]
    rows += [(*row, "site2") for row in edge_case_rows(rng)]
    result = remove_boilerplate(documents(spark, rows, ("source",)), min_sites)
    assert collect_and_check(
        result, "doc_id", "n_lines", "n_removed", "text"
    ) == brute_force(rows, min_sites)


def test_keep_first_preserves_lines_in_first_document(spark):
    rows = [(1, "menu\none", "a"), (2, "menu\ntwo", "b"), (None, "menu\nthree", "c")]
    result = remove_boilerplate(
        documents(spark, rows, ("source",)), min_sites=3, keep_first=True
    )
    assert collect_and_check(result, "doc_id", "text") == [
        (1, "menu\none"),
        (2, "two"),
        (None, "three"),
    ]


def test_handles_empty_input(spark):
    assert (
        collect_and_check(remove_boilerplate(documents(spark, [], ("source",))), "text")
        == []
    )


def test_line_dedup_matches_reference_sql(spark, samples):
    with duckdb.connect() as connection:
        connection.read_parquet(
            str(samples / "sf0.01" / "documents.parquet")
        ).create_view("documents")
        expected = connection.sql(LINE_DEDUP_SQL).to_arrow_table()
    assert any(expected["n_removed"].to_pylist())
    assert_tables_equal(line_dedup(spark, str(samples / "sf0.01")), expected)
