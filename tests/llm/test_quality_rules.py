"""Test that text statistics match a pure Python reference and that sequential covering recovers the labelling rules."""

import re
from collections import Counter

from pyspark.sql.functions import col

from tests.llm.corpora import (
    collect_and_check,
    documents,
    junk,
    edge_case_rows,
    sort_rows,
    prose,
    split_words,
)
from waypost.llm.decision_list import first_match, learn_rules
from waypost.llm.quality_rules import (
    SYMBOL_PATTERN,
    apply_quality_rules,
    learn_quality_rules,
    with_statistics,
)

LABELS_SCHEMA = "doc_id long, quality int"


def brute_force(doc_id: int | None, text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + n
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for n in range(5)
        }
    )
    failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
    n_symbols = len(re.findall(SYMBOL_PATTERN, text or ""))
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
        not failed,
    )


def test_statistics_match_brute_force_without_python_udfs(spark, rng):
    texts = [" ".join(rng.choices("ab", k=n)) for n in range(40)] + [
        junk(rng, 30) for _ in range(9)
    ]
    texts += ["a\n\n \na\n \na \na\r\n", "😀 é\xa0x <b>|"]
    texts += [f"a b c d e {prose(rng, n)} a b c d e" for n in (39, 40)]
    rows = [*enumerate(texts), *edge_case_rows(rng)]
    result = apply_quality_rules(with_statistics(documents(spark, rows)), [])
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    assert collect_and_check(
        result, "doc_id", *count_columns, "base_failed", "kept"
    ) == sort_rows(brute_force(*row) for row in rows)
    assert not re.search(
        "Python|Pandas|InArrow", result._jdf.queryExecution().executedPlan().toString()
    )


def test_recovers_conjunctions_from_noisy_labels(spark, rng):
    points = [
        (n, rng.randrange(10), rng.randrange(10), rng.uniform(-1, 1))
        for n in range(3000)
    ]
    bad_ids = {n for n, x, y, _ in points if (x > 5 and y <= 3) or y == 9}
    rows = [
        (*point, (point[0] not in bad_ids) != (rng.random() < 0.02)) for point in points
    ]
    rows += [(3000, None, None, float("nan"), True)]
    examples_df = spark.createDataFrame(
        rows, "doc_id long, x int, y int, noise double, good boolean"
    )
    features = {name: col(name) for name in ("x", "y", "noise")}
    rules = learn_rules(examples_df, features)
    assert sort_rows(sorted(map(str, rule)) for rule in rules) == [
        ["x > 5.5", "y <= 3.5"],
        ["y > 8.5"],
    ]
    assert {
        row.doc_id
        for row in examples_df.where(first_match(rules, features).isNotNull()).collect()
    } == bad_ids


def test_learned_rules_generalize_to_unseen_documents(spark, rng):
    rows = [
        (n, (prose if n % 4 else junk)(rng, rng.randint(20, 100))) for n in range(400)
    ]
    stats_df = with_statistics(documents(spark, rows))
    rules = learn_quality_rules(
        stats_df,
        spark.createDataFrame([(n, int(n % 4 > 0)) for n in range(200)], LABELS_SCHEMA),
    )
    predictions = collect_and_check(
        apply_quality_rules(stats_df, rules), "doc_id", "kept"
    )
    assert predictions == sort_rows((n, n % 4 > 0) for n in range(400))


def test_learns_no_rules_from_single_class_or_empty_input(spark, rng):
    labels_df = spark.createDataFrame([(1, 0), (2, 0), (3, None)], LABELS_SCHEMA)
    assert (
        learn_quality_rules(
            with_statistics(documents(spark, [(n, prose(rng, 30)) for n in range(4)])),
            labels_df,
        )
        == []
    )
    empty_df = with_statistics(documents(spark, []))
    assert (
        collect_and_check(
            apply_quality_rules(empty_df, learn_quality_rules(empty_df, labels_df)),
            "kept",
        )
        == []
    )
