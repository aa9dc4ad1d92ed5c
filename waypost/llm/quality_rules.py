"""Quality filtering with interpretable rules: two fixed base rules, then a decision list learned from labelled data.

Statistics and rules are evaluated per row with built-in Spark functions, so text is never shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    col,
    get,
    greatest,
    least,
    lit,
    regexp_count,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from waypost.llm.decision_list import Rule, first_match, learn_rules
from waypost.llm.documents import (
    WORD_PATTERN,
    examples,
    bind_once,
    text_or_empty,
    unwrap_rows,
    wrap_rows,
)

SYMBOL_PATTERN = "[#*$%&|<>]"
REPEAT_WINDOW = 5
SHORT_WORD_CHARS = 3

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add document-level counts computed from ``text``. Words are split on ASCII whitespace.

    * ``n_words``, ``n_short_words`` and ``word_chars``, the number of code points in words;
    * ``n_symbols``, the number of characters matching ``SYMBOL_PATTERN``, and ``n_capitals``;
    * ``n_dup_lines``, the number of non-blank lines that duplicate an earlier line;
    * ``n_repeat_words``, the number of words covered by a five-word window that occurs more than once in the text.

    All counts are 0 for null, empty or blank text. Rows are processed independently, regardless of other columns.
    """
    wrapped = wrap_rows(
        docs,
        text=text_or_empty(),
        words=regexp_extract_all(text_or_empty(), lit(WORD_PATTERN), 0),
    )
    lines = F.filter(split("text", "\n"), lambda line: line.rlike(WORD_PATTERN))
    counts = {
        "n_words": size("words"),
        "word_chars": F.length(array_join("words", "")),
        "n_symbols": regexp_count("text", lit(SYMBOL_PATTERN)),
        "n_dup_lines": bind_once(
            lines, lambda lines: size(lines) - size(array_distinct(lines))
        ),
        "n_repeat_words": bind_once(
            _window_hashes(col("words")), _count_repeated_words
        ),
        "n_short_words": size(
            F.filter("words", lambda word: F.length(word) <= SHORT_WORD_CHARS)
        ),
        "n_capitals": regexp_count("text", lit(r"\p{Lu}")),
    }
    return unwrap_rows(
        wrapped, **{name: count.cast("long") for name, count in counts.items()}
    )


def learn_quality_rules(
    stats: DataFrame, labels: DataFrame, label_col: str = "quality"
) -> list[Rule]:
    """Learn rules that reject documents labelled 0 in ``label_col``, training on those that pass the base rules.

    Null ids, labels other than 0 and 1, and ids with conflicting labels are ignored. Returns no rules unless both
    classes are present.
    """
    features = stats.filter(~_fails_base_rules()).select(
        "doc_id", *(v.alias(name) for name, v in _feature_columns().items())
    )
    return learn_rules(
        examples(features, labels, label_col),
        {name: col(name) for name in _feature_columns()},
    )


def apply_quality_rules(stats: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add ``base_failed`` (too short or too repetitive), ``failed_rule`` (first matching learned rule) and ``kept``.

    Null and empty texts fail as too short. Identical texts get the same result, and empty input gives an empty result.
    """
    flagged = stats.withColumns(
        {
            "base_failed": _fails_base_rules(),
            "failed_rule": first_match(rules, _feature_columns()),
        }
    )
    return flagged.withColumn("kept", ~col("base_failed") & col("failed_rule").isNull())


def _fails_base_rules() -> Column:
    return (col("n_words") < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    )


def _feature_columns() -> dict[str, Column]:
    return {
        "words": col("n_words"),
        "mean_word_length": try_divide("word_chars", "n_words"),
        "symbols_per_word": try_divide("n_symbols", "n_words"),
        "capital_share": try_divide("n_capitals", "word_chars"),
        "short_word_share": try_divide("n_short_words", "n_words"),
        "repeat_share": try_divide("n_repeat_words", "n_words"),
        "dup_lines_per_word": try_divide("n_dup_lines", "n_words"),
    }


def _window_hashes(words: Column) -> Column:
    def hash_windows(hashes: Column) -> Column:
        start_hashes = F.slice(
            hashes, 1, greatest(size(hashes) - REPEAT_WINDOW + 1, lit(0))
        )
        return transform(
            start_hashes,
            lambda _, i: xxhash64(*(hashes[i + n] for n in range(REPEAT_WINDOW))),
        )

    return bind_once(transform(words, lambda word: xxhash64(word)), hash_windows)


def _count_repeated_words(windows: Column) -> Column:
    """Count the words covered by repeated windows.

    Sorting by hash makes duplicates adjacent. To avoid double-counting overlaps, each repeated window contributes only
    the words before the next repeated window starts, up to five.
    """

    def find_repeated_starts(by_hash: Column) -> Column:
        def has_duplicate(window: Column, i: Column) -> Column:
            return window["hash"].isin(
                get(by_hash, i - 1)["hash"], get(by_hash, i + 1)["hash"]
            )

        return sort_array(F.filter(by_hash, has_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        lengths = transform(
            starts,
            lambda start, i: least(get(starts, i + 1) - start, lit(REPEAT_WINDOW)),
        )
        return aggregate(lengths, lit(0), lambda acc, length: acc + length)

    by_hash = sort_array(
        transform(
            windows, lambda window, i: struct(window.alias("hash"), i.alias("start"))
        )
    )
    all_distinct = size(array_distinct(windows)) == size(windows)
    return when(all_distinct, 0).otherwise(
        bind_once(bind_once(by_hash, find_repeated_starts), count_covered_words)
    )
