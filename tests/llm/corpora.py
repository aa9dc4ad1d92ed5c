"""Helpers for building small test corpora. All words, sites and corrupted texts are synthetic."""

import random
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from waypost.llm.documents import WORD_PATTERN

SYLLABLES = ["ka", "lo", "mi", "té", "ur", "sen", "pa", "ño", "vi", "dor", "el", "ba"]
STOP_WORDS = ["a", "of", "the", "in", "to"]

# Names that collide with the operators' intermediate columns, plus one that requires quoting.
CONFLICTING_COLUMNS = [
    "doc",
    "key",
    "hashes",
    "cut",
    "lane",
    "node",
    "bucket",
    "line",
    "features",
    "words",
    "rank",
    "a.b",
]


def prose(rng: random.Random, words: int) -> str:
    """Generate a single line of sentences from synthetic words and stop words."""
    generated_words = [
        (
            rng.choice(STOP_WORDS)
            if rng.random() < 0.3
            else "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4)))
        )
        for _ in range(words)
    ]
    return " ".join(
        w.capitalize() if i % 9 == 0 else w + "." * (i % 9 == 8)
        for i, w in enumerate(generated_words)
    )


def junk(rng: random.Random, words: int) -> str:
    """Generate low-quality text by corrupting prose in one of three ways."""
    clean_words = prose(rng, words).split()
    corrupt = rng.choice(
        [lambda w: w.upper() + "!!", lambda w: w + "###", lambda w: clean_words[0]]
    )
    return " ".join(map(corrupt, clean_words))


def split_words(text: str | None) -> list[str]:
    return re.findall(WORD_PATTERN, text or "")


def edge_case_rows(rng: random.Random) -> list[tuple[int | None, str | None]]:
    """Return null, empty, blank and very long texts, a duplicate row, a duplicate id and null ids. Ids start at 9000."""
    duplicate_text = prose(rng, 60)
    return [
        (9000, None),
        (9001, ""),
        (9002, " \t\n\x0b\x0c\r "),
        (9003, "one"),
        (9004, prose(rng, 50_000)),
        (9005, duplicate_text),
        (9005, duplicate_text),
        (9006, prose(rng, 40)),
        (9006, prose(rng, 45)),
        (None, duplicate_text),
        (None, prose(rng, 30)),
        (None, None),
    ]


def documents(
    spark: SparkSession, rows: list[tuple], extra_columns: tuple[str, ...] = ()
) -> DataFrame:
    """Build a three-partition DataFrame with ``doc_id``, ``text``, extra string columns and ``CONFLICTING_COLUMNS``."""
    schema = pa.schema(
        [
            ("doc_id", pa.int64()),
            *((name, pa.string()) for name in ("text", *extra_columns)),
        ]
    )
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return (
        spark.createDataFrame(table)
        .repartition(3)
        .select("*", *(lit("mine").alias(name) for name in CONFLICTING_COLUMNS))
    )


def collect_and_check(df: DataFrame, *columns: str) -> list[tuple]:
    """Assert that ``CONFLICTING_COLUMNS`` are preserved, then return the given columns as sorted row tuples."""
    rows = df.toArrow().to_pylist()
    assert set(CONFLICTING_COLUMNS) <= set(df.columns)
    assert all(row[name] == "mine" for row in rows for name in CONFLICTING_COLUMNS)
    return sort_rows(tuple(row[name] for name in columns) for row in rows)


def sort_rows(rows) -> list[tuple]:
    return sorted(rows, key=repr)


def find_true_runs(flags: list[bool]) -> list[dict[str, int]]:
    """Return the start and exclusive end of each maximal run of true values."""
    mask = "".join("x" if flag else " " for flag in flags)
    return [{"start": run.start(), "end": run.end()} for run in re.finditer("x+", mask)]
