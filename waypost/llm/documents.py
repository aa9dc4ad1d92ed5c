"""Spark helpers shared by the document operators: word patterns, join keys, labels and column pass-through.

A document is a row with an integer ``doc_id`` and a ``text``. Both are nullable and ids need not be unique. Operators
pass other columns through unchanged, except that an output column overwrites an input column of the same name.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    lit,
    struct,
    transform,
    xxhash64,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SPACE_PATTERN = r"[\x20\x09-\x0D]+"


def text_or_empty(text_col: str = "text") -> Column:
    return coalesce(col(text_col), lit(""))


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` (or copying it from the row) only once, even inside a lambda."""
    return transform(array(value), func)[0]


def row_key() -> Column:
    """Build a null-safe join key that distinguishes different texts with the same ``doc_id``."""
    return struct(
        col("doc_id").cast("long").alias("doc_id"), xxhash64("text").alias("text_hash")
    )


def wrap_rows(df: DataFrame, **temp_cols: Column) -> DataFrame:
    """Nest all input columns in a ``doc`` struct to avoid name collisions with the added ``temp_cols``."""
    return df.select(
        struct("*").alias("doc"),
        *(column.alias(name) for name, column in temp_cols.items()),
    )


def unwrap_rows(df: DataFrame, **outputs: Column) -> DataFrame:
    """Undo :func:`wrap_rows` and add ``outputs``, replacing input columns of the same name in place."""
    names = df.schema["doc"].dataType.names
    lowercase_names = {name.lower() for name in names}
    return df.select(
        *(
            (
                outputs[n.lower()].alias(n.lower())
                if n.lower() in outputs
                else col("doc")[n].alias(n)
            )
            for n in names
        ),
        *(
            column.alias(name)
            for name, column in outputs.items()
            if name not in lowercase_names
        ),
    )


def examples(df: DataFrame, labels: DataFrame, label_col: str) -> DataFrame:
    """Inner join labels on ``doc_id`` as boolean ``good``, ignoring labels other than 0 or 1 and ids with both."""
    doc_labels = (
        labels.filter(col(label_col).isin(0, 1))
        .groupBy("doc_id")
        .agg(avg(label_col).alias("good"))
    )
    return df.join(
        doc_labels.filter(col("good").isin(0, 1)).withColumn("good", col("good") == 1),
        "doc_id",
    )
