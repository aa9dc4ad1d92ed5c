"""Execution helpers that limit Arrow batch sizes and materialize results in the shared checkpoint directory."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, lit

from waypost.operators import limits
from waypost.sources.scratch import (
    materialize_with_metric,
    create_scratch_folder,
    scratch_scope,
)

# Bounds Python worker memory, since NumPy needs tens of bytes of working memory per byte of text.
BATCH_BYTES = 2 << 20

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def limit_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Set the session's Arrow batch size limit, unless one is already configured, and return ``df``.

    The setting is not restored, because Spark only reads it at execution time.
    """
    if df.sparkSession.conf.get(_BATCH_SETTING, None) is None:
        df.sparkSession.conf.set(_BATCH_SETTING, str(BATCH_BYTES))
    return df


def store(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint directory, clean up its shuffle files, and return a scan of the output."""
    return store_with_count(df, label)[0]


def store_lookup(df: DataFrame, label: str) -> DataFrame:
    """Materialize narrow, fixed-width rows like :func:`store`, adding a broadcast hint if the row count allows it."""
    df, count = store_with_count(df, label)
    return broadcast(df) if count <= limits.BROADCAST_ROWS.of(df) else df


def store_with_count(df: DataFrame, label: str) -> tuple[DataFrame, int]:
    """Materialize ``df`` like :func:`store`, and also return its row count."""
    return store_with_aggregate(df, label, F.count(lit(1)))


def store_with_aggregate(
    df: DataFrame, label: str, agg_expr: Column
) -> tuple[DataFrame, Any]:
    """Materialize ``df`` like :func:`store`, and also return the value of ``agg_expr`` over its rows."""
    with _shuffle_cleanup_enabled(df.sparkSession):
        return materialize_with_metric(df, label, agg_expr)


def store_result(
    spark: SparkSession, label: str, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build_df`` like :func:`store`, and clean up the intermediate tables it stored."""
    path = f"{create_scratch_folder(spark, label)}/rows"
    with scratch_scope(spark), _shuffle_cleanup_enabled(spark):
        df = build_df()
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    previous_value = spark.conf.get(_CLEANUP_SETTING)
    spark.conf.set(_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_CLEANUP_SETTING, previous_value)
