"""Intermediate tables in the cluster's shared checkpoint directory.

A materialized table survives executor loss, truncates lineage, and gives the optimizer an accurate size for join
planning. Every scratch folder is newly created with a random name, and only those folders are ever deleted.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, lit

from waypost.sources.filesystem import resolve_hadoop_path

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scoped_folders: ContextVar[list[str] | None] = ContextVar(
    "scratch_folders", default=None
)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="waypost-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty folder that is deleted when the enclosing :func:`scratch_scope` or the application exits."""
    path = f"{_get_checkpoint_dir(spark)}/waypost-{label}-{uuid4().hex}"
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    scoped_paths = _scoped_folders.get()
    if scoped_paths is None:
        fs.deleteOnExit(hadoop_path)
    else:
        scoped_paths.append(path)
    return path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch folders created inside the block on exit. Results must be written out before then."""
    scoped_paths: list[str] = []
    token = _scoped_folders.set(scoped_paths)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for path in scoped_paths:
            fs, hadoop_path = resolve_hadoop_path(spark, path)
            fs.delete(hadoop_path, True)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Eagerly write ``df`` to a scratch table and return a DataFrame that reads it back."""
    path = f"{create_scratch_folder(df.sparkSession, label)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_with_metric(
    df: DataFrame, label: str, metric: Column
) -> tuple[DataFrame, Any]:
    """Materialize ``df`` and return it with the value of the aggregate ``metric``, observed during the write."""
    observation = Observation()
    materialized = materialize(df.observe(observation, metric.alias("value")), label)
    return materialized, observation.get["value"]


def materialize_with_count(df: DataFrame, label: str) -> tuple[DataFrame, int]:
    """Materialize ``df`` and return it with its row count."""
    return materialize_with_metric(df, label, count(lit(1)))
