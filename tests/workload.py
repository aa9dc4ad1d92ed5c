"""Helpers for capturing and inspecting a job's physical query plans."""

import io
import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager, redirect_stdout
from threading import Lock
from unittest import mock

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

_STDOUT_LOCK = Lock()


def plan_text(df: DataFrame) -> str:
    with _STDOUT_LOCK, redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def shuffle_partition_counts(plan: str, column: str) -> list[int]:
    """Return the partition count of each hash-partitioned shuffle whose input includes ``column``."""
    exchanges = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)\nArguments: hashpartitioning\(.*, (\d+)\), [A-Z_]+",
        plan,
    )
    return [
        int(num_partitions)
        for columns, num_partitions in exchanges
        if re.search(rf"\b{column}#", columns)
    ]


def find_scans(plans: list[str], path: str) -> list[str]:
    """Return the scan nodes in ``plans`` whose table location contains ``path``."""
    nodes = [node for plan in plans for node in plan.split("\n\n")]
    return [
        node
        for node in nodes
        if re.search(rf"^Location: .*{re.escape(path)}", node, re.MULTILINE)
    ]


@contextmanager
def plans_run(spark: SparkSession) -> Iterator[list[str]]:
    """Capture the query plan of every count, collect and Parquet write within the context."""
    plans, df_class = [], type(spark.range(0))

    def patch_action(
        target_class: type, method_name: str, get_df: Callable[..., DataFrame]
    ):
        original_action = getattr(target_class, method_name)

        def wrapper(instance, *args, **kwargs):
            plans.append(plan_text(get_df(instance)))
            return original_action(instance, *args, **kwargs)

        return mock.patch.object(target_class, method_name, wrapper)

    with (
        patch_action(df_class, "count", lambda df: df.groupBy().count()),
        patch_action(df_class, "collect", lambda df: df),
        patch_action(DataFrameWriter, "parquet", lambda writer: writer._df),
    ):
        yield plans


@contextmanager
def scratch_plans() -> Iterator[dict[str, list[str]]]:
    """Capture the query plans of scratch tables written within the context, keyed by table label."""
    plans = {}
    original_write = DataFrameWriter.parquet

    def wrapper(writer: DataFrameWriter, path: str) -> None:
        if label_match := re.search(r"waypost-([a-z-]+)-[0-9a-f]{32}/rows$", path):
            plans.setdefault(label_match[1], []).append(plan_text(writer._df))
        original_write(writer, path)

    with mock.patch.object(DataFrameWriter, "parquet", wrapper):
        yield plans
