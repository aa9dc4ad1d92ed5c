"""Shared fixtures. TEST_DATA_DIR points to the directory with the sf0.001, sf0.01 and sf0.1 sample datasets."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import odd_world
from waypost.operators import limits
from waypost.session import build_session
from waypost.sources.scratch import scratch_scope

# Low thresholds make small tables exercise the code paths for hot keys and oversized groups.
SMALL_LIMITS = {
    limits.TASK_ROWS.setting: "20",
    limits.HOT_SLICES.setting: "1",
    limits.BLOCK_ROWS.setting: "4",
}


@pytest.fixture(scope="session")
def session() -> SparkSession:
    spark = build_session(
        "waypost-tests",
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            # Use a zone with a large UTC offset and daylight saving to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
            "spark.driver.memory": "4g",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.ui.retainedExecutions": "10",
        },
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


@pytest.fixture
def spark(session: SparkSession) -> Iterator[SparkSession]:
    with scratch_scope(session):
        yield session


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Yield a function that overrides a Spark config value for the duration of the test."""
    original_values = {}

    def set_conf(name: str, value: object) -> None:
        original_values.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, str(value))

    yield set_conf
    for name, value in original_values.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def tight_limits(configure) -> None:
    for setting, value in SMALL_LIMITS.items():
        configure(setting, value)


@pytest.fixture(scope="session")
def samples() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name a folder of sample tables")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Return a directory of small source tables that cover edge cases."""
    return odd_world.write(tmp_path_factory.mktemp("odd"))
