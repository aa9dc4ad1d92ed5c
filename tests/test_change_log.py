"""Reading a change log returns the merged state of its batches before, during and after compaction."""

from pathlib import Path

import pytest
from pyspark.sql.functions import col

from tests.rows import values
from tests.stops import stopped_at
from waypost.operators import limits
from waypost.sources.change_log import ChangeLog
from waypost.sources.upsert_table import Partitioning, UpsertTable


def make_df(spark, *rows: tuple):
    return spark.createDataFrame(list(rows), "name string, shelf int")


@pytest.fixture
def log(spark, tmp_path) -> ChangeLog:
    log = ChangeLog(
        spark, str(tmp_path / "stock"), ["name"], Partitioning("part", col("shelf"))
    )
    log.create(make_df(spark, ("a", 1), ("b", 2), (None, 3), ("d", 4)), 0)
    log.revise(
        1,
        make_df(spark, ("a", 5), ("e", 2)),
        replaced=make_df(spark, ("a", 1), ("b", 2), (None, 3)),
    )
    return log


def test_reads_latest_version_of_each_key(spark, log):
    log.revise(2, make_df(spark, ("b", 6), ("d", 1)), replaced=make_df(spark, ("e", 2)))
    log.revise(3, make_df(spark))
    with stopped_at(ChangeLog, "_mark_done"):
        log.revise(4, make_df(spark, ("lost", 1)))
    assert log.resume() == 3
    assert values(log.read()) == [("a", 5), ("b", 6), ("d", 1)]
    assert values(log.read(first_partition=4)) == [("a", 5), ("b", 6)]
    assert values(log.read(make_df(spark, ("b", 0), (None, 0)).select("name"))) == [
        ("b", 6)
    ]


def test_compaction_rewrites_only_affected_partitions(spark, configure, log, tmp_path):
    configure(limits.COMPACT_BATCHES.setting, 2)
    files_before = set(Path(log.base.path, "part=4").iterdir())
    log.revise(2, make_df(spark, (None, 2)))
    assert (
        values(log.base.read())
        == values(log.read())
        == [(None, 2), ("a", 5), ("d", 4), ("e", 2)]
    )
    assert set(Path(log.base.path, "part=4").iterdir()) == files_before
    assert log.resume() == 2 and not list((tmp_path / "stock_changes").glob("batch=*"))


def test_resume_completes_interrupted_compaction(log):
    with stopped_at(UpsertTable, "_mark_finished"):
        log.compact()
    assert log.resume() == 1
    assert values(log.read()) == [("a", 5), ("d", 4), ("e", 2)]
