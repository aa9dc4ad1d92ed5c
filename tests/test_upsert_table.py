"""Tests that upserts rewrite only affected partitions and recover from a failure at any step."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.rows import values
from tests.stops import stopped_at
from waypost.sources.upsert_table import (
    Partitioning,
    UnfinishedUpdate,
    UpsertTable,
    by_bucket,
)

INITIAL_ROWS = [(1, None, 10), (1, "a", 10), (2, "a", 10), (3, "a", 10)]


def make_df(spark, rows):
    return spark.createDataFrame(rows, "shelf int, name string, amount bigint")


@pytest.fixture
def table(spark, tmp_path) -> UpsertTable:
    table = UpsertTable(
        spark, str(tmp_path / "table"), Partitioning("part", col("shelf"))
    )
    table.overwrite(make_df(spark, INITIAL_ROWS), "first")
    return table


def test_upsert_matches_null_keys_and_preserves_other_partitions(spark, table):
    original_files = sorted(Path(table.path, "part=2").iterdir())
    table.upsert(
        make_df(spark, [(1, None, 11), (4, "b", 12)]), ["shelf", "name"], "second"
    )
    assert values(table.read()) == [(1, None, 11), *INITIAL_ROWS[1:], (4, "b", 12)]
    assert sorted(Path(table.path, "part=2").iterdir()) == original_files
    assert table.resume() == "second"
    assert not list(Path(f"{table.path}_journal").glob("staged-*"))


def test_deleting_last_row_of_partition_is_visible_to_parquet_readers(spark, table):
    table.replace(
        make_df(spark, INITIAL_ROWS[2:]).select("shelf"), make_df(spark, []), "second"
    )
    assert values(spark.read.parquet(table.path).drop("part")) == INITIAL_ROWS[:2]


def test_empty_upsert_records_progress(spark, table):
    table.upsert(make_df(spark, []), ["shelf"], "second")
    assert (table.resume(), values(table.read())) == ("second", INITIAL_ROWS)


@pytest.mark.parametrize("step", ["_record", "_publish", "_mark_finished"])
def test_additive_upsert_is_applied_exactly_once_after_failure(spark, table, step):
    def increment_amount() -> None:
        if table.resume() == "first":
            key_columns = ["shelf", "name"]
            table.upsert(
                make_df(spark, [(2, "a", 5)]),
                key_columns,
                "second",
                lambda df: df.groupBy(key_columns).agg(F.sum("amount").alias("amount")),
            )

    with stopped_at(UpsertTable, step):
        increment_amount()
    increment_amount()
    assert values(table.read()) == [*INITIAL_ROWS[:2], (2, "a", 15), INITIAL_ROWS[3]]


def test_interrupted_overwrite_blocks_reads_and_resets_progress(spark, table):
    with stopped_at(UpsertTable, "_mark_finished"):
        table.overwrite(make_df(spark, INITIAL_ROWS[:1]), "second")
    with pytest.raises(UnfinishedUpdate):
        table.read()
    assert table.resume() is None


def test_partitioning_mismatch_raises_error(spark, table):
    with pytest.raises(ValueError, match="partitioned by part"):
        UpsertTable(spark, table.path, by_bucket(spark, "shelf")).read()
