"""Tests that skew handling distributes hot keys evenly without changing results."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, when

from tests.comparison import assert_tables_equal
from waypost.operators import limits, timeline
from waypost.operators.skew import HotKeys, join_in_blocks, join_lookup

pytestmark = pytest.mark.usefixtures("tight_limits")

ROWS = 9_000


@pytest.fixture
def skewed(spark):
    """User 0 has a third of the rows, all with the same timestamp, so partitioning by time cannot split them."""
    return spark.range(ROWS, numPartitions=16).selectExpr(
        "if(id % 3 = 0, 0, id % 500 + 1) AS user_id",
        "TIMESTAMP_NTZ '2024-03-10 02:30:00.000123' + make_dt_interval(0, 0, 0, id % 3 * (id % 7)) AS time_utc",
        "id AS event_id",
        "pmod(hash(id), 40) AS value",
    )


def test_sliced_scans_match_window_functions(skewed):
    sparse_value = when(col("event_id") % 999 == 500, col("value")).when(
        col("event_id") == 600, -1
    )
    scans = {
        "before": timeline.lag("value"),
        "after": timeline.lead("value"),
        "latest": timeline.latest(sparse_value),
        "count": timeline.running_count(col("value") < 5),
    }
    user_window = Window.partitionBy("user_id").orderBy("time_utc", "event_id")
    expected = skewed.withColumns(
        {name: scan.local(user_window) for name, scan in scans.items()}
    )
    actual = timeline.Timeline(skewed).scan(skewed, **scans).drop(timeline.SLICE_COLUMN)
    assert_tables_equal(actual, expected)


def test_hot_user_is_split_into_small_slices(skewed):
    user_timeline = timeline.Timeline(skewed)
    sizes = (
        user_timeline.scan(skewed, before=timeline.lag("value"))
        .groupBy("user_id", timeline.SLICE_COLUMN)
        .count()
    )
    assert list(user_timeline.hot_keys.salts) == [0]
    assert sizes.agg(F.max("count")).first()[0] < ROWS / 15


def test_hot_key_is_deduplicated_before_windowing(skewed):
    duplicated = skewed.withColumn(
        "event_id", when(col("user_id") != 0, col("event_id")).otherwise(0)
    ).drop("value")
    scanned = timeline.Timeline(duplicated).scan(
        duplicated, before=timeline.lag("event_id")
    )
    assert scanned.filter("user_id = 0").count() == 1


def test_default_hot_key_threshold_is_average_partition_size(skewed, configure):
    configure(limits.HOT_SLICES.setting, limits.HOT_SLICES.default)
    remapped_user_id = when(col("event_id") % 15 == 1, -1).otherwise(col("user_id"))
    assert list(
        HotKeys.find(skewed.withColumn("user_id", remapped_user_id), "user_id").salts
    ) == [0]


@pytest.mark.parametrize("partitions", [16, 1])
def test_hot_key_is_salted_evenly(skewed, partitions):
    skewed = skewed.coalesce(partitions)
    sizes = (
        HotKeys.find(skewed, "user_id")
        .salted(skewed, "user_id")
        .groupBy("user_id", "_salt")
        .count()
    )
    assert sizes.agg(F.max("count")).first()[0] < ROWS / 15


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, how):
    lookup = spark.range(0, 400, 2).selectExpr(
        "id AS user_id", "explode(array('a', 'b')) AS tag"
    )
    assert_tables_equal(
        HotKeys.find(skewed, "user_id").join(skewed, lookup, "user_id", how),
        skewed.join(lookup, "user_id", how),
    )


@pytest.mark.parametrize(
    "broadcast_rows, strategy", [(400, "BroadcastHashJoin"), (399, "_salt")]
)
def test_lookup_is_broadcast_only_within_row_limit(
    spark, skewed, configure, capsys, broadcast_rows, strategy
):
    configure(limits.BROADCAST_ROWS.setting, broadcast_rows)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    lookup = spark.range(400).selectExpr("id AS user_id", "-id AS tag")
    joined = join_lookup(skewed, lookup, "user_id", "left")
    joined.explain()
    assert strategy in capsys.readouterr().out
    assert_tables_equal(joined, skewed.join(lookup, "user_id", "left"))


def test_block_join_distributes_hot_key_across_partitions(spark):
    df = spark.range(600, numPartitions=1).selectExpr(
        "if(id < 200, 0, id DIV 2) AS key", "id"
    )
    left = df.toDF("key", "one")
    right = df.toDF("key", "other")
    pairs = join_in_blocks(left, right, ["key"], ["other"])
    assert_tables_equal(pairs, left.join(right, "key"))
    assert (
        pairs.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 200**2 / 5
    )
