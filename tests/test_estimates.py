"""Sketch-based reports match the exact results within their error bounds."""

import pytest
from pyspark.sql.functions import col

from tests.comparison import run_sql_definition
from tests.rows import make_cities_df, values
from waypost.mobility.queries import stay_length_quantiles
from waypost.mobility.stays import QUANTILES
from waypost.social import channels
from waypost.social.queries import channel_peer_estimate
from waypost.zones import queries, reach


def assert_estimates_close(estimated: list[tuple], exact: list[tuple]) -> None:
    """Assert that rows match exactly except for the estimate in the last column.

    At least 99% of estimates must be within 5% or 2, whichever is larger, and all within twice that tolerance.
    """
    assert [row[:-1] for row in estimated] == [row[:-1] for row in exact]
    errors = [
        abs(actual[-1] - expected[-1]) / max(0.05 * expected[-1], 2)
        for actual, expected in zip(estimated, exact)
    ]
    assert max(errors) <= 2
    assert sum(error > 1 for error in errors) <= 0.01 * len(errors)


def exact_rows(name: str, data_dir: str) -> list[tuple]:
    return sorted(
        tuple(row.values()) for row in run_sql_definition(name, data_dir).to_pylist()
    )


def test_zone_reach_within_error_bounds(spark, odd_dir, samples):
    for data_dir in (odd_dir, str(samples / "sf0.01")):
        assert_estimates_close(
            values(queries.zone_reach_estimate(spark, data_dir)),
            exact_rows("exact_reach", data_dir),
        )


@pytest.mark.usefixtures("tight_limits")
def test_channel_peers_within_error_bounds(spark, odd_dir, samples, monkeypatch):
    # Set the limit below the sample's number of large channels so that some large sketches use the shuffle path.
    monkeypatch.setattr(channels, "MAX_BROADCAST_SKETCHES", 2)
    for data_dir in (odd_dir, str(samples / "sf0.1")):
        assert_estimates_close(
            values(channel_peer_estimate(spark, data_dir)),
            exact_rows("exact_channel_peers", data_dir),
        )


def assert_overlaps_close(estimated: list[tuple], exact: list[tuple]) -> None:
    assert [row[:2] for row in estimated] == [row[:2] for row in exact]
    for (_, _, intersection, union), (_, _, exact_intersection, exact_union) in zip(
        estimated, exact
    ):
        assert 0 <= intersection <= union
        assert max(
            abs(intersection - exact_intersection), abs(union - exact_union)
        ) <= max(0.03 * exact_union, 2)


def test_city_overlap_within_error_bounds(spark, samples):
    data_dir = str(samples / "sf0.01")
    assert_overlaps_close(
        values(queries.city_audience_overlap(spark, data_dir)),
        exact_rows("exact_city_overlap", data_dir),
    )


def test_high_cardinality_audiences_within_error_bounds(spark):
    # Users 0 to 299,999 are seen in A, and users 200,000 to 499,999 in B.
    events = spark.range(600_000).selectExpr(
        "id AS event_id",
        "if(id < 300000, id, id - 100000) AS user_id",
        "make_timestamp_ntz(2024, id % 2 + 1, 1, 0, 0, 0) AS time_utc",
        "0D AS latitude",
        "if(id < 300000, 0D, 10D) AS longitude",
    )
    assert_overlaps_close(
        values(reach.estimate_city_audience_overlap(events, make_cities_df(spark))),
        [("A", "B", 100_000, 500_000)],
    )
    estimates = reach.estimate_zone_reach(
        reach.build_monthly_audience_sketches(events, make_cities_df(spark))
    )
    sizes = {"2024": 300_000, "2024-01": 150_000, "2024-02": 150_000, "all": 300_000}
    assert_estimates_close(
        values(estimates.filter(col("city") == "A")),
        [("A", period, size, size) for period, size in sizes.items()],
    )


def test_stay_quantiles_within_error_bounds(spark, odd_dir):
    stays = [
        stay
        for stay in run_sql_definition("runs", odd_dir).to_pylist()
        if not stay["is_open"]
    ]
    actual = stay_length_quantiles(spark, odd_dir).collect()
    assert {row.city for row in actual} == {stay["city"] for stay in stays}
    for row in actual:
        durations = [stay["seconds"] for stay in stays if stay["city"] == row.city]
        assert row.stays == len(durations)
        for name, quantile in QUANTILES.items():
            assert row[name] in durations
            assert sum(duration < row[name] for duration in durations) <= (
                quantile + 0.005
            ) * len(durations)
            assert sum(duration <= row[name] for duration in durations) >= (
                quantile - 0.005
            ) * len(durations)
