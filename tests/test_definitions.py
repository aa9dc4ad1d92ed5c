"""Check that each catalog query with a SQL definition returns the same result as that definition."""

import os
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest

from tests.comparison import assert_tables_equal, run_sql_definition
from tests.conftest import SMALL_LIMITS
from waypost.catalog import all_queries, sql_definition
from waypost.sources.scratch import scratch_scope

QUERIES = all_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if sql_definition(name)]
SAMPLE_DATA_QUERIES = [
    "user_profile",
    "zone_events",
    "zone_events_imputed",
    "nearest_city",
    "trips_from_home",
    "travel_array_running",
    "intercity_messages",
    "friend_shortlist",
    "friend_backtest",
    "box_rule_marts",
    "nearest_users",
    "similar_subscribers",
    "offer_reach",
    "rezone_events",
]


@pytest.fixture(scope="module")
def folders(request, odd_dir) -> dict[str, str]:
    if "TEST_DATA_DIR" not in os.environ:
        return {"odd": odd_dir}
    return {
        "odd": odd_dir,
        "sample": str(request.getfixturevalue("samples") / "sf0.01"),
    }


@pytest.fixture(scope="module")
def results(request, session, folders) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected queries concurrently, since query planning dominates their runtime.

    The edge-case ("odd") dataset uses small limits to trigger every hot-key path.
    The sample dataset uses the default limits.
    """
    sessions = {"odd": session.newSession(), "sample": session.newSession()}
    for key, value in SMALL_LIMITS.items():
        sessions["odd"].conf.set(key, value)

    def run_query(tables: str, name: str) -> pa.Table:
        with scratch_scope(sessions[tables]):
            return QUERIES[name](sessions[tables], folders[tables]).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.function is test_query_equals_definition
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            (case["tables"], case["name"]): pool.submit(run_query, **case)
            for case in cases
            if case["tables"] in folders
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "tables, name",
    [
        *(("odd", name) for name in QUERIES_WITH_SQL),
        *(("sample", name) for name in SAMPLE_DATA_QUERIES),
    ],
)
def test_query_equals_definition(results, folders, tables, name):
    if tables not in folders:
        pytest.skip("TEST_DATA_DIR does not name a folder of sample tables")
    expected = run_sql_definition(name, folders[tables])
    assert expected.num_rows > 0
    assert_tables_equal(results[tables, name].result(), expected)


def test_friend_recommendation_matches_sql_ignoring_processed_dttm(spark, folders):
    for data_dir in folders.values():
        mart_df = QUERIES["friend_recommendation"](spark, data_dir)
        assert_tables_equal(
            mart_df.drop("processed_dttm"),
            run_sql_definition("suggested_friends", data_dir),
        )
        assert mart_df.select("processed_dttm").dropna().distinct().count() == 1


def test_nearest_city_in_box_matches_sql_ignoring_event_key(spark, odd_dir):
    actual = QUERIES["nearest_city_in_box"](spark, odd_dir).toArrow()
    assert_tables_equal(
        actual.drop_columns("event_key"),
        run_sql_definition("closest_box_city", odd_dir),
    )
    assert len(actual["event_key"].drop_null().unique()) == actual.num_rows
