"""End-to-end CLI tests, from landing events to building marts."""

from pathlib import Path

import pytest

from tests.comparison import assert_tables_equal, run_sql_definition
from tests.odd_world import CSV_LINES
from waypost.cli import main
from waypost.sources.lake import Lake


def test_daily_pipeline_end_to_end(spark, odd_dir, tmp_path):
    lake = Lake(tmp_path / "lake")
    csv_path = tmp_path / "geo.csv"
    csv_path.write_text("\n".join(line or "" for line in CSV_LINES), encoding="utf-8")
    events_path = f"{odd_dir}/geo_events.parquet"
    deliveries_path = f"{odd_dir}/event_deliveries.parquet"
    commands = [
        ["land-events", "--source", events_path],
        ["ingest-cities", "--csv", str(csv_path)],
        ["rezone", "--csv", str(csv_path)],
        ["backfill", "--fixes", f"{odd_dir}/position_fixes.parquet"],
        [
            "merge-loads",
            "--deliveries",
            deliveries_path,
            "--dates",
            "2025-02-01",
            "--accept-only",
        ],
        ["catch-up", "user_profile"],
        ["refresh", "--date", "2025-02-02"],
        ["reach"],
        ["reach", "--from-stored", "--period", "2024"],
        ["stream", "zone_counts", "--inbox", events_path],
    ]
    for command in commands:
        assert main([*command, "--lake", lake.root]) == 0

    refreshed = spark.read.parquet(lake.user_profile)
    assert_tables_equal(
        refreshed,
        spark.read.parquet(lake.incremental("user_profile")).select(refreshed.columns),
    )
    assert spark.read.parquet(lake.rezoned_events).isEmpty()
    assert not spark.read.parquet(lake.live("zone_counts")).isEmpty()


def test_query_command_writes_result(spark, odd_dir, tmp_path):
    output_path = str(tmp_path / "matches")
    assert (
        main(
            [
                "query",
                "offer_matches",
                "--data",
                odd_dir,
                "--date",
                "2025-02-01",
                "--output",
                output_path,
            ]
        )
        == 0
    )
    assert_tables_equal(
        spark.read.parquet(output_path), run_sql_definition("offer_matches", odd_dir)
    )


@pytest.mark.usefixtures("spark")
def test_invalid_input_schema_fails_without_writing(odd_dir, tmp_path, caplog):
    cities_path = f"{odd_dir}/cities.parquet"
    output_path = str(tmp_path / "mart")
    assert (
        main(
            [
                "build",
                "zone_events",
                "--events",
                cities_path,
                "--cities",
                cities_path,
                "--output",
                output_path,
            ]
        )
        == 1
    )
    assert "event_id is missing" in caplog.text
    assert not Path(output_path).exists()
