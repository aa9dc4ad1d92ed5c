"""Tests for reader schema validation, city CSV ingestion and scratch storage."""

from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests import rows
from tests.rows import event, values
from waypost.plans.box_marts import BOX_ZONE_EVENTS
from waypost.plans.landing import ingest_cities
from waypost.plans.marts import USER_PROFILE, ZONE_EVENTS
from waypost.sources import schemas
from waypost.sources.city_csv import read_lines
from waypost.sources.lake import Lake
from waypost.sources.readers import read_cities, read_events
from waypost.sources.scratch import (
    CHECKPOINT_SETTING,
    materialize,
    create_scratch_folder,
    scratch_scope,
)

ONE_EVENT = rows.table(
    rows.assign_ids([event(5, time_utc=datetime(2024, 3, 10, 2, 30))]), schemas.EVENTS
)


def test_schema_error_lists_all_missing_and_mistyped_columns(spark, tmp_path):
    pq.write_table(
        ONE_EVENT.drop_columns(["latitude", "user_id"]).append_column(
            "user_id", [["5"]]
        ),
        tmp_path / "log",
    )
    with pytest.raises(
        schemas.SchemaError,
        match="user_id is string, expected bigint; column latitude is missing",
    ):
        read_events(spark, str(tmp_path / "log"))
    assert values(read_events(spark, str(tmp_path / "log"), ["event_id"])) == [(1,)]


def test_reader_accepts_narrow_types_utc_timestamps_and_uppercase_names(
    spark, tmp_path
):
    columns = {
        "User_Id": ONE_EVENT["user_id"].cast(pa.int32()),
        "TIME_UTC": ONE_EVENT["time_utc"].cast(pa.timestamp("us", "UTC")),
    }
    pq.write_table(pa.table(columns), tmp_path / "log")
    events = read_events(spark, str(tmp_path / "log"), ["user_id", "time_utc"])
    assert events.dtypes == [("user_id", "bigint"), ("time_utc", "timestamp_ntz")]
    assert values(events) == [(5, datetime(2024, 3, 10, 2, 30))]


def test_city_csv_columns_are_resolved_by_header(spark, tmp_path):
    (tmp_path / "geo.csv").write_text(
        'id,timezone,longitude,latitude,city\n1,UTC,2.5,-1,"Old ""A"", Upper"\n2,,x,3,B\n'
    )
    expected = [("B", 3.0, None, None), ('Old "A", Upper', -1.0, 2.5, "UTC")]
    assert values(read_cities(spark, str(tmp_path / "geo.csv"))) == expected
    assert values(read_cities(spark, str(tmp_path))) == expected

    (tmp_path / "short.csv").write_text("city,latitude,timezone\nA,1,UTC\n")
    with pytest.raises(schemas.SchemaError, match="longitude is missing"):
        read_cities(spark, str(tmp_path / "short.csv"))


def test_zone_marts_do_not_require_timezone_column(spark, tmp_path):
    (tmp_path / "geo.csv").write_text("city,latitude,longitude\nA,0,0\nB,0,0.005\n")
    log_path = rows.write(
        tmp_path / "log",
        rows.assign_ids([event(1, at=(0, 0.001)), event(2, at=(0, 5))]),
        schemas.EVENTS,
    )
    paths = log_path, str(tmp_path / "geo.csv"), str(tmp_path / "mart")
    assert values(ZONE_EVENTS.build(spark, *paths), "zone_id", "week_event") == [
        ("A", 1),
        ("B", 1),
    ]
    assert values(BOX_ZONE_EVENTS.build(spark, *paths), "zone_id", "week_event") == [
        (None, 1),
        ("A", 1),
        ("B", 1),
    ]
    with pytest.raises(schemas.SchemaError, match="timezone is missing"):
        USER_PROFILE.build(spark, *paths)


def test_ingest_loads_valid_lines_and_quarantines_invalid_lines(spark, tmp_path):
    # Synthetic CSV lines, most of them deliberately malformed.
    rejection_reasons = {
        "city,latitude,longitude,timezone": "header",
        "A,1,2,UTC": None,
        ' " Éa, ""Upper"" " , "-1.5" ,  180 , ': None,
        "A,3,4,Not/AZone": None,
        '#1 "Big" O\\Town,0,0,""': None,
        "A,5,181,UTC": "coordinates out of range",
        "  ": "blank line",
        "B,1,2": "not four well-formed fields",
        "B,1,2,UTC,": "not four well-formed fields",
        '"B,1,2,UTC': "not four well-formed fields",
        '"B"x,1,2,UTC': "not four well-formed fields",
        '"",1,2,UTC': "no city name",
        **{
            f"B,{latitude},2,UTC": "coordinates are not plain decimals"
            for latitude in ("1e1", "+1", ".5", "5.", "NaN", "1\t", "")
        },
    }
    (tmp_path / "geo.csv").write_text("\r\n".join(rejection_reasons), encoding="utf-8")
    lake = Lake(tmp_path / "lake")
    for _ in range(2):
        cities = ingest_cities(read_lines(spark, str(tmp_path / "geo.csv")), lake)
    assert values(cities) == [
        ('#1 "Big" O\\Town', 0, 0, None),
        ("A", 3, 4, "Not/AZone"),
        ('Éa, "Upper"', -1.5, 180, None),
    ]
    rejected = [
        (n, line, reason)
        for n, (line, reason) in enumerate(rejection_reasons.items(), start=1)
        if reason
    ]
    assert values(spark.read.parquet(lake.rejected_city_lines)) == rejected


def test_scratch_scope_deletes_only_its_own_tables(spark):
    outer_df = materialize(spark.range(3), "outer")
    with scratch_scope(spark):
        inner_file, *_ = materialize(spark.range(3), "inner").inputFiles()
        checkpoint_dir = (
            spark.conf.get(CHECKPOINT_SETTING, None)
            or spark.sparkContext.getCheckpointDir()
        )
        inner_file = Path(inner_file.removeprefix("file:"))
        assert inner_file.exists() and inner_file.is_relative_to(
            checkpoint_dir.removeprefix("file:")
        )
    assert not inner_file.exists()
    assert outer_df.count() == 3


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    mock_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        create_scratch_folder(mock_spark, "anything")
