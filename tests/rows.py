"""Helpers for building small input tables. All people, places and IDs in the tests are synthetic."""

from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from waypost.sources import schemas

START = datetime(2024, 1, 1)

# Three cities on the equator, ten degrees apart.
CENTRES = {"A": (0.0, 0.0), "B": (0.0, 10.0), "C": (0.0, 20.0)}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    "date": pa.date32(),
}


def event(
    user_id: int,
    day: float = 0,
    at: str | tuple | None = None,
    event_type: str = "message",
    **columns
) -> dict:
    """Build an event ``day`` days after ``START``, at a named city's centre or a (latitude, longitude) pair."""
    latitude, longitude = CENTRES.get(at, at) or (None, None)
    time_utc = START + timedelta(days=day)
    return {
        "user_id": user_id,
        "event_type": event_type,
        "time_utc": time_utc,
        "latitude": latitude,
        "longitude": longitude,
        "load_date": time_utc.date(),
        **columns,
    }


def assign_ids(rows: list[dict], id_column: str = "event_id") -> list[dict]:
    """Set ``id_column`` to the 1-based row number in rows that do not already have that key."""
    return [
        {id_column: row_number, **row} for row_number, row in enumerate(rows, start=1)
    ]


def city_rows(
    centres: dict[str, tuple] = CENTRES, timezone: str | None = "UTC"
) -> list[dict]:
    return [
        {
            "city": name,
            "latitude": point[0],
            "longitude": point[1],
            "timezone": timezone,
        }
        for name, point in centres.items()
    ]


def table(rows: list[dict], schema: schemas.Schema) -> pa.Table:
    return pa.Table.from_pylist(
        rows, pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in schema.items()})
    )


def write(path: Path, rows: list[dict], schema: schemas.Schema) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(table(rows, schema), path)
    return str(path)


def make_events_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(
        table(assign_ids(rows), schemas.EVENTS), schemas.to_ddl(schemas.EVENTS)
    )


def make_cities_df(
    spark: SparkSession,
    centres: dict[str, tuple] = CENTRES,
    timezone: str | None = "UTC",
) -> DataFrame:
    return spark.createDataFrame(table(city_rows(centres, timezone), schemas.CITIES))


def make_positions_df(spark: SparkSession, points) -> DataFrame:
    """Build a DataFrame with one user per (latitude, longitude) point, with user IDs starting at 0."""
    rows = [
        {"user_id": user_id, "latitude": point[0], "longitude": point[1]}
        for user_id, point in enumerate(points)
    ]
    return spark.createDataFrame(
        table(rows, {"user_id": "bigint", "latitude": "double", "longitude": "double"})
    )


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    rows = [tuple(row) for row in (df.select(*columns) if columns else df).collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
