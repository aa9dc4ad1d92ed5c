"""Helpers for comparing Spark results with their reference SQL definitions in DuckDB."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from waypost.catalog import sql_definition

SOURCE_TABLES = (
    "geo_events",
    "event_deliveries",
    "position_fixes",
    "partner_offers",
    "cities",
    "city_csv_lines",
)


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each source table in ``data_dir``."""
    connection = duckdb.connect()
    for table in SOURCE_TABLES:
        path = Path(data_dir) / f"{table}.parquet"
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(table)
    return connection


def run_sql_definition(name: str, data_dir: str) -> pa.Table:
    """Run the named SQL definition against the tables in ``data_dir``."""
    with connect(data_dir) as connection:
        return connection.sql(sql_definition(name)).to_arrow_table()


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and allowing for floating-point error."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert _columns(actual) == _columns(expected)
    for got, wanted in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert got == wanted or all(
            map(_is_close, got, wanted)
        ), f"{actual.column_names}: got {got}, expected {wanted}"
    assert actual.num_rows == expected.num_rows


def _columns(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (
            f.name,
            f"list of {f.type.value_type}" if pa.types.is_list(f.type) else str(f.type),
        )
        for f in table.schema
    ]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    float_mask = [pa.types.is_floating(field.type) for field in table.schema]

    def sort_key(row: tuple) -> tuple[str, str]:
        exact_values = [
            value for value, is_float in zip(row, float_mask) if not is_float
        ]
        return repr(exact_values), repr(
            [value + 0.0 for value in row if isinstance(value, float)]
        )

    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=sort_key)


def _is_close(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted
