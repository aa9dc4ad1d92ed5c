"""Typed readers for the input tables, with schema validation."""

from collections.abc import Collection, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from waypost.sources import filesystem, schemas


def read_parquet(spark: SparkSession, path: str, schema: schemas.Schema) -> DataFrame:
    """Read Parquet with a declared schema, after validating the files against it."""
    schemas.check_schema(spark.read.parquet(path).schema, schema, path)
    return spark.read.schema(schemas.to_ddl(schema)).parquet(path).selectExpr(*schema)


def read_events(
    spark: SparkSession, path: str, columns: Iterable[str] = schemas.EVENTS
) -> DataFrame:
    """Read the event log. Only ``columns`` are required, so a job does not fail on a column it never reads."""
    return read_parquet(spark, path, {name: schemas.EVENTS[name] for name in columns})


def read_cities_csv(
    spark: SparkSession, path: str, columns: Collection[str] = schemas.CITIES
) -> DataFrame:
    """Read a well-formed city CSV with a header row. Columns may be in any order.

    Non-numeric coordinates become null, which excludes the city downstream. Hand-edited files should go through
    :func:`waypost.plans.landing.ingest_cities`, which reports invalid lines and deduplicates city names.
    """
    raw_df = spark.read.csv(
        path,
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=True,
        ignoreTrailingWhiteSpace=True,
    )
    schemas.check_schema(raw_df.schema, dict.fromkeys(columns, "string"), path)
    return _cast_to_city_schema(raw_df, columns).filter(col("city").isNotNull())


def read_cities(
    spark: SparkSession, path: str, columns: Collection[str] = schemas.CITIES
) -> DataFrame:
    """Read the city list as CSV if ``path`` is a ``.csv`` file or a folder of them, otherwise as Parquet.

    Only ``columns`` are required and read. The others are null.
    """
    if path.lower().endswith(".csv") or filesystem.glob_names(spark, f"{path}/*.csv"):
        return read_cities_csv(spark, path, columns)
    return _cast_to_city_schema(
        read_parquet(spark, path, {name: schemas.CITIES[name] for name in columns}),
        columns,
    )


def _cast_to_city_schema(df: DataFrame, columns: Collection[str]) -> DataFrame:
    exprs = {
        name: col(name) if name in columns else lit(None) for name in schemas.CITIES
    }
    return df.select(
        *(
            exprs[name].try_cast(dtype).alias(name)
            for name, dtype in schemas.CITIES.items()
        )
    )
