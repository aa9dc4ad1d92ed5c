"""Line-by-line validation of a hand-edited city CSV."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    from_csv,
    lit,
    monotonically_increasing_id,
    nullif,
    regexp_replace,
    row_number,
    struct,
    trim,
    when,
)

from waypost.functions.geo import lacks_position
from waypost.operators.ranking import first_per_group
from waypost.sources import schemas
from waypost.sources.scratch import materialize

# Spark's CSV parser silently repairs malformed quoting and pads short lines, so validate the line format first.
_FIELD_PATTERN = r' *+("(?:[^"]++|"")*+"|(?!")[^,]*+) *+'
_RECORD_PATTERN = rf"\A{','.join([_FIELD_PATTERN] * len(schemas.CITIES))}\z"
_DECIMAL_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a city file as text, with columns ``line_no`` (1-based) and ``line_text``."""
    sort_key = struct(
        "_metadata.file_path",
        "_metadata.file_block_start",
        monotonically_increasing_id(),
    )
    lines = spark.read.text(path).select(
        sort_key.alias("place"), col("value").alias("line_text")
    )
    return lines.select(
        row_number().over(Window.orderBy("place")).cast("long").alias("line_no"),
        "line_text",
    )


def validate_lines(lines: DataFrame) -> DataFrame:
    """Add the typed city columns to each line, plus a rejection ``reason`` that is null for valid lines."""
    text = col("line_text")
    trimmed = when(
        text.rlike(_RECORD_PATTERN),
        regexp_replace(text, _RECORD_PATTERN, "$1,$2,$3,$4"),
    )
    fields = from_csv(
        trimmed,
        schemas.to_ddl(dict.fromkeys(schemas.CITIES, "string")),
        {"escape": '"'},
    )

    def get_string(name: str) -> Column:
        return nullif(trim(f"fields.{name}"), lit(""))

    def get_double(name: str) -> Column:
        return when(
            get_string(name).rlike(_DECIMAL_PATTERN),
            get_string(name).try_cast("double"),
        )

    reason = (
        when(coalesce(trim(text), lit("")) == "", "blank line")
        .when(col("fields").isNull(), "not four well-formed fields")
        .when(
            array(*map(get_string, schemas.CITIES)) == lit(list(schemas.CITIES)),
            "header",
        )
        .when(col("city").isNull(), "no city name")
        .when(
            col("latitude").isNull() | col("longitude").isNull(),
            "coordinates are not plain decimals",
        )
        .when(lacks_position(), "coordinates out of range")
    )
    cols = {
        name: get_double(name) if dtype == "double" else get_string(name)
        for name, dtype in schemas.CITIES.items()
    }
    validated_lines = (
        lines.withColumn("fields", fields)
        .withColumns(cols)
        .withColumn("reason", reason)
        .drop("fields")
    )
    # Materialize so that downstream filters do not reparse every line.
    return materialize(validated_lines, "city-lines")


def extract_valid_cities(validated_lines: DataFrame) -> DataFrame:
    """Return the cities from valid lines, deduplicated by name, keeping the last occurrence."""
    valid_lines = validated_lines.filter(col("reason").isNull())
    return first_per_group(valid_lines, ["city"], [desc("line_no")]).select(
        *schemas.CITIES
    )
