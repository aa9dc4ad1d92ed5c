"""A global grid of roughly square cells, used to turn distance joins into equi-joins.

The globe is divided into latitude bands, and each band into as many columns as fit its circumference. Columns wrap at
the antimeridian and decrease in number near the poles, so callers need no special handling for either.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    ceil,
    coalesce,
    col,
    cos,
    degrees,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    radians,
    sequence,
    shiftleft,
    sin,
    when,
)

from waypost.functions.geo import KM_PER_DEGREE

CELL = "cell"
MIN_EDGE_KM = 0.001

# Pads each radius by about a millimetre, so that floating-point error cannot exclude a point on the boundary.
_TOLERANCE_DEG = 1e-8


class Grid:
    """A grid with cells about ``edge_km`` wide. Cell ids are unique across ``level`` values, from 0 to 63."""

    def __init__(self, edge_km: float | Column, level: int | Column = 0):
        self._step = greatest(lit(edge_km), lit(MIN_EDGE_KM)) / KM_PER_DEGREE
        self._level = lit(level).cast("long")

    def place(self, points: DataFrame, prefix: str = "") -> DataFrame:
        """Add each point's ``cell`` id. ``prefix`` is the prefix of the coordinate column names."""
        band = self._band(col(f"{prefix}latitude"))
        column_count = self._columns_in(band)
        return points.withColumn(
            CELL,
            self._cell(
                band,
                self._column(col(f"{prefix}longitude"), column_count),
                column_count,
            ),
        )

    def cover(
        self, centres: DataFrame, radius_km: float | Column, prefix: str = ""
    ) -> DataFrame:
        """Explode each row into exactly one row per ``cell`` that its circle may intersect.

        Also adds the half-extents of the circle's bounding box, used by :func:`filter_by_bounding_box`.
        """
        latitude = col(f"{prefix}latitude")
        longitude = col(f"{prefix}longitude")
        lat_radius = col("_reach_north")
        lon_radius = col("_reach_east")
        band = col("_band")
        sin_lon_radius = sin(radians(lat_radius)) / cos(radians(latitude))
        lon_radius_expr = when(
            F.abs(latitude) + lat_radius < 90,
            degrees(asin(least(sin_lon_radius, lit(1.0)))),
        ).otherwise(180)
        bands = sequence(
            self._band(greatest(latitude - lat_radius, lit(-90.0))),
            self._band(least(latitude + lat_radius, lit(90.0))),
        )
        column_count = col("_columns")
        first_column = col("_first")
        last_column = least(
            self._column(longitude + lon_radius, column_count),
            first_column + column_count - 1,
        )
        return (
            centres.withColumn(
                "_reach_north", lit(radius_km) / KM_PER_DEGREE + _TOLERANCE_DEG
            )
            .select("*", lon_radius_expr.alias("_reach_east"))
            .select("*", explode(bands).alias("_band"))
            .select("*", self._columns_in(band).alias("_columns"))
            .select(
                "*", self._column(longitude - lon_radius, column_count).alias("_first")
            )
            .select("*", explode(sequence(first_column, last_column)).alias("_column"))
            .withColumn(CELL, self._cell(band, col("_column"), column_count))
            .drop("_band", "_columns", "_first", "_column")
        )

    def _band(self, latitude: Column) -> Column:
        return floor((latitude + 90) / self._step)

    def _columns_in(self, band: Column) -> Column:
        circumference = 360 * sin(radians((band + 0.5) * self._step))
        return greatest(floor(circumference / self._step), lit(1))

    @staticmethod
    def _column(longitude: Column, column_count: Column) -> Column:
        return floor((longitude + 180) / 360 * column_count)

    def _cell(self, band: Column, column_index: Column, column_count: Column) -> Column:
        cell_id = (
            shiftleft(self._level, 56)
            + shiftleft(band, 28)
            + pmod(column_index, column_count)
        )
        # A non-nullable join key avoids an inferred IsNotNull filter, which would evaluate the key a second time.
        return coalesce(cell_id, lit(-1))


def with_coarse_boxes(covering_cells: DataFrame) -> DataFrame:
    """Round bounding boxes outwards by up to about 100 m, so their sizes repeat and compress better in a shuffle."""
    return covering_cells.withColumns(
        {
            name: ceil(col(name) * 1024) / 1024
            for name in ("_reach_north", "_reach_east")
        }
    )


def filter_by_bounding_box(
    matches: DataFrame, centre_prefix: str, point_prefix: str
) -> DataFrame:
    """Keep joined rows whose point is inside the circle's bounding box. Much cheaper than computing distances."""
    lat_delta = F.abs(col(f"{point_prefix}latitude") - col(f"{centre_prefix}latitude"))
    lon_delta = F.abs(
        col(f"{point_prefix}longitude") - col(f"{centre_prefix}longitude")
    )
    in_bounds = (lat_delta <= col("_reach_north")) & (
        least(lon_delta, 360 - lon_delta) <= col("_reach_east")
    )
    return matches.filter(in_bounds).drop("_reach_north", "_reach_east")
