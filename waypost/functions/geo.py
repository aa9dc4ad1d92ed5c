"""Geospatial expressions using a spherical Earth model. Coordinates are in degrees."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    col,
    conv,
    cos,
    floor,
    least,
    lit,
    radians,
    sin,
    sqrt,
    when,
)

from waypost.functions.columns import ColumnOrName, as_column

POSITION = ["latitude", "longitude"]
MAP_CELL = ["cell_lat", "cell_lon"]

# The mean radius of the Earth.
EARTH_RADIUS_KM = 6371.0
HALF_CIRCUMFERENCE_KM = math.pi * EARTH_RADIUS_KM
KM_PER_DEGREE = HALF_CIRCUMFERENCE_KM / 180


def has_position(
    latitude: ColumnOrName = "latitude", longitude: ColumnOrName = "longitude"
) -> Column:
    """Return true if both coordinates are in range, and false or null for NaN, null or out-of-range values.

    Uses simple range checks to allow Parquet predicate pushdown. Use :func:`lacks_position` for the negation.
    """
    return as_column(latitude).between(-90.0, 90.0) & as_column(longitude).between(
        -180.0, 180.0
    )


def lacks_position(
    latitude: ColumnOrName = "latitude", longitude: ColumnOrName = "longitude"
) -> Column:
    """Return the null-safe negation of :func:`has_position`. The result is never null."""
    return ~has_position(latitude, longitude).eqNullSafe(True)


def haversine_km(
    lat1: ColumnOrName, lon1: ColumnOrName, lat2: ColumnOrName, lon2: ColumnOrName
) -> Column:
    """Return the great-circle distance in kilometres, or null if any coordinate is null, NaN or infinite."""
    lat1, lon1, lat2, lon2 = map(as_column, (lat1, lon1, lat2, lon2))
    dlat = radians(lat2 - lat1)
    dlon = radians(lon2 - lon1)
    cos_product = cos(radians(lat1)) * cos(radians(lat2))
    half_chord = sqrt(
        F.abs(F.pow(sin(dlat * 0.5), 2) + cos_product * F.pow(sin(dlon * 0.5), 2))
    )
    # `least` ignores nulls and orders NaN above 1, so guard against invalid input first.
    return when(
        F.abs(dlat + dlon) < math.inf,
        2 * EARTH_RADIUS_KM * asin(least(half_chord, lit(1.0))),
    )


def distance_between(prefix1: str, prefix2: str) -> Column:
    """Return the distance in kilometres between two prefixed ``latitude``/``longitude`` column pairs."""
    return haversine_km(
        f"{prefix1}latitude",
        f"{prefix1}longitude",
        f"{prefix2}latitude",
        f"{prefix2}longitude",
    )


def round_to_metres(distance_km: ColumnOrName) -> Column:
    """Convert kilometres to metres, rounded to the nearest integer."""
    return floor(as_column(distance_km) * 1000 + 0.5)


def within_box(
    lat1: ColumnOrName,
    lon1: ColumnOrName,
    lat2: ColumnOrName,
    lon2: ColumnOrName,
    box_deg: float,
) -> Column:
    """Return true if both coordinates differ by strictly less than ``box_deg``. Longitudes do not wrap around."""
    lat1, lon1, lat2, lon2 = map(as_column, (lat1, lon1, lat2, lon2))
    return (F.abs(lat1 - lat2) < box_deg) & (F.abs(lon1 - lon2) < box_deg)


def map_cell() -> list[Column]:
    """Return the ``MAP_CELL`` grid indices of a valid position, in hundredths of a degree rounded down."""
    return [
        floor(col(coordinate) * 100).cast("int").alias(name)
        for name, coordinate in zip(MAP_CELL, POSITION)
    ]


def cell_centre(cell_index: ColumnOrName) -> Column:
    """Return the latitude or longitude of a grid cell's centre, in degrees."""
    return (as_column(cell_index) + 0.5) / 100


def unit_vector(
    latitude: ColumnOrName = "latitude", longitude: ColumnOrName = "longitude"
) -> dict[str, Column]:
    """Convert a position to unit-sphere ``x``, ``y`` and ``z``, avoiding edge cases at the poles and antimeridian."""
    lat_rad = radians(latitude)
    lon_rad = radians(longitude)
    return {
        "x": cos(lat_rad) * cos(lon_rad),
        "y": cos(lat_rad) * sin(lon_rad),
        "z": sin(lat_rad),
    }


def z_order(
    latitude: ColumnOrName = "latitude", longitude: ColumnOrName = "longitude"
) -> Column:
    """Return the Z-order (Morton) code at about 15 cm resolution. Close codes usually mean nearby positions."""

    def spread_bits(degrees: Column) -> Column:
        # Parsing binary digits as base 4 inserts a zero between adjacent bits.
        return conv(F.bin(floor((degrees + 180) * (2**28 / 360))), 4, 10).cast("long")

    return spread_bits(as_column(latitude)) * 2 + spread_bits(as_column(longitude))
