"""Nearest-neighbour join from positions to cities."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

from waypost.functions.geo import (
    HALF_CIRCUMFERENCE_KM,
    POSITION,
    has_position,
    unit_vector,
)
from waypost.operators.city_lookup import CityLookup, tie_threshold
from waypost.operators.ranking import first_per_group
from waypost.operators.skew import HotKeys
from waypost.operators.spatial import rename_for_side, radius_join
from waypost.sources import schemas
from waypost.sources.scratch import materialize, materialize_with_count

INITIAL_SEARCH_RADIUS_KM = 5.0
SEARCH_GROWTH = 8

# Added to the search radius so that cities tied with the nearest one are not missed at the boundary.
_SEARCH_MARGIN_KM = 1e-6


def with_nearest_city(
    df: DataFrame, cities: DataFrame, keep_unplaced: bool = True
) -> DataFrame:
    """Add ``nearest``, a struct of the nearest city's name, centre and time zone, with no distance limit.

    Ties are broken by ascending city name. If a row has no valid position or no city has a valid centre, the row gets
    a null, or is dropped when ``keep_unplaced`` is false. Uses a broadcast lookup table, falling back to radius joins
    when the city list is too large.
    """
    valid_cities = cities.filter(has_position()).select(*schemas.CITIES)
    df = df if keep_unplaced else df.filter(has_position())
    if lookup := CityLookup.build(valid_cities):
        return lookup.attach(df)
    if valid_cities.isEmpty():
        return df.filter(lit(keep_unplaced)).withColumn(
            "nearest", lit(None).cast(valid_cities.schema)
        )
    return _expanding_radius_search(
        df, valid_cities, "left" if keep_unplaced else "inner"
    )


def with_city(
    events: DataFrame, cities: DataFrame, keep_unplaced: bool = True
) -> DataFrame:
    """Add each event's nearest ``city``. If a ``timezone`` column exists, fill its nulls with the city's time zone."""
    columns = {"city": col("nearest.city")}
    if "timezone" in events.columns:
        columns["timezone"] = coalesce("timezone", "nearest.timezone")
    return (
        with_nearest_city(events, cities, keep_unplaced)
        .withColumns(columns)
        .drop("nearest")
    )


def locate_events(events: DataFrame, cities: DataFrame) -> DataFrame:
    """Apply :func:`with_city`, dropping events that cannot be matched to a city."""
    return with_city(events, cities, keep_unplaced=False)


def _expanding_radius_search(df: DataFrame, cities: DataFrame, how: str) -> DataFrame:
    """Find the nearest city for each distinct position by expanding the search radius until it contains a city."""
    targets = rename_for_side(
        cities.select(*POSITION, struct(*cities.columns).alias("nearest")),
        "right",
        keep=["nearest"],
    )
    pending = materialize(
        df.filter(has_position()).select(*POSITION).distinct(), "unplaced"
    )
    results, radius_km = [], INITIAL_SEARCH_RADIUS_KM
    while True:
        matches = radius_join(
            rename_for_side(pending, "left"), targets, radius_km + _SEARCH_MARGIN_KM
        ).withColumnsRenamed({f"left_{name}": name for name in POSITION})
        results.append(materialize(_nearest_within(matches, radius_km), "placed"))
        pending, pending_count = materialize_with_count(
            pending.join(results[-1], POSITION, "left_anti"), "unplaced"
        )
        if not pending_count or radius_km > HALF_CIRCUMFERENCE_KM:
            break
        radius_km *= SEARCH_GROWTH

    position_hash = xxhash64(*POSITION)
    keyed = df.withColumn("_spot", position_hash)
    nearest = reduce(DataFrame.unionByName, results).withColumn("_spot", position_hash)
    joined = HotKeys.find(keyed, "_spot").join(
        keyed, nearest, ["_spot", *POSITION], how
    )
    return joined.select(*df.columns, "nearest")


def _nearest_within(matches: DataFrame, radius_km: float) -> DataFrame:
    """Return each position's nearest city within the radius, using the lookup table's metric and tie-breaking."""
    components = zip(
        unit_vector("nearest.latitude", "nearest.longitude").values(),
        unit_vector().values(),
    )
    window = Window.partitionBy(*POSITION)
    within_radius = F.min("distance_km").over(window) <= radius_km
    is_nearest = within_radius & (
        col("square") <= tie_threshold(F.min("square").over(window))
    )
    with_squared_distance = matches.withColumn(
        "square", sum(F.pow(city - point, 2) for city, point in components)
    )
    tied = with_squared_distance.withColumn("wins", is_nearest).filter("wins")
    return first_per_group(tied, POSITION, ["nearest.city"]).select(
        *POSITION, "nearest"
    )
