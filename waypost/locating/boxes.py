"""Match events to a small bounding box around each city centre, the strict definition of downtown.

Coordinates are compared as plain numbers, with no range check and no wrap-around. The range join is rewritten as an
equi-join by bucketing both sides into grid cells ``4 * box_deg`` wide. A city's box overlaps at most four cells.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    explode_outer,
    floor,
    size,
    struct,
    transform,
    xxhash64,
)

from waypost.functions.geo import haversine_km, within_box
from waypost.functions.keys import surrogate_key
from waypost.operators.events import distinct_events
from waypost.operators.nearest_city import with_nearest_city
from waypost.operators.skew import join_lookup

# Half-width of the bounding box in degrees on each axis, about one kilometre.
BOX_DEG = 0.01


def _in_box(centre: Column, box_deg: float) -> Column:
    return within_box(
        "latitude", "longitude", centre["latitude"], centre["longitude"], box_deg
    )


def _with_centres(events: DataFrame, cities: DataFrame, box_deg: float) -> DataFrame:
    """Add ``centres``, the cities whose bounding box contains the event (empty or null if there are none)."""

    def grid_index(coordinate: str, box_offset: float = 0) -> Column:
        return floor((col(coordinate) + box_offset * box_deg) / (4 * box_deg))

    def explode_grid_indices(coordinate: str) -> Column:
        return explode(
            array_distinct(
                array(grid_index(coordinate, -1.5), grid_index(coordinate, 1.5))
            )
        )

    centres_by_cell = (
        cities.withColumn("row", explode_grid_indices("latitude"))
        .withColumn("column", explode_grid_indices("longitude"))
        .groupBy(xxhash64("row", "column").alias("square"))
        .agg(
            collect_list(struct("city", "latitude", "longitude", "timezone")).alias(
                "centres"
            )
        )
    )
    bucketed_events = events.withColumn(
        "square", xxhash64(grid_index("latitude"), grid_index("longitude"))
    )
    matching_centres = F.filter("centres", lambda centre: _in_box(centre, box_deg))
    return join_lookup(bucketed_events, centres_by_cell, "square", "left").withColumn(
        "centres", matching_centres
    )


def box_join(
    events: DataFrame, cities: DataFrame, box_deg: float = BOX_DEG
) -> DataFrame:
    """Return one row per event and city whose bounding box contains it. Unmatched events get a null city."""
    points = distinct_events(events, "user_id", "latitude", "longitude")
    return in_every_box(points, cities, box_deg).select("event_id", "user_id", "city")


def nearest_city_in_box(
    events: DataFrame, cities: DataFrame, box_deg: float = BOX_DEG
) -> DataFrame:
    """Return every row, including duplicates, with a surrogate key and the nearest city whose box contains it.

    The city is selected from a per-row array, so no group-by on events is needed.
    """
    keyed_events = events.select(
        surrogate_key().alias("event_key"),
        "event_id",
        "user_id",
        "latitude",
        "longitude",
    )
    return (
        _with_centres(keyed_events, cities, box_deg)
        .withColumn("closest", _closest_centre())
        .selectExpr(
            "event_key",
            "event_id",
            "user_id",
            "closest.city AS act_city",
            "closest.distance_km",
        )
    )


def in_every_box(
    events: DataFrame, cities: DataFrame, box_deg: float = BOX_DEG
) -> DataFrame:
    """Explode each row into one per ``city`` whose box contains it. Unmatched rows are kept with a null city."""
    return _with_centres(events, cities, box_deg).select(
        *events.columns, explode_outer("centres.city").alias("city")
    )


def in_closest_box(
    events: DataFrame, cities: DataFrame, box_deg: float = BOX_DEG
) -> DataFrame:
    """Keep rows inside any box, add the nearest matching ``city`` and fill a null ``timezone`` from that city."""
    matched = (
        _with_centres(events, cities, box_deg)
        .filter(size("centres") > 0)
        .withColumn("closest", _closest_centre())
    )
    with_timezone = matched.withColumn(
        "timezone", coalesce("timezone", "closest.timezone")
    )
    return with_timezone.select(*events.columns, "closest.city")


def _closest_centre() -> Column:
    def to_distance_struct(centre: Column) -> Column:
        distance = haversine_km(
            "latitude", "longitude", centre["latitude"], centre["longitude"]
        )
        return struct(
            distance.alias("distance_km"),
            *(centre[name].alias(name) for name in ("city", "timezone"))
        )

    return array_min(transform("centres", to_distance_struct))


def box_coverage(
    events: DataFrame, cities: DataFrame, box_deg: float = BOX_DEG
) -> DataFrame:
    """Count the events nearest to each city and how many of them also fall inside its bounding box."""
    return (
        with_nearest_city(
            distinct_events(events, "latitude", "longitude"),
            cities,
            keep_unplaced=False,
        )
        .select("nearest.city", _in_box(col("nearest"), box_deg).alias("in_box"))
        .groupBy("city")
        .agg(count("*").alias("events"), count_if("in_box").alias("events_in_box"))
    )
