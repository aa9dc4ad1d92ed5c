"""Cluster users by behaviour and by location."""

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    count_distinct,
    count_if,
    lit,
    log1p,
    struct,
)

from waypost.functions.geo import POSITION, distance_between, unit_vector
from waypost.models.learning import fit_kmeans_centres
from waypost.operators.events import distinct_activity
from waypost.operators.nearest_city import with_city, with_nearest_city
from waypost.sources import schemas
from waypost.sources.scratch import materialize, materialize_with_count

_ACTIVITY_COLUMNS = ("messages", "reactions", "subscriptions")
_FEATURE_COLUMNS = (*_ACTIVITY_COLUMNS, "travel_count")

# Positions closer than this are treated as identical, e.g. a pole given with two different longitudes.
_DISTANCE_TOLERANCE_KM = 1e-9


def audience_segments(
    events: DataFrame, cities: DataFrame, count: int = 5
) -> DataFrame:
    """Return each user's activity and travel counts and k-means ``segment``, numbered from least to most active.

    Counts are log-transformed so that a few highly active accounts do not each form their own cluster.
    """
    users, user_count = materialize_with_count(
        distinct_activity(with_city(events, cities), "city")
        .groupBy("user_id")
        .agg(
            *(count_if(name).alias(name) for name in _ACTIVITY_COLUMNS),
            count_distinct("city").alias("travel_count"),
        ),
        "behaviour",
    )
    if not user_count:
        return users.withColumn("segment", lit(0))
    features = [log1p(name) for name in _FEATURE_COLUMNS]
    # Many users have identical counts, so fit on distinct feature vectors weighted by frequency.
    distinct_features = materialize(
        users.groupBy(*_FEATURE_COLUMNS)
        .count()
        .sortWithinPartitions(*_FEATURE_COLUMNS),
        "kinds",
    )
    centres = sorted(
        fit_kmeans_centres(
            distinct_features, features, "count", count, attempts=2
        ).tolist(),
        key=sum,
    )
    distances = array(
        *(
            sum(F.pow(value - mean, 2) for value, mean in zip(features, centre))
            for centre in centres
        )
    )
    nearest_index = array_position("distances", array_min("distances")) - 1
    return users.withColumn("distances", distances).select(
        *users.columns, nearest_index.cast("int").alias("segment")
    )


def learned_zones(positions: DataFrame, count: int = 20) -> DataFrame:
    """Cluster positions into advertising zones with spherical k-means and return each zone's centre and user count.

    Returns ``count`` non-empty zones, unless there are fewer distinct positions than that.
    """
    spark = positions.sparkSession
    weighted_points, point_count = materialize_with_count(
        positions.groupBy(*POSITION).count().sortWithinPartitions(*POSITION), "spots"
    )
    if point_count <= count:
        centres = [tuple(row) for row in weighted_points.select(*POSITION).collect()]
    else:
        x, y, z = fit_kmeans_centres(
            weighted_points,
            list(unit_vector().values()),
            "count",
            count,
            distance="cosine",
        ).T
        centres = list(
            zip(
                np.degrees(np.arctan2(z, np.hypot(x, y))).tolist(),
                np.degrees(np.arctan2(y, x)).tolist(),
            )
        )

    # K-means can produce empty clusters. Reseed each one with the point farthest from its nearest centre.
    while True:
        zones = _summarize_clusters(weighted_points, sorted(centres))
        farthest_point = max((zone.worst for zone in zones), default=None)
        if (
            len(zones) == count
            or farthest_point is None
            or farthest_point.km < _DISTANCE_TOLERANCE_KM
        ):
            rows = [
                (zone_no, zone.latitude, zone.longitude, zone.users)
                for zone_no, zone in enumerate(zones, start=1)
            ]
            return spark.createDataFrame(
                rows, "zone_no int, latitude double, longitude double, users bigint"
            )
        centres = [
            (point.latitude, point.longitude) for point in (*zones, farthest_point)
        ]


def _summarize_clusters(
    weighted_points: DataFrame, centres: list[tuple[float, float]]
) -> list[Row]:
    """Return the centre, user count and farthest point of each non-empty cluster, in the order of ``centres``."""
    centre_rows = [
        (f"{index:09d}", *centre, None) for index, centre in enumerate(centres)
    ]
    farthest_point = F.max(
        struct(distance_between("", "nearest.").alias("km"), "latitude", "longitude")
    )
    return (
        with_nearest_city(
            weighted_points,
            weighted_points.sparkSession.createDataFrame(
                centre_rows, schemas.to_ddl(schemas.CITIES)
            ),
        )
        .groupBy("nearest")
        .agg(F.sum("count").alias("users"), farthest_point.alias("worst"))
        .select("nearest.*", "users", "worst")
        .orderBy("city")
        .collect()
    )
