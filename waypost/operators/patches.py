"""Bounding circles for groups of nearby points, so that one distance check can accept or prune a whole group."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, cos, count, radians

from waypost.functions.geo import KM_PER_DEGREE, POSITION
from waypost.operators.grid import CELL, Grid
from waypost.operators.skew import HotKeys
from waypost.sources.scratch import materialize, materialize_with_metric

# Patch edge length as a fraction of the search radius. Smaller patches leave fewer points near the search boundary,
# but there are more patches to compare.
PATCH_RADII = 1 / 6

# Floating-point tolerance that prevents a bounding circle from accepting or pruning a borderline case.
_MARGIN_KM = 1e-6


@dataclass(frozen=True)
class Patches:
    """Small groups of nearby users. ``members`` holds each user with their ``patch``, the group's lowest user id.

    ``circles`` holds each patch's centre, radius (``extent_km``) and user count (``users``). ``reach_km`` is an upper
    bound on ``extent_km``.
    """

    members: DataFrame
    circles: DataFrame
    reach_km: float

    @classmethod
    def of(
        cls, users: DataFrame, radius_km: float, alike_in: Sequence[str]
    ) -> "Patches":
        """Group users by grid cell and the ``alike_in`` columns, for searches within ``radius_km``."""
        # Longitudes 180 and -180 share a cell, so `eastern` is needed to separate them.
        keys = [CELL, "eastern", *alike_in]
        with_cell = (
            Grid(PATCH_RADII * radius_km)
            .place(users)
            .withColumn("eastern", col("longitude") > 0)
        )
        circles = enclosing_circles(
            with_cell,
            keys,
            [F.min("user_id").alias("patch"), count("*").alias("users")],
        )
        circles, max_extent_km = materialize_with_metric(
            circles, "patches", F.max("extent_km")
        )
        members = HotKeys.find(with_cell, CELL).join(
            with_cell, circles.select(*keys, "patch"), keys
        )
        members = materialize(members.drop(CELL, "eastern"), "patch-members")
        return cls(
            members, circles.drop(CELL, "eastern"), (max_extent_km or 0.0) + _MARGIN_KM
        )


def enclosing_circles(
    points: DataFrame, keys: Sequence[str], agg_exprs: Sequence[Column]
) -> DataFrame:
    """Return one row per group with ``agg_exprs`` and a bounding circle: its centre position and ``extent_km``."""
    bbox_exprs = []
    for name in POSITION:
        low, high = F.min(name), F.max(name)
        bbox_exprs += [
            ((low + high) / 2).alias(name),
            ((high - low) / 2).alias(f"half_{name}"),
        ]
    # Upper bound on the distance to any point in the bounding box: along the centre's parallel, then a meridian.
    extent = col("half_longitude") * cos(radians("latitude")) + col("half_latitude")
    circles = (
        points.groupBy(*keys)
        .agg(*agg_exprs, *bbox_exprs)
        .withColumn("extent_km", extent * KM_PER_DEGREE)
    )
    return circles.drop("half_latitude", "half_longitude")


def all_within_radius(extent_km: Column, radius_km: float) -> Column:
    """Check if all points must be within the radius, given ``distance_km`` between centres and the summed extents."""
    return col("distance_km") + extent_km <= radius_km - _MARGIN_KM


def may_be_within_radius(extent_km: Column, radius_km: float) -> Column:
    """Check if any points could be within the radius; see :func:`all_within_radius`."""
    return col("distance_km") - extent_km <= radius_km + _MARGIN_KM
