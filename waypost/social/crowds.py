"""Grid-based DBSCAN clustering of user positions that avoids enumerating neighbour pairs in dense areas.

Space is divided into cubes small enough that all users in a cube are neighbours. A dense cube (``full``) has enough
users to make them all core users, and collapses to a single node of the cluster graph, identified by its lowest user
id. Only the few users in each sparse cube become individual nodes and need a neighbour search.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    exists,
    floor,
    greatest,
    isnotnull,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from waypost.functions.geo import (
    EARTH_RADIUS_KM,
    POSITION,
    distance_between,
    haversine_km,
    unit_vector,
)
from waypost.functions.keys import PAIR
from waypost.operators.graph import connected_components
from waypost.operators.skew import HotKeys, join_in_blocks
from waypost.operators.spatial import rename_for_side, radius_join, radius_self_join
from waypost.social.positions import NEARBY_KM
from waypost.sources.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metric,
)

_AXES = ("x", "y", "z")

# Relative tolerance, so floating-point error cannot make the cube and bounding-box checks misjudge boundary cases.
_MARGIN = 1e-6


def position_clusters(
    positions: DataFrame, radius_km: float = NEARBY_KM, min_neighbours: int = 4
) -> DataFrame:
    """Return each user's cluster and whether at least ``min_neighbours`` others are within the radius (``is_core``).

    A cluster is a connected component of neighbouring core users, identified by its lowest core user id. A non-core
    user gets the lowest cluster id among their core neighbours, or null if they have none.
    """
    if radius_km <= 0:
        raise ValueError("radius_km must be positive")
    users, user_count = _with_nodes(positions, radius_km, min_neighbours)
    points = users.groupBy("node", "full", *POSITION, *_AXES).agg(
        count("*").alias("users")
    )
    neighbours = _sparse_user_neighbours(
        users.filter(~col("full")), points, radius_km, min_neighbours
    )

    non_core = neighbours.filter(~col("is_core"))
    core_edges = (
        neighbours.filter("is_core")
        .join(non_core.selectExpr("left_node AS right_node"), "right_node", "left_anti")
        .select("left_node", "right_node")
        .union(_dense_cube_edges(points.filter("full"), radius_km))
    )
    clusters = connected_components(core_edges)
    core_labels = materialize(
        clusters.selectExpr("node", "true AS is_core", "component AS cluster_id"),
        "cores",
    )
    non_core_labels = (
        non_core.join(
            core_labels.selectExpr("node AS right_node", "cluster_id"),
            "right_node",
            "left",
        )
        .groupBy(col("left_node").alias("node"), "is_core")
        .agg(F.min("cluster_id").alias("cluster_id"))
    )
    labelled = HotKeys.find(users, "node", user_count).join(
        users, core_labels.unionByName(non_core_labels), "node"
    )
    return labelled.select("user_id", "is_core", "cluster_id")


def _chord_length(arc_km: float) -> float:
    """Convert a great-circle distance on Earth to a chord length on the unit sphere."""
    return 2 * math.sin(min(arc_km / EARTH_RADIUS_KM, math.pi) / 2)


def _with_nodes(
    positions: DataFrame, radius_km: float, min_neighbours: int
) -> tuple[DataFrame, int]:
    """Return the users with their unit vector, ``node`` and dense-cube flag (``full``), plus the user count."""
    cube_size = _chord_length(radius_km) / math.sqrt(3) * (1 - _MARGIN)
    cube_key = concat_ws(" ", *(floor(col(axis) / cube_size) for axis in _AXES))
    bucketed = (
        positions.select("user_id", *POSITION)
        .withColumns(unit_vector())
        .withColumn("cube", cube_key)
    )
    users, user_count = materialize_with_count(bucketed, "positions")

    cube_nodes = users.groupBy("cube").agg(
        when(count("*") > min_neighbours, F.min("user_id")).alias("anchor")
    )
    nodes = (
        HotKeys.find(users, "cube", user_count)
        .join(users, cube_nodes, "cube")
        .withColumns(
            {"node": coalesce("anchor", "user_id"), "full": isnotnull("anchor")}
        )
        .drop("cube", "anchor")
    )
    return materialize(nodes, "nodes"), user_count


def _sparse_user_neighbours(
    sparse_users: DataFrame, points: DataFrame, radius_km: float, min_neighbours: int
) -> DataFrame:
    """Pair each sparse-cube user (``left_node``) with every nearby node, including their own, and add ``is_core``.

    The number of nodes within a user's radius is bounded, so window partitions stay small even next to a dense area.
    """
    left = rename_for_side(sparse_users.select("node", *POSITION), "left")
    right = rename_for_side(points.select("node", "users", *POSITION), "right")
    return materialize(
        radius_join(left, right, radius_km)
        .groupBy("left_node", "right_node")
        .agg(F.sum("right_users").alias("users"))
        .withColumn(
            "is_core",
            F.sum("users").over(Window.partitionBy("left_node")) > min_neighbours,
        ),
        "surroundings",
    )


def _dense_cube_edges(points: DataFrame, radius_km: float) -> DataFrame:
    """Return a self-loop for each dense cube and an edge between any two that contain neighbouring users.

    Each cube's extreme points (``rim``) confirm most edges, and bounding boxes prune most of the remaining pairs.
    """
    extreme_points = array(
        *(
            agg_fn(struct(*POSITION), axis)
            for axis in _AXES
            for agg_fn in (min_by, max_by)
        )
    )
    cubes = points.groupBy(col("node").alias("user_id")).agg(
        array(*map(F.min, _AXES)).alias("low"),
        array(*map(F.max, _AXES)).alias("high"),
        extreme_points.alias("rim"),
    )
    cubes = materialize(
        cubes.withColumns({name: col("rim")[0][name] for name in POSITION}), "cubes"
    )

    def is_near_any_right_extreme(left: Column) -> Column:
        def is_near(right: Column) -> Column:
            return (
                haversine_km(
                    left["latitude"],
                    left["longitude"],
                    right["latitude"],
                    right["longitude"],
                )
                <= radius_km
            )

        return exists("right_rim", is_near)

    cube_pairs, unverified_count = materialize_with_metric(
        radius_self_join(cubes, 3 * radius_km)
        .filter(_box_within("left", col("right_low"), col("right_high"), radius_km))
        .withColumn("proven", exists("left_rim", is_near_any_right_extreme))
        .select(*PAIR, "proven", "left_low", "left_high", "right_low", "right_high"),
        "adjacent-cubes",
        count_if(~col("proven")),
    )
    edges = cubes.select("user_id", "user_id").union(
        cube_pairs.filter("proven").select(*PAIR)
    )
    return (
        edges.union(
            _verify_cube_pairs(cube_pairs.filter(~col("proven")), points, radius_km)
        )
        if unverified_count
        else edges
    )


def _verify_cube_pairs(
    cube_pairs: DataFrame, points: DataFrame, radius_km: float
) -> DataFrame:
    """Return the cube pairs with neighbouring users, comparing only points near the other cube's bounding box."""

    def points_near_box(side: str, other_side: str) -> DataFrame:
        point = array(*(f"{side}_{axis}" for axis in _AXES))
        return (
            cube_pairs.join(
                rename_for_side(points.withColumnRenamed("node", "user_id"), side),
                f"user_{side}",
            )
            .filter(_box_within(other_side, point, point, radius_km))
            .select(*PAIR, f"{side}_latitude", f"{side}_longitude")
        )

    left = points_near_box("left", "right")
    right = points_near_box("right", "left")
    point_pairs = join_in_blocks(left, right, PAIR, spread_by=right.columns)
    return (
        point_pairs.filter(distance_between("left_", "right_") <= radius_km)
        .select(*PAIR)
        .distinct()
    )


def _box_within(side: str, low: Column, high: Column, radius_km: float) -> Column:
    """Check whether the bounding box on ``side`` is within the radius of the box with corners ``low`` and ``high``."""
    side_low = col(f"{side}_low")
    side_high = col(f"{side}_high")
    gaps = [
        greatest(side_low[axis] - high[axis], low[axis] - side_high[axis], lit(0.0))
        for axis in range(3)
    ]
    return (
        sum(F.pow(gap, 2) for gap in gaps)
        <= (_chord_length(radius_km) * (1 + _MARGIN)) ** 2
    )
