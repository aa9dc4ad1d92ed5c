"""Exact distance joins: an equi-join on grid cells, followed by an exact distance filter.

The two sides must have disjoint column names and valid positions. ``left`` has ``left_latitude`` and
``left_longitude``, and ``right`` has the same with a ``right_`` prefix. :func:`rename_for_side` applies this naming.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    get,
    lit,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    when,
)

from waypost.functions.geo import (
    HALF_CIRCUMFERENCE_KM,
    distance_between,
    haversine_km,
    z_order,
)
from waypost.operators import limits
from waypost.operators.grid import CELL, Grid, filter_by_bounding_box
from waypost.operators.skew import join_in_blocks
from waypost.sources.scratch import materialize_with_count

# Cell edge length as a multiple of the search radius. Larger cells shuffle fewer rows but produce more candidates
# for the cheap bounding box filter.
CELL_RADII = 4.0


def rename_for_side(df: DataFrame, side: str, keep: Sequence[str] = ()) -> DataFrame:
    """Rename columns for the ``left`` or ``right`` side of a pair: ``user_left``, ``left_latitude`` and so on."""
    unchanged = {name: name for name in keep}
    overrides = {"user_id": f"user_{side}", **unchanged}
    return df.toDF(*(overrides.get(name, f"{side}_{name}") for name in df.columns))


def _filter_within_radius(
    candidates: DataFrame, radius_km: float | Column
) -> DataFrame:
    return (
        filter_by_bounding_box(candidates, "left_", "right_")
        .withColumn("distance_km", distance_between("left_", "right_"))
        .filter(col("distance_km") <= radius_km)
        .drop(CELL)
    )


def radius_join(
    left: DataFrame,
    right: DataFrame,
    radius_km: float,
    on: Sequence[str] = (),
    condition: Column | None = None,
) -> DataFrame:
    """Return pairs within ``radius_km`` that share the ``on`` keys and satisfy ``condition``, with ``distance_km``.

    Each left row is replicated to two or three cells, and skewed cells are split across tasks. ``right`` is read twice.
    """
    if radius_km < 0:
        raise ValueError("radius_km must not be negative")
    grid = Grid(CELL_RADII * radius_km)
    # The cell key goes last: sorting is faster with a selective leading key, and rows in a dense area share a cell.
    candidates = join_in_blocks(
        grid.cover(left, radius_km, "left_"),
        grid.place(right, "right_"),
        [*on, CELL],
        spread_by=right.columns,
    )
    return _filter_within_radius(
        candidates if condition is None else candidates.filter(condition), radius_km
    )


def radius_self_join(
    positions: DataFrame,
    radius_km: float,
    on: Sequence[str] = (),
    flag_col: str | None = None,
) -> DataFrame:
    """Return each pair of users within the radius once per value of ``on``, with the lower user id on the left.

    If ``flag_col`` names a boolean column, search only around flagged users and return only pairs that include one.
    """
    left = rename_for_side(positions, "left", on)
    right = rename_for_side(positions, "right", on)
    in_order = col("user_left") < col("user_right")
    if flag_col is None:
        return radius_join(left, right, radius_km, on, in_order)

    pairs = radius_join(
        left.filter(f"left_{flag_col}"),
        right,
        radius_km,
        on,
        in_order | ~col(f"right_{flag_col}"),
    )
    swaps = [*zip(left.columns, right.columns), *zip(right.columns, left.columns)]
    ordered = {
        name: when(in_order, col(name)).otherwise(col(other))
        for name, other in swaps
        if name != other
    }
    return pairs.withColumns(ordered).drop(f"left_{flag_col}", f"right_{flag_col}")


def circle_join(
    left: DataFrame, right: DataFrame, radius_col: str, edges_km: Sequence[float]
) -> DataFrame:
    """Join circles of any size (``left``, with the radius in kilometres in ``radius_col``) to the points inside them.

    There is one grid level per cell edge length in ``edges_km``, which must be ascending. Each circle uses the finest
    level whose edge is at least half its radius, covering a few dozen cells at most, and each point is indexed at
    every level. If the covering cells fit the broadcast limit, they are broadcast to avoid shuffling the points.
    """
    edges = lit([float(edge) for edge in edges_km])
    grid = Grid(get(edges, col("_level")), col("_level"))
    level = sum(
        ((col(radius_col) > 2 * edge).cast("int") for edge in edges_km[:-1]), lit(0)
    )
    circle_cells, cell_count = materialize_with_count(
        grid.cover(left.withColumn("_level", level), col(radius_col), "left_").drop(
            "_level"
        ),
        "covers",
    )
    all_levels = explode(lit(list(range(len(edges_km)))))
    points = grid.place(right.withColumn("_level", all_levels), "right_").drop("_level")
    if cell_count <= limits.BROADCAST_ROWS.of(left):
        return _filter_within_radius(
            points.join(broadcast(circle_cells), CELL), col(radius_col)
        )
    return _filter_within_radius(
        join_in_blocks(circle_cells, points, [CELL], spread_by=right.columns),
        col(radius_col),
    )


def with_search_radius(points: DataFrame, k: int) -> DataFrame:
    """Add ``radius_km``, an upper bound on the distance to each point's ``k`` nearest neighbours, if they exist.

    Any ``k`` other points give a valid bound. Choosing the closest of the adjacent points on a Z-order curve keeps
    the bound tight in both dense and sparse regions.
    """
    z_order_window = Window.partitionBy("_stretch").orderBy("_curve").rowsBetween(-k, k)
    distances = transform(
        "_beside",
        lambda other: haversine_km(
            "latitude", "longitude", other["latitude"], other["longitude"]
        ),
    )
    return (
        points.withColumn("_curve", z_order())
        .repartitionByRange("_curve")
        .withColumn("_stretch", spark_partition_id())
        .withColumn(
            "_beside",
            collect_list(struct("latitude", "longitude")).over(z_order_window),
        )
        .withColumn(
            "radius_km",
            coalesce(get(sort_array(distances), k), lit(HALF_CIRCUMFERENCE_KM)),
        )
        .drop("_curve", "_stretch", "_beside")
    )
