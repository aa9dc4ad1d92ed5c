"""Greedy maximum-coverage site selection for location-based ads."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, broadcast, col, desc, getbit, lit

from waypost.functions.geo import MAP_CELL, has_position, map_cell
from waypost.operators.skew import HotKeys
from waypost.sources.scratch import materialize, materialize_with_count

# Each candidate cell takes one bit, and the bitmask must fit in a bigint.
CANDIDATE_POOL_SIZE = 62

_SELECTED_SITES_SCHEMA = "pick_no int, cell_lat int, cell_lon int, users bigint, new_users bigint, reached_users bigint"


def select_ad_sites(
    events: DataFrame, max_sites: int = 25, pool_size: int = CANDIDATE_POOL_SIZE
) -> DataFrame:
    """Greedily select up to ``max_sites`` map cells by marginal user gain, breaking ties by lowest coordinates.

    Marginal gains never increase, so the best cell outside the top ``pool_size`` candidates gives an upper bound for
    all non-candidates. Candidates are evaluated using one bitmask per user for as long as the best one beats that
    bound. Only then are the gains of all cells recomputed.
    """
    located_events = events.filter(
        has_position() & ((col("latitude") != 0) | (col("longitude") != 0))
    )
    visits, visit_count = materialize_with_count(
        located_events.select("user_id", *map_cell()).distinct(), "visits"
    )
    hot_keys = HotKeys.find(visits, "user_id", visit_count)
    uncovered, gains = visits, {}
    while len(gains) < max_sites:
        top_cells = (
            uncovered.groupBy(*MAP_CELL)
            .count()
            .orderBy(desc("count"), *MAP_CELL)
            .head(pool_size + 1)
        )
        if not top_cells:
            break
        cell_bits = {
            (row.cell_lat, row.cell_lon): 1 << index
            for index, row in enumerate(top_cells[:pool_size])
        }
        cutoff = min(
            [(-row["count"], row[:2]) for row in top_cells[pool_size:]], default=(0, ())
        )
        candidate_visits = uncovered.join(
            _build_cell_lookup(events, cell_bits, "bit"), MAP_CELL
        )
        masks = materialize(
            candidate_visits.groupBy("user_id").agg(bit_or("bit").alias("mask")),
            "masks",
        )
        mask_counts = materialize(masks.groupBy("mask").count(), "kinds")
        selected_mask = 0
        gain_exprs = [
            F.sum(getbit("mask", lit(index)) * col("count"))
            for index in range(len(cell_bits))
        ]
        while len(gains) < max_sites:
            candidate_gains = (
                mask_counts.filter(col("mask").bitwiseAND(selected_mask) == 0)
                .agg(*gain_exprs)
                .first()
            )
            neg_gain, cell = min(
                (-(new_users or 0), cell)
                for new_users, cell in zip(candidate_gains, cell_bits)
            )
            if (neg_gain, cell) > cutoff:
                break
            gains[cell], selected_mask = -neg_gain, selected_mask | cell_bits[cell]
        uncovered = hot_keys.join(
            uncovered,
            masks.filter(col("mask").bitwiseAND(selected_mask) != 0),
            "user_id",
            "left_anti",
        )

    audiences = (
        visits.join(_build_cell_lookup(events, gains, "gain"), MAP_CELL)
        .groupBy(*MAP_CELL)
        .count()
    )
    user_counts = {row[:2]: row["count"] for row in audiences.collect()}
    cumulative_reach = 0
    selected_sites = []
    for pick_no, (cell, gain) in enumerate(gains.items(), start=1):
        cumulative_reach += gain
        selected_sites.append(
            (pick_no, *cell, user_counts[cell], gain, cumulative_reach)
        )
    return events.sparkSession.createDataFrame(selected_sites, _SELECTED_SITES_SCHEMA)


def _build_cell_lookup(
    df: DataFrame, values: dict[tuple[int, int], int], value_column: str
) -> DataFrame:
    rows = [(*cell, value) for cell, value in values.items()]
    return broadcast(
        df.sparkSession.createDataFrame(
            rows, f"cell_lat int, cell_lon int, {value_column} bigint"
        )
    )
