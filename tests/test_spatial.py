"""Tests for spatial joins and clustering against brute-force results, including the poles and the antimeridian."""

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import get, lit

from tests.geometry import distances_km, random_points_near
from tests.rows import make_cities_df, event, make_events_df, make_positions_df, values
from waypost.functions.geo import KM_PER_DEGREE
from waypost.locating.boxes import box_join, nearest_city_in_box
from waypost.operators import limits
from waypost.operators.city_lookup import CityLookup
from waypost.operators.nearest_city import locate_events, with_city
from waypost.operators.spatial import rename_for_side, circle_join
from waypost.social.crowds import position_clusters
from waypost.social.positions import nearby_pairs, nearest_users
from waypost.zones.sites import select_ad_sites

EDGE_CASE_POSITIONS = [
    (0, 0),
    (90, 0),
    (-90, 77),
    (89.99, 10),
    (-16, 180),
    (65, -180),
    (-33.9, 151.2),
]


@settings(
    max_examples=8,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(magnitude=st.floats(-2, 4.4), seed=st.integers(0, 1000))
def test_nearby_pairs_at_any_radius(spark, magnitude, seed):
    radius_km = 10**magnitude
    points = (
        random_points_near(EDGE_CASE_POSITIONS, 25, radius_km, seed)
        + EDGE_CASE_POSITIONS * 2
    )
    expected = np.argwhere(np.triu(distances_km(points, points) <= radius_km, 1))
    actual = nearby_pairs(make_positions_df(spark, points), radius_km)
    assert values(actual, "user_left", "user_right") == [
        tuple(pair) for pair in expected
    ]


@pytest.mark.usefixtures("tight_limits")
@pytest.mark.parametrize("broadcast_rows", [1_000_000, 0])
def test_circle_join_with_mixed_radii(spark, configure, broadcast_rows):
    configure(limits.BROADCAST_ROWS.setting, broadcast_rows)
    centres = random_points_near(EDGE_CASE_POSITIONS, 6, 3)
    points = random_points_near(EDGE_CASE_POSITIONS, 20, 5, 1) + random_points_near(
        [(0, 0)], 99, 9999
    )
    radii = [0.5, 3.0, 9.0, 150.0, 2500.0, 25_000.0]
    circles = make_positions_df(spark, centres).withColumn(
        "km", get(lit(radii), (F.col("user_id") % 6).cast("int"))
    )
    actual = circle_join(
        rename_for_side(circles, "left"),
        rename_for_side(make_positions_df(spark, points), "right"),
        "left_km",
        (4, 64, 1024),
    )
    expected = np.argwhere(
        distances_km(centres, points) <= np.resize(radii, len(centres))[:, None]
    )
    assert values(actual, "user_left", "user_right") == [
        tuple(pair) for pair in expected
    ]


@pytest.mark.parametrize("longest_list", [5_000, 10], ids=["lookup", "search"])
def test_nearest_city(spark, configure, longest_list):
    configure(limits.LOOKUP_CITIES.setting, longest_list)
    centres = random_points_near(EDGE_CASE_POSITIONS, 20, 300) + random_points_near(
        [(-33.9, 151.2)], 30, 4
    )
    points = random_points_near(EDGE_CASE_POSITIONS, 200, 500, 1) + random_points_near(
        [(-33.9, 151.2)], 500, 6, 2
    )
    points += random_points_near([(0, 0)], 500, 30_000) + [
        *EDGE_CASE_POSITIONS,
        (90, 180),
        (-90, -180),
    ]
    cities = make_cities_df(
        spark, {f"{i:03d}": centre for i, centre in enumerate(centres)}
    )
    assert (CityLookup.build(cities) is None) == (longest_list < len(centres))
    expected = [
        (user, f"{city:03d}")
        for user, city in enumerate(distances_km(points, centres).argmin(axis=1))
    ]
    assert (
        values(with_city(make_positions_df(spark, points), cities), "user_id", "city")
        == expected
    )


def test_lookup_is_not_built_with_too_many_equidistant_cities(spark):
    polar_cities = {f"{i:02d}": (80, i * 15 - 180) for i in range(24)}
    assert CityLookup.build(make_cities_df(spark, polar_cities)) is None


@pytest.mark.parametrize("longest_list", [1000, 0], ids=["lookup", "search"])
def test_decimal_midpoints_are_ties(spark, configure, longest_list):
    configure(limits.LOOKUP_CITIES.setting, longest_list)
    midpoints = [
        (round(-33.1 + 1.3 * n, 1), round(151.2 - 23.7 * (n % 12), 1))
        for n in range(72)
    ]
    centres = {}
    for i, (lat, lon) in enumerate(midpoints):
        offset = -0.1 if i % 2 else 0.1
        centres |= {
            f"{i}A": (lat, round(lon + offset, 1)),
            f"{i}B": (lat, round(lon - offset, 1)),
        }
    cities = make_cities_df(spark, centres)
    assert (CityLookup.build(cities) is None) == (longest_list == 0)
    actual = values(
        with_city(make_positions_df(spark, midpoints), cities), "user_id", "city"
    )
    assert actual == [(i, f"{i}A") for i in range(len(midpoints))]


@pytest.mark.parametrize("longest_list", [1000, 0], ids=["lookup", "search"])
def test_nearest_city_breaks_ties_by_code_point(spark, configure, longest_list):
    configure(limits.LOOKUP_CITIES.setting, longest_list)
    cities = make_cities_df(
        spark, {"b": (-30, 149.5), "Z": (-30, 150.5), "é": (10, 10), "z": (10, 10)}
    )
    assert values(
        with_city(make_positions_df(spark, [(-30, 150), (11, 11)]), cities), "city"
    ) == [("Z",), ("z",)]


def test_no_events_are_located_without_valid_cities(spark):
    events = make_events_df(spark, [event(1, at="A"), event(2)])
    cities = make_cities_df(spark, {"Off the map": (91, 0)})
    assert values(with_city(events, cities), "user_id", "city") == [
        (1, None),
        (2, None),
    ]
    assert locate_events(events, cities).isEmpty()


def test_bounding_boxes_can_overlap_and_exclude_boundary(spark):
    events = make_events_df(
        spark, [event(1, at=(0, 0)), event(2, at=(0.01, 0)), event(3)]
    )
    cities = make_cities_df(spark, {"B": (0, -0.005), "A": (0, 0.005)})
    assert values(box_join(events, cities), "user_id", "city") == [
        (1, "A"),
        (1, "B"),
        (2, None),
        (3, None),
    ]
    assert values(nearest_city_in_box(events, cities), "user_id", "act_city") == [
        (1, "A"),
        (2, None),
        (3, None),
    ]


@pytest.mark.parametrize(
    "points",
    [
        random_points_near(EDGE_CASE_POSITIONS, 30, 2)
        + random_points_near([(5, 5)], 40, 0.002)
        + [(-33.9, 151.2)] * 20
        + [(40, -100)],
        [(10, 10), (-50, -120), (10, 10)],
    ],
    ids=["crowds and loners", "too few users"],
)
def test_nearest_users(spark, points):
    distances_m = np.floor(distances_km(points, points) * 1000 + 0.5).astype(int)
    expected = [
        (user, other, rank, row[other])
        for user, row in enumerate(distances_m)
        for rank, other in enumerate(
            [other for other in np.argsort(row, kind="stable") if other != user][:5],
            start=1,
        )
    ]
    assert values(nearest_users(make_positions_df(spark, points))) == sorted(expected)


def brute_force_clusters(points) -> list[tuple]:
    adjacency = distances_km(points, points) <= 1
    is_core = adjacency.sum(axis=1) >= 5
    labels = np.where(is_core, np.arange(len(points)), len(points))
    while (
        labels
        != (
            min_labels := np.where(adjacency & is_core, labels, len(points)).min(axis=1)
        )
    ).any():
        labels = min_labels
    return [
        (user, is_core[user], label if label < len(points) else None)
        for user, label in enumerate(labels)
    ]


@pytest.mark.usefixtures("tight_limits")
def test_position_clusters(spark):
    # Dense groups about one radius apart yield many grid cell pairs whose extreme points cannot decide connectivity.
    centres = [
        (40 + 0.86 * step / KM_PER_DEGREE, 7 + 1.12 * step / KM_PER_DEGREE)
        for step in range(60)
    ]
    points = (
        random_points_near(centres, 20, 0.06)
        + random_points_near(EDGE_CASE_POSITIONS, 40, 1.6)
        + [(3, 3)] * 5
        + [(4, 4)] * 4
    )
    assert values(
        position_clusters(make_positions_df(spark, points))
    ) == brute_force_clusters(points)


@pytest.mark.parametrize("count, contenders", [(8, 3), (25, 62)])
def test_ad_sites_match_naive_greedy_selection(spark, count, contenders):
    visits = (
        np.random.default_rng(1).integers((0, -2, -2), (40, 3, 2), (130, 3)).tolist()
    )
    audiences = {
        (row, col): {user for user, *cell in visits if cell == [row, col]}
        for _, row, col in visits
    }
    covered_users, expected = set(), []
    for rank in range(1, count + 1):
        neg_gain, cell = min(
            (-len(users - covered_users), cell) for cell, users in audiences.items()
        )
        covered_users |= audiences[cell]
        expected += (
            [(rank, *cell, len(audiences[cell]), -neg_gain, len(covered_users))]
            if neg_gain
            else []
        )
    records = [
        event(user, at=((row + 0.5) / 100, (col + 0.5) / 100))
        for user, row, col in visits
    ]
    events = make_events_df(spark, [*records, event(98, at=(0, 0)), event(99)])
    assert values(select_ad_sites(events, count, contenders)) == expected
