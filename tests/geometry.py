"""NumPy reference implementation of spherical geometry, using formulas independent of the library's."""

import numpy as np


def vectors(points) -> np.ndarray:
    lat, lon = np.radians(np.array(points, dtype=float)).T
    return np.column_stack(
        [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)]
    )


def distances_km(left_points, right_points) -> np.ndarray:
    chords = np.linalg.norm(
        vectors(left_points)[:, None] - vectors(right_points)[None], axis=2
    )
    return 2 * 6371 * np.arcsin(np.minimum(chords / 2, 1))


def random_points_near(
    centres, count: int, spread_km: float, seed: int = 0
) -> list[tuple[float, float]]:
    x, y, z = (
        np.random.default_rng(seed)
        .normal(np.repeat(vectors(centres), count, axis=0), spread_km / 6371)
        .T
    )
    return list(
        zip(
            np.degrees(np.arctan2(z, np.hypot(x, y))).tolist(),
            np.degrees(np.arctan2(y, x)).tolist(),
        )
    )
