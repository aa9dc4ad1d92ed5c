"""A spatial index that maps each grid cell to a small set of nearest-city candidates.

Finding an event's city takes a hash lookup and a few comparisons instead of a full scan of the city list.
The index is built from the city list alone, and only if the list is within a size limit.

Cells with too many candidates are recursively subdivided; the leaf cells are stored in ``patches``. A position is
encoded as one integer (``_place``): whole steps north of latitude -90 in the high bits, and east of longitude -180 in
the low bits. A cell's id is its encoded south-west corner, so masking an encoded position gives its cell at any level.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, expr, get, least, lit, sqrt, when

from waypost.functions.geo import has_position, unit_vector
from waypost.operators import limits

STEPS_PER_DEGREE = 512
ROW_STRIDE = 2**18
SPLIT_FACTOR = 4

# Each candidate adds to the generated code, and the JVM does not compile methods above a size limit.
MAX_CANDIDATES = 8

# Unit-sphere distances that differ by less than this (about ten nanometres on Earth) are treated as a tie.
_TIE_TOLERANCE = 2e-15


@dataclass(frozen=True)
class CityLookup:
    """Each leaf cell's candidate cities, sorted by name, and the ids of subdivided cells, keyed by size in steps."""

    patches: DataFrame
    cut_squares: dict[int, list[int]]

    @classmethod
    def build(cls, cities: DataFrame) -> "CityLookup | None":
        """Build the index from cities with valid centres. Return None if the list is empty, too large or too dense."""
        max_cities = limits.LOOKUP_CITIES.of(cities)
        city_rows = cities.limit(max_cities + 1).collect()
        if not 0 < len(city_rows) <= max_cities:
            return None
        # Deduplicate cities by centre, keeping the first by name because it always wins the tie-break.
        city_by_centre: dict[tuple, Row] = {}
        for row in sorted(city_rows, key=lambda row: row.city):
            city_by_centre.setdefault((row.latitude, row.longitude), row)
        city_rows = list(city_by_centre.values())
        city_vectors = _unit_vectors(
            *np.array([(row.latitude, row.longitude) for row in city_rows]).T
        )

        max_leaf_cells = limits.BROADCAST_ROWS.of(cities) // MAX_CANDIDATES
        leaf_cells = {}
        split_cells = {}
        stack = [(0, ROW_STRIDE, np.arange(len(city_rows)))]
        while stack:
            cell_id, cell_size, parent_candidates = stack.pop()
            if cell_size == 1 or len(leaf_cells) + SPLIT_FACTOR**2 > max_leaf_cells:
                return None
            split_cells.setdefault(cell_size, []).append(cell_id)
            for child_id, candidate_mask in zip(
                *_subdivide_cell(cell_id, cell_size, city_vectors[parent_candidates])
            ):
                if (
                    len(candidates := parent_candidates[candidate_mask])
                    > MAX_CANDIDATES
                ):
                    stack.append((child_id, cell_size // SPLIT_FACTOR, candidates))
                else:
                    leaf_cells[child_id] = candidates.tolist()
        return cls(
            cities.sparkSession.createDataFrame(
                _build_lookup_table(leaf_cells, city_vectors, city_rows)
            ),
            split_cells,
        )

    def attach(self, df: DataFrame) -> DataFrame:
        """Add the nearest city's row as a ``nearest`` struct (null for invalid positions), without a shuffle.

        Candidates are stored in separate columns because array lambdas are interpreted rather than code-generated.
        Coordinates are clamped to make every intermediate expression non-nullable, which halves the generated code.
        """
        vector = {
            f"_{axis}": coalesce(value, lit(0.0))
            for axis, value in unit_vector("_lat", "_lon").items()
        }
        encoded_position = f"floor((_lat + 90) * {STEPS_PER_DEGREE}) * {ROW_STRIDE} + floor((_lon + 180) * {STEPS_PER_DEGREE})"
        with_candidates = (
            df.withColumns(
                {"_lat": _clamp("latitude", 90), "_lon": _clamp("longitude", 180)}
            )
            .withColumns({**vector, "_place": expr(f"coalesce({encoded_position}, 0)")})
            .withColumn("_corner", expr(self._patch_of_place()))
            .join(broadcast(self.patches), "_corner")
        )

        squared_distances = {
            f"_square{slot}": _squared_chord(slot) for slot in range(MAX_CANDIDATES)
        }
        when_clauses = " ".join(
            f"WHEN {distance_col} <= _tied THEN {slot}"
            for slot, distance_col in enumerate(squared_distances)
        )
        return (
            with_candidates.withColumns(squared_distances)
            .withColumn("_tied", tie_threshold(least(*squared_distances)))
            # The generator blocks predicate pushdown, so filters on the city do not duplicate the expressions above.
            .withColumn(
                "_slot", expr(f"explode(array(CASE {when_clauses} ELSE 0 END))")
            )
            .select(
                *df.columns,
                when(has_position(), get("_cities", "_slot")).alias("nearest"),
            )
        )

    def _patch_of_place(self) -> str:
        """Build SQL for a position's leaf cell id. The leaf is a child of the smallest enclosing subdivided cell."""

        def build_cell_id_sql(cell_size: int) -> str:
            return f"(_place & {(ROW_STRIDE - cell_size) * (ROW_STRIDE + 1)}L)"

        when_clauses = " ".join(
            f"WHEN {build_cell_id_sql(cell_size)} IN ({', '.join(f'{cell_id}L' for cell_id in cell_ids)}) THEN {build_cell_id_sql(cell_size // SPLIT_FACTOR)}"
            for cell_size, cell_ids in sorted(self.cut_squares.items())
        )
        return f"CASE {when_clauses} ELSE 0 END"


def tie_threshold(min_squared_distance: Column) -> Column:
    """Return the largest squared chord distance that counts as a tie with the minimum."""
    return F.pow(sqrt(min_squared_distance) + _TIE_TOLERANCE, 2)


def _clamp(coordinate: str, limit: int) -> Column:
    return expr(f"least(greatest({coordinate}, -{limit}), {limit})")


def _squared_chord(slot: int) -> Column:
    """Return the squared Euclidean distance between the unit vectors of the row and the candidate in ``slot``."""
    return expr(
        " + ".join(
            f"(_{axis}{slot} - _{axis}) * (_{axis}{slot} - _{axis})" for axis in "xyz"
        )
    )


def _unit_vectors(latitude: np.ndarray, longitude: np.ndarray) -> np.ndarray:
    lat_rad = np.radians(latitude)
    lon_rad = np.radians(longitude)
    return np.column_stack(
        [
            np.cos(lat_rad) * np.cos(lon_rad),
            np.cos(lat_rad) * np.sin(lon_rad),
            np.sin(lat_rad),
        ]
    )


def _subdivide_cell(
    cell_id: int, cell_size: int, city_vectors: np.ndarray
) -> tuple[list[int], np.ndarray]:
    """Return the ids of a cell's in-bounds children and a mask of nearest-city candidates for each child.

    A city is pruned if the city nearest to the child's centre is closer at every point in the child. Moving a point by
    ``d`` changes the gap between two cities' cosine similarities by at most ``d`` times the distance between them.
    """
    child_size = cell_size // SPLIT_FACTOR
    lat_steps, lon_steps = np.array(divmod(cell_id, ROW_STRIDE))[
        :, None
    ] + child_size * np.array(np.divmod(np.arange(SPLIT_FACTOR**2), SPLIT_FACTOR))
    in_bounds = (lat_steps <= 180 * STEPS_PER_DEGREE) & (
        lon_steps <= 360 * STEPS_PER_DEGREE
    )
    lat_steps = lat_steps[in_bounds]
    lon_steps = lon_steps[in_bounds]

    centres = _unit_vectors(
        (lat_steps + child_size / 2) / STEPS_PER_DEGREE - 90,
        (lon_steps + child_size / 2) / STEPS_PER_DEGREE - 180,
    )
    similarity = centres @ city_vectors.T
    similarity_gap = similarity.max(axis=1, keepdims=True) - similarity
    city_distances = np.linalg.norm(
        city_vectors[similarity.argmax(axis=1), None] - city_vectors, axis=2
    )
    half_diagonal = np.radians(child_size / STEPS_PER_DEGREE) / np.sqrt(2)
    return (
        lat_steps * ROW_STRIDE + lon_steps
    ).tolist(), similarity_gap <= half_diagonal * city_distances + 1e-14


def _build_lookup_table(
    leaf_cells: dict[int, list[int]], city_vectors: np.ndarray, cities: list[Row]
) -> pa.Table:
    """Build one row per leaf cell. Unused coordinate slots are padded with the first candidate; slot 0 wins ties."""
    city_type = pa.struct(
        {
            "city": pa.string(),
            "latitude": pa.float64(),
            "longitude": pa.float64(),
            "timezone": pa.string(),
        }
    )
    candidates = pa.array(leaf_cells.values())
    records = pa.array([row.asDict() for row in cities], city_type).take(
        candidates.values
    )
    columns = {
        "_corner": pa.array(leaf_cells, pa.int64()),
        "_cities": pa.ListArray.from_arrays(candidates.offsets, records),
    }
    padded_indices = np.array(
        [
            indices + indices[:1] * (MAX_CANDIDATES - len(indices))
            for indices in leaf_cells.values()
        ]
    )
    for slot, indices in enumerate(padded_indices.T):
        columns |= {
            f"_{axis}{slot}": pa.array(values)
            for axis, values in zip("xyz", city_vectors[indices].T)
        }
    return pa.table(
        columns,
        schema=pa.schema(
            pa.field(name, values.type, nullable=False)
            for name, values in columns.items()
        ),
    )
