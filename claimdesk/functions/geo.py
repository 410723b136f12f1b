"""Great-circle distances and a spatial grid index for proximity searches."""

from itertools import product

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import atan2, cos, floor, get, lit, radians, sin, size, sqrt

from claimdesk.functions.numbers import as_column, is_finite

EARTH_RADIUS_KM = 6371.0

# A cell id packs three axis indices as digits in this base, so adding an offset gives a neighbour's id.
_CELL_BASE = 2**16
MIN_CELL_KM = 0.2


def is_valid_position(position: Column | str) -> Column:
    """Return whether an array holds exactly two finite numbers: latitude and longitude in degrees."""
    return (
        (size(position) == 2)
        & is_finite(get(position, 0))
        & is_finite(get(position, 1))
    )


def distance_km(a: Column | str, b: Column | str) -> Column:
    """Return the great-circle (haversine) distance between two positions, or null if either is null."""
    (lat_a, lon_a), (lat_b, lon_b) = _to_radians(a), _to_radians(b)
    haversine = (
        sin((lat_b - lat_a) / 2) ** 2
        + cos(lat_a) * cos(lat_b) * sin((lon_b - lon_a) / 2) ** 2
    )
    return (
        2 * EARTH_RADIUS_KM * atan2(sqrt(F.abs(haversine)), sqrt(F.abs(1 - haversine)))
    )


def grid_cell(position: Column | str, cell_size_km: Column | float) -> Column:
    """Return the id of the cubic cell that contains a position, in a 3D Cartesian grid.

    Unlike a latitude/longitude grid, this needs no special handling at the poles or the antimeridian. A chord
    is never longer than its arc, so positions within ``cell_size_km`` of each other always fall in
    the same or adjacent cells. The cell size must be at least ``MIN_CELL_KM``.
    """
    lat, lon = _to_radians(position)
    cell_id = lit(0)
    for coordinate in (cos(lat) * cos(lon), cos(lat) * sin(lon), sin(lat)):
        cell_id = cell_id * _CELL_BASE + floor(
            (coordinate + 1) * EARTH_RADIUS_KM / cell_size_km
        )
    return cell_id


def get_neighbour_cell_offsets(radius: int) -> list[int]:
    """Return the id offsets of all cells within ``radius`` cells on every axis, including the cell itself."""
    axis_offsets = product(range(-radius, radius + 1), repeat=3)
    return [(x * _CELL_BASE + y) * _CELL_BASE + z for x, y, z in axis_offsets]


def _to_radians(position: Column | str) -> tuple[Column, Column]:
    position = as_column(position)
    return radians(get(position, 0)), radians(get(position, 1))
