"""Geohash cells and distances.

A geohash alternately bisects the longitude and latitude ranges. Thirty bisections of an axis reduce to one division,
so each point is quantised to two 30-bit grid indices. Cells and shared prefixes are derived from their bits.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    ceil,
    coalesce,
    col,
    concat,
    cos,
    get,
    greatest,
    least,
    lit,
    log2,
    radians,
    shiftright,
    sin,
    sqrt,
    substring,
    when,
)

EARTH_RADIUS_KM = 6371.0
MILLIMETRE_KM = 1e-6
CELL_GEOHASH_LENGTH = 4
MAX_GEOHASH_LENGTH = 12
AXIS_BITS = 30

# Geohash base32 alphabet: each character encodes five bits.
GEOHASH_ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"

# Approximate distance in km between two points whose geohashes share 0, 1, ... 9, and 10 or more leading characters.
PREFIX_DISTANCES_KM = (
    20000.0,
    5003.53,
    625.441,
    123.264,
    19.545,
    3.803,
    0.61,
    0.118,
    0.019,
    0.00371,
    0.0006,
)


class Point(NamedTuple):
    """A latitude/longitude pair in degrees."""

    latitude: Column
    longitude: Column


def point_from_columns(prefix: str = "") -> Point:
    """Build a point from the ``<prefix>latitude`` and ``<prefix>longitude`` columns."""
    return Point(col(f"{prefix}latitude"), col(f"{prefix}longitude"))


def is_valid_point(point: Point) -> Column:
    """Return whether both coordinates are in range. Null and NaN are invalid; the result is never null."""
    return coalesce(
        (F.abs(point.latitude) <= 90) & (F.abs(point.longitude) <= 180), lit(False)
    )


def geohash(point: Point, length: int = CELL_GEOHASH_LENGTH) -> Column:
    """Return the point's geohash, or null if it is invalid. A point on a boundary is assigned to the lower cell."""
    if not 1 <= length <= MAX_GEOHASH_LENGTH:
        raise ValueError(
            f"A geohash has 1 to {MAX_GEOHASH_LENGTH} characters, not {length}"
        )
    grid_indices = _grid_indices(point)
    remaining_bits = [AXIS_BITS, AXIS_BITS]
    characters = []
    for index in range(length):
        major_axis, minor_axis = index % 2, 1 - index % 2
        remaining_bits[major_axis] -= 3
        remaining_bits[minor_axis] -= 2
        major_bits = shiftright(
            grid_indices[major_axis], remaining_bits[major_axis]
        ).bitwiseAND(7)
        minor_bits = shiftright(
            grid_indices[minor_axis], remaining_bits[minor_axis]
        ).bitwiseAND(3)
        characters.append(
            substring(lit(_CHARACTER_BY_AXIS_BITS), major_bits * 4 + minor_bits + 1, 1)
        )
    return when(is_valid_point(point), concat(*characters))


def shared_prefix_length(a: Point, b: Point) -> Column:
    """Return the length (0 to 12) of the points' common geohash prefix, or null if either point is invalid."""
    (a_x, a_y), (b_x, b_y) = _grid_indices(a), _grid_indices(b)
    shared_bits = least(
        2 * _count_equal_leading_bits(a_x, b_x),
        2 * _count_equal_leading_bits(a_y, b_y) + 1,
    )
    return when(is_valid_point(a) & is_valid_point(b), (shared_bits / 5).cast("int"))


def prefix_distance_km(
    a: Point, b: Point, distances: Sequence[float] = PREFIX_DISTANCES_KM
) -> Column:
    """Estimate the distance from the common geohash prefix length. Return null if either point is invalid.

    Nearby points across a cell boundary are treated as far apart; use ``great_circle_km`` for the true distance.
    """
    km_by_length = [
        float(distances[min(length, len(distances) - 1)])
        for length in range(MAX_GEOHASH_LENGTH + 1)
    ]
    return get(lit(km_by_length), shared_prefix_length(a, b))


def great_circle_km(a: Point, b: Point) -> Column:
    """Return the haversine distance, or null if either point is invalid. Distances under one millimetre become 0."""
    lat_term = sin(radians(b.latitude - a.latitude) / 2) ** 2
    lon_term = sin(radians(b.longitude - a.longitude) / 2) ** 2
    haversine = (
        lat_term + cos(radians(a.latitude)) * cos(radians(b.latitude)) * lon_term
    )
    km = 2 * EARTH_RADIUS_KM * asin(sqrt(least(haversine, lit(1.0))))
    return (
        km
        * (km >= MILLIMETRE_KM).cast("double")
        * when(is_valid_point(a) & is_valid_point(b), 1.0)
    )


def _grid_indices(point: Point) -> tuple[Column, Column]:
    """Return the point's (x, y) indices in the finest grid. Dividing before offsetting keeps boundaries exact."""
    half_size = 2 ** (AXIS_BITS - 1)

    def to_grid_index(degrees: Column, max_degrees: int) -> Column:
        return greatest(
            ceil(degrees / (max_degrees / half_size)) + (half_size - 1), lit(0)
        ).cast("int")

    return to_grid_index(point.longitude, 180), to_grid_index(point.latitude, 90)


def _count_equal_leading_bits(a: Column, b: Column) -> Column:
    # Adding 0.75 avoids integer logarithms at the ceil boundary, and avoids log2(0) when the inputs are equal.
    return AXIS_BITS - ceil(log2(a.bitwiseXOR(b) + 0.75))


def _encode_geohash_char(major_bits: int, minor_bits: int) -> str:
    """Interleave three bits from one axis with two from the other and return the geohash character."""
    a, b = f"{major_bits:03b}", f"{minor_bits:02b}"
    return GEOHASH_ALPHABET[int(a[0] + b[0] + a[1] + b[1] + a[2], 2)]


_CHARACTER_BY_AXIS_BITS = "".join(
    _encode_geohash_char(major, minor) for major in range(8) for minor in range(4)
)
