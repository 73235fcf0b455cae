"""Positions and distances on a spherical Earth."""

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import asin, col, cos, radians, sin, sqrt, when

EARTH_RADIUS_M = 6_371_000.0


def has_coordinates_in_range() -> Column:
    """Whether the columns ``lat`` and ``lon`` are in range."""
    return col("lat").between(-90, 90) & col("lon").between(-180, 180)


def has_valid_position() -> Column:
    """Whether ``lat`` and ``lon`` are a station's real position; feeds send (0, 0) when they have none."""
    return has_coordinates_in_range() & ((col("lat") != 0) | (col("lon") != 0))


def haversine_m(lat1: str, lon1: str, lat2: str, lon2: str) -> Column:
    """The great-circle distance in metres between two positions, given as column names."""
    north = sin(radians(col(lat2) - col(lat1)) / 2)
    east = sin(radians(col(lon2) - col(lon1)) / 2)
    half_chord = sqrt(
        north * north + cos(radians(lat1)) * cos(radians(lat2)) * east * east
    )
    return 2 * EARTH_RADIUS_M * asin(when(half_chord > 1, 1.0).otherwise(half_chord))


def distance_matrix_m(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """`haversine_m` inside a task: from each (lat, lon) row of ``starts`` to each of ``ends``."""
    lat1, lon1 = np.radians(starts).T[:, :, None]
    lat2, lon2 = np.radians(ends).T[:, None, :]
    squared = (
        np.sin((lat2 - lat1) / 2) ** 2
        + np.cos(lat1) * np.cos(lat2) * np.sin((lon2 - lon1) / 2) ** 2
    )
    return 2 * EARTH_RADIUS_M * np.arcsin(np.sqrt(np.minimum(squared, 1.0)))
