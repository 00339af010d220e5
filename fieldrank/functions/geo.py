"""Distances on the globe."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def known(*coordinates: Column) -> Column:
    """Whether all coordinates are given; NaN counts as missing."""
    out = F.lit(True)
    for c in coordinates:
        out &= c.isNotNull() & ~F.isnan(c)
    return out


def great_circle_km(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Great-circle distance between two points in degrees; null if a coordinate is null."""
    north = F.sin(F.radians(lat_b - lat_a) / 2)
    east = F.sin(F.radians(lon_b - lon_a) / 2)
    a = north * north + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * east * east
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.when(a > 1, 1.0).otherwise(a)))
