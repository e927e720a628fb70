"""Geospatial functions using a spherical Earth model. A position is a struct of ``lat`` and ``lon`` in degrees."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import asin, cos, least, lit, radians, sin, sqrt

EARTH_RADIUS_KM = 6371.0


def is_valid_position(position: Column) -> Column:
    return (F.abs(position["lat"]) <= 90) & (F.abs(position["lon"]) <= 180)


def distance_km(a: Column, b: Column) -> Column:
    """Compute the great-circle distance using the haversine formula."""
    lat_term, lon_term = (
        sin(radians(b[axis] - a[axis]) / 2) ** 2 for axis in ("lat", "lon")
    )
    haversine = lat_term + cos(radians(a["lat"])) * cos(radians(b["lat"])) * lon_term
    return 2 * EARTH_RADIUS_KM * asin(sqrt(least(haversine, lit(1.0))))


def cartesian_km(position: Column) -> tuple[Column, Column, Column]:
    """Convert to Earth-centred Cartesian coordinates, which avoid edge cases at the poles and the antimeridian."""
    lat = radians(position["lat"])
    lon = radians(position["lon"])
    xy_radius = EARTH_RADIUS_KM * cos(lat)
    return xy_radius * cos(lon), xy_radius * sin(lon), EARTH_RADIUS_KM * sin(lat)
