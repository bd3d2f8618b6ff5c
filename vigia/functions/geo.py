"""Geospatial expressions on latitude and longitude in degrees."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import asin, col, cos, nanvl, pi, radians, sin, sqrt

EARTH_RADIUS_KM = 6371.0


def has_valid_coordinates() -> Column:
    """Return true if `latitud` and `longitud` are in range and not the (0, 0) placeholder."""
    latitude = col("latitud")
    longitude = col("longitud")
    in_range = latitude.between(-90, 90) & longitude.between(-180, 180)
    return in_range & ((latitude != 0) | (longitude != 0))


def haversine_km(start: tuple[Column, Column], end: tuple[Column, Column]) -> Column:
    """Return the haversine distance between two (lat, lon) points, or null if either is missing."""
    (start_lat, start_lon), (end_lat, end_lon) = start, end
    lat_term = sin(radians(end_lat - start_lat) / 2) ** 2
    lon_term = sin(radians(end_lon - start_lon) / 2) ** 2
    haversine = lat_term + cos(radians(start_lat)) * cos(radians(end_lat)) * lon_term
    # Floating-point error can push the value just above 1 for antipodal points, making asin NaN.
    return 2 * EARTH_RADIUS_KM * nanvl(asin(sqrt(haversine)), pi() / 2)
