"""Geospatial expressions. Latitudes and longitudes are in degrees."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from spokehouse.functions import to_column, reused

EARTH_RADIUS_M = 6_371_000.0


@reused
def usable_point(lat: Column | str, lng: Column | str) -> Column:
    """Check that a point is in range and not (0, 0), which a bike lock reports without a GPS fix. Never null."""
    lat, lng = to_column(lat), to_column(lng)
    is_valid = lat.between(-90, 90) & lng.between(-180, 180) & ((lat != 0) | (lng != 0))
    return F.coalesce(is_valid, F.lit(False))


def haversine_distance_m(
    lat1: Column, lng1: Column, lat2: Column, lng2: Column
) -> Column:
    """Return the haversine distance between two points in metres."""
    sin_half_dlat = F.sin(F.radians(lat2 - lat1) / 2)
    sin_half_dlng = F.sin(F.radians(lng2 - lng1) / 2)
    haversine = (
        sin_half_dlat * sin_half_dlat
        + F.cos(F.radians(lat1))
        * F.cos(F.radians(lat2))
        * sin_half_dlng
        * sin_half_dlng
    )
    return 2 * EARTH_RADIUS_M * F.asin(F.sqrt(F.least(haversine, F.lit(1.0))))


def to_cartesian_m(
    lat: Column | str, lng: Column | str
) -> tuple[Column, Column, Column]:
    """Convert a point to Earth-centred x, y and z in metres, which avoids edge cases at the poles and antimeridian."""
    lat, lng = F.radians(lat), F.radians(lng)
    xy_radius = EARTH_RADIUS_M * F.cos(lat)
    return xy_radius * F.cos(lng), xy_radius * F.sin(lng), EARTH_RADIUS_M * F.sin(lat)
