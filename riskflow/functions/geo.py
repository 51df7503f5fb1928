"""Coordinate validation and great-circle distance."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def is_valid_point(latitude: Column, longitude: Column) -> Column:
    """Check that coordinates in degrees are in range. Returns false, not null, for null and NaN."""
    return F.coalesce(
        latitude.between(-90, 90) & longitude.between(-180, 180), F.lit(False)
    )


def great_circle_km(
    lat_a: Column, long_a: Column, lat_b: Column, long_b: Column
) -> Column:
    """Return the haversine distance in km between two points given in degrees, or null if either is invalid."""

    def haversine(degrees: Column) -> Column:
        return F.pow(F.sin(F.radians(degrees) / 2), 2)

    cos_lat_product = F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b))
    hav_central_angle = haversine(lat_b - lat_a) + cos_lat_product * haversine(
        long_b - long_a
    )
    distance = (
        2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(hav_central_angle, F.lit(1.0))))
    )
    return F.when(
        is_valid_point(lat_a, long_a) & is_valid_point(lat_b, long_b), distance
    )
