"""Coordinate validation and great-circle distances."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import asin, col, cos, least, lit, radians, sin, sqrt, when

from cardsift.layout import UNKNOWN_COORDINATE

EARTH_RADIUS_KM = 6371.0


def is_valid_coordinate(lat: Column, long: Column) -> Column:
    return (F.abs(lat) <= 90) & (F.abs(long) <= 180)


def is_known_position(lat: Column, long: Column) -> Column:
    """Check that both coordinates are in range and neither is the `UNKNOWN_COORDINATE` placeholder."""
    return (
        is_valid_coordinate(lat, long)
        & (lat != UNKNOWN_COORDINATE)
        & (long != UNKNOWN_COORDINATE)
    )


def distance_km(lat_a: Column, long_a: Column, lat_b: Column, long_b: Column) -> Column:
    """Compute great-circle distance with the haversine formula, which is stable for nearby points."""
    sin_half_dlat = sin(radians(lat_b - lat_a) / 2)
    sin_half_dlong = sin(radians(long_b - long_a) / 2)
    haversine = (
        sin_half_dlat**2 + cos(radians(lat_a)) * cos(radians(lat_b)) * sin_half_dlong**2
    )
    # For antipodal points, rounding can push the value just above 1, where asin is undefined.
    central_angle = 2 * asin(sqrt(least(haversine, lit(1.0))))
    return when(
        (lat_a + long_a + lat_b + long_b).isNotNull(), EARTH_RADIUS_KM * central_angle
    )


def distance_from_home_km() -> Column:
    """Return the distance from the cardholder's home to the merchant, or null if either is unknown."""
    home = (col("lat"), col("long"))
    merchant = (col("merch_lat"), col("merch_long"))
    return when(
        is_known_position(*home) & is_known_position(*merchant),
        distance_km(*home, *merchant),
    )
