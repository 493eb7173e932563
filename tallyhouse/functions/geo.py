"""Geospatial distance functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import asin, cos, radians, sin, sqrt, when

from tallyhouse.functions.columns import Expression, as_column

# The earth's radius in miles, and the length of a mile in each supported unit.
EARTH_RADIUS_MILES = 3961
UNITS_PER_MILE = {"mi": 1.0, "km": 1.60934}


def earth_radius(unit: str) -> float:
    """Return the earth's radius in ``mi`` or ``km``; raise ``ValueError`` for any other unit."""
    if unit not in UNITS_PER_MILE:
        raise ValueError(f"unit must be one of {sorted(UNITS_PER_MILE)}, not {unit!r}")
    return EARTH_RADIUS_MILES * UNITS_PER_MILE[unit]


def is_valid_coordinate(
    latitude: Expression = "latitude", longitude: Expression = "longitude"
) -> Column:
    """Check that latitude and longitude are in range; null if the result depends on a null input."""
    return (F.abs(as_column(latitude)) <= 90) & (F.abs(as_column(longitude)) <= 180)


def haversine(
    latitude_a: Expression,
    longitude_a: Expression,
    latitude_b: Expression,
    longitude_b: Expression,
    unit: str = "mi",
) -> Column:
    """Compute the great-circle distance between two points given in degrees."""
    radius = earth_radius(unit)
    lat_a, lon_a, lat_b, lon_b = (
        radians(as_column(angle))
        for angle in (latitude_a, longitude_a, latitude_b, longitude_b)
    )
    lat_term = F.pow(sin((lat_b - lat_a) / 2), 2)
    lon_term = F.pow(sin((lon_b - lon_a) / 2), 2) * cos(lat_a) * cos(lat_b)
    half_chord = sqrt(lat_term + lon_term)
    # For antipodal points, floating-point error can push the half chord just above 1, so clamp it.
    return asin(when(half_chord > 1, 1.0).otherwise(half_chord)) * (2 * radius)
