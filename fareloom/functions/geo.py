"""Geospatial distance and grid cell expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fareloom.functions.numeric import as_column, is_finite

EARTH_RADIUS_KM = 6371
CELLS_PER_DEGREE = 100


def haversine_km(
    lat1: Column | str, lon1: Column | str, lat2: Column | str, lon2: Column | str
) -> Column:
    """Return the great-circle distance between two points given in degrees, or null unless all inputs are finite.

    Floating-point error can push the haversine term just outside [0, 1], so it is clamped. Angles are
    halved before subtraction so that extreme coordinates cannot overflow and produce NaN.
    """
    lat1, lon1, lat2, lon2 = map(as_column, (lat1, lon1, lat2, lon2))
    lat_term = F.sin(F.radians(lat2 / 2 - lat1 / 2)) ** 2
    lon_term = F.sin(F.radians(lon2 / 2 - lon1 / 2)) ** 2
    haversine = lat_term + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * lon_term
    clamped = F.least(F.greatest(haversine, F.lit(0.0)), F.lit(1.0))
    return F.when(
        is_finite(lat1, lon1, lat2, lon2),
        F.asin(F.sqrt(clamped)) * (2 * EARTH_RADIUS_KM),
    )


def is_valid_coordinate(latitude: Column | str, longitude: Column | str) -> Column:
    return as_column(latitude).between(-90, 90) & as_column(longitude).between(
        -180, 180
    )


def grid_cell(latitude: Column | str, longitude: Column | str) -> list[Column]:
    """Return the ``lat_cell`` and ``lon_cell`` indices of a point on a 0.01-degree grid."""
    return [
        F.floor(as_column(latitude) * CELLS_PER_DEGREE).cast("int").alias("lat_cell"),
        F.floor(as_column(longitude) * CELLS_PER_DEGREE).cast("int").alias("lon_cell"),
    ]
