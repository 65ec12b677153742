"""Trip validation and feature engineering.

The larger column expressions are cached because building one takes hundreds of JVM calls.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareloom.functions import times
from fareloom.functions.geo import grid_cell, haversine_km
from fareloom.functions.metrics import least_squares_line
from fareloom.functions.numeric import is_finite
from fareloom.schema import COORDINATES

SERVICE_LATITUDES = (40, 42)
SERVICE_LONGITUDES = (-75, -72)

# Minimum spread of trip distances needed to estimate the fare per kilometre.
MIN_DISTANCE_SPREAD_KM = 0.001


@cache
def distance() -> Column:
    return haversine_km(
        "pickup_latitude", "pickup_longitude", "dropoff_latitude", "dropoff_longitude"
    )


def pickup_cell() -> list[Column]:
    return grid_cell("pickup_latitude", "pickup_longitude")


def with_calendar(trips: DataFrame, timezone: str | None = None) -> DataFrame:
    """Add ``local_time``, ``hour``, ``am_or_pm`` and ``day_of_week``.

    Unless ``timezone`` is given, local time uses the fixed UTC-4 offset that the models expect.
    """
    local_time = (
        times.utc_to_local("pickup_datetime", timezone)
        if timezone
        else times.shift_hours("pickup_datetime")
    )
    hour = F.hour("local_time")
    return trips.withColumn("local_time", local_time).withColumns(
        {
            "hour": hour,
            "am_or_pm": times.am_or_pm(hour),
            "day_of_week": times.day_of_week("local_time"),
        }
    )


def with_features(trips: DataFrame) -> DataFrame:
    """Add ``distance`` and the calendar features."""
    return with_calendar(trips.withColumn("distance", distance()))


@cache
def is_scorable() -> Column:
    """Check that a trip has all the fields required for prediction. The fare is not required."""
    has_required_fields = (
        F.col("pickup_datetime").isNotNull() & F.col("passenger_count").isNotNull()
    )
    return has_required_fields & is_finite(*COORDINATES)


def is_usable() -> Column:
    """Check that a trip is valid for training and evaluation, i.e. it has no ``rejection_reason``."""
    return _is_complete() & _in_service_area()


def rejection_reason() -> Column:
    """Return 'missing_value', 'outside_area' or null for a valid trip. Other outliers are not rejected."""
    return F.when(~_is_complete(), "missing_value").when(
        ~_in_service_area(), "outside_area"
    )


def usable_features(trips: DataFrame) -> DataFrame:
    """Filter to usable trips and add their features."""
    return with_features(trips.filter(is_usable()))


def fare_lines(trips: DataFrame, *keys: Column | str) -> DataFrame:
    """Fit a least-squares regression of fare on distance for each group. Supports streaming DataFrames."""
    per_km, base_fare = least_squares_line(
        "fare_amount", "distance", MIN_DISTANCE_SPREAD_KM
    )
    return trips.groupBy(*keys).agg(
        F.count("*").alias("n_trips"),
        per_km.alias("per_km"),
        base_fare.alias("base_fare"),
    )


@cache
def _is_complete() -> Column:
    return F.col("trip_id").isNotNull() & is_scorable() & is_finite("fare_amount")


@cache
def _in_service_area() -> Column:
    return (
        F.col("pickup_latitude").between(*SERVICE_LATITUDES)
        & F.col("pickup_longitude").between(*SERVICE_LONGITUDES)
        & F.col("dropoff_latitude").between(*SERVICE_LATITUDES)
        & F.col("dropoff_longitude").between(*SERVICE_LONGITUDES)
    )
