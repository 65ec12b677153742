"""Exploratory analysis of trips: exact reports, approximate statistics and a sample for charts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fareloom.functions.numeric import finite_log, is_finite
from fareloom.jobs.explore import explore_files
from fareloom.operators import profile, sketches
from fareloom.operators.trips import distance, with_features
from fareloom.schema import COORDINATES, FARE_ROLES
from fareloom.session import new_scratch_path
from fareloom.sources.tables import read_table, table_path

PICKUP_COLUMNS = ("pickup_latitude", "pickup_longitude")
PERCENTILES = (1, 5, 25, 50, 75, 95, 99)
CHART_SAMPLE_SIZE = 1000


def explore_trip_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the profile, fare histograms, pickup map and fare-by-distance data of the trip files in one table."""
    return explore_files(
        spark, table_path(data_dir, "trip_lines"), new_scratch_path(spark, "explore")
    )


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data type, row count and non-missing count of each trip column."""
    return profile.column_profile(read_table(spark, data_dir, "trips"))


def fare_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of finite fares with 30 equal-width bins."""
    return profile.histogram(read_table(spark, data_dir, "trips"), "fare_amount")


def log_fare_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 30-bin histogram of the natural log of positive fares, which spreads out the many low fares."""
    return profile.histogram(
        read_table(spark, data_dir, "trips"), finite_log("fare_amount")
    )


def geo_centroid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean pickup coordinates, used to centre a map."""
    return profile.centroid(read_table(spark, data_dir, "trips"), *PICKUP_COLUMNS)


def geo_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pickups per 0.01-degree grid cell."""
    return profile.density(read_table(spark, data_dir, "trips"), *PICKUP_COLUMNS)


def scatter_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate fares by distance in 1 km bins."""
    return profile.fare_by_distance(with_features(read_table(spark, data_dir, "trips")))


def approx_trip_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the fare and each numeric feature, with at most 0.1% rank error."""
    trips = with_features(read_table(spark, data_dir, "trips"))
    return sketches.column_quantiles(
        trips, [FARE_ROLES.label, *FARE_ROLES.numeric], PERCENTILES
    )


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each trip column, to distinguish categorical from continuous columns."""
    return sketches.distinct_profile(read_table(spark, data_dir, "trips"))


def frequent_pickup_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find exact coordinates with at least 0.5% of all pickups, such as taxi ranks and stuck GPS receivers."""
    return sketches.frequent_points(
        read_table(spark, data_dir, "trips"), *PICKUP_COLUMNS
    )


def sample_trips_for_charts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic uniform sample of 1000 trips with finite fares and coordinates, for plotting."""
    plottable_trips = read_table(spark, data_dir, "trips").filter(
        is_finite("fare_amount", *COORDINATES)
    )
    sample = sketches.uniform_sample(plottable_trips, "trip_id", CHART_SAMPLE_SIZE)
    return sample.select(
        "trip_id", *PICKUP_COLUMNS, "fare_amount", distance().alias("distance")
    )
