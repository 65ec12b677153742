"""Exploratory data analysis of raw trip files."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareloom.functions.numeric import as_column, finite_log
from fareloom.jobs.ingest import ingest_files
from fareloom.operators import profile
from fareloom.operators.trips import distance
from fareloom.schema import TRIP_COLUMNS
from fareloom.sources.store import Replace, Store


def explore_files(
    spark: SparkSession, source: str, output: str, bins: int = 30
) -> DataFrame:
    """Ingest CSV files and write report tables for the data profile, fare histograms, pickup map and fare chart.

    In addition to the ingest job's tables, writes ``preview``, ``profile``, ``fare_histogram``,
    ``log_fare_histogram``, ``centroid``, ``density`` and ``fare_by_distance``. Outliers are kept because
    the reports are meant to reveal them. Returns each report's key metric as ``(section, item, value)``.
    """
    trips = ingest_files(spark, source, output).select(*TRIP_COLUMNS)
    pickup_cols = ("pickup_latitude", "pickup_longitude")
    reports = {
        "preview": profile.preview(trips, "trip_id"),
        "profile": profile.column_profile(trips),
        "fare_histogram": profile.histogram(trips, "fare_amount", bins),
        "log_fare_histogram": profile.histogram(trips, finite_log("fare_amount"), bins),
        "centroid": profile.centroid(trips, *pickup_cols),
        "density": profile.density(trips, *pickup_cols),
        "fare_by_distance": profile.fare_by_distance(
            trips.withColumn("distance", distance())
        ),
    }
    store = Store(spark, output)
    store.commit({name: Replace(df) for name, df in reports.items()})
    return _build_summary(store)


def _build_summary(store: Store) -> DataFrame:
    def read_section(name: str, item_col: Column | str, value_col: str) -> DataFrame:
        return store.read(name).select(
            F.lit(name).alias("section"),
            as_column(item_col).cast("string").alias("item"),
            F.col(value_col).cast("double").alias("value"),
        )

    sections = [
        read_section("profile", "column_name", "non_missing"),
        read_section("fare_histogram", "bin", "n_trips"),
        read_section("log_fare_histogram", "bin", "n_trips"),
        read_section("centroid", F.lit("latitude"), "latitude"),
        read_section("centroid", F.lit("longitude"), "longitude"),
        read_section("density", F.concat_ws(":", "lat_cell", "lon_cell"), "n_trips"),
        read_section("fare_by_distance", "distance_bin", "mean_fare"),
    ]
    return reduce(DataFrame.union, sections)
