"""Exact aggregations for data profiles, histograms, maps and scatter plots."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareloom.functions.geo import grid_cell, is_valid_coordinate
from fareloom.functions.numeric import as_column, finite_or_null


def preview(df: DataFrame, key: str, n: int = 5) -> DataFrame:
    """Return the first ``n`` rows ordered by ``key``, as a deterministic alternative to ``head``."""
    return df.orderBy(key).limit(n)


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null so that aggregates treat both as missing."""
    float_columns = [
        name for name, data_type in df.dtypes if data_type in ("float", "double")
    ]
    return df.withColumns(
        {name: F.when(~F.isnan(name), F.col(name)) for name in float_columns}
    )


def column_profile(df: DataFrame) -> DataFrame:
    """Return one row per column with its data type, total row count and count of non-null, non-NaN values."""
    column_stats = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(data_type).alias("data_type"),
            F.count("*").alias("n_rows"),
            F.count(name).alias("non_missing"),
        )
        for name, data_type in df.dtypes
    ]
    return (
        nan_to_null(df)
        .agg(F.array(*column_stats).alias("lines"))
        .select(F.inline("lines"))
    )


def histogram(df: DataFrame, column: Column | str, bins: int = 30) -> DataFrame:
    """Count finite values in ``bins`` equal-width bins from the minimum to the maximum, including empty bins.

    The maximum falls in the last bin, or the first if the column is constant. Returns no rows if no value is finite.
    """
    if bins < 1:
        raise ValueError("a histogram needs at least one bin")
    values = df.select(as_column(column).cast("double").alias("raw")).select(
        finite_or_null("raw").alias("v")
    )
    low, high = values.agg(F.min("v"), F.max("v")).first()
    all_bins = df.sparkSession.range(0 if low is None else bins, numPartitions=1)
    low, span = (0.0, 0.0) if low is None else (low, high - low)

    bin_index = F.floor((F.col("v") - low) / span * bins) if span else F.lit(0)
    binned = values.select(
        F.least(bin_index, F.lit(bins - 1)).cast("int").alias("bin"), "v"
    )
    counts = binned.groupBy("bin").agg(F.count("v").alias("n"))
    edges = all_bins.select(
        F.col("id").cast("int").alias("bin"),
        (low + span * F.col("id") / bins).alias("lower_edge"),
        (low + span * (F.col("id") + 1) / bins).alias("upper_edge"),
    )
    return edges.join(counts, "bin", "left").select(
        *edges.columns, F.zeroifnull("n").alias("n_trips")
    )


def centroid(df: DataFrame, latitude: str, longitude: str) -> DataFrame:
    """Compute the mean latitude and mean longitude independently, ignoring non-finite values in each."""
    finite_latitude = finite_or_null(latitude)
    finite_longitude = finite_or_null(longitude)
    return df.agg(
        F.avg(finite_latitude).alias("latitude"),
        F.avg(finite_longitude).alias("longitude"),
        F.count(finite_latitude).alias("n_latitudes"),
        F.count(finite_longitude).alias("n_longitudes"),
    )


def density(df: DataFrame, latitude: str, longitude: str) -> DataFrame:
    """Count valid coordinates per grid cell and compute each cell's ``share`` of the total."""
    valid_df = df.filter(is_valid_coordinate(latitude, longitude))
    cell_counts = valid_df.groupBy(*grid_cell(latitude, longitude)).agg(
        F.count("*").alias("n_trips")
    )
    total = cell_counts.agg(F.sum("n_trips")).scalar()
    return cell_counts.withColumn("share", F.col("n_trips") / total)


def fare_by_distance(trips: DataFrame) -> DataFrame:
    """Compute the minimum, mean and maximum finite fare for each 1 km ``distance`` bin."""
    fare = finite_or_null("fare_amount")
    bins = trips.groupBy(F.floor("distance").cast("int").alias("distance_bin")).agg(
        F.count(fare).alias("n_trips"),
        F.min(fare).alias("min_fare"),
        F.avg(fare).alias("mean_fare"),
        F.max(fare).alias("max_fare"),
    )
    # Drop empty bins after aggregating to avoid evaluating the distance expression again in a filter.
    return bins.dropna(subset=["distance_bin", "min_fare"])
