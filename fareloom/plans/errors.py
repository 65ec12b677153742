"""Error analysis of logged predictions. A pair is a finite prediction joined to its trip's finite actual fare."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareloom.functions import metrics
from fareloom.functions.geo import is_valid_coordinate
from fareloom.operators import errors
from fareloom.operators.sketches import group_quantiles
from fareloom.operators.trips import pickup_cell, with_calendar
from fareloom.plans.inputs import tables
from fareloom.registry.aliases import contenders
from fareloom.registry.comparison import compare_by_logged_predictions
from fareloom.schema import FARE_ROLES

ERROR_PERCENTS = (50, 90, 99)
QUOTE_BAND_WIDTH = 5.0


def label_vs_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each logged prediction to the actual fare."""
    return errors.join_labels(*tables(spark, data_dir, "predictions", "trips"))


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute MSE, RMSE and R2 over each run's prediction-label pairs."""
    pairs = errors.scored_pairs(*tables(spark, data_dir, "predictions", "trips"))
    return pairs.groupBy("run_id").agg(
        F.count("*").alias("n_pairs"),
        metrics.mse().alias("mse"),
        metrics.rmse().alias("rmse"),
        metrics.r2().alias("r2"),
    )


def error_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's error by hour, AM/PM and day of week."""
    predictions, trips = tables(spark, data_dir, "predictions", "trips")
    trips_with_calendar = with_calendar(
        trips.filter(F.col("pickup_datetime").isNotNull())
    )
    pairs = errors.scored_pairs(
        predictions, trips_with_calendar, *FARE_ROLES.categorical
    )
    return errors.errors_by_segment(pairs, FARE_ROLES.categorical)


def error_by_pickup_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean residual, RMSE and exact median absolute error per pickup cell, across all runs."""
    predictions, trips = tables(spark, data_dir, "predictions", "trips")
    valid_pickups = trips.filter(
        is_valid_coordinate("pickup_latitude", "pickup_longitude")
    )
    pairs = errors.scored_pairs(predictions, valid_pickups, *pickup_cell())
    return errors.errors_with_median(pairs, ["lat_cell", "lon_cell"])


def prediction_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and actual fares per run in prediction bins of width 5, to show bias by price range."""
    return errors.calibration(
        errors.scored_pairs(*tables(spark, data_dir, "predictions", "trips")),
        QUOTE_BAND_WIDTH,
    )


def worst_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten trips with the largest absolute error for each run."""
    return errors.top_k_errors(
        errors.scored_pairs(*tables(spark, data_dir, "predictions", "trips"))
    )


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of each run's absolute error, with at most 0.5% rank error."""
    pairs = errors.scored_pairs(*tables(spark, data_dir, "predictions", "trips"))
    quantiles = group_quantiles(
        pairs, "run_id", F.abs(errors.residual()), ERROR_PERCENTS
    )
    return quantiles.withColumnRenamed("n_values", "n_pairs")


def shadow_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's Champion and Challenger on the trips that both scored."""
    alias_pairs = contenders(*tables(spark, data_dir, "alias_events", "model_versions"))
    return compare_by_logged_predictions(
        alias_pairs, *tables(spark, data_dir, "predictions", "trips")
    )
