"""Linear models: simple regression on noisy points, and baselines for the fare neural network."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareloom.jobs import linear as jobs
from fareloom.jobs.linear import LINE_EPOCHS, LINE_RATE, line_moments
from fareloom.models import linear
from fareloom.operators.trips import fare_lines, pickup_cell, usable_features
from fareloom.schema import FARE_ROLES
from fareloom.session import new_scratch_path
from fareloom.sources.tables import read_table, table_path

SNAPSHOT_EPOCHS = (0, 1, 2, 3, 49)
SWEEP_LEARNING_RATES = (0.00001, 0.0001, 0.0005, 0.001, 0.002)
FARE_GD_EPOCHS = 50
FARE_GD_LEARNING_RATE = 0.1


def linear_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a synthetic dataset the size of ``points`` from y = 2x + 5 with deterministic noise."""
    return linear.generate_noisy_line(
        spark, read_table(spark, data_dir, "points").count()
    )


def fit_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coefficients, loss and predictions at x = 4 and x = 5 after each of 50 gradient descent steps."""
    return jobs.fit_line(
        spark, table_path(data_dir, "points"), new_scratch_path(spark, "line")
    )


def linear_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each point's label, noise-free value and fitted prediction."""
    points = read_table(spark, data_dir, "points")
    moments = line_moments(points)
    prediction = (
        moments.descend(LINE_RATE, LINE_EPOCHS)[-1].predict("x")
        if moments
        else F.lit(None).cast("double")
    )
    y_theory = linear.KNOWN_LINE.predict("x")
    return points.select(
        "point_id", "y", y_theory.alias("y_theory"), prediction.alias("prediction")
    )


def snapshot_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each point's prediction at selected epochs, to show training progress."""
    points = read_table(spark, data_dir, "points")
    return linear.predict_at_epochs(
        points, line_moments(points), LINE_RATE, SNAPSHOT_EPOCHS, "point_id", ["x"]
    )


def learning_rate_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final coefficients and loss for each learning rate, flagging those that diverge."""
    moments = line_moments(read_table(spark, data_dir, "points"))
    sweep_results = linear.sweep_rates(
        spark, moments, SWEEP_LEARNING_RATES, LINE_EPOCHS
    )
    return sweep_results.select(
        "lr", F.col("weights")[0].alias("weight"), "bias", "loss", "diverged"
    )


def linear_gd_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50-step gradient descent history of a linear fare model on the six standardised numeric features."""
    trips = usable_features(read_table(spark, data_dir, "trips"))
    moments = linear.moments(trips, [*FARE_ROLES.numeric, FARE_ROLES.label])
    return linear.descent_history(
        spark, moments and moments.standardized(), FARE_GD_LEARNING_RATE, FARE_GD_EPOCHS
    )


def least_squares_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a least-squares baseline on the training split using the network's features, and score all usable trips."""
    return jobs.fit_baseline(
        spark, table_path(data_dir, "trips"), new_scratch_path(spark, "baseline")
    )


def cross_validate_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run five-fold cross-validation of a linear fare model and return the held-out error per fold."""
    return linear.cross_validate(
        usable_features(read_table(spark, data_dir, "trips")), FARE_ROLES
    )


def fare_lines_by_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the base fare and price per kilometre for each pickup cell by least squares."""
    return fare_lines(
        usable_features(read_table(spark, data_dir, "trips")), *pickup_cell()
    )
