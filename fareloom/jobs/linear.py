"""Jobs that fit linear models and save their coefficients."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareloom.functions.numeric import is_finite
from fareloom.models.linear import (
    AdditiveModel,
    LinearModel,
    Moments,
    descent_history,
    moments,
)
from fareloom.operators.errors import regression_metrics_by
from fareloom.operators.split import side, with_split
from fareloom.operators.trips import usable_features
from fareloom.schema import DEFAULT_SEED, ColumnRoles
from fareloom.sources.store import Replace, Store
from fareloom.sources.tables import create_local_df, read_input

LINE_EPOCHS = 50
LINE_RATE = 0.001
PROBE_INPUTS = (4, 5)

# The AM/PM feature is derived from the hour, so it is redundant in a linear model.
BASELINE_ROLES = ColumnRoles(categorical=("hour", "day_of_week"))


def fit_line(
    spark: SparkSession,
    points: str,
    output: str,
    epochs: int = LINE_EPOCHS,
    rate: float = LINE_RATE,
) -> DataFrame:
    """Fit ``y = weight * x + bias`` to the finite points by gradient descent with zero initialisation.

    Writes ``line_history`` (the model state at each epoch, with predictions for two probe inputs)
    and ``line`` (the final parameters). Returns the history.
    """
    states = descent_history(
        spark, line_moments(read_input(spark, points, "points")), rate, epochs
    )
    weight = F.col("weights")[0]
    probe_predictions = [
        (weight * x + F.col("bias")).alias(f"at_{x}") for x in PROBE_INPUTS
    ]
    history = states.select(
        "epoch", weight.alias("weight"), "bias", "loss", *probe_predictions
    )
    final_params = history.filter(F.col("epoch") == epochs).select("weight", "bias")
    store = Store(spark, output)
    store.commit({"line_history": Replace(history), "line": Replace(final_params)})
    return store.read("line_history")


def line_moments(points: DataFrame) -> Moments | None:
    return moments(points.filter(is_finite("x", "y")), ["x", "y"])


def score_points(spark: SparkSession, points: str, model: str) -> DataFrame:
    """Score every point with the linear model saved at ``model``.

    The prediction is null where ``x`` is not finite, and for all rows if the model had no training data.
    """
    params = Store(spark, model).read("line").first()
    prediction = (
        LinearModel(np.array([params.weight]), params.bias).predict("x")
        if params
        else F.lit(None)
    )
    return read_input(spark, points, "points").withColumn(
        "prediction", prediction.cast("double")
    )


def fit_baseline(
    spark: SparkSession, trips: str, output: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Fit a linear fare model on the network's features as a baseline for evaluating networks.

    Writes ``coefficients``, plus ``predictions`` and ``metrics`` for both splits. Returns the predictions.
    """
    features_df = with_split(
        usable_features(read_input(spark, trips, "trips")), seed=seed
    )
    model = AdditiveModel.fit(side(features_df, "train"), BASELINE_ROLES)
    prediction = model.predict() if model else F.lit(None).cast("double")
    scored = features_df.select(
        "trip_id",
        "split",
        F.col("fare_amount").alias("label"),
        prediction.alias("prediction"),
    )
    schema = "feature string, level string, coefficient double"
    coefficients = create_local_df(spark, model.coefficients() if model else [], schema)
    store = Store(spark, output)
    store.commit(
        {"coefficients": Replace(coefficients), "predictions": Replace(scored)}
    )
    store.commit(
        {
            "metrics": Replace(
                regression_metrics_by(store.read("predictions").dropna(), "split")
            )
        }
    )
    return store.read("predictions")
