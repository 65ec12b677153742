"""Compare each model's Champion and Challenger on trip data rather than on logged run metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareloom.functions.metrics import rmse
from fareloom.models.evaluation import evaluate
from fareloom.operators.errors import distinct_finite_predictions, get_fare_labels
from fareloom.operators.keyed import join_lookup
from fareloom.registry.aliases import side_by_side
from fareloom.registry.promotion import KEEP, PROMOTE
from fareloom.registry.saved_models import iter_networks
from fareloom.session import checkpoint

_RUN_ID_COLUMNS = ["champion_run_id", "challenger_run_id"]
_VERSION_COLUMNS = ["champion_version", "challenger_version"]
_RMSE_COLUMNS = ["champion_rmse", "challenger_rmse"]


def compare_by_scoring(
    alias_runs: DataFrame, saved_models: DataFrame, trips: DataFrame
) -> DataFrame:
    """Score ``trips`` with each model's Champion and Challenger, if both are saved, and decide promotion by RMSE.

    Each network is evaluated only once, so two aliases that point to the same run tie exactly.
    """
    saved_runs = alias_runs.join(saved_models, "run_id", "left_semi")
    eligible_models = (
        saved_runs.groupBy("model_name").count().filter(F.col("count") == 2)
    )
    eligible_runs = checkpoint(
        saved_runs.join(eligible_models, "model_name", "left_semi")
    )
    metrics = evaluate(trips, iter_networks(saved_models, eligible_runs))
    decision = F.when(
        F.col("champion_rmse") < F.col("challenger_rmse"), KEEP
    ).otherwise(PROMOTE)
    return side_by_side(
        join_lookup(eligible_runs, metrics, "run_id", "inner"),
        "version",
        "rmse",
        "n_trips",
    ).select(
        "model_name",
        *_VERSION_COLUMNS,
        F.col("champion_n_trips").alias("n_trips"),
        *_RMSE_COLUMNS,
        decision.alias("decision"),
    )


def compare_by_logged_predictions(
    alias_runs: DataFrame, predictions: DataFrame, trips: DataFrame
) -> DataFrame:
    """Compare Champion and Challenger errors on trips both scored in production, for models where the runs differ."""
    models = side_by_side(alias_runs, "version", "run_id")
    models = checkpoint(
        models.filter(F.col("champion_run_id") != F.col("challenger_run_id"))
    )
    labeled_pairs = _join_paired_predictions(
        models.select(*_RUN_ID_COLUMNS).distinct(), predictions
    ).join(get_fare_labels(trips), "trip_id")
    label = F.col("label")
    champion = F.col("champion")
    challenger = F.col("challenger")
    metrics = labeled_pairs.groupBy(*_RUN_ID_COLUMNS).agg(
        F.count("*").alias("n_trips"),
        rmse(label, champion).alias("champion_rmse"),
        rmse(label, challenger).alias("challenger_rmse"),
        F.count_if(F.abs(label - challenger) < F.abs(label - champion)).alias(
            "challenger_wins"
        ),
    )
    comparison = join_lookup(models, metrics, _RUN_ID_COLUMNS, "inner")
    return comparison.select(
        "model_name", *_VERSION_COLUMNS, "n_trips", *_RMSE_COLUMNS, "challenger_wins"
    )


def _join_paired_predictions(run_pairs: DataFrame, predictions: DataFrame) -> DataFrame:
    """Return the ``champion`` and ``challenger`` predictions for each run pair and each trip scored by both.

    The join starts from the run with fewer predictions and looks up the other by run ID and trip ID. This
    avoids duplicating a high-volume run's predictions for every small run it is paired with.
    """
    prediction_counts = predictions.groupBy("run_id").count()
    sort_key = F.struct("count", "run_id")
    ordered_pairs = (
        join_lookup(
            run_pairs.withColumn("run_id", F.explode(F.array(*_RUN_ID_COLUMNS))),
            prediction_counts,
            "run_id",
            "inner",
        )
        .groupBy(*_RUN_ID_COLUMNS)
        .agg(
            F.min(sort_key)["run_id"].alias("run_id"),
            F.max(sort_key)["run_id"].alias("other_run_id"),
        )
        .filter(F.col("run_id") != F.col("other_run_id"))
    )
    valid_predictions = distinct_finite_predictions(predictions)
    other_predictions = valid_predictions.withColumnsRenamed(
        {"run_id": "other_run_id", "prediction": "other_prediction"}
    )
    paired_predictions = valid_predictions.join(ordered_pairs, "run_id").join(
        other_predictions, ["trip_id", "other_run_id"]
    )
    prediction_cols = [
        F.when(F.col("run_id") == F.col(f"{alias}_run_id"), F.col("prediction"))
        .otherwise(F.col("other_prediction"))
        .alias(alias)
        for alias in ("champion", "challenger")
    ]
    return paired_predictions.select(*_RUN_ID_COLUMNS, "trip_id", *prediction_cols)
