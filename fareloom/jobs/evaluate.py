"""Log evaluation metrics for the predictions each run served."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareloom.operators.errors import regression_metrics_by, scored_pairs
from fareloom.operators.split import split_rule
from fareloom.registry.runs import PARAM_KEYS
from fareloom.registry.tracking import run_table_changes
from fareloom.session import checkpoint
from fareloom.sources.store import Store
from fareloom.sources.tables import read_input


def log_evaluations(
    spark: SparkSession,
    trips: str,
    predictions: str,
    registry: str,
    suffix: str = "-eval",
) -> DataFrame:
    """Evaluate each run's logged predictions on the train and test splits, and log each evaluation as a new run.

    The new run's id is the original id plus ``suffix``, and it inherits the experiment, epoch count and learning
    rate. Previously logged runs are not modified. Returns one row per evaluation run and param or metric.
    """
    store = Store(spark, registry)
    trips_df = read_input(spark, trips, "trips")
    pairs = scored_pairs(
        read_input(spark, predictions, "predictions"), trips_df
    ).withColumn("split", split_rule(trips_df))
    split_metrics = regression_metrics_by(pairs, "run_id", "split").join(
        store.read("runs").select("run_id", "experiment_id"), "run_id"
    )
    entries = _build_tracking_entries(
        checkpoint(split_metrics), store.read("run_params")
    )
    entries = checkpoint(
        entries.withColumn("run_id", F.concat("run_id", F.lit(suffix)))
    )

    new_entries = entries.join(store.read("runs"), "run_id", "left_anti")
    if not new_entries.isEmpty():
        params = new_entries.filter(F.col("kind") == "param").select(
            "run_id", "key", F.col("param_value").alias("value")
        )
        metrics = new_entries.filter(F.col("kind") == "metric").select(
            "run_id",
            "key",
            F.col("metric_value").alias("value"),
            F.lit(0).alias("step"),
        )
        store.commit(
            run_table_changes(
                store,
                new_entries.select("run_id", "experiment_id").distinct(),
                params,
                metrics,
            )
        )
    return entries


def _build_tracking_entries(
    split_metrics: DataFrame, run_params: DataFrame
) -> DataFrame:
    run_cols = ["run_id", "experiment_id"]
    metric_cols = [F.col("rmse").alias("RMSE"), F.col("r2").alias("R2")]
    metrics = (
        split_metrics.unpivot(
            [*run_cols, "split"], metric_cols, "measure", "metric_value"
        )
        .filter(F.col("metric_value").isNotNull())
        .select(
            *run_cols,
            F.lit("metric").alias("kind"),
            F.concat_ws(" ", "measure", "split").alias("key"),
            "metric_value",
        )
    )
    params = (
        run_params.filter(F.col("key").isin(*PARAM_KEYS.values()))
        .distinct()
        .join(split_metrics.select(*run_cols).distinct(), "run_id")
        .select(
            *run_cols,
            F.lit("param").alias("kind"),
            "key",
            F.col("value").alias("param_value"),
        )
    )
    return params.unionByName(metrics, allowMissingColumns=True)
