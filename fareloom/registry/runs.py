"""Queries over training runs, their params and their metrics.

``run_metrics`` is an append-only log: the row with the highest ``seq`` holds a metric's current value.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareloom.functions.numeric import finite_or_null, is_finite
from fareloom.operators.keyed import get_latest_records, top_k
from fareloom.operators.ordered import lag_value, scan_groups, sort_groups, with_rank

FINISHED = "FINISHED"
LOSS_KEY = "loss"

# Map output column names to the keys logged by training jobs.
PARAM_KEYS = {"n_epochs": "n_epochs", "lr": "lr"}
METRIC_KEYS = {
    "rmse_train": "RMSE train",
    "r2_train": "R2 train",
    "rmse_test": "RMSE test",
    "r2_test": "R2 test",
}


def current_metrics(run_metrics: DataFrame, **keys: str) -> DataFrame:
    """Pivot the latest values of the metrics in ``keys`` into columns, with one row per run that has any of them."""
    metric_cols = [
        F.max_by("value", F.when(F.col("key") == key, F.col("seq"))).alias(column)
        for column, key in keys.items()
    ]
    return (
        run_metrics.filter(F.col("key").isin(*keys.values()))
        .groupBy("run_id")
        .agg(*metric_cols)
    )


def pivot_params(run_params: DataFrame, **keys: str) -> DataFrame:
    """Pivot the params in ``keys`` into string columns, with one row per run that has any of them."""
    param_cols = [
        F.max(F.when(F.col("key") == key, F.col("value"))).alias(column)
        for column, key in keys.items()
    ]
    return (
        run_params.filter(F.col("key").isin(*keys.values()))
        .groupBy("run_id")
        .agg(*param_cols)
    )


def search_runs(
    runs: DataFrame,
    run_params: DataFrame,
    run_metrics: DataFrame,
    experiment_ids: Sequence[int] | None = None,
    params: Mapping[str, str] = PARAM_KEYS,
    metrics: Mapping[str, str] = METRIC_KEYS,
) -> DataFrame:
    """Return runs for the given experiments (default: all), ranked newest first, with a column per param and metric."""
    if experiment_ids is not None:
        runs = runs.filter(F.col("experiment_id").isin(list(experiment_ids)))
    ranked_runs = with_rank(
        runs, ["experiment_id"], [F.desc_nulls_last("start_time"), "run_id"]
    )
    if params:
        ranked_runs = ranked_runs.join(
            pivot_params(run_params, **params), "run_id", "left"
        )
    if metrics:
        ranked_runs = ranked_runs.join(
            current_metrics(run_metrics, **metrics), "run_id", "left"
        )
    return ranked_runs


def get_latest_runs(runs: DataFrame) -> DataFrame:
    """Return each experiment's most recently started run, regardless of status, and its run count as ``n_runs``.

    Null start times sort last, and ties are broken by the smallest run ID.
    """
    age = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") - F.col("start_time")
    latest_run = F.min_by(
        F.struct("run_id", "start_time", "status"),
        F.struct(age.isNull(), age, "run_id"),
    )
    latest_runs = runs.groupBy("experiment_id").agg(
        latest_run.alias("newest"), F.count("*").alias("n_runs")
    )
    return latest_runs.select("experiment_id", "newest.*", "n_runs")


def get_best_runs(runs: DataFrame, run_metrics: DataFrame, k: int = 3) -> DataFrame:
    """Return each experiment's top ``k`` finished runs by finite test R2, flagging the latest run if present."""
    scores = current_metrics(
        run_metrics, r2_test=METRIC_KEYS["r2_test"], r2_train=METRIC_KEYS["r2_train"]
    )
    candidates = runs.filter(F.col("status") == FINISHED).join(
        scores.filter(is_finite("r2_test")), "run_id"
    )
    best_runs = top_k(candidates, ["experiment_id"], [F.desc("r2_test"), "run_id"], k)
    latest_runs = get_latest_runs(runs).select(
        "experiment_id", F.col("run_id").alias("latest_run_id")
    )
    return best_runs.join(latest_runs, "experiment_id").select(
        "experiment_id",
        "rank",
        "run_id",
        "r2_test",
        (finite_or_null("r2_train") - F.col("r2_test")).alias("overfit_gap"),
        (F.col("run_id") == F.col("latest_run_id")).alias("is_latest"),
    )


def summarize_params(
    runs: DataFrame, run_params: DataFrame, run_metrics: DataFrame
) -> DataFrame:
    """Aggregate finite test RMSE by experiment, learning rate and epoch count, comparing params as logged strings."""
    params = pivot_params(run_params, **PARAM_KEYS).dropna()
    scores = current_metrics(run_metrics, score=METRIC_KEYS["rmse_test"]).filter(
        is_finite("score")
    )
    best_run = F.min(F.when(F.col("score").isNotNull(), F.struct("score", "run_id")))
    return (
        runs.join(params, "run_id")
        .join(scores, "run_id", "left")
        .groupBy("experiment_id", "lr", "n_epochs")
        .agg(
            F.count("*").alias("n_runs"),
            F.count("score").alias("n_scored"),
            F.avg("score").alias("mean_rmse"),
            best_run["score"].alias("best_rmse"),
            best_run["run_id"].alias("best_run_id"),
        )
    )


def summarize_loss_curves(run_metrics: DataFrame) -> DataFrame:
    """Return each run's first, last and best loss, best step, number of loss increases, and divergence flag."""
    loss_records = run_metrics.filter(F.col("key") == LOSS_KEY).select(
        "run_id", "step", "value", "seq"
    )
    loss_curves = sort_groups(
        get_latest_records(loss_records, ["run_id", "step"], "seq").drop("seq"),
        ["run_id"],
        ["step"],
    )
    is_finite_loss = is_finite("value")
    return (
        scan_groups(loss_curves, ["run_id"], before=lag_value("value"))
        .groupBy("run_id")
        .agg(
            F.count("*").alias("n_steps"),
            F.min_by("value", "step").alias("first_loss"),
            F.max_by("value", "step").alias("last_loss"),
            F.min(finite_or_null("value")).alias("best_loss"),
            F.min_by("step", F.when(is_finite_loss, F.struct("value", "step"))).alias(
                "best_step"
            ),
            F.count_if(
                is_finite("value", "before") & (F.col("value") > F.col("before"))
            ).alias("n_rises"),
            F.bool_or(~is_finite_loss).alias("diverged"),
        )
    )
