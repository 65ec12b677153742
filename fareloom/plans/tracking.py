"""Queries for tracking experiments and their runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fareloom.jobs.evaluate import log_evaluations
from fareloom.plans.inputs import tables, create_scratch_store
from fareloom.registry import experiments, runs
from fareloom.sources.tables import read_table, table_path


def log_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log an evaluation of each run's predictions as a new run. Return one row per logged param or metric."""
    trips_path = table_path(data_dir, "trips")
    predictions_path = table_path(data_dir, "predictions")
    return log_evaluations(
        spark, trips_path, predictions_path, create_scratch_store(spark, data_dir)
    )


def experiment_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the experiments whose names match each requested prefix, ranked by most recent update."""
    return experiments.search_experiments(
        *tables(spark, data_dir, "release_requests", "experiments")
    )


def latest_experiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recently updated experiment for each requested prefix."""
    return experiments.latest_experiments(
        *tables(spark, data_dir, "release_requests", "experiments")
    )


def search_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each experiment's runs, ranked newest first, with one column per param and metric."""
    return runs.search_runs(
        *tables(spark, data_dir, "runs", "run_params", "run_metrics")
    )


def latest_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each experiment's most recently started run, which is the one used for model registration."""
    return runs.get_latest_runs(read_table(spark, data_dir, "runs"))


def best_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each experiment's top three finished runs by test R2, flagging the latest run if present."""
    return runs.get_best_runs(*tables(spark, data_dir, "runs", "run_metrics"))


def param_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise test RMSE by experiment, learning rate and epoch count."""
    return runs.summarize_params(
        *tables(spark, data_dir, "runs", "run_params", "run_metrics")
    )


def loss_curve_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's first and last loss, its best epoch, and whether the loss increased or diverged."""
    return runs.summarize_loss_curves(read_table(spark, data_dir, "run_metrics"))
