"""Replay historical data through the streaming jobs in micro-batches. Each query returns its final output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fareloom.operators.errors import RESIDUAL_SUM_COLUMNS
from fareloom.plans.inputs import get_default_run_id, tables, create_scratch_store
from fareloom.registry.saved_models import UnknownModelError
from fareloom.session import new_scratch_path
from fareloom.sources.store import Store
from fareloom.sources.tables import create_local_df, read_table
from fareloom.streaming import errors, ingest, learning, registry, trips
from fareloom.streaming.replay import prepare_replay_sources, write_batches_by_key


def stream_ingest_trip_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest whole trip files that arrive out of order, restarting the stream for each batch."""
    input_path = f"{new_scratch_path(spark, 'inbox')}/trip_lines.parquet"
    output_path = new_scratch_path(spark, "stream")
    for _ in write_batches_by_key(
        read_table(spark, data_dir, "trip_lines"), "file_name", input_path
    ):
        ingest.ingest_arriving_files(spark, input_path, output_path).awaitTermination()
    return Store(spark, output_path).read("trips").drop("line_no")


def stream_score_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the fare of each incoming trip using the network with the smallest run ID."""
    (source,), rate_limit = prepare_replay_sources(read_table(spark, data_dir, "trips"))
    run_id = get_default_run_id(spark, data_dir)
    output_path = new_scratch_path(spark, "stream")
    trips.score_arriving_trips(
        spark, source, data_dir, run_id, output_path, rate_limit
    ).awaitTermination()
    return Store(spark, output_path).read("predictions")


def stream_hourly_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trip counts, fares and mean distance per local hour."""
    (source,), rate_limit = prepare_replay_sources(read_table(spark, data_dir, "trips"))
    output_path = new_scratch_path(spark, "stream")
    trips.track_hourly_fares(spark, source, output_path, rate_limit).awaitTermination()
    return Store(spark, output_path).read("hourly_fares")


def stream_fare_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of fare on distance for each hour of the day."""
    (source,), rate_limit = prepare_replay_sources(read_table(spark, data_dir, "trips"))
    output_path = new_scratch_path(spark, "stream")
    trips.track_fare_lines(spark, source, output_path, rate_limit).awaitTermination()
    return Store(spark, output_path).read("fare_lines")


def stream_prediction_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's daily error by joining a stream of predictions to a stream of actual fares."""
    (trip_source, prediction_source), rate_limit = prepare_replay_sources(
        *tables(spark, data_dir, "trips", "predictions")
    )
    output_path = new_scratch_path(spark, "stream")
    errors.track_prediction_errors(
        spark, trip_source, prediction_source, output_path, rate_limit
    ).awaitTermination()
    return Store(spark, output_path).read("daily_errors").drop(*RESIDUAL_SUM_COLUMNS)


def stream_run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the latest value of each metric for every run."""
    (source,), rate_limit = prepare_replay_sources(
        read_table(spark, data_dir, "run_metrics")
    )
    output_path = new_scratch_path(spark, "stream")
    registry.track_run_metrics(
        spark, source, output_path, rate_limit
    ).awaitTermination()
    return Store(spark, output_path).read("current_metrics")


def stream_current_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the model version and run that each alias points to."""
    (source,), rate_limit = prepare_replay_sources(
        read_table(spark, data_dir, "alias_events")
    )
    output_path = new_scratch_path(spark, "stream")
    registry.track_aliases(
        spark, source, data_dir, output_path, rate_limit
    ).awaitTermination()
    return Store(spark, output_path).read("current_aliases")


def stream_update_fare_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally train Challengers from the fare model's Champion and report held-out errors for both.

    If the Champion has no saved network, return a single row with the error message in ``problem``.
    """
    (source,), rate_limit = prepare_replay_sources(read_table(spark, data_dir, "trips"))
    store_path = create_scratch_store(spark, data_dir)
    failures = []
    try:
        learning.update_champion(
            spark, source, store_path, pace=rate_limit
        ).awaitTermination()
    except UnknownModelError as error:
        failures.append((learning.FARE_MODEL, str(error)))
    failure_report = create_local_df(
        spark, failures, "model_name string, problem string"
    )
    return (
        Store(spark, store_path)
        .read("model_snapshots")
        .unionByName(failure_report, allowMissingColumns=True)
    )
