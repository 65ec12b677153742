"""Streaming predictions and aggregations over incoming trips. Late rows are never dropped."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fareloom.functions.numeric import finite_or_null
from fareloom.functions.times import start_of_hour
from fareloom.models.scoring import score
from fareloom.operators.trips import fare_lines, usable_features, with_features
from fareloom.registry.saved_models import load_network
from fareloom.sources.partitions import partition_by_quarter
from fareloom.sources.store import Append, Replace, Store
from fareloom.streaming.runner import (
    StreamOptions,
    read_stream,
    configure_state_store,
    stream_to_table,
    stream_upserts,
)


def score_arriving_trips(
    spark: SparkSession,
    trips: str,
    registry: str,
    run_id: str,
    output: str,
    pace: StreamOptions = StreamOptions(),
) -> StreamingQuery:
    """Score incoming trips with the network saved under ``run_id`` and append the results to ``predictions``."""
    network = load_network(Store(spark, registry).read("saved_models"), run_id)
    scored_df = score(with_features(read_stream(spark, trips, "trips", pace)), network)
    predictions_df = scored_df.select(
        "trip_id", "pickup_datetime", F.lit(run_id).alias("run_id"), "prediction"
    )
    return stream_to_table(predictions_df, output, "predictions", Append, pace)


def track_hourly_fares(
    spark: SparkSession, trips: str, output: str, pace: StreamOptions = StreamOptions()
) -> StreamingQuery:
    """Maintain trip counts, fare statistics and mean distance per local hour in ``hourly_fares``."""
    features_df = with_features(
        read_stream(spark, trips, "trips", pace).filter(
            F.col("pickup_datetime").isNotNull()
        )
    )
    fare = finite_or_null("fare_amount")
    hourly_df = features_df.groupBy(
        start_of_hour("local_time").alias("hour_start")
    ).agg(
        F.count("*").alias("n_trips"),
        F.count(fare).alias("n_fares"),
        F.avg(fare).alias("mean_fare"),
        F.max(fare).alias("max_fare"),
        F.avg("distance").alias("mean_distance"),
    )
    with configure_state_store(spark, pace):
        return stream_upserts(
            hourly_df,
            output,
            "hourly_fares",
            ["hour_start"],
            partition_by_quarter("hour_start"),
            pace,
        )


def track_fare_lines(
    spark: SparkSession, trips: str, output: str, pace: StreamOptions = StreamOptions()
) -> StreamingQuery:
    """Maintain a linear regression of fare on distance per hour of day in ``fare_lines``, over all valid trips so far."""
    regressions_df = fare_lines(
        usable_features(read_stream(spark, trips, "trips", pace)), "hour"
    )
    with configure_state_store(spark, pace):
        return stream_to_table(
            regressions_df, output, "fare_lines", Replace, pace, "complete"
        )
