"""Daily error metrics per run, computed from streams of predictions and actual fares."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fareloom.functions.numeric import is_finite
from fareloom.operators.errors import get_fare_labels, residual_sums, summary_from_sums
from fareloom.session import cached
from fareloom.sources.partitions import (
    IDS_PER_RANGE,
    partition_by_id_range,
    partition_by_quarter,
    get_affected_partitions,
)
from fareloom.sources.store import PartitionSet, ReplacePartitions
from fareloom.streaming.runner import (
    MicroBatch,
    StreamOptions,
    read_stream,
    start_stream,
)

_GROUP_KEYS = ["run_id", "day"]


def track_prediction_errors(
    spark: SparkSession,
    trips: str,
    predictions: str,
    output: str,
    pace: StreamOptions = StreamOptions(),
    ids_per_range: int = IDS_PER_RANGE,
) -> StreamingQuery:
    """Join incoming predictions to fare labels and maintain each run's daily error in ``daily_errors``.

    Either side of the join may arrive arbitrarily late, and duplicate predictions count once, so join
    state can never be evicted. A stream-stream join would hold all of it on the executors. Instead, it
    is stored in the ``halves`` table, from which each batch reads only the affected trip id ranges.
    """
    predictions_df = read_stream(spark, predictions, "predictions", pace).filter(
        is_finite("prediction")
    )
    dated_df = predictions_df.select(
        "trip_id", "run_id", F.col("scored_at").cast("date").alias("day"), "prediction"
    )
    stream_df = dated_df.unionByName(
        get_fare_labels(read_stream(spark, trips, "trips", pace)),
        allowMissingColumns=True,
    )
    partition_expr = partition_by_id_range("trip_id", ids_per_range)
    return start_stream(
        stream_df,
        output,
        "daily_errors",
        lambda batch: _process_batch(batch, partition_expr),
        pace,
    )


def _process_batch(batch: MicroBatch, partition_expr: str) -> None:
    state_partitions = get_affected_partitions(batch.rows, partition_expr)
    with cached(_merge_with_join_state(batch, state_partitions)) as state_df, cached(
        _aggregate_new_residuals(state_df)
    ) as sums_df:
        error_partitions = get_affected_partitions(sums_df, partition_by_quarter("day"))
        existing_df = (
            batch.store.read("daily_errors", error_partitions)
            if batch.store.has("daily_errors")
            else sums_df.limit(0)
        )
        totals_df = summary_from_sums(
            sums_df.union(existing_df.select(*sums_df.columns)), _GROUP_KEYS
        )
        batch.commit(
            {
                "halves": ReplacePartitions(state_df.drop("new"), state_partitions),
                "daily_errors": ReplacePartitions(totals_df, error_partitions),
            }
        )


def _merge_with_join_state(batch: MicroBatch, partitions: PartitionSet) -> DataFrame:
    """Union the batch with the join state in ``partitions``, deduplicate, and flag unseen rows as ``new``."""
    state_df = batch.rows.withColumn("new", F.lit(True))
    if batch.store.has("halves"):
        state_df = state_df.unionByName(
            batch.store.read("halves", partitions).withColumn("new", F.lit(False))
        )
    return state_df.groupBy(*batch.rows.columns).agg(F.bool_and("new").alias("new"))


def _aggregate_new_residuals(state_df: DataFrame) -> DataFrame:
    predictions_df = state_df.filter(F.col("label").isNull()).drop("label")
    labels_df = state_df.filter(F.col("label").isNotNull()).select(
        "trip_id", "label", F.col("new").alias("new_fare")
    )
    return (
        predictions_df.join(labels_df, "trip_id")
        .filter(F.col("new") | F.col("new_fare"))
        .groupBy(*_GROUP_KEYS)
        .agg(*residual_sums())
    )
