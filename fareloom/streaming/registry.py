"""Incrementally maintain current metrics and aliases from their event logs, tolerating late and duplicate rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from fareloom.sources.partitions import partition_by_hash
from fareloom.sources.store import Store
from fareloom.streaming.runner import (
    StreamOptions,
    read_stream,
    configure_state_store,
    stream_upserts,
)


def track_run_metrics(
    spark: SparkSession,
    run_metrics: str,
    output: str,
    pace: StreamOptions = StreamOptions(),
) -> StreamingQuery:
    """Maintain the latest value and write count of each run's metrics in ``current_metrics``."""
    keys = ["run_id", "key"]
    events_df = read_stream(spark, run_metrics, "run_metrics", pace).dropDuplicates(
        ["seq"]
    )
    latest_df = events_df.groupBy(*keys).agg(
        F.max_by("value", "seq").alias("value"),
        F.max_by("step", "seq").alias("step"),
        F.max("seq").alias("seq"),
        F.count("*").alias("n_writes"),
    )
    with configure_state_store(spark, pace, on_disk=True):
        return stream_upserts(
            latest_df,
            output,
            "current_metrics",
            keys,
            partition_by_hash("run_id"),
            pace,
        )
