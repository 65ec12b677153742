"""Streaming ingestion of CSV files into the trips table."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fareloom.jobs.ingest import line_reports
from fareloom.operators.deliveries import newest_deliveries
from fareloom.session import scratch_tables
from fareloom.sources.lines import is_line_table, scan_text
from fareloom.sources.partitions import (
    IDS_PER_RANGE,
    partition_by_id_range,
    get_affected_partitions,
)
from fareloom.sources.store import Append, ReplacePartitions
from fareloom.sources.trip_csv import good_lines, parse_lines
from fareloom.streaming.runner import (
    MicroBatch,
    StreamOptions,
    read_stream,
    start_stream,
    create_stream_reader,
)


def ingest_arriving_files(
    spark: SparkSession,
    source: str,
    output: str,
    pace: StreamOptions = StreamOptions(),
    ids_per_range: int = IDS_PER_RANGE,
) -> StreamingQuery:
    """Upsert records into ``trips`` as complete CSV files arrive in the source directory.

    Stored trips retain their source file and line number and are deduplicated against incoming records,
    so the result is independent of arrival order. Invalid lines are appended to ``quarantine`` and counted
    in ``file_counts``. A ``source`` ending in ``.parquet`` is read as tables of numbered lines instead.
    Each batch reads and rewrites only the affected id ranges.
    """
    if is_line_table(source):
        stream_df = read_stream(spark, source, "trip_lines", pace)
    else:
        stream_df = scan_text(spark, create_stream_reader(spark, pace), source)

    def upsert_batch(batch: MicroBatch) -> None:
        with scratch_tables(batch.store.spark) as materialize:
            parsed = parse_lines(batch.rows, materialize)
            candidates_df = good_lines(parsed).withColumn("deliveries", F.lit(1))
            partitions = get_affected_partitions(
                candidates_df, partition_by_id_range("trip_id", ids_per_range)
            )
            if batch.store.has("trips"):
                candidates_df = candidates_df.unionByName(
                    batch.store.read("trips", partitions)
                )
            report_changes = {
                name: Append(df) for name, df in line_reports(parsed).items()
            }
            batch.commit(
                {
                    "trips": ReplacePartitions(
                        newest_deliveries(candidates_df), partitions
                    ),
                    **report_changes,
                }
            )

    return start_stream(stream_df, output, "trips", upsert_batch, pace)
