"""Replay stored tables through a streaming job to backfill its output."""

from __future__ import annotations

import math
from collections.abc import Iterator
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareloom.session import new_scratch_path
from fareloom.sources.files import Location
from fareloom.streaming.runner import StreamOptions

REPLAY_BATCHES = 3


def prepare_replay_sources(
    *dfs: DataFrame, n_batches: int = REPLAY_BATCHES
) -> tuple[list[str], StreamOptions]:
    """Return source directories and stream options for replaying Parquet scans in ``n_batches`` micro-batches.

    A table with enough files in a single directory is streamed in place. Others are first split into staging files.
    """
    source_dirs, file_counts = zip(*(_stage_replay_files(df, n_batches) for df in dfs))
    files_per_batch = max(1, math.ceil(max(file_counts) / n_batches))
    shuffle_partitions = int(
        dfs[0].sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return list(source_dirs), StreamOptions(
        files_per_batch, state_partitions=min(4 * files_per_batch, shuffle_partitions)
    )


def write_batches_by_key(
    df: DataFrame, key: str, landing_dir: str, n_batches: int = REPLAY_BATCHES
) -> Iterator[None]:
    """Write ``df`` to ``landing_dir`` in batches, yielding after each. Rows with the same ``key`` share a batch.

    Each batch is published by an atomic directory rename, so a large group arrives together without
    having to be written by a single task.
    """
    spark = df.sparkSession
    staging_dir = Location(spark, new_scratch_path(spark, "deliveries"))
    df.withColumn("delivery", F.pmod(F.xxhash64(key), F.lit(n_batches))).write.parquet(
        staging_dir.uri, partitionBy="delivery"
    )
    for batch_id in range(n_batches):
        batch_dir = staging_dir / f"delivery={batch_id}"
        if not batch_dir.exists():
            df.limit(0).write.parquet(batch_dir.uri)
        batch_dir.rename(Location(spark, landing_dir) / f"delivery-{batch_id}")
        yield


def _stage_replay_files(df: DataFrame, n_batches: int) -> tuple[str, int]:
    spark, files = df.sparkSession, df.inputFiles()
    parent_dirs = {unquote(file.rpartition("/")[0]) for file in files}
    if len(files) >= n_batches and len(parent_dirs) == 1:
        return parent_dirs.pop(), len(files)
    staging_dir = new_scratch_path(spark, "arrivals")
    n_files = n_batches * max(1, df.rdd.getNumPartitions())
    df.write.option("maxRecordsPerFile", math.ceil(df.count() / n_files)).parquet(
        staging_dir
    )
    return staging_dir, len(
        spark.read.schema(df.schema).parquet(staging_dir).inputFiles()
    )
