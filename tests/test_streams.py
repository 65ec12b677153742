"""Tests that streams interrupted around a commit resume without losing or duplicating data."""

import os
from random import Random

import pytest
from pyspark.errors import StreamingQueryException
from fareloom.plans import streams
from fareloom.registry.saved_models import UnknownModelError
from fareloom.streaming import learning, registry
from fareloom.streaming.ingest import ingest_arriving_files
from fareloom.streaming.runner import StreamOptions
from tests.support import (
    as_if_on,
    assert_same_rows,
    collect_dicts,
    stop_at_commit,
    read_stored_rows,
    write_table,
)

ONE_FILE_PER_BATCH = StreamOptions(files_per_batch=1, state_partitions=2)


def split_into_three_files(data_dir: str, table_name: str, output_dir) -> str:
    rows = [tuple(row.values()) for row in read_stored_rows(data_dir, table_name)]
    for i in range(3):
        write_table(output_dir / table_name / f"{i}.parquet", table_name, rows[i::3])
    return str(output_dir / table_name)


def run_with_two_restarts(start_query) -> None:
    """Run a stream to completion, restarting it after two injected failures.

    The first occurs just before the second batch's store commit. The second occurs just after that commit,
    but before Spark commits the batch to its checkpoint.
    """
    for injected_failure in (stop_at_commit(2), stop_at_commit(1, after=True)):
        with injected_failure, pytest.raises(StreamingQueryException, match="Stopped"):
            start_query().awaitTermination()
    start_query().awaitTermination()


def test_online_learning_improves_champion_and_is_independent_of_cluster_size(
    spark, medium_data
):
    def collect_snapshots(cores: int) -> list[dict]:
        with as_if_on(spark, cores):
            return collect_dicts(
                streams.stream_update_fare_model(spark, medium_data).orderBy("version")
            )

    small_cluster_rows = collect_snapshots(2)
    large_cluster_rows = collect_snapshots(16)
    assert (
        len(small_cluster_rows) == 3
        and small_cluster_rows[-1]["challenger_rmse"]
        < small_cluster_rows[-1]["champion_rmse"]
    )
    assert_same_rows(small_cluster_rows, large_cluster_rows)


def test_online_learning_requires_saved_champion_model(spark, tmp_path):
    with pytest.raises(UnknownModelError):
        learning.update_champion(spark, tmp_path, tmp_path)
