"""Shared streaming utilities: file source readers and exactly-once micro-batch commits."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from fareloom.schema import TABLE_SCHEMAS
from fareloom.session import cached, configured
from fareloom.sources.partitions import upsert
from fareloom.sources.store import Change, Store

_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamOptions:
    """Batch size, trigger and state partitioning options for a streaming query."""

    files_per_batch: int | None = None

    interval: str | None = None
    """Trigger interval, such as '1 minute'. If unset, the query processes all available data and stops."""

    state_partitions: int | None = None
    """Number of state store partitions; defaults to the session's shuffle partitions. Spark fixes this
    when the query first starts, and each partition adds overhead to every batch."""


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch and the store snapshot taken before it is applied."""

    number: int
    rows: DataFrame
    store: Store
    stream_name: str

    def commit(self, changes: dict[str, Change]) -> None:
        """Commit the changes atomically with the batch id, so that the batch can't be applied twice."""
        self.store.commit(changes, marks={self.stream_name: self.number})


def create_stream_reader(
    spark: SparkSession, options: StreamOptions
) -> DataStreamReader:
    """Create a stream reader that discovers files recursively, regardless of their modification time."""
    reader = spark.readStream.options(recursiveFileLookup=True, maxFileAge="36500d")
    return (
        reader.option("maxFilesPerTrigger", options.files_per_batch)
        if options.files_per_batch
        else reader
    )


def read_stream(
    spark: SparkSession, source_dir: str, table_name: str, options: StreamOptions
) -> DataFrame:
    """Stream the Parquet files under ``source_dir`` using the declared schema of ``table_name``."""
    return (
        create_stream_reader(spark, options)
        .schema(TABLE_SCHEMAS[table_name])
        .parquet(str(source_dir))
    )


def start_stream(
    stream_df: DataFrame,
    output: str,
    name: str,
    batch_handler: Callable[[MicroBatch], None],
    options: StreamOptions,
    mode: str = "append",
) -> StreamingQuery:
    """Start or resume a query that calls ``batch_handler`` for each batch not yet committed to the ``output`` store."""
    version = None

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        nonlocal version
        store = Store(batch_df.sparkSession, output, known=version)
        version, last_committed_id = store.version, store.mark(name)
        if last_committed_id is None or batch_id > last_committed_id:
            batch_handler(MicroBatch(batch_id, batch_df, store, name))
        elif batch_id == last_committed_id:
            # The query stopped between the store's commit and Spark's. Consume the batch to update Spark's state.
            batch_df.write.format("noop").mode("append").save()
        else:
            raise RuntimeError(
                f"the checkpoint of stream {name!r} is older than the tables at {output}"
            )

    trigger = (
        {"processingTime": options.interval}
        if options.interval
        else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.outputMode(mode)
        .trigger(**trigger)
        .foreachBatch(process_batch)
    )
    return writer.option("checkpointLocation", f"{output}/_streams/{name}").start()


def stream_to_table(
    stream_df: DataFrame,
    output: str,
    table_name: str,
    build_change: Callable[[DataFrame], Change],
    options: StreamOptions,
    mode: str = "append",
) -> StreamingQuery:
    """Start a query that commits each batch to a single table, using the change returned by ``build_change``."""
    return start_stream(
        stream_df,
        output,
        table_name,
        lambda batch: batch.commit({table_name: build_change(batch.rows)}),
        options,
        mode,
    )


def stream_upserts(
    aggregated_df: DataFrame,
    output: str,
    table_name: str,
    keys: Sequence[str],
    partition_expr: str,
    options: StreamOptions,
    enrich: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> StreamingQuery:
    """Upsert a streaming aggregation into a table partitioned by ``partition_expr``.

    ``enrich`` may add columns to each batch of updates.
    """

    def upsert_batch(batch: MicroBatch) -> None:
        with cached(batch.rows) as updates_df:
            batch.commit(
                {
                    table_name: upsert(
                        batch.store,
                        table_name,
                        enrich(updates_df),
                        keys,
                        partition_expr,
                        replacing=updates_df,
                    )
                }
            )

    return start_stream(
        aggregated_df, output, table_name, upsert_batch, options, "update"
    )


def configure_state_store(
    spark: SparkSession, options: StreamOptions, on_disk: bool = False
) -> AbstractContextManager[None]:
    """Temporarily apply state store settings. A query started in this context keeps its own copy of them.

    Rows may arrive arbitrarily late, so no watermark bounds the state. If state grows with the input,
    set ``on_disk`` to use RocksDB. Explicit session settings take precedence over the RocksDB defaults.
    """
    settings = {
        key: value
        for key, value in _ROCKSDB_STATE_SETTINGS.items()
        if on_disk and spark.conf.get(key, None) is None
    }
    if options.state_partitions:
        settings["spark.sql.shuffle.partitions"] = str(options.state_partitions)
    return configured(spark, settings)
