"""Jobs that inspect, export and compact tables written by other jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fareloom.sources.store import Replace, Store


def show_table(spark: SparkSession, store: str, table: str) -> DataFrame:
    """Read a table from a job's output or from a registry."""
    return Store(spark, store).read(table)


def export_table(spark: SparkSession, store: str, table: str, output: str) -> DataFrame:
    """Export a table to a new directory of plain Parquet files for use by other tools."""
    Store(spark, store).read(table).write.parquet(output)
    return spark.read.parquet(output)


def compact_table(spark: SparkSession, store: str, table: str) -> DataFrame:
    """Compact a table with many appends into a single directory and return it.

    The old directories can be deleted once no reader is using them.
    """
    table_store = Store(spark, store)
    table_store.commit({table: Replace(table_store.read(table).hint("rebalance"))})
    return table_store.read(table)
