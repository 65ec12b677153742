"""Helpers that give queries read-only access to the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareloom.session import new_scratch_path
from fareloom.sources.store import Store
from fareloom.sources.tables import read_table


def tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def create_scratch_store(spark: SparkSession, data_dir: str) -> str:
    """Create a scratch store initialised from the tables in ``data_dir`` and return its URI. No rows are copied."""
    store = Store(spark, new_scratch_path(spark, "tables"))
    store.start_from(data_dir)
    return store.root.uri


def get_default_run_id(spark: SparkSession, data_dir: str) -> str:
    """Return the smallest run ID with a saved model, for use by single-model queries."""
    return read_table(spark, data_dir, "saved_models").agg(F.min("run_id")).first()[0]
