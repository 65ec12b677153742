"""Helpers for reading input tables and converting small fitted results to DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fareloom.functions.times import to_utc_ntz
from fareloom.schema import TABLE_SCHEMAS
from fareloom.sources.files import Location
from fareloom.sources.store import Store


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema to skip schema inference."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_input(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read the table ``name`` if ``path`` is a store that contains it; otherwise read ``path`` as Parquet.

    Time zone-aware timestamps are converted to ``timestamp_ntz`` in UTC, consistent with all other timestamps.
    """
    store = Store(spark, path) if Location(spark, path).is_folder() else None
    df = (
        store.read(name) if store and store.has(name) else spark.read.parquet(str(path))
    )
    tz_aware_cols = [
        column for column, data_type in df.dtypes if data_type == "timestamp"
    ]
    return df.withColumns({column: to_utc_ntz(column) for column in tz_aware_cols})


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence | Mapping], schema: str
) -> DataFrame:
    """Create a small DataFrame through Arrow, so that evaluating it does not start a Python worker."""
    struct = StructType.fromDDL(schema)
    records = [
        row if isinstance(row, Mapping) else dict(zip(struct.names, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    ).coalesce(1)


def repartition_if_few_splits(df: DataFrame, key: str) -> DataFrame:
    """Repartition a table scan with few file splits to increase parallelism before expensive per-row work.

    A scan that already has enough splits for the cluster is returned unchanged, avoiding a shuffle.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    n_splits = df.rdd.getNumPartitions()
    return (
        df.repartition(min(n_cores, 4 * n_splits), key)
        if 0 < 2 * n_splits <= n_cores
        else df
    )
