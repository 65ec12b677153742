"""Partition expressions and upserts that read and rewrite only the affected partitions of a large table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from fareloom.sources.store import PartitionSet, Store, ReplacePartitions

IDS_PER_RANGE = 1_000_000

# Partition ids wrap around at this limit, which bounds the manifest size regardless of key values.
MAX_PARTITIONS = 4096


def partition_by_id_range(key: str, ids_per_range: int = IDS_PER_RANGE) -> str:
    """Return a range partition expression for ids that increase over time.

    New rows touch few partitions, and a late row adds at most one more.
    """
    return f"pmod({key} div {ids_per_range}, {MAX_PARTITIONS})"


def partition_by_quarter(time_col: str) -> str:
    return f"pmod(4 * year({time_col}) + quarter({time_col}), {MAX_PARTITIONS})"


def partition_by_hash(key: str, n_partitions: int = 16) -> str:
    return f"pmod(xxhash64({key}), {n_partitions})"


def get_affected_partitions(df: DataFrame, partition_expr: str) -> PartitionSet:
    return PartitionSet(
        partition_expr,
        {
            partition_id
            for (partition_id,) in df.selectExpr(partition_expr).distinct().collect()
        },
    )


def upsert(
    store: Store,
    table_name: str,
    df: DataFrame,
    keys: Sequence[str],
    partition_expr: str,
    replacing: DataFrame | None = None,
) -> ReplacePartitions:
    """Build a change that upserts ``df`` on ``keys``. If given, ``replacing`` supplies the keys to delete instead.

    ``partition_expr`` must depend only on the keys, which must be non-null. The input is evaluated more than once.
    """
    delete_keys_df = (df if replacing is None else replacing).select(*keys)
    partitions = get_affected_partitions(delete_keys_df, partition_expr)
    if store.has(table_name):
        df = df.unionByName(
            store.read(table_name, partitions).join(
                delete_keys_df, list(keys), "left_anti"
            )
        )
    return ReplacePartitions(df, partitions)
