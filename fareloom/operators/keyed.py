"""Skew-tolerant deduplication, top-k and join operations by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareloom.operators.ordered import with_rank
from fareloom.session import checkpoint

# Size limits for broadcasting a derived table.
SMALL_TABLE_ROWS = 200_000
SMALL_TABLE_BYTES = 32 * 2**20


def get_latest_records(
    rows: DataFrame, keys: Sequence[str], sequence_column: str
) -> DataFrame:
    """Return the latest record per key by ``sequence_column``. Each task shuffles at most one row per key."""
    value_columns = [name for name in rows.columns if name not in keys]
    return rows.groupBy(*keys).agg(
        *[F.max_by(name, sequence_column).alias(name) for name in value_columns]
    )


def top_k(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows per key with a 1-based ``rank``.

    Spark's window group limit also applies before the shuffle, which reduces skew from hot keys.
    It only works up to a configured threshold, so a larger ``k`` falls back to ``with_rank``.
    """
    threshold = int(
        rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    if k > threshold:
        ranked = with_rank(rows, keys, order_by)
    else:
        ranked = rows.withColumn(
            "rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        )
    return ranked.filter(F.col("rank") <= k).withColumn(
        "rank", F.col("rank").cast("int")
    )


def join_lookup(
    rows: DataFrame, lookup: DataFrame, join_keys: str | list[str], how: str = "left"
) -> DataFrame:
    """Join potentially skewed ``rows`` to a derived ``lookup`` table with one row per key.

    Adaptive query execution splits a skewed partition only if both sides read directly from the join's
    own shuffle. A table just grouped by the join key would skip that shuffle, leaving the hot key in a
    single task. Rebalancing it first keeps the join eligible for skew join optimisation.
    """
    return rows.join(lookup.hint("rebalance"), join_keys, how)


def broadcast_if_few_rows(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow, materialised table if its row count is within the limit."""
    return F.broadcast(df) if df.count() <= SMALL_TABLE_ROWS else df


def is_small(df: DataFrame) -> bool:
    """Check whether a materialised table is within the broadcast limits, without collecting its rows."""
    row_bytes = F.octet_length(F.struct("*").cast("string"))
    n_rows, n_bytes = df.agg(F.count("*"), F.zeroifnull(F.sum(row_bytes))).first()
    return n_rows <= SMALL_TABLE_ROWS and n_bytes <= SMALL_TABLE_BYTES


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` and add a broadcast hint if the result is small; otherwise let Spark plan the join.

    Intended for derived tables, whose size the planner can only estimate until the other side of the join
    has already been shuffled.
    """
    checkpointed = checkpoint(rows)
    return F.broadcast(checkpointed) if is_small(checkpointed) else checkpointed
