"""Ranking, lag/lead and running aggregates over groups that may be too large for one task.

A window partitioned by key sends all rows for that key to one task. This module instead range-partitions
by the key and sort columns, splitting a large group into consecutive *slices*, one per partition. Window
functions run within each slice, and a single *carry* row supplies the state needed from the other slices.

    ordered = sort_groups(versions, ["model_name"], ["version"])
    ordered = scan_groups(ordered, ["model_name"], rank=row_number(), best=max_before("score"))
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from fareloom.functions.numeric import as_column
from fareloom.session import checkpoint

SLICE_COLUMN = "_slice"
POSITION_COLUMN = "_position"


@dataclass(frozen=True)
class Scan:
    """A window computation split into three phases so that slices can be processed in parallel."""

    summary: Column
    """The partial aggregate for one slice of a group."""

    carry: Callable[[Column, WindowSpec], Column]
    """Computes a slice's carry from the partial aggregates and an ordered window over the group's slices."""

    result: Callable[[Column, WindowSpec], Column]
    """Computes a row's value from its slice's carry (null for single-slice groups) and a window over the slice."""


def sort_groups(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Range-partition and sort ``df`` into balanced slices for ``scan_groups``. Tied rows stay in the same slice.

    The result is checkpointed because Spark resamples the range boundaries on every evaluation.
    """
    sorted_df = df.repartitionByRange(*keys, *order_by).sortWithinPartitions(
        *keys, *order_by
    )
    index_columns = {
        SLICE_COLUMN: F.spark_partition_id(),
        POSITION_COLUMN: F.monotonically_increasing_id(),
    }
    checkpointed = checkpoint(sorted_df.withColumns(index_columns))
    return checkpointed.withMetadata(
        SLICE_COLUMN, {"count": max(1, checkpointed.rdd.getNumPartitions())}
    )


def scan_groups(df: DataFrame, keys: Sequence[str], **scans: Scan) -> DataFrame:
    """Add one column per scan. ``df`` must come from ``sort_groups``, optionally filtered or with added columns."""
    slice_keys = [*keys, SLICE_COLUMN]
    window = Window.partitionBy(*keys)
    summaries = df.groupBy(*slice_keys).agg(
        *[scan.summary.alias(name) for name, scan in scans.items()]
    )
    carries = summaries.select(
        *[F.col(key).alias(f"_of_{key}") for key in slice_keys],
        *[
            scan.carry(F.col(name), window.orderBy(SLICE_COLUMN)).alias(f"_{name}")
            for name, scan in scans.items()
        ],
        F.count("*").over(window).alias("_n_slices"),
    )
    # Only groups spanning a partition boundary need a carry, so at most two rows per partition are broadcast.
    carries = F.broadcast(carries.filter(F.col("_n_slices") > 1))
    join_condition = [F.col(key).eqNullSafe(F.col(f"_of_{key}")) for key in slice_keys]
    slice_window = Window.partitionBy(*slice_keys).orderBy(POSITION_COLUMN)
    results = {
        name: scan.result(F.col(f"_{name}"), slice_window)
        for name, scan in scans.items()
    }
    # Keep one slice per task. The window's default hash partitioning could colocate slices of a large group.
    repartitioned = df.repartitionById(
        df.schema[SLICE_COLUMN].metadata["count"], SLICE_COLUMN
    )
    return (
        repartitioned.join(carries, join_condition, "left")
        .withColumns(results)
        .drop(*carries.columns)
    )


def with_rank(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add ``rank``, the 1-based row number within each group."""
    return scan_groups(sort_groups(df, keys, order_by), keys, rank=row_number()).drop(
        SLICE_COLUMN, POSITION_COLUMN
    )


def running_count(condition: Column) -> Scan:
    """Count the group's rows that match ``condition``, up to and including the current row."""
    return Scan(
        F.count_if(condition),
        lambda summary, window: F.sum(summary).over(_preceding_frame(window)),
        lambda carry, window: F.zeroifnull(carry)
        + F.count_if(condition).over(_cumulative_frame(window)),
    )


def sum_before(column: Column | str) -> Scan:
    """Sum ``column`` over the group's preceding rows, returning 0 for the first row."""
    return Scan(
        F.sum(column),
        lambda summary, window: F.sum(summary).over(_preceding_frame(window)),
        lambda carry, window: F.zeroifnull(carry)
        + F.zeroifnull(F.sum(column).over(_preceding_frame(window))),
    )


def row_number() -> Scan:
    return running_count(F.lit(True))


def group_size() -> Scan:
    return Scan(
        F.count("*"),
        lambda summary, window: F.sum(summary).over(_unbounded_frame(window)),
        lambda carry, window: F.coalesce(
            carry, F.count("*").over(_unbounded_frame(window))
        ),
    )


def max_before(column: Column | str) -> Scan:
    """Return the maximum non-null value over the group's preceding rows."""
    return Scan(
        F.max(column),
        lambda summary, window: F.max(summary).over(_preceding_frame(window)),
        lambda carry, window: F.greatest(
            carry, F.max(column).over(_preceding_frame(window))
        ),
    )


def last_non_null(column: Column | str) -> Scan:
    """Forward-fill ``column`` with the last non-null value up to and including the current row."""
    return Scan(
        F.max_by(column, F.when(as_column(column).isNotNull(), F.col(POSITION_COLUMN))),
        lambda summary, window: F.last(summary, ignorenulls=True).over(
            _preceding_frame(window)
        ),
        lambda carry, window: F.coalesce(
            F.last(column, ignorenulls=True).over(_cumulative_frame(window)), carry
        ),
    )


def lag_value(column: Column | str) -> Scan:
    """Return the previous row's value, or null for the group's first row."""
    return _offset_scan(column, F.max_by, F.lag)


def lead_value(column: Column | str) -> Scan:
    """Return the next row's value, or null for the group's last row."""
    return _offset_scan(column, F.min_by, F.lead)


def _offset_scan(
    column: Column | str, boundary_agg: Callable, offset_fn: Callable
) -> Scan:
    def result(carry: Column, window: WindowSpec) -> Column:
        return F.when(
            offset_fn(POSITION_COLUMN).over(window).isNull(), carry
        ).otherwise(offset_fn(column).over(window))

    return Scan(
        boundary_agg(column, POSITION_COLUMN),
        lambda summary, window: offset_fn(summary).over(window),
        result,
    )


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
