"""Bounded-size sketches for statistics that would otherwise need a full sort or shuffle.

A table with a million input splits produces a million sketches, too many for one task to merge. They are
merged in two stages: first within groups of adjacent partitions, then across those groups.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from fareloom.functions.hashing import seeded_hash
from fareloom.functions.numeric import finite_or_null, is_finite
from fareloom.operators.profile import nan_to_null
from fareloom.schema import DEFAULT_SEED
from fareloom.session import checkpoint
from fareloom.sources.tables import create_local_df

TASKS_PER_MERGE = 512

# A Theta sketch with 2**14 entries is exact up to that many distinct values, with a 0.8% standard error beyond.
DISTINCT_SKETCH_BITS = 14


def column_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    percentiles: Sequence[int],
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate quantiles of each column's finite values in one pass, within a normalised ``rank_error``."""
    k = _quantile_sketch_size(rank_error)
    cleaned = df.select(
        *[finite_or_null(name).cast("double").alias(name) for name in columns]
    )
    partial = _group_by_adjacent_partitions(cleaned).agg(
        *[F.kll_sketch_agg_double(name, k).alias(name) for name in columns]
    )
    return _extract_quantiles(
        partial.unpivot([], list(columns), "column_name", "sketch"),
        "column_name",
        percentiles,
        k,
    )


def group_quantiles(
    df: DataFrame,
    key: str,
    column: Column,
    percentiles: Sequence[int],
    rank_error: float = 0.005,
) -> DataFrame:
    """Estimate quantiles of ``column`` for each key, within a normalised ``rank_error`` per key."""
    k = _quantile_sketch_size(rank_error)
    partial = _group_by_adjacent_partitions(df, key).agg(
        F.kll_sketch_agg_double(column, k).alias("sketch")
    )
    return _extract_quantiles(partial, key, percentiles, k)


def distinct_profile(df: DataFrame) -> DataFrame:
    """Return the exact non-missing count and approximate distinct count for each column."""

    def summarize_column(name: str) -> Column:
        hashed = F.when(F.col(name).isNotNull(), F.xxhash64(name))
        sketch = F.theta_sketch_agg(hashed, DISTINCT_SKETCH_BITS)
        return F.struct(F.count(name).alias("n"), sketch.alias("sketch")).alias(name)

    partial = _group_by_adjacent_partitions(nan_to_null(df)).agg(
        *map(summarize_column, df.columns)
    )
    estimate = F.theta_sketch_estimate(
        F.theta_union_agg("part.sketch", DISTINCT_SKETCH_BITS)
    )
    return (
        partial.unpivot([], df.columns, "column_name", "part")
        .groupBy("column_name")
        .agg(F.sum("part.n").alias("non_missing"), estimate.alias("n_distinct"))
        .join(
            create_local_df(df.sparkSession, zip(df.columns), "column_name string"),
            "column_name",
            "right",
        )
        .fillna(0)
    )


def frequent_points(
    df: DataFrame, latitude: str, longitude: str, min_share: float = 0.005
) -> DataFrame:
    """Return the coordinates that account for at least ``min_share`` of all finite points, with exact counts.

    Nearly all coordinates are unique, so grouping by them would shuffle the whole table. The first pass
    selects at most ``2 / min_share`` candidates, guaranteed to include every heavy hitter (Misra and
    Gries, 1982). The second pass counts only those candidates.
    """
    finite_df = df.filter(is_finite(latitude, longitude))
    points = finite_df.select(
        latitude, longitude, F.xxhash64(latitude, longitude).alias("point")
    )
    n_candidates = math.ceil(2 / min_share)
    n_tracked = math.ceil(10 / min_share)
    partial = _group_by_adjacent_partitions(points).agg(
        F.expr(f"approx_top_k_accumulate(point, {n_tracked})").alias("sketch")
    )
    # Group by a constant to exclude empty partitions, since the merge can't handle tasks with no sketch.
    top_k_expr = F.expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {n_tracked}), {n_candidates})"
    )
    merged = partial.groupBy(F.lit(True)).agg(top_k_expr.alias("top"))
    candidates = checkpoint(
        merged.select(F.explode("top.item").alias("point"), F.lit(True).alias("kept"))
    )
    flagged = points.join(F.broadcast(candidates), "point", "left")
    # Non-candidates share a single null group so that they still count towards the total.
    group_keys = [
        F.when(F.col("kept"), F.col(name)).alias(name) for name in (latitude, longitude)
    ]
    counts = flagged.groupBy(*group_keys).agg(F.count("*").alias("n_trips"))
    total = counts.agg(F.sum("n_trips")).scalar()
    share = F.when(F.col(latitude).isNotNull(), F.col("n_trips") / total)
    return counts.filter(share >= min_share)


def uniform_sample(
    df: DataFrame, key: str, size: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample the ``size`` rows with the smallest seeded key hashes, or all rows if there are fewer.

    A plain sort and limit would send ``size`` rows from every task to a single merge. Hashes are uniform, so a
    threshold based on the row count reduces that to about ``2 * size + 400`` rows in total. The probability that
    too few rows pass the filter is below 1e-40.
    """
    fraction = (2 * size + 400) / max(1, df.count())
    max_hash = min(round((fraction - 0.5) * 2**64), 2**63 - 1)
    candidates = df.withColumn("_draw", seeded_hash(seed, key)).filter(
        F.col("_draw") <= max_hash
    )
    return candidates.orderBy("_draw", key).limit(size).drop("_draw")


def _group_by_adjacent_partitions(df: DataFrame, *keys: str) -> GroupedData:
    return df.withColumn(
        "_merge", F.floor(F.spark_partition_id() / TASKS_PER_MERGE)
    ).groupBy("_merge", *keys)


def _quantile_sketch_size(rank_error: float) -> int:
    """Return the KLL size k. Rank error is below 3 / k with 99% confidence; 8 / k exceeds six standard deviations."""
    return math.ceil(8 / rank_error)


def _extract_quantiles(
    sketches: DataFrame, key: str, percentiles: Sequence[int], k: int
) -> DataFrame:
    merged = sketches.groupBy(key).agg(
        F.kll_merge_agg_double("sketch", k).alias("sketch")
    )
    n_values = F.kll_sketch_get_n_double("sketch")
    estimates = F.kll_sketch_get_quantile_double(
        "sketch", F.lit([percentile / 100 for percentile in percentiles])
    )
    quantile_map = F.when(
        n_values > 0, F.map_from_arrays(F.lit(list(percentiles)), estimates)
    )
    exploded = merged.select(
        key,
        n_values.alias("n_values"),
        F.explode(quantile_map).alias("percent", "quantile"),
    )
    return exploded.select(key, "percent", "n_values", "quantile")
