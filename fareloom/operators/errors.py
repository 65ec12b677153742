"""Error analysis comparing served fare predictions with actual fares."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareloom.functions import metrics
from fareloom.functions.numeric import is_finite
from fareloom.operators.keyed import top_k
from fareloom.operators.ordered import group_size, row_number, scan_groups, sort_groups

RESIDUAL_SUM_COLUMNS = ("residual_sum", "square_sum")


def residual() -> Column:
    return F.col("label") - F.col("prediction")


def residual_summary() -> list[Column]:
    """Return aggregate expressions for the row count, mean residual and RMSE."""
    return [
        F.count("*").alias("n_pairs"),
        F.avg(residual()).alias("mean_residual"),
        metrics.rmse().alias("rmse"),
    ]


def residual_sums() -> list[Column]:
    """Return partial aggregates that ``summary_from_sums`` can merge across groups or batches."""
    return [
        F.count("*").alias("n_pairs"),
        F.sum(residual()).alias("residual_sum"),
        F.sum(residual() ** 2).alias("square_sum"),
    ]


def summary_from_sums(sums: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge ``residual_sums`` by key and compute ``mean_residual`` and ``rmse`` from the totals."""
    totals = sums.groupBy(*keys).agg(
        *[F.sum(name).alias(name) for name in ("n_pairs", *RESIDUAL_SUM_COLUMNS)]
    )
    return totals.withColumns(
        {
            "mean_residual": F.col("residual_sum") / F.col("n_pairs"),
            "rmse": F.sqrt(F.col("square_sum") / F.col("n_pairs")),
        }
    )


def join_labels(predictions: DataFrame, trips: DataFrame) -> DataFrame:
    """Inner-join deduplicated predictions to fares. Non-finite values are kept, but get a null ``residual``."""
    deduplicated = predictions.select("trip_id", "run_id", "prediction").dropDuplicates(
        ["trip_id", "run_id"]
    )
    joined = deduplicated.join(
        trips.select("trip_id", F.col("fare_amount").alias("label")), "trip_id"
    )
    valid_residual = F.when(is_finite("label", "prediction"), residual())
    return joined.select(
        "trip_id", "run_id", "label", "prediction", valid_residual.alias("residual")
    )


def distinct_finite_predictions(predictions: DataFrame) -> DataFrame:
    """Return the distinct finite predictions. Map-side aggregation removes duplicates before the shuffle."""
    return (
        predictions.filter(is_finite("prediction"))
        .select("trip_id", "run_id", "prediction")
        .distinct()
    )


def get_fare_labels(trips: DataFrame, *keep_columns: Column | str) -> DataFrame:
    return trips.filter(is_finite("fare_amount")).select(
        "trip_id", F.col("fare_amount").alias("label"), *keep_columns
    )


def scored_pairs(
    predictions: DataFrame, trips: DataFrame, *trip_columns: Column | str
) -> DataFrame:
    """Join distinct finite predictions to finite trip fares (as ``label``), including any ``trip_columns``."""
    return distinct_finite_predictions(predictions).join(
        get_fare_labels(trips, *trip_columns), "trip_id"
    )


def regression_metrics_by(scored: DataFrame, *keys: str) -> DataFrame:
    """Compute ``n_trips``, ``rmse`` and ``r2`` of ``prediction`` against ``label`` for each group."""
    return scored.groupBy(*keys).agg(
        F.count("*").alias("n_trips"),
        metrics.rmse().alias("rmse"),
        metrics.r2().alias("r2"),
    )


def errors_by_segment(pairs: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute the ``residual_summary`` metrics for each run, feature and level.

    Rows are pre-aggregated by combination of levels, so the unpivot only replicates the partial sums.
    """
    partial_sums = pairs.groupBy("run_id", *features).agg(*residual_sums())
    levels = [F.col(name).cast("string").alias(name) for name in features]
    segments = partial_sums.unpivot(
        ["run_id", "n_pairs", *RESIDUAL_SUM_COLUMNS], levels, "feature", "level"
    )
    return summary_from_sums(segments, ["run_id", "feature", "level"]).drop(
        *RESIDUAL_SUM_COLUMNS
    )


def errors_with_median(pairs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each group's ``residual_summary``, distinct trip count and exact median absolute error.

    Uses a distributed rank because Spark's ``median`` holds all of a group's values in one task's memory.
    """
    pruned = pairs.select(
        *keys, "trip_id", "label", "prediction", F.hash("run_id").alias("run")
    )
    error = F.abs(residual())
    ranked = scan_groups(
        sort_groups(pruned, keys, [error, "trip_id", "run"]),
        keys,
        rank=row_number(),
        n=group_size(),
    )
    is_median_row = (2 * F.col("rank") - F.col("n")).between(0, 2)
    summary = ranked.groupBy(*keys).agg(
        *residual_summary(),
        F.count_distinct("trip_id").alias("n_trips"),
        F.avg(F.when(is_median_row, error)).alias("median_error"),
    )
    return summary.select(
        *keys, "n_pairs", "n_trips", "mean_residual", "rmse", "median_error"
    )


def calibration(pairs: DataFrame, bin_width: float) -> DataFrame:
    """Compare mean predicted and actual fares per run and prediction bin. Each bin starts at ``lower_edge``."""
    prediction = F.col("prediction")
    # Avoid Spark's ``floor``: it returns a 64-bit integer, which an extreme prediction would overflow.
    rounded = F.rint(prediction / bin_width)
    bin_index = F.when(rounded > prediction / bin_width, rounded - 1).otherwise(rounded)
    return pairs.groupBy("run_id", (bin_index * bin_width).alias("lower_edge")).agg(
        F.count("*").alias("n_pairs"),
        F.avg(prediction).alias("mean_prediction"),
        F.avg("label").alias("mean_label"),
        metrics.rmse().alias("rmse"),
    )


def top_k_errors(pairs: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` largest absolute errors per run, breaking ties by ascending trip ID."""
    errors = pairs.withColumn("abs_error", F.abs(residual()))
    largest_errors = top_k(errors, ["run_id"], [F.desc("abs_error"), "trip_id"], k)
    return largest_errors.select(
        "run_id", "rank", "trip_id", "label", "prediction", "abs_error"
    )
