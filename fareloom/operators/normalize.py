"""Standardisation of numeric columns and feature drift monitoring against a model's saved statistics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareloom.functions.numeric import VARIANCE_EPSILON, finite_or_null, standardized


def standardize(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Standardise each column using the mean and population variance of its finite values.

    Non-finite values become null.
    """
    cleaned = df.withColumns(
        {name: finite_or_null(F.col(name).cast("double")) for name in columns}
    )
    statistics = cleaned.agg(
        *[F.array(F.avg(name), F.var_pop(name)) for name in columns]
    ).first()
    return cleaned.withColumns(
        {
            name: standardized(name, mean or 0.0, variance or 0.0)
            for name, (mean, variance) in zip(columns, statistics)
        }
    )


def compute_drift(
    df: DataFrame, period_column: str, features: Sequence[str], saved_models: DataFrame
) -> DataFrame:
    """Compute mean and variance drift from the saved statistics for each model, period and feature.

    The input is aggregated to one row per period and feature before it is joined to the models.
    """

    def summarize_feature(name: str) -> Column:
        return F.struct(
            F.lit(name).alias("feature"),
            F.avg(name).alias("mean"),
            F.var_pop(name).alias("variance"),
        )

    observed = (
        df.groupBy(period_column)
        .agg(
            F.count("*").alias("n_trips"),
            F.array(*map(summarize_feature, features)).alias("summaries"),
        )
        .select(period_column, "n_trips", F.inline("summaries"))
    )
    baseline = saved_models.select("run_id", F.inline("numerics")).select(
        "run_id",
        "feature",
        F.col("mean").cast("double").alias("stored_mean"),
        (F.col("variance").cast("double") + VARIANCE_EPSILON).alias("stored_variance"),
    )
    return observed.join(baseline, "feature").select(
        "run_id",
        period_column,
        "feature",
        "n_trips",
        "mean",
        ((F.col("mean") - F.col("stored_mean")) / F.sqrt("stored_variance")).alias(
            "mean_shift"
        ),
        ((F.col("variance") + VARIANCE_EPSILON) / F.col("stored_variance")).alias(
            "variance_ratio"
        ),
    )
