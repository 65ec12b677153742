"""Aggregate expressions for regression metrics and linear fits. All support map-side partial aggregation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fareloom.functions.numeric import as_column


def mse(
    label: Column | str = "label", prediction: Column | str = "prediction"
) -> Column:
    return F.avg((as_column(label) - as_column(prediction)) ** 2)


def rmse(
    label: Column | str = "label", prediction: Column | str = "prediction"
) -> Column:
    return F.sqrt(mse(label, prediction))


def r2(
    label: Column | str = "label", prediction: Column | str = "prediction"
) -> Column:
    """Compute the coefficient of determination, which may be negative, over rows where both values are non-null.

    Returns null for fewer than two rows. For a constant label, returns 1 if the predictions are exact and 0 otherwise.
    """
    paired_label = F.when(as_column(prediction).isNotNull(), as_column(label))
    mean_squared_error = mse(label, prediction)
    return (
        F.when(F.count(paired_label) < 2, None)
        .when(
            F.min(paired_label) == F.max(paired_label),
            (mean_squared_error == 0).cast("double"),
        )
        .otherwise(1 - F.try_divide(mean_squared_error, F.var_pop(paired_label)))
    )


def least_squares_line(
    y: Column | str, x: Column | str, min_range: float
) -> tuple[Column, Column]:
    """Return the slope and intercept of ``y`` regressed on ``x``, or nulls if ``x`` spans less than ``min_range``."""
    has_min_range = F.max(x) - F.min(x) >= min_range
    return F.when(has_min_range, F.regr_slope(y, x)), F.when(
        has_min_range, F.regr_intercept(y, x)
    )
