"""Predicates and guards for numeric columns that may be null, NaN or infinite."""

from __future__ import annotations

import math
from functools import lru_cache, reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

# Added to the variance before taking the square root, so that a constant column normalises to zero.
VARIANCE_EPSILON = 1e-5


def as_column(value: Column | str) -> Column:
    return _cached_col(value) if isinstance(value, str) else value


def is_finite(*values: Column | str) -> Column:
    """Check that none of the values is null, NaN or infinite. The result is never null."""
    return reduce(
        and_,
        (
            _cached_is_finite(value) if isinstance(value, str) else _is_finite(value)
            for value in values
        ),
    )


def finite_or_null(value: Column | str) -> Column:
    return F.when(is_finite(value), as_column(value))


def finite_log(value: Column | str) -> Column:
    """Return the natural logarithm if the value is finite and positive, otherwise null."""
    return F.log(finite_or_null(value))


def standardized(value: Column | str, mean: float, variance: float) -> Column:
    return (as_column(value).cast("double") - mean) / math.sqrt(
        variance + VARIANCE_EPSILON
    )


def _is_finite(value: Column) -> Column:
    """Check finiteness with plain comparisons to allow Parquet predicate pushdown. Spark orders NaN above infinity."""
    return value.isNotNull() & (value > -math.inf) & (value < math.inf)


# Cache the most common expressions, since each Column operator costs about a dozen JVM calls.
_cached_col = lru_cache(F.col)


@lru_cache
def _cached_is_finite(name: str) -> Column:
    return _is_finite(_cached_col(name))
