"""Minimum covariance determinant (MCD) estimates for any number of strata, using only DataFrame functions.

Starting from the coordinate-wise median, concentration steps (Rousseeuw and Van Driessen, 1999) refit the mean and
covariance to the closest fraction of each stratum until the determinant stops decreasing. A variance floor keeps the
covariance invertible when a feature is constant across most rows.

Each step is one aggregation. Rows are summed into narrow distance bins, and the closest bins form the subset, with
the last one partially weighted. No stratum is ever sorted or collected in one task, and the estimates stay a DataFrame.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareloom.operators.keyed import SMALL_TABLE_ROWS
from fareloom.session import checkpoint

_BINS_PER_LOG_UNIT = 50


def chi_square_cdf(value: float, dof: int) -> float:
    if value <= 0:
        return 0.0
    shape, half = dof / 2, value / 2
    return sum(
        math.exp((shape + k) * math.log(half) - half - math.lgamma(shape + k + 1))
        for k in range(1000)
    )


def chi_square_quantile(probability: float, dof: int) -> float:
    low, high = 0.0, 500.0
    for _ in range(50):
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if chi_square_cdf(middle, dof) < probability
            else (low, middle)
        )
    return high


@dataclass(frozen=True)
class MinimumCovarianceDeterminant:
    """MCD estimator. ``floors`` are minimum standard deviations; ``support`` is the fraction of each stratum to fit."""

    floors: Sequence[float]
    support: float = 0.6
    max_steps: int = 12
    tolerance: float = 0.02

    def fit(self, rows: DataFrame) -> DataFrame:
        """Estimate the mean and covariance of ``vector`` for each ``stratum`` of the materialized ``rows``.

        Returns ``stratum``, ``centre``, ``factor`` (the Cholesky factor of the covariance, in row-major order) and
        ``log_determinant``, with a broadcast hint if there are few strata.
        """
        estimates = checkpoint(self._medians(rows))
        # An estimate is about the size of ten narrow rows.
        maybe_broadcast = (
            F.broadcast if 10 * estimates.count() <= SMALL_TABLE_ROWS else lambda df: df
        )
        for _ in range(self.max_steps):
            distances = self.with_distance(
                rows.join(maybe_broadcast(estimates), "stratum")
            )
            estimates = checkpoint(self._factorised(self._closest_moments(distances)))
            if estimates.filter(
                F.col("before") - F.col("log_determinant") > self.tolerance
            ).isEmpty():
                break
        return maybe_broadcast(estimates.drop("before"))

    def with_distance(self, rows: DataFrame) -> DataFrame:
        """Add the squared Mahalanobis ``distance`` of ``vector`` from the estimate on the same row."""
        whitened = rows
        for i in self._axes:
            solved_terms = "".join(
                f" - factor[{_triangular_index(i, k)}] * z{k}" for k in range(i)
            )
            whitened = whitened.selectExpr(
                "*",
                f"(vector[{i}] - centre[{i}]{solved_terms}) / factor[{_triangular_index(i, i)}] z{i}",
            )
        return whitened.select(
            *rows.columns,
            F.expr(" + ".join(f"z{i} * z{i}" for i in self._axes)).alias("distance"),
        )

    @property
    def _axes(self) -> range:
        return range(len(self.floors))

    @property
    def _triangle(self) -> list[tuple[int, int]]:
        return [(i, j) for i in self._axes for j in range(i + 1)]

    def _medians(self, rows: DataFrame) -> DataFrame:
        """Compute the initial estimates. Rounding limits the distinct values that an exact median has to count."""

        def median(i: int) -> Column:
            step = self.floors[i] / 10
            return F.median(F.rint(F.col("vector")[i] / step)) * step

        return rows.groupBy("stratum").agg(
            F.array(*map(median, self._axes)).alias("centre"),
            F.lit([self.floors[i] if i == j else 0.0 for i, j in self._triangle]).alias(
                "factor"
            ),
            F.lit(math.inf).alias("log_determinant"),
        )

    def _closest_moments(self, distances: DataFrame) -> DataFrame:
        """Compute the first and second raw moments over the closest ``support`` fraction of each stratum."""
        terms = {f"m{i}": f"vector[{i}]" for i in self._axes}
        terms |= {f"m{i}_{j}": f"vector[{i}] * vector[{j}]" for i, j in self._triangle}
        distance_bin = F.floor(
            F.log(F.col("distance") + 1e-3) * _BINS_PER_LOG_UNIT
        ).alias("shell")
        bins = distances.groupBy("stratum", distance_bin).agg(
            F.count("*").alias("n"),
            F.max("log_determinant").alias("before"),
            *[F.expr(f"sum({term}) {name}") for name, term in terms.items()],
        )
        stratum_window = Window.partitionBy("stratum")
        n_closer = F.sum("n").over(stratum_window.orderBy("shell")) - F.col("n")
        n_remaining = F.ceil(F.sum("n").over(stratum_window) * self.support) - n_closer
        support_bins = bins.withColumn(
            "share", F.least(n_remaining / F.col("n"), F.lit(1.0))
        ).filter("share > 0")
        means = [
            F.expr(f"sum(share * {name}) / sum(share * n) {name}") for name in terms
        ]
        return support_bins.groupBy("stratum").agg(
            F.max("before").alias("before"), *means
        )

    def _factorised(self, moments: DataFrame) -> DataFrame:
        """Compute the covariance's Cholesky factor from the moments, with a consistency correction for trimming."""
        dof = len(self.floors)
        consistency_factor = self.support / chi_square_cdf(
            chi_square_quantile(self.support, dof), dof + 2
        )

        def residual(i: int, j: int) -> str:
            return f"{consistency_factor:e} * (m{i}_{j} - m{i} * m{j})" + "".join(
                f" - l{i}_{k} * l{j}_{k}" for k in range(j)
            )

        for j in self._axes:
            pivot = f"sqrt({residual(j, j)} + {self.floors[j] ** 2:e})"
            below_diagonal = [
                f"({residual(i, j)}) / {pivot} l{i}_{j}" for i in self._axes[j + 1 :]
            ]
            moments = moments.selectExpr("*", f"{pivot} l{j}_{j}", *below_diagonal)
        return moments.selectExpr(
            "stratum",
            f"array({', '.join(f'm{i}' for i in self._axes)}) centre",
            f"array({', '.join(f'l{i}_{j}' for i, j in self._triangle)}) factor",
            f"2 * ({' + '.join(f'ln(l{i}_{i})' for i in self._axes)}) log_determinant",
            "before",
        )


def _triangular_index(row: int, column: int) -> int:
    return row * (row + 1) // 2 + column
