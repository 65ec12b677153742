"""Linear regression from sufficient statistics.

The squared error of a linear model, and its gradient, depend on the data only through the row count, means
and covariances. Spark aggregates these moments once. Any number of gradient steps, learning rates or folds can
then be evaluated from a matrix whose size depends only on the number of features.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import combinations, combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from fareloom.functions.hashing import assign_fold, seeded_integer
from fareloom.functions.numeric import VARIANCE_EPSILON, finite_or_null
from fareloom.functions.vectors import encode_category, array_literal
from fareloom.schema import DEFAULT_SEED, ColumnRoles
from fareloom.sources.tables import create_local_df

# Relative tolerance: a result below this fraction of its inputs is treated as zero plus floating-point error.
ROUNDING_TOLERANCE = 1e-12


@dataclass(frozen=True)
class LinearModel:
    weights: np.ndarray
    bias: float

    def predict(self, *features: Column | str) -> Column:
        """Return the prediction as a column expression, which is null unless every feature is finite."""
        terms = zip(features, self.weights.tolist(), strict=True)
        return sum(
            (finite_or_null(value) * weight for value, weight in terms),
            F.lit(self.bias),
        )


@dataclass(frozen=True)
class Moments:
    """Row count, means and population covariances of the features and the label, with the label last."""

    n: int
    mean: np.ndarray
    covariance: np.ndarray

    @staticmethod
    def around(
        origin: np.ndarray, n: int, sums: Sequence[float], product_sums: Sequence[float]
    ) -> Moments:
        """Build moments from the sums and upper-triangle cross-product sums of values centred on ``origin``."""
        mean_shift = np.array(sums) / n
        second_moment = np.zeros((len(origin), len(origin)))
        second_moment[np.triu_indices(len(origin))] = np.array(product_sums) / n
        covariance = (
            second_moment
            + np.triu(second_moment, 1).T
            - np.outer(mean_shift, mean_shift)
        )
        has_variance = np.diag(covariance) > ROUNDING_TOLERANCE * np.diag(second_moment)
        return Moments(
            n, origin + mean_shift, covariance * np.outer(has_variance, has_variance)
        )

    @staticmethod
    def pooled(parts: Iterable[Moments]) -> Moments:
        """Merge the moments of disjoint sets of rows."""
        parts = list(parts)
        n = sum(part.n for part in parts)
        origin = parts[0].mean
        mean = origin + sum(part.n * (part.mean - origin) for part in parts) / n
        scatter = sum(
            part.n * (part.covariance + np.outer(part.mean - mean, part.mean - mean))
            for part in parts
        )
        return Moments(n, mean, scatter / n)

    def standardized(self) -> Moments:
        """Return the moments after centring and scaling the features. The label is unchanged."""
        scale = np.append(
            1 / np.sqrt(np.diag(self.covariance)[:-1] + VARIANCE_EPSILON), 1.0
        )
        mean = np.append(np.zeros(len(scale) - 1), self.mean[-1])
        return Moments(self.n, mean, self.covariance * np.outer(scale, scale))

    def loss(self, model: LinearModel) -> float:
        """Return the mean squared error of ``model`` on the underlying rows."""
        residual_weights = np.append(model.weights, -1.0)
        with np.errstate(over="ignore", invalid="ignore"):
            return float(
                np.maximum(residual_weights @ self.covariance @ residual_weights, 0)
                + self._mean_error(model) ** 2
            )

    def r2(self, model: LinearModel) -> float | None:
        """Return the coefficient of determination, handling edge cases like ``functions.metrics.r2``."""
        if self.n < 2:
            return None
        if self.covariance[-1, -1] == 0:
            return float(
                math.sqrt(self.loss(model)) <= ROUNDING_TOLERANCE * abs(self.mean[-1])
            )
        return float(1 - self.loss(model) / self.covariance[-1, -1])

    def descend(self, learning_rate: float, steps: int) -> list[LinearModel]:
        """Run full-batch gradient descent from all zeros. Return the initial model and the model after each step."""
        models = [LinearModel(np.zeros(len(self.mean) - 1), 0.0)]
        with np.errstate(over="ignore", invalid="ignore"):
            for _ in range(steps):
                model = models[-1]
                mean_error = self._mean_error(model)
                half_gradient = (
                    self.covariance[:-1] @ np.append(model.weights, -1.0)
                    + mean_error * self.mean[:-1]
                )
                bias = float(model.bias - 2 * learning_rate * mean_error)
                models.append(
                    LinearModel(model.weights - 2 * learning_rate * half_gradient, bias)
                )
        return models

    def least_squares(self) -> LinearModel:
        """Fit ordinary least squares. Constant and linearly dependent features are allowed."""
        std = np.sqrt(np.diag(self.covariance)[:-1])
        has_variance = std > ROUNDING_TOLERANCE * np.abs(self.mean[:-1])
        scale = np.divide(1.0, std, out=np.zeros_like(std), where=has_variance)
        correlation = self.covariance[:-1, :-1] * np.outer(scale, scale)
        solution = np.linalg.lstsq(
            correlation, self.covariance[:-1, -1] * scale, rcond=ROUNDING_TOLERANCE
        )
        weights = solution[0] * scale
        return LinearModel(weights, float(self.mean[-1] - weights @ self.mean[:-1]))

    def _mean_error(self, model: LinearModel) -> np.float64:
        return model.weights @ self.mean[:-1] + model.bias - self.mean[-1]


def moments_by(
    df: DataFrame, columns: Sequence[str], group_cols: Sequence[Column | str]
) -> dict[tuple, Moments]:
    """Compute the moments of finite ``columns`` per group, such as per fold. Collects one small matrix per group."""
    origin, sums_df = _centred_sums(df, columns, group_cols)
    return {
        tuple(row[: len(group_cols)]): Moments.around(
            origin, row.n, *_unpack_sums(row, columns)
        )
        for row in sums_df.collect()
    }


def moments(df: DataFrame, columns: Sequence[str]) -> Moments | None:
    """Compute the moments of finite ``columns``, with the label last. Return None if ``df`` is empty."""
    return moments_by(df, columns, []).get(())


def _centred_sums(
    df: DataFrame, columns: Sequence[str], group_cols: Sequence[Column | str]
) -> tuple[np.ndarray, DataFrame]:
    """Return the global means and, per group, the count ``n``, sums and cross-product sums of the centred values.

    A ``covar_pop`` buffer for every column pair would exceed Spark's codegen limits. Plain sums avoid this, and
    centring the values on means from a first pass preserves precision.
    """
    origin = np.array(
        df.agg(*[F.zeroifnull(F.avg(name)) for name in columns]).first(), float
    )
    keys = [f"group_{index}" for index in range(len(group_cols))]
    terms = [F.col(name) for name in columns]
    centred_df = df.select(
        *group_cols, *[term - mean for term, mean in zip(terms, origin.tolist())]
    ).toDF(*keys, *columns)
    summands = [*terms, *[a * b for a, b in combinations_with_replacement(terms, 2)]]
    sum_exprs = [
        F.sum(term).alias(f"sum_{index}") for index, term in enumerate(summands)
    ]
    return origin, centred_df.groupBy(*keys).agg(
        F.count("*").alias("n"), *sum_exprs
    ).filter("n > 0")


def _unpack_sums(row: Row, columns: Sequence[str]) -> list[np.ndarray]:
    """Split a row from ``_centred_sums`` into its centred sums and cross-product sums."""
    return np.split(
        [value for name, value in row.asDict().items() if name.startswith("sum_")],
        [len(columns)],
    )


def descent_history(
    spark: SparkSession, stats: Moments | None, learning_rate: float, steps: int
) -> DataFrame:
    """Return one row per gradient descent epoch with the ``weights``, ``bias`` and ``loss`` at that epoch."""
    models = stats.descend(learning_rate, steps) if stats else []
    history = [
        (epoch, model.weights.tolist(), model.bias, stats.loss(model))
        for epoch, model in enumerate(models)
    ]
    return create_local_df(
        spark, history, "epoch int, weights array<double>, bias double, loss double"
    )


def predict_at_epochs(
    df: DataFrame,
    stats: Moments | None,
    learning_rate: float,
    epochs: Sequence[int],
    key: str,
    features: Sequence[str],
) -> DataFrame:
    """Return each row's ``prediction`` at each of ``epochs``. The result is empty if ``stats`` is None."""
    if stats is None:
        placeholder_cols = [F.lit(0).alias("epoch"), F.lit(0.0).alias("prediction")]
        return df.select(key, *placeholder_cols).limit(0)
    models = stats.descend(learning_rate, max(epochs))
    stack_args = [
        expr
        for epoch in epochs
        for expr in (F.lit(epoch), models[epoch].predict(*features))
    ]
    return df.select(
        key, F.stack(F.lit(len(epochs)), *stack_args).alias("epoch", "prediction")
    )


def sweep_rates(
    spark: SparkSession,
    stats: Moments | None,
    learning_rates: Sequence[float],
    steps: int,
) -> DataFrame:
    """Return the final model and loss per learning rate. A run has ``diverged`` if its loss ends higher or NaN."""
    results = []
    for learning_rate in learning_rates if stats else []:
        models = stats.descend(learning_rate, steps)
        final, loss = models[-1], stats.loss(models[-1])
        diverged = not loss <= stats.loss(models[0])
        results.append(
            (
                np.format_float_positional(learning_rate),
                final.weights.tolist(),
                final.bias,
                loss,
                diverged,
            )
        )
    schema = (
        "lr string, weights array<double>, bias double, loss double, diverged boolean"
    )
    return create_local_df(spark, results, schema)


def cross_validate(
    df: DataFrame, roles: ColumnRoles, n_folds: int = 5, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return per-fold test metrics for least squares on the numeric features. All folds share one aggregation."""
    stats_by_fold = moments_by(
        df, [*roles.numeric, roles.label], [assign_fold(seed, roles.key, n_folds)]
    )
    results = []
    for (fold,), test_stats in stats_by_fold.items():
        train_folds = [
            stats for stats in stats_by_fold.values() if stats is not test_stats
        ]
        if train_folds:
            train_stats = Moments.pooled(train_folds)
            model = train_stats.least_squares()
            results.append(
                (
                    fold,
                    train_stats.n,
                    test_stats.n,
                    math.sqrt(test_stats.loss(model)),
                    test_stats.r2(model),
                )
            )
    schema = "fold int, n_train bigint, n_test bigint, rmse double, r2 double"
    return create_local_df(df.sparkSession, sorted(results), schema)


@dataclass(frozen=True)
class AdditiveModel:
    """A linear model over numeric features, plus one offset for each level of each categorical feature."""

    numeric: Sequence[str]
    linear: LinearModel
    offsets: dict[str, dict[str, float]]

    @classmethod
    def fit(cls, df: DataFrame, roles: ColumnRoles) -> AdditiveModel | None:
        """Fit least squares with one-hot encoded categorical features. Return None if there are no rows to fit.

        Indicator columns are never materialised. Their moments are derived from sums per level and counts per pair of
        levels, which Spark aggregates with grouping sets. At most one row per covariance matrix entry is collected.
        """
        columns = [*roles.numeric, roles.label]
        category_cols = [F.col(name).cast("string") for name in roles.categorical]
        origin, sums_df = _centred_sums(
            df.dropna(subset=list(roles.categorical)), columns, category_cols
        )
        keys = sums_df.columns[: len(category_cols)]
        agg_cols = sums_df.columns[len(category_cols) :]
        grouping_sets = [
            list(subset) for size in range(3) for subset in combinations(keys, size)
        ]
        marginals_df = sums_df.groupingSets(grouping_sets, *keys).agg(
            *[F.sum(name).alias(name) for name in agg_cols]
        )
        marginals = {
            tuple(
                (index, level)
                for index, level in enumerate(row[: len(keys)])
                if level is not None
            ): row
            for row in marginals_df.filter("n > 0").collect()
        }
        if not marginals:
            return None
        indicators = sorted(
            group_key[0] for group_key in marginals if len(group_key) == 1
        )
        numeric_stats = Moments.around(
            origin, marginals[()].n, *_unpack_sums(marginals[()], columns)
        )
        counts = {group_key: row.n for group_key, row in marginals.items()}
        cooccurrence = [
            [counts.get(tuple(sorted({left, right})), 0) for right in indicators]
            for left in indicators
        ]
        cooccurrence = (
            np.reshape(cooccurrence, (len(indicators), len(indicators)))
            / numeric_stats.n
        )
        level_freqs = np.diag(cooccurrence)
        level_sums = np.reshape(
            [
                _unpack_sums(marginals[indicator,], columns)[0]
                for indicator in indicators
            ],
            (-1, len(columns)),
        )
        cross_cov = level_sums / numeric_stats.n - np.outer(
            level_freqs, numeric_stats.mean - origin
        )
        covariance = np.block(
            [
                [cooccurrence - np.outer(level_freqs, level_freqs), cross_cov],
                [cross_cov.T, numeric_stats.covariance],
            ]
        )
        model = Moments(
            numeric_stats.n, np.append(level_freqs, numeric_stats.mean), covariance
        ).least_squares()
        offsets = {name: {} for name in roles.categorical}
        for (index, level), weight in zip(indicators, model.weights.tolist()):
            offsets[roles.categorical[index]][level] = weight
        return cls(
            roles.numeric,
            LinearModel(model.weights[len(indicators) :], model.bias),
            offsets,
        )

    def predict(self) -> Column:
        """Return the prediction as a column expression, which is null for levels not seen during training."""
        offset_exprs = [
            F.get(
                array_literal(list(offsets.values()), "array<double>"),
                encode_category(name, list(offsets)).cast("int"),
            )
            for name, offsets in self.offsets.items()
        ]
        return sum(offset_exprs, self.linear.predict(*self.numeric))

    def coefficients(self) -> list[tuple[str, str | None, float]]:
        """Return ``(feature, level, coefficient)`` for the intercept, each numeric feature and each level."""
        numeric_coefs = [
            (name, None, weight)
            for name, weight in zip(self.numeric, self.linear.weights.tolist())
        ]
        categorical_coefs = [
            (name, *entry)
            for name, offsets in self.offsets.items()
            for entry in offsets.items()
        ]
        return [
            ("intercept", None, self.linear.bias),
            *numeric_coefs,
            *categorical_coefs,
        ]


KNOWN_LINE = LinearModel(np.array([2.0]), 5.0)
KNOWN_LINE_RANGE = (1, 50)
KNOWN_LINE_NOISE = (-9, 8)


def generate_noisy_line(
    spark: SparkSession, n: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate ``n`` evenly spaced points on ``KNOWN_LINE`` and add integer noise derived from the seed and id."""
    x_min, x_max = KNOWN_LINE_RANGE
    x = x_min + (x_max - x_min) * F.col("point_id") / max(n - 1, 1)
    return (
        spark.range(n)
        .toDF("point_id")
        .withColumn("x", x)
        .withColumn("y_theory", KNOWN_LINE.predict("x"))
        .withColumn("noise", seeded_integer(seed, "point_id", *KNOWN_LINE_NOISE))
        .withColumn("y", F.col("y_theory") + F.col("noise"))
    )
