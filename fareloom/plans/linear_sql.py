"""DuckDB SQL equivalents of the single-feature queries in ``plans.linear``. Each gradient step scans all points."""

from fareloom.plans.shared_sql import (
    FARE_REGRESSION_AGGREGATES,
    PICKUP_CELL,
    USABLE_TRIPS,
)

_GRADIENT_DESCENT_TEMPLATE = """(
    WITH RECURSIVE taken AS (SELECT x, y FROM points WHERE isfinite(x) AND isfinite(y)),
    states(lr, epoch, weight, bias) AS (
        SELECT unnest({rates}), 0, 0e0, 0e0
        UNION ALL
        SELECT lr, epoch + 1,
            weight - CAST(lr AS DOUBLE) * avg(2 * (weight * x + bias - y) * x),
            bias - CAST(lr AS DOUBLE) * avg(2 * (weight * x + bias - y))
        FROM states, taken WHERE epoch < 50 GROUP BY lr, epoch, weight, bias
    )
    SELECT lr, epoch, weight, bias, avg(pow(weight * x + bias - y, 2)) AS loss FROM states, taken GROUP BY ALL
)"""

_TRAINING_HISTORY = _GRADIENT_DESCENT_TEMPLATE.format(rates="['0.001']")
_SWEEP_HISTORY = _GRADIENT_DESCENT_TEMPLATE.format(
    rates="['0.00001', '0.0001', '0.0005', '0.001', '0.002']"
)

FIT_LINE = f"""
    SELECT epoch, weight, bias, loss, weight * 4 + bias AS at_4, weight * 5 + bias AS at_5 FROM {_TRAINING_HISTORY}
"""

LINEAR_PREDICT = f"""
    SELECT point_id, y, CASE WHEN isfinite(x) THEN 2 * x + 5 END AS y_theory,
        CASE WHEN isfinite(x) THEN weight * x + bias END AS prediction
    FROM points LEFT JOIN {_TRAINING_HISTORY} ON epoch = 50
"""

SNAPSHOT_PREDICTIONS = f"""
    SELECT point_id, epoch, CASE WHEN isfinite(x) THEN weight * x + bias END AS prediction
    FROM points JOIN {_TRAINING_HISTORY} ON epoch IN (0, 1, 2, 3, 49)
"""

LEARNING_RATE_SWEEP = f"""
    SELECT lr, arg_max(weight, epoch) AS weight, arg_max(bias, epoch) AS bias, arg_max(loss, epoch) AS loss,
        arg_max(loss, epoch) > arg_min(loss, epoch) AS diverged
    FROM {_SWEEP_HISTORY} GROUP BY lr
"""

FARE_LINES_BY_CELL = f"SELECT {PICKUP_CELL}, {FARE_REGRESSION_AGGREGATES} FROM {USABLE_TRIPS} GROUP BY 1, 2"
