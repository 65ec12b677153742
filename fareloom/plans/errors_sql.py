"""DuckDB SQL equivalents of the exact queries in ``plans.errors``."""

from fareloom.plans.shared_sql import (
    ALIAS_RUNS,
    CATEGORY_LEVELS,
    CATEGORY_NAMES,
    LABELED_PREDICTIONS,
    PICKUP_CELL,
    HAS_VALID_PICKUP_COORDINATES,
    R2,
    RMSE,
)

LABEL_VS_PREDICTION = """
    SELECT DISTINCT trip_id, run_id, fare_amount AS label, prediction,
        CASE WHEN isfinite(fare_amount) AND isfinite(prediction) THEN fare_amount - prediction END AS residual
    FROM predictions JOIN trips USING (trip_id)
"""

REGRESSION_METRICS = f"""
    SELECT run_id, count(*) AS n_pairs, avg(residual * residual) AS mse, {RMSE} AS rmse, {R2} AS r2
    FROM {LABELED_PREDICTIONS} GROUP BY run_id
"""

ERROR_BY_SEGMENT = f"""
    SELECT run_id, feature, level, count(*) AS n_pairs, avg(residual) AS mean_residual, {RMSE} AS rmse
    FROM (
        SELECT run_id, residual, unnest({CATEGORY_NAMES}) AS feature, unnest({CATEGORY_LEVELS}) AS level
        FROM {LABELED_PREDICTIONS} WHERE pickup_datetime IS NOT NULL
    )
    GROUP BY ALL
"""

ERROR_BY_PICKUP_CELL = f"""
    SELECT {PICKUP_CELL}, count(*) AS n_pairs, count(DISTINCT trip_id) AS n_trips,
        avg(residual) AS mean_residual, {RMSE} AS rmse, median(abs(residual)) AS median_error
    FROM {LABELED_PREDICTIONS} WHERE {HAS_VALID_PICKUP_COORDINATES} GROUP BY 1, 2
"""

PREDICTION_CALIBRATION = f"""
    SELECT run_id, floor(prediction / 5) * 5 AS lower_edge, count(*) AS n_pairs,
        avg(prediction) AS mean_prediction, avg(fare_amount) AS mean_label, {RMSE} AS rmse
    FROM {LABELED_PREDICTIONS} GROUP BY 1, 2
"""

WORST_PREDICTIONS = f"""
    SELECT run_id,
        CAST(row_number() OVER (PARTITION BY run_id ORDER BY abs(residual) DESC, trip_id) AS INT) AS rank,
        trip_id, fare_amount AS label, prediction, abs(residual) AS abs_error
    FROM {LABELED_PREDICTIONS} QUALIFY rank <= 10
"""

SHADOW_COMPARISON = f"""
    WITH quoted AS (SELECT * FROM {ALIAS_RUNS} JOIN {LABELED_PREDICTIONS} USING (run_id))
    SELECT model_name, champion.version AS champion_version, challenger.version AS challenger_version,
        count(*) AS n_trips,
        sqrt(avg(pow(champion.residual, 2))) AS champion_rmse,
        sqrt(avg(pow(challenger.residual, 2))) AS challenger_rmse,
        count(*) FILTER (abs(challenger.residual) < abs(champion.residual)) AS challenger_wins
    FROM quoted champion JOIN quoted challenger USING (model_name, trip_id)
    WHERE champion.alias = 'Champion' AND challenger.alias = 'Challenger'
        AND champion.run_id <> challenger.run_id
    GROUP BY ALL
"""
