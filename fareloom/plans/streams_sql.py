"""Batch equivalents of the ``plans.streams`` queries in DuckDB SQL."""

from fareloom.plans.ingest_sql import INGEST_TRIP_FILES
from fareloom.plans.shared_sql import (
    ALIAS_RUNS,
    FARE_REGRESSION_AGGREGATES,
    FEATURES,
    LABELED_PREDICTIONS,
    RMSE,
    USABLE_TRIPS,
)

STREAM_INGEST_TRIP_FILES = INGEST_TRIP_FILES

STREAM_HOURLY_FARES = f"""
    SELECT date_trunc('hour', local_time) AS hour_start, count(*) AS n_trips,
        count(*) FILTER (isfinite(fare_amount)) AS n_fares,
        avg(fare_amount) FILTER (isfinite(fare_amount)) AS mean_fare,
        max(fare_amount) FILTER (isfinite(fare_amount)) AS max_fare,
        avg(distance) AS mean_distance
    FROM {FEATURES} WHERE local_time IS NOT NULL GROUP BY 1
"""

STREAM_FARE_LINE = (
    f"SELECT hour, {FARE_REGRESSION_AGGREGATES} FROM {USABLE_TRIPS} GROUP BY hour"
)

STREAM_PREDICTION_ERRORS = f"""
    SELECT run_id, CAST(scored_at AS DATE) AS day, count(*) AS n_pairs,
        avg(residual) AS mean_residual, {RMSE} AS rmse
    FROM {LABELED_PREDICTIONS} GROUP BY 1, 2
"""

STREAM_RUN_METRICS = """
    SELECT run_id, key, arg_max(value, seq) AS value, arg_max(step, seq) AS step, max(seq) AS seq,
        count(DISTINCT seq) AS n_writes
    FROM run_metrics GROUP BY run_id, key
"""

STREAM_CURRENT_ALIASES = f"SELECT * FROM {ALIAS_RUNS}"
