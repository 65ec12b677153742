"""DuckDB SQL fragments shared by multiple queries."""

IS_SCORABLE = """
    pickup_datetime IS NOT NULL AND passenger_count IS NOT NULL
    AND isfinite(pickup_longitude) AND isfinite(pickup_latitude)
    AND isfinite(dropoff_longitude) AND isfinite(dropoff_latitude)
"""

IN_SERVICE_AREA = """
    pickup_latitude BETWEEN 40 AND 42 AND dropoff_latitude BETWEEN 40 AND 42
    AND pickup_longitude BETWEEN -75 AND -72 AND dropoff_longitude BETWEEN -75 AND -72
"""

FEATURES = f"""(
    SELECT *,
        CASE WHEN term IS NOT NULL THEN 2 * 6371 * atan2(sqrt(clamped), sqrt(1 - clamped)) END AS distance,
        CAST(hour(local_time) AS INT) AS hour,
        CASE WHEN hour(local_time) < 12 THEN 'am' ELSE 'pm' END AS am_or_pm,
        strftime(local_time, '%a') AS day_of_week,
        coalesce({IS_SCORABLE}, false) AS scorable
    FROM (
        SELECT *,
            pickup_datetime - INTERVAL 4 HOUR AS local_time,
            CASE WHEN isfinite(pickup_longitude + pickup_latitude + dropoff_longitude + dropoff_latitude)
                THEN pow(sin(radians(dropoff_latitude - pickup_latitude) / 2), 2)
                    + cos(radians(pickup_latitude)) * cos(radians(dropoff_latitude))
                    * pow(sin(radians(dropoff_longitude - pickup_longitude) / 2), 2)
            END AS term,
            least(greatest(term, 0), 1) AS clamped
        FROM trips
    )
)"""

USABLE_TRIPS = f"(SELECT * FROM {FEATURES} WHERE scorable AND isfinite(fare_amount) AND {IN_SERVICE_AREA})"

SPLIT_ASSIGNMENT = """
    CASE WHEN row_number() OVER (ORDER BY md5('42:' || trip_id), trip_id) <= (count(*) OVER () + 4) // 5
        THEN 'test' ELSE 'train' END
"""

NUMERIC_NAMES = """[
    'pickup_longitude', 'pickup_latitude', 'dropoff_longitude', 'dropoff_latitude',
    'passenger_count', 'distance'
]"""

NUMERIC_VALUES = """[
    pickup_longitude, pickup_latitude, dropoff_longitude, dropoff_latitude, passenger_count, distance
]"""

CATEGORY_NAMES = "['hour', 'am_or_pm', 'day_of_week']"
CATEGORY_LEVELS = "[CAST(hour AS VARCHAR), am_or_pm, day_of_week]"

PICKUP_CELL = """
    CAST(floor(pickup_latitude * 100) AS INT) AS lat_cell,
    CAST(floor(pickup_longitude * 100) AS INT) AS lon_cell
"""

HAS_VALID_PICKUP_COORDINATES = (
    "pickup_latitude BETWEEN -90 AND 90 AND pickup_longitude BETWEEN -180 AND 180"
)

LABELED_PREDICTIONS = f"""(
    SELECT *, fare_amount - prediction AS residual
    FROM (SELECT DISTINCT * FROM predictions) JOIN {FEATURES} USING (trip_id)
    WHERE isfinite(prediction) AND isfinite(fare_amount)
)"""

RMSE = "sqrt(avg(residual * residual))"

R2 = """
    CASE WHEN count(*) < 2 THEN NULL
        WHEN min(fare_amount) = max(fare_amount) THEN CAST(bool_and(residual = 0) AS DOUBLE)
        ELSE 1 - avg(residual * residual) / var_pop(fare_amount) END
"""

FARE_REGRESSION_AGGREGATES = """
    count(*) AS n_trips,
    CASE WHEN max(distance) - min(distance) >= 1e-3 THEN regr_slope(fare_amount, distance) END AS per_km,
    CASE WHEN max(distance) - min(distance) >= 1e-3
        THEN regr_intercept(fare_amount, distance) END AS base_fare
"""

CURRENT_METRICS = """(
    SELECT * FROM run_metrics QUALIFY row_number() OVER (PARTITION BY run_id, key ORDER BY seq DESC) = 1
)"""

RUN_SCORES = f"""(
    SELECT run_id,
        max(value) FILTER (key = 'RMSE train') AS rmse_train,
        max(value) FILTER (key = 'R2 train') AS r2_train,
        max(value) FILTER (key = 'RMSE test') AS rmse_test,
        max(value) FILTER (key = 'R2 test') AS r2_test
    FROM {CURRENT_METRICS} GROUP BY run_id
)"""

CURRENT_ALIASES = """(
    SELECT * FROM alias_events
    QUALIFY row_number() OVER (PARTITION BY model_name, alias ORDER BY seq DESC) = 1
)"""

ALIAS_RUNS = f"""(
    SELECT model_name, alias, version, seq, run_id
    FROM {CURRENT_ALIASES} LEFT JOIN model_versions USING (model_name, version)
)"""
