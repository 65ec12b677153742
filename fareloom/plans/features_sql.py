"""DuckDB SQL equivalents of the queries in ``plans.features``."""

from fareloom.plans.shared_sql import (
    CATEGORY_LEVELS,
    CATEGORY_NAMES,
    FEATURES,
    SPLIT_ASSIGNMENT,
    USABLE_TRIPS,
)
from fareloom.schema import FARE_ROLES

_FITTED_DICTIONARY = f"""(
    SELECT *, row_number() OVER (PARTITION BY feature ORDER BY try_cast(level AS INT), level) - 1 AS code
    FROM (SELECT DISTINCT unnest({CATEGORY_NAMES}) AS feature, unnest({CATEGORY_LEVELS}) AS level FROM fitted)
    WHERE level IS NOT NULL
)"""

_CATEGORY_CODES = ", ".join(
    f"coalesce((SELECT code FROM dictionary WHERE feature = '{name}' AND level = CAST({name} AS VARCHAR)), -1)"
    f" AS {name}_code"
    for name in FARE_ROLES.categorical
)

_STANDARDIZED_FEATURES = ", ".join(
    f"CASE WHEN isfinite(CAST({name} AS DOUBLE)) THEN"
    f" ({name} - (SELECT avg({name}) FROM featured WHERE isfinite(CAST({name} AS DOUBLE))))"
    f" / (SELECT sqrt(var_pop({name}) + 1e-5) FROM featured WHERE isfinite(CAST({name} AS DOUBLE)))"
    f" END AS {name}"
    for name in FARE_ROLES.numeric
)

TRIP_FEATURES = (
    f"SELECT trip_id, distance, local_time, hour, am_or_pm, day_of_week FROM {FEATURES}"
)

ZONED_CALENDAR_FEATURES = """
    SELECT trip_id,
        timezone('America/New_York', timezone('UTC', pickup_datetime)) AS local_time,
        CAST(hour(local_time) AS INT) AS hour,
        CASE WHEN hour(local_time) < 12 THEN 'am' ELSE 'pm' END AS am_or_pm,
        strftime(local_time, '%a') AS day_of_week,
        local_time <> pickup_datetime - INTERVAL 4 HOUR AS differs
    FROM trips
"""

CATEGORY_DICTIONARY = f"WITH fitted AS {FEATURES} SELECT * FROM {_FITTED_DICTIONARY}"

CATEGORY_ENCODE = f"""
    WITH fitted AS {FEATURES}, dictionary AS {_FITTED_DICTIONARY}
    SELECT trip_id, {_CATEGORY_CODES} FROM fitted
"""

EMBEDDING_SIZES = f"""
    SELECT *, CAST(least(50, (n_levels + 1) // 2) AS INT) AS width FROM (
        SELECT unnest({CATEGORY_NAMES}) AS feature,
            unnest([count(DISTINCT hour), count(DISTINCT am_or_pm), count(DISTINCT day_of_week)]) AS n_levels
        FROM {FEATURES}
    )
"""

TRAIN_TEST_SPLIT = f"SELECT trip_id, {SPLIT_ASSIGNMENT} AS split FROM trips"

PREPROCESS = f"""
    WITH sides AS (SELECT *, {SPLIT_ASSIGNMENT} AS split FROM {USABLE_TRIPS}),
    fitted AS (SELECT * FROM sides WHERE split = 'train'),
    dictionary AS {_FITTED_DICTIONARY}
    SELECT trip_id, split,
        CAST([
            hour_code, am_or_pm_code, day_of_week_code, pickup_longitude, pickup_latitude,
            dropoff_longitude, dropoff_latitude, passenger_count, distance
        ] AS FLOAT[]) AS features,
        CAST(fare_amount AS FLOAT) AS label
    FROM (SELECT *, {_CATEGORY_CODES} FROM sides)
"""

BATCH_NORMALIZE = f"WITH featured AS {FEATURES} SELECT trip_id, {_STANDARDIZED_FEATURES} FROM featured"
