"""DuckDB SQL equivalents of the ``plans.scoring`` queries that do not require a forward pass."""

from fareloom.plans.shared_sql import (
    CATEGORY_LEVELS,
    CATEGORY_NAMES,
    FEATURES,
    NUMERIC_NAMES,
    NUMERIC_VALUES,
    USABLE_TRIPS,
)

_FIRST_MODEL = "(SELECT * FROM saved_models ORDER BY run_id LIMIT 1)"

_TRIP_LEVELS = f"""(
    SELECT trip_id, scorable, unnest([1, 2, 3]) AS place,
        unnest({CATEGORY_NAMES}) AS feature, unnest({CATEGORY_LEVELS}) AS level
    FROM {FEATURES}
)"""

EMBEDDING_LOOKUP = f"""
    WITH stored AS (SELECT unnest(embeddings, max_depth := 2) FROM {_FIRST_MODEL}),
    blanks AS (SELECT feature, [CAST(0 AS FLOAT) FOR v IN any_value(vector)] AS zeros FROM stored GROUP BY 1)
    SELECT trip_id, flatten(list(coalesce(vector, zeros) ORDER BY place)) AS embedded,
        CAST(count(*) - count(vector) AS INT) AS n_unknown
    FROM {_TRIP_LEVELS} JOIN blanks USING (feature) LEFT JOIN stored USING (feature, level)
    GROUP BY trip_id
"""

MODEL_INPUT = f"""
    SELECT trip_id, CAST(embedded AS DOUBLE[]) || [
        (CAST(CAST(given[i] AS FLOAT) AS DOUBLE) - numerics[i].mean)
            / sqrt(CAST(numerics[i].variance AS DOUBLE) + 1e-5) * numerics[i].scale + numerics[i].shift
        FOR i IN range(1, 7)
    ] AS inputs
    FROM (
        SELECT trip_id, {NUMERIC_VALUES} AS given, (SELECT numerics FROM {_FIRST_MODEL}) AS numerics
        FROM {FEATURES} WHERE scorable
    ) JOIN ({EMBEDDING_LOOKUP}) USING (trip_id)
"""

MODEL_SIGNATURE = f"""
    WITH fitting AS (
        SELECT run_id, trip_id
        FROM {_TRIP_LEVELS} JOIN (SELECT run_id, unnest(embeddings, max_depth := 2) FROM saved_models)
            USING (feature, level)
        WHERE scorable GROUP BY ALL HAVING count(*) = 3
    )
    SELECT run_id,
        CAST(list_unique([entry.feature FOR entry IN embeddings]) + len(numerics) AS INT) AS input_width,
        1 AS output_width,
        'float' AS element_type,
        (
            SELECT list(CAST(n AS INT) ORDER BY layer)
            FROM (SELECT unit.layer, count(*) AS n FROM unnest(units) stored(unit) GROUP BY 1)
        ) AS layer_widths,
        CAST(
            list_sum([len(entry.vector) FOR entry IN embeddings]) + 2 * len(numerics)
            + list_sum([len(unit.weights) + 3 FOR unit IN units]) + len(out_weights) + 1 AS BIGINT
        ) AS n_parameters,
        (SELECT count(*) FROM {FEATURES} WHERE NOT scorable) AS n_incomplete,
        (SELECT count(*) FROM {FEATURES} WHERE scorable) - coalesce(n_fit, 0) AS n_unknown,
        coalesce(n_fit, 0) AS n_fitting
    FROM saved_models LEFT JOIN (SELECT run_id, count(*) AS n_fit FROM fitting GROUP BY 1) USING (run_id)
"""

INPUT_DRIFT = f"""
    SELECT run_id, month, feature, n_trips, observed.mean,
        (observed.mean - stored.mean) / sqrt(CAST(stored.variance AS DOUBLE) + 1e-5) AS mean_shift,
        (observed.variance + 1e-5) / (CAST(stored.variance AS DOUBLE) + 1e-5) AS variance_ratio
    FROM (
        SELECT month, feature, count(*) AS n_trips, avg(v) AS mean, var_pop(v) AS variance
        FROM (
            SELECT CAST(date_trunc('month', pickup_datetime) AS DATE) AS month,
                unnest({NUMERIC_NAMES}) AS feature, unnest({NUMERIC_VALUES}) AS v
            FROM {USABLE_TRIPS}
        )
        GROUP BY ALL
    ) observed
    JOIN (SELECT run_id, unnest(numerics, max_depth := 2) FROM saved_models) stored USING (feature)
"""
