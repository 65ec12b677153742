"""DuckDB SQL equivalents of the ``plans.tracking`` queries."""

from fareloom.plans.shared_sql import (
    LABELED_PREDICTIONS,
    R2,
    RMSE,
    RUN_SCORES,
    SPLIT_ASSIGNMENT,
)

_RUN_PARAMS = """(
    SELECT run_id, max(value) FILTER (key = 'n_epochs') AS n_epochs, max(value) FILTER (key = 'lr') AS lr
    FROM run_params GROUP BY run_id
)"""

LOG_RUNS = f"""
    WITH fit AS (
        SELECT run_id, experiment_id, split, {RMSE} AS rmse, {R2} AS r2
        FROM {LABELED_PREDICTIONS} JOIN (SELECT trip_id, {SPLIT_ASSIGNMENT} AS split FROM trips) USING (trip_id)
        JOIN runs USING (run_id)
        GROUP BY 1, 2, 3
    )
    SELECT DISTINCT run_id || '-eval' AS run_id, experiment_id, 'param' AS kind, key,
        value AS param_value, CAST(NULL AS DOUBLE) AS metric_value
    FROM fit JOIN run_params USING (run_id) WHERE key IN ('n_epochs', 'lr')
    UNION ALL
    SELECT run_id || '-eval', experiment_id, 'metric', 'RMSE ' || split, NULL, rmse FROM fit
    UNION ALL
    SELECT run_id || '-eval', experiment_id, 'metric', 'R2 ' || split, NULL, r2 FROM fit WHERE r2 IS NOT NULL
"""

EXPERIMENT_SEARCH = """
    SELECT experiment_prefix, experiment_id, name, last_update_time,
        row_number() OVER (
            PARTITION BY experiment_prefix ORDER BY last_update_time DESC NULLS LAST, experiment_id
        ) AS rank
    FROM (SELECT DISTINCT experiment_prefix FROM release_requests)
    JOIN experiments ON name LIKE experiment_prefix || '%'
"""

LATEST_EXPERIMENT = f"""
    SELECT * EXCLUDE (rank), count(*) OVER (PARTITION BY experiment_prefix) AS n_matches
    FROM ({EXPERIMENT_SEARCH}) QUALIFY rank = 1
"""

SEARCH_RUNS = f"""
    SELECT run_id, experiment_id, start_time, status,
        row_number() OVER (PARTITION BY experiment_id ORDER BY start_time DESC NULLS LAST, run_id) AS rank,
        n_epochs, lr, rmse_train, r2_train, rmse_test, r2_test
    FROM runs LEFT JOIN {_RUN_PARAMS} USING (run_id) LEFT JOIN {RUN_SCORES} USING (run_id)
"""

LATEST_RUN = """
    SELECT experiment_id, run_id, start_time, status, count(*) OVER (PARTITION BY experiment_id) AS n_runs
    FROM runs
    QUALIFY row_number() OVER (PARTITION BY experiment_id ORDER BY start_time DESC NULLS LAST, run_id) = 1
"""

BEST_RUNS = f"""
    SELECT experiment_id,
        CAST(row_number() OVER (PARTITION BY experiment_id ORDER BY r2_test DESC, run_id) AS INT) AS rank,
        run_id, r2_test, CASE WHEN isfinite(r2_train) THEN r2_train - r2_test END AS overfit_gap,
        run_id IN (SELECT run_id FROM ({LATEST_RUN})) AS is_latest
    FROM runs JOIN {RUN_SCORES} USING (run_id)
    WHERE status = 'FINISHED' AND isfinite(r2_test)
    QUALIFY rank <= 3
"""

PARAM_SUMMARY = f"""
    SELECT experiment_id, lr, n_epochs, count(*) AS n_runs, count(score) AS n_scored,
        avg(score) AS mean_rmse, min(score) AS best_rmse,
        first(run_id ORDER BY score, run_id) FILTER (score IS NOT NULL) AS best_run_id
    FROM (SELECT *, CASE WHEN isfinite(rmse_test) THEN rmse_test END AS score FROM ({SEARCH_RUNS}))
    WHERE lr IS NOT NULL AND n_epochs IS NOT NULL
    GROUP BY ALL
"""

LOSS_CURVE_SUMMARY = """
    WITH curve AS (
        SELECT run_id, step, arg_max(value, seq) AS loss,
            lag(arg_max(value, seq)) OVER (PARTITION BY run_id ORDER BY step) AS earlier
        FROM run_metrics WHERE key = 'loss' GROUP BY run_id, step
    )
    SELECT run_id, count(*) AS n_steps, arg_min(loss, step) AS first_loss, arg_max(loss, step) AS last_loss,
        min(loss) FILTER (isfinite(loss)) AS best_loss,
        first(step ORDER BY loss, step) FILTER (isfinite(loss)) AS best_step,
        count(*) FILTER (isfinite(loss) AND isfinite(earlier) AND loss > earlier) AS n_rises,
        NOT bool_and(isfinite(loss)) AS diverged
    FROM curve GROUP BY run_id
"""
