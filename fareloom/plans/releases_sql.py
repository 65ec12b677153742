"""DuckDB SQL equivalents of the queries in ``plans.releases``."""

from fareloom.plans.shared_sql import ALIAS_RUNS, CURRENT_ALIASES, RUN_SCORES
from fareloom.plans.tracking_sql import LATEST_EXPERIMENT, LATEST_RUN

REGISTER_VERSIONS = f"""
    SELECT request_id, model_name,
        coalesce(highest, 0) + row_number() OVER (PARTITION BY model_name ORDER BY request_id) AS version,
        experiment_id, run_id, 'runs:/' || run_id || '/model' AS source
    FROM (SELECT DISTINCT * FROM release_requests)
    JOIN ({LATEST_EXPERIMENT}) USING (experiment_prefix)
    JOIN ({LATEST_RUN}) USING (experiment_id)
    LEFT JOIN (SELECT model_name, max(version) AS highest FROM model_versions GROUP BY 1) USING (model_name)
"""

RESOLVE_ALIAS = f"""
    SELECT model_name, alias, version, run_id, r2_train
    FROM {ALIAS_RUNS} LEFT JOIN {RUN_SCORES} USING (run_id)
"""

# Each model's requests are applied sequentially, each starting from the state left by the previous request.
REGISTER_AND_PROMOTE = f"""
    WITH RECURSIVE aliases AS ({RESOLVE_ALIAS}),
    queue AS (
        SELECT request_id, model_name, run_id, version, r2_train AS r2,
            row_number() OVER (PARTITION BY model_name ORDER BY request_id) AS turn
        FROM (SELECT DISTINCT * FROM release_requests)
        LEFT JOIN ({REGISTER_VERSIONS}) USING (request_id, model_name)
        LEFT JOIN {RUN_SCORES} USING (run_id)
    ),
    states(model_name, turn, decision, champion, champion_r2, challenger) AS (
        SELECT DISTINCT model_name, CAST(0 AS BIGINT), '', holder.version, holder.r2_train, rival.version
        FROM queue
        LEFT JOIN (SELECT * FROM aliases WHERE alias = 'Champion') holder USING (model_name)
        LEFT JOIN (SELECT * FROM aliases WHERE alias = 'Challenger') rival USING (model_name)
        UNION ALL
        SELECT queue.model_name, queue.turn,
            CASE WHEN run_id IS NULL THEN 'no_run' WHEN champion IS NULL THEN 'no_champion'
                WHEN champion_r2 IS NULL OR r2 IS NULL THEN 'missing_metric'
                WHEN isnan(champion_r2) OR isnan(r2) THEN 'invalid_metric'
                WHEN champion_r2 > r2 THEN 'keep' ELSE 'promote' END AS outcome,
            CASE WHEN outcome = 'promote' THEN version ELSE champion END,
            CASE WHEN outcome = 'promote' THEN r2 ELSE champion_r2 END,
            CASE outcome WHEN 'promote' THEN champion WHEN 'no_run' THEN challenger ELSE version END
        FROM states JOIN queue ON queue.model_name = states.model_name AND queue.turn = states.turn + 1
    )
    SELECT request_id, model_name, run_id, version, decision,
        champion AS champion_version, challenger AS challenger_version
    FROM queue JOIN states USING (model_name, turn)
"""

DESCRIBE_MODELS = """
    SELECT model_name, arg_max(description, request_id) AS description, max(request_id) AS request_id,
        count(DISTINCT request_id) AS n_updates
    FROM (SELECT model_name FROM model_versions UNION SELECT model_name FROM release_requests)
    LEFT JOIN (SELECT * FROM release_requests WHERE description IS NOT NULL) USING (model_name)
    GROUP BY model_name
"""

SET_ALIASES = f"""
    SELECT model_name, alias, coalesce(newest, version) AS version, present.version AS previous_version,
        newest IS NOT NULL AND newest IS DISTINCT FROM present.version AS moved
    FROM {CURRENT_ALIASES} present
    FULL JOIN (SELECT model_name, 'Challenger' AS alias, max(version) AS newest FROM model_versions GROUP BY 1)
        USING (model_name, alias)
"""

CHAMPION_CHALLENGER = f"""
    WITH aliases AS ({RESOLVE_ALIAS})
    SELECT model_name, holder.r2_train AS champion_r2, rival.r2_train AS challenger_r2,
        CASE WHEN holder.version IS NULL THEN 'no_champion'
            WHEN champion_r2 IS NULL OR challenger_r2 IS NULL THEN 'missing_metric'
            WHEN isnan(champion_r2) OR isnan(challenger_r2) THEN 'invalid_metric'
            WHEN champion_r2 > challenger_r2 THEN 'keep' ELSE 'promote' END AS decision,
        CASE WHEN decision = 'promote' THEN rival.version ELSE holder.version END AS champion_version,
        CASE WHEN decision = 'promote' THEN holder.version ELSE rival.version END AS challenger_version
    FROM (SELECT * FROM aliases WHERE alias = 'Challenger') rival
    LEFT JOIN (SELECT * FROM aliases WHERE alias = 'Champion') holder USING (model_name)
"""

REPLAY_PROMOTIONS = f"""
    SELECT *, max(version) FILTER (decision IN ('first', 'promote'))
        OVER (PARTITION BY model_name ORDER BY version) AS champion_version
    FROM (
        SELECT model_name, version, r2_test,
            CASE WHEN r2_test IS NULL OR isnan(r2_test) THEN 'skip' WHEN best IS NULL THEN 'first'
                WHEN best > r2_test THEN 'keep' ELSE 'promote' END AS decision
        FROM (
            SELECT *, max(r2_test) FILTER (NOT isnan(r2_test)) OVER (
                PARTITION BY model_name ORDER BY version ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
            ) AS best
            FROM model_versions LEFT JOIN {RUN_SCORES} USING (run_id)
        )
    )
"""

ALIAS_HISTORY = """
    WITH periods AS (
        SELECT model_name, alias, version, min(seq) AS from_seq, count(*) AS n_events
        FROM (
            SELECT *, row_number() OVER (PARTITION BY model_name, alias ORDER BY seq)
                - row_number() OVER (PARTITION BY model_name, alias, version ORDER BY seq) AS stretch
            FROM (SELECT DISTINCT * FROM alias_events)
        )
        GROUP BY model_name, alias, version, stretch
    )
    SELECT model_name, alias, version, from_seq, lead(from_seq) OVER in_order AS to_seq, n_events,
        coalesce(version < lag(version) OVER in_order, false) AS "rollback"
    FROM periods WINDOW in_order AS (PARTITION BY model_name, alias ORDER BY from_seq)
"""

REGISTRY_AUDIT = f"""
    SELECT model_name, version, run_id, name AS experiment_name, coalesce(aliases, []) AS aliases,
        CASE WHEN listed IS NULL THEN 'version_gone' WHEN status IS NULL THEN 'no_run'
            WHEN status <> 'FINISHED' THEN 'unfinished' WHEN r2_train IS NULL THEN 'missing_metric'
            WHEN isnan(r2_train) THEN 'invalid_metric' END AS problem
    FROM (SELECT *, true AS listed FROM model_versions)
    FULL JOIN (
        SELECT model_name, version, list(alias ORDER BY alias) AS aliases FROM {CURRENT_ALIASES} GROUP BY ALL
    ) USING (model_name, version)
    LEFT JOIN runs USING (run_id)
    LEFT JOIN experiments USING (experiment_id)
    LEFT JOIN {RUN_SCORES} USING (run_id)
"""
