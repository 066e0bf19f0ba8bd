"""DuckDB SQL for the expected ``progress`` stream results after all runs are processed."""

STREAM_RUN_PROGRESS = """
WITH runs AS (
    SELECT * REPLACE (if(run_status = 'RUNNING', NULL, ended_at) AS ended_at),
        coalesce(parent_run_id, run_id) AS training_run_id
    FROM training_runs
),
moments AS (
    SELECT run_id, 'start' AS event_kind, started_at AS event_at, 'RUNNING' AS run_status,
        training_run_id
    FROM runs
    UNION ALL
    SELECT run_id, 'end', ended_at, run_status, training_run_id FROM runs WHERE ended_at IS NOT NULL
),
states AS (
    SELECT moments.*,
        CASE WHEN trial.ended_at <= event_at THEN trial.run_status
            WHEN trial.started_at <= event_at THEN 'RUNNING' END AS state,
        (SELECT max((logged_at, metric_value))[2] FROM run_metrics
            WHERE run_metrics.run_id = trial.run_id AND metric_name = 'cv_roc_auc'
                AND isfinite(metric_value) AND logged_at <= event_at) AS value
    FROM moments LEFT JOIN runs AS trial ON trial.parent_run_id = moments.training_run_id
)
SELECT run_id, event_kind, event_at, run_status, training_run_id,
    count(*) FILTER (state = 'RUNNING') AS n_running,
    count(*) FILTER (state = 'FINISHED') AS n_finished,
    count(*) FILTER (state NOT IN ('RUNNING', 'FINISHED')) AS n_broken,
    max(value) FILTER (state = 'FINISHED') AS best_cv_auc
FROM states GROUP BY ALL"""
