"""DuckDB reference queries for the exact results of the ``requests`` jobs."""

from txrisk.plans.shared_sql import REQUESTS, SERVED_MODEL_ID, VERSIONS, scoring_ctes
from txrisk.schema import FEATURE_COLUMNS

_LATEST_TWO_MODEL_IDS = (
    "unnest((SELECT list(model_id) FROM unstaged WHERE age <= 2)) AS model_id"
)
_MODEL_ID_AT_REQUEST_TIME = """(
    SELECT arg_max(model_id, version_no) FROM model_versions
    WHERE model_name = 'fraud_trees' AND created_at <= received_at) AS model_id"""


def scored_requests_ctes(model: str = SERVED_MODEL_ID) -> str:
    """Build the ``scored`` CTE for valid requests, with ``model`` selecting their ``model_id``."""
    input_query = f"SELECT *, request_id AS id, {model} FROM valid"
    return f"RECURSIVE {REQUESTS}, {VERSIONS}, {scoring_ctes(input_query)}"


VALIDATE_REQUESTS = f"""
WITH {REQUESTS}
SELECT request_id, tx_amount IS NOT NULL AS is_valid, {", ".join(FEATURE_COLUMNS)}
FROM predict_requests LEFT JOIN valid USING (request_id)"""

REQUEST_ERROR_COUNTS = f"""
WITH {REQUESTS},
errors AS (
    SELECT request_id, instance_id, received_at, 'BODY' AS field_name, 'malformed' AS reason
    FROM bodies WHERE body IS NULL
    UNION ALL
    SELECT request_id, instance_id, received_at, field, if(kind IS NULL, 'missing', 'invalid')
    FROM fields WHERE NOT passes
)
SELECT received_at::DATE AS request_date, field_name, reason, count(*) AS n_requests,
    count(DISTINCT instance_id) AS n_instances, min(request_id) AS first_request_id
FROM errors GROUP BY ALL"""

IMPLAUSIBLE_REQUEST_COUNTS = f"""
WITH {REQUESTS},
tested AS (
    SELECT request_id, received_at::DATE AS request_date,
        tx_hour < 0 OR tx_hour > 23 AS hour_out_of_range,
        tx_day < 1 OR tx_day > 31 AS day_out_of_range,
        tx_dayofweek < 0 OR tx_dayofweek > 6 AS weekday_out_of_range,
        tx_month < 1 OR tx_month > 12 AS month_out_of_range,
        tx_is_weekend != (tx_dayofweek BETWEEN 5 AND 6)::INT AS weekend_contradicts_weekday,
        tx_time_seconds < 0 AS negative_elapsed_time
    FROM valid
)
SELECT request_date, problem, count(*) AS n_requests, min(request_id) AS first_request_id
FROM (UNPIVOT tested ON COLUMNS(* EXCLUDE (request_id, request_date)) INTO NAME problem VALUE found)
WHERE found GROUP BY ALL"""

RELEASE_DECISION_CHANGES = f"""
WITH {scored_requests_ctes(_LATEST_TWO_MODEL_IDS)},
paired AS (
    SELECT id, received_at::DATE AS request_date,
        list(fraud_prediction ORDER BY version_no DESC) AS decisions,
        max(fraud_probability) - min(fraud_probability) AS change
    FROM scored GROUP BY ALL HAVING count(fraud_prediction) = 2
)
SELECT request_date, count(*) AS n_requests, count(*) FILTER (decisions = [1, 1]) AS n_both,
    count(*) FILTER (decisions = [1, 0]) AS n_current_only,
    count(*) FILTER (decisions = [0, 1]) AS n_previous_only,
    count(*) FILTER (decisions = [0, 0]) AS n_neither, avg(change) AS mean_abs_change
FROM paired GROUP BY ALL"""

BACKFILL_REQUEST_SCORES = f"""
WITH {scored_requests_ctes(_MODEL_ID_AT_REQUEST_TIME)}
SELECT request_id, version_no, fraud_probability, fraud_prediction, decision_threshold
FROM valid LEFT JOIN scored USING (request_id)"""

MONITORING_SNAPSHOTS = f"""
WITH {scored_requests_ctes()},
intervals AS (
    SELECT instance_id,
        time_bucket(INTERVAL 10 SECONDS, received_at) + INTERVAL 10 SECONDS AS snapshot_at,
        count(*) AS new_requests, sum(fraud_probability) AS new_sum
    FROM scored GROUP BY ALL
)
SELECT instance_id, snapshot_at, new_requests, sum(new_requests) OVER so_far::BIGINT
    AS request_count, sum(new_sum) OVER so_far AS fraud_probability_sum
FROM intervals WINDOW so_far AS (PARTITION BY instance_id ORDER BY snapshot_at)"""
