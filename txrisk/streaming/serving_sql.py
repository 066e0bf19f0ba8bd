"""DuckDB SQL for the expected ``serving`` stream results after all requests are processed."""

from txrisk.plans.requests_sql import scored_requests_ctes
from txrisk.plans.shared_sql import (
    FEATURE_NAMES,
    LATEST_BASELINE,
    REQUESTS,
    drift_ctes,
    sliding_windows_sql,
    unpivot_features_sql,
)
from txrisk.schema import FEATURE_COLUMNS

_WINDOWS = f"""{LATEST_BASELINE},
feed AS (
    SELECT *, row_number() OVER (PARTITION BY instance_id ORDER BY request_id) AS position,
        count(*) OVER (PARTITION BY instance_id) AS n_feed
    FROM valid
),
{drift_ctes(unpivot_features_sql(sliding_windows_sql("feed")), "instance_id, window_end, feature")}"""

STREAM_SCORE_REQUESTS = f"""
WITH {scored_requests_ctes()}
SELECT request_id, instance_id, fraud_probability, fraud_prediction, decision_threshold
FROM scored"""

STREAM_ROLLING_PSI = f"""
WITH {REQUESTS}, {_WINDOWS}
SELECT instance_id, window_end, feature, request_id, n_rows, psi
FROM drift JOIN feed USING (instance_id) WHERE position = window_end"""

SERVE_REQUESTS = f"""
WITH {scored_requests_ctes()}, {_WINDOWS},
totals AS (
    SELECT instance_id, count(id) AS request_count,
        coalesce(sum(fraud_probability), 0) AS fraud_probability_sum
    FROM predict_requests LEFT JOIN scored USING (instance_id, request_id) GROUP BY ALL
)
SELECT instance_id, feature, request_count, fraud_probability_sum,
    coalesce(arg_max(psi, window_end), 0) AS psi
FROM (SELECT *, {FEATURE_NAMES} AS feature FROM totals)
LEFT JOIN drift USING (instance_id, feature) GROUP BY ALL"""

SERVE_BARE_REQUESTS = f"""
WITH {scored_requests_ctes()}
SELECT id IS NOT NULL AS is_valid, {", ".join(FEATURE_COLUMNS)},
    fraud_probability, fraud_prediction, decision_threshold
FROM predict_requests LEFT JOIN scored USING (request_id)"""
