"""DuckDB SQL for the expected ``aggregates`` stream results after all rows are processed."""

from txrisk.plans.requests_sql import scored_requests_ctes
from txrisk.plans.shared_sql import (
    LATEST_BASELINE,
    REQUESTS,
    TRANSACTIONS,
    drift_ctes,
    unpivot_features_sql,
)

STREAM_HOURLY_TOTALS = f"""
WITH {scored_requests_ctes()}
SELECT date_trunc('hour', coalesce(sent_at, received_at)) AS hour_start, count(*) AS request_count,
    sum(fraud_probability) AS fraud_probability_sum, avg(fraud_probability) AS mean_probability,
    sum(fraud_prediction)::BIGINT AS n_flagged
FROM scored GROUP BY ALL"""

STREAM_DAILY_PSI = f"""
WITH {REQUESTS}, {LATEST_BASELINE},
dated AS (SELECT *, coalesce(sent_at, received_at)::DATE AS request_date FROM valid),
{drift_ctes(unpivot_features_sql("dated"), "request_date, feature")}
SELECT * FROM drift WHERE n_rows >= 3"""

STREAM_FEATURE_PROFILE = f"""
WITH {TRANSACTIONS}
SELECT feature, count(value) AS n_values, count(*) - count(value) AS n_null, avg(value) AS mean,
    stddev_samp(value) AS std, min(value) AS min_value, max(value) AS max_value
FROM ({unpivot_features_sql("tx")}) GROUP BY ALL"""
