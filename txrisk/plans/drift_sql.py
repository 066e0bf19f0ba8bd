"""DuckDB reference queries that compute the exact results of the ``drift`` jobs."""

from txrisk.plans.shared_sql import (
    IN_BIN,
    LATEST_BASELINE,
    PSI_TERM,
    REQUESTS,
    STORED_BASELINES,
    TRAIN_BASELINE,
    TRANSACTIONS,
    drift_ctes,
    sliding_windows_sql,
    equal_width_baseline_ctes,
    unpivot_features_sql,
)

_TRAIN_VALUES = unpivot_features_sql("tx WHERE data_split = 'train'")
_DRIFT_VALUES = unpivot_features_sql("tx WHERE data_split = 'drift'")
_DATED_VALUES = unpivot_features_sql(
    "(SELECT *, tx_datetime::DATE AS tx_date FROM tx) WHERE tx_date IS NOT NULL"
)
_AMOUNTS = "SELECT terminal_id, tx_amount AS value FROM tx WHERE data_split = '{}'"


def _stored_number(json_path: str) -> str:
    is_number = f"json_type(entry, '{json_path}') IN ('DOUBLE', 'BIGINT', 'UBIGINT')"
    return f"CASE WHEN {is_number} THEN (entry ->> '{json_path}')::DOUBLE END"


BUILD_BASELINE = f"""
WITH {TRANSACTIONS}, {TRAIN_BASELINE}
SELECT feature, bin_no, low_edge, high_edge, baseline_count AS bin_count, n_values, mean, std,
    p10, p50, p90
FROM baseline JOIN statistics USING (feature)"""

READ_BASELINES = f"""
WITH {STORED_BASELINES}
SELECT baseline_id, feature, {_stored_number("$.mean")} AS mean, {_stored_number("$.std")} AS std,
    {_stored_number("$.quantiles[0]")} AS p10, {_stored_number("$.quantiles[1]")} AS p50,
    {_stored_number("$.quantiles[2]")} AS p90, has_bins,
    if(has_bins, len(counts), NULL)::INT AS n_bins,
    if(has_bins, list_sum(counts), NULL)::BIGINT AS n_values,
    if(has_bins, edges[1], NULL) AS low_edge, if(has_bins, edges[-1], NULL) AS high_edge
FROM stored"""

MONTHLY_FEATURE_PROFILE = f"""
WITH {TRANSACTIONS}
SELECT date_trunc('month', tx_date)::DATE AS month_start, feature, count(value) AS n_values,
    count(*) - count(value) AS n_null, avg(value) AS mean, stddev_samp(value) AS std,
    quantile_cont(value, 0.1) AS p10, quantile_cont(value, 0.5) AS p50,
    quantile_cont(value, 0.9) AS p90
FROM ({_DATED_VALUES}) GROUP BY ALL"""

FEATURE_HISTOGRAMS = f"""
WITH {TRANSACTIONS}, {LATEST_BASELINE},
ranges AS (SELECT feature, min(low_edge) AS low, max(high_edge) AS high FROM baseline GROUP BY ALL)
SELECT feature, bin_no, low_edge, high_edge, baseline_count,
    count(*) FILTER ({IN_BIN}) AS bin_count, count(*) FILTER (value < low) AS n_below,
    count(*) FILTER (value > high) AS n_above, count(*) - count(value) AS n_null
FROM baseline JOIN ranges USING (feature) JOIN ({unpivot_features_sql("tx")}) USING (feature) GROUP BY ALL"""

FEATURE_DRIFT = f"""
WITH {TRANSACTIONS}, {TRAIN_BASELINE}, {drift_ctes(_DRIFT_VALUES, "feature")}
SELECT feature, n_rows, count(*) - count(value) AS n_null,
    count(*) FILTER (value < low OR value > high) AS n_out_of_range, psi
FROM drift JOIN statistics USING (feature) JOIN ({_DRIFT_VALUES}) USING (feature) GROUP BY ALL"""

FEATURE_DRIFT_DECILE_BINS = f"""
WITH {TRANSACTIONS},
known AS (SELECT feature, value FROM ({_TRAIN_VALUES}) WHERE value IS NOT NULL),
sorted AS (SELECT feature, list(value ORDER BY value) AS ordered FROM known GROUP BY ALL),
bins AS (
    SELECT feature, bin_no, bin_no = 9 AS is_last,
        ordered[bin_no * (len(ordered) - 1) // 10 + 1] AS low_edge,
        ordered[(bin_no + 1) * (len(ordered) - 1) // 10 + 1] AS high_edge
    FROM (SELECT *, unnest(range(10)) AS bin_no FROM sorted)
),
baseline AS (
    SELECT bins.*, count(*) FILTER ({IN_BIN}) / count(*) AS expected_share
    FROM bins JOIN known USING (feature) GROUP BY ALL
),
{drift_ctes(_DRIFT_VALUES, "feature")}
SELECT feature, (count(*) FILTER (expected_share > 0))::INT AS n_filled_bins, n_rows, psi
FROM drift JOIN baseline USING (feature) GROUP BY ALL"""

DAILY_FEATURE_DRIFT = f"""
WITH {TRANSACTIONS}, {TRAIN_BASELINE}, {drift_ctes(_DATED_VALUES, "tx_date, feature")}
SELECT * FROM drift WHERE n_rows >= 3"""

TERMINAL_AMOUNT_DRIFT = f"""
WITH {TRANSACTIONS}, {equal_width_baseline_ctes(_AMOUNTS.format("train"), "terminal_id")},
{drift_ctes(_AMOUNTS.format("drift"), "terminal_id", "terminal_id")}
SELECT terminal_id, n_values AS n_baseline, mean AS baseline_mean, p50 AS baseline_p50, n_rows, psi
FROM drift JOIN statistics USING (terminal_id) WHERE n_rows >= 3"""

ROLLING_PSI = f"""
WITH {TRANSACTIONS}, {TRAIN_BASELINE},
feed AS (
    SELECT *, time_rank - n_train AS position, count(*) OVER () AS n_feed
    FROM tx WHERE data_split = 'drift'
),
{drift_ctes(unpivot_features_sql(sliding_windows_sql("feed")), "window_end, feature")}
SELECT window_end, feature, row_index, n_rows, psi FROM drift JOIN feed ON position = window_end"""

REQUEST_DRIFT_BY_BIN = f"""
WITH {TRANSACTIONS}, {TRAIN_BASELINE}, {REQUESTS}, {drift_ctes(unpivot_features_sql("valid"), "feature")}
SELECT feature, bin_no, bin_count, expected_share, actual_share, {PSI_TERM} AS psi_term, psi
FROM binned JOIN drift USING (feature)"""
