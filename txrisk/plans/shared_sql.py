"""Shared SQL fragments for the DuckDB reference queries in the ``*_sql`` modules.

The queries run on a single machine, over views named after the tables. They use straightforward
sorts, joins and windows, so tests can check the distributed jobs against them.
"""

from txrisk.schema import FEATURE_COLUMNS, FEATURES

DECIMAL_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
INTEGER_PATTERN = r"[+-]?[0-9]+(\.0*)?"

FEATURE_NAMES = f"unnest({list(FEATURES)})"
FEATURE_VALUES = f"[{', '.join(f'{column}::DOUBLE' for column in FEATURE_COLUMNS)}]"

TRANSACTIONS = """
ranked AS (
    SELECT * REPLACE (CASE WHEN isfinite(tx_amount) THEN tx_amount END AS tx_amount),
        hour(tx_datetime)::INT AS tx_hour,
        day(tx_datetime)::INT AS tx_day,
        (isodow(tx_datetime) - 1)::INT AS tx_dayofweek,
        month(tx_datetime)::INT AS tx_month,
        coalesce(isodow(tx_datetime) >= 6, false)::INT AS tx_is_weekend,
        row_number() OVER (ORDER BY tx_datetime NULLS LAST, row_index) AS time_rank,
        count(*) OVER () - count(*) OVER () // 5 AS n_train
    FROM card_transactions
),
tx AS (
    SELECT *, if(time_rank <= n_train, 'train', 'drift') AS data_split,
        time_rank <= n_train // 10 AS in_ci
    FROM ranked
)"""


def parse_number_sql(expr: str) -> str:
    """Return SQL that parses a string expression as a finite number, or null if invalid."""
    number = f"try_cast(trim({expr}, ' ') AS DOUBLE)"
    is_valid = f"regexp_full_match(trim({expr}, ' '), '{DECIMAL_PATTERN}') AND isfinite({number})"
    return f"CASE WHEN {is_valid} THEN {number} END"


def parse_integer_sql(expr: str, sql_type: str = "BIGINT") -> str:
    """Return SQL that parses a string expression as an integer, or null if invalid."""
    number = f"try_cast(split_part(trim({expr}, ' '), '.', 1) AS {sql_type})"
    return f"CASE WHEN regexp_full_match(trim({expr}, ' '), '{INTEGER_PATTERN}') THEN {number} END"


_FIELD_VALUES = ", ".join(
    f"max({'amount' if column == 'tx_amount' else 'whole'}) FILTER (field = '{name}') AS {column}"
    for name, column in zip(FEATURES, FEATURE_COLUMNS)
)

# DuckDB's JSON parser accepts trailing commas, NaN and Infinity, so those are checked separately.
# It parses decimals as doubles, so numbers with over 15 digits are left to the validation tests.
REQUESTS = rf"""
bodies AS (
    SELECT *, CASE WHEN json_valid(json_body) AND regexp_matches(json_body, '^\s*\{{')
        AND NOT regexp_matches(
            regexp_replace(json_body, '"([^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[\]}}]|nan|inf')
        THEN json_body END AS body
    FROM predict_requests
),
members AS (
    SELECT request_id, member.key AS field, arg_max(member.type, member.id) AS kind,
        arg_max_null(member.value ->> '$', member.id) AS spelled
    FROM bodies, json_each(body) AS member
    GROUP BY ALL
),
fields AS (
    SELECT request_id, instance_id, received_at, sent_at, field, kind,
        CASE WHEN kind = 'BOOLEAN' THEN (spelled = 'true')::INT
            ELSE {parse_number_sql("spelled")} END AS amount,
        CASE WHEN kind = 'BOOLEAN' THEN (spelled = 'true')::INT
            WHEN kind = 'DOUBLE' AND amount = floor(amount) THEN try_cast(amount AS BIGINT)
            ELSE {parse_integer_sql("spelled")} END AS whole,
        if(field = 'TX_AMOUNT', amount IS NOT NULL, whole IS NOT NULL) AS passes
    FROM (SELECT *, {FEATURE_NAMES} AS field FROM bodies WHERE body IS NOT NULL)
    LEFT JOIN members USING (request_id, field)
),
valid AS (
    SELECT request_id, instance_id, received_at, sent_at, {_FIELD_VALUES}
    FROM fields GROUP BY ALL HAVING bool_and(passes)
)"""

VERSIONS = f"""
versions AS (
    SELECT *, (
        SELECT max({parse_number_sql("param_value")}) FROM run_params
        WHERE run_params.run_id = model_versions.run_id AND param_name = 'decision_threshold'
    ) AS decision_threshold
    FROM model_versions
),
unstaged AS (
    SELECT model_id, decision_threshold, row_number() OVER (ORDER BY version_no DESC) AS age
    FROM versions WHERE model_name = 'fraud_trees' AND model_stage = 'None'
),
nodes AS (SELECT model_id, unnest(tree_nodes, recursive := true) FROM model_versions)"""

SERVED_MODEL_ID = "(SELECT model_id FROM unstaged WHERE age = 1) AS model_id"


def scoring_ctes(input_query: str) -> str:
    """Build the ``leaves`` and ``scored`` CTEs for rows with ``id``, ``model_id`` and features."""
    feature_value = f"features[list_position({list(FEATURES)}, feature)]"
    return f"""
inputs AS ({input_query}),
walk AS (
    SELECT id, model_id, {FEATURE_VALUES} AS features, tree_no, node_no
    FROM inputs JOIN nodes USING (model_id) WHERE node_no = 0
    UNION ALL
    SELECT id, model_id, features, tree_no,
        CASE WHEN {feature_value} IS NULL THEN missing_node
            WHEN {feature_value} < split_value THEN yes_node ELSE no_node END
    FROM walk JOIN nodes USING (model_id, tree_no, node_no) WHERE feature IS NOT NULL
),
leaves AS (
    SELECT id, model_id, tree_no, leaf_value
    FROM walk JOIN nodes USING (model_id, tree_no, node_no) WHERE feature IS NULL
),
scored AS (
    SELECT inputs.*, version_no, decision_threshold,
        1 / (1 + exp(-(base_margin + leaf_sum))) AS fraud_probability,
        (fraud_probability >= decision_threshold)::INT AS fraud_prediction
    FROM inputs
    JOIN (SELECT id, model_id, sum(leaf_value) AS leaf_sum FROM leaves GROUP BY ALL)
        USING (id, model_id)
    JOIN versions USING (model_id)
)"""


def unpivot_features_sql(relation: str) -> str:
    """Return SQL that unpivots the feature columns into ``feature`` and ``value`` rows."""
    return f"SELECT *, {FEATURE_NAMES} AS feature, unnest({FEATURE_VALUES}) AS value FROM {relation}"


IN_BIN = "value >= low_edge AND (value < high_edge OR is_last AND value = high_edge)"
PSI_TERM = "(actual_share - expected_share) * ln((actual_share + 1e-6) / (expected_share + 1e-6))"


def equal_width_baseline_ctes(values_query: str, key: str) -> str:
    """Build the ``statistics`` and ten-bin ``baseline`` CTEs from each key's non-null values."""
    return f"""
known AS (SELECT {key}, value FROM ({values_query}) WHERE value IS NOT NULL),
statistics AS (
    SELECT {key}, count(*) AS n_values, avg(value) AS mean, stddev_samp(value) AS std,
        quantile_cont(value, 0.1) AS p10, quantile_cont(value, 0.5) AS p50,
        quantile_cont(value, 0.9) AS p90,
        min(value) - if(min(value) = max(value), 0.5, 0) AS low,
        max(value) + if(min(value) = max(value), 0.5, 0) AS high
    FROM known GROUP BY ALL
),
bins AS (
    SELECT {key}, bin_no::INT AS bin_no, bin_no = 9 AS is_last,
        low + bin_no * ((high - low) / 10) AS low_edge,
        if(bin_no = 9, high, low + (bin_no + 1) * ((high - low) / 10)) AS high_edge
    FROM (SELECT *, unnest(range(10)) AS bin_no FROM statistics)
),
baseline AS (
    SELECT bins.*, count(*) FILTER ({IN_BIN}) AS baseline_count,
        baseline_count / count(*) AS expected_share
    FROM bins JOIN known USING ({key}) GROUP BY {key}, bin_no, is_last, low_edge, high_edge
)"""


TRAIN_BASELINE = equal_width_baseline_ctes(
    unpivot_features_sql("tx WHERE data_split = 'train'"), "feature"
)

STORED_BASELINES = """
stored_entries AS (
    SELECT baseline_id, entry.key AS feature, arg_max(entry.value, entry.id) AS entry
    FROM (SELECT * FROM baseline_files WHERE json_valid(json_text)), json_each(json_text) AS entry
    WHERE json_type(json_text) = 'OBJECT' GROUP BY ALL
),
stored AS (
    SELECT *, try_cast(entry -> 'counts' AS DOUBLE[]) AS counts,
        try_cast(entry -> 'bins' AS DOUBLE[]) AS edges,
        coalesce(len(edges) = len(counts) + 1 AND list_sum(counts) > 0
            AND len(list_filter(counts, lambda c: c >= 0 AND c = floor(c))) = len(counts)
            AND edges = list_sort(list_filter(edges, lambda e: isfinite(e))), false) AS has_bins
    FROM stored_entries
)"""

LATEST_BASELINE = f"""{STORED_BASELINES},
baseline AS (
    SELECT feature, (i - 1)::INT AS bin_no, i = len(counts) AS is_last, edges[i] AS low_edge,
        edges[i + 1] AS high_edge, counts[i]::BIGINT AS baseline_count,
        counts[i] / list_sum(counts) AS expected_share
    FROM (SELECT *, generate_subscripts(counts, 1) AS i FROM stored)
    WHERE has_bins AND baseline_id = (SELECT max(baseline_id) FROM baseline_files)
)"""


def drift_ctes(values_query: str, group_by: str, join_key: str = "feature") -> str:
    """Build CTEs comparing values to ``baseline``: ``binned`` per bin and ``drift`` per group."""
    return f"""
binned AS (
    SELECT {group_by}, bin_no, expected_share, count(*) AS n_rows,
        count(*) FILTER ({IN_BIN}) AS bin_count, bin_count / n_rows AS actual_share
    FROM ({values_query}) JOIN baseline USING ({join_key}) GROUP BY {group_by}, bin_no, expected_share
),
drift AS (SELECT {group_by}, n_rows, sum({PSI_TERM}) AS psi FROM binned GROUP BY ALL)"""


def sliding_windows_sql(relation: str) -> str:
    """Return SQL that explodes rows with ``position`` and ``n_feed`` into sliding windows of 20."""
    return f"""(
    SELECT * FROM (SELECT *, unnest(range(position, position + 20)) AS window_end FROM {relation})
    WHERE window_end % 10 = 0 AND window_end <= n_feed)"""


RATES = """
    if(tp + fp = 0, 0, tp / (tp + fp)) AS fraud_precision,
    if(n_fraud = 0, tp, tp / n_fraud) AS fraud_recall,
    2 * fraud_precision * fraud_recall / (fraud_precision + fraud_recall + 1e-8) AS f1"""

CLASS_SIZES = "count(*) AS n_rows, count(*) FILTER (tx_fraud = 1) AS n_fraud"


def tp_fp_sql(threshold: str) -> str:
    """Return SQL aggregates for ``tp`` and ``fp`` at a threshold."""
    prediction = f"(fraud_probability >= {threshold})::INT"
    return f"sum({prediction} * tx_fraud)::BIGINT AS tp, sum({prediction} * (1 - tx_fraud))::BIGINT AS fp"


def auc_sql(relation: str, group_by: str) -> str:
    """Return SQL for class sizes and AUC per group, using the sum of the fraud rows' mid-ranks."""
    return f"""
    SELECT {group_by}, {CLASS_SIZES},
        (sum(mid_rank * tx_fraud) - n_fraud * (n_fraud + 1) / 2)
            / nullif(n_fraud * (n_rows - n_fraud), 0) AS roc_auc
    FROM (
        SELECT *, (rank() OVER rising + count(*) OVER rising) / 2 AS mid_rank FROM {relation}
        WINDOW rising AS (PARTITION BY {group_by} ORDER BY fraud_probability)
    ) GROUP BY {group_by}"""


def pr_curve_sql(relation: str, group_by: str) -> str:
    """Return SQL for the counts, precision, recall and F1 at each distinct score in a group."""
    return f"""
    SELECT *, {RATES} FROM (
        SELECT DISTINCT {group_by}, fraud_probability AS threshold,
            sum(tx_fraud) OVER (PARTITION BY {group_by})::BIGINT AS n_fraud,
            sum(tx_fraud) OVER falling::BIGINT AS tp, sum(1 - tx_fraud) OVER falling::BIGINT AS fp
        FROM {relation} WINDOW falling AS (PARTITION BY {group_by} ORDER BY fraud_probability DESC))"""


def best_threshold_sql(relation: str, group_by: str) -> str:
    """Return SQL for the point with the highest F1 on each group's precision-recall curve."""
    return f"""
    SELECT * RENAME (threshold AS decision_threshold) FROM ({pr_curve_sql(relation, group_by)})
    QUALIFY row_number() OVER (PARTITION BY {group_by} ORDER BY f1 DESC, threshold) = 1"""
