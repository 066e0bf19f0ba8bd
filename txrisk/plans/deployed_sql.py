"""DuckDB reference queries that compute the exact results of the ``deployed`` jobs."""

from txrisk.plans.shared_sql import (
    CLASS_SIZES,
    IN_BIN,
    RATES,
    SERVED_MODEL_ID,
    TRANSACTIONS,
    VERSIONS,
    auc_sql,
    best_threshold_sql,
    drift_ctes,
    tp_fp_sql,
    scoring_ctes,
)

_LABELLED = "tx_fraud IN (0, 1)"
_LABELLED_DRIFT = f"{_LABELLED} AND data_split = 'drift'"
_ALL_MODEL_IDS = "unnest((SELECT list(model_id) FROM model_versions)) AS model_id"


def _scored_ctes(predicate: str, model: str = SERVED_MODEL_ID) -> str:
    week_start_sql = "date_trunc('week', tx_datetime)::DATE AS week_start"
    inputs_sql = f"SELECT *, row_index AS id, {week_start_sql}, {model} FROM tx WHERE {predicate}"
    return f"RECURSIVE {TRANSACTIONS}, {VERSIONS}, {scoring_ctes(inputs_sql)}"


EXPORT_LATEST_MODEL = f"""
WITH {VERSIONS},
sizes AS (
    SELECT model_id, count(DISTINCT tree_no) AS n_trees, count(*) AS n_nodes FROM nodes GROUP BY ALL
)
SELECT model_name, version_no, model_id, run_id, decision_threshold,
    decision_threshold IS NOT NULL AS exported, n_trees, n_nodes
FROM versions JOIN sizes USING (model_id) WHERE model_stage = 'None'
QUALIFY version_no = max(version_no) OVER (PARTITION BY model_name)"""

SCORE_TRANSACTIONS = f"""
WITH {_scored_ctes("true")}
SELECT row_index, transaction_id, fraud_probability, fraud_prediction, decision_threshold
FROM scored"""

TREE_SPLIT_IMPORTANCE = f"""
WITH {VERSIONS}
SELECT model_id, feature, model_name, version_no, count(*) AS n_splits,
    row_number() OVER (PARTITION BY model_id ORDER BY n_splits DESC, feature)::INT
        AS importance_rank
FROM nodes JOIN model_versions USING (model_id) WHERE feature IS NOT NULL
GROUP BY model_id, feature, model_name, version_no QUALIFY importance_rank <= 15"""

COMPARE_MODEL_VERSIONS = f"""
WITH {_scored_ctes(_LABELLED_DRIFT, _ALL_MODEL_IDS)}
SELECT model_id, model_name, version_no, n_rows, n_fraud, roc_auc, decision_threshold, tp, fp,
    {RATES}
FROM versions JOIN ({auc_sql("scored", "model_id")}) USING (model_id)
JOIN (SELECT model_id, {tp_fp_sql("decision_threshold")} FROM scored GROUP BY ALL) USING (model_id)"""

AUC_BY_TREE_COUNT = f"""
WITH {_scored_ctes(_LABELLED_DRIFT)},
staged AS (
    SELECT tree_no + 1 AS n_trees, tx_fraud,
        1 / (1 + exp(-(base_margin + sum(leaf_value) OVER (PARTITION BY id ORDER BY tree_no))))
            AS fraud_probability
    FROM leaves JOIN inputs USING (id, model_id) JOIN model_versions USING (model_id)
    QUALIFY n_trees % 10 = 0 OR tree_no = max(tree_no) OVER ()
)
{auc_sql("staged", "n_trees")}"""

WEEKLY_MODEL_QUALITY = f"""
WITH {_scored_ctes(f"{_LABELLED} AND tx_datetime IS NOT NULL")}
SELECT *, {RATES} FROM ({auc_sql("scored", "week_start")})
JOIN (SELECT week_start, {tp_fp_sql("decision_threshold")} FROM scored GROUP BY ALL)
    USING (week_start)"""

SCORE_DRIFT = f"""
WITH {_scored_ctes("true")},
probabilities AS (SELECT *, 'score' AS feature, fraud_probability AS value FROM scored),
bins AS (
    SELECT 'score' AS feature, range AS bin_no, range = 9 AS is_last, range / 10 AS low_edge,
        (range + 1) / 10 AS high_edge
    FROM range(10)
),
baseline AS (
    SELECT bins.*, count(*) FILTER ({IN_BIN}) / count(*) AS expected_share
    FROM bins JOIN probabilities USING (feature) WHERE data_split = 'train' GROUP BY ALL
),
{drift_ctes("FROM probabilities", "week_start")}
SELECT week_start, n_rows, sum(fraud_prediction)::BIGINT AS n_flagged,
    avg(fraud_probability) AS mean_probability, psi
FROM drift JOIN scored USING (week_start) WHERE n_rows >= 3 GROUP BY ALL"""

SCORE_CALIBRATION = f"""
WITH {_scored_ctes(_LABELLED)}
SELECT data_split,
    len(list_filter(range(1, 10), lambda i: i / 10 <= fraud_probability))::INT AS bin_no,
    {CLASS_SIZES}, avg(fraud_probability) AS mean_probability, avg(tx_fraud) AS fraud_rate
FROM scored GROUP BY ALL"""

RECALL_BY_FRAUD_SCENARIO = f"""
WITH {_scored_ctes("tx_fraud = 1")}
SELECT data_split, coalesce(tx_fraud_scenario, -1) AS tx_fraud_scenario, count(*) AS n_fraud,
    count(*) FILTER (fraud_prediction = 1) AS n_caught, n_caught / n_fraud AS fraud_recall,
    avg(fraud_probability) AS mean_probability,
    coalesce(sum(tx_amount) FILTER (fraud_prediction = 0), 0) AS missed_amount
FROM scored GROUP BY 1, 2"""

RETUNE_THRESHOLD = f"""
WITH {_scored_ctes(_LABELLED)},
choices AS (
    SELECT 'deployed' AS threshold_source, model_id, decision_threshold AS threshold FROM unstaged
    UNION ALL
    SELECT 'retuned', model_id, decision_threshold
    FROM ({best_threshold_sql("scored WHERE data_split = 'train'", "model_id")})
)
SELECT *, {RATES} FROM (
    SELECT threshold_source, threshold AS decision_threshold, {CLASS_SIZES}, {tp_fp_sql("threshold")}
    FROM choices JOIN scored USING (model_id) WHERE data_split = 'drift' GROUP BY ALL)"""
