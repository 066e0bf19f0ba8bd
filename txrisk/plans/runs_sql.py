"""DuckDB reference queries for the exact results of the ``runs`` jobs."""

from txrisk.plans.shared_sql import (
    CLASS_SIZES,
    RATES,
    auc_sql,
    best_threshold_sql,
    pr_curve_sql,
    tp_fp_sql,
    parse_number_sql,
)

_SCORES = """
scores AS (
    SELECT DISTINCT run_id, fold_no, row_index, tx_fraud, score AS fraud_probability
    FROM run_predictions WHERE isfinite(score) AND tx_fraud IN (0, 1)
)"""

_LOGS = """
params AS (SELECT DISTINCT * FROM run_params),
metrics AS (
    SELECT * FROM run_metrics WHERE isfinite(metric_value)
    QUALIFY row_number() OVER (
        PARTITION BY run_id, metric_name ORDER BY logged_at DESC, metric_value DESC) = 1
)"""

ROC_AUC_BY_FOLD = f"""
WITH {_SCORES}, folded AS (SELECT * REPLACE (coalesce(fold_no, -1) AS fold_no) FROM scores)
{auc_sql("folded", "run_id, fold_no")}"""

PR_CURVE = f"WITH {_SCORES} {pr_curve_sql('scores', 'run_id')}"

BEST_THRESHOLD = f"WITH {_SCORES} {best_threshold_sql('scores', 'run_id')}"

METRICS_AT_THRESHOLD = f"""
WITH {_SCORES}
SELECT run_id, n_fraud, tp, fp, n_fraud - tp AS fn, n_rows - n_fraud - fp AS tn, {RATES}
FROM (SELECT run_id, {CLASS_SIZES}, {tp_fp_sql("0.6500568389892578e0")} FROM scores GROUP BY ALL)"""

CROSS_VALIDATED_THRESHOLD = f"""
WITH {_SCORES},
other_folds AS (
    SELECT run_id, folds.fold_no, tx_fraud, fraud_probability
    FROM (SELECT DISTINCT run_id, fold_no FROM scores) AS folds JOIN scores USING (run_id)
    WHERE scores.fold_no != folds.fold_no
),
chosen AS (
    SELECT run_id, fold_no, decision_threshold
    FROM ({best_threshold_sql("other_folds", "run_id, fold_no")})
)
SELECT *, {RATES} FROM (
    SELECT run_id, fold_no, decision_threshold, {CLASS_SIZES}, {tp_fp_sql("decision_threshold")}
    FROM scores JOIN chosen USING (run_id, fold_no) GROUP BY ALL)"""

RANK_TRIALS_BY_CV_AUC = f"""
WITH {_SCORES},
means AS (
    SELECT run_id, count(*)::INT AS n_folds,
        CASE WHEN bool_and(roc_auc IS NOT NULL) THEN avg(roc_auc) END AS cv_roc_auc
    FROM ({auc_sql("scores WHERE fold_no IS NOT NULL", "run_id, fold_no")}) GROUP BY ALL
)
SELECT run_id, parent_run_id, n_folds, cv_roc_auc,
    CASE WHEN cv_roc_auc IS NOT NULL THEN row_number() OVER (
        PARTITION BY parent_run_id
        ORDER BY round(cv_roc_auc, 9) DESC NULLS LAST, started_at, run_id)::INT END AS trial_rank
FROM means JOIN training_runs USING (run_id) WHERE parent_run_id IS NOT NULL"""

BEST_LOGGED_TRIAL = f"""
WITH {_LOGS},
settings AS (
    SELECT run_id, string_agg(param_name || '=' || param_value, ';' ORDER BY param_name) AS listed
    FROM params GROUP BY ALL
)
SELECT parent_run_id, count(*) OVER (PARTITION BY parent_run_id) AS n_trials, run_id,
    metric_value AS best_cv_auc, coalesce(listed, '') AS best_params
FROM training_runs JOIN metrics USING (run_id) LEFT JOIN settings USING (run_id)
WHERE parent_run_id IS NOT NULL AND run_status = 'FINISHED' AND metric_name = 'cv_roc_auc'
QUALIFY row_number() OVER (
    PARTITION BY parent_run_id ORDER BY metric_value DESC, started_at, run_id) = 1"""

UPSERT_RUN_RECORDS = f"""
WITH {_LOGS}
SELECT run_id, parent_run_id, run_name, run_status, count(DISTINCT param_name) AS n_params,
    count(DISTINCT metric_name) AS n_metrics,
    max({parse_number_sql("param_value")}) FILTER (param_name = 'decision_threshold')
        AS decision_threshold,
    max(metric_value) FILTER (metric_name = 'cv_roc_auc') AS cv_roc_auc,
    max(metric_value) FILTER (metric_name = 'test_f1') AS test_f1,
    max(metric_value) FILTER (metric_name = 'test_precision') AS test_precision,
    max(metric_value) FILTER (metric_name = 'test_recall') AS test_recall
FROM training_runs LEFT JOIN params USING (run_id) LEFT JOIN metrics USING (run_id) GROUP BY ALL"""
