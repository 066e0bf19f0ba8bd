"""Column names, table schemas and the random seed shared by all jobs."""

SEED = 42

ROW_KEY = "row_index"
TIME = "tx_datetime"
LABEL = "tx_fraud"
PROBABILITY = "fraud_probability"

# Feature names in model input order, as they appear in requests, baselines and trees.
FEATURES = (
    "TX_AMOUNT",
    "TX_TIME_SECONDS",
    "TX_HOUR",
    "TX_DAY",
    "TX_DAYOFWEEK",
    "TX_MONTH",
    "TX_IS_WEEKEND",
)
FEATURE_COLUMNS = tuple(feature.lower() for feature in FEATURES)
# Types of client-supplied features, and of the raw columns they are otherwise derived from.
VALUE_TYPES = dict.fromkeys(FEATURE_COLUMNS, "bigint") | {"tx_amount": "double"}
FEATURE_SOURCE_TYPES = {
    "tx_amount": "double",
    "tx_time_seconds": "bigint",
    TIME: "timestamp_ntz",
}

TRANSACTION_TYPES = {
    "row_index": "bigint",
    "transaction_id": "bigint",
    "tx_datetime": "timestamp_ntz",
    "customer_id": "bigint",
    "terminal_id": "bigint",
    "tx_amount": "double",
    "tx_time_seconds": "bigint",
    "tx_time_days": "int",
    "tx_fraud": "int",
    "tx_fraud_scenario": "int",
}
TRANSACTION_SCHEMA = ", ".join(
    f"{name} {sql_type}" for name, sql_type in TRANSACTION_TYPES.items()
)

TABLE_SCHEMAS = {
    "card_transactions": TRANSACTION_SCHEMA,
    "tx_csv_files": "file_id bigint, file_name string, landed_at timestamp_ntz, csv_text string",
    "tx_archives": (
        "archive_id bigint, file_name string, fetched_at timestamp_ntz, zip_bytes binary"
    ),
    "predict_requests": (
        "request_id bigint, instance_id bigint, received_at timestamp_ntz, "
        "sent_at timestamp_ntz, json_body string"
    ),
    "training_runs": (
        "run_id bigint, parent_run_id bigint, run_name string, run_status string, "
        "started_at timestamp_ntz, ended_at timestamp_ntz"
    ),
    "run_params": "run_id bigint, param_name string, param_value string",
    "run_metrics": (
        "run_id bigint, metric_name string, metric_value double, logged_at timestamp_ntz"
    ),
    "run_importances": "run_id bigint, feature string, importance double, importance_rank int",
    "run_predictions": "run_id bigint, fold_no int, row_index bigint, tx_fraud int, score double",
    "model_versions": (
        "model_id bigint, model_name string, version_no int, model_stage string, run_id bigint, "
        "created_at timestamp_ntz, base_margin double, "
        "tree_nodes array<struct<tree_no: int, node_no: int, feature: string, "
        "split_value: double, yes_node: int, no_node: int, missing_node: int, leaf_value: double>>"
    ),
    "baseline_files": "baseline_id bigint, written_at timestamp_ntz, json_text string",
}
