"""DuckDB reference queries that compute the exact results of the ``datasets`` jobs."""

from txrisk.plans.shared_sql import FEATURE_VALUES, TRANSACTIONS
from txrisk.schema import FEATURE_COLUMNS

CALENDAR_FEATURES = f"""
WITH {TRANSACTIONS}
SELECT row_index, {", ".join(FEATURE_COLUMNS)}, tx_fraud FROM tx"""

SPLIT_BY_TIME = f"""
WITH {TRANSACTIONS}
SELECT row_index, time_rank, data_split, in_ci FROM tx"""

SPLIT_CLASS_BALANCE = f"""
WITH {TRANSACTIONS}
SELECT name AS data_split, count(row_index) AS n_rows,
    count(*) FILTER (tx_fraud = 1) AS n_fraud, count(*) FILTER (tx_fraud = 0) AS n_legit,
    n_rows - n_fraud - n_legit AS n_unlabelled, n_legit / nullif(n_fraud, 0) AS fraud_weight
FROM (VALUES ('train'), ('drift'), ('ci')) AS splits(name)
LEFT JOIN tx ON name = tx.data_split OR name = 'ci' AND in_ci
GROUP BY name"""

WEIGHTED_FEATURE_VECTORS = f"""
WITH {TRANSACTIONS}
SELECT row_index, {FEATURE_VALUES} AS features, tx_fraud,
    if(tx_fraud = 1, sum(1 - tx_fraud) OVER () / sum(tx_fraud) OVER (), 1) AS row_weight
FROM tx WHERE data_split = 'train' AND tx_fraud IN (0, 1)"""
