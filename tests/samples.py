"""Test data builders. All transactions, requests and archives are synthetic."""

import io
import json
import math
import random
import zipfile
from dataclasses import replace
from datetime import datetime, timedelta
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tests.support import add_rows
from txrisk.functions.features import with_features
from txrisk.schema import (
    FEATURE_COLUMNS,
    FEATURES,
    TRANSACTION_SCHEMA,
    TRANSACTION_TYPES,
)
from txrisk.sources.archives import MEMBER_NAME
from txrisk.sources.tables import create_local_dataframe
from txrisk.sources.transaction_csv import CSV_HEADERS

START = datetime(2024, 1, 1)
HEADER = ",".join(CSV_HEADERS.values())
# Probabilities predicted by a ``make_stump`` tree for margins -2 and 2.
LOW = 1 / (1 + math.exp(2))
HIGH = 1 / (1 + math.exp(-2))


def make_transactions(count: int, seed: int = 0) -> list[dict]:
    """Generate transactions where large amounts, and small amounts at night, are fraudulent.

    A third share one terminal, and some have a missing or invalid timestamp, amount or label.
    """
    rng = random.Random(seed)
    rows = []
    for index in range(count):
        seconds = rng.randrange(100 * 86400)
        timestamp = START + timedelta(seconds=seconds)
        amount = int(rng.lognormvariate(8.5, 1.1)) / 100
        is_fraud = int(
            amount > 220 or (amount < 15 and timestamp.hour < 6) or rng.random() < 0.005
        )
        row = {
            "row_index": index,
            "transaction_id": index // 2 if index % 50 == 0 else index,
            "tx_datetime": timestamp,
            "terminal_id": 0 if index % 3 == 0 else rng.randrange(1, 20),
            "tx_amount": amount,
            "tx_time_seconds": seconds,
            "tx_fraud": is_fraud,
            "tx_fraud_scenario": is_fraud,
        }
        if rng.random() < 0.05:
            row |= rng.choice(EDGE_CASE_VALUES)
        rows.append(row)
    return rows


EDGE_CASE_VALUES = [
    {"tx_datetime": None},
    {"tx_amount": None},
    {"tx_amount": float("nan")},
    {"tx_amount": float("-inf")},
    {"tx_amount": -0.0},
    {"tx_time_seconds": None},
    {"terminal_id": None},
    {"tx_fraud": None},
    {"tx_fraud": 2},
    {"tx_fraud_scenario": None},
]


def make_transactions_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Build a transactions DataFrame with feature columns."""
    records = [[row.get(column) for column in TRANSACTION_TYPES] for row in rows]
    return with_features(create_local_dataframe(spark, records, TRANSACTION_SCHEMA))


def make_amounts_df(spark: SparkSession, amounts: list) -> DataFrame:
    """Build a DataFrame of amounts numbered by ``position``, with all other features null."""
    df = create_local_dataframe(
        spark, enumerate(amounts, 1), "position bigint, tx_amount double"
    )
    return df.selectExpr(
        "*", *(f"int(NULL) AS {column}" for column in FEATURE_COLUMNS[1:])
    )


def make_request_body(amount: float = 120.5, **overrides) -> str:
    """Build a JSON request body from valid defaults and optional field overrides."""
    return json.dumps(dict(zip(FEATURES, (amount, 51120, 14, 12, 3, 6, 0))) | overrides)


def make_request_row(
    request_id: int, json_body: str | None, instance_id: int = 1, **overrides
) -> dict:
    """Build a request log row."""
    row = {"request_id": request_id, "instance_id": instance_id, "json_body": json_body}
    return {**row, "received_at": START + timedelta(minutes=request_id), **overrides}


def make_csv_line(
    index: int, timestamp: str = "2024-01-06 10:00:00", amount: str = "12.5"
) -> str:
    """Build a CSV line matching ``HEADER``."""
    return f"{index},{100 + index},{timestamp},7,8,{amount},468000,5,{index % 2},0"


def make_zip_bytes(
    content: str | bytes,
    member_name: str = MEMBER_NAME,
    compression: int = zipfile.ZIP_STORED,
) -> bytes:
    """Build a ZIP archive containing ``notes.txt`` and one export file."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        archive.writestr("notes.txt", "nothing to see")
        archive.writestr(member_name, content)
    return buffer.getvalue()


def make_archive_row(archive_id: int, zip_bytes: bytes | None) -> dict:
    """Build a row for the fetched archives table."""
    return {"archive_id": archive_id, "fetched_at": START, "zip_bytes": zip_bytes}


def make_stump(split_value: float) -> list[dict]:
    """Build a decision stump on amount: margin -2 below ``split_value``, 0 if missing, else 2."""
    condition = {"feature": "TX_AMOUNT", "split_value": split_value}
    root = {"node_no": 0, **condition, "yes_node": 1, "no_node": 2, "missing_node": 5}
    leaves = [
        {"node_no": n, "leaf_value": value}
        for n, value in ((5, 0.0), (2, 2.0), (1, -2.0))
    ]
    return [{"tree_no": 0, **node} for node in (*leaves, root)]


def add_model_version(
    data_dir: Path, version_no: int, threshold: str | None, **overrides
) -> None:
    """Register a stump that splits at ``100 * version_no``, created on January ``version_no``."""
    run_id = overrides.get("run_id", version_no)
    version_row = {
        "model_id": run_id,
        "model_name": "fraud_trees",
        "version_no": version_no,
        "model_stage": "None",
        "run_id": run_id,
        "created_at": datetime(2024, 1, version_no),
        "base_margin": 0.0,
        "tree_nodes": make_stump(100.0 * version_no),
    }
    add_rows(data_dir, "model_versions", [version_row | overrides])
    param_row = {
        "run_id": run_id,
        "param_name": "decision_threshold",
        "param_value": threshold,
    }
    add_rows(data_dir, "run_params", [param_row, param_row] if threshold else [])
