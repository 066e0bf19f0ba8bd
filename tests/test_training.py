"""Tests for the training, experiment and release jobs, evaluated on held-out data."""

import math
from dataclasses import replace

import pytest

from tests.samples import START, add_model_version, make_transactions
from tests.support import (
    add_rows,
    pairwise_auc,
    run_sql,
    stop,
)
from txrisk.operators.scoring import with_probability
from txrisk.plans import release
from txrisk.plans.shared_sql import TRANSACTIONS
from txrisk.sources.tables import read_table


@pytest.fixture(scope="module")
def rows(tables):
    return run_sql(tables, f"WITH {TRANSACTIONS} FROM tx").to_pandas()


@pytest.fixture(scope="module")
def past(rows):
    return rows[(rows.data_split == "train") & rows.tx_fraud.notna()]


def compute_auc(predictions):
    labelled = predictions[predictions.tx_fraud.notna()]
    return pairwise_auc(labelled.fraud_probability, labelled.tx_fraud)


def check_future_scores(predictions, rows):
    assert sorted(predictions.row_index) == sorted(
        rows[rows.data_split == "drift"].row_index
    )
    assert predictions.fraud_probability.between(0, 1).all()
    assert compute_auc(predictions) > 0.88


def test_release_with_insufficient_training_data_returns_null_scores(spark, tmp_path):
    add_rows(tmp_path, "card_transactions", make_transactions(50))
    predictions = release.train_release_and_score(spark, str(tmp_path)).collect()
    assert [row[2:] for row in predictions] == [(None, None, None)] * 10


def add_served_stump(data_dir, version_no, rows):
    """Write transactions and register a decision stump as the served model.

    The best trial of its run logs three trees of depth two and an invalid learning rate.
    """
    add_rows(data_dir, "card_transactions", rows)
    add_model_version(data_dir, version_no, "0.5")
    trial = {"run_id": 99, "parent_run_id": version_no, "run_status": "FINISHED"}
    add_rows(data_dir, "training_runs", [trial | {"started_at": START}])
    auc = {
        "run_id": 99,
        "metric_name": "cv_roc_auc",
        "metric_value": 0.9,
        "logged_at": START,
    }
    add_rows(data_dir, "run_metrics", [auc])
    params = {"n_estimators": "3", "max_depth": " 2.0", "learning_rate": "fast"}.items()
    add_rows(
        data_dir,
        "run_params",
        [trial | {"param_name": k, "param_value": v} for k, v in params],
    )
