"""Check reports on ten transactions and five requests against hand-computed results.

The served model, version 2, flags amounts >= 200. Version 1 flags amounts >= 100. Both score a
missing amount with probability 0.5, which is below their threshold of 0.6.
"""

import json
import math
from datetime import date, datetime
from itertools import permutations

import numpy as np
import pytest

from tests.samples import (
    HIGH,
    LOW,
    add_model_version,
    make_request_body,
    make_request_row,
)
from tests.support import add_rows, assert_same_rows, numpy_psi
from txrisk.models.calibration import with_calibrated
from txrisk.models.explanation import margins_and_effects
from txrisk.plans import deployed, drift, requests
from txrisk.sources import registry
from txrisk.sources.tables import create_local_dataframe
from txrisk.streaming import aggregates

# Day of January, amount, label and fraud scenario. The last two rows are the out-of-time split.
PAYMENTS = [
    (1, 50.0, 0, 0),
    (2, 50.0, 0, 0),
    (2, 150.0, 0, 0),
    (3, 150.0, 1, 2),
    (4, 250.0, 1, 1),
    (5, 250.0, 0, 0),
    (6, 250.0, 1, None),
    (7, None, None, None),
    (8, 50.0, 0, 0),
    (9, 150.0, 1, 1),
]
FIRST_DAY = date(2024, 1, 1)
SECOND_WEEK = date(2024, 1, 8)


def f1(precision, recall):
    return 2 * precision * recall / (precision + recall + 1e-8)


def make_timestamp(minute, second=0):
    return datetime(2024, 1, 1, minute // 60, minute % 60, second)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    path = tmp_path_factory.mktemp("by_hand")
    columns = ("row_index", "tx_datetime", "tx_amount", "tx_fraud", "tx_fraud_scenario")
    rows = [
        (n, datetime(2024, 1, day), *rest) for n, (day, *rest) in enumerate(PAYMENTS)
    ]
    add_rows(path, "card_transactions", [dict(zip(columns, row)) for row in rows])
    request_rows = [
        make_request_row(1, make_request_body(50, TX_HOUR=24)),
        make_request_row(2, make_request_body(150, TX_DAYOFWEEK=6)),
        make_request_row(3, make_request_body(TX_DAY="x"), instance_id=2),
        make_request_row(4, "{"),
        make_request_row(70, make_request_body(250), sent_at=make_timestamp(125)),
    ]
    add_rows(path, "predict_requests", request_rows)
    for version_no in (1, 2):
        add_model_version(path, version_no, "0.6")
    baseline = {
        "TX_AMOUNT": {"quantiles": [1, 60, 99], "counts": [3, 1], "bins": [0, 100, 200]}
    }
    add_rows(
        path, "baseline_files", [{"baseline_id": 1, "json_text": json.dumps(baseline)}]
    )
    return str(path)


EXPECTED = {
    deployed.score_calibration: [
        ("train", 1, 4, 1, LOW, 1 / 4),
        ("train", 8, 3, 2, HIGH, 2 / 3),
        ("drift", 1, 2, 1, LOW, 1 / 2),
    ],
    deployed.recall_by_fraud_scenario: [
        ("train", -1, 1, 1, 1.0, HIGH, 0.0),
        ("train", 1, 1, 1, 1.0, HIGH, 0.0),
        ("train", 2, 1, 0, 0.0, LOW, 150.0),
        ("drift", 1, 1, 0, 0.0, LOW, 150.0),
    ],
    # Of the first week's 12 fraud/legitimate pairs, 6 are ranked correctly and 5 are tied.
    deployed.weekly_model_quality: [
        (FIRST_DAY, 7, 3, 8.5 / 12, 2, 1, 2 / 3, 2 / 3, f1(2 / 3, 2 / 3)),
        (SECOND_WEEK, 2, 1, 0.5, 0, 0, 0.0, 0.0, 0.0),
    ],
    # The first week is the training split, and the second has too few rows to compute PSI.
    deployed.score_drift: [(FIRST_DAY, 8, 3, (4 * LOW + 3 * HIGH + 0.5) / 8, 0.0)],
    # On the training split, F1 is 2/3 at a threshold of HIGH and 0.6 when every row is flagged.
    deployed.retune_threshold: [
        ("deployed", 0.6, 2, 1, 0, 0, 0.0, 0.0, 0.0),
        ("retuned", HIGH, 2, 1, 0, 0, 0.0, 0.0, 0.0),
    ],
    deployed.compare_model_versions: [
        (1, "fraud_trees", 1, 2, 1, 1.0, 0.6, 1, 0, 1.0, 1.0, f1(1, 1)),
        (2, "fraud_trees", 2, 2, 1, 0.5, 0.6, 0, 0, 0.0, 0.0, 0.0),
    ],
    deployed.auc_by_tree_count: [(1, 2, 1, 0.5)],
    deployed.tree_split_importance: [
        (n, "TX_AMOUNT", "fraud_trees", n, 1, 1) for n in (1, 2)
    ],
    deployed.calibrate_probabilities: [(8, 0, LOW, 1 / 4), (9, 1, LOW, 1 / 4)],
    # The reference amount of 60 has a margin of -2.
    deployed.explain_scores: [
        (n, margin, -2.0, margin + 2, *[0.0] * 6, "TX_AMOUNT" if margin > -2 else None)
        for n, margin in enumerate([-2.0] * 4 + [2.0] * 3 + [0.0, -2.0, -2.0])
    ],
    requests.implausible_request_counts: [
        (FIRST_DAY, "hour_out_of_range", 1, 1),
        (FIRST_DAY, "weekend_contradicts_weekday", 1, 2),
    ],
    requests.request_error_counts: [
        (FIRST_DAY, "TX_DAY", "invalid", 1, 1, 3),
        (FIRST_DAY, "BODY", "malformed", 1, 1, 4),
    ],
    requests.release_decision_changes: [(FIRST_DAY, 3, 1, 0, 1, 1, (HIGH - LOW) / 3)],
    requests.monitoring_snapshots: [
        (1, make_timestamp(1, 10), 1, 1, LOW),
        (1, make_timestamp(2, 10), 1, 2, 2 * LOW),
        (1, make_timestamp(70, 10), 1, 3, 2 * LOW + HIGH),
    ],
    aggregates.stream_hourly_totals: [
        (make_timestamp(0), 2, 2 * LOW, LOW, 0),
        (make_timestamp(120), 1, HIGH, HIGH, 1),
    ],
}


@pytest.mark.parametrize("job", EXPECTED, ids=lambda job: job.__name__)
def test_report_matches_expected_rows(spark, folder, job):
    assert_same_rows(job(spark, folder), EXPECTED[job])


def test_request_drift_compares_amounts_with_training_bins(spark, folder):
    bins_df = (
        drift.request_drift_by_bin(spark, folder)
        .where("feature = 'TX_AMOUNT'")
        .sort("bin_no")
    )
    counts = [2, 0, 0, 0, 0, 2, 0, 0, 0, 3]
    edges = range(50, 251, 20)
    bins_pdf = bins_df.toPandas()
    assert list(bins_pdf.expected_share) == pytest.approx(
        [count / 7 for count in counts]
    )
    assert list(bins_pdf.actual_share) == pytest.approx(
        [bool(count) / 3 for count in counts]
    )
    assert list(bins_pdf.psi) == pytest.approx(
        [numpy_psi(counts, edges, [50, 150, 250])] * 10
    )


def test_isotonic_calibration_pools_adjacent_violators_and_interpolates(spark):
    schema = "fraud_probability double, tx_fraud int"
    train_rows = [(0.1, 0), (0.2, 1), (0.4, 0), (0.4, 0), (0.4, 1), (0.8, 1)]
    scored_df = create_local_dataframe(
        spark, [(p, None) for p in (0.0, 0.15, 0.3, 0.6, 0.9)], schema
    )
    calibrated_df = with_calibrated(
        scored_df, create_local_dataframe(spark, train_rows, schema)
    ).drop("tx_fraud")
    assert_same_rows(
        calibrated_df, [(0.0, 0.0), (0.15, 0.25), (0.3, 0.5), (0.6, 0.75), (0.9, 1.0)]
    )
    uncalibrated_rows = with_calibrated(scored_df, scored_df.limit(0)).collect()
    assert [row.calibrated_probability for row in uncalibrated_rows] == [None] * 5


def test_shapley_values_average_contributions_over_all_permutations(
    spark, small_tables
):
    model = registry.current_version(spark, small_tables).model
    row = np.array([4000, 9e6, 2, math.nan, 6, 5, 1])
    reference_row = np.array([60, math.nan, 12, 15, 3, 2, 0])
    feature_ranks = np.array(list(permutations(range(7))))
    margins = [
        model.margin(np.where(feature_ranks < n, row, reference_row).T)
        for n in range(8)
    ]
    contributions = np.take_along_axis(
        np.diff(margins, axis=0).T, feature_ranks, axis=1
    )
    expected = [margins[-1][0], margins[0][0], *contributions.mean(axis=0)]
    assert margins_and_effects(model, row[:, None], reference_row)[
        :, 0
    ] == pytest.approx(expected)
