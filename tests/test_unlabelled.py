"""Tests for scoring payments without labels, IDs or a request envelope, using synthetic files."""

import pytest

from tests.samples import (
    HEADER,
    HIGH,
    LOW,
    START,
    add_model_version,
    make_request_body,
    make_csv_line,
)
from tests.support import add_rows, assert_same_rows
from txrisk.plans import deployed, ingest, workflow
from txrisk.schema import FEATURES

FEATURE_HEADER = ",".join(FEATURES)
RAW_HEADER = "TX_DATETIME,TX_AMOUNT,TX_TIME_SECONDS"


@pytest.fixture
def model(spark, tmp_path):
    """Export a decision stump that flags amounts of 100 or more and return its path."""
    add_model_version(tmp_path, 1, "0.6")
    deployed.export_latest_model(spark, str(tmp_path), f"{tmp_path}/export")
    return f"{tmp_path}/export/fraud_trees"


def test_scores_delivered_files_with_feature_or_raw_schema(spark, tmp_path, model):
    invalid_label_line = make_csv_line(1, amount="500")[:-4] + ",maybe,"
    csv_texts = [
        f"{FEATURE_HEADER},TX_DATETIME\n500,1,9999999999,1,1,1,0,never\n\n,,,,,,,\n5,1,1.5,1,1,1,0,",
        f"{RAW_HEADER},TX_HOUR\n2024-01-06T10:00:00,5,1,noon\nnever,5,1,1\n2024-01-06 10:00:00,5,1",
        f"{HEADER}\n{invalid_label_line}",
        "TX_AMOUNT,TX_TIME_SECONDS\n5,1,too wide",
        FEATURE_HEADER,
    ]
    file_rows = [
        {"file_id": n, "landed_at": START, "csv_text": t}
        for n, t in enumerate(csv_texts)
    ]
    add_rows(tmp_path, "tx_csv_files", file_rows * 2)
    expected = [
        (0, 2, "scored", HIGH, 1, 0.6),
        (0, 4, "scored", 0.5, 0, 0.6),
        (0, 5, "bad_line", None, None, None),
        (1, 2, "scored", LOW, 0, 0.6),
        (1, 3, "bad_line", None, None, None),
        (1, 4, "bad_line", None, None, None),
        (2, 2, "scored", HIGH, 1, 0.6),
        (3, 2, "missing_columns", None, None, None),
    ]
    data_dir = str(tmp_path)
    for model_path in (None, model):
        assert_same_rows(
            ingest.score_delivered_files(spark, data_dir, data_dir, model_path),
            expected,
        )
    quarantine_df = spark.read.parquet(f"{tmp_path}/scored_lines/status=quarantined")
    assert (
        quarantine_df.count() == 4
        and quarantine_df.filter("raw_line = 'never,5,1,1'").count() == 1
    )


def test_scores_feature_or_raw_csv_files_by_path(spark, tmp_path, model):
    (tmp_path / "new").mkdir()
    (tmp_path / "new" / "seven.csv").write_text(f"{FEATURE_HEADER}\n500,1,2,3,4,5,0\n")
    (tmp_path / "new" / "raw.csv").write_text(
        f"{RAW_HEADER}\n2024-01-06 10:00:00,5,1\n"
    )
    (tmp_path / "new" / "few.csv").write_text("TX_AMOUNT\n5\n")

    def score_file(filename):
        scored_df = workflow.score(
            spark, f"{tmp_path}/new/{filename}", model, str(tmp_path)
        )
        return scored_df.select("tx_hour", "tx_is_weekend", "fraud_probability")

    assert_same_rows(score_file("seven.csv"), [(2, 0, HIGH)])
    assert_same_rows(score_file("raw.csv"), [(10, 1, LOW)])
    with pytest.raises(ValueError, match="TX_DATETIME"):
        score_file("few.csv")
    combined_df = workflow.score_files(spark, f"{tmp_path}/new", model, str(tmp_path))
    assert_same_rows(
        combined_df.select("outcome", "fraud_prediction"),
        [("scored", 0), ("scored", 1), ("missing_columns", None)],
    )


def test_serves_bare_requests_from_directory(spark, tmp_path, model):
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox" / "calls.json").write_text(
        "\n".join([make_request_body(5), "", make_request_body(500), "{}"])
    )
    (tmp_path / "baseline.json").write_text("{}")
    input_dir = f"{tmp_path}/inbox"
    baseline_path = f"{tmp_path}/baseline.json"
    monitoring_df = workflow.serve(
        spark, input_dir, model, baseline_path, str(tmp_path)
    )
    assert {row.request_count for row in monitoring_df.collect()} == {2}
    responses_df = spark.read.parquet(f"{tmp_path}/responses")
    assert_same_rows(
        responses_df.select("tx_amount", "fraud_prediction"), [(5.0, 0), (500.0, 1)]
    )
