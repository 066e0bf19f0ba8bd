"""Tests that streaming results match batch results regardless of micro-batching or restarts."""

import json
import random
import shutil
from itertools import pairwise

import pytest
from pyspark.errors import StreamingQueryException

from tests.samples import add_model_version, make_request_body, make_request_row
from tests.support import (
    add_rows,
    assert_matches_sql,
    assert_same_rows,
    load_rows,
    numpy_psi,
)
from txrisk.sources import batches
from txrisk.sources.tables import stream_table
from txrisk.streaming import (
    aggregates,
    aggregates_sql,
    progress,
    progress_sql,
    serving,
    serving_sql,
)
from txrisk.streaming.ordering import run_in_id_order

STREAMS = [
    (serving.stream_score_requests, serving_sql.STREAM_SCORE_REQUESTS, "responses"),
    (serving.stream_rolling_psi, serving_sql.STREAM_ROLLING_PSI, "window_psi"),
    (serving.serve_requests, serving_sql.SERVE_REQUESTS, "recent_requests"),
    (serving.serve_bare_requests, serving_sql.SERVE_BARE_REQUESTS, "responses"),
    (progress.stream_run_progress, progress_sql.STREAM_RUN_PROGRESS, "run_progress"),
    (
        aggregates.stream_hourly_totals,
        aggregates_sql.STREAM_HOURLY_TOTALS,
        "hourly_totals",
    ),
    (aggregates.stream_daily_psi, aggregates_sql.STREAM_DAILY_PSI, "daily_psi"),
    (
        aggregates.stream_feature_profile,
        aggregates_sql.STREAM_FEATURE_PROFILE,
        "feature_profile",
    ),
]


@pytest.mark.parametrize(
    ("job", "sql", "table"), STREAMS, ids=[s[0].__name__ for s in STREAMS]
)
def test_stream_recovers_from_crash_between_write_and_commit(
    spark, small_tables, tmp_path, monkeypatch, job, sql, table
):
    for name in ("model_versions", "run_params", "run_metrics", "baseline_files"):
        shutil.copy(f"{small_tables}/{name}.parquet", tmp_path)
    requests = sorted(
        load_rows(small_tables, "predict_requests"), key=lambda row: row["request_id"]
    )
    transactions = load_rows(small_tables, "card_transactions")
    random.Random(7).shuffle(transactions)
    # Write in reverse so the oldest file contains the highest request IDs.
    for start, stop in reversed(list(pairwise([0, 7, 433, None]))):
        add_rows(tmp_path, "predict_requests", requests[start:stop])
        add_rows(tmp_path, "card_transactions", transactions[start:stop])
    runs = load_rows(small_tables, "training_runs")
    for start in range(3):
        add_rows(tmp_path, "training_runs", runs[start::3])
    original_write = batches.AppendTable.write

    def write_then_crash(self, df, batch_id):
        result = original_write(self, df, batch_id)
        if batch_id == 1 and self.path.endswith(table):
            raise OSError("stopped")
        return result

    monkeypatch.setattr(batches, "SNAPSHOT_EVERY", 2)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(batches.AppendTable, "write", write_then_crash)
        job(spark, str(tmp_path), f"{tmp_path}/out", files_per_batch=1)
    resumed_df = job(spark, str(tmp_path), f"{tmp_path}/out", files_per_batch=1)
    assert_matches_sql(resumed_df, small_tables, sql)


def test_monitoring_metrics_update_incrementally(spark, tmp_path):
    counts, edges = [1, 1, 2], [0, 10, 20, 30]
    baseline = json.dumps(
        {"TX_AMOUNT": {"counts": counts, "bins": edges}, "TX_HOUR": {"mean": 1}}
    )
    add_rows(tmp_path, "baseline_files", [{"baseline_id": 1, "json_text": baseline}])
    add_model_version(tmp_path, 1, "0.5")

    def serve(first, last):
        """Send amounts ``first`` to ``last`` to instance 1; instance 2 gets only an invalid body."""
        valid = [
            make_request_row(2 * n, make_request_body(n))
            for n in range(last, first - 1, -1)
        ]
        invalid = [
            make_request_row(2 * first + 1, "{}"),
            make_request_row(2 * first + 3, None, instance_id=2),
        ]
        add_rows(tmp_path, "predict_requests", valid + invalid)
        metrics_df = serving.serve_requests(spark, str(tmp_path), str(tmp_path))
        return {
            (r.instance_id, r.feature): (r.request_count, r.psi)
            for r in metrics_df.collect()
        }

    def compute_psi(first, last):
        return numpy_psi(counts, edges, range(first, last + 1))

    assert serve(1, 7)[1, "TX_AMOUNT"] == (7, 0.0)
    assert serve(8, 32)[1, "TX_AMOUNT"] == (32, pytest.approx(compute_psi(11, 30)))
    final = serve(33, 35)
    assert final[1, "TX_AMOUNT"] == (35, pytest.approx(compute_psi(11, 30)))
    assert (final[1, "TX_HOUR"], final[2, "TX_AMOUNT"], len(final)) == (
        (35, 0.0),
        (0, 0.0),
        14,
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/window_psi").select(
            "window_end", "request_id", "psi"
        ),
        [
            (10, 20, compute_psi(1, 10)),
            (20, 40, compute_psi(1, 20)),
            (30, 60, compute_psi(11, 30)),
        ],
    )
    assert spark.read.parquet(f"{tmp_path}/responses").count() == 35
    assert spark.read.parquet(f"{tmp_path}/rejected_requests").count() == 6


def test_unordered_backlog_is_processed_in_bounded_id_ordered_batches(spark, tmp_path):
    input_dir = tmp_path / "with blank"
    ids_by_batch = {}

    def process_requests(ids):
        for start in range(4):
            add_rows(
                input_dir,
                "predict_requests",
                [make_request_row(n, None) for n in ids[start::4]],
            )
        run_in_id_order(
            stream_table(spark, str(input_dir), "predict_requests"),
            lambda paths: spark.read.parquet(*paths),
            lambda df, n: ids_by_batch.setdefault(
                n, sorted(row.request_id for row in df.collect())
            ),
            str(tmp_path),
            files_per_batch=1,
        )

    process_requests(random.Random(1).sample(range(200), 200))
    process_requests(range(239, 199, -1))
    assert (
        list(ids_by_batch) == list(range(8))
        and max(map(len, ids_by_batch.values())) < 55
    )
    assert [request_id for ids in ids_by_batch.values() for request_id in ids] == list(
        range(240)
    )


def test_bare_requests_are_scored_and_monitored_as_one_stream(spark, tmp_path):
    baseline = json.dumps({"TX_AMOUNT": {"counts": [1, 1], "bins": [0, 100, 200]}})
    add_rows(tmp_path, "baseline_files", [{"baseline_id": 1, "json_text": baseline}])
    add_model_version(tmp_path, 1, "0.5")
    bodies = [make_request_body(150, request_id="mine", json_body="{}")] * 6 + [
        None,
        "",
    ]
    for _ in range(2):
        add_rows(tmp_path, "predict_requests", [{"json_body": body} for body in bodies])
    result_df = serving.serve_bare_requests(
        spark, str(tmp_path), str(tmp_path), files_per_batch=1
    )
    assert_same_rows(
        result_df.groupBy("is_valid", "tx_amount", "fraud_prediction").count(),
        [(True, 150.0, 1, 12), (False, None, None, 4)],
    )
    latest_df = spark.read.parquet(f"{tmp_path}/monitoring/batch_id=1").filter(
        "feature = 'TX_AMOUNT'"
    )
    expected_psi = numpy_psi([1, 1], [0, 100, 200], [150] * 10)
    assert_same_rows(latest_df.select("request_count", "psi"), [(12, expected_psi)])
