"""Tests for reports built from training run logs."""

import math
import random
from datetime import datetime

import pytest

from tests.support import add_rows, assert_matches_sql, assert_same_rows, load_rows
from txrisk.plans import runs, runs_sql
from txrisk.sources.tracking import progress_table, tracked_run
from txrisk.streaming.progress import stream_run_progress

EARLY = datetime(2024, 1, 1)
LATE = datetime(2024, 1, 2)


def add_trials(data_dir, trials):
    columns = ("run_id", "parent_run_id", "run_status", "started_at")
    add_rows(data_dir, "training_runs", [dict(zip(columns, trial)) for trial in trials])


def test_best_trial_uses_latest_finite_metric(spark, tmp_path):
    add_trials(
        tmp_path,
        [
            (1, 100, "FINISHED", EARLY),
            (2, 100, "FINISHED", LATE),
            (3, 100, "FINISHED", EARLY),
            (4, 100, "finished", EARLY),
            (5, 100, "FINISHED", EARLY),
            (6, 200, "FINISHED", EARLY),
            (7, None, "FINISHED", EARLY),
        ],
    )
    metrics = [
        (1, 0.99, EARLY),
        (1, 0.5, LATE),
        (2, 0.8, LATE),
        (3, 0.7, EARLY),
        (3, 0.8, EARLY),
    ]
    metrics += [(3, math.nan, LATE), (4, 1.0, LATE), (5, math.inf, LATE)]
    metrics += [(6, 0.1, LATE), (7, 1.0, LATE)]
    columns = ("run_id", "metric_value", "logged_at", "metric_name")
    add_rows(
        tmp_path,
        "run_metrics",
        [dict(zip(columns, (*row, "cv_roc_auc"))) for row in metrics],
    )
    params = [
        {"run_id": 3, "param_name": n, "param_value": "1"} for n in "a1 é a B a".split()
    ]
    add_rows(tmp_path, "run_params", params)
    assert_same_rows(
        runs.best_logged_trial(spark, str(tmp_path)),
        [(100, 3, 3, 0.8, "B=1;a=1;a1=1;é=1"), (200, 1, 6, 0.1, "")],
    )


def test_trial_with_single_class_fold_is_not_ranked(spark, tmp_path):
    add_trials(
        tmp_path,
        [(1, 9, "KILLED", LATE), (2, 9, "FAILED", EARLY), (3, 9, "FAILED", EARLY)],
    )
    predictions = [
        (run, 0, label, label, float(label)) for run in (1, 2, 3, 4) for label in (0, 1)
    ]
    predictions += [(3, 1, 2, 0, 0.5), (1, None, 3, 0, 2.0)]
    predictions += [(1, 0, 4, 0, math.nan), (1, 1, 5, None, 0.1)]
    columns = ("run_id", "fold_no", "row_index", "tx_fraud", "score")
    add_rows(
        tmp_path,
        "run_predictions",
        [dict(zip(columns, row)) for row in predictions * 2],
    )
    assert_same_rows(
        runs.rank_trials_by_cv_auc(spark, str(tmp_path)),
        [(1, 9, 1, 1.0, 2), (2, 9, 1, 1.0, 1), (3, 9, 2, None, None)],
    )


def test_upsert_handles_out_of_order_and_overlapping_batches(
    spark, small_tables, tmp_path
):
    for table in ("training_runs", "run_params", "run_metrics"):
        rows = load_rows(small_tables, table)
        random.Random(6).shuffle(rows)
        if table == "run_metrics":
            rows.sort(key=lambda row: row["logged_at"], reverse=True)
        half = len(rows) // 2
        stale = [row | {"run_status": "RUNNING", "ended_at": None} for row in rows[::3]]
        for batch_id, batch in enumerate([rows[:half], rows[half:], stale]):
            add_rows(tmp_path / str(batch_id), table, batch)
    for batch_id in range(3):
        records_df = runs.upsert_run_records(
            spark, f"{tmp_path}/{batch_id}", f"{tmp_path}/records"
        )
    assert_matches_sql(records_df, small_tables, runs_sql.UPSERT_RUN_RECORDS)


def test_failed_run_is_recorded_with_finished_trials(spark, tmp_path):
    with pytest.raises(RuntimeError), tracked_run(
        spark, str(tmp_path), "boosted"
    ) as run:
        with run.trial({"max_depth": 3, "unset": None}) as trial:
            trial.metrics["cv_roc_auc"] = 0.9
        raise RuntimeError("stopped")
    records_df = runs.upsert_run_records(spark, str(tmp_path))
    assert_same_rows(
        records_df.select(
            "parent_run_id", "run_name", "run_status", "n_params", "cv_roc_auc"
        ),
        [
            (None, "boosted", "FAILED", 0, None),
            (run.run_id, "boosted_trial", "FINISHED", 1, 0.9),
        ],
    )


def read_progress(spark, data_dir):
    columns = (
        "run_id",
        "run_status",
        "n_running",
        "n_finished",
        "n_broken",
        "best_cv_auc",
    )
    return progress_table(spark, str(data_dir)).read().select(*columns)


def test_progress_table_tracks_active_run_and_trials(spark, tmp_path):
    with tracked_run(spark, str(tmp_path), "boosted") as run:
        assert_same_rows(
            read_progress(spark, tmp_path), [(run.run_id, "RUNNING", 0, 0, 0, None)]
        )
        with run.trial({}) as first:
            first.metrics["cv_roc_auc"] = 0.8
        with run.trial({}) as second:
            statuses = {
                run.run_id: "RUNNING",
                first.run_id: "FINISHED",
                second.run_id: "RUNNING",
            }
            expected = [(*status, 1, 1, 0, 0.8) for status in statuses.items()]
            assert_same_rows(read_progress(spark, tmp_path), expected)
    assert {row.run_status for row in read_progress(spark, tmp_path).collect()} == {
        "FINISHED"
    }
    assert run.started_at < first.started_at < first.ended_at < second.started_at


def test_progress_history_is_point_in_time_correct(spark, tmp_path):
    def to_time(day):
        return day and datetime(2024, 1, day)

    def add_runs(*rows):
        columns = ("run_id", "parent_run_id", "run_status", "started_at", "ended_at")
        run_rows = [(*row[:3], *map(to_time, row[3:])) for row in rows]
        add_rows(
            tmp_path, "training_runs", [dict(zip(columns, row)) for row in run_rows]
        )

    add_runs((2, 1, "FINISHED", 2, 4), (3, 1, "KILLED", 3, 7))
    add_runs(
        (1, None, "RUNNING", 1, 9), (4, 1, "FINISHED", 4, 5), (2, 1, "RUNNING", 2, None)
    )
    logs = [(2, 0.9, 3), (2, 0.6, 6), (3, 1.0, 3), (4, 0.7, 5), (4, math.nan, 6)]
    columns = ("run_id", "metric_value", "logged_at", "metric_name")
    metrics = [
        dict(zip(columns, (run, value, to_time(n), "cv_roc_auc")))
        for run, value, n in logs
    ]
    add_rows(tmp_path, "run_metrics", metrics * 2)
    history_df = stream_run_progress(
        spark, str(tmp_path), str(tmp_path), files_per_batch=1
    )
    assert_same_rows(
        history_df.drop("event_at", "training_run_id"),
        [
            (1, "start", "RUNNING", 0, 0, 0, None),
            (2, "start", "RUNNING", 1, 0, 0, None),
            (3, "start", "RUNNING", 2, 0, 0, None),
            (2, "end", "FINISHED", 2, 1, 0, 0.9),
            (4, "start", "RUNNING", 2, 1, 0, 0.9),
            (4, "end", "FINISHED", 1, 2, 0, 0.9),
            (3, "end", "KILLED", 0, 2, 1, 0.7),
        ],
    )
    statuses = enumerate(["RUNNING", "FINISHED", "KILLED", "FINISHED"], 1)
    assert_same_rows(
        read_progress(spark, tmp_path), [(*pair, 0, 2, 1, 0.7) for pair in statuses]
    )
