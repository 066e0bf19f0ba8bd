"""Edge-case tests for jobs: empty or very small tables, nulls and tied sort keys."""

import shutil

import pytest

from tests.samples import START, make_transactions
from tests.support import add_rows, assert_matches_sql
from txrisk.plans import (
    datasets,
    datasets_sql,
    deployed,
    deployed_sql,
    drift,
    drift_sql,
    requests,
)
from txrisk.schema import TABLE_SCHEMAS
from txrisk.streaming import aggregates, arrivals, progress, serving

DEPLOYMENT_TABLES = ("model_versions", "run_params", "baseline_files")
STREAM_MODULES = (serving, aggregates, arrivals, progress)
DEPLOYMENT_SIZED_JOBS = {
    drift.read_baselines,
    drift.feature_histograms,
    deployed.export_latest_model,
    deployed.tree_split_importance,
    deployed.compare_model_versions,
    deployed.auc_by_tree_count,
}


def name_of(value):
    return getattr(value, "__name__", "")


def copy_selected_tables(source_dir, target_dir, selected_tables):
    """Copy the selected tables to ``target_dir`` and create the remaining tables empty."""
    for table in TABLE_SCHEMAS:
        if table in selected_tables:
            shutil.copy(f"{source_dir}/{table}.parquet", target_dir)
        else:
            add_rows(target_dir, table, [])
    return str(target_dir)


def test_permutation_importance_raises_on_empty_input(spark, small_tables, tmp_path):
    with pytest.raises(ValueError, match="both fraud and legitimate"):
        deployed.tree_permutation_importance(
            spark, copy_selected_tables(small_tables, tmp_path, DEPLOYMENT_TABLES)
        )


@pytest.mark.parametrize(
    "job",
    [
        *sorted(DEPLOYMENT_SIZED_JOBS - {deployed.auc_by_tree_count}, key=name_of),
        requests.release_decision_changes,
        serving.stream_rolling_psi,
        aggregates.stream_daily_psi,
    ],
    ids=name_of,
)
def test_job_returns_no_rows_without_models_or_baselines(
    spark, small_tables, tmp_path, job
):
    data_dir = copy_selected_tables(
        small_tables, tmp_path, ["card_transactions", "predict_requests"]
    )
    assert job(spark, data_dir).collect() == []


def test_backfill_returns_null_responses_without_models(spark, small_tables, tmp_path):
    data_dir = copy_selected_tables(small_tables, tmp_path, ["predict_requests"])
    assert {
        row[1:] for row in requests.backfill_request_scores(spark, data_dir).collect()
    } == {(None, None, None, None)}


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (datasets.split_by_time, datasets_sql.SPLIT_BY_TIME),
        (datasets.split_class_balance, datasets_sql.SPLIT_CLASS_BALANCE),
        (datasets.weighted_feature_vectors, datasets_sql.WEIGHTED_FEATURE_VECTORS),
        (drift.build_baseline, drift_sql.BUILD_BASELINE),
        (drift.monthly_feature_profile, drift_sql.MONTHLY_FEATURE_PROFILE),
        (drift.feature_drift_decile_bins, drift_sql.FEATURE_DRIFT_DECILE_BINS),
        (drift.daily_feature_drift, drift_sql.DAILY_FEATURE_DRIFT),
        (drift.terminal_amount_drift, drift_sql.TERMINAL_AMOUNT_DRIFT),
        (drift.rolling_psi, drift_sql.ROLLING_PSI),
        (deployed.weekly_model_quality, deployed_sql.WEEKLY_MODEL_QUALITY),
        (deployed.score_drift, deployed_sql.SCORE_DRIFT),
        (deployed.recall_by_fraud_scenario, deployed_sql.RECALL_BY_FRAUD_SCENARIO),
    ],
    ids=name_of,
)
def test_job_matches_sql_with_ties_at_split_boundary_and_all_null_feature(
    spark, small_tables, tmp_path, job, sql
):
    data_dir = copy_selected_tables(small_tables, tmp_path, DEPLOYMENT_TABLES)
    rows = [row | {"tx_time_seconds": None} for row in make_transactions(613)]
    for row in rows[::3]:
        row["tx_datetime"] = START.replace(month=4)
    add_rows(tmp_path, "card_transactions", rows)
    assert_matches_sql(job(spark, data_dir), data_dir, sql)
