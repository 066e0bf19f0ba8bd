"""Tests for physical plan properties that affect performance at scale but not results."""

import re

import pytest
from pyspark.sql import functions as F

from tests.samples import make_stump
from tests.support import get_physical_plan
from txrisk.models.trees import TreeEnsemble
from txrisk.operators.running import with_running_totals
from txrisk.operators.scoring import Release, with_response
from txrisk.operators.validation import valid_requests
from txrisk.plans import datasets, drift
from txrisk.sources import baselines
from txrisk.sources.tables import read_table


@pytest.mark.parametrize("job", [datasets.stratified_sample, datasets.stratified_folds])
def test_sampling_pushes_down_filters_and_prunes_columns_without_shuffle(
    spark, small_tables, job
):
    plan = get_physical_plan(job(spark, small_tables))
    assert "Exchange" not in plan
    assert re.search(r"PushedFilters: .*LessThan\(tx_datetime", plan)
    assert re.search(r"PushedFilters: .*LessThanOrEqual\(row_index,\d+\)[,\]]", plan)
    assert (
        "ReadSchema: struct<row_index:bigint,tx_datetime:timestamp_ntz,tx_fraud:int>"
        in plan
    )


def test_requests_are_parsed_and_scored_once_without_shuffle(spark, small_tables):
    release = Release(TreeEnsemble.from_nodes(0.0, make_stump(1.0)), 0.5)
    requests_df = valid_requests(read_table(spark, small_tables, "predict_requests"))
    plan = get_physical_plan(with_response(requests_df.where("tx_hour > 3"), release))
    assert "Exchange" not in plan
    patterns = re.findall(r"regexp_replace\(json_body#\d+, (..)", plan)
    assert plan.count("from_json(") == 1 and sorted(patterns) == [r"\A", r"\G"]
    assert plan.count("model_margin(") == 1


def test_single_group_running_total_is_balanced_across_partitions(spark):
    df = spark.range(8000).selectExpr("'all' AS g", "id")
    totals_df = with_running_totals(df, ["g"], ["id"], ["id"])
    partition_counts = (
        totals_df.groupBy(F.spark_partition_id())
        .agg(F.count("id_so_far").alias("n"))
        .collect()
    )
    assert sum(row.n for row in partition_counts) == 8000
    assert max(row.n for row in partition_counts) < 1500


def test_baseline_files_are_parsed_without_python_udfs(spark, small_tables):
    files_df = read_table(spark, small_tables, "baseline_files")
    entries_df = baselines.describe_entries(baselines.with_document(files_df))
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(entries_df))
    assert entries_df.count() == drift.read_baselines(spark, small_tables).count()
