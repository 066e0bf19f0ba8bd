"""Jobs that profile the training data and measure how later data drifts from it.

Drift is measured as the Population Stability Index (PSI) between two histograms. PSI is 0 for
identical distributions and increases as they diverge.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.functions.features import month_start
from txrisk.functions.stability import psi_term
from txrisk.operators import drift, profile
from txrisk.operators.running import with_row_number
from txrisk.operators.splits import time_order
from txrisk.operators.validation import valid_requests
from txrisk.plans.inputs import request_log, split_transactions, transactions
from txrisk.schema import FEATURE_COLUMNS, ROW_KEY, TIME
from txrisk.sources import baselines
from txrisk.sources.tables import publish_table, read_table
from txrisk.workspace import unique_folder_path, materialize

logger = logging.getLogger(__name__)


def build_baseline(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Profile the training split and store it as ``baseline.json``, which monitoring reads.

    Gives what the file holds, as one row per feature and bin.
    """
    output_dir = output_dir or unique_folder_path(spark, "build_baseline")
    path = store_baseline(split_transactions(spark, data_dir).train, output_dir)
    return baselines.read_baseline_bins(spark, path)


def store_baseline(rows: DataFrame, output_dir: str) -> str:
    """Write feature statistics and histograms to a baseline file and return its path."""
    statistics = profile.profile_features(rows).filter("n_values > 0").collect()
    edges = {
        s.feature: drift.equal_width_edges(s.min_value, s.max_value) for s in statistics
    }
    histograms = drift.fit_baseline(rows, edges)
    return baselines.write_baseline(
        rows.sparkSession, output_dir, statistics, histograms
    )


def read_baselines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List the features in all stored baseline files and flag those that can be monitored.

    Files that are not one complete JSON object are logged and written to ``unreadable_baselines``.
    """
    output_dir = output_dir or unique_folder_path(spark, "read_baselines")
    parsed_df = materialize(
        baselines.with_document(read_table(spark, data_dir, "baseline_files"))
    )
    malformed_df = parsed_df.filter("document IS NULL").drop("document")
    if not publish_table(malformed_df, output_dir, "unreadable_baselines").isEmpty():
        logger.warning(
            "unreadable baseline files: see %s/unreadable_baselines", output_dir
        )
    return baselines.describe_entries(parsed_df).drop("counts", "edges")


def monthly_feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact monthly statistics for each feature to show its trend."""
    monthly_df = _drop_null_timestamps(transactions(spark, data_dir)).withColumn(
        "month_start", month_start(TIME)
    )
    return profile.profile_features(monthly_df, ["month_start"]).drop(
        "min_value", "max_value"
    )


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the baseline's three quantiles per feature from sketches of the training split."""
    return profile.approx_quantiles(split_transactions(spark, data_dir).train)


def feature_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transactions per bin of the latest baseline, plus out-of-range and null values."""
    baseline = baselines.load_latest_baseline(
        read_table(spark, data_dir, "baseline_files")
    )
    comparison_df = drift.compare_with_baseline(transactions(spark, data_dir), baseline)
    return _explode_bins(comparison_df).selectExpr(
        "feature",
        "bin_no",
        "edges[bin_no] AS low_edge",
        "edges[bin_no + 1] AS high_edge",
        "baseline_counts[bin_no] AS baseline_count",
        "bin_count",
        "n_below",
        "n_above",
        "n_null",
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's drift between the training split and the latest 20% of rows."""
    split = split_transactions(spark, data_dir)
    return drift_report(split.drift, drift.fit_baseline(split.train))


def drift_report(rows: DataFrame, baseline: drift.Baseline) -> DataFrame:
    """Return each feature's PSI along with its null and out-of-range counts."""
    return drift.compare_with_baseline(rows, baseline).selectExpr(
        "feature", "n_rows", "n_null", "n_below + n_above AS n_out_of_range", "psi"
    )


def feature_drift_decile_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift using the training split's deciles as bin edges.

    With long-tailed amounts, equal-width bins put most values in one bin and miss shifts within it.
    """
    split = split_transactions(spark, data_dir)
    baseline = drift.fit_baseline(split.train, drift.fit_quantile_edges(split.train))
    return drift.compare_with_baseline(split.drift, baseline).selectExpr(
        "feature",
        "size(array_remove(baseline_counts, 0L)) AS n_filled_bins",
        "n_rows",
        "psi",
    )


def daily_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's daily PSI against the training split to show when drift began."""
    split = split_transactions(spark, data_dir)
    daily_df = _drop_null_timestamps(split.rows).withColumn(
        "tx_date", F.col(TIME).cast("date")
    )
    return (
        drift.compare_with_baseline(
            daily_df, drift.fit_baseline(split.train), ["tx_date"]
        )
        .filter(F.col("n_rows") >= drift.MIN_PSI_ROWS)
        .select("tx_date", "feature", "n_rows", "psi")
    )


def terminal_amount_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in each terminal's latest amounts against its own training baseline."""
    split = split_transactions(spark, data_dir)
    terminal_drift_df = drift.drift_per_key(
        split.rows, "terminal_id", "tx_amount", split.in_train
    )
    return terminal_drift_df.withColumnsRenamed(
        {"n_values": "n_baseline", "mean": "baseline_mean", "p50": "baseline_p50"}
    )


def rolling_psi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the live monitor's PSI over the drift split, with a 20-row window sliding by 10."""
    split = split_transactions(spark, data_dir)
    numbered_df, _ = with_row_number(
        split.drift.select(ROW_KEY, TIME, *FEATURE_COLUMNS), time_order()
    )
    return drift.window_psi(numbered_df, drift.fit_baseline(split.train), ROW_KEY)


def request_drift_by_bin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare valid requests with the training split and return each bin's PSI contribution."""
    baseline = drift.fit_baseline(split_transactions(spark, data_dir).train)
    comparison_df = drift.compare_with_baseline(
        valid_requests(request_log(spark, data_dir)), baseline
    )
    expected = "expected_shares[bin_no]"
    actual = "actual_shares[bin_no]"
    return _explode_bins(comparison_df).selectExpr(
        "feature",
        "bin_no",
        "bin_count",
        f"{expected} AS expected_share",
        f"{actual} AS actual_share",
        f"{psi_term(actual, expected)} AS psi_term",
        "psi",
    )


def _drop_null_timestamps(rows: DataFrame) -> DataFrame:
    return rows.filter(F.col(TIME).isNotNull())


def _explode_bins(comparison_df: DataFrame) -> DataFrame:
    return comparison_df.selectExpr("*", "posexplode(counts) AS (bin_no, bin_count)")
