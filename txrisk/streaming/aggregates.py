"""Running aggregates over streams of requests and transactions.

Late data is always included, so there is no watermark. State grows only with the time range covered:
one row per hour, or per day and feature.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.functions.features import interval_start, with_features
from txrisk.operators.drift import MIN_PSI_ROWS, compare_with_baseline
from txrisk.operators.profile import feature_moments
from txrisk.operators.scoring import with_response
from txrisk.operators.validation import valid_requests
from txrisk.schema import PROBABILITY
from txrisk.sources.baselines import load_latest_baseline
from txrisk.sources.batches import KeyedTable
from txrisk.sources.registry import current_release
from txrisk.sources.tables import FILES_PER_BATCH, read_table, schema_ddl, stream_table
from txrisk.streaming.runner import run_stream
from txrisk.workspace import unique_folder_path

SENT_AT = "coalesce(sent_at, received_at)"
STATE_PARTITIONS = 4


def stream_hourly_totals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Aggregate valid request counts, fraud probabilities and flagged counts by hour sent."""
    output_dir = output_dir or unique_folder_path(spark, "stream_hourly_totals")
    requests = valid_requests(
        stream_table(spark, data_dir, "predict_requests", files_per_batch)
    )
    hourly_totals = (
        with_response(requests, current_release(spark, data_dir))
        .groupBy(interval_start(SENT_AT, 3600).alias("hour_start"))
        .agg(
            F.count("*").alias("request_count"),
            F.sum(PROBABILITY).alias("fraud_probability_sum"),
            F.avg(PROBABILITY).alias("mean_probability"),
            F.sum("fraud_prediction").alias("n_flagged"),
        )
    )
    return _upsert_aggregates(
        hourly_totals, ["hour_start"], output_dir, "hourly_totals", every
    )


def stream_daily_psi(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Maintain daily PSI against the latest baseline, a steadier signal than 20-request windows."""
    output_dir = output_dir or unique_folder_path(spark, "stream_daily_psi")
    baseline = load_latest_baseline(read_table(spark, data_dir, "baseline_files"))
    requests = valid_requests(
        stream_table(spark, data_dir, "predict_requests", files_per_batch)
    )
    dated_requests = requests.selectExpr("*", f"date({SENT_AT}) AS request_date")
    daily_psi = (
        compare_with_baseline(dated_requests, baseline, ["request_date"])
        .filter(F.col("n_rows") >= MIN_PSI_ROWS)
        .select("request_date", "feature", "n_rows", "psi")
    )
    return _upsert_aggregates(
        daily_psi, ["request_date", "feature"], output_dir, "daily_psi", every
    )


def stream_feature_profile(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Update each feature's mean, standard deviation and range as transactions arrive."""
    output_dir = output_dir or unique_folder_path(spark, "stream_feature_profile")
    features_df = with_features(
        stream_table(spark, data_dir, "card_transactions", files_per_batch)
    )
    return _upsert_aggregates(
        feature_moments(features_df), ["feature"], output_dir, "feature_profile", every
    )


def _upsert_aggregates(
    agg_df: DataFrame,
    keys: list[str],
    output_dir: str,
    table_name: str,
    every: str | None,
) -> DataFrame:
    """Upsert each micro-batch's updated groups into a table and return its contents."""
    table = KeyedTable(
        agg_df.sparkSession, f"{output_dir}/{table_name}", schema_ddl(agg_df), keys
    )

    def process_batch(updates_df: DataFrame, batch_id: int) -> None:
        if table.batches.has(batch_id):
            # A replayed batch is already written, but must still run to commit its state.
            updates_df.write.format("noop").mode("append").save()
        else:
            table.upsert(updates_df, batch_id)

    run_stream(agg_df, process_batch, output_dir, every, "update", STATE_PARTITIONS)
    return table.read()
