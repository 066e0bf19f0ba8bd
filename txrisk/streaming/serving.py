"""Serve a stream of scoring requests: validate, score, count and monitor for drift.

The model, its threshold and the baseline are loaded once, at job startup.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.operators.balance import repartition_small_scan
from txrisk.operators.drift import Baseline
from txrisk.operators.scoring import (
    RESPONSE_COLUMNS,
    Release,
    probability_column,
    with_decision,
)
from txrisk.operators.validation import ERRORS_TYPE, valid_requests, validate
from txrisk.schema import FEATURE_COLUMNS, FEATURES, PROBABILITY, VALUE_TYPES
from txrisk.sources.baselines import load_latest_baseline
from txrisk.sources.batches import AppendTable, KeyedTable
from txrisk.sources.registry import current_release
from txrisk.sources.tables import FILES_PER_BATCH, read_table, stream_table
from txrisk.streaming.ordering import run_in_id_order
from txrisk.streaming.runner import BatchHandler, run_stream
from txrisk.streaming.windows import DriftMonitor
from txrisk.workspace import unique_folder_path, materialize

RESPONSES_SCHEMA = (
    "request_id bigint, instance_id bigint, fraud_probability double, fraud_prediction int, "
    "decision_threshold double"
)
# A caller that sends no request id can only identify its response by the feature values.
BARE_RESPONSES_SCHEMA = ", ".join(
    [RESPONSES_SCHEMA, *map(" ".join, VALUE_TYPES.items())]
)
REJECTED_SCHEMA = (
    "request_id bigint, instance_id bigint, received_at timestamp_ntz, rejected_body string, "
    f"errors {ERRORS_TYPE}"
)
MONITORING_SCHEMA = (
    "instance_id bigint, feature string, request_count bigint, fraud_probability_sum double, "
    "psi double"
)


def stream_score_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Score incoming requests into the ``responses`` table and quarantine invalid ones."""
    output_dir = output_dir or unique_folder_path(spark, "stream_score_requests")
    writer = ResponseWriter(spark, current_release(spark, data_dir), output_dir)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        writer.answer(_validate_batch(batch_df), batch_id)

    requests = stream_table(spark, data_dir, "predict_requests", files_per_batch)
    run_stream(requests, process_batch, output_dir, every)
    return writer.responses.read()


def stream_rolling_psi(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Compute rolling PSI against the latest baseline for each serving instance.

    Windows cover the last 20 valid requests and slide by 10.
    """
    output_dir = output_dir or unique_folder_path(spark, "stream_rolling_psi")
    baseline = load_latest_baseline(read_table(spark, data_dir, "baseline_files"))
    monitor = DriftMonitor(spark, baseline, output_dir)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        monitor.observe(
            materialize(valid_requests(repartition_small_scan(batch_df, "request_id"))),
            batch_id,
        )

    _stream_request_log(
        spark, data_dir, process_batch, output_dir, files_per_batch, every
    )
    return monitor.windows.read()


def serve_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Run the full serving job with the deployed model and the latest baseline.

    Returns the ``monitoring`` table: each instance's totals and each feature's latest PSI.
    """
    output_dir = output_dir or unique_folder_path(spark, "serve_requests")
    service = ScoringService(spark, *_load_deployment(spark, data_dir), output_dir)
    _stream_request_log(
        spark, data_dir, service.handle, output_dir, files_per_batch, every
    )
    return service.monitoring.read()


def serve_bare_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Run the serving job on raw request bodies without metadata, monitored as one instance.

    Returns one row per body: its seven feature values and its response, or nulls if it is invalid.
    """
    output_dir = output_dir or unique_folder_path(spark, "serve_bare_requests")
    service = BareScoringService(spark, *_load_deployment(spark, data_dir), output_dir)
    bodies = stream_table(spark, data_dir, "predict_requests", files_per_batch).select(
        "json_body"
    )
    run_stream(bodies, service.handle, output_dir, every)
    responses = service.responder.responses.read()
    rejected_df = service.responder.rejected.read().selectExpr("false AS is_valid")
    return responses.selectExpr(
        "true AS is_valid", *FEATURE_COLUMNS, *RESPONSE_COLUMNS
    ).unionByName(rejected_df, allowMissingColumns=True)


class ScoringService:
    """Scores batches of requests and updates the ``monitoring`` table.

    The table has one row per serving instance and feature. PSI is 0 until the instance's first
    window closes, and stays 0 for a feature without baseline bins.
    """

    responses_schema = RESPONSES_SCHEMA

    def __init__(
        self, spark: SparkSession, release: Release, baseline: Baseline, output_dir: str
    ):
        self.responder = ResponseWriter(
            spark, release, output_dir, self.responses_schema
        )
        self.monitor = DriftMonitor(spark, baseline, output_dir)
        keys = ["instance_id", "feature"]
        self.monitoring = KeyedTable(
            spark, f"{output_dir}/monitoring", MONITORING_SCHEMA, keys
        )

    def handle(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one batch idempotently: a replay completes it without writing duplicates."""
        validated_df = self._check(batch_df, batch_id)
        responses, rejected_df = self.responder.answer(validated_df, batch_id)
        windows = self.monitor.observe(validated_df.filter("is_valid"), batch_id)
        previous_df = self.monitoring.read(before=batch_id)
        self.monitoring.upsert(
            _updated_monitoring_rows(previous_df, responses, rejected_df, windows),
            batch_id,
        )

    def _check(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        return _validate_batch(batch_df)


class BareScoringService(ScoringService):
    """Serves batches containing only ``json_body`` as instance 0, with ids unique per batch."""

    responses_schema = BARE_RESPONSES_SCHEMA

    def __init__(
        self, spark: SparkSession, release: Release, baseline: Baseline, output_dir: str
    ):
        super().__init__(spark, release, baseline, output_dir)
        features_ddl = ", ".join(map(" ".join, VALUE_TYPES.items()))
        schema = f"{REJECTED_SCHEMA}, is_valid boolean, {features_ddl}"
        self._received = AppendTable(spark, f"{output_dir}/received_requests", schema)

    def _check(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Validate the batch and write it first, since a replay might assign different ids."""
        requests = batch_df.selectExpr(
            "monotonically_increasing_id() AS request_id",
            "0L AS instance_id",
            "localtimestamp() AS received_at",
            "json_body",
        )
        return self._received.write(
            validate(repartition_small_scan(requests, "request_id")), batch_id
        )


class ResponseWriter:
    """Writes each validated request exactly once, to ``responses`` or ``rejected_requests``."""

    def __init__(
        self,
        spark: SparkSession,
        release: Release,
        output_dir: str,
        schema: str = RESPONSES_SCHEMA,
    ):
        self._probability = probability_column(spark, release.model)
        self._threshold = release.threshold
        self.responses = AppendTable(spark, f"{output_dir}/responses", schema)
        self.rejected = AppendTable(
            spark, f"{output_dir}/rejected_requests", REJECTED_SCHEMA
        )

    def answer(
        self, validated_df: DataFrame, batch_id: int
    ) -> tuple[DataFrame, DataFrame]:
        """Score and write a micro-batch, returning its responses and rejected requests."""
        valid_df = validated_df.filter("is_valid").withColumn(
            PROBABILITY, self._probability
        )
        scored_df = with_decision(valid_df, self._threshold)
        responses = self.responses.write(scored_df, batch_id)
        return responses, self.rejected.write(
            validated_df.filter("NOT is_valid"), batch_id
        )


def _load_deployment(spark: SparkSession, data_dir: str) -> tuple[Release, Baseline]:
    baseline_files = read_table(spark, data_dir, "baseline_files")
    return current_release(spark, data_dir), load_latest_baseline(baseline_files)


def _stream_request_log(
    spark: SparkSession,
    data_dir: str,
    handle: BatchHandler,
    output_dir: str,
    files_per_batch: int,
    every: str | None,
) -> None:
    request_stream = stream_table(spark, data_dir, "predict_requests")

    def read_files(paths: Sequence[str]) -> DataFrame:
        return spark.read.schema(request_stream.schema).parquet(*paths)

    run_in_id_order(
        request_stream, read_files, handle, output_dir, files_per_batch, every
    )


def _validate_batch(batch_df: DataFrame) -> DataFrame:
    return materialize(validate(repartition_small_scan(batch_df, "request_id")))


def _updated_monitoring_rows(
    previous_df: DataFrame,
    responses: DataFrame,
    rejected_df: DataFrame,
    windows: DataFrame,
) -> DataFrame:
    """Return updated monitoring rows for the instances that had requests in a micro-batch."""
    keys = ["instance_id", "feature"]
    batch_totals = (
        responses.unionByName(
            rejected_df.select("instance_id"), allowMissingColumns=True
        )
        .filter("instance_id IS NOT NULL")
        .groupBy("instance_id")
        .agg(
            F.count(PROBABILITY).alias("new_count"), F.sum(PROBABILITY).alias("new_sum")
        )
        .withColumn("feature", F.explode(F.lit(list(FEATURES))))
    )
    latest_psi = windows.groupBy(*keys).agg(
        F.max_by("psi", "window_end").alias("new_psi")
    )
    return (
        batch_totals.join(latest_psi, keys, "left")
        .join(previous_df, keys, "left")
        .selectExpr(
            *keys,
            "coalesce(request_count, 0) + new_count AS request_count",
            "coalesce(fraud_probability_sum, 0D) + coalesce(new_sum, 0D) AS fraud_probability_sum",
            "coalesce(new_psi, psi, 0D) AS psi",
        )
    )
