"""Pipeline steps from downloaded archives to live scoring, each reading the previous step's output.

These steps take explicit paths, whereas the other jobs read named tables from a data directory.
"""

from collections.abc import Sequence
from dataclasses import replace
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.functions.features import with_features
from txrisk.functions.parsing import finite_or_null
from txrisk.operators.running import with_unique_key
from txrisk.operators.scoring import RESPONSE_COLUMNS, with_response
from txrisk.operators.splits import DRIFT_RATIO, time_split
from txrisk.operators.stratify import SAMPLE_FRACTION
from txrisk.plans import training
from txrisk.plans.deployed import export_latest_model
from txrisk.plans.drift import drift_report, store_baseline
from txrisk.plans.ingest import prepare_splits, score_chunks, write_splits
from txrisk.schema import (
    FEATURE_COLUMNS,
    FEATURE_SOURCE_TYPES,
    LABEL,
    ROW_KEY,
    TIME,
    TRANSACTION_SCHEMA,
)
from txrisk.sources import archives, artifacts, baselines
from txrisk.sources.tables import FILES_PER_BATCH, publish_table, unwrap_requests
from txrisk.sources.transaction_csv import split_into_chunks, read_clean_csv
from txrisk.streaming.ordering import run_in_id_order
from txrisk.streaming.runner import run_stream
from txrisk.streaming.serving import BareScoringService, ScoringService

FileFormat = Literal["csv", "parquet"]


def prepare(
    spark: SparkSession,
    zip_files: str,
    output_dir: str,
    time_column: str = TIME,
    drift_ratio: float = DRIFT_RATIO,
) -> DataFrame:
    """Extract ZIP files into CSV splits: ``splits/train``, ``splits/drift`` and ``splits/ci``."""
    archives_df = archives.read_archive_files(spark, zip_files)
    return prepare_splits(archives_df, output_dir, time_column, drift_ratio)


def split(
    spark: SparkSession,
    rows: str,
    output_dir: str,
    time_column: str = TIME,
    drift_ratio: float = DRIFT_RATIO,
    file_format: FileFormat = "csv",
) -> DataFrame:
    """Write the same splits as ``prepare`` from already extracted transactions."""
    keyed_df = with_unique_key(_read(spark, rows, file_format), "row_no")
    return write_splits(
        time_split(keyed_df, drift_ratio, time_column.lower(), ["row_no"]), output_dir
    )


def profile(
    spark: SparkSession, rows: str, output_dir: str, file_format: FileFormat = "csv"
) -> DataFrame:
    """Write the ``baseline.json`` of some transactions, usually the ``train`` folder."""
    baseline_path = store_baseline(_read(spark, rows, file_format), output_dir)
    return baselines.read_baseline_bins(spark, baseline_path)


def train(
    spark: SparkSession,
    rows: str,
    tracking_dir: str,
    model: Literal["boosted", "neural"] = "boosted",
    sample_share: float = SAMPLE_FRACTION,
    n_trials: int | None = None,
    file_format: FileFormat = "csv",
) -> DataFrame:
    """Run the training job on the given transactions, such as the ``train`` or ``ci`` split."""
    recipe = training.RECIPES[model]
    recipe = replace(
        recipe, sample_share=sample_share, n_trials=n_trials or recipe.n_trials
    )
    # Sampling needs a unique key, and row indices are not unique across exports.
    keyed_df = with_unique_key(_read(spark, rows, file_format), ROW_KEY)
    return training.train(keyed_df, tracking_dir, recipe).as_frame(spark)


def export(spark: SparkSession, tracking_dir: str, output_dir: str) -> DataFrame:
    """Export the latest registered version of each model with its threshold."""
    return export_latest_model(spark, tracking_dir, output_dir)


def score(
    spark: SparkSession,
    rows: str,
    model: str,
    output_dir: str,
    file_format: FileFormat = "csv",
) -> DataFrame:
    """Score transactions with an exported model directory and write the ``scores`` table.

    Input needs the seven features or their source columns. Ids and labels are kept if present.
    """
    features_df = _read_features(spark, rows, file_format)
    scored_df = with_response(features_df, artifacts.load_release(spark, model))
    passthrough_cols = [
        column
        for column in (ROW_KEY, "transaction_id", LABEL)
        if column in scored_df.columns
    ]
    responses_df = scored_df.select(
        *passthrough_cols, *FEATURE_COLUMNS, *RESPONSE_COLUMNS
    )
    return publish_table(responses_df, output_dir, "scores")


def score_files(
    spark: SparkSession, csv_files: str, model: str, output_dir: str
) -> DataFrame:
    """Score CSV files with differing headers into ``scored_lines`` and quarantine invalid lines."""
    raw_df = spark.read.text(csv_files, wholetext=True)
    files_df = raw_df.selectExpr("_metadata.file_path AS file", "value AS csv_text")
    chunks_df = split_into_chunks(files_df, "file").repartition("file", "first_line_no")
    return score_chunks(
        chunks_df, "file", artifacts.load_release(spark, model), output_dir
    )


def compare(
    spark: SparkSession, rows: str, baseline: str, file_format: FileFormat = "csv"
) -> DataFrame:
    """Measure drift in transactions, such as the ``drift`` split, against a baseline file."""
    features_df = _read_features(spark, rows, file_format)
    return drift_report(features_df, baselines.load_baseline(spark, baseline))


def serve(
    spark: SparkSession,
    requests: str,
    model: str,
    baseline: str,
    output_dir: str,
    every: str | None = None,
    line_format: Literal["bare", "wrapped"] = "bare",
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Score JSON requests as they arrive in a directory and update the monitoring table.

    Each line is a bare request body, or a body wrapped with ``request_id`` and ``instance_id``.
    """
    deployment = artifacts.load_release(spark, model), baselines.load_baseline(
        spark, baseline
    )

    def read_files(paths: Sequence[str]) -> DataFrame:
        return unwrap_requests(spark.read.text(list(paths)))

    if line_format == "bare":
        service = BareScoringService(spark, *deployment, output_dir)
        lines_df = spark.readStream.option("maxFilesPerTrigger", files_per_batch).text(
            requests
        )
        bodies_df = lines_df.filter("trim(value) != ''").toDF("json_body")
        run_stream(bodies_df, service.handle, output_dir, every)
    else:
        service = ScoringService(spark, *deployment, output_dir)
        requests_df = unwrap_requests(spark.readStream.text(requests))
        run_in_id_order(
            requests_df, read_files, service.handle, output_dir, files_per_batch, every
        )
    return service.monitoring.read()


def _read(spark: SparkSession, path: str, file_format: FileFormat) -> DataFrame:
    if file_format == "csv":
        return with_features(read_clean_csv(spark, path))
    return with_features(spark.read.schema(TRANSACTION_SCHEMA).parquet(path))


def _read_features(
    spark: SparkSession, path: str, file_format: FileFormat
) -> DataFrame:
    df = (
        read_clean_csv(spark, path, ())
        if file_format == "csv"
        else spark.read.parquet(path)
    )
    df = df.toDF(*map(str.lower, df.columns))
    if set(FEATURE_COLUMNS) <= set(df.columns):
        return df.withColumn("tx_amount", F.expr(finite_or_null("tx_amount")))
    if missing_cols := [
        column.upper() for column in FEATURE_SOURCE_TYPES if column not in df.columns
    ]:
        raise ValueError(
            f"{path} has neither the seven features nor the columns {missing_cols}"
        )
    return with_features(df)
