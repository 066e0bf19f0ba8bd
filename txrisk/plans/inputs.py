"""Prepared input DataFrames shared across jobs."""

from pyspark.sql import DataFrame, SparkSession

from txrisk.functions.features import is_labelled, with_features
from txrisk.operators.balance import repartition_small_scan
from txrisk.operators.splits import TimeSplit, time_split
from txrisk.sources.tables import read_table


def transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all transactions with the seven features, including duplicate and unlabelled rows."""
    return with_features(read_table(spark, data_dir, "card_transactions"))


def split_transactions(spark: SparkSession, data_dir: str) -> TimeSplit:
    """Split transactions chronologically into the earliest 80% for training and the latest 20%."""
    return time_split(transactions(spark, data_dir))


def training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labelled transactions in the training split."""
    return split_transactions(spark, data_dir).train.filter(is_labelled())


def request_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all logged scoring requests, partitioned so that body parsing uses every core."""
    return repartition_small_scan(
        read_table(spark, data_dir, "predict_requests"), "request_id"
    )


def run_logs(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read the tracking tables for runs, parameters and metrics."""
    table_names = ("training_runs", "run_params", "run_metrics")
    return [read_table(spark, data_dir, name) for name in table_names]
