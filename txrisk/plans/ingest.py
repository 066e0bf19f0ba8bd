"""Jobs that ingest fetched archives and delivered CSV files into typed datasets."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.operators.scoring import RESPONSE_COLUMNS, Release, with_response
from txrisk.operators.splits import (
    DRIFT_RATIO,
    TimeSplit,
    validate_ratio,
    validate_time_column,
    time_split,
)
from txrisk.schema import LABEL, TIME, TRANSACTION_SCHEMA, TRANSACTION_TYPES
from txrisk.sources import archives, artifacts, files, registry, transaction_csv
from txrisk.sources.tables import publish_with_quarantine, read_table
from txrisk.workspace import unique_folder_path


def land_archives(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract the export file from each fetched archive into the ``landing`` table.

    Returns each archive's outcome and, on success, the export's length and SHA-256. An invalid
    archive does not block the others, and reruns extract only new archives.
    """
    output_dir = output_dir or unique_folder_path(spark, "land_archives")
    return archives.archive_outcomes(
        archives.land(read_table(spark, data_dir, "tx_archives"), output_dir)
    )


def read_transaction_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse delivered CSV files into typed rows and quarantine invalid lines.

    Writes both to the ``lines`` table and returns the accepted rows with their file ID and line
    number. Redelivered files are deduplicated.
    """
    output_dir = output_dir or unique_folder_path(spark, "read_transaction_csv")
    lines_df = transaction_csv.parse_lines(_read_csv_chunks(spark, data_dir), "file_id")
    return _quarantine_invalid_lines(lines_df, "file_id", output_dir)


def check_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each delivered CSV file can be loaded for training and, if not, why."""
    return transaction_csv.check_files(_read_csv_chunks(spark, data_dir), "file_id")


def score_delivered_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model: str | None = None,
) -> DataFrame:
    """Score the transactions in delivered CSV files. Labels and IDs are not required.

    ``model`` is an exported model directory; if omitted, the served model is used. Returns each
    line's outcome: ``scored``, ``missing_columns`` or ``bad_line``. Reruns overwrite the
    ``scored_lines`` table, and redelivered files are deduplicated.
    """
    output_dir = output_dir or unique_folder_path(spark, "score_delivered_files")
    if model:
        release = artifacts.load_release(spark, model)
    else:
        release = registry.current_release(spark, data_dir)
    return score_chunks(
        _read_csv_chunks(spark, data_dir), "file_id", release, output_dir
    )


def score_chunks(
    chunks_df: DataFrame, key: str, release: Release, output_dir: str
) -> DataFrame:
    """Score CSV lines into ``scored_lines``, quarantining invalid lines with their raw text."""
    lines_df = with_response(
        transaction_csv.parse_features(chunks_df, key), release
    ).selectExpr(
        key,
        "line_no",
        "coalesce(fault, 'scored') AS outcome",
        *(
            f"if(fault IS NULL, {column}, NULL) AS {column}"
            for column in RESPONSE_COLUMNS
        ),
        "raw_line",
    )
    is_scored = F.col("outcome") == "scored"
    published_df = publish_with_quarantine(
        lines_df, is_scored, output_dir, "scored_lines"
    )
    return published_df.drop("raw_line", "status")


def prepare_dataset(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    time_column: str = TIME,
    drift_ratio: float = DRIFT_RATIO,
) -> DataFrame:
    """Build the time-based ``train``, ``drift`` and ``ci`` CSV splits from fetched archives.

    Writes them under ``splits`` and returns each split's row count, fraud count, total amount and
    time range.
    """
    output_dir = output_dir or unique_folder_path(spark, "prepare_dataset")
    archives_df = read_table(spark, data_dir, "tx_archives")
    return prepare_splits(archives_df, output_dir, time_column, drift_ratio)


def prepare_splits(
    archives_df: DataFrame,
    output_dir: str,
    time_column: str = TIME,
    drift_ratio: float = DRIFT_RATIO,
) -> DataFrame:
    """Extract archives, quarantine invalid lines, then overwrite and summarize the CSV splits."""
    validate_ratio(drift_ratio)
    validate_time_column(time_column.lower(), TRANSACTION_TYPES)
    lines_df = archives.parse_landed_lines(archives.land(archives_df, output_dir))
    valid_df = _quarantine_invalid_lines(lines_df, "archive_id", output_dir)
    split = time_split(
        valid_df, drift_ratio, time_column.lower(), ["archive_id", "line_no"]
    )
    return write_splits(split, output_dir)


def write_splits(split: TimeSplit, output_dir: str) -> DataFrame:
    """Overwrite the three CSV directories in ``splits`` together and summarize their files."""
    spark, summaries = split.rows.sparkSession, []
    with files.publishing(spark, output_dir, "splits") as staging_dir:
        for name, split_df in split.by_name().items():
            transaction_csv.write_csv(split_df, f"{staging_dir}/{name}")
    for name in split.by_name():
        published_df = spark.read.csv(
            f"{output_dir}/splits/{name}", TRANSACTION_SCHEMA, header=True
        )
        summaries.append(
            published_df.selectExpr(
                f"'{name}' AS data_split",
                "count(*) AS n_rows",
                f"count_if({LABEL} = 1) AS n_fraud",
                "coalesce(sum(tx_amount), 0D) AS amount_sum",
                f"min({TIME}) AS first_time",
                f"max({TIME}) AS last_time",
            )
        )
    return reduce(DataFrame.union, summaries)


def _read_csv_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    return transaction_csv.chunk_distinct_files(
        read_table(spark, data_dir, "tx_csv_files"), "file_id"
    )


def _quarantine_invalid_lines(
    lines_df: DataFrame, key: str, output_dir: str
) -> DataFrame:
    published_df = publish_with_quarantine(
        lines_df, F.col("fault").isNull(), output_dir, "lines"
    )
    return published_df.filter("status = 'accepted'").select(
        key, "line_no", *TRANSACTION_TYPES
    )
