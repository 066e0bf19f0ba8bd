"""Incrementally ingest archives into a transaction table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.schema import LABEL, TIME, TRANSACTION_SCHEMA
from txrisk.sources import archives
from txrisk.sources.batches import AppendTable
from txrisk.sources.tables import FILES_PER_BATCH, stream_table
from txrisk.streaming.runner import run_stream
from txrisk.workspace import unique_folder_path, lookup_table, materialize

LINE_KEY = "archive_id bigint, line_no bigint"


def stream_ingest_archives(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Append the valid lines of each incoming archive to the ``transactions`` table.

    Duplicate archives are skipped, however late they arrive. Invalid input is quarantined in
    ``rejected_archives`` and ``rejected_lines``. Returns the table's totals per transaction date.
    """
    output_dir = output_dir or unique_folder_path(spark, "stream_ingest_archives")

    def open_table(name: str, schema: str) -> AppendTable:
        return AppendTable(spark, f"{output_dir}/{name}", schema)

    landing = archives.LandingTable(spark, output_dir)
    transactions = open_table("transactions", f"{LINE_KEY}, {TRANSACTION_SCHEMA}")
    rejected_archives = open_table(
        "rejected_archives", "archive_id bigint, outcome string"
    )
    rejected_lines = open_table(
        "rejected_lines", f"{LINE_KEY}, fault string, raw_line string"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        landed_df = landing.add(
            batch_df, lookup_table(landing.new_ids(batch_df, batch_id)), batch_id
        )
        rejected_archives.write(
            archives.archive_outcomes(landed_df).filter("outcome != 'landed'"), batch_id
        )
        lines = materialize(archives.parse_landed_lines(landed_df))
        rejected_lines.write(lines.filter("fault IS NOT NULL"), batch_id)
        transactions.write(lines.filter("fault IS NULL"), batch_id)

    archive_stream = stream_table(spark, data_dir, "tx_archives", files_per_batch)
    run_stream(
        archive_stream.select("archive_id", "zip_bytes"),
        process_batch,
        output_dir,
        every,
    )
    return (
        transactions.read()
        .groupBy(F.expr(f"coalesce(string(date({TIME})), 'unknown') AS tx_date"))
        .agg(
            F.expr("count(*) AS n_rows"),
            F.expr("count(DISTINCT archive_id) AS n_archives"),
            F.expr(f"count_if({LABEL} = 1) AS n_fraud"),
            F.expr("coalesce(sum(tx_amount), 0D) AS amount_sum"),
        )
    )
