"""Parquet table I/O. Each input table is a file or folder at ``<folder>/<name>.parquet``."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from txrisk.schema import TABLE_SCHEMAS
from txrisk.sources import files

# Limits how much a stream reprocesses after a failure, regardless of its backlog.
FILES_PER_BATCH = 1000


def table_path(folder: str, name: str) -> str:
    """Return the path of a table in ``folder``."""
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(folder, name))


def stream_table(
    spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a stream, processing files in modification time order."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # A plain path must be a folder, whereas a glob also matches a single-file table.
    return reader.parquet(table_path(folder, f"{{{name}}}"))


def unwrap_requests(lines: DataFrame) -> DataFrame:
    """Parse JSON lines using the request log schema.

    ``json_body`` may be a string or a nested object. A line missing ``request_id`` or
    ``instance_id`` cannot be answered, so the raw line goes into a body that is rejected downstream.
    """
    fields = F.from_json("value", TABLE_SCHEMAS["predict_requests"])
    parsed = lines.where("trim(value) != ''").select("value", fields.alias("fields"))
    body = "if(request_id IS NULL OR instance_id IS NULL, 'line without ids: ' || value, json_body)"
    return (
        parsed.select("value", "fields.*")
        .withColumn("json_body", F.expr(body))
        .drop("value")
    )


def schema_ddl(df: DataFrame) -> str:
    """Return the schema as a DDL string, in the format used by ``TABLE_SCHEMAS``."""
    return ", ".join(f"{column} {sql_type}" for column, sql_type in df.dtypes)


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a local relation from a few tuples, so reading it needs no Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def publish_table(
    df: DataFrame, folder: str, name: str, *partition_by: str
) -> DataFrame:
    """Overwrite the Parquet table ``folder/name`` via a staging path and return its new contents."""
    spark = df.sparkSession
    with files.publishing(spark, folder, name) as staging:
        df.write.partitionBy(*partition_by).parquet(staging)
    return spark.read.schema(df.schema).parquet(f"{folder}/{name}")


def publish_with_quarantine(
    df: DataFrame, is_valid: Column, folder: str, name: str
) -> DataFrame:
    """Write rows to ``status=accepted`` or ``status=quarantined`` under a table, in one pass."""
    status = F.when(is_valid, "accepted").otherwise("quarantined")
    return publish_table(df.withColumn("status", status), folder, name, "status")
