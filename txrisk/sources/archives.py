"""Incrementally extract transaction exports from ZIP archives into a landing table.

Each archive is ingested once and its export is stored byte for byte. Large exports are split on
line boundaries into rows ordered by ``lines_before``, so no task holds a whole export in memory.
"""

import hashlib
import io
import re
import zipfile
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from txrisk.operators.balance import target_partition_count
from txrisk.sources.batches import AppendTable, KeyedTable
from txrisk.sources.transaction_csv import split_into_chunks, parse_lines
from txrisk.workspace import lookup_table, scratch_scope, ship_package

# File name of the CSV export inside each archive.
MEMBER_NAME = "Final Transactions.csv"

PART_BYTES = 2**22

LANDING_SCHEMA = (
    "archive_id bigint, outcome string, csv_bytes bigint, csv_sha256 string, "
    "lines_before bigint, header binary, content binary"
)


def read_archive_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``.zip`` files at ``path``, using a hash of each file path as ``archive_id``."""
    zip_files = (
        spark.read.format("binaryFile").option("pathGlobFilter", "*.zip").load(path)
    )
    return zip_files.selectExpr("xxhash64(path) AS archive_id", "content AS zip_bytes")


class LandingTable:
    """The ``landing`` table of archive outcomes and exports, plus a compact index of archive ids.

    New archives are detected by id alone. Archives are extracted in the task that reads them, and
    only new archives with duplicates are shuffled.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.exports = AppendTable(spark, f"{folder}/landing", LANDING_SCHEMA)
        self.ids = KeyedTable(
            spark, f"{folder}/landed_ids", "archive_id bigint", ["archive_id"]
        )

    def new_ids(self, archives: DataFrame, batch_id: int) -> DataFrame:
        """Return the id and copy count of each archive not processed before ``batch_id``."""
        copy_counts = archives.groupBy("archive_id").agg(F.count("*").alias("n_copies"))
        return copy_counts.join(
            self.ids.read(before=batch_id), "archive_id", "left_anti"
        )

    def add(self, archives: DataFrame, new_ids: DataFrame, batch_id: int) -> DataFrame:
        """Ingest the archives in the materialized ``new_ids`` as one batch and return its rows."""

        def select_archives(condition: str) -> DataFrame:
            matched = archives.join(new_ids.where(condition), "archive_id", "left_semi")
            return matched.select("archive_id", "zip_bytes")

        new_df = select_archives("n_copies = 1")
        if not new_ids.where("n_copies > 1").isEmpty():
            new_df = new_df.union(
                select_archives("n_copies > 1").dropDuplicates(["archive_id"])
            )
        landed = self.exports.write(unpack_archives(new_df), batch_id)
        self.ids.upsert(archive_outcomes(landed), batch_id)
        return landed


def land(archives: DataFrame, folder: str) -> DataFrame:
    """Ingest new archives into the landing table and return the full table."""
    landing = LandingTable(archives.sparkSession, folder)
    batch_id = landing.exports.next_batch_id()
    if batch_id and not landing.ids.batches.has(batch_id - 1):
        # Recover from a run that committed its exports but stopped before indexing their ids.
        landing.ids.upsert(
            archive_outcomes(landing.exports.scan([batch_id - 1])), batch_id - 1
        )
    with scratch_scope():
        new_ids = lookup_table(landing.new_ids(archives, batch_id))
        if not new_ids.isEmpty():
            landing.add(archives, new_ids, batch_id)
    return landing.exports.read()


def unpack_archives(archives: DataFrame) -> DataFrame:
    """Extract archives into rows matching ``LANDING_SCHEMA``."""
    ship_package(archives.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(LANDING_SCHEMA))
    unpack_batches = partial(
        _unpack_batches, layout=arrow_schema, part_bytes=PART_BYTES
    )
    return archives.select("archive_id", "zip_bytes").mapInArrow(
        unpack_batches, LANDING_SCHEMA
    )


def archive_outcomes(landed: DataFrame) -> DataFrame:
    """Return one row per archive with its outcome: ``landed``, ``no_member`` or ``unreadable``."""
    first_parts = landed.where("lines_before = 0")
    return first_parts.select("archive_id", "outcome", "csv_bytes", "csv_sha256")


def parse_landed_lines(landed: DataFrame) -> DataFrame:
    """Parse the exports in a landing table, distributing large exports across tasks."""
    exports = landed.where("outcome = 'landed'").selectExpr(
        "*", "string(content) AS csv_text"
    )
    chunks = split_into_chunks(exports, "archive_id", "string(header)", "lines_before")
    if n_partitions := target_partition_count(exports):
        chunks = chunks.repartition(n_partitions, "archive_id", "first_line_no")
    return parse_lines(chunks, "archive_id")


def _unpack_batches(
    batches: Iterator[pa.RecordBatch], layout: pa.Schema, part_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows, buffered_bytes = [], 0
        for archive_id, zip_bytes in zip(*batch.columns):
            for part in _iter_archive_parts(zip_bytes.as_py(), part_bytes):
                rows.append(
                    {"archive_id": archive_id.as_py(), "lines_before": 0, **part}
                )
                buffered_bytes += len(part.get("content", b""))
                if buffered_bytes >= part_bytes:
                    yield pa.RecordBatch.from_pylist(rows, layout)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, layout)


def _iter_archive_parts(zip_bytes: bytes | None, part_bytes: int) -> Iterator[dict]:
    """Read an archive's export in two passes: verify its checksum, then yield it in parts."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(zip_bytes))
        metadata = (
            _verify_archive(archive)
            if MEMBER_NAME in archive.namelist()
            else {"outcome": "no_member"}
        )
    except MemoryError:
        raise
    except Exception:
        # Corrupt archives raise many unrelated exception types, depending on the codec.
        metadata = {"outcome": "unreadable"}
    if metadata["outcome"] != "landed":
        yield metadata
        return
    with archive.open(MEMBER_NAME) as member:
        content = member.read(part_bytes) + member.readline()
        header, lines_before = re.split(rb"\r?\n", content, maxsplit=1)[0], 0
        while True:
            yield {
                **metadata,
                "lines_before": lines_before,
                "header": header,
                "content": content,
            }
            lines_before += content.count(b"\n")
            if not (content := member.read(part_bytes) + member.readline()):
                break


def _verify_archive(archive: zipfile.ZipFile) -> dict:
    digest, size = hashlib.sha256(), 0
    with archive.open(MEMBER_NAME) as member:
        while chunk := member.read(PART_BYTES):
            digest.update(chunk)
            size += len(chunk)
    return {"outcome": "landed", "csv_bytes": size, "csv_sha256": digest.hexdigest()}
