"""Parquet tables written incrementally, one ``batch_id`` partition at a time.

Batch writes are atomic and idempotent, so an interrupted job or a replayed micro-batch neither
loses nor duplicates rows. Each table supports a single writer at a time.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from txrisk.sources import files
from txrisk.sources.tables import create_local_dataframe

BATCH_PREFIX = "batch_id="
SNAPSHOT_EVERY = 16


class AppendTable:
    """An append-only table, read as the union of its batches."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.columns = StructType.fromDDL(schema).names

    def batch_ids(self, before: int | None = None) -> list[int]:
        """Return the sorted ids of committed batches, optionally only those below ``before``."""
        names = files.list_folder(self.spark, self.path)
        ids = (
            int(n.removeprefix(BATCH_PREFIX))
            for n in names
            if n.startswith(BATCH_PREFIX)
        )
        return sorted(
            batch_id for batch_id in ids if before is None or batch_id < before
        )

    def next_batch_id(self) -> int:
        """Return the next batch id, for non-streaming writers."""
        return max(self.batch_ids(), default=-1) + 1

    def has(self, batch_id: int) -> bool:
        """Return whether a batch has been committed."""
        return files.exists(self.spark, f"{self.path}/{BATCH_PREFIX}{batch_id}")

    def write(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch unless it is already committed, and return its stored rows."""
        if not self.has(batch_id):
            with files.publishing(
                self.spark, self.path, f"{BATCH_PREFIX}{batch_id}"
            ) as staging:
                files.write_parquet(rows.selectExpr(*self.columns), staging)
        return self.scan([batch_id]).drop("batch_id")

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state before the given batch."""
        return self.scan(self.batch_ids(before)).drop("batch_id")

    def scan(self, batch_ids: Sequence[int]) -> DataFrame:
        """Read the given batches, with ``batch_id`` as the last column."""
        schema = f"{self.schema}, batch_id bigint"
        if not batch_ids:
            return create_local_dataframe(self.spark, [], schema)
        paths = [f"{self.path}/{BATCH_PREFIX}{batch_id}" for batch_id in batch_ids]
        return (
            self.spark.read.schema(schema).option("basePath", self.path).parquet(*paths)
        )


class KeyedTable:
    """A merge-on-read table with one current row per key, where batches store only changed keys.

    The current row has the highest values in the ``newest`` columns, with ties going to the latest
    batch. Batch ids are consecutive from 0, and every ``SNAPSHOT_EVERY``-th batch is a full
    snapshot, which bounds the number of batches a read scans.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        newest: Sequence[str] = (),
    ):
        self.batches = AppendTable(spark, path, schema)
        self.keys = keys
        self.newest = newest

    def upsert(self, rows: DataFrame, batch_id: int | None = None) -> None:
        """Upsert rows, at most one per key, as ``batch_id`` (by default, the next batch).

        The write is skipped if the batch is already committed.
        """
        if batch_id is None:
            batch_id = self.batches.next_batch_id()
        if batch_id > 0 and batch_id % SNAPSHOT_EVERY == 0:
            changes = rows.select(
                *self.batches.columns, F.lit(batch_id).alias("batch_id")
            )
            rows = self._current(
                self.batches.scan(_batch_ids_since_snapshot(batch_id)).unionByName(
                    changes
                )
            )
        self.batches.write(rows, batch_id)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current row for each key, optionally as it was before the given batch."""
        batch_ids = _batch_ids_since_snapshot(
            self.batches.next_batch_id() if before is None else before
        )
        df = self.batches.scan(batch_ids)
        return (self._current(df) if len(batch_ids) > 1 else df).drop("batch_id")

    def _current(self, versions: DataFrame) -> DataFrame:
        sort_order = [F.desc(column) for column in (*self.newest, "batch_id")]
        row_number = F.row_number().over(
            Window.partitionBy(*self.keys).orderBy(*sort_order)
        )
        return versions.withColumn("_age", row_number).filter("_age = 1").drop("_age")


def _batch_ids_since_snapshot(before: int) -> range:
    return range(max(before - 1, 0) // SNAPSHOT_EVERY * SNAPSHOT_EVERY, before)
