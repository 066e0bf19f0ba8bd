"""A keyed, copy-on-write Parquet table whose merges read and rewrite only affected partitions.

Rows are range-partitioned on the first key column. A merge writes the changed partitions to a new
version folder, with a manifest that locates the unchanged ones. The folder is committed atomically,
so an interrupted merge changes nothing. Each table supports a single writer at a time.
"""

import json
import posixpath
from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from txrisk.sources import files
from txrisk.sources.tables import create_local_dataframe
from txrisk.workspace import materialize, scratch_scope

# Adjacent ids share a range. Range ids wrap modulo N_RANGES to keep the manifest small for any ids.
IDS_PER_RANGE = 2**18
N_RANGES = 4096
RANGE_PREFIX = "key_range="
INHERITED_FILE = "_inherited.json"


@dataclass(frozen=True)
class RangePartitionedTable:
    """A table keeping each key's highest row by the ``newest`` columns; the last merge wins ties."""

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str]
    newest: Sequence[str] = ()

    def read(self, range_ids: Collection[int] | None = None) -> DataFrame:
        """Read the current rows, optionally only from the given range partitions."""
        partition_paths = [
            f"{self.path}/{version}/{RANGE_PREFIX}{range_id}"
            for range_id, version in self._versions().items()
            if range_ids is None or range_id in range_ids
        ]
        if not partition_paths:
            return create_local_dataframe(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(*partition_paths)

    def merge(self, updates: DataFrame) -> set[int]:
        """Upsert rows, at most one per key, and return the ids of the ranges that contain them."""
        updates = updates.select(*StructType.fromDDL(self.schema).names)
        if not self._versions():
            self._write(updates)
            return set(self._versions())
        with scratch_scope():
            updates = materialize(updates)
            affected_ranges = self._ranges_of(updates)
            merged = materialize(self._merged(self.read(affected_ranges), updates))
            if changed_ranges := self._ranges_of(merged.filter("_changed")):
                self._write(
                    merged.filter(self._range().isin(changed_ranges)).drop("_changed")
                )
        return affected_ranges

    def _merged(self, existing: DataFrame, updates: DataFrame) -> DataFrame:
        def to_struct(df: DataFrame, name: str) -> DataFrame:
            return df.select(*self.keys, F.struct("*").alias(name))

        old, new = F.col("_old"), F.col("_new")
        old_sort_key, new_sort_key = (
            F.struct(F.lit(0), *(r[c] for c in self.newest)) for r in (old, new)
        )
        latest = F.when(new.isNull() | (old_sort_key > new_sort_key), old).otherwise(
            new
        )
        joined = to_struct(existing, "_old").join(
            to_struct(updates, "_new"), list(self.keys), "full"
        )
        flagged = joined.select(
            latest.alias("row"), (~latest.eqNullSafe(old)).alias("_changed")
        )
        return flagged.select("row.*", "_changed")

    def _range(self) -> Column:
        return F.expr(f"pmod({self.keys[0]} DIV {IDS_PER_RANGE}, {N_RANGES})")

    def _ranges_of(self, df: DataFrame) -> set[int]:
        return {
            range_id for (range_id,) in df.select(self._range()).distinct().collect()
        }

    def _versions(self) -> dict[int, str]:
        """Map each range id to the version that holds its current rows."""
        latest_path = files.latest_version_path(self.spark, self.path)
        if latest_path is None:
            return {}
        versions = dict(
            json.loads(files.read_text(self.spark, f"{latest_path}/{INHERITED_FILE}"))
        )
        for name in files.list_folder(self.spark, latest_path):
            if name.startswith(RANGE_PREFIX):
                versions[int(name.removeprefix(RANGE_PREFIX))] = posixpath.basename(
                    latest_path
                )
        return versions

    def _write(self, df: DataFrame) -> None:
        manifest_json = json.dumps(list(self._versions().items()))
        partitioned = df.withColumn("key_range", self._range()).hint(
            "rebalance", "key_range"
        )
        with files.adding_version(self.spark, self.path) as staging:
            partitioned.write.partitionBy("key_range").parquet(staging)
            files.write_file(self.spark, f"{staging}/{INHERITED_FILE}", manifest_json)
