"""Intermediate tables and default output folders, all under ``spark.checkpoint.dir``.

That folder is shared by the whole cluster, so what is kept there outlives any executor.
"""

import io
import tempfile
import zipfile
from collections.abc import Iterable, Iterator, Sized
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import reduce
from pathlib import Path
from threading import Lock
from uuid import uuid4

from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.sources import files

MAX_BROADCAST_BYTES = 2**30
MAX_BROADCAST_ROWS = 1_000_000

_applications_with_package: set[str] = set()
_ship_package_lock = Lock()
_active_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def shared_folder(spark: SparkSession) -> str:
    """Return the shared checkpoint directory, defaulting to a temp directory in local mode only."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="txrisk-"))
    return sc.getCheckpointDir()


def unique_folder_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{shared_folder(spark)}/txrisk/{purpose}-{uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a unique temporary directory path and delete it recursively on exit."""
    path = unique_folder_path(spark, purpose)
    fs, hadoop_path = files.resolve_hadoop_path(spark, path)
    try:
        yield path
    finally:
        fs.delete(hadoop_path, True)


class ScratchTable:
    """A DataFrame materialized as temporary Parquet, to truncate lineage or avoid recomputation.

    The files are deleted by ``drop``, on exiting a ``with`` block, or at application shutdown.
    """

    def __init__(self, rows: DataFrame):
        spark = rows.sparkSession
        path = unique_folder_path(spark, "scratch")
        files.write_parquet(rows, path)
        self._file_system, self._location = files.resolve_hadoop_path(spark, path)
        self._file_system.deleteOnExit(self._location)
        self.rows = spark.read.schema(rows.schema).parquet(path)

    def drop(self) -> None:
        """Delete this table's files."""
        self._file_system.delete(self._location, True)
        self._file_system.cancelDeleteOnExit(self._location)

    def __enter__(self) -> DataFrame:
        return self.rows

    def __exit__(self, *exc_info) -> None:
        self.drop()


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write ``rows`` to a scratch table and return a DataFrame that reads from it.

    The table is deleted when the enclosing ``scratch_scope`` exits, or at application shutdown
    if no scope is active.
    """
    table = ScratchTable(rows)
    scope = _active_scope.get()
    return scope.enter_context(table) if scope else table.rows


@contextmanager
def checkpointed(rows: DataFrame) -> Iterator[DataFrame]:
    """Yield a checkpoint of ``rows`` and delete its files on exit.

    Unlike a scratch table, this preserves partitioning.
    """
    spark = rows.sparkSession
    checkpoint_dir = shared_folder(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    checkpointed_df = rows.checkpoint()
    checkpoint_path = (
        checkpointed_df._jdf.queryExecution().analyzed().rdd().getCheckpointFile().get()
    )
    fs, hadoop_path = files.resolve_hadoop_path(spark, checkpoint_path)
    try:
        yield checkpointed_df
    finally:
        fs.delete(hadoop_path, True)


def materialize_sequentially(parts: Iterable[DataFrame]) -> DataFrame:
    """Materialize each DataFrame before planning the next, and return their union.

    This avoids holding their models in memory at the same time.
    """
    return reduce(DataFrame.union, map(materialize, parts))


def lookup_table(rows: DataFrame) -> DataFrame:
    """Materialize a table of a few fixed-width columns for use as the right side of joins.

    The rows are counted, and a broadcast hint is added if there are at most ``MAX_BROADCAST_ROWS``.
    Larger tables use a shuffle join, where adaptive query execution handles skewed keys. The join
    result is the same either way.
    """
    lookup_df = materialize(rows)
    return (
        F.broadcast(lookup_df) if lookup_df.count() <= MAX_BROADCAST_ROWS else lookup_df
    )


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the tables that ``materialize`` created within the block.

    This keeps scratch data from accumulating in long-running jobs.
    """
    with ExitStack() as scope:
        scope.callback(_active_scope.reset, _active_scope.set(scope))
        yield


def broadcast_models(spark: SparkSession, models: Sized, n_bytes: int) -> Broadcast:
    """Broadcast models to the executors. Their size depends on hyperparameters, not row count."""
    if n_bytes > MAX_BROADCAST_BYTES:
        raise ValueError(
            f"{len(models)} models take {n_bytes} bytes; use fewer at a time"
        )
    ship_package(spark)
    return spark.sparkContext.broadcast(models)


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python tasks, whether or not executors have it installed."""
    app_id = spark.sparkContext.applicationId
    package = Path(__file__).parent
    with _ship_package_lock:
        if app_id not in _applications_with_package and package.is_dir():
            _add_as_zip(spark, package)
        _applications_with_package.add(app_id)


def _add_as_zip(spark: SparkSession, package: Path) -> None:
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in package.rglob("*.py"):
            archive.write(module, module.relative_to(package.parent))
    path = f"{unique_folder_path(spark, 'package')}.zip"
    files.write_file(spark, path, zip_buffer.getvalue())
    fs, hadoop_path = files.resolve_hadoop_path(spark, path)
    fs.deleteOnExit(hadoop_path)
    spark.sparkContext.addPyFile(fs.makeQualified(hadoop_path).toString())
