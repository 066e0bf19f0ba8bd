"""Small-file I/O and atomic writes on any file system that Spark can access.

Like streaming checkpoints, publishing relies on atomic directory renames.
"""

import posixpath
import re
from collections.abc import Iterator
from contextlib import closing, contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

# By default Parquet checks buffered sizes only every 100 rows or more, and a task reads a whole
# row group at once. Multi-megabyte rows need a size check after every row and small row groups.
LARGE_ROW_OPTIONS = {
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
    "parquet.block.size": 2**22,
}


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the entry names in a folder, or an empty list if it does not exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return [
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    ]


def write_file(spark: SparkSession, path: str, content: str | bytes) -> None:
    """Write a small file, failing if it already exists."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(file_system.create(hadoop_path, False)) as stream:
        stream.write(content.encode() if isinstance(content, str) else content)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")


def write_parquet(df: DataFrame, path: str) -> None:
    """Write a new Parquet table. Binary columns are assumed to hold large values."""
    has_binary_columns = any(sql_type == "binary" for _, sql_type in df.dtypes)
    df.write.options(**(LARGE_ROW_OPTIONS if has_binary_columns else {})).parquet(path)


@contextmanager
def publishing(spark: SparkSession, folder: str, name: str) -> Iterator[str]:
    """Yield a hidden staging path that is renamed to ``folder/name`` if the block succeeds.

    Readers never see partial or mixed output, and after a failed rerun the previous output remains
    available through ``resolve_published_path``. Nothing is deleted: replaced output is backed up
    under ``folder/_replaced``.
    """
    staging = f"{folder}/_staging-{uuid4().hex}"
    target = f"{folder}/{name}"
    yield staging
    if exists(spark, target):
        _move(spark, target, _next_version_path(spark, _backup_path(target)))
    _move(spark, staging, target)


def resolve_published_path(spark: SparkSession, path: str) -> str:
    """Return ``path``, or its latest backup if a job was interrupted while replacing it."""
    return (
        path
        if exists(spark, path)
        else latest_version_path(spark, _backup_path(path)) or path
    )


@contextmanager
def adding_version(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a hidden staging path that is committed atomically as the folder's latest version.

    Versions are immutable and never moved, so later writes do not affect existing readers.
    """
    staging = f"{folder}/_staging-{uuid4().hex}"
    yield staging
    _move(spark, staging, _next_version_path(spark, folder))


def latest_version_path(spark: SparkSession, folder: str) -> str | None:
    """Return the path of a folder's latest version, or None if it has no versions."""
    version_no = _highest_version(spark, folder)
    return f"{folder}/v{version_no}" if version_no else None


def _highest_version(spark: SparkSession, folder: str) -> int:
    names = list_folder(spark, folder)
    return max(
        (int(name[1:]) for name in names if re.fullmatch(r"v\d+", name)), default=0
    )


def _next_version_path(spark: SparkSession, folder: str) -> str:
    return f"{folder}/v{_highest_version(spark, folder) + 1}"


def _backup_path(path: str) -> str:
    return posixpath.join(
        posixpath.dirname(path), "_replaced", posixpath.basename(path)
    )


def _move(spark: SparkSession, source: str, target: str) -> None:
    file_system, parent = resolve_hadoop_path(spark, posixpath.dirname(target))
    file_system.mkdirs(parent)
    if not file_system.rename(
        resolve_hadoop_path(spark, source)[1], resolve_hadoop_path(spark, target)[1]
    ):
        raise OSError(f"could not move {source} to {target}")
