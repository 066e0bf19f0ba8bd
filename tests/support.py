"""Helpers for building test tables and comparing results."""

import io
import math
import os
from collections.abc import Iterable, Mapping, Sequence
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from txrisk.schema import TABLE_SCHEMAS


def add_rows(data_dir: Path, table: str, rows: Iterable[Mapping]) -> None:
    """Append a file to a table. Missing fields are null, and streams read files in append order."""
    table_dir = Path(data_dir) / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_no = len(list(table_dir.iterdir()))
    schema = to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[table]))
    path = table_dir / f"part-{part_no:04}.parquet"
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)
    os.utime(path, (1_700_000_000 + part_no,) * 2)


def load_rows(data_dir: str | Path, table: str) -> list[dict]:
    """Read all rows of a table without Spark."""
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def run_sql(data_dir: str | Path, sql: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in a directory."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{pattern}')"
            )
        return pa.table(connection.sql(sql).arrow())


def assert_matches_sql(result_df: DataFrame, data_dir: str | Path, sql: str) -> None:
    """Assert that a DataFrame's column names, types and rows match a SQL query's result."""
    actual = result_df.toArrow()
    expected = run_sql(data_dir, sql)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(_to_tuples(actual), _to_tuples(expected))


def assert_same_rows(
    actual: Iterable[Sequence] | DataFrame, expected: Iterable[Sequence]
) -> None:
    """Assert that rows match in any order, with a tolerance for floating-point rounding."""
    actual_rows, expected_rows = (
        sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    assert len(actual_rows) == len(expected_rows)
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_is_close, left, right)
        ), f"{left} != {right}"


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*table.to_pydict().values()))


def _sort_key(row: tuple) -> tuple:
    non_float_keys = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_keys, [value for value in row if isinstance(value, float)]


def _is_close(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def pairwise_auc(scores: Sequence[float], labels: Sequence[int]) -> float | None:
    """Compute ROC AUC by brute force, comparing every fraud row with every legitimate row."""
    values = np.array(scores)
    is_fraud = np.array(labels) == 1
    if is_fraud.all() or not is_fraud.any():
        return None
    return float(np.mean(np.sign(values[is_fraud, None] - values[~is_fraud]) / 2 + 0.5))


def f1_at_threshold(
    threshold: float, scores: Sequence[float], labels: Sequence[int]
) -> tuple:
    """Return the true positive count, false positive count and F1 score at a threshold."""
    flagged = np.asarray(scores) >= threshold
    is_fraud = np.asarray(labels) == 1
    tp = int((flagged & is_fraud).sum())
    fp = int((flagged & ~is_fraud).sum())
    precision = tp / max(tp + fp, 1)
    recall = tp / max(int(is_fraud.sum()), 1)
    return tp, fp, 2 * precision * recall / (precision + recall + 1e-8)


def numpy_psi(counts: Sequence[int], edges: Sequence[float], values: Sequence) -> float:
    """Compute the population stability index (PSI) with NumPy. Values may include None."""
    non_null_values = [value for value in values if value is not None]
    actual_shares = np.histogram(non_null_values, edges)[0] / max(len(values), 1)
    pairs = zip(actual_shares, np.divide(counts, sum(counts)))
    return float(
        sum((a - e) * (math.log(a + 1e-6) - math.log(e + 1e-6)) for a, e in pairs)
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan as a string."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def get_file_mtimes(directory: Path) -> dict[Path, int]:
    """Return the modification time of each file under a directory, for detecting rewrites."""
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }


def stop(*_, **__):
    """Raise ``OSError`` to simulate a job failing at the patched step."""
    raise OSError("stopped")
