"""Distributed row numbers and running totals that avoid single-partition windows.

A standard window function shuffles each group to one task. Here rows are range-partitioned by sort
key instead; each partition is processed independently and offset by the preceding partition totals.
Spark samples the data to choose range boundaries, so partitioned rows are materialized before use.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txrisk.sources.tables import create_local_dataframe
from txrisk.workspace import materialize

# AQE coalesces small partitions. At or below this partition count, that only leaves cores idle.
FEW_RANGES = 32


def with_row_number(df: DataFrame, order_by: Sequence[Column]) -> tuple[DataFrame, int]:
    """Add a global 1-based row number as ``position``; return the DataFrame and its row count."""
    partitioned_df = materialize(
        _repartition_by_range(df, order_by)
        .sortWithinPartitions(*order_by)
        .selectExpr(
            "*",
            "spark_partition_id() AS _range",
            "monotonically_increasing_id() AS _id",
        )
    )
    # Collects only one row per shuffle partition, regardless of table size.
    partition_stats = sorted(
        partitioned_df.groupBy("_range").agg(F.count("*"), F.min("_id")).collect()
    )
    starts = list(accumulate((n_rows for _, n_rows, _ in partition_stats), initial=1))
    offsets_df = create_local_dataframe(
        df.sparkSession,
        [
            (partition_id, start - min_id)
            for (partition_id, _, min_id), start in zip(partition_stats, starts)
        ],
        "_range int, _offset bigint",
    )
    joined_df = partitioned_df.join(F.broadcast(offsets_df), "_range")
    return (
        joined_df.selectExpr(*df.columns, "_id + _offset AS position"),
        starts[-1] - 1,
    )


def with_unique_key(df: DataFrame, key_col: str) -> DataFrame:
    """Set ``key_col`` to a unique surrogate key determined by row content, not partitioning."""
    numbered_df, _ = with_row_number(
        df, [F.xxhash64(*df.columns), *map(F.col, df.columns)]
    )
    return numbered_df.withColumn(key_col, F.col("position")).drop("position")


def with_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[str],
    sum_cols: Sequence[str],
) -> DataFrame:
    """Add per-group ``<col>_so_far`` and ``<col>_total`` sums for each of ``sum_cols``.

    The running total includes the current row. ``order_by`` holds SQL expressions, sorted
    ascending with nulls first, that together must be unique within a group.
    """
    sort_keys = [F.expr(key) for key in (*group_cols, *order_by)]
    partitioned_df = materialize(
        _repartition_by_range(df, sort_keys).selectExpr(
            "*", "spark_partition_id() AS _range"
        )
    )
    partition_by = f"PARTITION BY {', '.join(group_cols)}"
    window_prefix = (
        f"{partition_by} ORDER BY _range ROWS BETWEEN UNBOUNDED PRECEDING AND"
    )
    # One offset row per group and partition holds the group total and the preceding partitions' sum.
    offsets_df = (
        partitioned_df.groupBy(*group_cols, "_range")
        .agg(*(F.expr(f"sum({c}) AS {c}") for c in sum_cols))
        .selectExpr(
            *group_cols,
            "_range",
            "true AS _opening",
            *(
                f"sum({c}) OVER ({window_prefix} UNBOUNDED FOLLOWING) AS {c}_total"
                for c in sum_cols
            ),
            *(f"sum({c}) OVER ({window_prefix} 1 PRECEDING) AS {c}" for c in sum_cols),
        )
    )
    running_window = f"{partition_by}, _range ORDER BY _opening DESC, {', '.join(order_by)} ROWS UNBOUNDED PRECEDING"
    return (
        partitioned_df.unionByName(offsets_df, allowMissingColumns=True)
        # Each range was written as one file. Restore one task per range; hashing would cause skew.
        .repartitionById(max(len(partitioned_df.inputFiles()), 2), "_range")
        .selectExpr(
            *df.columns,
            *(
                f"first({c}_total) OVER ({running_window}) AS {c}_total"
                for c in sum_cols
            ),
            *(f"sum({c}) OVER ({running_window}) AS {c}_so_far" for c in sum_cols),
            "_opening",
        )
        .filter("_opening IS NULL")
        .drop("_opening")
    )


def _repartition_by_range(df: DataFrame, order_by: Sequence[Column]) -> DataFrame:
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if n_partitions <= FEW_RANGES:
        return df.repartitionByRange(n_partitions, *order_by)
    return df.repartitionByRange(*order_by)
