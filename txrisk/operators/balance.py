"""Balance load across tasks when keys are skewed or the input has few splits."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_TASKS_PER_SPLIT = 8
ROWS_PER_SALT_BUCKET = 2_000_000
MAX_HOT_KEYS = 10_000


def target_partition_count(df: DataFrame) -> int | None:
    """Return the target partition count for a scan that would leave at least half the cores idle.

    Return None if the table already has enough splits, as large tables always do.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    n_splits = df.select().rdd.getNumPartitions()
    return (
        min(n_cores, n_splits * MAX_TASKS_PER_SPLIT)
        if 0 < 2 * n_splits <= n_cores
        else None
    )


def repartition_small_scan(df: DataFrame, key: str) -> DataFrame:
    """Repartition a scan with few splits to increase parallelism for expensive per-row work."""
    n_partitions = target_partition_count(df)
    return df.repartition(n_partitions, key) if n_partitions else df


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    join_key: str,
    count_col: str,
    salt_col: str,
    rows_per_slice: int = ROWS_PER_SALT_BUCKET,
) -> DataFrame:
    """Inner-join ``df`` to a lookup with one row per key, salting hot keys to reduce skew.

    ``count_col`` in the lookup holds each key's row count, and ``salt_col`` in ``df`` must vary
    within a key. The lookup can be any size and is read several times, so materialize it first.
    Only the list of the ``MAX_HOT_KEYS`` largest keys is broadcast. Any key beyond that limit has
    less than ``1 / MAX_HOT_KEYS`` of the rows and is joined without salting.
    """
    hot_keys = F.broadcast(
        lookup.filter(F.col(count_col) > rows_per_slice)
        .orderBy(F.desc(count_col), join_key)
        .limit(MAX_HOT_KEYS)
        .selectExpr(join_key, f"ceil({count_col} / {rows_per_slice}) AS _slices")
    )
    salted = df.join(hot_keys, join_key, "left").selectExpr(
        *df.columns, f"pmod(xxhash64({salt_col}), coalesce(_slices, 1)) AS _slice"
    )
    replicated_lookup = lookup.join(hot_keys, join_key, "left").selectExpr(
        *lookup.columns, "explode(sequence(0, coalesce(_slices, 1) - 1)) AS _slice"
    )
    return salted.join(replicated_lookup, [join_key, "_slice"]).drop("_slice")
