"""Check ranks, row numbers, running totals and salted joins against reference results."""

import random
from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows
from txrisk.operators.balance import (
    MAX_TASKS_PER_SPLIT,
    salted_join,
    repartition_small_scan,
)
from txrisk.operators.running import (
    with_row_number,
    with_running_totals,
    with_unique_key,
)
from txrisk.operators.selection import RankIndex
from txrisk.sources.tables import create_local_dataframe

TIED_TIMESTAMP = datetime(2024, 3, 10, 2, 30)


@pytest.fixture(scope="module")
def keys():
    """Return sorted (timestamp, id) pairs: 1/3 of timestamps tie, 1/6 are null, ids span int64."""
    rng = random.Random(1)
    timestamps = (
        [TIED_TIMESTAMP] * 200
        + [None] * 100
        + [datetime(1, 1, 1), datetime(9999, 12, 31)]
    )
    timestamps += [
        TIED_TIMESTAMP + timedelta(microseconds=rng.randint(-50, 50))
        for _ in range(100)
    ]
    timestamps += [
        TIED_TIMESTAMP + timedelta(hours=rng.uniform(-50, 50)) for _ in range(198)
    ]
    rng.shuffle(timestamps)
    ids = [
        -(2**63),
        2**63 - 1,
        *range(298),
        *(rng.getrandbits(63) - 2**62 for _ in range(300)),
    ]
    return sorted(zip(timestamps, ids), key=lambda key: (key[0] is None, key))


@pytest.mark.parametrize("sort_rows", [3, 1000])
def test_keys_at_ranks(spark, keys, sort_rows):
    df = create_local_dataframe(spark, reversed(keys), "t timestamp_ntz, id bigint")
    index = RankIndex(df, ["t", "id"], ["date(t)"], sort_rows)
    ranks = [1, 2, 150, 250, 251, 500, 501, 550, 600]
    assert index.size == 600
    assert index.keys_at(ranks) == {rank: keys[rank - 1] for rank in ranks}


def test_first_rows_predicate_is_true_up_to_rank_and_false_after(spark, keys):
    df = create_local_dataframe(spark, keys, "t timestamp_ntz, id bigint")
    counts = [0, 1, 250, 500, 550, 600]
    flag_rows = df.select(*RankIndex(df, ["t", "id"]).first_rows(counts)).collect()
    assert [tuple(row) for row in flag_rows] == [
        tuple(n < c for c in counts) for n in range(600)
    ]


def test_rank_index_rejects_duplicate_keys_above_sort_limit(spark):
    index = RankIndex(spark.range(10).selectExpr("1L AS id"), ["id"], sort_rows=3)
    with pytest.raises(ValueError, match="unique"):
        index.keys_at([5])


def test_row_numbers_are_consecutive(spark, keys):
    df = create_local_dataframe(spark, reversed(keys), "t timestamp_ntz, id bigint")
    numbered_df, n_rows = with_row_number(df, [F.asc_nulls_last("t"), F.asc("id")])
    assert n_rows == 600
    assert_same_rows(
        numbered_df, [(*key, position) for position, key in enumerate(keys, 1)]
    )


def test_row_number_handles_empty_input(spark):
    numbered_df, n_rows = with_row_number(spark.range(0), [F.asc("id")])
    assert (numbered_df.collect(), n_rows) == ([], 0)


def test_unique_keys_do_not_depend_on_partitioning(spark):
    df = spark.range(90).selectExpr("id % 5 AS key", "id % 30 AS value")
    first, second = (
        with_unique_key(df.repartition(n), "key").collect() for n in (2, 7)
    )
    assert sorted(first) == sorted(second)
    assert sorted(row.key for row in first) == list(range(1, 91))


def test_running_totals_handle_skewed_and_null_group_keys(spark):
    rng = random.Random(2)
    groups = [rng.choice(["hot", "hot", None, f"small {n % 40}"]) for n in range(500)]
    rows = [(group, n, rng.randint(-3, 9)) for n, group in enumerate(groups)]
    totals, running_totals = Counter(), {}
    for group, n, amount in reversed(rows):
        totals[group] += amount
        running_totals[n] = totals[group]
    df = create_local_dataframe(spark, rows, "g string, n int, amount int")
    assert_same_rows(
        with_running_totals(df, ["g"], ["-n"], ["amount"]),
        [
            (group, n, amount, totals[group], running_totals[n])
            for group, n, amount in rows
        ],
    )


def test_running_totals_and_row_numbers_are_correct_with_aqe_coalescing(spark):
    spark = spark.newSession()
    spark.conf.set("spark.sql.shuffle.partitions", 200)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", True)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
    df = spark.range(30_000).selectExpr("id div 10000 AS g", "id * 7 % 10000 + 1 AS n")
    totals_df = with_running_totals(df, ["g"], ["n"], ["n"])
    assert 1 < len(totals_df.inputFiles()) < 200
    assert (
        totals_df.filter("n_so_far = n * (n + 1) / 2 AND n_total = 50005000").count()
        == 30_000
    )
    numbered_df, _ = with_row_number(df, [F.asc("g"), F.asc("n")])
    assert numbered_df.filter("position = g * 10000 + n").count() == 30_000


def test_salted_join_spreads_hot_key_across_partitions_without_losing_rows(spark):
    spark = spark.newSession()
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    df = spark.range(3000).selectExpr("if(id % 3 = 0, -1, id % 50) AS key", "id")
    lookup_df = df.filter("key != 7").groupBy("key").count()
    joined_df = salted_join(df, lookup_df, "key", "count", "id", rows_per_slice=100)
    assert_same_rows(joined_df, df.join(lookup_df, "key").collect())
    assert (
        joined_df.filter("key = -1").select(F.spark_partition_id()).distinct().count()
        > 3
    )


def test_repartition_small_scan_only_affects_under_partitioned_input(spark):
    parallelism = spark.sparkContext.defaultParallelism
    well_partitioned_df = spark.range(0, 100, numPartitions=parallelism)
    assert repartition_small_scan(well_partitioned_df, "id") is well_partitioned_df
    repartitioned_df = repartition_small_scan(
        spark.range(0, 100, numPartitions=1), "id"
    )
    assert repartitioned_df.rdd.getNumPartitions() == min(
        parallelism, MAX_TASKS_PER_SPLIT
    )
