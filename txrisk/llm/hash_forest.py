"""Approximate nearest neighbour search by cosine similarity (Bawa et al., "LSH Forest").

Every vector gets one random-hyperplane signature per tree, and each tree is a sorted array of
signatures. A query descends to its longest prefix match and then ascends all trees synchronously.
It stops once a vector as close as its k-th best would have been retrieved with the target
probability, so recall holds at any corpus size, and the cost depends on how well the true
neighbours are separated from the rest.

The corpus is hash-partitioned by id into bounded shards, each with its own forest, and the queries
into blocks. Each task searches one shard for one block, and Spark merges the per-shard results.
"""

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txrisk.llm.arrays import lengths_to_offsets, concat_ranges
from txrisk.workspace import ship_package

HASH_BITS = 32
HASH_BATCH_SIZE = 1024
NEIGHBOUR_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


@dataclass(frozen=True)
class ForestSettings:
    """LSH forest and partitioning settings. A ``recall`` of 1 forces an exhaustive search."""

    n_trees: int = 96
    recall: float = 0.95
    shard_rows: int = 50_000
    min_shards: int = 4
    block_queries: int = 100_000
    seed: int = 0


class HashForest:
    """An LSH index of unit vectors. All trees share one array of keys prefixed by tree index."""

    def __init__(self, vectors: np.ndarray, settings: ForestSettings):
        self._vectors, self._settings = vectors, settings
        shape = (vectors.shape[1], settings.n_trees * HASH_BITS)
        self._planes = np.random.default_rng(settings.seed).standard_normal(
            shape, np.float32
        )
        signatures = np.empty((settings.n_trees, len(vectors)), np.int64)
        for start in range(0, len(vectors), HASH_BATCH_SIZE):
            batch_slice = slice(start, start + HASH_BATCH_SIZE)
            signatures[:, batch_slice] = self._hash(vectors[batch_slice]).T
        self._rows = np.concatenate(
            [np.argsort(tree).astype(np.int32) for tree in signatures]
        )
        signatures.sort()
        self._strings = signatures.ravel()

    def search(self, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return candidate rows, likely including the k nearest, and their cosine similarities."""
        signatures = self._hash(query[None])[0]
        low = high = np.searchsorted(self._strings, signatures)
        adjacent = self._strings.take([low - 1, low], mode="clip")
        longest_prefix = HASH_BITS - int((adjacent ^ signatures).min()).bit_length()
        visited = np.zeros(len(self._vectors), bool)
        rows, cosines = np.zeros(0, np.int64), np.zeros(0)
        for depth in range(longest_prefix, -1, -1):
            width = 1 << (HASH_BITS - depth)
            prefixes = signatures & -width
            starts, ends = np.searchsorted(self._strings, [prefixes, prefixes + width])
            indices = concat_ranges(
                np.append(starts, high), np.append(low - starts, ends - high)
            )
            low = starts
            high = ends
            prev_visited = visited.copy()
            visited[self._rows[indices]] = True
            new_rows = np.flatnonzero(visited ^ prev_visited)
            rows = np.append(rows, new_rows)
            cosines = np.append(
                cosines, np.einsum("ij,j->i", self._vectors.take(new_rows, 0), query)
            )
            if len(rows) >= k and self._is_enough(np.partition(cosines, -k)[-k], depth):
                break
        return rows, cosines

    def _is_enough(self, cosine: float, depth: int) -> bool:
        collision_prob = 1 - math.acos(min(max(cosine, -1.0), 1.0)) / math.pi
        return (
            1 - collision_prob**depth
        ) ** self._settings.n_trees < 1 - self._settings.recall

    def _hash(self, vectors: np.ndarray) -> np.ndarray:
        bits = np.packbits(vectors.astype(np.float32) @ self._planes > 0, axis=1)
        return bits.view(">u4") | np.arange(self._settings.n_trees) << HASH_BITS


def nearest_neighbours(
    corpus: DataFrame,
    queries: DataFrame,
    k: int,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and cosine ``score`` for each query's top k.

    Both inputs have ``vec_id`` and ``embedding``. Self-matches are excluded by id, and ties go to
    the smaller id. Rows with a null id are dropped, as are vectors that are null, zero or have a
    null or non-finite component. Only vectors of the same dimension are compared. Duplicate ids
    count once, with their highest score. Other columns are ignored, and the result is empty if
    either input is.
    """
    ship_package(corpus.sparkSession)
    n_shards = max(settings.min_shards, math.ceil(corpus.count() / settings.shard_rows))
    n_blocks = max(1, math.ceil(queries.count() / settings.block_queries))
    group_keys = ("shard", "block", "dimensions")
    shards = _filter_valid_vectors(corpus).withColumns(
        {
            "shard": _hash_partition_id(n_shards),
            "block": _explode_partition_ids(n_blocks),
        }
    )
    blocks = _filter_valid_vectors(queries).withColumns(
        {
            "shard": _explode_partition_ids(n_shards),
            "block": _hash_partition_id(n_blocks),
        }
    )

    def search(shard: pa.Table, block: pa.Table) -> pa.Table:
        return _search_shard(shard, block, k, settings)

    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        shards.groupBy(*group_keys)
        .cogroup(blocks.groupBy(*group_keys))
        .applyInArrow(search, "query_id bigint, vec_id bigint, score double")
        .repartition("query_id")
        .groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
        .select(
            "query_id",
            F.row_number().over(rank_window).alias("rank"),
            "vec_id",
            "score",
        )
        .filter(F.col("rank") <= k)
    )


def measure_recall(
    corpus: DataFrame,
    queries: DataFrame,
    k: int,
    settings: ForestSettings = ForestSettings(),
) -> float | None:
    """Return recall@k against an exhaustive search, or None if that search has no results."""
    exact = nearest_neighbours(
        corpus, queries, k, replace(settings, n_trees=1, recall=1.0)
    )
    approximate = nearest_neighbours(corpus, queries, k, settings)
    joined = exact.select("query_id", "vec_id").join(
        approximate, ["query_id", "vec_id"], "left"
    )
    return joined.agg(F.try_divide(F.count("rank"), F.count("*"))).first()[0]


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    return df.filter(
        "vec_id IS NOT NULL AND exists(embedding, x -> x != 0)"
        " AND forall(embedding, x -> abs(x) < double('Infinity'))"
    ).selectExpr(
        "bigint(vec_id) AS id", "embedding AS vector", "size(embedding) AS dimensions"
    )


def _hash_partition_id(n_partitions: int) -> Column:
    return F.pmod(F.xxhash64("id"), F.lit(n_partitions)).cast("int")


def _explode_partition_ids(n_partitions: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(n_partitions - 1)))


def _unit_vectors(table: pa.Table) -> np.ndarray:
    vectors = table["vector"].combine_chunks().flatten().to_numpy().astype(np.float64)
    vectors = vectors.reshape(len(table), -1)
    # Scaling by a power of two is exact, and avoids overflow and underflow in the norm.
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _search_shard(
    shard: pa.Table, block: pa.Table, k: int, settings: ForestSettings
) -> pa.Table:
    """Find each query's top k in a shard. Duplicate vectors are indexed once, with sorted ids."""
    if not len(shard) or not len(block):
        return NEIGHBOUR_SCHEMA.empty_table()
    vectors, vector_indices = np.unique(
        _unit_vectors(shard), axis=0, return_inverse=True
    )
    vector_indices, ids = np.unique(
        np.stack([vector_indices.ravel(), shard["id"].to_numpy()]), axis=1
    )
    id_counts = np.bincount(vector_indices)
    id_offsets = lengths_to_offsets(id_counts)
    forest = HashForest(vectors, settings)
    results = []
    for query_id, query in zip(block["id"].to_numpy(), _unit_vectors(block)):
        # Fetch k + 1 neighbours, since the query may match itself.
        rows, cosines = forest.search(query, k + 1)
        cutoff_index = min(k, len(rows) - 1)
        top_mask = cosines >= -np.partition(-cosines, cutoff_index)[cutoff_index]
        capped_counts = np.minimum(id_counts[rows[top_mask]], k + 1)
        candidate_ids = ids[concat_ranges(id_offsets[rows[top_mask]], capped_counts)]
        scores = np.repeat(cosines[top_mask], capped_counts)
        order = np.lexsort([candidate_ids, -scores])
        order = order[candidate_ids[order] != query_id][:k]
        results.append(
            (np.full(len(order), query_id), candidate_ids[order], scores[order])
        )
    return pa.table(
        [np.concatenate(column) for column in zip(*results)], schema=NEIGHBOUR_SCHEMA
    )
