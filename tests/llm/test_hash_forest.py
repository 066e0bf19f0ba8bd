"""Test approximate nearest-neighbour search against brute-force search."""

import math
from itertools import product

import numpy as np
import pytest

from tests.llm.samples import make_corpus_df
from tests.support import assert_same_rows, load_rows
from txrisk.llm.hash_forest import (
    ForestSettings,
    HashForest,
    measure_recall,
    nearest_neighbours,
)
from txrisk.llm.queries import search_embeddings

SCHEMA = "vec_id bigint, embedding array<double>"


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def compute_recall(neighbours, vectors, query_ids):
    similarities = l2_normalize(vectors) @ l2_normalize(vectors).T
    np.fill_diagonal(similarities, -2)
    assert sorted(row[:2] for row in neighbours) == list(
        product(query_ids, range(1, 6))
    )
    assert all(
        abs(row.score - similarities[row.query_id, row.vec_id]) < 1e-14
        for row in neighbours
    )
    assert sorted(neighbours) == sorted(
        neighbours, key=lambda row: (row.query_id, -row.score, row.vec_id)
    )
    return np.mean(
        [
            row.vec_id in np.argsort(-similarities[row.query_id])[:5]
            for row in neighbours
        ]
    )


def test_recall_holds_across_shards_and_blocks(spark):
    vectors = np.random.default_rng(0).standard_normal((3000, 32))
    vectors_df = make_corpus_df(spark, enumerate(vectors.tolist()), SCHEMA)
    settings = ForestSettings(shard_rows=600, block_queries=80)
    search_args = vectors_df, vectors_df.filter("vec_id % 20 = 0"), 5, settings
    recall = compute_recall(
        nearest_neighbours(*search_args).collect(), vectors, range(0, 3000, 20)
    )
    assert recall >= 0.95 and measure_recall(*search_args) == pytest.approx(recall)


def test_clustered_query_scans_few_candidates():
    rng = np.random.default_rng(0)
    centroids = np.repeat(rng.standard_normal((500, 32)), 10, axis=0)
    vectors = l2_normalize(centroids + 0.2 * rng.standard_normal(centroids.shape))
    candidates, _ = HashForest(vectors, ForestSettings()).search(vectors[0], 6)
    assert (
        set(np.argsort(-vectors @ vectors[0])[:6]) <= set(candidates)
        and len(candidates) < 50
    )


def test_breaks_ties_by_smallest_id_and_skips_invalid_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    rows = [(n, [3.0, 4.0]) for n in range(40)] + list(enumerate(invalid_vectors, 50))
    rows += [(0, [3.0, 4.0]), (None, [3.0, 4.0]), (60, [-1e300, 0.0])]
    rows += [(70, [1.0, 0.0, 0.0]), (71, [0.0, 1e-300, 0.0])]
    vectors_df = make_corpus_df(spark, rows, SCHEMA)
    actual = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id < 2 OR vec_id >= 50"), 2
    )
    expected = [(0, 1, 1, 1.0), (0, 2, 2, 1.0), (1, 1, 0, 1.0), (1, 2, 2, 1.0)]
    expected += [(60, 1, 0, -0.6), (60, 2, 1, -0.6), (70, 1, 71, 0.0), (71, 1, 70, 0.0)]
    assert_same_rows(actual, expected)


def test_no_queries_or_candidates_returns_no_rows(spark):
    single_row_df = make_corpus_df(spark, [(1, [1.0])], SCHEMA)
    empty_df = make_corpus_df(spark, [], SCHEMA)
    for inputs in (
        (single_row_df, empty_df),
        (empty_df, single_row_df),
        (single_row_df, single_row_df),
    ):
        assert nearest_neighbours(*inputs, 5).collect() == []


def test_job_achieves_high_recall(spark, tables):
    rows = sorted(load_rows(tables, "embeddings"), key=lambda row: row["vec_id"])
    vectors = np.array([row["embedding"] for row in rows])
    neighbours = search_embeddings(spark, tables).collect()
    assert compute_recall(neighbours, vectors, range(0, len(rows), 50)) >= 0.9
