"""Test Order MinHash, banded alignment and connected components against brute force."""

import random
from itertools import combinations

import numpy as np
import pytest

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_corpus_df,
    replace_words,
    make_documents_df,
    random_text,
)
from txrisk.llm import alignment, order_minhash
from txrisk.llm.components import connected_components
from txrisk.llm.order_minhash import (
    OrderMinHash,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from txrisk.sources.tables import create_local_dataframe

METHOD = OrderMinHash()


def edit_distance(first, second):
    row = list(range(len(second) + 1))
    for i, left in enumerate(first, 1):
        prev_row, row = row, [i]
        for j, right in enumerate(second, 1):
            row.append(
                min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (left != right))
            )
    return row[-1]


def reference_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def bucket_collision_rate(first, second, minhash=OrderMinHash(n_hashes=2000)):
    return np.mean(
        np.equal(*(minhash.buckets(minhash.shingles(text)) for text in (first, second)))
    )


def test_banded_edit_distance_is_exact_within_limit(monkeypatch):
    monkeypatch.setattr(alignment, "COLUMNS_PER_BLOCK", 7)
    rng = np.random.default_rng(0)
    for _ in range(2000):
        shorter, longer = (
            rng.integers(3, size=n) for n in sorted(rng.integers(1, 25, 2))
        )
        limit = int(rng.integers(16))
        distance = edit_distance(longer.tolist(), shorter.tolist())
        actual = alignment.banded_edit_distance(longer, shorter, limit)
        assert actual == distance if distance <= limit else actual > limit
        assert alignment.are_similar(shorter, longer, 0.6) == (
            5 * distance <= 2 * len(longer)
        )


def test_sketches_are_sensitive_to_order_and_repetition():
    first = random_text(1, 300)
    second = random_text(2, 300)
    assert (
        bucket_collision_rate(f"{first} {second}", f"{first.upper()}\n\n{second}") == 1
    )
    # With the halves swapped, buckets collide only if all four sampled shingles are from one half.
    assert (
        abs(bucket_collision_rate(f"{first} {second}", f"{second} {first}") - 1 / 8)
        <= 0.03
    )
    assert bucket_collision_rate(first, f"{first} {first}") == pytest.approx(
        1 / 16, abs=0.03
    )


def test_connected_components_merge_across_tasks(spark):
    rng = random.Random(0)
    path = rng.sample(range(-10, 10), 20)
    edges = [
        *zip(path, path[1:]),
        *((200, n) for n in range(100, 130)),
        (7, 7),
        (300, 300),
    ]
    components_df = connected_components(
        create_local_dataframe(spark, edges, "a bigint, b bigint"), links_per_task=25
    )
    expected = reference_components({node for edge in edges for node in edge}, edges)
    assert sorted(components_df.collect()) == sorted(
        (n, root) for n, root in expected.items() if n != root
    )


def test_clusters_match_all_pairs_alignment_with_fewer_comparisons(spark, monkeypatch):
    rng = random.Random(0)
    original = random_text(0, 150)
    passage = random_text(1, 60)
    # Near duplicates without their original, a chain of cumulative edits, and a shared passage.
    texts = [
        replace_words(original, rng.sample(range(150), n % 7 + 1), f"c{n}")
        for n in range(120)
    ]
    texts += [
        replace_words(random_text(2, 200), range(0, 12 * n, 6)) for n in range(12)
    ]
    texts += [f"{passage} {random_text(100 + n, 30)}" for n in range(120)]
    texts += [random_text(3, 104), random_text(3, 104).rsplit(" ", 20)[0], *texts[:5]]
    original_candidates = order_minhash._candidates
    pair_counts = []

    def spy_on_candidates(*args):
        pair_counts.append((pairs := original_candidates(*args)).count())
        return pairs

    monkeypatch.setattr(order_minhash, "_candidates", spy_on_candidates)
    actual = (
        cluster_near_duplicates(make_documents_df(spark, texts))
        .select("doc_id", "class_id")
        .collect()
    )
    shingles = [METHOD.shingles(text) for text in texts]
    pairs = combinations(range(len(texts)), 2)
    edges = [
        (a, b) for a, b in pairs if alignment.are_similar(shingles[a], shingles[b], 0.8)
    ]
    assert dict(actual) == reference_components(range(len(texts)), edges)
    assert sum(pair_counts) < 12 * len(texts)


def test_deduplication_keeps_one_row_per_cluster(spark):
    long_text = random_text(5, 20_000)
    rows = [(n, text, "site") for n, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        (10, long_text, None),
        (11, replace_words(long_text, range(0, 20_000, 100)), None),
        (12, "ONE", "x"),
    ]
    rows += [
        (13, f"{long_text[:60_000]} {random_text(6, 10_000)}", None),
        (None, "one", None),
    ]
    rows += [(14, random_text(7, 30), "site")] * 3
    documents = make_corpus_df(spark, rows)
    deduplicated_df = drop_near_duplicates(documents)
    assert deduplicated_df.columns == documents.columns
    ids = [row.doc_id for row in deduplicated_df.sort("doc_id").collect()]
    assert ids == [None, 0, 3, 4, 5, 6, 10, 13, 14]


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).collect() == []
