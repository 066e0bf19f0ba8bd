"""Tests for tree models, the model registry, exports and model version selection."""

import json
import math
import random
from datetime import datetime

import numpy as np
import pytest

from tests.samples import (
    HIGH,
    LOW,
    add_model_version,
    make_amounts_df,
    make_request_body,
    make_transactions,
    make_request_row,
    make_stump,
)
from tests.support import add_rows, assert_same_rows, load_rows
from txrisk import workspace
from txrisk.models.trees import CHILD_FIELDS, TreeEnsemble
from txrisk.operators import scoring
from txrisk.plans import deployed, requests
from txrisk.schema import FEATURES
from txrisk.sources import files, registry
from txrisk.sources.tables import read_table


def random_tree(rng, tree_no, n_nodes):
    """Yield nodes with non-contiguous ids. Splits point to three later, possibly shared, nodes."""
    for index in range(n_nodes):
        node = {"tree_no": tree_no, "node_no": 2 * index}
        if index == n_nodes - 1 or (index > 3 and rng.random() < 0.1):
            yield node | {"leaf_value": rng.uniform(-1, 1)}
        else:
            candidate_children = range(
                2 * index + 2, min(2 * n_nodes, 2 * index + 80), 2
            )
            split = {"feature": rng.choice(FEATURES), "split_value": rng.randrange(5)}
            yield node | split | {
                child: rng.choice(candidate_children) for child in CHILD_FIELDS
            }


def traverse_tree(tree, row):
    node = tree[0]
    while "feature" in node:
        value = row[FEATURES.index(node["feature"])]
        branch = "yes_node" if value < node["split_value"] else "no_node"
        node = tree[node["missing_node" if math.isnan(value) else branch] // 2]
    return node["leaf_value"]


@pytest.mark.parametrize("n_rows", [0, 1, 8, 333])
def test_batch_scoring_matches_row_by_row_traversal(n_rows):
    rng = random.Random(n_rows)
    trees = [
        list(random_tree(rng, n, size)) for n, size in enumerate([1, 3, 40, 256, 700])
    ]
    values = np.random.default_rng(0).choice(
        [math.nan, *range(5)], (len(FEATURES), n_rows)
    )
    model = TreeEnsemble.from_nodes(
        0.25, [node for tree in trees for node in reversed(tree)]
    )
    expected = [
        [0.25 + sum(traverse_tree(t, row) for t in trees[:n]) for row in values.T]
        for n in (2, 5)
    ]
    np.testing.assert_allclose(
        model.staged_margins(values, [2, 5]), expected, atol=1e-12
    )


def test_current_release_uses_highest_unstaged_version(spark, tmp_path):
    add_model_version(tmp_path, 1, "0.9")
    add_model_version(tmp_path, 2, " 5e-1 ", created_at=datetime(2023, 1, 1))
    add_model_version(tmp_path, 3, "0.9", model_stage="Production")
    add_model_version(tmp_path, 4, "0.9", model_name="Fraud_Trees")
    release = registry.current_release(spark, str(tmp_path))
    responses_df = scoring.with_response(
        make_amounts_df(spark, [199.99, 200, None]), release
    )
    assert_same_rows(
        responses_df.select("position", *scoring.RESPONSE_COLUMNS),
        [(1, LOW, 0, 0.5), (2, HIGH, 1, 0.5), (3, 0.5, 1, 0.5)],
    )


@pytest.mark.parametrize("threshold", [None, "NaN", "0.5d"])
def test_invalid_threshold_does_not_fall_back_to_another_run(
    spark, tmp_path, threshold
):
    add_model_version(tmp_path, 1, "0.5")
    add_model_version(tmp_path, 2, threshold)
    with pytest.raises(LookupError, match="decision_threshold"):
        registry.current_release(spark, str(tmp_path))
    with pytest.raises(LookupError, match="no unstaged version"):
        registry.current_release(spark, str(tmp_path), "unknown")
    assert requests.release_decision_changes(spark, str(tmp_path)).isEmpty()


def test_model_load_and_broadcast_enforce_size_limits(spark, tmp_path, monkeypatch):
    add_model_version(tmp_path, 1, "0.5")
    monkeypatch.setattr(registry, "MAX_LOADED_NODES", 3)
    monkeypatch.setattr(workspace, "MAX_BROADCAST_BYTES", 10)
    with pytest.raises(ValueError, match="too many"):
        registry.load_versions(read_table(spark, str(tmp_path), "model_versions"))
    with pytest.raises(ValueError, match="fewer at a time"):
        scoring.with_probability(
            make_amounts_df(spark, [1]), TreeEnsemble.from_nodes(0.0, make_stump(1.0))
        )


@pytest.mark.parametrize(
    "job",
    [
        deployed.compare_model_versions,
        deployed.export_latest_model,
        requests.backfill_request_scores,
    ],
)
def test_registry_above_node_limit_is_processed_in_batches(
    spark, tmp_path, monkeypatch, job
):
    for version_no in (2, 3, 4):
        add_model_version(tmp_path, version_no, "0.5")
    add_model_version(tmp_path, 5, "0.5", model_name="other")
    add_rows(tmp_path, "card_transactions", make_transactions(200))
    request_rows = [
        make_request_row(
            day, make_request_body(350), received_at=datetime(2024, 1, day)
        )
        for day in range(1, 6)
    ]
    add_rows(tmp_path, "predict_requests", request_rows)
    unbatched_rows = job(spark, str(tmp_path)).collect()
    monkeypatch.setattr(registry, "MAX_LOADED_NODES", 9)
    assert_same_rows(job(spark, str(tmp_path)), unbatched_rows)


def test_rescoring_overwrites_existing_scores(spark, tmp_path):
    add_rows(tmp_path, "card_transactions", make_transactions(50))
    for version_no in (1, 2):
        add_model_version(tmp_path, version_no, f"0.{version_no}")
        deployed.score_transactions(spark, str(tmp_path), str(tmp_path))
    scores_df = spark.read.parquet(f"{tmp_path}/scores")
    assert_same_rows(scores_df.groupBy("decision_threshold").count(), [(0.2, 50)])


def test_backfill_uses_model_version_as_of_request_time(spark, tmp_path):
    add_model_version(tmp_path, 2, None, model_stage="Archived")
    add_model_version(tmp_path, 4, "0.5")
    add_model_version(tmp_path, 3, "0.9", created_at=datetime(2024, 1, 5))
    request_rows = [
        make_request_row(
            day, make_request_body(350), received_at=datetime(2024, 1, day)
        )
        for day in (1, 2, 4, 6)
    ]
    add_rows(tmp_path, "predict_requests", [*request_rows, make_request_row(7, None)])
    expected = [
        (1, None, None, None, None),
        (2, 2, HIGH, None, None),
        (4, 4, LOW, 0, 0.5),
        (6, 4, LOW, 0, 0.5),
    ]
    data_dir = str(tmp_path)
    assert_same_rows(
        requests.backfill_request_scores(spark, data_dir, data_dir), expected
    )

    add_model_version(tmp_path, 8, "0.1")
    assert_same_rows(
        requests.backfill_request_scores(spark, data_dir, data_dir), expected
    )
    assert (
        spark.read.parquet(f"{tmp_path}/responses", recursiveFileLookup=True).count()
        == 4
    )


def test_register_model_assigns_next_version_per_model_name(spark, tmp_path):
    model = TreeEnsemble.from_nodes(0.5, make_stump(1.0))
    assert registry.register_model(spark, str(tmp_path), model, run_id=11) == 1
    add_model_version(tmp_path, 7, "0.5", model_stage="Archived")
    add_model_version(tmp_path, 20, "0.5", model_name="other")
    assert registry.register_model(spark, str(tmp_path), model, run_id=12) == 8
    assert registry.register_model(spark, str(tmp_path), model, run_id=11) == 1
    current = registry.current_version(spark, str(tmp_path))
    assert (current.run_id, list(current.model.nodes())) == (12, list(model.nodes()))
    assert len({row["model_id"] for row in load_rows(tmp_path, "model_versions")}) == 4
