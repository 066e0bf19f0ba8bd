"""Check exact and approximate AUC and threshold selection against brute-force results."""

import random

import pytest

from tests.support import assert_same_rows, f1_at_threshold, pairwise_auc
from txrisk.operators import curves, sketches
from txrisk.sources.tables import create_local_dataframe

SCHEMA = "run string, id bigint, fraud_probability double, tx_fraud int"


def as_frame(spark, runs):
    rows = [
        (run, n, *pair)
        for run, data in runs.items()
        for n, pair in enumerate(zip(*data))
    ]
    return create_local_dataframe(spark, rows, SCHEMA)


@pytest.fixture(scope="module")
def hard_runs():
    """Return edge-case scores and labels by run: skewed, tied, imbalanced or single-class."""
    rng = random.Random(4)

    def make_run(n_rows, fraud_rate, transform):
        labels = [int(rng.random() < fraud_rate) for _ in range(n_rows)]
        return [
            transform(rng.betavariate(1 + 2 * label, 3)) for label in labels
        ], labels

    return {
        "near zero": make_run(9000, 0.3, lambda score: score**40),
        "near one": make_run(3000, 0.1, lambda score: 1 - (1 - score) * 1e-12),
        "few values": make_run(3000, 0.5, lambda score: int(score * 3) / 3),
        "constant": make_run(50, 0.5, lambda score: 0.5),
        "rare": make_run(6000, 0.001, float),
        "no fraud": make_run(20, 0, float),
        "all fraud": make_run(20, 1, float),
        "one row": make_run(1, 1, float),
    }


def test_auc_and_threshold_match_known_values(spark):
    scored_df = as_frame(
        spark,
        {
            "plain": ([0.1, 0.4, 0.35, 0.8], [0, 0, 1, 1]),
            "tied scores": ([0.5, 0.5, 0.5, 0.9, 0.1], [0, 1, 0, 1, 0]),
            "tied f1": ([0.9, 0.7, 0.5, 0.3], [1, 0, 0, 1]),
            "signed zeros": ([0.0, -0.0], [1, 0]),
            "no fraud": ([0.2, 0.1], [0, 0]),
        },
    )
    auc_df = curves.roc_auc(scored_df, ["run"]).select("run", "roc_auc")
    thresholds_df = curves.choose_threshold(scored_df, ["run"])
    assert_same_rows(
        auc_df.join(
            thresholds_df.select("run", "decision_threshold", "tp", "fp"), "run"
        ),
        [
            ("plain", 0.75, 0.35, 2, 1),
            ("tied scores", 5 / 6, 0.5, 2, 2),
            ("tied f1", 0.5, 0.3, 2, 2),
            ("signed zeros", 0.5, 0.0, 1, 1),
            ("no fraud", None, 0.1, 0, 2),
        ],
    )


def test_score_equal_to_threshold_is_flagged(spark):
    scored_df = as_frame(
        spark, {"a": ([0.5, 0.5, 0.4, 0.3], [1, 0, 1, 0]), "b": ([0.1], [0])}
    )
    confusion_df = curves.confusion_at_threshold(scored_df, 0.5, ["run"])
    assert_same_rows(
        confusion_df.select(
            "run", "tp", "fp", "fn", "tn", "fraud_precision", "fraud_recall"
        ),
        [("a", 1, 1, 1, 1, 0.5, 0.5), ("b", 0, 0, 0, 1, 0.0, 0.0)],
    )


def test_exact_and_estimated_auc(spark, hard_runs):
    scored_df = as_frame(spark, hard_runs)
    expected = [
        (run, len(y), sum(y), pairwise_auc(s, y)) for run, (s, y) in hard_runs.items()
    ]
    assert_same_rows(curves.roc_auc(scored_df, ["run"]), expected)
    estimated = sorted(sketches.estimate_auc(scored_df, "run").collect())
    assert list(map(tuple, estimated)) == [
        pytest.approx(r, abs=0.003) for r in sorted(expected)
    ]


def test_exact_and_estimated_best_threshold(spark, hard_runs):
    scored_df = as_frame(spark, hard_runs)
    exact = {
        row.run: row for row in curves.choose_threshold(scored_df, ["run"]).collect()
    }
    estimated = sketches.estimate_best_threshold(scored_df, "run").collect()
    assert sorted(row.run for row in estimated) == sorted(hard_runs)
    for row in estimated:
        scores, labels = hard_runs[row.run]
        candidates = {score for score, label in zip(scores, labels) if label} | {
            min(scores)
        }
        best_threshold = max(
            sorted(candidates),
            key=lambda score: f1_at_threshold(score, scores, labels)[2],
        )
        assert exact[row.run].decision_threshold == best_threshold
        assert row.decision_threshold in scores
        assert (row.tp, row.fp, row.f1) == f1_at_threshold(
            row.decision_threshold, scores, labels
        )
        assert row.f1 >= exact[row.run].f1 - 0.006


def test_threshold_selection_excludes_held_out_fold(spark, hard_runs):
    scores, labels = (values[:90] for values in hard_runs["near zero"])
    scored_df = as_frame(spark, {"a": (scores, labels), "single fold": ([0.5], [1])})
    expected = []
    for fold in range(3):
        other_folds = [
            [v for n, v in enumerate(values) if n % 3 != fold]
            for values in (scores, labels)
        ]
        threshold = max(
            sorted(other_folds[0]),
            key=lambda score: f1_at_threshold(score, *other_folds)[2],
        )
        expected.append(
            (
                "a",
                fold,
                threshold,
                *f1_at_threshold(threshold, scores[fold::3], labels[fold::3]),
            )
        )
    result_df = curves.leave_fold_out_thresholds(
        scored_df.selectExpr("*", "id % 3 AS fold_no"), "run"
    )
    columns = ["run", "fold_no", "decision_threshold", "tp", "fp", "f1"]
    assert_same_rows(result_df.select(columns), expected)
