"""Check tree Shapley values against brute-force scoring of every feature coalition."""

from types import SimpleNamespace

import numpy as np
import pytest

from tests.support import stop
from txrisk.models.explanation import margins_and_effects
from txrisk.models.trees import TreeEnsemble, make_empty_leaves


def random_trees(rng, n_trees=6, n_splits=40):
    """Build deep trees that reuse features and route missing values to any of three children."""
    trees = [make_empty_leaves(3 * n_splits + 1) for _ in range(n_trees)]
    for tree in trees:
        splits = tree[:n_splits]
        first_child = 3 * np.arange(n_splits) + 1
        splits["feature"] = rng.integers(0, 7, n_splits)
        splits["split_value"] = rng.integers(0, 4, n_splits)
        splits["yes_node"], splits["no_node"] = first_child, first_child + 1
        splits["missing_node"] = first_child + rng.integers(0, 3, n_splits)
        tree["leaf_value"][n_splits:] = rng.normal(size=len(tree) - n_splits)
    return TreeEnsemble(-1.5, [*trees, make_empty_leaves(1)])


@pytest.mark.parametrize("n_rows", [0, 1, 1500])
def test_tree_shapley_values_are_exact_without_scoring_every_coalition(
    monkeypatch, n_rows
):
    rng = np.random.default_rng(n_rows)
    model = random_trees(rng)
    values = rng.choice([np.nan, 0, 1, 2, 3], (7, n_rows))
    reference_row = np.array([1, 2, np.nan, 0, 3, 1.5, 2])
    expected = margins_and_effects(
        SimpleNamespace(margin=model.margin), values, reference_row
    )
    monkeypatch.setattr(TreeEnsemble, "margin", stop)
    np.testing.assert_array_equal(
        margins_and_effects(model, values, reference_row), expected
    )
