"""Exact Shapley values for the seven features, using one typical payment as the baseline."""

from collections.abc import Mapping
from math import comb

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.models.trees import LEAF, TreeEnsemble
from txrisk.operators.scoring import Model, model_udf_column
from txrisk.schema import FEATURE_COLUMNS, FEATURES

EFFECT_EPSILON = 1e-12
COMPARISON_DECIMALS = 9
ROWS_PER_BATCH = 5000
# Boolean membership matrix of shape (n_features, n_coalitions).
COALITION_MASKS = (
    np.arange(2 ** len(FEATURES)) >> np.arange(len(FEATURES))[:, None]
) % 2 == 1


def explain(
    df: DataFrame, model: Model, baseline: Mapping[str, float], *keep_cols: str
) -> DataFrame:
    """Return ``margin``, ``typical_margin``, each feature's Shapley value and ``main_reason``.

    Features absent from ``baseline`` get a missing baseline value. The main reason is the feature
    with the largest positive effect, with ties broken by name. This projection needs no shuffle.
    """
    baseline_values = np.array(
        [baseline.get(feature) for feature in FEATURES], np.float64
    )

    def explain_batch(models: list[Model], values: np.ndarray) -> np.ndarray:
        chunks = np.split(
            values, range(ROWS_PER_BATCH, values.shape[1], ROWS_PER_BATCH), axis=1
        )
        return np.hstack(
            [margins_and_effects(models[0], chunk, baseline_values) for chunk in chunks]
        )

    output_cols = [
        "margin",
        "typical_margin",
        *(f"{column}_effect" for column in FEATURE_COLUMNS),
    ]
    explanation = model_udf_column(
        df.sparkSession, [model], explain_batch, len(output_cols)
    )
    reasons_sql = ", ".join(
        f"if({effect} > 0, struct(-round({effect}, {COMPARISON_DECIMALS}) AS rank, "
        f"'{feature}' AS feature), NULL)"
        for feature, effect in zip(FEATURES, output_cols[2:])
    )
    return (
        df.select(*keep_cols, explanation.alias("found"))
        .select(
            *keep_cols,
            *(F.col("found")[i].alias(name) for i, name in enumerate(output_cols)),
        )
        .selectExpr("*", f"least({reasons_sql}).feature AS main_reason")
    )


def margins_and_effects(
    model: Model, values: np.ndarray, baseline: np.ndarray
) -> np.ndarray:
    """Score every coalition and return each row's margin, baseline margin and Shapley values."""
    n_features, n_coalitions = COALITION_MASKS.shape
    margins = _coalition_margins(model, values, baseline).reshape(
        n_coalitions, values.shape[1]
    )
    effects = np.zeros(values.shape)
    for feature, coalition in np.argwhere(~COALITION_MASKS).tolist():
        shapley_weight = 1 / (n_features * comb(n_features - 1, coalition.bit_count()))
        effects[feature] += shapley_weight * (
            margins[coalition | 1 << feature] - margins[coalition]
        )
    effects[np.abs(effects) < EFFECT_EPSILON] = 0.0
    return np.vstack([margins[-1], margins[0], effects])


def _coalition_margins(
    model: Model, values: np.ndarray, baseline: np.ndarray
) -> np.ndarray:
    """Score every combination of actual and baseline values, ordered by coalition, then by row.

    For trees, each feature gets its own axis holding these two values. NumPy broadcasting then
    limits the work at a node to the few features that its subtree splits on.
    """
    if not isinstance(model, TreeEnsemble):
        inputs = np.where(
            COALITION_MASKS[:, :, None], values[:, None, :], baseline[:, None, None]
        )
        return model.margin(inputs.reshape(len(values), -1))
    feature_grids = [
        np.stack(np.broadcast_arrays(baseline[feature], actual)).reshape(
            2, *[1] * feature, len(actual)
        )
        for feature, actual in enumerate(values)
    ]
    nan_masks = [np.isnan(grid) for grid in feature_grids]
    margins = np.full((*[2] * len(values), values.shape[1]), float(model.base_margin))
    for tree in model.trees:
        margins += tree["leaf_value"].take(
            _coalition_leaves(tree, feature_grids, nan_masks)
        )
    return margins


def _coalition_leaves(
    tree: np.ndarray, feature_grids: list[np.ndarray], nan_masks: list[np.ndarray]
) -> np.ndarray:
    """Return the leaf index for each coalition and row, evaluating the tree bottom-up."""
    leaves = list(np.arange(len(tree), dtype=np.min_scalar_type(len(tree)))[:, None])
    splits = [
        (i, *node[:-1]) for i, node in enumerate(tree.tolist()) if node[0] != LEAF
    ][::-1]
    last_parent = {
        child: node_no for node_no, _, _, *children in splits for child in children
    }
    for node_no, feature, threshold, yes, no, missing in splits:
        # Unsigned wraparound cancels out, and this arithmetic is much faster than ``np.where``.
        leaf = leaves[no] + (leaves[yes] - leaves[no]) * (
            feature_grids[feature] < threshold
        )
        leaves[node_no] = (
            leaf
            if missing == no
            else leaf + (leaves[missing] - leaves[no]) * nan_masks[feature]
        )
        for child in (yes, no, missing):
            if last_parent[child] == node_no:
                leaves[child] = None
    return leaves[0]
