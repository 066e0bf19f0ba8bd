"""Class-weighted gradient-boosted trees, fitted by MLlib and converted to the registry format."""

import sys
from dataclasses import dataclass, replace

import numpy as np
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.functions.literals import sql_value
from txrisk.models.binning import (
    MAX_BINS,
    bin_starts,
    count_cells,
    on_values,
    smallest_leaf,
)
from txrisk.models.fitting import arranged, require_both_classes
from txrisk.models.trees import TreeEnsemble, make_empty_leaves
from txrisk.schema import FEATURE_COLUMNS, LABEL, SEED
from txrisk.workspace import ScratchTable, checkpointed, scratch_folder

MAX_DEPTH = 30
# Below this size, rows rarely share a histogram cell, so aggregating them saves no time.
MERGE_THRESHOLD_ROWS = 500_000
# With fewer cells per task, launch overhead exceeds the aggregation time.
CELLS_PER_TASK = 300_000
# MLlib does not support missing values, so they are encoded as the lowest finite float.
MISSING_SENTINEL = -sys.float_info.max


@dataclass(frozen=True)
class BoostedSettings:
    """Hyperparameters for boosted trees, which are fitted strictly sequentially.

    The first tree fits the labels, and later trees are scaled by ``learning_rate``. Each tree
    samples ``row_share`` of the rows, and each node ``feature_share`` of the features. A split must
    reduce the variance by ``split_penalty`` and leave ``min_leaf_weight`` rows in each child.
    """

    n_trees: int = 100
    max_depth: int = 3
    learning_rate: float = 0.1
    row_share: float = 1.0
    feature_share: float = 0.8
    min_leaf_weight: int = 5
    split_penalty: float = 0.0
    fraud_weight: float = 1.0
    seed: int = SEED


def to_weighted_vectors(
    labelled: DataFrame, fraud_weight: float, count_sql: str = "1"
) -> DataFrame:
    """Return the ``features`` vector, ``label`` and ``weight`` that MLlib's tree learners expect.

    ``count_sql`` is a SQL expression for the number of original rows each input row represents.
    """
    imputed = _fill_missing(labelled).selectExpr(
        *FEATURE_COLUMNS,
        f"{LABEL} AS label",
        f"if({LABEL} = 1, {sql_value(fraud_weight)}, 1D) * ({count_sql}) AS weight",
    )
    assembler = VectorAssembler(inputCols=list(FEATURE_COLUMNS), outputCol="features")
    return assembler.transform(imputed).select("features", "label", "weight")


def build_classifier(settings: BoostedSettings) -> GBTClassifier:
    """Build an MLlib ``GBTClassifier`` from the settings."""
    return GBTClassifier(
        weightCol="weight",
        maxIter=settings.n_trees,
        maxDepth=settings.max_depth,
        stepSize=settings.learning_rate,
        subsamplingRate=settings.row_share,
        featureSubsetStrategy=str(float(settings.feature_share)),
        minInstancesPerNode=settings.min_leaf_weight,
        minInfoGain=settings.split_penalty,
        maxBins=MAX_BINS,
        seed=settings.seed,
    )


def fit_boosted(labelled: DataFrame, settings: BoostedSettings) -> TreeEnsemble:
    """Train on rows prepared by ``arranged``, with the seven features and a 0/1 label.

    Large inputs are first aggregated into histogram cells, preserving each row's weight. This is
    skipped when row subsampling is enabled, because MLlib would sample whole cells.
    """
    class_counts = require_both_classes(labelled)
    if sum(class_counts.values()) <= MERGE_THRESHOLD_ROWS:
        return _fit_small_dataset(labelled, settings)
    if settings.row_share < 1:
        return _fit(labelled, settings)
    imputed = _fill_missing(labelled)
    bin_edges = bin_starts(imputed, class_counts, settings.fraud_weight, settings.seed)
    with ScratchTable(count_cells(imputed, bin_edges)) as cells:
        return on_values(_fit_cells(cells, settings), bin_edges)


def to_ensemble(spark: SparkSession, model: GBTClassificationModel) -> TreeEnsemble:
    """Convert an MLlib model via its saved nodes. Missing values always take the left branch."""
    with scratch_folder(spark, "mllib_model") as path:
        model.save(path)
        node_data = (
            spark.read.parquet(f"{path}/data")
            .selectExpr(
                "treeID AS tree_no",
                "nodeData.id AS node_no",
                "nodeData.leftChild AS yes_node",
                "nodeData.rightChild AS no_node",
                "nodeData.prediction",
                "nodeData.split.featureIndex AS feature",
                "coalesce(get(nodeData.split.leftCategoriesOrThreshold, 0), 0) AS threshold",
            )
            .toArrow()
            .sort_by([("tree_no", "ascending"), ("node_no", "ascending")])
        )
    tree_no, _, yes, no, prediction, feature, threshold = (
        c.to_numpy() for c in node_data.columns
    )
    nodes = make_empty_leaves(len(node_data))
    is_split = yes >= 0
    # MLlib's margin is half the log-odds, and values equal to the threshold take the left branch.
    nodes["leaf_value"] = np.where(
        is_split, 0, 2 * np.take(model.treeWeights, tree_no) * prediction
    )
    nodes["split_value"][is_split] = np.nextafter(threshold[is_split], np.inf)
    nodes["feature"][is_split] = feature[is_split]
    nodes["yes_node"][is_split] = nodes["missing_node"][is_split] = yes[is_split]
    nodes["no_node"][is_split] = no[is_split]
    return TreeEnsemble(0.0, np.split(nodes, np.flatnonzero(np.diff(tree_no)) + 1))


def _fill_missing(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            c: F.expr(f"coalesce(double({c}), {sql_value(MISSING_SENTINEL)})")
            for c in FEATURE_COLUMNS
        }
    )


def _fit(
    df: DataFrame, settings: BoostedSettings, count_sql: str = "1"
) -> TreeEnsemble:
    model = build_classifier(settings).fit(
        to_weighted_vectors(df, settings.fraud_weight, count_sql)
    )
    return to_ensemble(df.sparkSession, model)


def _fit_small_dataset(df: DataFrame, settings: BoostedSettings) -> TreeEnsemble:
    """Fit on checkpointed vectors to avoid sending their lineage for every tree level.

    On small datasets, launching thousands of tasks dominates the training time.
    """
    with checkpointed(to_weighted_vectors(df, settings.fraud_weight)) as vectors:
        return to_ensemble(df.sparkSession, build_classifier(settings).fit(vectors))


def _fit_cells(cells: DataFrame, settings: BoostedSettings) -> TreeEnsemble:
    """Fit on histogram cells, applying ``min_leaf_weight`` to the original row counts.

    MLlib counts input instances, so each cell is replicated once per row, up to that minimum. If
    this would more than double the input, first fit on unreplicated cells with no minimum. If no
    leaf of that model is too small, the minimum would not have changed any split.
    """
    min_leaf_rows = settings.min_leaf_weight
    n_replicas_sql = f"int(least(n_rows, {min_leaf_rows}))"
    if cells.agg(F.expr(f"avg({n_replicas_sql})")).first()[0] > 2:
        with arranged(cells, "n_rows", rows_per_task=CELLS_PER_TASK) as train_cells:
            model = _fit(train_cells, replace(settings, min_leaf_weight=1), "n_rows")
            if smallest_leaf(train_cells, model) >= min_leaf_rows:
                return model
    replicas = cells.selectExpr("*", f"explode(sequence(1, {n_replicas_sql}))")
    with arranged(replicas, "n_rows", rows_per_task=CELLS_PER_TASK) as train_replicas:
        return _fit(train_replicas, settings, f"n_rows / {n_replicas_sql}")
