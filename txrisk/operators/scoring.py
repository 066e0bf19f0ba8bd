"""Score batch or streaming DataFrames that contain the seven feature columns.

Scoring is a projection with no shuffle. Only the feature columns are sent to Python, as Arrow
batches; the sigmoid and the decision threshold are applied in the JVM.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.models.trees import TreeEnsemble
from txrisk.schema import FEATURE_COLUMNS, PROBABILITY
from txrisk.workspace import broadcast_models

RESPONSE_COLUMNS = (PROBABILITY, "fraud_prediction", "decision_threshold")


class Model(Protocol):
    """The classifier interface required for scoring."""

    @property
    def n_bytes(self) -> int:
        """The model's memory footprint in bytes."""

    def margin(self, features: np.ndarray) -> np.ndarray:
        """Return fraud log-odds for an ``(n_features, n_rows)`` array; NaN marks missing values."""


@dataclass(frozen=True)
class Release:
    """A model and the decision threshold selected during its training run."""

    model: Model
    threshold: float


def probability_column(spark: SparkSession, model: Model) -> Column:
    """Build a fraud probability column. The model is broadcast once, even if the column is reused."""
    return _sigmoid(
        model_udf_column(
            spark, [model], lambda models, features: models[0].margin(features)
        )
    )


def with_probability(df: DataFrame, model: Model) -> DataFrame:
    """Add the ``fraud_probability`` predicted by a model."""
    return df.withColumn(PROBABILITY, probability_column(df.sparkSession, model))


def with_decision(scored_df: DataFrame, threshold: float | Column | None) -> DataFrame:
    """Add ``fraud_prediction`` (1 at or above the threshold) and ``decision_threshold``."""
    threshold_col = F.lit(threshold).cast("double")
    prediction = (F.col(PROBABILITY) >= threshold_col).cast("int")
    return scored_df.withColumns(
        {"fraud_prediction": prediction, "decision_threshold": threshold_col}
    )


def with_response(df: DataFrame, release: Release) -> DataFrame:
    """Add the response columns: probability, prediction and decision threshold."""
    return with_decision(with_probability(df, release.model), release.threshold)


def with_probabilities(df: DataFrame, models: Sequence[Model]) -> DataFrame:
    """Add ``probabilities``, an array with one entry per model."""
    margins = model_udf_column(
        df.sparkSession,
        models,
        lambda ms, features: [m.margin(features) for m in ms],
        len(models),
    )
    return _with_sigmoid_probabilities(df, margins, len(models))


def with_staged_probabilities(
    df: DataFrame, model: TreeEnsemble, tree_counts: Sequence[int]
) -> DataFrame:
    """Add ``probabilities`` using the first n trees for each n in ``tree_counts`` (ascending)."""
    margins = model_udf_column(
        df.sparkSession,
        [model],
        lambda models, features: models[0].staged_margins(features, tree_counts),
        len(tree_counts),
    )
    return _with_sigmoid_probabilities(df, margins, len(tree_counts))


def with_swapped_probabilities(
    df: DataFrame, model: Model, struct_col: str
) -> DataFrame:
    """Add ``probabilities``: the base score, then one per feature replaced from ``struct_col``."""

    def compute_margins(models, features, *replacements):
        result = [models[0].margin(features)]
        for feature_idx, replacement in enumerate(replacements):
            perturbed = features.copy()
            perturbed[feature_idx] = replacement
            result.append(models[0].margin(perturbed))
        return result

    extra_cols = [f"{struct_col}.{c}" for c in FEATURE_COLUMNS]
    n_outputs = len(FEATURE_COLUMNS) + 1
    margins = model_udf_column(
        df.sparkSession, [model], compute_margins, n_outputs, extra_cols
    )
    return _with_sigmoid_probabilities(df, margins, n_outputs)


def explode_probabilities(scored_df: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode ``probabilities`` into ``model_no`` and ``fraud_probability``."""
    return scored_df.select(
        *keep_cols, F.posexplode_outer("probabilities").alias("model_no", PROBABILITY)
    )


def with_selected_model_probability(
    df: DataFrame, models: Sequence[Model], index_col: str
) -> DataFrame:
    """Score each row with the model indexed by ``index_col``; a null index yields a null score."""

    def compute_margins(candidates, features, model_indices):
        result = np.zeros(len(model_indices))
        for model_idx in np.unique(model_indices[model_indices >= 0]):
            mask = model_indices == model_idx
            result[mask] = candidates[int(model_idx)].margin(
                np.compress(mask, features, axis=1)
            )
        return result

    # Sort by model index so each Arrow batch uses few models and each call scores many rows.
    sorted_df = df.sortWithinPartitions(index_col)
    margin = model_udf_column(
        df.sparkSession, models, compute_margins, extra=[index_col]
    )
    return sorted_df.withColumn(
        PROBABILITY, F.when(F.col(index_col).isNotNull(), _sigmoid(margin))
    )


def model_udf_column(
    spark: SparkSession,
    models: Sequence[Model],
    margin_fn: Callable,
    n_outputs: int | None = None,
    extra: Sequence[str] = (),
) -> Column:
    """Apply ``margin_fn(models, features, *extra)`` as an Arrow UDF.

    The column holds one margin per row, or an array of ``n_outputs`` margins if specified.
    """
    models_broadcast = broadcast_models(
        spark, list(models), sum(model.n_bytes for model in models)
    )
    n_features = len(FEATURE_COLUMNS)

    @F.arrow_udf("double" if n_outputs is None else "array<double>")
    def model_margin(*columns: pa.Array) -> pa.Array:
        arrays = [column.to_numpy(zero_copy_only=False) for column in columns]
        margins = margin_fn(
            models_broadcast.value, np.stack(arrays[:n_features]), *arrays[n_features:]
        )
        if n_outputs is None:
            return pa.array(margins)
        offsets = np.arange(len(arrays[0]) + 1, dtype=np.int32) * n_outputs
        return pa.ListArray.from_arrays(offsets, np.ravel(margins, order="F"))

    return model_margin(
        *(F.expr(f"double({column})") for column in (*FEATURE_COLUMNS, *extra))
    )


def _sigmoid(margin: Column) -> Column:
    return 1 / (1 + F.exp(-margin))


def _with_sigmoid_probabilities(
    df: DataFrame, margins: Column, n_outputs: int
) -> DataFrame:
    sigmoid_sql = ", ".join(
        f"1 / (1 + exp(-probabilities[{i}]))" for i in range(n_outputs)
    )
    probabilities = F.expr(f"CAST(array({sigmoid_sql}) AS array<double>)")
    return df.withColumn("probabilities", margins).withColumn(
        "probabilities", probabilities
    )
