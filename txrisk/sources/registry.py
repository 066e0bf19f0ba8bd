"""Tree model registry, backed by the ``model_versions`` table with thresholds in ``run_params``.

A version's threshold is always the one logged by the run that trained it.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.functions.parsing import parse_decimal
from txrisk.models.trees import TreeEnsemble
from txrisk.operators.scoring import Release
from txrisk.sources import files
from txrisk.sources.tables import read_table, table_path
from txrisk.sources.tracking import THRESHOLD_PARAM, append_rows, new_id, now

MODEL_NAME = "fraud_trees"
# Stage of a version that has not been promoted or archived. The latest such version is served.
UNSTAGED = "None"

MAX_LOADED_NODES = 10_000_000


@dataclass(frozen=True)
class ModelVersion:
    """A loaded model version. ``threshold`` is None if it was not requested or not logged."""

    model_id: int
    model_name: str
    version_no: int
    run_id: int
    created_at: datetime
    model: TreeEnsemble
    threshold: float | None = None


def is_unstaged() -> Column:
    """Return a predicate matching unstaged versions, which are the candidates for serving."""
    return F.col("model_stage") == UNSTAGED


def logged_thresholds(run_params: DataFrame) -> DataFrame:
    """Return the ``decision_threshold`` of each run that logged one; null if not a finite number."""
    threshold_params = run_params.filter(F.col("param_name") == THRESHOLD_PARAM)
    return threshold_params.groupBy("run_id").agg(
        F.expr(f"max({parse_decimal('trim(param_value)')}) AS {THRESHOLD_PARAM}")
    )


def load_versions(versions: DataFrame) -> list[ModelVersion]:
    """Load registry rows as models, highest version first, after checking their total size."""
    n_versions, n_nodes = versions.selectExpr(
        "count(*)", "sum(size(tree_nodes))"
    ).first()
    if n_versions + (n_nodes or 0) > MAX_LOADED_NODES:
        raise ValueError(
            f"{n_versions} versions with {n_nodes} nodes are too many to load at once"
        )
    return _load(versions)


def iter_version_batches(
    versions: DataFrame, run_params: DataFrame
) -> Iterator[list[ModelVersion]]:
    """Yield model versions with their thresholds, in batches bounded by ``MAX_LOADED_NODES``.

    Always yields at least one batch, which is empty for an empty registry.
    """
    batches = [[]]
    remaining_capacity = MAX_LOADED_NODES
    for model_id, size in sorted(
        versions.selectExpr("model_id", "size(tree_nodes) + 1").collect()
    ):
        if size > remaining_capacity and batches[-1]:
            batches.append([])
            remaining_capacity = MAX_LOADED_NODES
        batches[-1].append(model_id)
        remaining_capacity -= size
    for model_ids in batches:
        loaded = load_versions(versions.filter(F.col("model_id").isin(model_ids)))
        yield with_thresholds(loaded, run_params)


def latest_versions(versions: DataFrame, name: str, count: int) -> list[ModelVersion]:
    """Load up to ``count`` of a model's latest unstaged versions, highest version first."""
    candidates = versions.filter(is_unstaged() & (F.col("model_name") == name))
    size_error = F.raise_error(F.lit(f"a version of {name} has too many nodes to load"))
    within_limit = F.size("tree_nodes") <= MAX_LOADED_NODES // count
    validated_nodes = F.when(within_limit, F.col("tree_nodes")).otherwise(size_error)
    latest = candidates.orderBy(F.desc("version_no"), F.desc("model_id")).limit(count)
    return _load(latest.withColumn("tree_nodes", validated_nodes))


def with_thresholds(
    versions: Sequence[ModelVersion], run_params: DataFrame
) -> list[ModelVersion]:
    """Attach each version's threshold. The run filter is pushed down to the ``run_params`` scan."""
    matched_params = run_params.filter(
        F.col("run_id").isin([version.run_id for version in versions])
    )
    thresholds = dict(logged_thresholds(matched_params).collect())
    return [
        replace(version, threshold=thresholds.get(version.run_id))
        for version in versions
    ]


def current_version(
    spark: SparkSession, folder: str, name: str = MODEL_NAME
) -> ModelVersion:
    """Load the serving (highest unstaged) version. Raise ``LookupError`` if there is none."""
    latest = latest_versions(read_table(spark, folder, "model_versions"), name, 1)
    if not latest:
        raise LookupError(f"the registry has no unstaged version of {name}")
    return latest[0]


def current_release(
    spark: SparkSession, folder: str, name: str = MODEL_NAME
) -> Release:
    """Load the serving model and its threshold. Raise ``LookupError`` if either is missing."""
    run_params = read_table(spark, folder, "run_params")
    (version,) = with_thresholds([current_version(spark, folder, name)], run_params)
    if version.threshold is None:
        raise LookupError(
            f"run {version.run_id} of {name} logged no usable {THRESHOLD_PARAM}"
        )
    return Release(version.model, version.threshold)


def saved_models_path(folder: str) -> str:
    """Return the path in a tracking folder where models are saved by run id."""
    return f"{folder}/models"


def highest_version(
    spark: SparkSession, folder: str, name: str = MODEL_NAME, run_id: int | None = None
) -> int:
    """Return a model's highest version in any stage, optionally for one run, or 0 if it has none."""
    if not files.exists(spark, table_path(folder, "model_versions")):
        return 0
    versions = read_table(spark, folder, "model_versions").filter(
        F.col("model_name") == name
    )
    if run_id is not None:
        versions = versions.filter(F.col("run_id") == run_id)
    return versions.agg(F.max("version_no")).first()[0] or 0


def register_model(
    spark: SparkSession,
    folder: str,
    model: TreeEnsemble,
    run_id: int,
    name: str = MODEL_NAME,
    above: int = 0,
) -> int:
    """Register a run's model as the next unstaged version of ``name`` and return its number.

    An already registered run keeps its version. New version numbers are greater than ``above``,
    which allows numbering to continue from an external registry.
    """
    if existing_version := highest_version(spark, folder, name, run_id):
        return existing_version
    version_no = max(highest_version(spark, folder, name), above) + 1
    nodes = list(model.nodes())
    row = (
        new_id(),
        name,
        version_no,
        UNSTAGED,
        run_id,
        now(),
        model.base_margin,
        nodes,
    )
    append_rows(spark, folder, "model_versions", [row])
    return version_no


def _load(versions: DataFrame) -> list[ModelVersion]:
    table = versions.drop("model_stage").toArrow()
    loaded = []
    for row, nodes in zip(
        table.drop_columns("tree_nodes").to_pylist(), table["tree_nodes"]
    ):
        model = TreeEnsemble.from_arrow(row.pop("base_margin"), nodes.values)
        loaded.append(ModelVersion(**row, model=model))
    return sorted(
        loaded, key=lambda version: (version.version_no, version.model_id), reverse=True
    )
