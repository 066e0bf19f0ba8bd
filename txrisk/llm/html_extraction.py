"""Extract the main text of web pages by classifying DOM nodes with gradient-boosted trees.

The model predicts each node's log-odds of containing article text. Decoding then selects the
highest-scoring set of nodes that includes all of their ancestors, so an isolated paragraph in a
sidebar is dropped with the sidebar, and a container is kept if its paragraphs are.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.llm.arrays import split_batches_by_bytes, list_array
from txrisk.llm.dom import BlockTrees, Role
from txrisk.llm.examples import sample_by_hash
from txrisk.llm.layouts import ARTICLE_LETTER, LayoutGenerator
from txrisk.llm.text import text_or_empty
from txrisk.models.mllib import to_ensemble
from txrisk.models.trees import TreeEnsemble
from txrisk.workspace import ScratchTable, broadcast_models, ship_package

MAX_BATCH_BYTES = 2**21
FIT_TASKS = 4
EXAMPLE_SCHEMA = "features array<double>, label int"


@dataclass(frozen=True)
class ExtractorSettings:
    """Model hyperparameters and training data limits.

    Training uses ``n_layouts`` synthetic layouts and up to ``max_pages`` corpus pages that have
    article markup and are at most ``max_page_bytes`` long. Extraction has no page size limit.
    """

    n_layouts: int = 1500
    max_pages: int = 100
    max_page_bytes: int = 2**18
    n_trees: int = 25
    max_depth: int = 6
    learning_rate: float = 0.3
    seed: int = 0


@dataclass(frozen=True, eq=False)
class Extractor:
    """A main text extractor using gradient-boosted trees over ``BlockTrees`` features."""

    model: TreeEnsemble

    def extract(self, pages: DataFrame) -> DataFrame:
        """Extract the article from each row's full ``html`` into ``text``, one block per line.

        Character references are decoded and whitespace is collapsed to single spaces. A page that
        is null, empty or has no article yields an empty string. Malformed markup is parsed on a
        best-effort basis, with no length or depth limit. Identical pages yield identical text,
        other columns pass through, and empty input returns no rows.
        """
        broadcast_extractor = broadcast_models(
            pages.sparkSession, [self], self.model.n_bytes
        )

        @F.arrow_udf("string")
        def extract_main_text(html: pa.Array) -> pa.Array:
            batches = split_batches_by_bytes(
                [pa.record_batch({"html": html})], "html", MAX_BATCH_BYTES
            )
            extracted = (
                broadcast_extractor.value[0].main_texts(batch["html"].to_pylist())
                for batch in batches
            )
            return pa.array(
                [text for texts in extracted for text in texts], pa.string()
            )

        return pages.withColumn("text", extract_main_text(text_or_empty("html")))

    def main_texts(self, pages: list[str]) -> list[str]:
        """Return the article text of each page."""
        trees = BlockTrees(pages)
        keep_mask = decode(trees, self.model.margin(trees.features())) & (
            trees.role == Role.TEXT
        )
        blocks_by_page = [[] for _ in pages]
        for node, page in zip(
            np.flatnonzero(keep_mask).tolist(), trees.page[keep_mask].tolist()
        ):
            blocks_by_page[page].append(trees.texts[node])
        return ["\n".join(blocks) for blocks in blocks_by_page]


def decode(trees: BlockTrees, margins: np.ndarray) -> np.ndarray:
    """Return the node mask that maximizes total margin while keeping every kept node's parent."""
    gains = margins.copy()
    for level in reversed(trees.levels):
        np.add.at(gains, trees.parent[level], np.maximum(gains[level], 0))
    keep_mask = gains > 0
    for level in trees.levels:
        keep_mask[level] &= keep_mask[trees.parent[level]]
    return keep_mask


def fit_extractor(
    pages: DataFrame, settings: ExtractorSettings = ExtractorSettings()
) -> Extractor:
    """Train an MLlib gradient-boosted tree classifier without manual labels.

    Pages with an ``article`` or ``main`` element are weakly labelled from their markup. Synthetic
    layouts cover sites that mark their sections by class name or not at all, and are sufficient on
    their own if ``pages`` is empty.
    """
    spark = pages.sparkSession
    ship_package(spark)

    def build_markup_examples(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "html", MAX_BATCH_BYTES):
            yield _build_examples(
                BlockTrees(batch["html"].to_pylist()), _labels_from_markup
            )

    def build_synthetic_examples(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            layouts = (
                LayoutGenerator(settings.seed + layout_id)
                for layout_id in batch["id"].to_pylist()
            )
            yield _build_examples(
                BlockTrees(layout.html() for layout in layouts),
                _labels_from_synthetic_layout,
            )

    eligible_pages = (
        pages.select("html")
        .filter(F.octet_length("html") <= settings.max_page_bytes)
        .filter(F.col("html").contains("<article") | F.col("html").contains("<main"))
    )
    sample = sample_by_hash(eligible_pages, "html", settings.max_pages, pages.count())
    layout_ids = spark.range(settings.n_layouts, numPartitions=FIT_TASKS)
    synthetic = layout_ids.mapInArrow(build_synthetic_examples, EXAMPLE_SCHEMA)
    classifier = GBTClassifier(
        maxIter=settings.n_trees,
        maxDepth=settings.max_depth,
        stepSize=settings.learning_rate,
        minInstancesPerNode=5,
        seed=settings.seed,
    )
    with ScratchTable(
        synthetic.union(sample.mapInArrow(build_markup_examples, EXAMPLE_SCHEMA))
    ) as examples:
        # MLlib samples split points per partition, so fix partitioning and order for reproducibility.
        partitioned = examples.repartition(FIT_TASKS, "features").sortWithinPartitions(
            *examples.columns
        )
        training_data = partitioned.withColumn("features", array_to_vector("features"))
        model = classifier.fit(training_data.coalesce(FIT_TASKS))
    return Extractor(to_ensemble(spark, model))


def _build_examples(
    trees: BlockTrees, label_fn: Callable[[BlockTrees], np.ndarray]
) -> pa.RecordBatch:
    """Build one training example per node, labelled by whether its subtree has article text."""
    has_article_text = (
        trees.subtree_sums(label_fn(trees) & (trees.role == Role.TEXT)) > 0
    )
    features = trees.features().T
    offsets = features.shape[1] * np.arange(len(features) + 1)
    return pa.record_batch(
        {
            "features": list_array(features.ravel(), offsets),
            "label": has_article_text.astype(np.int32),
        }
    )


def _labels_from_markup(trees: BlockTrees) -> np.ndarray:
    is_article = trees.role == Role.ARTICLE
    return is_article[trees.nearest(is_article)] & ~trees.in_boilerplate()


def _labels_from_synthetic_layout(trees: BlockTrees) -> np.ndarray:
    return np.array([text.startswith(ARTICLE_LETTER) for text in trees.texts], bool)
