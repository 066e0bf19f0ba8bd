"""A toxicity classifier on character n-grams scaled by naive Bayes log-count ratios.

Based on Wang and Manning, "Baselines and Bigrams" (2012). Spark computes each n-gram's document
frequency per class, and MLlib fits a logistic regression on binary features scaled by the ratios.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from txrisk.llm.arrays import hashes_to_buckets, code_points, ngram_hashes, sigmoid
from txrisk.llm.examples import sample_labelled_documents
from txrisk.llm.text import text_or_empty
from txrisk.workspace import ScratchTable, broadcast_models, ship_package

TEXT_BYTES_PER_TASK = 2**24


@dataclass(frozen=True)
class ToxicitySettings:
    """Settings for feature extraction, model fitting and the size limits of the training sample.

    An n-gram is used only if the G statistic of its class counts reaches ``min_evidence``. A long
    text has thousands of n-grams, whose noisy ratios would otherwise outweigh the few toxic ones.
    """

    char_ngrams: tuple[int, int] = (3, 6)
    bucket_bits: int = 22
    smoothing: float = 1.0
    min_evidence: float = 15.0
    penalty: float = 1e-3
    max_iterations: int = 30
    max_examples: int = 50_000
    max_bytes: int = 2**27

    def features(self, text: str) -> np.ndarray:
        """Return the hash bucket of every n-gram in the lowercased text, including duplicates."""
        hashes = ngram_hashes(code_points(f" {text.lower()} "), *self.char_ngrams)
        return hashes_to_buckets(hashes, self.bucket_bits)


@dataclass(frozen=True, eq=False)
class ToxicityClassifier:
    """A linear model whose ``weights`` are per-bucket log-count ratios times fitted coefficients."""

    settings: ToxicitySettings
    weights: np.ndarray
    intercept: float

    def score(self, documents: DataFrame) -> DataFrame:
        """Set ``score`` to the probability of label 1 for each row's full ``text``.

        Null and empty texts are scored on the intercept alone, and identical texts get identical
        scores. Other columns are preserved, and empty input returns no rows.
        """
        models_bc = broadcast_models(
            documents.sparkSession, [self], self.weights.nbytes
        )

        @F.arrow_udf("double")
        def score_udf(texts: pa.Array) -> pa.Array:
            return pa.array(
                sigmoid(np.array([models_bc.value[0].margin(t.as_py()) for t in texts]))
            )

        return documents.withColumn("score", score_udf(text_or_empty()))

    def margin(self, text: str) -> float:
        """Return the log-odds of label 1."""
        buckets = _active_buckets(self.settings.features(text), self.weights)
        return self.intercept + self.weights[buckets].sum(dtype=np.float64)


def fit_toxicity_classifier(
    documents: DataFrame,
    labels: DataFrame,
    settings: ToxicitySettings = ToxicitySettings(),
) -> ToxicityClassifier:
    """Train on the output of ``sample_labelled_documents``.

    If no n-gram discriminates between the classes (e.g. with one class or no examples), every
    text is scored with the smoothed prior of label 1.
    """
    ship_package(documents.sparkSession)
    examples = sample_labelled_documents(
        documents, labels, settings.max_examples, settings.max_bytes
    )
    n_clean, n_toxic, n_bytes = examples.selectExpr(
        "count_if(label = 0)",
        "count_if(label = 1)",
        "coalesce(sum(octet_length(text)), 0)",
    ).first()
    examples = examples.coalesce(n_bytes // TEXT_BYTES_PER_TASK + 1)
    ratios = log_count_ratios(examples, settings)
    if not ratios.any():
        return ToxicityClassifier(
            settings, ratios, float(np.log((n_toxic + 1) / (n_clean + 1)))
        )
    vectors = _scaled_vectors(examples, ratios, settings).persist()
    try:
        # Standardization would undo the log-count ratio scaling.
        model = LogisticRegression(
            regParam=settings.penalty,
            maxIter=settings.max_iterations,
            standardization=False,
        ).fit(vectors)
    finally:
        vectors.unpersist()
    weights = ratios.copy()
    weights[ratios != 0] *= model.coefficients.toArray()
    return ToxicityClassifier(settings, weights, model.intercept)


def log_count_ratios(examples: DataFrame, settings: ToxicitySettings) -> np.ndarray:
    """Return each bucket's log relative frequency ratio (label 1 over 0), or 0 if insignificant."""
    n_buckets = 2**settings.bucket_bits

    def count_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, n_buckets), np.int32)
        for batch in batches:
            for text, label in zip(batch["text"], batch["label"].to_pylist()):
                # NumPy increments a repeated index only once, so this is a document frequency.
                counts[label][settings.features(text.as_py())] += 1
        seen = np.flatnonzero(counts.any(axis=0))
        yield pa.record_batch(
            {"bucket": seen, "clean": counts[0, seen], "toxic": counts[1, seen]}
        )

    partial_counts = examples.mapInArrow(
        count_buckets, "bucket bigint, clean int, toxic int"
    )
    sum_exprs = [
        F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in ("clean", "toxic")
    ]
    ratios = np.zeros(n_buckets, np.float32)
    with ScratchTable(partial_counts.groupBy("bucket").agg(*sum_exprs)) as totals:
        n_clean, n_toxic = totals.agg(*sum_exprs).first()
        if n_clean and n_toxic:
            significant = _significant_ratios(
                totals, n_toxic / (n_clean + n_toxic), settings
            ).toArrow()
            ratios[significant["bucket"].to_numpy()] = significant["ratio"].to_numpy()
    return ratios


def _significant_ratios(
    totals: DataFrame, toxic_fraction: float, settings: ToxicitySettings
) -> DataFrame:
    """Return the ``ratio`` of the few buckets whose class counts are significant by a G-test."""
    fractions = {"clean": 1 - toxic_fraction, "toxic": toxic_fraction}
    scaled = {name: F.col(name) / fraction for name, fraction in fractions.items()}
    n_docs = F.col("clean") + F.col("toxic")
    g_stat = 2 * sum(
        F.zeroifnull(F.col(name) * F.log(scaled[name] / n_docs)) for name in fractions
    )
    clean, toxic = (count + 2 * settings.smoothing for count in scaled.values())
    significant = totals.where(g_stat >= settings.min_evidence)
    return significant.select("bucket", F.log(toxic / clean).alias("ratio"))


def _active_buckets(buckets: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return np.unique(buckets[weights.take(buckets) != 0])


def _scaled_vectors(
    examples: DataFrame, ratios: np.ndarray, settings: ToxicitySettings
) -> DataFrame:
    """Build a sparse vector per example, with one dimension per bucket with a nonzero ratio."""
    ratios_bc = broadcast_models(examples.sparkSession, ratios, ratios.nbytes)

    def vectorize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab = np.flatnonzero(ratios_bc.value)

        def to_vector(text: str) -> tuple:
            buckets = _active_buckets(settings.features(text), ratios_bc.value)
            indices = np.searchsorted(vocab, buckets)
            return VectorUDT().serialize(
                SparseVector(len(vocab), indices, ratios_bc.value[buckets])
            )

        for batch in batches:
            vectors = [to_vector(text.as_py()) for text in batch["text"]]
            features = pa.array(vectors, to_arrow_type(VectorUDT()))
            yield pa.record_batch({"label": batch["label"], "features": features})

    schema = StructType().add("label", "integer").add("features", VectorUDT())
    return examples.mapInArrow(vectorize, schema)
