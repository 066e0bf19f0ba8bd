"""A quality classifier on averaged subword embeddings (Joulin et al., "Bag of Tricks", 2017).

Word and character n-grams are hashed to learned embeddings. A document is represented by its mean
embedding, and a softmax layer maps that mean to class probabilities.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.llm.arrays import hashes_to_buckets, code_points, ngram_hashes, word_hashes
from txrisk.llm.examples import sample_labelled_documents
from txrisk.llm.text import text_or_empty
from txrisk.workspace import broadcast_models

N_CLASSES = 2
REPEAT_HASH = 0


@dataclass(frozen=True)
class SubwordSettings:
    """Settings for feature extraction, SGD and the size limits of the training sample."""

    word_ngrams: tuple[int, int] = (1, 3)
    char_ngrams: tuple[int, int] = (2, 4)
    bucket_bits: int = 18
    dimensions: int = 8
    epochs: int = 3
    min_updates: int = 8_000
    learning_rate: float = 0.2
    max_examples: int = 10_000
    max_bytes: int = 2**24
    seed: int = 0

    def features(self, text: str) -> np.ndarray:
        """Return the hash bucket of every n-gram. Boundary markers ensure there is at least one.

        Repeat occurrences of the highest-order word n-grams all map to one shared bucket,
        because a mean embedding could not otherwise capture repetition.
        """
        words = word_hashes(text)
        word_ngrams = ngram_hashes(words, *self.word_ngrams)
        longest = word_ngrams[
            len(word_ngrams) - max(len(words) - self.word_ngrams[1] + 1, 0) :
        ]
        longest.sort()
        longest[1:][longest[1:] == longest[:-1]] = REPEAT_HASH
        char_ngrams = ngram_hashes(code_points(f"<{text}>"), *self.char_ngrams)
        return hashes_to_buckets(
            np.concatenate([word_ngrams, char_ngrams]), self.bucket_bits
        )


@dataclass(frozen=True, eq=False)
class SubwordClassifier:
    """A model with one embedding per hash bucket and a softmax layer over the mean embedding."""

    settings: SubwordSettings
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def score(self, documents: DataFrame) -> DataFrame:
        """Set ``score`` to the probability of label 1 for each row's full ``text``.

        Null text is scored as an empty string, and identical texts get identical scores. Other
        columns are preserved, and empty input returns no rows.
        """
        # Mean pooling and the output layer are both linear, so tasks only need per-bucket logits.
        logits = (self.embeddings @ self.output).T.copy()
        logits_bc = broadcast_models(documents.sparkSession, logits, logits.nbytes)
        settings, bias = self.settings, self.bias

        def predict_probability(text: str) -> float:
            ngram_logits = logits_bc.value.take(settings.features(text), axis=1)
            return _softmax(ngram_logits.mean(axis=1, dtype=np.float64) + bias)[1]

        @F.arrow_udf("double")
        def score_udf(texts: pa.Array) -> pa.Array:
            return pa.array(
                [predict_probability(text.as_py()) for text in texts], pa.float64()
            )

        return documents.withColumn("score", score_udf(text_or_empty()))


def fit_subword_classifier(
    documents: DataFrame,
    labels: DataFrame,
    settings: SubwordSettings = SubwordSettings(),
) -> SubwordClassifier:
    """Train with stochastic gradient descent on the output of ``sample_labelled_documents``.

    With no examples, every score is 0.5. With a single class, scores are biased towards it.
    """
    sample = sample_labelled_documents(
        documents, labels, settings.max_examples, settings.max_bytes
    )
    examples = [
        (*_bag_of_subwords(row.text, settings), row.label)
        for row in sorted(sample.collect())
    ]
    rng = np.random.default_rng(settings.seed)
    # Zero-initialize the embeddings so that n-grams unseen in training add no signal.
    embeddings = np.zeros((2**settings.bucket_bits, settings.dimensions), np.float32)
    output = rng.standard_normal((settings.dimensions, N_CLASSES), np.float32)
    output /= np.linalg.norm(output, axis=0)
    bias = np.zeros(N_CLASSES, np.float32)
    n_updates = (
        max(settings.epochs * len(examples), settings.min_updates) if examples else 0
    )
    for step, index in enumerate(rng.permutation(n_updates)):
        buckets, freqs, label = examples[index % len(examples)]
        vectors = embeddings.take(buckets, axis=0)
        mean = freqs @ vectors
        error = _softmax(mean @ output + bias)
        error[label] -= 1
        error *= settings.learning_rate * (1 - step / n_updates)
        # Scale the update so that the mean embedding moves equally for long and short texts.
        embeddings[buckets] = (
            vectors - np.outer(output @ error, freqs / (freqs @ freqs)).T
        )
        output -= np.outer(mean, error)
        bias -= error
    return SubwordClassifier(settings, embeddings, output, bias)


def _bag_of_subwords(
    text: str, settings: SubwordSettings
) -> tuple[np.ndarray, np.ndarray]:
    buckets, counts = np.unique(
        settings.features(text).astype(np.int32), return_counts=True
    )
    return buckets, (counts / counts.sum()).astype(np.float32)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max())
    return exp_logits / exp_logits.sum()
