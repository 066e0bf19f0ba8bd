"""Detect and redact PII using weak supervision.

Regex, gazetteer and context labelers vote on candidate spans. Spark counts the vote patterns over
the whole corpus, expectation-maximisation estimates each labeler's reliability from those counts,
and the resulting soft labels train the classifier that makes the final decision.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from txrisk.llm import pii_spans
from txrisk.llm.arrays import split_batches_by_bytes, sigmoid
from txrisk.llm.examples import hash_sample_prefilter
from txrisk.llm.pii_spans import LABELERS, Span
from txrisk.llm.text import text_or_empty
from txrisk.workspace import (
    broadcast_models,
    lookup_table,
    materialize,
    scratch_scope,
    ship_package,
)

MAX_BATCH_BYTES = 2**22
SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
)
VOTES_SCHEMA = pa.schema(
    {"kind": pa.string(), "votes": pa.list_(pa.int8()), "traits": pa.list_(pa.string())}
)


@dataclass(frozen=True)
class PiiSettings:
    """Hyperparameters for the label model and the span classifier.

    Each labeler's prior is ``prior_reliability``, weighted by ``prior_votes`` pseudo-counts. The
    classifier trains on at most ``examples_per_pattern`` spans per kind and vote pattern, which
    bounds the training set size. Reliabilities are estimated from all spans.
    """

    prior_reliability: float = 0.85
    prior_votes: float = 20.0
    examples_per_pattern: int = 200
    penalty: float = 0.3
    iterations: int = 200
    threshold: float = 0.7


@dataclass(frozen=True, eq=False)
class PiiDetector:
    """A fitted PII model: labeler reliabilities and classifier weights for each feature."""

    reliabilities: dict[str, float]
    weights: dict[str, float]
    min_margin: float

    def spans(self, text: str) -> list[Span]:
        """Return the base spans, then accepted candidates truncated to not overlap prior spans."""
        detected_spans = list(pii_spans.find_base_spans(text))
        covered = np.zeros(len(text), bool)
        for _, start, end in detected_spans:
            covered[start:end] = True
        for candidate in pii_spans.find_candidates(text):
            kind, start, end = candidate.span
            features = _vote_features(pii_spans.votes(candidate)) + pii_spans.traits(
                candidate
            )
            margin = sum(self.weights.get(feature, 0.0) for feature in features)
            if margin >= self.min_margin and not covered[start]:
                uncovered_length = int(covered[start:end].argmax()) or end - start
                end = start + len(candidate.value[:uncovered_length].rstrip())
                detected_spans.append(Span(kind, start, end))
                covered[start:end] = True
        return detected_spans

    def masked(self, text: str) -> str:
        """Replace each span with a ``[KIND]`` placeholder. Overlapping spans are merged."""
        parts, cursor = [], 0
        for kind, start, end in sorted(self.spans(text), key=lambda span: span.start):
            if start >= cursor:
                parts += [text[cursor:start], f"[{kind.upper()}]"]
            cursor = max(cursor, end)
        return "".join(parts) + text[cursor:]

    def find(self, documents: DataFrame) -> DataFrame:
        """Set ``spans`` to the ``kind``, ``start`` and ``end`` of each PII span in ``text``.

        Null and empty texts have no spans. Detection is deterministic and linear in text length.
        Other columns pass through, and empty input returns no rows.
        """
        broadcast = self._broadcast(documents)

        @F.arrow_udf("array<struct<kind: string, start: int, end: int>>")
        def find_spans(texts: pa.Array) -> pa.Array:
            return pa.array(
                [broadcast.value[0].spans(text.as_py()) for text in texts], SPANS_TYPE
            )

        return documents.withColumn("spans", find_spans(text_or_empty()))

    def redact(self, documents: DataFrame) -> DataFrame:
        """Mask the PII spans that ``find`` detects in ``text``. Nulls are preserved."""
        broadcast = self._broadcast(documents)

        @F.arrow_udf("string")
        def mask(texts: pa.Array) -> pa.Array:
            values = (text.as_py() for text in texts)
            return pa.array(
                (text and broadcast.value[0].masked(text) for text in values),
                pa.string(),
            )

        return documents.withColumn("text", mask("text"))

    def _broadcast(self, documents: DataFrame) -> Broadcast:
        n_bytes = sum(len(feature) + 8 for feature in self.weights)
        return broadcast_models(documents.sparkSession, [self], n_bytes)


def fit_pii_detector(
    documents: DataFrame, settings: PiiSettings = PiiSettings()
) -> PiiDetector:
    """Fit a detector on all unlabelled ``text``, using the priors if there are no candidates."""
    with scratch_scope():
        vote_counts = materialize(
            _apply_labelers(documents).groupBy(*VOTES_SCHEMA.names).count()
        )
        pattern_counts = sorted(vote_counts.groupBy("votes").sum("count").collect())
        examples = sorted(
            _sample_examples(vote_counts, settings.examples_per_pattern).collect()
        )
    reliabilities = estimate_reliabilities(
        np.reshape([votes for votes, _ in pattern_counts], (-1, len(LABELERS))),
        np.array([count for _, count in pattern_counts]),
        settings,
    )
    return PiiDetector(
        {
            labeler.__name__: value
            for labeler, value in zip(LABELERS, reliabilities.tolist())
        },
        _fit_span_classifier(examples, _log_odds(reliabilities), settings),
        float(_log_odds(settings.threshold)),
    )


def estimate_reliabilities(
    votes: np.ndarray, counts: np.ndarray, settings: PiiSettings = PiiSettings()
) -> np.ndarray:
    """Estimate each labeler's accuracy, excluding abstentions, by expectation-maximisation.

    ``votes`` has one row of 1, -1 and 0 per vote pattern, and ``counts`` holds its span count.
    Labelers are assumed conditionally independent given the true label, and no worse than chance.
    """
    # Ignore single-vote patterns: they say nothing about reliability and only slow convergence.
    counts = counts * (np.count_nonzero(votes, axis=1) > 1)
    n_votes = counts @ (votes != 0) + settings.prior_votes
    reliabilities = np.full(votes.shape[1], settings.prior_reliability)
    for _ in range(settings.iterations):
        pii_probability = sigmoid(votes @ _log_odds(reliabilities))[:, None]
        n_correct = counts @ (
            pii_probability * (votes > 0) + (1 - pii_probability) * (votes < 0)
        )
        n_correct += settings.prior_votes * settings.prior_reliability
        reliabilities = np.clip(n_correct / n_votes, 0.5, 0.999)
    return reliabilities


def _apply_labelers(documents: DataFrame) -> DataFrame:
    def label_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "text", MAX_BATCH_BYTES):
            candidates = [
                c
                for text in batch["text"]
                for c in pii_spans.find_candidates(text.as_py())
            ]
            columns = {
                "kind": [candidate.span.kind for candidate in candidates],
                "votes": [pii_spans.votes(candidate) for candidate in candidates],
                "traits": [pii_spans.traits(candidate) for candidate in candidates],
            }
            yield pa.record_batch(columns, schema=VOTES_SCHEMA)

    ship_package(documents.sparkSession)
    texts = documents.select(text_or_empty().alias("text"))
    return texts.mapInArrow(
        label_batches, "kind string, votes array<tinyint>, traits array<string>"
    )


def _sample_examples(vote_counts: DataFrame, max_per_pattern: int) -> DataFrame:
    """Sample up to ``max_per_pattern`` distinct examples per kind and vote pattern."""
    group_keys = ["kind", "votes"]
    group_sizes = lookup_table(
        vote_counts.groupBy(*group_keys).agg(F.count("*").alias("n_distinct"))
    )
    sample_rank = F.row_number().over(
        Window.partitionBy(*group_keys).orderBy(F.xxhash64("traits"))
    )
    return (
        vote_counts.join(group_sizes, group_keys)
        .filter(hash_sample_prefilter("traits", max_per_pattern, F.col("n_distinct")))
        .withColumn("turn", sample_rank)
        .filter(F.col("turn") <= max_per_pattern)
    )


def _fit_span_classifier(
    examples: Sequence[Row], vote_weights: np.ndarray, settings: PiiSettings
) -> dict[str, float]:
    """Fit a logistic regression on the soft labels, regularised towards ``vote_weights``.

    Each span with a vote yields two training rows, with and without its vote features. The second
    forces the model to learn from shape and context, so it can score spans where all labelers
    abstain.
    """
    priors = {}
    for sign in (pii_spans.FOR, pii_spans.AGAINST):
        priors.update(zip(_vote_features([sign] * len(LABELERS)), sign * vote_weights))
    samples = [
        (features, sigmoid(np.dot(example.votes, vote_weights)))
        for example in examples
        if any(example.votes)
        for features in (example.traits + _vote_features(example.votes), example.traits)
    ]
    feature_names = sorted(
        {*priors, *(name for features, _ in samples for name in features)}
    )
    feature_index = {name: index for index, name in enumerate(feature_names)}
    coords = [
        (row, feature_index[name])
        for row, (features, _) in enumerate(samples)
        for name in features
    ]
    rows, columns = np.array(coords, np.int64).reshape(-1, 2).T
    targets = np.array([target for _, target in samples])
    prior_weights = np.array([priors.get(name, 0.0) for name in feature_names])
    # Upper bound on the curvature; using its inverse as the step size prevents overshooting.
    curvature = (
        np.bincount(columns, np.bincount(rows)[rows], len(feature_names)) / 4
        + settings.penalty
    )
    weights = prior_weights.copy()
    for _ in range(settings.iterations):
        errors = sigmoid(np.bincount(rows, weights[columns], len(targets))) - targets
        gradient = np.bincount(columns, errors[rows], len(feature_names))
        weights -= (gradient + settings.penalty * (weights - prior_weights)) / curvature
    return dict(zip(feature_names, weights.tolist()))


def _vote_features(votes: Sequence[int]) -> list[str]:
    return [
        f"{labeler.__name__} {vote}" for labeler, vote in zip(LABELERS, votes) if vote
    ]


def _log_odds(probability: np.ndarray | float) -> np.ndarray:
    return np.log(probability / (1 - probability))
