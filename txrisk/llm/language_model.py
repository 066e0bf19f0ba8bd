"""Score texts by their marginal likelihood over all segmentations under a subword vocabulary.

Pieces never cross word boundaries, so a text's probability is the product of its word probabilities
and the end-of-sequence (EOS) probability. Training computes corpus word counts in Spark and fits
the piece probabilities to them with expectation-maximisation (EM). The set of pieces is fixed.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.llm.arrays import split_batches_by_bytes, list_array, lengths_to_offsets
from txrisk.llm.lattice import Lattice, PieceVocabulary
from txrisk.llm.text import text_or_empty
from txrisk.workspace import broadcast_models, materialize, ship_package

MAX_TEXT_BATCH_BYTES = 2**23
MAX_WORD_BATCH_BYTES = 2**17
MAX_FREQUENT_WORD_BYTES = 64
MAX_BUFFERED_WORDS = 2**20


@dataclass(frozen=True)
class LanguageModelSettings:
    """Training and scoring settings for the language model.

    The vocabulary's probabilities act as a prior with a total pseudo-count of ``prior_pieces``, and
    are used as is when ``em_passes`` is 0. ``frequent_words`` only affects the query plan: counts
    for up to that many words are broadcast, and the remaining counts are joined.
    """

    em_passes: int = 2
    prior_pieces: float = 10_000.0
    frequent_words: int = 250_000


@dataclass(frozen=True, eq=False)
class PieceModel:
    """Natural log probabilities of the pieces and the EOS token, normalised jointly."""

    vocabulary: PieceVocabulary
    log_probs: np.ndarray
    log_end: float

    def log_likelihoods(self, words: pa.Array) -> np.ndarray:
        """Return the natural log of each word's marginal probability."""
        batches = split_batches_by_bytes(
            [pa.record_batch({"word": words})], "word", MAX_WORD_BATCH_BYTES
        )
        lattices = (Lattice(batch["word"], self.vocabulary) for batch in batches)
        return np.concatenate(
            [[], *(lattice.log_likelihoods(self.log_probs) for lattice in lattices)]
        )


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """A fitted piece model and a materialized table of training counts per ``word``."""

    pieces: PieceModel
    word_counts: DataFrame
    n_texts: int
    n_words: int
    n_distinct_words: int
    settings: LanguageModelSettings

    def score(self, documents: DataFrame) -> DataFrame:
        """Score each document, returning one row per input row.

        Tokens are the ASCII-lowercased words plus one EOS token. ``score`` is the log10 marginal
        probability of the text, and ``base_score`` is its log10 probability under add-one smoothed
        word counts. ``n_tokens`` counts the text's tokens, ``n_known`` counts those seen in
        training, and ``train_tokens`` is the total number of training tokens.

        Null or empty text is scored as EOS alone, and long text is not truncated. Duplicate rows
        and null IDs are preserved, other columns are ignored, and empty input returns no rows.
        """
        scored = self._score_in_tasks(
            _select_texts(documents, F.col("doc_id").cast("long"))
        )
        scored = materialize(scored.withColumn("row", F.monotonically_increasing_id()))
        rare_word_stats = (
            scored.select("row", F.explode("rare_words").alias("word"))
            .join(self.word_counts, "word")
            .groupBy("row")
            .agg(
                F.count("*").alias("n_rare"),
                F.sum(F.log1p("count")).alias("rare_log_counts"),
            )
        )
        train_tokens = self.n_words + self.n_texts
        log_total = math.log(
            train_tokens + self.n_distinct_words + min(self.n_texts, 1) + 1
        )
        log_counts = F.col("log_counts") + F.coalesce("rare_log_counts", F.lit(0.0))
        n_tokens = F.col("n_words") + 1
        n_known = (
            F.col("n_frequent") + F.coalesce("n_rare", F.lit(0)) + min(self.n_texts, 1)
        )
        base_log_prob = log_counts + math.log1p(self.n_texts) - n_tokens * log_total
        return scored.join(rare_word_stats, "row", "left").select(
            "doc_id",
            n_tokens.alias("n_tokens"),
            n_known.alias("n_known"),
            F.lit(train_tokens).cast("long").alias("train_tokens"),
            (base_log_prob / math.log(10)).alias("base_score"),
            ((F.col("log_likelihood") + self.pieces.log_end) / math.log(10)).alias(
                "score"
            ),
        )

    def _frequent_words(self) -> DataFrame:
        """Return up to ``frequent_words`` short words, using a power-of-two count threshold."""
        short_words = self.word_counts.filter(
            F.octet_length("word") <= MAX_FREQUENT_WORD_BYTES
        )
        count_bucket = F.floor(F.log2("count"))
        min_bucket = math.inf
        capacity = self.settings.frequent_words
        for bucket, n_words in sorted(
            short_words.groupBy(count_bucket).count().collect(), reverse=True
        ):
            if (capacity := capacity - n_words) >= 0:
                min_bucket = bucket
        return short_words.filter(count_bucket >= min_bucket)

    def _score_in_tasks(self, texts: DataFrame) -> DataFrame:
        """Compute lattice scores map-side, broadcasting frequent words to avoid a skewed join."""
        frequent_counts = self._frequent_words().toArrow().sort_by("word")
        words = frequent_counts["word"].combine_chunks()
        lookup = (
            words,
            np.log1p(frequent_counts["count"].to_numpy()),
            self.pieces.log_likelihoods(words),
        )
        n_bytes = 2 * frequent_counts.nbytes + self.pieces.vocabulary.n_bytes
        model_broadcast = broadcast_models(
            texts.sparkSession, (self.pieces, *lookup), n_bytes
        )

        def score_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in split_batches_by_bytes(batches, "text", MAX_TEXT_BATCH_BYTES):
                yield _score_batch(batch, *model_broadcast.value)

        return texts.mapInArrow(
            score_partition,
            "doc_id bigint, n_words bigint, n_frequent bigint, log_counts double,"
            " log_likelihood double, rare_words array<string>",
        )


def fit_language_model(
    documents: DataFrame,
    vocabulary: PieceVocabulary,
    settings: LanguageModelSettings = LanguageModelSettings(),
) -> LanguageModel:
    """Fit a language model on the ``text`` column. Empty input keeps the vocabulary's scores."""
    ship_package(documents.sparkSession)
    partial_counts = _select_texts(documents).mapInArrow(
        _count_words, "word string, count bigint"
    )
    word_counts = materialize(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )
    n_words, n_distinct = word_counts.selectExpr(
        "coalesce(sum(count), 0)", "count(*)"
    ).first()
    n_texts = documents.count()
    prior = settings.prior_pieces * np.exp(vocabulary.log_probs)
    eos_prob = (n_texts + 1) / (n_words + n_texts + 2)
    piece_model = PieceModel(
        vocabulary, vocabulary.log_probs + math.log1p(-eos_prob), math.log(eos_prob)
    )
    for _ in range(settings.em_passes):
        counts = np.append(
            prior + _expected_counts(word_counts, piece_model), n_texts + 1
        )
        log_probs = np.log(counts / counts.sum())
        piece_model = replace(
            piece_model, log_probs=log_probs[:-1], log_end=float(log_probs[-1])
        )
    return LanguageModel(
        piece_model, word_counts, n_texts, n_words, n_distinct, settings
    )


def _select_texts(documents: DataFrame, *extra_cols) -> DataFrame:
    return documents.select(*extra_cols, text_or_empty().alias("text"))


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of lowercased words and the index of each word's source text."""
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    is_word = pc.not_equal(tokens.flatten(), "")
    return (
        tokens.flatten().filter(is_word),
        tokens.value_parent_indices().filter(is_word).to_numpy(),
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate word counts within a partition to avoid shuffling every occurrence."""
    words = pa.array([], pa.string())
    counts = np.zeros(0, np.int64)
    for batch in split_batches_by_bytes(batches, "text", MAX_TEXT_BATCH_BYTES):
        encoded = pa.concat_arrays(
            [words, _tokenize(batch["text"])[0]]
        ).dictionary_encode()
        merged_counts = np.bincount(
            encoded.indices[len(words) :], minlength=len(encoded.dictionary)
        )
        merged_counts[: len(words)] += counts
        words, counts = encoded.dictionary, merged_counts
        if len(words) > MAX_BUFFERED_WORDS or words.nbytes > 2 * MAX_TEXT_BATCH_BYTES:
            yield pa.record_batch({"word": words, "count": counts})
            words, counts = words[:0], counts[:0]
    yield pa.record_batch({"word": words, "count": counts})


def _expected_counts(word_counts: DataFrame, piece_model: PieceModel) -> np.ndarray:
    model_broadcast = broadcast_models(
        word_counts.sparkSession, [piece_model], piece_model.vocabulary.n_bytes
    )

    def run_e_step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = model_broadcast.value[0]
        counts = np.zeros(len(model.log_probs))
        for batch in split_batches_by_bytes(batches, "word", MAX_WORD_BATCH_BYTES):
            lattice = Lattice(batch["word"], model.vocabulary)
            counts += lattice.expected_counts(
                model.log_probs, batch["count"].to_numpy()
            )
        yield pa.record_batch(
            {"piece": np.flatnonzero(counts), "uses": counts[counts != 0]}
        )

    by_piece = word_counts.mapInArrow(run_e_step, "piece bigint, uses double").groupBy(
        "piece"
    )
    # Sum as decimals so the result does not depend on aggregation order.
    totals = by_piece.agg(
        F.expr("double(sum(CAST(uses AS DECIMAL(28, 6)))) AS uses")
    ).toArrow()
    return np.bincount(
        totals["piece"].to_numpy(),
        totals["uses"].to_numpy(),
        len(piece_model.log_probs),
    )


def _score_batch(
    batch: pa.RecordBatch,
    piece_model: PieceModel,
    frequent_words: pa.Array,
    log_counts: np.ndarray,
    log_likelihoods: np.ndarray,
) -> pa.RecordBatch:
    words, text_indices = _tokenize(batch["text"])
    encoded = pa.concat_arrays([frequent_words, words]).dictionary_encode()
    codes = encoded.indices[len(frequent_words) :].to_numpy()
    rare_words = encoded.dictionary[len(frequent_words) :]
    is_rare = codes >= len(frequent_words)

    def sum_per_text(
        frequent_values: np.ndarray, rare_values: np.ndarray
    ) -> np.ndarray:
        values = np.concatenate([frequent_values, rare_values]).take(codes)
        return np.bincount(text_indices, values, len(batch)).astype(np.float64)

    n_words = np.bincount(text_indices, minlength=len(batch))
    n_rare = np.bincount(text_indices[is_rare], minlength=len(batch))
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_words": n_words,
            "n_frequent": n_words - n_rare,
            "log_counts": sum_per_text(log_counts, np.zeros(len(rare_words))),
            "log_likelihood": sum_per_text(
                log_likelihoods, piece_model.log_likelihoods(rare_words)
            ),
            "rare_words": list_array(words.filter(is_rare), lengths_to_offsets(n_rare)),
        }
    )
