"""Test the lattice and language model against brute-force segmentation and reference counts."""

import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_corpus_df,
    make_documents_df,
    random_text,
)
from tests.support import assert_same_rows, load_rows
from txrisk.llm import queries
from txrisk.llm.language_model import LanguageModelSettings, fit_language_model
from txrisk.llm.lattice import Lattice, PieceVocabulary

PIECE_SCORES = {
    " ": -2,
    " a": -1,
    "a": -2,
    "b": -1.5,
    "ab": -1,
    "aba": -3,
    "bé": -2.5,
    "z": -9,
}
TINY_VOCABULARY = PieceVocabulary(
    {piece.encode(): score for piece, score in PIECE_SCORES.items()}
)


def enumerate_segmentations(text):
    if not text:
        yield []
    for piece_id, piece in enumerate(TINY_VOCABULARY.pieces):
        if text.startswith(piece):
            yield from (
                [piece_id, *rest]
                for rest in enumerate_segmentations(text[len(piece) :])
            )


def tokens(text):
    return [*(text or "").encode().lower().split(), None]


def expected_base_columns(text, counts):
    total = counts.total()
    token_counts = [counts[token] for token in tokens(text)]
    score = sum(
        math.log10((count + 1) / (total + len(counts) + 1)) for count in token_counts
    )
    return len(token_counts), sum(map(bool, token_counts)), total, score


def test_lattice_marginalizes_over_all_segmentations():
    words = ["a", "ababab", "abé", "😀", "baab"]
    counts = np.array([3, 1, 2, 1, 5])
    log_likelihoods = []
    expected_counts = np.zeros(len(TINY_VOCABULARY.pieces))
    for word, count in zip(words, counts):
        paths = list(enumerate_segmentations(f" {word}".encode()))
        weights = np.exp([TINY_VOCABULARY.log_probs[path].sum() for path in paths])
        log_likelihoods.append(math.log(weights.sum()))
        for path, weight in zip(paths, weights):
            np.add.at(expected_counts, path, count * weight / weights.sum())
    lattice = Lattice(pa.array(words), TINY_VOCABULARY)
    assert lattice.log_likelihoods(TINY_VOCABULARY.log_probs) == pytest.approx(
        log_likelihoods
    )
    assert lattice.expected_counts(TINY_VOCABULARY.log_probs, counts) == pytest.approx(
        expected_counts
    )


@pytest.mark.parametrize("frequent_words", [2, 1000])
def test_counts_are_exact_whether_joined_or_broadcast(spark, frequent_words):
    train_texts = ["Ab ab BA É é", random_text(0, 50), *EDGE_CASE_TEXTS]
    settings = LanguageModelSettings(em_passes=1, frequent_words=frequent_words)
    model = fit_language_model(
        make_documents_df(spark, train_texts), TINY_VOCABULARY, settings
    )
    rows = [(n, text, None) for n, text in enumerate(train_texts)] + [
        (None, "ba new ba", None)
    ] * 2
    counts = Counter(token for text in train_texts for token in tokens(text))
    scored_rows = model.score(make_corpus_df(spark, rows)).collect()
    expected = [
        (doc_id, *expected_base_columns(text, counts)) for doc_id, text, _ in rows
    ]
    assert_same_rows([row[:-1] for row in scored_rows], expected)
    log_probs = model.pieces.log_probs
    log_end = model.pieces.log_end
    assert np.exp(log_probs).sum() + math.exp(log_end) == pytest.approx(1)
    paths = enumerate_segmentations(b" ba new ba")
    log_marginal = math.log10(
        sum(math.exp(log_probs[path].sum() + log_end) for path in paths)
    )
    assert [r.score for r in scored_rows if r.doc_id is None] == pytest.approx(
        [log_marginal] * 2
    )
    assert all(-math.inf < row.score < 0 for row in scored_rows)


def test_model_fit_on_empty_corpus_returns_finite_scores(spark):
    model = fit_language_model(make_documents_df(spark, []), TINY_VOCABULARY)
    assert model.score(make_documents_df(spark, [])).collect() == []
    (row,) = model.score(make_documents_df(spark, ["ab a"])).collect()
    assert row[:-1] == (0, 3, 0, 0, 0.0) and -math.inf < row.score < 0


def test_training_improves_held_out_likelihood(spark, small_tables):
    texts = {row["doc_id"]: row["text"] for row in load_rows(small_tables, "documents")}
    held_out = {doc_id for doc_id in texts if zlib.crc32(b"%d" % doc_id) % 7 == 2}
    counts = Counter(
        t for doc_id in texts.keys() - held_out for t in tokens(texts[doc_id])
    )
    scored_rows = queries.score_likelihood(spark, small_tables).collect()
    expected = [
        (n, n in held_out, *expected_base_columns(text, counts))
        for n, text in texts.items()
    ]
    assert_same_rows([row[:-1] for row in scored_rows], expected)
    vocabulary = PieceVocabulary.read(queries.tokenizer_path(queries.PIECE_FILE))
    untrained_model = fit_language_model(
        make_documents_df(spark, []), vocabulary, LanguageModelSettings(0)
    )
    baseline_rows = untrained_model.score(
        make_documents_df(spark, [texts[doc_id] for doc_id in held_out])
    ).collect()
    assert sum(r.score for r in scored_rows if r.held_out) > 0.8 * sum(
        r.score for r in baseline_rows
    )
