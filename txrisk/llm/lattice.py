"""Lattice of all possible word segmentations under a fixed subword vocabulary."""

from collections.abc import Mapping

import numpy as np
import pandas as pd
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from txrisk.llm.arrays import flatten_bytes

WORD_START = " "
# The character SentencePiece uses to represent a space.
SPACE_MARKER = "▁"


class PieceVocabulary:
    """Subword pieces as UTF-8 bytes, with their probabilities. Words are prefixed with a space."""

    def __init__(self, log_scores: Mapping[bytes, float]):
        # Byte fallback: add every byte as a piece so that any word can be segmented.
        min_score = min(log_scores.values())
        log_scores = {bytes([byte]): min_score for byte in range(256)} | dict(
            log_scores
        )
        self.pieces = list(log_scores)
        scores = np.fromiter(log_scores.values(), np.float64)
        self.log_probs = scores - np.logaddexp.reduce(scores)
        prefixes = dict.fromkeys(
            p[:end] for p in self.pieces for end in range(1, len(p) + 1)
        )
        nodes = {prefix: node_id for node_id, prefix in enumerate([b"", *prefixes], -1)}
        self.steps = pd.Index(
            [nodes[prefix[:-1]] * 256 + prefix[-1] for prefix in prefixes]
        )
        self.piece_at_node = np.full(len(prefixes), -1, np.int32)
        self.piece_at_node[[nodes[piece] for piece in self.pieces]] = range(
            len(self.pieces)
        )

    @classmethod
    def read(cls, path: str) -> "PieceVocabulary":
        """Load a SentencePiece model. The file is only needed on the driver.

        Unigram model scores are log probabilities. BPE model scores are integers that only rank
        the pieces, so they are converted to probabilities using Zipf's law.
        """
        model = SentencePieceProcessor(model_file=path)
        ids = [
            i
            for i in range(len(model))
            if not model.is_control(i) and not model.is_unknown(i)
        ]
        ids = [i for i in ids if not model.is_byte(i)]
        scores = np.array([model.get_score(i) for i in ids])
        if (scores == scores.round()).all():
            scores = -np.log1p(np.argsort(np.argsort(-scores, kind="stable")))
        pieces = (
            model.id_to_piece(i).replace(SPACE_MARKER, WORD_START).encode() for i in ids
        )
        return cls(dict(zip(pieces, scores.tolist())))

    @property
    def n_bytes(self) -> int:
        """Approximate memory footprint of the vocabulary, in bytes."""
        return sum(map(len, self.pieces)) + 8 * len(self.pieces) + 12 * len(self.steps)


class Lattice:
    """Lattice for a batch of words, with one node per byte boundary and one edge per piece match."""

    def __init__(self, words: pa.Array, vocabulary: PieceVocabulary):
        data, offsets = flatten_bytes(words)
        # Pad each word with a leading space and a trailing sentinel byte for its final node.
        bounds = offsets + 2 * np.arange(len(offsets))
        self._firsts = bounds[:-1]
        self._lasts = bounds[1:] - 1
        data = np.insert(data, np.repeat(offsets, 2)[1:-1], ord(WORD_START))
        self._word = np.repeat(np.arange(len(words)), np.diff(bounds))
        is_word_end = np.zeros(len(data), bool)
        is_word_end[self._lasts] = True
        starts = np.flatnonzero(~is_word_end)
        ends = starts
        trie_nodes = np.full(len(starts), -1)
        edges = [np.zeros((3, 0), np.int64)]
        while len(starts):
            trie_nodes = vocabulary.steps.get_indexer(trie_nodes * 256 + data[ends])
            ends = ends + 1
            piece_ids = vocabulary.piece_at_node[trie_nodes]
            matches = np.flatnonzero((trie_nodes >= 0) & (piece_ids >= 0))
            edges.append(np.stack([starts[matches], ends[matches], piece_ids[matches]]))
            active = np.flatnonzero((trie_nodes >= 0) & ~is_word_end[ends])
            starts = starts[active]
            ends = ends[active]
            trie_nodes = trie_nodes[active]
        self._starts, self._ends, self._pieces = np.concatenate(edges, axis=1)

    def log_likelihoods(self, log_probs: np.ndarray) -> np.ndarray:
        """Return the natural log of each word's probability, summed over all its segmentations."""
        return self._forward(log_probs[self._pieces])[self._lasts]

    def expected_counts(
        self, log_probs: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Compute expected piece counts with forward-backward, weighted by ``word_counts``."""
        weights = log_probs[self._pieces]
        forward = self._forward(weights)
        backward = self._sweep(self._lasts, self._ends, self._starts, weights)
        backward += (np.log(word_counts) - forward[self._lasts])[self._word]
        edge_counts = np.exp(forward[self._starts] + weights + backward[self._ends])
        return np.bincount(self._pieces, edge_counts, len(log_probs))

    def _forward(self, weights: np.ndarray) -> np.ndarray:
        return self._sweep(self._firsts, self._starts, self._ends, weights)

    def _sweep(
        self,
        origins: np.ndarray,
        sources: np.ndarray,
        targets: np.ndarray,
        weights: np.ndarray,
    ) -> np.ndarray:
        """Compute the log-sum-exp over all paths from each word's origin to each of its nodes.

        The pass is vectorised across words and advances one byte per step. Edges processed in the
        same step have distinct target nodes, so their updates never collide.
        """
        log_sums = np.full(len(self._word), -np.inf)
        log_sums[origins] = 0.0
        steps = np.abs(np.arange(len(log_sums)) - origins[self._word])
        steps = steps.astype(np.min_scalar_type(steps.max(initial=0)))[sources]
        order = np.argsort(steps, kind="stable")
        for edges in np.split(order, np.cumsum(np.bincount(steps))[:-1]):
            dst = targets[edges]
            log_sums[dst] = np.logaddexp(
                log_sums[dst], log_sums[sources[edges]] + weights[edges]
            )
        return log_sums
