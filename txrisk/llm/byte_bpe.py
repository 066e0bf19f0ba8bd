"""Byte-level BPE encoding and decoding using an existing merge ranks file.

Each task pre-tokenizes its texts into pieces, applies BPE merges to uncached pieces and reads the
token ids of the rest from its cache. No shuffle is required.
"""

import base64
import heapq
from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.llm.arrays import (
    binary_array,
    split_batches_by_bytes,
    flatten_bytes,
    list_array,
    lengths_to_offsets,
)
from txrisk.llm.pretokenize import code_point_kinds, piece_offsets
from txrisk.llm.text import text_or_empty
from txrisk.workspace import broadcast_models

NO_MERGE = 2**31 - 1
MAX_BATCH_BYTES = 2**21
CACHED_PIECES = 200_000
# Longer pieces are merged individually, since the vectorized merge takes one iteration per byte.
MAX_VECTORIZED_PIECE_BYTES = 64
ENCODED_SCHEMA = "doc_id bigint, token_ids array<int>, token_offsets array<int>"


class Vocabulary:
    """A byte-level BPE vocabulary in which each token's id is also its merge rank."""

    def __init__(self, ranks: dict[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        tokens = [None] * (max(ranks.values()) + 1)
        merges = {}
        for token, rank in ranks.items():
            tokens[rank] = token
            for split in range(1, len(token)):
                if token[:split] in ranks and token[split:] in ranks:
                    merges[
                        ranks[token[:split]] * len(tokens) + ranks[token[split:]]
                    ] = rank
        self.ranks = ranks
        self.tokens = pa.array(tokens, pa.large_binary())
        self.kinds = code_point_kinds()
        self.byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._pairs = pd.Index(np.fromiter(merges, np.int64))
        self._merged = np.array([*merges.values(), NO_MERGE], np.int32)

    @classmethod
    def read(cls, path: str) -> "Vocabulary":
        """Load a file with one base64 token and its rank per line. Only the driver needs it."""
        lines = (
            line.split()
            for line in Path(path).read_bytes().splitlines()
            if line.strip()
        )
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merged token id for each pair of token ids, or ``NO_MERGE``."""
        pair_keys = left.astype(np.int64) * len(self.tokens) + right
        return self._merged[self._pairs.get_indexer(pair_keys)]

    def decode(self, token_ids: pa.Array) -> pa.Array:
        """Decode each list of ids to bytes. Nulls are skipped, and an unknown id is an error."""
        data, offsets = flatten_bytes(
            self.tokens.take(token_ids.flatten()).fill_null(b"")
        )
        lengths = pc.list_value_length(token_ids).fill_null(0).to_numpy()
        return binary_array(data, offsets[lengths_to_offsets(lengths)]).cast(
            pa.binary()
        )

    def broadcast(self, spark: SparkSession) -> Broadcast:
        """Broadcast the vocabulary to the executors as a single-element list."""
        return broadcast_models(
            spark, [self], 2 * self.tokens.nbytes + 12 * len(self._pairs)
        )


class Encoder:
    """A batch text encoder with a bounded cache of token ids by piece."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._token_lengths = (
            pc.binary_length(vocabulary.tokens).fill_null(0).to_numpy()
        )
        # A piece that is already a token skips merging, so seed the cache with the vocabulary.
        ids = np.fromiter(vocabulary.ranks.values(), np.int32)
        self._pieces = vocabulary.tokens.take(ids)
        self._ids = list_array(ids, np.arange(len(ids) + 1))
        self._capacity = len(ids) + CACHED_PIECES

    def encode(self, texts: pa.Array) -> tuple[pa.Array, pa.Array]:
        """Return each text's token ids and the starting byte offset of each token in that text."""
        data, text_offsets = flatten_bytes(texts)
        offsets = piece_offsets(data, text_offsets, self._vocabulary.kinds)
        ids_by_piece = self._ids_of(binary_array(data, offsets))
        ids = ids_by_piece.flatten().to_numpy()
        list_offsets = ids_by_piece.offsets.to_numpy()[
            np.searchsorted(offsets, text_offsets)
        ]
        starts = lengths_to_offsets(self._token_lengths.take(ids))[:-1]
        starts -= np.repeat(text_offsets[:-1], np.diff(list_offsets))
        return list_array(ids, list_offsets), list_array(
            starts.astype(np.int32), list_offsets
        )

    def _ids_of(self, pieces: pa.Array) -> pa.Array:
        n_cached = len(self._pieces)
        encoded = pa.concat_arrays([self._pieces, pieces]).dictionary_encode()
        ids = pa.concat_arrays([self._ids, self._merge(encoded.dictionary[n_cached:])])
        self._pieces, self._ids = (
            encoded.dictionary[: self._capacity],
            ids[: self._capacity],
        )
        return ids.take(encoded.indices[n_cached:])

    def _merge(self, pieces: pa.Array) -> pa.Array:
        is_long = pc.binary_length(pieces).to_numpy() > MAX_VECTORIZED_PIECE_BYTES
        short = _merge_vectorized(pieces.filter(~is_long), self._vocabulary)
        long = [
            _merge_by_heap(p, self._vocabulary.ranks)
            for p in pieces.filter(is_long).tolist()
        ]
        indices = (
            np.where(is_long, len(short) + np.cumsum(is_long), np.cumsum(~is_long)) - 1
        )
        return pa.concat_arrays([short, pa.array(long, short.type)]).take(indices)


def encode_documents(
    documents: DataFrame, vocabulary: Vocabulary, with_decoded: bool = False
) -> DataFrame:
    """Tokenize each row into ``doc_id``, ``token_ids`` and ``token_offsets`` (in UTF-8 bytes).

    ``with_decoded`` also decodes the ids into a binary ``decoded`` column in the same pass. Special
    tokens are treated as plain text. Null or empty text has no tokens, and long text is not
    truncated. Duplicate rows and null ids pass through, other columns are ignored, and empty input
    returns no rows.
    """
    broadcast_vocab = vocabulary.broadcast(documents.sparkSession)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(broadcast_vocab.value[0])
        for batch in split_batches_by_bytes(batches, "text", MAX_BATCH_BYTES):
            ids, offsets = encoder.encode(batch["text"])
            columns = {
                "doc_id": batch["doc_id"],
                "token_ids": ids,
                "token_offsets": offsets,
            }
            if with_decoded:
                columns["decoded"] = broadcast_vocab.value[0].decode(ids)
            yield pa.record_batch(columns)

    texts = documents.select(
        F.col("doc_id").cast("long"), text_or_empty().alias("text")
    )
    return texts.mapInArrow(
        encode, f"{ENCODED_SCHEMA}, decoded binary" if with_decoded else ENCODED_SCHEMA
    )


def decode_documents(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column; a null list decodes to empty bytes."""
    broadcast_vocab = vocabulary.broadcast(encoded.sparkSession)

    @F.arrow_udf("binary")
    def decode(token_ids: pa.Array) -> pa.Array:
        return broadcast_vocab.value[0].decode(token_ids)

    return encoded.withColumn("decoded", decode("token_ids"))


def _merge_vectorized(pieces: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    """Merge the leftmost lowest-rank pair of every piece per iteration, until no merges remain."""
    data, offsets = flatten_bytes(pieces)
    ids = vocabulary.byte_ids[data]
    lengths = np.diff(offsets)
    # Each token is stored at the index of its first byte. Only pieces still merging stay active.
    active = np.arange(len(ids), dtype=np.int32)
    is_token = np.ones(len(ids), bool)
    ranks = np.append(vocabulary.merged(ids[:-1], ids[1:]), np.int32(NO_MERGE))
    ranks[offsets[1:] - 1] = NO_MERGE
    while len(active):
        bounds = lengths_to_offsets(lengths)
        best = np.minimum.reduceat(
            ranks.astype(np.int64) << 32 | np.arange(len(active)), bounds[:-1]
        )
        can_merge = best >> 32 != NO_MERGE
        pos = best[can_merge] & 0xFFFFFFFF
        merged_ids = best[can_merge] >> 32
        ids[active[pos]], is_token[active[pos + 1]], ranks[pos] = (
            merged_ids,
            False,
            NO_MERGE,
        )
        left = pos[pos > bounds[:-1][can_merge]]
        right = pos[pos + 2 < bounds[1:][can_merge]]
        ranks[left - 1] = vocabulary.merged(ids[active[left - 1]], ids[active[left]])
        ranks[right] = vocabulary.merged(ids[active[right]], ids[active[right + 2]])
        keep_mask = np.repeat(can_merge, lengths)
        keep_mask[pos + 1] = False
        active = active[keep_mask]
        ranks = ranks[keep_mask]
        lengths = lengths[can_merge] - 1
    return list_array(ids[is_token], lengths_to_offsets(is_token)[offsets])


def _merge_by_heap(piece: bytes, ranks: dict[bytes, int]) -> Sequence[int]:
    """Merge one piece in O(n log n). ``ends`` and ``starts`` form a doubly linked token list."""
    ends = list(range(1, len(piece) + 2))
    starts = list(range(-1, len(piece)))
    heap = []

    def push_candidate(start: int, middle: int) -> None:
        if (
            start >= 0
            and middle < len(piece)
            and (pair := piece[start : ends[middle]]) in ranks
        ):
            heapq.heappush(heap, (ranks[pair], start, middle, ends[middle]))

    for start in range(len(piece)):
        push_candidate(start, start + 1)
    while heap:
        _, start, middle, end = heapq.heappop(heap)
        if ends[start] == middle and ends[middle] == end:
            ends[start], ends[middle], starts[end] = end, None, start
            push_candidate(starts[start], start)
            push_candidate(start, end)
    return [ranks[piece[start:end]] for start, end in enumerate(ends[:-1]) if end]
