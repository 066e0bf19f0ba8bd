"""NumPy and Arrow helpers for the work inside tasks."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

# The golden ratio as a 64-bit fraction, the usual multiplier of multiplicative hashing.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def split_batches_by_bytes(
    batches: Iterator[pa.RecordBatch], column: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Cut batches so that ``column`` holds at most ``max_bytes`` in each, plus one whole value."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        starts = np.flatnonzero(
            np.diff(lengths_to_offsets(sizes)[:-1] // max_bytes, prepend=-1)
        )
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, end - start)


def lengths_to_offsets(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    """Where runs of the given lengths start when laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Join the ranges ``start, ..., start + length - 1`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """View strings or binaries without nulls as one byte array and the offsets into it."""
    if not len(values):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    values = values.cast(pa.large_binary())
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """View the slices of a byte array between offsets as binaries."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """View the slices of an array between offsets as lists."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all the others, one to one."""
    hashes = (hashes ^ (hashes >> 32)) * GOLDEN_RATIO_64
    hashes = (hashes ^ (hashes >> 29)) * GOLDEN_RATIO_64
    return hashes ^ (hashes >> 32)


def word_hashes(text: str) -> np.ndarray:
    """Hash each run of characters between ASCII white space to 64 bits."""
    return np.fromiter(map(xxh3_64_intdigest, text.encode().split()), np.uint64)


def code_points(text: str) -> np.ndarray:
    """The characters of a text as numbers."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def ngram_hashes(symbols: np.ndarray, shortest: int, longest: int) -> np.ndarray:
    """Hash every window of the given lengths, by length and then place. Use the high bits."""
    hashes = (symbols + np.uint64(1)) * GOLDEN_RATIO_64
    by_length = [hashes]
    for length in range(2, longest + 1):
        hashes = (hashes[:-1] + symbols[length - 1 :]) * GOLDEN_RATIO_64
        by_length.append(hashes)
    return np.concatenate(by_length[shortest - 1 :])


def hashes_to_buckets(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Deal 64-bit hashes into ``2 ** bits`` buckets."""
    return (hashes >> np.uint64(64 - bits)).view(np.int64)


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Turn log-odds into probabilities without overflow."""
    return np.exp(-np.logaddexp(0.0, -margins))
