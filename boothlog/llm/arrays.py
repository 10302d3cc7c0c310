"""NumPy views of Arrow batches for vectorised text processing.

Variable-length rows use a flat array plus ``offsets``: row ``i`` is ``[offsets[i], offsets[i + 1])``.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

_ROW_OVERHEAD_BYTES = 64
_LOW_BYTES = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit values."""
    values = values ^ (values >> np.uint64(30))
    values *= _MULTIPLIERS[0]
    values ^= values >> np.uint64(27)
    values *= _MULTIPLIERS[1]
    values ^= values >> np.uint64(31)
    return values


def offsets_from_lengths(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to offsets, starting at zero."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = offsets_from_lengths(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def row_sums(values: np.ndarray, offsets: np.ndarray, dtype: type) -> np.ndarray:
    """Return the sum of each row, or zero for an empty row."""
    non_empty = offsets[1:] > offsets[:-1]
    sums = np.zeros(len(non_empty), dtype)
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=dtype)
    return sums


def split_text_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches evenly into slices of at most ``max_bytes`` of ``text`` plus one whole row."""
    for batch in batches:
        if batch.num_rows:
            sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
            offsets = offsets_from_lengths(sizes + _ROW_OVERHEAD_BYTES)
            n_slices = -(-offsets[-1] // max_bytes)
            starts = run_starts(offsets[:-1] * n_slices // offsets[-1])
            for start, end in pairwise([*starts, batch.num_rows]):
                yield batch.slice(start, end - start)


def to_byte_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the UTF-8 bytes of all texts and their offsets. Nulls are treated as empty."""
    _, offset_buffer, data = (
        filled := texts.cast(pa.large_binary()).fill_null(b"")
    ).buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        filled.offset : filled.offset + len(filled) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array without copying the bytes. Inverse of ``to_byte_buffers``."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of every word, and each text's offsets into those hashes.

    Words are delimited by ASCII whitespace: space, and tab through carriage return.
    """
    data, offsets = to_byte_buffers(texts)
    is_word_byte = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    lengths = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1 - starts

    # Hash each word in 8-byte chunks, mixing each chunk with the number of bytes remaining.
    n_chunks = (lengths + 7) >> 3
    chunk_offsets = 8 * concat_ranges(np.zeros_like(n_chunks), n_chunks)
    remaining = np.repeat(lengths, n_chunks) - chunk_offsets
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    windows = np.ndarray(len(data), "<u8", padded, strides=1)
    chunks = (
        windows[np.repeat(starts, n_chunks) + chunk_offsets]
        & _LOW_BYTES[np.minimum(remaining, 8)]
    )
    chunk_hashes = mix(mix(chunks) + remaining.view(np.uint64) * GOLDEN_GAMMA)
    return row_sums(
        chunk_hashes, offsets_from_lengths(n_chunks), np.uint64
    ), np.searchsorted(starts, offsets)
