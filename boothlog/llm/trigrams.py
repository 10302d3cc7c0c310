"""Trigram key encoding, compression for shuffles, and per-shard Kneser-Ney estimation.

Words are hashed to 21-bit ids. The trigram ``u v w`` has the key ``v, u, w``, and its bigram the
key ``v, 0, w``. Sorting by key keeps each context contiguous and close to its backoff context.
See Chen and Goodman, "An Empirical Study of Smoothing Techniques for Language Modeling" (1998).
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from boothlog.llm.arrays import concat_ranges, run_starts, hash_words

WORD_BITS = 21
VOCABULARY_SIZE = 1 << WORD_BITS
START, END = 0, 1

_WORD_MASK = VOCABULARY_SIZE - 1
# Standard discounts for counts of 1, 2 and 3+, used when the data gives no valid estimate.
_FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)


def word_ids(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of word ids and the offsets that delimit each text."""
    hashes, offsets = hash_words(texts)
    return (hashes % np.uint64(VOCABULARY_SIZE - 2)).view(np.int64) + 2, offsets


def trigram_keys(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the trigram key and source row index for each word and end-of-text token."""
    ids, offsets = word_ids(texts)
    rows = np.flatnonzero(np.diff(offsets))
    counts = np.diff(offsets)[rows]
    starts = offsets[rows] + 3 * np.arange(len(rows))
    padded = np.full(len(ids) + 3 * len(rows), START)
    padded[concat_ranges(starts + 2, counts)] = ids
    padded[starts + 2 + counts] = END
    keys = encode_trigram_key(padded[:-2], padded[1:-1], padded[2:])
    return keys[padded[2:] != START], np.repeat(rows, counts + 1)


def encode_trigram_key(
    first: np.ndarray | int, middle: np.ndarray, last: np.ndarray | int
) -> np.ndarray:
    return (middle << WORD_BITS | first) << WORD_BITS | last


def middle_word(keys: np.ndarray) -> np.ndarray:
    return keys >> 2 * WORD_BITS


def last_word(keys: np.ndarray) -> np.ndarray:
    return keys & _WORD_MASK


def bigram_keys(keys: np.ndarray) -> np.ndarray:
    return keys & ~(_WORD_MASK << WORD_BITS)


def compress_int64(values: np.ndarray) -> bytes:
    """Compress 64-bit integers, split into byte planes so that unused high bytes compress well."""
    planes = np.ascontiguousarray(values.astype("<i8").view(np.uint8).reshape(-1, 8).T)
    return pa.compress(planes.reshape(-1), "zstd", asbytes=True)


def unpack(compressed: bytes, size: int) -> np.ndarray:
    """Decompress ``size`` integers from the output of ``compress_int64``."""
    planes = np.frombuffer(
        pa.decompress(compressed, 8 * size, "zstd"), np.uint8
    ).reshape(8, size)
    return np.ascontiguousarray(planes.T).view("<i8").reshape(-1)


def sum_counts_by_key(
    keys: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and the total count for each."""
    order = np.argsort(keys, kind="stable")
    starts = run_starts(keys[order])
    return keys[order[starts]], np.add.reduceat(counts[order], starts)


def counts_of_counts(counts: np.ndarray) -> list[int]:
    """Count the n-grams that occur exactly 1, 2, 3 and 4 times."""
    return [int(np.count_nonzero(counts == frequency)) for frequency in (1, 2, 3, 4)]


def discounts(histogram: Sequence[int]) -> np.ndarray:
    """Estimate the discounts for counts of 0, 1, 2 and 3+ from the counts of counts."""
    if all(histogram):
        scale = histogram[0] / (histogram[0] + 2 * histogram[1])
        estimates = [
            k - (k + 1) * scale * histogram[k] / histogram[k - 1] for k in (1, 2, 3)
        ]
        if min(estimates) > 0:
            return np.array([0, *estimates])
    return np.array([0, *_FALLBACK_DISCOUNTS])


def unigram_probabilities(counts: np.ndarray) -> np.ndarray:
    """Estimate probabilities from continuation counts, interpolated with a uniform distribution."""
    if not counts.any():
        return np.full(len(counts), 1 / len(counts))
    discount = discounts(counts_of_counts(counts))[np.minimum(counts, 3)]
    return (counts - discount + discount.sum() / len(counts)) / counts.sum()


class NgramTable:
    """Probabilities for one n-gram order. Keys must be sorted and cover each context in full."""

    def __init__(
        self, keys: np.ndarray, counts: np.ndarray, discount_by_count: np.ndarray
    ):
        starts = run_starts(keys >> WORD_BITS)
        discount = discount_by_count[np.minimum(counts, 3)]
        totals = np.add.reduceat(counts, starts)
        self._keys = keys
        self._contexts = keys[starts] >> WORD_BITS
        self._own = (counts - discount) / np.repeat(
            totals, np.diff(starts, append=len(keys))
        )
        self._left_over = np.add.reduceat(discount, starts) / totals

    def interpolate(
        self, keys: np.ndarray, lower_order_probs: np.ndarray
    ) -> np.ndarray:
        """Return each n-gram's probability, interpolated with its lower-order probability."""
        backoff_weights = _look_up(
            self._contexts, self._left_over, keys >> WORD_BITS, 1.0
        )
        return (
            _look_up(self._keys, self._own, keys, 0.0)
            + backoff_weights * lower_order_probs
        )


def _look_up(
    sorted_keys: np.ndarray, values: np.ndarray, keys: np.ndarray, default: float
) -> np.ndarray:
    indices = np.minimum(np.searchsorted(sorted_keys, keys), len(sorted_keys) - 1)
    return np.where(sorted_keys[indices] == keys, values[indices], default)
