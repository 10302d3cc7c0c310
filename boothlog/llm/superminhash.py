"""Vectorized shingling and SuperMinHash signatures for batches of texts.

See Ertl, "SuperMinHash - A New Minwise Hashing Algorithm for Jaccard Similarity Estimation" (2017).
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from boothlog.llm.arrays import (
    GOLDEN_GAMMA,
    offsets_from_lengths,
    mix,
    concat_ranges,
    row_sums,
    hash_words,
)

_EMPTY_SLOT = np.iinfo(np.uint64).max
_HALF_WORD_BITS = np.uint64(32)


def build_shingle_sets(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct word shingles as sorted 64-bit hashes, with per-text offsets.

    ASCII letters are lowercased. A text with fewer than ``shingle_words`` words has one shingle,
    and a text with no words has none.
    """
    word_hashes, word_offsets = hash_words(pc.ascii_lower(texts))
    n_words = np.diff(word_offsets)
    counts = np.maximum(n_words - shingle_words + 1, np.minimum(n_words, 1))
    starts = concat_ranges(word_offsets[:-1], counts)
    available_words = np.repeat(n_words, counts)
    shingles = np.zeros(len(starts), np.uint64)
    for position in range(shingle_words):
        extended = mix(
            shingles * GOLDEN_GAMMA + word_hashes.take(starts + position, mode="clip")
        )
        shingles = np.where(position < available_words, extended, shingles)

    offsets = offsets_from_lengths(counts)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    distinct_mask = np.ones(len(shingles), bool)
    distinct_mask[1:] = shingles[1:] != shingles[:-1]
    distinct_mask[offsets[:-1][counts > 0]] = True
    return shingles[distinct_mask], offsets_from_lengths(
        row_sums(distinct_mask, offsets, np.int64)
    )


def compute_signatures(
    elements: np.ndarray, offsets: np.ndarray, size: int
) -> np.ndarray:
    """Compute a SuperMinHash signature of ``size`` values for each set.

    The fraction of matching values in two signatures estimates the sets' Jaccard similarity.

    Each element seeds its own Fisher-Yates permutation of the slots. Its candidate value for the
    slot at rank ``j`` is ``j`` plus a random fraction, and each slot keeps its minimum. All
    elements are processed one rank at a time. A set stops early once all its slots are filled,
    since later candidates are always larger.
    """
    signatures = np.full((len(offsets) - 1, size), _EMPTY_SLOT, np.uint64)
    active_sets = np.flatnonzero(np.diff(offsets))
    set_sizes = np.diff(offsets)[active_sets]
    row_starts = np.repeat(active_sets * size, set_sizes)
    permutations = np.tile(
        np.arange(size, dtype=np.min_scalar_type(size - 1)), len(elements)
    )
    perm_starts = np.arange(len(elements)) * size
    for rank, step in enumerate(np.arange(1, size + 1, dtype=np.uint64) * GOLDEN_GAMMA):
        if not len(active_sets):
            break
        draws = mix(elements + step)
        swap_idx = (
            perm_starts
            + rank
            + (
                (draws >> _HALF_WORD_BITS) * np.uint64(size - rank) >> _HALF_WORD_BITS
            ).view(np.int64)
        )
        slots = permutations[swap_idx]
        permutations[swap_idx] = permutations[perm_starts + rank]
        candidates = draws & np.uint64(0xFFFFFFFF) | np.uint64(rank << 32)
        np.minimum.at(signatures.reshape(-1), row_starts + slots, candidates)

        has_empty_slots = signatures[active_sets].max(axis=1) == _EMPTY_SLOT
        if not has_empty_slots.all():
            active = np.repeat(has_empty_slots, set_sizes)
            elements = elements[active]
            perm_starts = perm_starts[active]
            row_starts = row_starts[active]
            active_sets = active_sets[has_empty_slots]
            set_sizes = set_sizes[has_empty_slots]
    return signatures


def compute_band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Hash each of a signature's ``num_bands`` equal-sized LSH bands to a signed 64-bit key."""
    keys = np.arange(num_bands, dtype=np.uint64) * GOLDEN_GAMMA
    for band_row in np.split(signatures, signatures.shape[1] // num_bands, axis=1):
        keys = mix(keys + band_row)
    return keys.view(np.int64)
