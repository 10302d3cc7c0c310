"""Test SuperMinHash against the published sequential algorithm and clusters against brute force."""

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from boothlog.llm import queries
from boothlog.llm.arrays import GOLDEN_GAMMA, offsets_from_lengths, mix
from boothlog.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from boothlog.llm.superminhash import build_shingle_sets, compute_signatures
from boothlog.llm.tables import WORD_PATTERN, read_corpus_table
from tests.comparison import collect_sorted_rows
from tests.llm.clashes import with_conflicting_columns
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    reference_components,
    replace_random_words,
    prose,
)


def shingles(text, width):
    words = re.findall(
        WORD_PATTERN, re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_duplicates(rows, width):
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in rows}
    edges = [
        (a, b)
        for (a, left), (b, right) in combinations(shingle_sets.items(), 2)
        if 0 < 4 * max(len(left), len(right)) <= 5 * min(len(left), len(right))
        and 9 * len(left & right) >= 4 * (len(left) + len(right))
    ]
    labels = reference_components(shingle_sets, edges)
    return sorted(
        (key, len(shingle_sets[key]), labels[key], labels[key] == key)
        for key in shingle_sets
    )


def sequential_signature(elements, size):
    """Compute a reference SuperMinHash signature element by element, without early stopping."""
    signature = [2**64 - 1] * size
    for element in elements:
        permutation = list(range(size))
        draws = mix(
            element + np.arange(1, size + 1, dtype=np.uint64) * GOLDEN_GAMMA
        ).tolist()
        for rank, draw in enumerate(draws):
            swap_index = rank + ((draw >> 32) * (size - rank) >> 32)
            permutation[rank], permutation[swap_index] = (
                permutation[swap_index],
                permutation[rank],
            )
            signature[permutation[rank]] = min(
                signature[permutation[rank]], rank << 32 | draw & 0xFFFFFFFF
            )
    return signature


@pytest.mark.parametrize("width", [1, 2, 5])
def test_shingle_counts(width):
    texts = [
        *EDGE_CASE_TEXTS,
        "a A a b\tA B",
        "É é",
        "abcdefgh abcdefghi abcdefgh\x00",
        prose(0, 900),
    ]
    _, offsets = build_shingle_sets(pa.array(texts), width)
    assert np.diff(offsets).tolist() == [len(shingles(text, width)) for text in texts]


def test_early_stopping_does_not_change_signatures():
    sets = [
        np.random.default_rng(n).integers(0, 2**64, n, np.uint64)
        for n in (1, 0, 3, 40, 900)
    ]
    actual = compute_signatures(
        np.concatenate(sets), offsets_from_lengths(np.array(list(map(len, sets)))), 64
    )
    assert actual.tolist() == [sequential_signature(elements, 64) for elements in sets]


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_minhash():
    elements = np.random.default_rng(0).integers(0, 2**64, (600, 60), np.uint64)
    offsets = np.arange(601) * 45
    left, right = (
        compute_signatures(subsets.ravel(), offsets, 128)
        for subsets in (elements[:, :45], elements[:, 15:])
    )
    estimates = (left == right).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.005)
    assert estimates.var() < 0.7 * 0.5 * 0.5 / 128


@pytest.mark.parametrize("width, block_shingles", [(2, 4_000), (5, 1_000_000)])
def test_clusters_near_threshold_match_brute_force(documents, width, block_shingles):
    rng = random.Random(width)
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    for base_seed in range(3):
        variants = [prose(base_seed, 40 * width)]
        for seed in range(60):
            variants.append(
                replace_random_words(
                    rng.choice(variants), rng.randint(0, 7), (base_seed << 8) + seed
                )
            )
        texts += variants
    texts += [prose(9, 30_000), replace_random_words(prose(9, 30_000), 100, 0).upper()]
    rng.shuffle(texts)
    config = SimilarityConfig(shingle_words=width, block_shingles=block_shingles)
    expected = brute_force_duplicates(enumerate(texts), width)
    assert 20 < sum(is_kept for *_, is_kept in expected) < len(texts) - 60
    assert (
        collect_sorted_rows(
            find_near_duplicates(with_conflicting_columns(documents(texts)), config)
        )
        == expected
    )


def test_matches_at_threshold_and_handles_null_and_duplicate_ids(documents):
    rows = [(5, "a b c d e"), (3, "a b c d e f"), (3, "a b c d e f"), (7, "a b c d")]
    actual = find_near_duplicates(
        documents([*rows, (None, "a b c d e")]), SimilarityConfig(2)
    )
    assert collect_sorted_rows(actual, "doc_id", "component_id", "kept") == [
        (None, None, True),
        (3, 3, True),
        (3, 3, True),
        (5, 3, False),
        (7, 7, True),
    ]


def test_keeps_one_row_per_cluster_and_preserves_columns(documents):
    text = prose(1)
    docs = with_conflicting_columns(
        documents([(2, text), (1, text), (1, text), (None, text), (4, None)])
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert collect_sorted_rows(deduplicated, "doc_id", "kept") == [
        (None, "extra"),
        (1, "extra"),
        (4, "extra"),
    ]


def test_handles_empty_input(documents):
    assert collect_sorted_rows(find_near_duplicates(documents([]))) == []


def test_sample_documents_match_brute_force(spark, sample_tables):
    rows = collect_sorted_rows(
        read_corpus_table(spark, sample_tables, "documents"), "doc_id", "text"
    )
    assert collect_sorted_rows(
        queries.near_duplicates(spark, sample_tables)
    ) == brute_force_duplicates(rows, 2)
