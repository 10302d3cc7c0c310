"""Test the quantisation bound and duplicate clusters against double-precision brute force."""

import math

import numpy as np
import pytest

from boothlog.llm import queries
from boothlog.llm.embedding_duplicates import (
    find_embedding_duplicates,
    iter_candidate_pairs,
    quantise,
)
from boothlog.llm.tables import read_corpus_table
from tests.comparison import collect_sorted_rows
from tests.llm.clashes import with_conflicting_columns
from tests.llm.made_up import reference_components
from tests.made_up import create_df


def make_clustered_vectors(dimension):
    """Generate clusters with many pairs near 0.9 cosine similarity, plus exact duplicates."""
    rng = np.random.default_rng(dimension)
    centres = rng.normal(size=(6, dimension))[rng.integers(0, 6, 500)]
    vectors = (centres + 0.4 * rng.normal(size=centres.shape)) * rng.lognormal(
        size=(500, 1)
    )
    return (
        np.concatenate([vectors, vectors[:20], vectors[:5]])
        .astype(np.float32)
        .astype(float)
    )


def pairwise_cosine_similarity(vectors):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return unit_vectors @ unit_vectors.T


def brute_force_duplicates(vectors):
    adjacency = (pairwise_cosine_similarity(vectors) >= 0.9) & ~np.eye(
        len(vectors), dtype=bool
    )
    labels = reference_components(range(len(vectors)), np.argwhere(adjacency).tolist())
    return [
        (i, int(adjacency[i].sum()), labels[i], labels[i] == i)
        for i in range(len(vectors))
    ]


@pytest.mark.parametrize("dimension", [2, 64, 1_500])
def test_quantisation_bound_keeps_all_matches_and_prunes_dissimilar_pairs(dimension):
    vectors = make_clustered_vectors(dimension)
    is_candidate = np.zeros((len(vectors),) * 2, bool)
    for rows, mask in iter_candidate_pairs(quantise(vectors), quantise(vectors), 0.9):
        is_candidate[rows] = mask
    assert is_candidate[pairwise_cosine_similarity(vectors) >= 0.9].all()
    assert not is_candidate[pairwise_cosine_similarity(vectors) < 0.85].any()


@pytest.mark.parametrize("block_vectors", [70, 8_192])
def test_clusters_match_brute_force(spark, block_vectors):
    vectors = make_clustered_vectors(64)
    df = create_df(
        spark, enumerate(vectors.tolist()), "vec_id bigint, embedding array<float>"
    )
    expected = brute_force_duplicates(vectors)
    assert 10 < sum(is_kept for *_, is_kept in expected) < 400
    assert (
        collect_sorted_rows(
            find_embedding_duplicates(
                with_conflicting_columns(df), block_vectors=block_vectors
            )
        )
        == expected
    )


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ] * 2
    threshold_rows = [
        (20, [3.0, 1.0, 0.0]),
        (21, [3.0, 0.0, 1.0]),
        (21, [3.0, 0.0, 1.0]),
    ]
    other_rows = [
        (22, [3e300, 1e300]),
        (23, [3e-300, 1e-300]),
        (24, [-3.0, -1.0]),
        (None, [3.0, 1.0]),
    ]
    schema = "vec_id bigint, embedding array<double>"
    df = create_df(
        spark, [*enumerate(invalid_vectors), *threshold_rows, *other_rows], schema
    )
    assert collect_sorted_rows(find_embedding_duplicates(df, block_vectors=1)) == [
        (None, 0, None, True),
        *((vec_id, 0, vec_id, True) for vec_id in range(len(invalid_vectors))),
        (20, 1, 20, True),
        *[(21, 1, 20, False)] * 2,
        (22, 1, 22, True),
        (23, 1, 22, False),
        (24, 0, 24, True),
    ]
    assert collect_sorted_rows(find_embedding_duplicates(df.limit(0))) == []


def test_sample_embeddings_match_brute_force(spark, sample_tables):
    rows = collect_sorted_rows(
        read_corpus_table(spark, sample_tables, "embeddings"), "vec_id", "embedding"
    )
    expected = brute_force_duplicates(np.array([vector for _, vector in rows]))
    assert (
        collect_sorted_rows(queries.embedding_duplicates(spark, sample_tables))
        == expected
    )
