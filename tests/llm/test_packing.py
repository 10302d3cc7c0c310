"""Test token ids against the reference tokenizer and packing against the sum-of-squares rule."""

import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from boothlog.llm import queries
from boothlog.llm.packing import (
    assemble_sequences,
    tokenize_into_chunks,
    pack_chunks,
    pack_sum_of_squares,
)
from boothlog.llm.tables import read_corpus_table
from boothlog.llm.tokenization import (
    ByteLevelEncoder,
    read_byte_level_definition,
    get_tokenizer_path,
)
from tests.comparison import collect_sorted_rows
from tests.llm.clashes import with_conflicting_columns
from tests.llm.made_up import EDGE_CASE_TEXTS, prose
from tests.made_up import create_df

VOCABULARY = get_tokenizer_path(queries.PACKING_VOCABULARY)
TOKENIZER = Tokenizer.from_file(str(VOCABULARY))
ENCODER = ByteLevelEncoder(read_byte_level_definition(VOCABULARY))
EDGE_CASE_FRAGMENTS = [
    *"  \n\t'.1aZé中😀\u00a0\u2003\x85\x1c\x7f",
    "'s",
    "'ll",
    " the",
    "<|endoftext|>",
]


def get_token_ids(text):
    return TOKENIZER.encode(text or "", add_special_tokens=False).ids


def assert_contiguous_packing(packed_df, capacity):
    """Assert that sequences are contiguous and within capacity, and return their count."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in collect_sorted_rows(
        packed_df, "sequence_id", "offset", "length"
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.none()
        | st.text()
        | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join)
    )
)
def test_encoder_matches_reference_tokenizer(texts):
    actual = ENCODER.encode(pa.array(texts, pa.string()))
    assert [ids.tolist() for ids in actual] == [get_token_ids(text) for text in texts]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        read_byte_level_definition(get_tokenizer_path("word_bpe_49k.json"))


def test_each_placement_minimises_the_sum_of_squares():
    def sum_of_squares(fill_levels):
        return sum(
            count**2
            for level, count in Counter(fill_levels.values()).items()
            if level < 20
        )

    lengths = random.Random(0).choices(range(1, 21), k=400)
    fill_levels = {}
    for length, (sequence_id, offset) in zip(lengths, pack_sum_of_squares(lengths, 20)):
        candidates = [
            key
            for key, level in (fill_levels | {len(fill_levels): 0}).items()
            if level + length <= 20
        ]
        min_cost = min(
            sum_of_squares(fill_levels | {key: fill_levels.get(key, 0) + length})
            for key in candidates
        )
        assert sequence_id in candidates and offset == fill_levels.get(sequence_id, 0)
        fill_levels[sequence_id] = offset + length
        assert sum_of_squares(fill_levels) == min_cost


def test_splits_only_oversized_documents_with_remainder_in_first_chunk(documents):
    chunks_df = tokenize_into_chunks(
        documents([" a" * 3, " a" * 4, " a" * 7]), VOCABULARY, capacity=4
    )
    assert collect_sorted_rows(chunks_df, "doc_id", "piece", "start", "length") == [
        (0, 0, 0, 4),
        (1, 0, 0, 1),
        (1, 1, 1, 4),
        (2, 0, 0, 4),
        (2, 1, 4, 4),
    ]


def test_packing_preserves_all_tokens_of_edge_case_rows(documents):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, prose(0, 20_000)]),
        (None, "no id"),
        (3, "one"),
        (3, "one"),
    ]
    chunks_df = tokenize_into_chunks(
        with_conflicting_columns(documents(rows)), VOCABULARY, capacity=64
    )
    packed_df = pack_chunks(chunks_df, capacity=64, shard_pieces=200)
    sequences = collect_sorted_rows(assemble_sequences(packed_df), "length", "ids")
    assert len(sequences) == assert_contiguous_packing(packed_df, 64)
    assert all(4 * length == len(ids) for length, ids in sequences)
    packed_ids = np.frombuffer(b"".join(ids for _, ids in sequences), "<u4").tolist()
    assert Counter(packed_ids) == Counter(
        token for _, text in rows for token in [*get_token_ids(text), 0]
    )


def test_duplicate_rows_are_distributed_across_shards(spark):
    chunks_df = create_df(
        spark, [(None, 0, 5)] * 900, "doc_id bigint, piece int, length bigint"
    )
    packed_df = pack_chunks(chunks_df.coalesce(1), capacity=10, shard_pieces=100)
    assert assert_contiguous_packing(packed_df, 10) == 450
    assert packed_df.selectExpr("sequence_id % 9").distinct().count() > 3


def test_empty_input_returns_empty_packing_plan(documents):
    assert collect_sorted_rows(queries.build_packing_plan(documents([]))) == []


def test_sample_documents_are_packed_losslessly_and_near_optimally(
    spark, sample_tables
):
    expected = []
    docs = read_corpus_table(spark, sample_tables, "documents")
    for doc_id, text in collect_sorted_rows(docs, "doc_id", "text"):
        ids = np.array([*get_token_ids(text), 0], "<u4")
        for chunk_index, end in enumerate(reversed(range(len(ids), 0, -2_048))):
            start = max(end - 2_048, 0)
            expected.append(
                (doc_id, chunk_index, start, end - start, zlib.crc32(ids[start:end]))
            )
    packed_df = queries.packed_sequences(spark, sample_tables)
    assert (
        collect_sorted_rows(
            packed_df, "doc_id", "piece", "start", "length", "ids_crc32"
        )
        == expected
    )
    min_sequences = math.ceil(sum(row[3] for row in expected) / 2_048)
    assert assert_contiguous_packing(packed_df, 2_048) <= 1.015 * min_sequences
