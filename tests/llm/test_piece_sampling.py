"""Test sampled segmentations against exhaustive enumeration, and the encode/decode round trip."""

import math
from collections import Counter, defaultdict

import pytest
from sentencepiece import SentencePieceProcessor

from boothlog.llm import queries
from boothlog.llm.piece_lattice import Vocabulary
from boothlog.llm.piece_sampling import decode_pieces, sample_segmentations
from boothlog.llm.tables import read_corpus_table
from boothlog.llm.tokenization import get_tokenizer_path
from tests.comparison import collect_sorted_rows
from tests.llm.clashes import with_conflicting_columns
from tests.llm.made_up import EDGE_CASE_TEXTS, prose
from tests.made_up import create_df

MODEL_PATH = get_tokenizer_path(queries.PIECE_VOCABULARY)
PROCESSOR = SentencePieceProcessor(model_file=str(MODEL_PATH))
ALPHA = 0.1
LOG_WEIGHTS = Vocabulary(MODEL_PATH.read_bytes(), ALPHA).log_weights


def enumerate_segmentations(text):
    """Return ``{piece ids: probability}`` for every segmentation of the text."""

    def segment(suffix):
        if not suffix:
            yield ()
        for end in range(1, len(suffix) + 1):
            if piece_id := PROCESSOR.piece_to_id(suffix[:end]):
                yield from ((piece_id, *tail_ids) for tail_ids in segment(suffix[end:]))

    segmentations = segment("▁" + text.replace(" ", "▁"))
    weights = {ids: math.exp(LOG_WEIGHTS[list(ids)].sum()) for ids in segmentations}
    return {ids: weight / sum(weights.values()) for ids, weight in weights.items()}


@pytest.mark.parametrize("text", ["a", "then", "to  it."])
def test_large_sample_size_returns_each_segmentation_once(documents, text):
    expected = enumerate_segmentations(text)
    samples_df = sample_segmentations(
        documents([text]), MODEL_PATH, len(expected) + 3, ALPHA
    )
    rows = collect_sorted_rows(samples_df, "ids", "log_probability", "log_inclusion")
    assert len(rows) == len(expected) and {
        log_inclusion for *_, log_inclusion in rows
    } == {0}
    assert {tuple(ids): math.exp(log_p) for ids, log_p, _ in rows} == pytest.approx(
        expected
    )


def test_samples_without_replacement_with_unbiased_weights(documents):
    probabilities = enumerate_segmentations("to it")
    num_trials = 12_000
    samples_df = sample_segmentations(
        documents(["to it"] * num_trials), MODEL_PATH, 3, ALPHA
    )
    frequencies = Counter()
    weighted_estimates = defaultdict(float)
    for _, rank, ids, log_p, log_inclusion in collect_sorted_rows(samples_df):
        frequencies[rank, tuple(ids)] += 1 / num_trials
        weighted_estimates[tuple(ids)] += math.exp(log_p - log_inclusion) / num_trials
    for ids, prob in probabilities.items():
        second_draw_prob = sum(
            p * prob / (1 - p)
            for first_ids, p in probabilities.items()
            if first_ids != ids
        )
        assert frequencies[0, ids] == pytest.approx(prob, abs=0.012)
        assert frequencies[1, ids] == pytest.approx(second_draw_prob, abs=0.012)
        assert weighted_estimates[ids] == pytest.approx(prob, abs=0.012)


def test_edge_case_rows_round_trip(documents):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, " <s> ", prose(0, 30_000)]),
        (None, "no id"),
        (3, "one"),
    ]
    samples_df = sample_segmentations(
        with_conflicting_columns(documents(rows)), MODEL_PATH
    )
    actual = collect_sorted_rows(
        samples_df.select("doc_id", "ids", decode_pieces("ids", MODEL_PATH))
    )
    assert Counter((doc_id, text) for doc_id, _, text in actual) == Counter(
        row for row in rows for _ in range(2 if row[1] else 1)
    )
    assert all(PROCESSOR.decode(ids) == text for _, ids, text in actual if text)
    assert collect_sorted_rows(sample_segmentations(documents([]), MODEL_PATH)) == []


def test_samples_depend_on_key_and_seed_but_not_partitioning(documents):
    texts = [prose(0)] * 2 + [prose(seed) for seed in range(30)]
    baseline = collect_sorted_rows(
        sample_segmentations(documents(texts).coalesce(1), MODEL_PATH)
    )
    assert (
        collect_sorted_rows(
            sample_segmentations(documents(texts).repartition(5), MODEL_PATH)
        )
        == baseline
    )
    assert baseline[0][2] != baseline[2][2]
    assert (
        collect_sorted_rows(sample_segmentations(documents(texts), MODEL_PATH, seed=1))
        != baseline
    )


def test_decode_handles_null_special_and_invalid_ids(spark):
    word_id, lead_byte_id = PROCESSOR.piece_to_id(["▁a", "<0xC3>"])
    rows = [
        (0, None),
        (1, []),
        (2, [1, word_id, None, -1, 10**6, word_id, 2]),
        (3, [lead_byte_id]),
    ]
    df = create_df(spark, rows, "key int, ids array<int>")
    actual = collect_sorted_rows(df.select("key", decode_pieces("ids", MODEL_PATH)))
    assert actual == [(0, None), (1, ""), (2, "a a"), (3, "\ufffd")]


def test_sample_documents_get_two_distinct_encodings_that_round_trip(
    spark, sample_tables
):
    texts = dict(
        collect_sorted_rows(
            read_corpus_table(spark, sample_tables, "documents"), "doc_id", "text"
        )
    )
    actual = collect_sorted_rows(
        queries.sampled_segmentations(spark, sample_tables), "doc_id", "ids", "text"
    )
    assert all(text == texts[doc_id] for doc_id, _, text in actual)
    assert (
        len({(doc_id, tuple(ids)) for doc_id, ids, _ in actual})
        == len(actual)
        == 2 * len(texts)
    )
