"""Test language identification against unhashed naive Bayes and check held-out accuracy."""

import math
import zlib
from collections import Counter

import pytest

from boothlog.llm import queries
from boothlog.llm.language_id import fit_language_model, identify_language
from boothlog.llm.tables import read_corpus_table
from tests.comparison import collect_sorted_rows
from tests.llm.clashes import with_conflicting_columns
from tests.llm.made_up import SYLLABLES, prose
from tests.made_up import create_df

EXAMPLE_SCHEMA = "text string, lang string"


def count_ngrams(text):
    padded = "   " + "".join(c if c.isalpha() else " " for c in text.lower()) + "   "
    ngrams = (
        padded[i : i + n] for n in range(1, 5) for i in range(len(padded) - n + 1)
    )
    return Counter(ngram for ngram in ngrams if not ngram.isspace())


def test_posterior_matches_unhashed_naive_bayes(spark, documents):
    examples = [("Abba, ab", "x"), ("ba", "x"), ("bab 1 é", "y")]

    def compute_joint_likelihood(language, ngrams):
        counts = sum(
            (count_ngrams(text) for text, lang in examples if lang == language),
            Counter(),
        )
        probs = (
            (counts[g] + 0.1) / (counts.total() + 0.1 * (2**17 - 1))
            for g in ngrams.elements()
        )
        return sum(lang == language for _, lang in examples) * math.prod(probs)

    model = fit_language_model(create_df(spark, examples, EXAMPLE_SCHEMA))
    x, y = (compute_joint_likelihood(language, count_ngrams("B")) for language in "xy")
    expected = (0, "x" if x > y else "y", pytest.approx(max(x, y) / (x + y), rel=1e-4))
    assert collect_sorted_rows(identify_language(documents(["B"]), model)) == [expected]


def test_handles_edge_case_rows(spark, documents):
    examples = [
        (prose(seed, 200, lang), lang) for lang in SYLLABLES for seed in range(3)
    ]
    examples = create_df(
        spark, [*examples, (None, "dd"), ("text", None)], EXAMPLE_SCHEMA
    )
    mixed_text = prose(7, 20_000, "aa") + " " + prose(7, 200_000, "bb")
    rows = [
        (0, None),
        (1, ""),
        (2, "12 ½ ?! 😀"),
        (3, "Жи"),
        (3, "Жи"),
        (None, mixed_text),
    ]
    model = fit_language_model(with_conflicting_columns(examples))
    predictions = identify_language(with_conflicting_columns(documents(rows)), model)
    assert model.languages == list(SYLLABLES)
    assert collect_sorted_rows(
        predictions.selectExpr("doc_id", "lang_pred", "round(score, 2)")
    ) == [
        (None, "bb", 1.0),
        *((doc_id, "und", 0.0) for doc_id in range(3)),
        *[(3, "cc", 1.0)] * 2,
    ]
    assert collect_sorted_rows(identify_language(documents([]), model)) == []


def test_ties_break_alphabetically_and_empty_model_predicts_undetermined(
    spark, documents
):
    examples = create_df(spark, [("same", "y"), ("same", "x")], EXAMPLE_SCHEMA)
    docs = documents(["same"])
    assert collect_sorted_rows(
        identify_language(docs, fit_language_model(examples))
    ) == [(0, "x", 0.5)]
    assert collect_sorted_rows(
        identify_language(docs, fit_language_model(examples.limit(0)))
    ) == [(0, "und", 0.0)]


def test_rejects_model_too_large_to_broadcast(spark):
    with pytest.raises(ValueError, match="languages"):
        fit_language_model(
            create_df(spark, [("a", "x"), ("b", "y")], EXAMPLE_SCHEMA), bits=26
        )


def test_held_out_accuracy(spark, sample_tables):
    docs = read_corpus_table(spark, sample_tables, "documents")
    predictions = queries.languages(spark, sample_tables).join(docs, "doc_id")
    rows = collect_sorted_rows(predictions, "doc_id", "held_out", "lang", "lang_pred")
    assert all(
        held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, held_out, *_ in rows
    )
    is_correct = [
        lang == predicted for _, held_out, lang, predicted in rows if held_out
    ]
    assert sum(is_correct) >= 0.97 * len(is_correct) > 100
