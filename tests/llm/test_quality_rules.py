"""Test metrics against brute force, and likelihood ratios against known values and labels."""

import math
import random
import re
from collections import Counter

import pytest

from boothlog.llm.quality_rules import (
    NgramRatios,
    drop_low_quality,
    fit_ngram_ratios,
    judge_quality,
)
from boothlog.llm.tables import (
    WORD_PATTERN,
    mark_trusted,
    read_corpus_table,
    read_trusted_ids,
)
from boothlog.operators.quantiles import exact_quantiles
from tests.comparison import collect_sorted_rows
from tests.llm.clashes import with_conflicting_columns
from tests.llm.made_up import EDGE_CASE_TEXTS, junk, prose

NEUTRAL_RATIOS = NgramRatios([0.0])
METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def compute_reference_metrics(text):
    text = text or ""
    words = re.findall(WORD_PATTERN, text)
    lines = [line for line in text.split("\n") if re.search(WORD_PATTERN, line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            i + j
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for j in range(5)
        }
    )
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text),
        len(lines) - len(set(lines)),
        n_repeat_words,
        len(words) < 10 or 100 * n_repeat_words > 20 * len(words),
    )


def test_metrics_match_brute_force(documents):
    rng, fragments = random.Random(0), [
        "a ",
        "b ",
        "a ",
        "b\t",
        "\n",
        "\r\n",
        "<#> ",
        "é😀 ",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=length)) for length in range(120)),
    ]
    texts.append(prose(0, 40_000) + " " + prose(0, 9_000))
    result_df = judge_quality(
        with_conflicting_columns(documents(texts)), NEUTRAL_RATIOS
    )
    assert collect_sorted_rows(result_df, "doc_id", *METRIC_COLUMNS) == [
        (i, *compute_reference_metrics(t)) for i, t in enumerate(texts)
    ]


def test_thresholds_are_inclusive(documents):
    def make_text(num_words):
        return " ".join(f"w{i}" for i in range(num_words))

    texts = [
        make_text(9),
        make_text(10),
        f"{make_text(45)} {make_text(5)}",
        f"{make_text(44)} {make_text(5)}",
    ]
    result_df = judge_quality(documents(texts), NgramRatios([-0.5]), min_log_ratio=-0.5)
    assert collect_sorted_rows(result_df, "doc_id", "kept") == [
        (0, False),
        (1, True),
        (2, True),
        (3, False),
    ]


def test_log_ratio_matches_hand_computed_values(documents, ids):
    docs = documents(["a b", "a!", None])
    ratios = fit_ngram_ratios(docs, ids([0, 0, None, 9]), pseudo_count=1)
    expected = [2 / 3 * math.log(2 / 1.5), 2 / 3 * math.log(1 / 1.5), None]
    actual = [
        ratio
        for _, ratio in collect_sorted_rows(
            judge_quality(docs, ratios), "doc_id", "log_ratio"
        )
    ]
    assert actual == pytest.approx(expected, abs=1e-5)


def test_drops_junk_and_keeps_edge_case_rows_with_clean_text(documents, ids):
    clean_rows = [
        *((seed, prose(seed)) for seed in range(60)),
        (None, prose(60)),
        (1, prose(1)),
    ]
    docs = with_conflicting_columns(
        documents([*clean_rows, *((100 + seed, junk(seed)) for seed in range(8))])
    )
    filtered_df = drop_low_quality(docs, fit_ngram_ratios(docs, ids(range(20))))
    assert filtered_df.columns == docs.columns
    assert collect_sorted_rows(filtered_df, "doc_id", "text") == collect_sorted_rows(
        documents(clean_rows)
    )


def test_threshold_fitted_on_trusted_text_drops_junk_mixed_with_prose(documents, ids):
    mixed_texts = [f"{junk(seed, 15)}\n{prose(seed, 60)}" for seed in range(200, 230)]
    docs = documents([*map(prose, range(200)), *mixed_texts])
    result_df = judge_quality(docs, fit_ngram_ratios(docs, ids(range(100))))
    rows = collect_sorted_rows(result_df, "doc_id", "log_ratio", "kept")
    assert all(ratio > -math.log(2) for _, ratio, _ in rows)
    assert [doc_id for doc_id, _, kept in rows if kept] == list(range(200))


def test_only_base_rules_apply_when_trusted_set_is_empty(documents, ids):
    docs = documents([junk(0), "short"])
    result_df = judge_quality(docs, fit_ngram_ratios(docs, ids([])))
    assert collect_sorted_rows(result_df, "doc_id", "kept") == [(0, True), (1, False)]
    assert (
        collect_sorted_rows(
            judge_quality(documents([]), fit_ngram_ratios(documents([]), ids([1])))
        )
        == []
    )


def test_large_trusted_set_uses_shuffle_join_with_same_result(
    documents, ids, configure, capsys
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    docs = documents(["a", "b", (None, "c")])
    trusted_ids = ids([1, 1, None])
    shuffle_join_df = mark_trusted(docs, trusted_ids, max_broadcast_ids=2)
    shuffle_join_df.explain()
    assert "Broadcast" not in capsys.readouterr().out
    assert collect_sorted_rows(shuffle_join_df) == collect_sorted_rows(
        mark_trusted(docs, trusted_ids)
    )


def test_scoring_plan_has_no_python_udf_or_shuffle(spark, sample_tables, capsys):
    judge_quality(
        read_corpus_table(spark, sample_tables, "documents"), NEUTRAL_RATIOS
    ).explain()
    assert not re.search("Exchange|Python|Arrow|Pandas", capsys.readouterr().out)


def test_threshold_fitting_plan_does_not_grow_with_model_size(
    documents, ids, monkeypatch, capsys
):
    def explain_and_compute_quantiles(df, *args):
        df.explain(extended=True)
        return exact_quantiles(df, *args)

    def get_plan_length(num_buckets):
        fit_ngram_ratios(documents([prose(0), junk(0)]), ids([0]), num_buckets)
        return len(capsys.readouterr().out)

    monkeypatch.setattr(
        "boothlog.llm.quality_rules.exact_quantiles", explain_and_compute_quantiles
    )
    assert get_plan_length(16_384) < 1.5 * get_plan_length(16)


@pytest.mark.parametrize("operator", [judge_quality, drop_low_quality])
def test_scoring_plan_does_not_grow_with_model_size(operator, documents, capsys):
    def get_plan_length(num_buckets):
        operator(documents([prose(0)]), NgramRatios([0.125] * num_buckets)).explain(
            extended=True
        )
        return len(capsys.readouterr().out)

    assert get_plan_length(16_384) < 1.5 * get_plan_length(16)


@pytest.mark.parametrize("operator", [judge_quality, drop_low_quality])
def test_each_text_is_scored_once(operator, spark, capsys):
    docs = spark.range(2).selectExpr("id AS doc_id", "string(id) AS text")
    operator(docs, NEUTRAL_RATIOS).explain()
    assert capsys.readouterr().out.count("{Punct}") == 1


def test_predictions_match_held_out_labels(spark, sample_tables):
    docs = read_corpus_table(spark, sample_tables, "documents")
    ratios = fit_ngram_ratios(
        docs, read_trusted_ids(spark, sample_tables).where("doc_id % 2 = 0")
    )
    labels = read_corpus_table(spark, sample_tables, "labels").where("doc_id % 2 = 1")
    result_df = (
        judge_quality(docs, ratios).where("NOT base_failed").join(labels, "doc_id")
    )
    assert set(collect_sorted_rows(result_df, "quality", "kept")) == {
        (0, False),
        (1, True),
    }
