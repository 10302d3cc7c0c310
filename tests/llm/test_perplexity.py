"""Test the sharded Kneser-Ney model against an in-memory reference, and the perplexity filter."""

import math
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import avg, col, lit

from boothlog.llm.kneser_ney import fit_trigram_model, compute_log_perplexities
from boothlog.llm.perplexity_filter import (
    PerplexityThresholdConfig,
    filter_by_perplexity,
    evaluate_perplexity,
)
from boothlog.llm.quality_rules import NgramRatios, judge_quality
from boothlog.llm.tables import WORD_PATTERN, read_corpus_table, read_trusted_ids
from boothlog.llm.trigrams import VOCABULARY_SIZE
from tests.comparison import collect_sorted_rows
from tests.llm.clashes import with_conflicting_columns
from tests.llm.made_up import EDGE_CASE_TEXTS, replace_random_words, junk, prose
from tests.made_up import create_df

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string"


def trigrams(text):
    words = ["<s>", "<s>", *re.findall(WORD_PATTERN, text or ""), "</s>"]
    return list(zip(words, words[1:], words[2:])) if len(words) > 3 else []


class ReferenceTrigramModel:
    def __init__(self, texts):
        counts, self.orders = (
            Counter(ngram for text in texts for ngram in trigrams(text)),
            {},
        )
        for order in (3, 2, 1):
            n = Counter(counts.values())
            y = n[1] / (n[1] + 2 * n[2])
            discounts = [0, *(k - (k + 1) * y * n[k + 1] / n[k] for k in (1, 2, 3))]
            counts_by_context = defaultdict(Counter)
            for ngram, count in counts.items():
                counts_by_context[ngram[:-1]][ngram[-1]] = count
            self.orders[order] = dict(counts_by_context), discounts
            counts = Counter(ngram[1:] for ngram in counts)

    def chance(self, ngram):
        if not ngram:
            return 1 / VOCABULARY_SIZE
        counts_by_context, discounts = self.orders[len(ngram)]
        word_counts = counts_by_context.get(ngram[:-1])
        lower_order_prob = self.chance(ngram[1:])
        if not word_counts:
            return lower_order_prob
        backoff_mass = sum(discounts[min(count, 3)] for count in word_counts.values())
        count = word_counts[ngram[-1]]
        return (
            count - discounts[min(count, 3)] + backoff_mass * lower_order_prob
        ) / word_counts.total()

    def log_perplexity(self, text):
        return -sum(math.log(self.chance(ngram)) for ngram in trigrams(text)) / len(
            trigrams(text)
        )


@pytest.mark.parametrize("shard_tokens, passes", [(1_000_000, 1), (40, 2)])
def test_scores_match_reference_model(documents, shard_tokens, passes):
    training_texts = [
        *(prose(seed, 150) for seed in range(20)),
        *[prose(0, 60)] * 2,
        prose(0, 20),
    ]
    training_texts += [prose(1, 150), "ri " * 300, None]
    texts = [*EDGE_CASE_TEXTS, prose(0), prose(50), junk(0), "ri " * 2_000, "ri ri to"]
    reference = ReferenceTrigramModel(training_texts)
    model = fit_trigram_model(documents(training_texts), shard_tokens)
    result_df = compute_log_perplexities(
        documents(texts).toDF("key", "text"), model, passes
    )
    expected = {
        key: reference.log_perplexity(t) for key, t in enumerate(texts) if trigrams(t)
    }
    assert dict(collect_sorted_rows(result_df)) == pytest.approx(expected, abs=1e-5)

    words = list(reference.orders[1][0][()])
    unseen_mass = (VOCABULARY_SIZE - len(words)) * reference.chance(("ri", "ri", "?"))
    assert sum(
        reference.chance(("ri", "ri", word)) for word in words
    ) + unseen_mass == pytest.approx(1)


def test_hot_key_is_distributed_across_shards(documents):
    text = " ".join(f"hot word{i}" for i in range(5_000))
    shard_sizes = [
        size
        for size, in collect_sorted_rows(
            fit_trigram_model(documents([text]), 500).trigrams, "size"
        )
    ]
    assert sum(shard_sizes) > 9_900 and max(shard_sizes) < 700


def test_drops_junk_and_keeps_edge_case_rows_with_clean_text(spark, ids):
    clean_rows = [(seed, prose(seed), "aa") for seed in range(150)]
    clean_rows += [clean_rows[0], (None, prose(150), "aa"), (151, prose(151), None)]
    clean_rows.append((152, prose(152, 60_000), "unknown"))
    junk_rows = [
        (200, junk(0), "aa"),
        (None, junk(1), "aa"),
        (201, None, "aa"),
        (202, " ", None),
    ]
    docs = with_conflicting_columns(
        create_df(spark, clean_rows + junk_rows, DOCUMENT_SCHEMA)
    )
    filtered_df = filter_by_perplexity(docs, ids([*range(100), 0, None]))
    assert filtered_df.columns == docs.columns
    assert collect_sorted_rows(
        filtered_df, "doc_id", "text", "lang"
    ) == collect_sorted_rows(create_df(spark, clean_rows, DOCUMENT_SCHEMA))


def test_threshold_is_fitted_per_language(spark, ids):
    plain_rows = [(seed, "a b c " * (10 + seed), "plain") for seed in range(60)]
    varied_rows = [(seed, prose(seed), "varied") for seed in range(60, 120)]
    docs = create_df(
        spark, [*plain_rows, *varied_rows, (120, prose(120), "plain")], DOCUMENT_SCHEMA
    )
    result_df = evaluate_perplexity(
        docs, ids(range(120)), PerplexityThresholdConfig(prior_documents=1)
    )
    thresholds = dict(collect_sorted_rows(result_df, "lang", "max_perplexity"))
    assert 10 * thresholds["plain"] < thresholds["varied"]
    assert collect_sorted_rows(result_df.filter("NOT kept"), "doc_id") == [(120,)]


def test_labelled_junk_lowers_threshold(documents, ids):
    # Synthetic junk: prose in which some words are replaced by gibberish.
    corrupted_texts = [
        replace_random_words(prose(seed, 400), 36, seed) for seed in range(200, 240)
    ]
    docs = documents([*(prose(seed, 400) for seed in range(200)), *corrupted_texts])
    docs = docs.withColumn("lang", lit("aa"))
    trusted_ids = ids(range(150))
    assert (
        evaluate_perplexity(docs, trusted_ids).filter("kept AND doc_id >= 200").count()
        > 20
    )
    result_df = evaluate_perplexity(
        docs, trusted_ids, junk=ids([*range(200, 230), None])
    )
    kept_ids = {
        doc_id for doc_id, in collect_sorted_rows(result_df.filter("kept"), "doc_id")
    }
    assert kept_ids >= set(range(200)) and len(kept_ids) <= 202


def test_keeps_all_texts_with_words_when_trusted_set_is_empty(documents, ids):
    docs = documents([junk(0), None]).withColumn("lang", lit("aa"))
    result_df = evaluate_perplexity(docs, ids([]))
    assert collect_sorted_rows(result_df, "doc_id", "max_perplexity", "kept") == [
        (0, None, True),
        (1, None, False),
    ]
    assert collect_sorted_rows(evaluate_perplexity(docs.limit(0), ids([0]))) == []


def test_predictions_match_held_out_labels(spark, large_tables):
    docs = read_corpus_table(spark, large_tables, "documents")
    result_df = evaluate_perplexity(
        docs, read_trusted_ids(spark, large_tables).filter("doc_id % 2 = 0")
    )
    labels = read_corpus_table(spark, large_tables, "labels").filter("doc_id % 2 = 1")
    # Text that repeats one common word has low perplexity; the repetition rule handles that case.
    base_passed_ids = (
        judge_quality(docs, NgramRatios([0.0]))
        .filter("NOT base_failed")
        .select("doc_id")
    )
    by_quality = (
        result_df.join(labels, "doc_id")
        .join(base_passed_ids, "doc_id")
        .groupBy("quality")
    )
    (_, junk_keep_rate), (_, clean_keep_rate) = collect_sorted_rows(
        by_quality.agg(avg(col("kept").cast("int")))
    )
    assert junk_keep_rate < 0.05 and clean_keep_rate > 0.995
