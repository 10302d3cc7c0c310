"""Quality filtering by repetition thresholds and a trusted-to-raw likelihood ratio.

Unigrams and bigrams are hashed into buckets and counted over both the trusted documents and the
full corpus. A document's score is the mean log ratio of the two multinomials over its n-grams.
See Xie et al., "Data Selection for Language Models via Importance Resampling" (2023).

The threshold is set a margin below a low quantile of the trusted documents' scores. These scores
are computed out of fold, because a model is biased towards its own training data.

Only built-in Spark functions are used. Fitting shuffles one row per bucket, fold and task; scoring
needs no shuffle.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    arrays_zip,
    coalesce,
    col,
    concat_ws,
    exists,
    explode,
    floor,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    pmod,
    regexp_count,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from boothlog.llm.tables import WORD_PATTERN, mark_trusted, evaluate_once, split_words
from boothlog.operators.quantiles import exact_quantiles

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5
# A text is rejected if it scores more than the margin below this quantile of the trusted scores.
TRUSTED_QUANTILE = 0.001
LOG_RATIO_MARGIN = 0.1

_FOLDS = 5
_BINS_PER_NAT = 1_000
_SYMBOL_PATTERN = "[#*$%&|<>]"


@dataclass(frozen=True)
class NgramRatios:
    """The log ratio of trusted to raw probability for each hash bucket.

    ``min_log_ratio`` is the minimum mean log ratio a text needs to pass the filter.
    """

    log_ratios: Sequence[float]
    min_log_ratio: float = -math.inf


def fit_ngram_ratios(
    docs: DataFrame,
    trusted_ids: DataFrame,
    num_buckets: int = 16_384,
    pseudo_count: float = 2.0,
) -> NgramRatios:
    """Fit n-gram log ratios of the documents listed in ``trusted_ids`` against all ``docs``.

    Raw counts are scaled to the trusted total before both are smoothed with ``pseudo_count``, so
    sparse buckets have a ratio near 1. With no trusted text, all ratios are 1. The threshold is
    fitted on all trusted texts with at least ``MIN_WORDS`` tokens, and is -inf if there are none.
    """
    labelled = mark_trusted(docs.select("doc_id", "text"), trusted_ids)
    # Hash the text so that duplicates share a fold. Untrusted texts get a null fold.
    fold = when(col("trusted"), pmod(xxhash64("text"), lit(_FOLDS)))
    labelled = labelled.withColumn("fold", fold)
    bigrams = arrays_zip("token", _next_tokens(col("token")).alias("follower"))
    buckets = array(*_ngram_buckets(col("token"), col("follower"), num_buckets))
    histogram = (
        labelled.select("fold", evaluate_once(_tokenize_text()).alias("token"))
        .select("fold", inline(bigrams))
        .select("fold", explode(buckets).alias("bucket"))
        .dropna(subset="bucket")
        .groupBy("bucket", "fold")
        .count()
        .fillna({"fold": _FOLDS})
        .toArrow()
    )
    counts = np.zeros((_FOLDS + 1, num_buckets), np.int64)
    counts[histogram["fold"].to_numpy(), histogram["bucket"].to_numpy()] = histogram[
        "count"
    ].to_numpy()
    raw_counts = counts.sum(axis=0).tolist()

    def compute_log_ratios(held_out_fold: int | None = None) -> list[float]:
        target_counts = (
            counts[[n for n in range(_FOLDS) if n != held_out_fold]]
            .sum(axis=0)
            .tolist()
        )
        scale = sum(target_counts) / max(sum(raw_counts), 1)
        return [
            round(math.log((target + pseudo_count) / (raw * scale + pseudo_count)), 6)
            for raw, target in zip(raw_counts, target_counts)
        ]

    fold_models = [
        NgramRatios(compute_log_ratios(fold_id)) for fold_id in range(_FOLDS)
    ]
    return NgramRatios(
        compute_log_ratios(),
        _fit_min_log_ratio(labelled.filter("trusted"), fold_models),
    )


def judge_quality(
    docs: DataFrame, ratios: NgramRatios, min_log_ratio: float | None = None
) -> DataFrame:
    """Return the id, quality metrics and filter decision for each ``doc_id, text`` row.

    * ``n_words`` and ``word_chars``: words split on ASCII whitespace, and their total code points.
    * ``n_symbols``: occurrences of the characters ``#*$%&|<>``.
    * ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    * ``n_repeat_words``: words covered by a 5-gram that occurs at least twice.
    * ``base_failed``: the text has fewer than 10 words, or more than 20 percent are repeated.
    * ``kept``: ``base_failed`` is false and ``log_ratio >= min_log_ratio``. The threshold is
      inclusive and defaults to the fitted value.

    Null or blank texts get zero counts and a null ratio, and fail. Each row is scored independently
    on its full text, so null and duplicate ids pass through. Other columns are ignored.
    """
    table = _ratio_tables(docs.sparkSession, [ratios])[0]
    input_df = docs.select("doc_id", "text", table.alias("table"))
    scored_df = input_df.select(
        "doc_id", _evaluate_quality(ratios, min_log_ratio).alias("verdict")
    )
    # The slice stops the optimizer from inferring a filter that would score every text again.
    return scored_df.select("doc_id", inline(F.slice("verdict", 1, 1)))


def drop_low_quality(
    docs: DataFrame, ratios: NgramRatios, min_log_ratio: float | None = None
) -> DataFrame:
    """Filter to the rows that ``judge_quality`` marks as ``kept``, preserving all columns."""
    table = _ratio_tables(docs.sparkSession, [ratios])[0]
    input_df = docs.select(struct("*").alias("row"), "text", table.alias("table"))
    passes_filter = exists(
        _evaluate_quality(ratios, min_log_ratio), lambda result: result["kept"]
    )
    return input_df.filter(passes_filter).select("row.*")


def _fit_min_log_ratio(
    trusted_docs: DataFrame, fold_models: Sequence[NgramRatios]
) -> float:
    """Fit the threshold from the out-of-fold scores of trusted ``fold, text`` rows."""
    tokens = col("tokens")
    score = _mean_log_ratio(tokens, col("table"), len(fold_models[0].log_ratios))
    bins = (
        trusted_docs.select("fold", evaluate_once(_tokenize_text()).alias("tokens"))
        .filter(size(tokens) >= MIN_WORDS)
        .withColumn(
            "table", _ratio_tables(trusted_docs.sparkSession, fold_models)[col("fold")]
        )
        .select(floor(score * _BINS_PER_NAT).alias("bin"))
        .select(evaluate_once(col("bin")).alias("bin"))
    )
    quantile_bin = (
        exact_quantiles(bins, [], "bin", {"low": TRUSTED_QUANTILE}).first().low
    )
    return (
        -math.inf
        if quantile_bin is None
        else quantile_bin / _BINS_PER_NAT - LOG_RATIO_MARGIN
    )


def _ratio_tables(spark: SparkSession, models: Sequence[NgramRatios]) -> Column:
    """Return an array of each model's log ratios as a scalar subquery, sent to tasks as data.

    A literal would be inlined in the query plan description, which Spark regenerates after every
    shuffle and retains in memory long after the query has finished.
    """
    tables = pa.array(
        [[list(m.log_ratios) for m in models]], pa.list_(pa.list_(pa.float64()))
    )
    return spark.createDataFrame(pa.table({"tables": tables})).scalar()


def _mean_log_ratio(tokens: Column, table: Column, num_buckets: int) -> Column:
    """Return the mean log ratio over unigrams and bigrams, or null if there are no tokens."""

    def compute_mean(tokens: Column, table: Column) -> Column:
        def score_ngrams(token: Column, next_token: Column) -> Column:
            unigram, bigram = _ngram_buckets(token, next_token, num_buckets)
            return table[unigram] + coalesce(table[bigram], lit(0.0))

        terms = zip_with(tokens, _next_tokens(tokens), score_ngrams)
        total = aggregate(terms, lit(0.0), lambda acc, term: acc + term)
        return when(size(tokens) > 0, total / (2 * size(tokens) - 1))

    return zip_with(array(tokens), array(table), compute_mean)[0]


def _evaluate_quality(ratios: NgramRatios, min_log_ratio: float | None) -> Column:
    """Evaluate the ``text`` and ``table`` columns, returning an array of one result struct.

    Reused subexpressions are bound to lambda variables.
    """
    if min_log_ratio is None:
        min_log_ratio = ratios.min_log_ratio

    def compute_metrics(words: Column) -> Column:
        lines = F.filter(
            split(_text_or_empty(), "\n"), lambda line: line.rlike(WORD_PATTERN)
        )
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(_text_or_empty(), lit(_SYMBOL_PATTERN)),
            "n_dup_lines": transform(array(lines), _count_repeats)[0],
            "n_repeat_words": transform(
                array(_hash_word_windows(words)), _count_repeated_words
            )[0],
        }
        log_ratio = _mean_log_ratio(
            _tokenize_text(), col("table"), len(ratios.log_ratios)
        )
        fields = (count.cast("bigint").alias(name) for name, count in counts.items())
        return struct(*fields, log_ratio.alias("log_ratio"))

    def apply_rules(metrics: Column) -> Column:
        is_repetitive = (
            100 * metrics["n_repeat_words"] > MAX_REPEAT_PERCENT * metrics["n_words"]
        )
        base_failed = (metrics["n_words"] < MIN_WORDS) | is_repetitive
        return (
            metrics.dropFields("log_ratio")
            .withField("base_failed", base_failed)
            .withField("kept", ~base_failed & (metrics["log_ratio"] >= min_log_ratio))
            .withField("log_ratio", metrics["log_ratio"])
        )

    return transform(
        transform(array(split_words(_text_or_empty())), compute_metrics), apply_rules
    )


def _text_or_empty() -> Column:
    return coalesce("text", lit(""))


def _tokenize_text() -> Column:
    """Split ``text`` into words, treating each run of ASCII punctuation as a separate token."""
    return split_words(regexp_replace(_text_or_empty(), r"\p{Punct}+", " $0 "))


def _next_tokens(tokens: Column) -> Column:
    return F.slice(tokens, 2, size(tokens))


def _ngram_buckets(
    token: Column, next_token: Column, num_buckets: int
) -> tuple[Column, Column]:
    """Return the unigram and bigram hash buckets. The bigram bucket is null for the last token."""
    unigram, bigram = (
        pmod(F.hash(*ngram), lit(num_buckets))
        for ngram in ([token], [token, next_token])
    )
    return unigram, when(next_token.isNotNull(), bigram)


def _hash_word_windows(words: Column) -> Column:
    """Return a 64-bit hash of each sliding window of five words."""
    num_windows = greatest(size(words) - (REPEAT_WINDOW - 1), lit(0))
    shifted = (F.slice(words, start + 1, num_windows) for start in range(REPEAT_WINDOW))
    return transform(arrays_zip(*shifted), lambda window: xxhash64(window))


def _count_repeats(values: Column) -> Column:
    return size(values) - size(array_distinct(values))


def _count_repeated_words(windows: Column) -> Column:
    """Count the words covered by duplicate windows, sorting so that duplicates are adjacent."""

    def find_duplicate_starts(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            prev_hash, next_hash = (
                get(sorted_entries, index + step)["window"] for step in (-1, 1)
            )
            return (entry["window"] == prev_hash) | (entry["window"] == next_hash)

        return sort_array(F.filter(sorted_entries, is_duplicate)["start"])

    def count_covered(starts: Column) -> Column:
        def count_newly_covered(start: Column, index: Column) -> Column:
            return least(start - get(starts, index - 1), lit(REPEAT_WINDOW))

        return aggregate(
            transform(starts, count_newly_covered), lit(0), lambda acc, n: acc + n
        )

    entries = transform(
        windows, lambda w, i: struct(w.alias("window"), i.alias("start"))
    )
    count = transform(
        transform(array(sort_array(entries)), find_duplicate_starts), count_covered
    )[0]
    return when(_count_repeats(windows) > 0, count).otherwise(0)
