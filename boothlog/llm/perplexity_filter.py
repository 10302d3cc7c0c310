"""Quality filtering by perplexity under a model of trusted text, with per-language thresholds.

Perplexity is biased low on training data, so a fifth of the trusted texts is held out and the
thresholds are based on their quantiles. Almost nothing is therefore dropped from a clean corpus.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, exp, lit, pmod, xxhash64

from boothlog.llm.kneser_ney import fit_trigram_model, compute_log_perplexities
from boothlog.llm.tables import mark_trusted, materialize_to_storage
from boothlog.operators.joins import null_safe_join
from boothlog.operators.quantiles import exact_quantiles

HELD_OUT_ONE_IN = 5

_BINS_PER_NAT = 100


@dataclass(frozen=True)
class PerplexityThresholdConfig:
    """Settings for per-language perplexity thresholds.

    A language's threshold is ``slack`` times the perplexity ``quantile`` of its held-out trusted
    texts. The global quantile is blended in with weight ``prior_documents``, which stabilizes
    languages with few held-out texts and is the fallback for those with none. If junk labels are
    provided, the factor is tuned between 1 and ``slack`` to minimize misclassifications.
    """

    quantile: float = 0.99
    slack: float = 3.0
    prior_documents: int = 20


def evaluate_perplexity(
    docs: DataFrame,
    trusted: DataFrame,
    config: PerplexityThresholdConfig = PerplexityThresholdConfig(),
    junk: DataFrame | None = None,
) -> DataFrame:
    """Return ``doc_id, lang, perplexity, max_perplexity, kept`` per ``doc_id, text, lang`` row.

    ``trusted`` holds the ``doc_id`` of good documents, and ``junk`` that of bad documents, which
    are used to tighten the thresholds. Each text is scored in full and kept if its perplexity is at
    or below its threshold. Null texts and texts without words have null perplexity and are
    rejected. Without held-out texts, the threshold is null and all scored texts are kept. A null
    language is treated as its own language. Rows with a null id are scored but never trusted, and
    rows with the same id share a score. Other columns are ignored.
    """
    return _score_and_flag_documents(docs, trusted, config, junk).drop("key")


def filter_by_perplexity(
    docs: DataFrame,
    trusted: DataFrame,
    config: PerplexityThresholdConfig = PerplexityThresholdConfig(),
    junk: DataFrame | None = None,
) -> DataFrame:
    """Return the rows that ``evaluate_perplexity`` marks as kept, with all their columns."""
    rejected = (
        _score_and_flag_documents(docs, trusted, config, junk)
        .filter("NOT kept")
        .select("key")
    )
    return docs.join(rejected, _document_key() == rejected["key"], "anti")


def _score_and_flag_documents(
    docs: DataFrame,
    trusted: DataFrame,
    config: PerplexityThresholdConfig,
    junk: DataFrame | None,
) -> DataFrame:
    # Split by text hash so that duplicates cannot leak between the training and held-out sets.
    is_held_out = (pmod(xxhash64("text"), lit(HELD_OUT_ONE_IN)) == 0).alias("spare")
    keyed = docs.select(
        "doc_id", "lang", "text", _document_key().alias("key"), is_held_out
    )
    labelled = mark_trusted(keyed, trusted)
    scores = compute_log_perplexities(
        keyed, fit_trigram_model(labelled.filter("trusted AND NOT spare"))
    )

    scored = materialize_to_storage(
        labelled.drop("text").join(scores, "key", "left"), "perplexities"
    )
    by_language, global_log_quantile = _fit_log_thresholds(
        scored.filter("trusted AND spare"), config
    )
    scored = null_safe_join(scored, by_language, ["lang"], "left")
    log_quantile = coalesce("log_limit", lit(global_log_quantile).cast("double"))
    score = col("log_perplexity")
    log_threshold = log_quantile + _fit_log_slack(
        scored, score - log_quantile, config, junk
    )
    return scored.select(
        "doc_id",
        "lang",
        exp(score).alias("perplexity"),
        exp(log_threshold).alias("max_perplexity"),
        coalesce(score <= log_threshold, score.isNotNull()).alias("kept"),
        "key",
    )


def _document_key() -> Column:
    return coalesce(col("doc_id").cast("bigint"), xxhash64("text", "lang"))


def _fit_log_slack(
    scored: DataFrame,
    excess: Column,
    config: PerplexityThresholdConfig,
    junk: DataFrame | None,
) -> float:
    """Return the log slack factor that minimizes misclassifications; ties go to the largest."""
    best_log_slack = math.log(config.slack)
    if junk is None:
        return best_log_slack
    # Upweight held-out texts so that they also represent the trusted texts used for training.
    held_out = scored.filter("trusted AND spare").withColumn(
        "gain", lit(-HELD_OUT_ONE_IN)
    )
    junk_docs = (
        scored.filter("NOT trusted")
        .join(junk, "doc_id", "semi")
        .withColumn("gain", lit(1))
    )
    gains = (
        held_out.unionByName(junk_docs)
        .filter((excess > 0) & (excess <= best_log_slack))
        .groupBy((ceil(excess * _BINS_PER_NAT) - 1).alias("edge"))
        .agg(F.sum("gain"))
        .collect()
    )
    cumulative_gain = best_gain = 0
    for bin_edge, gain in sorted(gains, reverse=True):
        cumulative_gain += gain
        if cumulative_gain > best_gain:
            best_log_slack = bin_edge / _BINS_PER_NAT
            best_gain = cumulative_gain
    return best_log_slack


def _fit_log_thresholds(
    held_out: DataFrame, config: PerplexityThresholdConfig
) -> tuple[DataFrame, float | None]:
    """Return the smoothed log-perplexity quantile per held-out language, and the global one."""
    bins = held_out.select(
        "lang", ceil(col("log_perplexity") * _BINS_PER_NAT).alias("bin")
    )
    quantiles = {"quantile": config.quantile}
    global_quantile = exact_quantiles(bins, [], "bin", quantiles).first().quantile
    prior = config.prior_documents
    count = col("count")
    smoothed = (count * col("quantile") + prior * (global_quantile or 0)) / (
        count + prior
    )
    by_language = exact_quantiles(bins, ["lang"], "bin", quantiles)
    by_language = by_language.select(
        "lang", (smoothed / _BINS_PER_NAT).alias("log_limit")
    )
    return (
        materialize_to_storage(by_language, "limits"),
        global_quantile and global_quantile / _BINS_PER_NAT,
    )
