"""Rule-based URL filtering, falling back to empirical-Bayes host reputation when no rule matches.

A host's bad-page rate has a beta prior centered on the rate of its registered domain. The domain's
prior is centered on its suffix's rate, and the suffix's on the overall rate. Each level's
concentration is estimated by the method of moments. A host with many labelled pages is therefore
scored mostly on its own data, while one with few or none is shrunk toward its parent's rate.

Pages are pre-aggregated per host on the map side, so a hot host is one row in all later steps.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    regexp_extract,
    regexp_replace,
    sqrt,
    struct,
    translate,
    when,
)

from boothlog.llm.tables import materialize_to_storage

ALLOW, BLOCK = "allow", "block"
LEVELS = ("host", "domain", "suffix")
# Standard normal quantile for a one-sided 95 percent bound.
Z_95 = 1.645

# Includes common second-level labels used by country-code registries, as in co.uk and com.br.
_PUBLIC_SUFFIX_PATTERN = (
    r"(?:(?:ac|co|com|edu|gov|mil|ne|net|or|org)\.[a-z]{2}|[^.]+)\z"
)
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"
# Prior strength in pages: the minimum, the maximum, and the default when it cannot be estimated.
_WEAKEST = 2.0
_STRONGEST = 1_000.0
_UNKNOWN_STRENGTH = 10.0


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a host and its subdomains, on paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class ReputationModel:
    """The overall bad-page rate, plus the prior strength and node posteriors for each level.

    Each posterior row holds the node's name, its mean ``rate`` and its ``weight`` in pages.
    """

    overall_rate: float
    strengths: dict[str, float]
    posteriors: dict[str, DataFrame]


def fit_reputation(labels: DataFrame) -> ReputationModel:
    """Fit the model on ``url, bad`` rows, one per page, skipping rows without a host or label."""
    pages = _with_url_parts(labels.select("url", "bad")).filter(
        "host != '' AND bad IS NOT NULL"
    )
    nodes = pages.groupBy(*LEVELS).agg(
        count("*").cast("double").alias("pages"),
        count_if("bad").cast("double").alias("bad"),
    )
    evidence, strengths = {}, {}
    for depth, level in enumerate(LEVELS):
        evidence[level] = materialize_to_storage(nodes, f"{level}-evidence")
        strengths[level] = _estimate_prior_strength(
            evidence[level], LEVELS[depth + 1 :]
        )
        nodes = _pool_child_evidence(
            evidence[level], LEVELS[depth + 1 :], strengths[level]
        )
    total = nodes.first()
    overall_rate = ((total.bad or 0) + 0.5) / ((total.pages or 0) + 1)

    posteriors, parent = {}, None
    for level in reversed(LEVELS):
        if parent:
            nodes = evidence[level].join(posteriors[parent].drop("weight"), parent)
        else:
            nodes = evidence[level].withColumn("rate", lit(overall_rate))
        weight = col("pages") + strengths[level]
        rate = (col("bad") + strengths[level] * col("rate")) / weight
        posterior = nodes.select(level, rate.alias("rate"), weight.alias("weight"))
        posteriors[level], parent = (
            materialize_to_storage(posterior, f"{level}-posterior"),
            level,
        )
    return ReputationModel(overall_rate, strengths, posteriors)


def classify_urls(
    pages: DataFrame,
    reputation: ReputationModel,
    rules: Sequence[UrlRule] = (),
    max_bad_rate: float = 0.5,
    z: float = Z_95,
) -> DataFrame:
    """Classify each ``page_id, url`` row as allowed or blocked.

    Returns ``page_id, host, path, rule, verdict, bad_rate, lower_bound``.

    The host runs from the first ``://`` to ``/``, ``?`` or ``#``, with ASCII letters lowercased,
    and the path from there to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``.
    The longest matching rule applies, with ties broken by list order. If none matches, a page is
    blocked if its host's posterior rate, minus ``z`` standard deviations, exceeds ``max_bad_rate``.
    An unknown or empty host gets the prior of its nearest known ancestor. Rows are classified
    independently, so null and duplicate ids pass through. Other columns are ignored.
    """
    df = _with_url_parts(pages.select("page_id", "url")).drop("url")
    # An unknown node adds to its parent's uncertainty; ``certainty`` is 1 - correlation.
    rate = lit(reputation.overall_rate)
    certainty = lit(1.0)
    for level in reversed(LEVELS):
        posterior = reputation.posteriors[level].toDF(
            level, f"{level}_rate", f"{level}_weight"
        )
        df = df.join(posterior, level, "left")
        weight = col(f"{level}_weight")
        strength = reputation.strengths[level]
        rate = coalesce(f"{level}_rate", rate)
        certainty = coalesce(
            weight / (weight + 1), certainty * strength / (strength + 1)
        )
    lower_bound = greatest(
        rate - z * sqrt(rate * (1 - rate) * (1 - certainty)), lit(0.0)
    )
    reputation_verdict = when(lower_bound > max_bad_rate, BLOCK).otherwise(ALLOW)
    rule = _longest_matching_rule(rules)
    return df.select(
        "page_id",
        "host",
        "path",
        rule["name"].alias("rule"),
        coalesce(rule["verdict"], reputation_verdict).alias("verdict"),
        rate.alias("bad_rate"),
        lower_bound.alias("lower_bound"),
    )


def _with_url_parts(df: DataFrame) -> DataFrame:
    """Add ``host``, ``path``, ``domain`` and ``suffix``. An IP address is its own domain."""
    url = coalesce("url", lit(""))
    host, path = (
        regexp_extract(url, r"://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    hostname = regexp_replace("host", r"^.*@|\.?(:\d*)?\z", "")
    is_ip_address = hostname.rlike(r"^([\d.]+|\[.*\])\z")
    domain = regexp_extract(
        hostname, rf"(?:^|\.)((?:[^.]+\.)?{_PUBLIC_SUFFIX_PATTERN})", 1
    )
    suffix = regexp_extract("domain", rf"(?:^|\.)({_PUBLIC_SUFFIX_PATTERN})", 1)
    return (
        df.withColumns({"host": translate(host, _UPPER, _LOWER), "path": path})
        .withColumn("domain", when(is_ip_address, hostname).otherwise(domain))
        .withColumn("suffix", when(suffix.rlike(r"[\d\]]\z"), "").otherwise(suffix))
    )


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    """Return ``name, verdict`` of the longest rule matching ``host`` and ``path``, or null."""
    host, candidates = col("host"), []
    for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path)):
        host_matches = (host == rule.host) | host.endswith(f".{rule.host}")
        name = lit(rule.host + rule.path)
        verdict = lit(rule.verdict)
        rule_struct = struct(name.alias("name"), verdict.alias("verdict"))
        candidates.append(
            when(host_matches & col("path").startswith(rule.path), rule_struct)
        )
    return coalesce(
        *candidates, lit(None).cast("struct<name: string, verdict: string>")
    )


def _estimate_prior_strength(nodes: DataFrame, parent_keys: Sequence[str]) -> float:
    """Estimate the beta-binomial concentration of nodes around their parents using ANOVA."""
    pages, bad = col("pages"), col("bad")
    parent_stats = nodes.groupBy(*parent_keys).agg(
        (count("*") - 1).alias("siblings"),
        (F.sum(bad * bad / pages) - F.sum(bad) ** 2 / F.sum(pages)).alias("between"),
        F.sum(bad - bad * bad / pages).alias("within"),
        F.sum(pages - 1).alias("repeats"),
        (F.sum(pages) - F.sum(pages * pages) / F.sum(pages)).alias("size"),
    )
    totals = parent_stats.drop(*parent_keys).groupBy().sum().first()
    dof_between, ss_between, ss_within, dof_within, effective_size = totals
    if (
        not effective_size
        or dof_between < 1
        or dof_within < 1
        or ss_between + ss_within < 1e-9
    ):
        return _UNKNOWN_STRENGTH
    var_within = ss_within / dof_within
    var_between = (ss_between - dof_between * var_within) / effective_size
    return (
        min(max(var_within / var_between, _WEAKEST), _STRONGEST)
        if var_between > 0
        else _STRONGEST
    )


def _pool_child_evidence(
    nodes: DataFrame, parent_keys: Sequence[str], strength: float
) -> DataFrame:
    """Sum child counts per parent, down-weighted because each child's pages are correlated."""
    page_weight = (strength + 1) / (col("pages") + strength)
    sums = (F.sum(col(name) * page_weight).alias(name) for name in ("pages", "bad"))
    return nodes.groupBy(*parent_keys).agg(*sums)
