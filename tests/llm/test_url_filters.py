"""Test URL parsing, rule matching and host reputation. All hosts and outcomes are synthetic."""

import numpy as np
import pytest

from boothlog.llm import queries
from boothlog.llm.page_outcomes import label_pages
from boothlog.llm.url_filters import (
    ALLOW,
    BLOCK,
    UrlRule,
    fit_reputation,
    classify_urls,
)
from tests.comparison import collect_sorted_rows
from tests.llm.clashes import with_conflicting_columns
from tests.llm.made_up import junk, prose
from tests.made_up import create_df


@pytest.fixture(scope="module")
def no_reputation(spark):
    return fit_reputation(outcomes(spark, {}))


def outcomes(spark, host_counts):
    """Build page outcomes from ``{host: (bad pages, total pages)}``, plus a few invalid rows."""
    rows = [
        (f"http://{host}/", page_index < bad_count)
        for host, (bad_count, total_count) in host_counts.items()
        for page_index in range(total_count)
    ]
    invalid_rows = [
        (None, True),
        ("no address", True),
        ("http://unlabelled.test/", None),
    ]
    return create_df(spark, rows + invalid_rows, "url string, bad boolean")


def pages(spark, urls):
    return with_conflicting_columns(
        create_df(spark, enumerate(urls), "page_id bigint, url string")
    )


def test_parses_urls_and_matches_rules(spark, no_reputation):
    expected = {
        None: ("", "", None, ALLOW),
        "example.net/": ("", "", None, ALLOW),
        "http://NET/": ("net", "/", "net/", BLOCK),
        "http://a.net": ("a.net", "", None, ALLOW),
        "http://a.net?q=/x": ("a.net", "", None, ALLOW),
        "http://a.net:80/": ("a.net:80", "/", None, ALLOW),
        "http://planet/": ("planet", "/", None, ALLOW),
        "://É.Example.NET/en/A?b#c": (
            "É.example.net",
            "/en/A",
            "example.net/en/",
            ALLOW,
        ),
        "x://myexample.net/en/#://": ("myexample.net", "/en/", "net/", BLOCK),
        "x://example.net/EN/\n": ("example.net", "/EN/\n", "net/", BLOCK),
        "x://example.com/de": ("example.com", "/de", None, ALLOW),
        "x://m.example.com/de/y://z": (
            "m.example.com",
            "/de/y://z",
            "example.com/de/",
            BLOCK,
        ),
        "x://a.org/fr/"
        + "x" * 50_000: ("a.org", "/fr/" + "x" * 50_000, "org/fr/", ALLOW),
        "x://" + "a." * 50_000: ("a." * 50_000, "", None, ALLOW),
    }
    result_df = classify_urls(pages(spark, expected), no_reputation, queries.URL_RULES)
    assert [row[1:5] for row in collect_sorted_rows(result_df)] == list(
        expected.values()
    )


def test_handles_rule_ties_duplicates_null_ids_and_empty_input(spark, no_reputation):
    pages_df = create_df(
        spark, [(None, "x://a.b/cc")] * 2, "page_id bigint, url string"
    )
    result_df = classify_urls(
        pages_df, no_reputation, [UrlRule(BLOCK, "b", "/cc"), UrlRule(ALLOW, "a.b")]
    )
    assert (
        collect_sorted_rows(result_df, "page_id", "rule", "verdict")
        == [(None, "b/cc", BLOCK)] * 2
    )
    assert collect_sorted_rows(classify_urls(pages_df.limit(0), no_reputation)) == []


def test_uses_host_reputation_with_fallback_to_parent_domain(spark):
    host_counts = {f"h{n}.site{n % 8}.co.uk": (n % 3, 30) for n in range(40)}
    host_counts |= {f"h{n}.farm.co.uk": (28 - n % 3, 30) for n in range(10)}
    host_counts |= {"rogue.site0.co.uk": (5_000, 5_000), "unlucky.site1.co.uk": (1, 1)}
    expected = {
        "rogue.site0.co.uk": BLOCK,
        "h0.site0.co.uk": ALLOW,
        "new.site0.co.uk": ALLOW,
        "unlucky.site1.co.uk": ALLOW,
        "user@new.farm.co.uk:8080": BLOCK,
        "unknown.co.uk": ALLOW,
        "10.0.0.1": ALLOW,
    }
    urls = [f"https://{host}/" for host in expected]
    result_df = classify_urls(
        pages(spark, urls), fit_reputation(outcomes(spark, host_counts))
    )
    assert dict(collect_sorted_rows(result_df, "host", "verdict")) == expected


def test_fit_recovers_prior_and_shrinkage_reduces_error(spark):
    rng = np.random.default_rng(0)
    true_rates = {f"h{n}.site.test": rng.beta(2, 6) for n in range(600)}
    host_counts = {
        host: (int(rng.binomial(8, rate)), 8) for host, rate in true_rates.items()
    }
    reputation = fit_reputation(outcomes(spark, host_counts))
    assert reputation.strengths["host"] == pytest.approx(8, rel=0.25)

    posterior_rates = dict(
        collect_sorted_rows(reputation.posteriors["host"], "host", "rate")
    )
    prior_rate = reputation.posteriors["domain"].first().rate
    prior_strength = reputation.strengths["host"]
    expected = {
        host: (bad_count + prior_strength * prior_rate) / (8 + prior_strength)
        for host, (bad_count, _) in host_counts.items()
    }
    assert posterior_rates == pytest.approx(expected)
    raw_error = sum(
        (host_counts[host][0] / 8 - rate) ** 2 for host, rate in true_rates.items()
    )
    assert (
        sum((posterior_rates[host] - rate) ** 2 for host, rate in true_rates.items())
        < 0.65 * raw_error
    )


def test_assigns_weak_labels(spark):
    rows = [
        ("a", prose(0)),
        ("b", junk(0)),
        ("c/casino", prose(1)),
        ("d", None),
        ("e/spamm", "x"),
    ]
    result_df = label_pages(create_df(spark, rows, "url string, html string"))
    assert [is_bad for _, is_bad in collect_sorted_rows(result_df)] == [
        False,
        True,
        True,
        None,
        False,
    ]


def test_reputation_blocks_some_sample_pages_and_allows_most(spark, large_tables):
    unmatched_df = queries.url_verdicts(spark, large_tables).filter("rule IS NULL")
    counts = dict(collect_sorted_rows(unmatched_df.groupBy("verdict").count()))
    assert 0 < counts[BLOCK] < 0.1 * counts[ALLOW]
