"""Tests for URL rules and host reputation. All hosts and labels are synthetic."""

import re

import numpy as np
import pytest

from settlemill.llm.queries import URL_RULES
from settlemill.llm.url_filter import UrlRule, classify_urls
from tests.llm.corpus import table, add_conflicting_columns


def run_url_filter(spark, urls, history=None, **options):
    """Classify ``urls``, with ``history`` mapping each host to its (bad, good) page counts."""
    outcomes = [
        (f"http://{host}/", i < n_bad)
        for host, (n_bad, n_good) in (history or {}).items()
        for i in range(n_bad + n_good)
    ]
    pages_df = table(spark, "page_id long, url string", enumerate(urls))
    return sorted(
        classify_urls(
            pages_df, table(spark, "url string, bad boolean", outcomes), **options
        ).collect()
    )


def test_parses_urls_and_applies_longest_matching_rule(spark):
    long_path = "/de/\n" + "x" * 10**6
    expected = {
        "https://WWW.Example.NET/en/A?x=/de/#y": (
            "www.example.net",
            "/en/A",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://notexample.net/en/": ("notexample.net", "/en/", "net/", "block"),
        "ftp://net/": ("net", "/", "net/", "block"),
        "http://example.net?q=/": ("example.net", "", None, "allow"),
        "http://internet/": ("internet", "/", None, "allow"),
        "http://example.com:80/de/": ("example.com:80", "/de/", None, "allow"),
        "x://É.org/fr/http://example.com/de/": (
            "É.org",
            "/fr/http://example.com/de/",
            "org/fr/",
            "allow",
        ),
        f"http://a.example.com{long_path}": (
            "a.example.com",
            long_path,
            "example.com/de/",
            "block",
        ),
        "example.net/en/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    assert [
        tuple(row)[1:5] for row in run_url_filter(spark, expected, rules=URL_RULES)
    ] == list(expected.values())


def test_unseen_host_falls_back_to_domain_then_suffix_reputation(spark):
    history = {f"h{n}.spam.co.uk": (19, 1) for n in range(8)} | {
        f"h{n}.fine.co.uk": (1, 19) for n in range(8)
    }
    history |= {f"site{n}.com": (1, 19) for n in range(8)} | {
        f"site{n}.junk": (19, 1) for n in range(8)
    }
    history |= {
        "unlucky.fine.co.uk": (2, 0),
        "honest.spam.co.uk": (0, 300),
        "ruled.junk": (50, 0),
    }
    expected = {
        "new.spam.co.uk": "block",
        "user@H1.spam.co.uk.:8080": "block",
        "honest.spam.co.uk": "allow",
        "new.fine.co.uk": "allow",
        "unlucky.fine.co.uk": "allow",
        "new.com": "allow",
        "new.junk": "block",
        "ruled.junk": "allow",
    }
    rules = [UrlRule("allow", "ruled.junk", "/")]
    rows = run_url_filter(
        spark,
        [f"http://{host}/" for host in expected],
        history,
        rules=rules,
        max_bad_rate=0.3,
    )
    assert [row.verdict for row in rows] == list(expected.values())


def test_shrinkage_reduces_error_and_lower_bound_is_calibrated(spark):
    rng = np.random.default_rng(15)
    true_rates = {
        f"h{host}.d{domain}.com": rng.beta(20 * mean, 20 * (1 - mean))
        for domain, mean in enumerate(rng.beta(3, 5, 25))
        for host in range(16)
    }
    bad_counts = {host: int(rng.binomial(8, rate)) for host, rate in true_rates.items()}
    rows = run_url_filter(
        spark,
        [f"http://{host}" for host in true_rates],
        {host: (n, 8 - n) for host, n in bad_counts.items()},
    )
    shrunk_error = sum((row.bad_rate - true_rates[row.host]) ** 2 for row in rows)
    assert shrunk_error < 0.45 * sum(
        (bad_counts[host] / 8 - rate) ** 2 for host, rate in true_rates.items()
    )
    assert np.mean(
        [row.bad_rate_low < true_rates[row.host] for row in rows]
    ) == pytest.approx(0.9, abs=0.07)


def test_high_volume_host_does_not_dominate_domain_reputation(spark):
    history = {"huge.shared.com": (5000, 0)} | {
        f"h{n}.shared.com": (0, 10) for n in range(10)
    }
    large_host, new_host = run_url_filter(
        spark, ["http://huge.shared.com", "http://new.shared.com"], history
    )
    assert (large_host.verdict, new_host.verdict) == (
        "block",
        "allow",
    ) and new_host.bad_rate < 0.2


def test_handles_edge_case_rows_and_conflicting_columns_without_python_udfs(
    spark, capsys
):
    urls = [(1, "x://a"), (1, "x://a"), (None, "://"), (2, "x://.." + "a." * 500_000)]
    pages_df = table(spark, "page_id long, url string", urls)
    outcomes_df = add_conflicting_columns(
        table(spark, "url string, bad boolean", [(None, True), ("x://a", None)]),
        "host",
        "labels",
    )
    classified_df = classify_urls(
        add_conflicting_columns(pages_df, "id", "host", "rule", "bad", "lane"),
        outcomes_df,
    )
    assert (
        len(classified_df.collect()) == 4
        and classified_df.filter("verdict IS NULL OR bad_rate_low IS NULL").isEmpty()
    )
    classified_df.explain()
    assert not re.search("Python|Arrow|RDD", capsys.readouterr().out)
    assert (
        classify_urls(pages_df.limit(0), outcomes_df.limit(0), URL_RULES).collect()
        == []
    )
    assert run_url_filter(spark, ["http://a/"])[0].bad_rate == 0.5
