"""URL filtering with explicit allow/block rules, falling back to host reputation.

Reputation is the fraction of a host's labelled pages that are bad. Most hosts have too few labels for a reliable
estimate, so hierarchical beta-binomial priors shrink each host towards its registered domain, each domain towards its
public suffix, and each suffix towards the whole crawl. Prior strength at each level is estimated from the variance
between its members (empirical Bayes, using the moment estimator of Kleinman, 1973). A host is blocked when the lower
bound of its posterior exceeds the threshold.

Only built-in Spark expressions are used. Pages are pre-aggregated by host before any shuffle, and every join to a
coarser level is salted, since a single host, domain or suffix may account for much of the web.
"""

from collections.abc import Collection, Iterable
from statistics import NormalDist
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from settlemill.functions.sql import with_columns, to_aliased_columns
from settlemill.llm.columns import (
    column,
    let,
    create_literal_df,
    deterministic_uniform,
    with_struct_fields,
)
from settlemill.llm.skew import KeySalter
from settlemill.storage import Scratch, materialize

HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_USER_OR_PORT_PATTERN = r"(?s)\A.*@|\.?(:[0-9]*)?\z"

# Common multi-label public suffixes. The registered domain is the suffix plus one more label.
PUBLIC_SUFFIXES = (
    "ac.jp",
    "ac.uk",
    "blogspot.com",
    "co.in",
    "co.jp",
    "co.kr",
    "co.nz",
    "co.uk",
    "co.za",
    "com.ar",
    "com.au",
    "com.br",
    "com.cn",
    "com.mx",
    "com.tr",
    "edu.au",
    "github.io",
    "gob.mx",
    "gov.uk",
    "net.au",
    "org.au",
    "org.uk",
)

# Prior strength as a pseudo-count of labelled pages: minimum, maximum, and fallback when it cannot be estimated.
_LEAST_STRENGTH = 2.0
_MOST_STRENGTH = 200.0
_DEFAULT_STRENGTH = 10.0

_LEVELS = ("site", "domain", "suffix", "crawl")


class UrlRule(NamedTuple):
    """A rule to ``allow`` or ``block`` URLs on a host and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str


def classify_urls(
    pages: DataFrame,
    labelled_pages: DataFrame,
    rules: Iterable[UrlRule] = (),
    max_bad_rate: float = 0.5,
    confidence: float = 0.9,
    public_suffixes: Collection[str] = PUBLIC_SUFFIXES,
    id_column: str = "page_id",
    url_column: str = "url",
) -> DataFrame:
    """Return each page's id, ``host``, ``path``, matching ``rule``, ``verdict`` and host reputation.

    ``labelled_pages`` has a ``url`` and a boolean ``bad`` column. The longest matching rule takes precedence, with
    ties broken by the longer host and then in favour of ``block``. If no rule matches, the verdict is ``block`` when
    ``bad_rate_low``, the lower bound of the host's ``bad_rate`` at the given ``confidence``, exceeds
    ``max_bad_rate``, and ``allow`` otherwise.

    The host follows the first ``://`` and is ASCII-lowercased. Userinfo, port and a trailing dot are stripped for
    reputation only. URLs that are null or lack ``://`` have an empty host and path and share one reputation. Null
    ``bad`` labels are ignored, and all rates default to 0.5 if there are no labels. Neither input is deduplicated,
    other columns are ignored, and empty ``pages`` returns no rows.
    """
    spark = pages.sparkSession
    pages = pages.select(
        column(id_column).alias("id"), *parse_host_and_path(column(url_column))
    )
    labels_df = labelled_pages.filter("bad IS NOT NULL").select(
        parse_host_and_path(F.col("url"))[0], "bad"
    )
    combined_df = pages.select("host").unionByName(labels_df, allowMissingColumns=True)
    hosts_df = combined_df.groupBy("host").agg(
        *to_aliased_columns(
            rows="count_if(bad IS NULL)", labels="count(bad)", bad="count_if(bad)"
        )
    )
    with Scratch(spark) as scratch:
        hosts_df = scratch.keep(_with_levels(hosts_df, public_suffixes))
        sites_df = _compute_reputations(hosts_df, scratch).select(
            "site", "rows", "bad_rate", _lower_bound(confidence)
        )
        host_lookup_df = KeySalter(sites_df, "site").attach(
            hosts_df.selectExpr("host", "site", "rows AS pages"),
            deterministic_uniform(0, "host"),
        )
        host_lookup_df = host_lookup_df.join(
            _rules_by_host(hosts_df, rules), "host", "left"
        ).withColumnRenamed("pages", "rows")
        enriched_df = KeySalter(materialize(host_lookup_df), "host").attach(
            pages, deterministic_uniform(0, "id", "path")
        )
    enriched_df = with_columns(
        enriched_df,
        best="array_max(filter(rules, rule -> startswith(path, rule.path)))",
    )
    reputation_verdict = F.when(
        F.col("bad_rate_low") > max_bad_rate, "block"
    ).otherwise("allow")
    return enriched_df.select(
        F.col("id").alias(id_column),
        "host",
        "path",
        F.concat("best.host", "best.path").alias("rule"),
        F.coalesce("best.verdict", reputation_verdict).alias("verdict"),
        "bad_rate",
        "bad_rate_low",
    )


def parse_host_and_path(url: Column) -> tuple[Column, Column]:
    """Extract the ``host`` and ``path`` from a URL, or empty strings if it cannot be parsed."""
    host, path = (
        F.coalesce(F.regexp_extract(url, HOST_AND_PATH_PATTERN, group), F.lit(""))
        for group in (1, 2)
    )
    return F.translate(host, ascii_uppercase, ascii_lowercase).alias(
        "host"
    ), path.alias("path")


def _host_suffixes(host: Column, max_labels: int) -> Column:
    """Return the host's distinct suffixes of up to ``max_labels`` DNS labels, longest first."""
    return F.array_distinct(
        F.array(
            *(
                F.substring_index(host, ".", -count)
                for count in range(max_labels, 0, -1)
            )
        )
    )


def _max_label_count(hosts: Iterable[str]) -> int:
    return max((host.count(".") for host in hosts), default=0) + 1


def _with_levels(hosts_df: DataFrame, public_suffixes: Collection[str]) -> DataFrame:
    def extract_domain_and_suffix(suffixes: Column) -> Column:
        is_public_suffix = F.transform(
            suffixes,
            lambda suffix, i: suffix.isin(*public_suffixes)
            | (i == F.size(suffixes) - 1),
        )
        suffix_index = F.array_position(is_public_suffix, True) - 1
        return F.struct(
            suffixes[F.greatest(suffix_index - 1, F.lit(0))].alias("domain"),
            suffixes[suffix_index].alias("suffix"),
        )

    hosts_df = hosts_df.withColumns(
        {
            "site": F.regexp_replace("host", _USER_OR_PORT_PATTERN, ""),
            "crawl": F.lit(""),
        }
    )
    return with_struct_fields(
        hosts_df,
        let(
            _host_suffixes(F.col("site"), _max_label_count(public_suffixes) + 1),
            extract_domain_and_suffix,
        ),
    )


def _rules_by_host(hosts_df: DataFrame, rules: Iterable[UrlRule]) -> DataFrame:
    """Collect the ``rules`` for each matching ``host``. Rules fit in driver memory, so they can be broadcast."""
    rules = [UrlRule(*rule)._asdict() for rule in rules]
    if any(rule["verdict"] not in ("allow", "block") for rule in rules):
        raise ValueError("a rule's verdict must be allow or block")
    rules_df = create_literal_df(
        hosts_df.sparkSession, rules, "verdict string, host string, path string"
    ).selectExpr(
        "lower(host) AS ending",
        "struct(length(host || path) AS size, length(host) AS depth, verdict, host, path) AS rule",
    )
    max_labels = _max_label_count(rule["host"] for rule in rules)
    suffixes_df = hosts_df.select(
        "host", F.explode(_host_suffixes(F.col("host"), max_labels)).alias("ending")
    )
    return (
        suffixes_df.join(F.broadcast(rules_df), "ending")
        .groupBy("host")
        .agg(*to_aliased_columns(rules="collect_list(rule)"))
    )


def _compute_reputations(hosts_df: DataFrame, scratch: Scratch) -> DataFrame:
    """Compute each site's posterior mean (``bad_rate``) and effective sample size in pages (``evidence``).

    Counts are aggregated bottom-up. Each member's contribution to its parent saturates near the prior strength, so
    one large host cannot dominate its domain. Rates are then propagated top-down as prior means.
    """
    counts_df = with_columns(hosts_df, voice="1.0D")
    level_stats = []
    for depth, level in enumerate(_LEVELS[:-1]):
        aggregations = to_aliased_columns(
            rows="count(*)", labels="sum(voice * labels)", bad="sum(voice * bad)"
        )
        counts_df = scratch.keep(counts_df.groupBy(*_LEVELS[depth:]).agg(*aggregations))
        strength = _estimate_prior_strength(counts_df, _LEVELS[depth + 1])
        level_stats.append((level, counts_df, strength))
        counts_df = with_columns(
            counts_df, voice=f"({strength} + 1) / ({strength} + labels)"
        )
    global_rate = (
        counts_df.selectExpr(
            "(sum(voice * bad) + 0.5) / (sum(voice * labels) + 1)"
        ).first()[0]
        or 0.5
    )

    parent_salter = None
    for level, counts_df, strength in reversed(level_stats):
        counts_df = (
            parent_salter.attach(counts_df, deterministic_uniform(0, level))
            if parent_salter
            else with_columns(counts_df, prior=f"{global_rate}D")
        )
        sample_size_sql = f"(labels + {strength})"
        posterior_df = scratch.keep(
            with_columns(
                counts_df,
                bad_rate=f"(bad + {strength} * prior) / {sample_size_sql}",
                evidence=sample_size_sql,
            )
        )
        if level == "site":
            return posterior_df
        parent_salter = KeySalter(
            posterior_df.selectExpr(level, "rows", "bad_rate AS prior"), level
        )


def _estimate_prior_strength(counts_df: DataFrame, parent_column: str) -> float:
    """Estimate the prior strength from the overdispersion of rates within each parent group.

    The variance in excess of binomial noise is 1 / (strength + 1) of its maximum, where every rate is 0 or 1.
    """
    aggregations = to_aliased_columns(
        k="count(*)",
        n="sum(labels)",
        b="sum(bad)",
        nn="sum(labels * labels)",
        bb="sum(bad * bad / labels)",
    )
    group_stats_df = (
        counts_df.filter("labels > 0")
        .groupBy(parent_column)
        .agg(*aggregations)
        .filter("k > 1")
    )
    group_stats_df = with_columns(
        group_stats_df, variance="b / n * (1 - b / n)", scatter="bb - b * b / n"
    )
    overdispersion_exprs = (
        "sum(scatter - variance * (k - 1))",
        "sum(variance * (n - nn / n - (k - 1)))",
    )
    excess, max_excess = group_stats_df.selectExpr(*overdispersion_exprs).first()
    if (max_excess or 0) < 1e-9:
        return _DEFAULT_STRENGTH
    return round(
        min(max(max_excess / max(excess, 1e-9) - 1, _LEAST_STRENGTH), _MOST_STRENGTH), 6
    )


def _lower_bound(confidence: float) -> Column:
    """Return the Wilson score lower bound, which reflects the beta posterior's skewness and stays within [0, 1]."""
    rate = F.col("bad_rate")
    z2_over_n = NormalDist().inv_cdf(confidence) ** 2 / F.col("evidence")
    return (
        (rate + z2_over_n / 2 - F.sqrt(z2_over_n * (rate * (1 - rate) + z2_over_n / 4)))
        / (1 + z2_over_n)
    ).alias("bad_rate_low")
