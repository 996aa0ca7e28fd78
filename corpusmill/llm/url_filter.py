"""Allow or block URLs using hand-written rules and host reputation.

Reputation is a hierarchical empirical Bayes estimate. A host's bad-page rate has a beta prior centred on the rate of
its registered domain, whose own prior is centred on the rate of its public suffix. The prior strength is estimated at
each level from all groups. Hosts with few pages shrink toward their domain's rate, while hosts with many stay close
to their observed rate.
"""

import re
import string
from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    arrow_udf,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    length,
    lit,
    lower,
    regexp_count,
    regexp_extract,
    regexp_replace,
    size,
    split,
    struct,
    substring_index,
    translate,
    when,
)

from corpusmill.core.joins import LookupTable
from corpusmill.core.scratch import materialize
from corpusmill.functions.arrays import bind

RULE_SCHEMA = "host string, path string, verdict string"
# Common public suffixes of registries and hosting services. Every top-level domain is also a suffix.
MULTI_LABEL_SUFFIXES = (
    "ac.jp",
    "ac.uk",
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
    "gov.au",
    "gov.uk",
    "ne.jp",
    "net.au",
    "or.jp",
    "org.au",
    "org.uk",
    "blogspot.com",
    "github.io",
    "gitlab.io",
    "herokuapp.com",
    "netlify.app",
    "pages.dev",
    "s3.amazonaws.com",
)
# Terms typical of gambling, pharmacy spam and click-fraud pages.
SPAM_TERMS = (
    "casino",
    "cheap pills",
    "free bets",
    "payday loan",
    "replica watches",
    "viagra",
)
MIN_STRENGTH = 2.0
DEFAULT_STRENGTH = 10.0
MAX_STRENGTH = 1_000.0

_QUANTILE_CELLS = 256


def url_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host between the first ``://`` and the next ``/``, ``?`` or ``#``; empty if absent."""
    return translate(
        _extract_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def url_path(url: Column | str) -> Column:
    """Extract the path, without the query string or fragment; empty if there is no host."""
    return _extract_url_part(url, 2)


def looks_like_spam(html: Column | str, terms: Sequence[str] = SPAM_TERMS) -> Column:
    """Flag pages with spam terms, keyword stuffing or excessive symbols, as a heuristic label for unlabeled crawls.

    The result is null (unlabeled) for a page without visible text.
    """
    visible_text = lower(
        regexp_replace(html, r"(?is)<(script|style)\b.*?(?:</\1>|\z)|<[^<>]*+>", " ")
    )
    spam_pattern = (
        r"\b(?:"
        + "|".join(r"\W".join(map(re.escape, term.split())) for term in terms)
        + r")\b"
    )

    def is_spam(text: Column) -> Column:
        n_symbols = regexp_count(text, lit(r"[!#$%*|]"))
        has_keyword_stuffing = text.rlike(r"\s(\S++)(?:\s\1){7}")
        return when(
            text.rlike(r"\S"),
            text.rlike(spam_pattern)
            | has_keyword_stuffing
            | (20 * n_symbols > length(text)),
        )

    return bind(visible_text, is_spam)


def host_reputation(
    page_labels: DataFrame,
    confidence: float = 0.95,
    long_suffixes: Sequence[str] = MULTI_LABEL_SUFFIXES,
) -> DataFrame:
    """Return ``(host, n, n_bad, bad_rate, lower_bound)`` per host from ``(host, bad)`` rows, not counting null labels.

    ``bad_rate`` is the posterior mean. The true rate exceeds ``lower_bound`` with probability ``confidence``. Hosts
    that differ only in userinfo, port or a trailing dot are pooled. The longest match in ``long_suffixes`` is used
    as the public suffix, and the registered domain is that suffix plus one DNS label.
    """
    counts = page_labels.groupBy("host").agg(
        count("bad").alias("n"), count_if("bad").alias("n_bad")
    )
    site = regexp_replace(substring_index("host", "@", -1), r"\.?(:[0-9]*+)?\z", "")
    n_suffix_labels = lit(1)
    for n in sorted({suffix.count(".") + 1 for suffix in long_suffixes}):
        suffixes = [suffix for suffix in long_suffixes if suffix.count(".") + 1 == n]
        n_suffix_labels = when(
            substring_index(site, ".", -n).isin(suffixes), n
        ).otherwise(n_suffix_labels)
    is_ip_address = site.rlike(r"^[0-9.]*+\z|^\[")
    hosts = materialize(
        counts.withColumns(
            {
                "site": site,
                "domain": when(is_ip_address, site).otherwise(
                    _host_suffix(site, n_suffix_labels + 1)
                ),
                "suffix": when(is_ip_address, "").otherwise(
                    _host_suffix(site, n_suffix_labels)
                ),
                "web": lit(""),
            }
        ),
        "hosts",
    )
    totals = [F.sum("n").alias("n"), F.sum("n_bad").alias("n_bad")]
    level_rates = (
        hosts.groupBy("web")
        .agg(*totals)
        .withColumn("bad_rate", (col("n_bad") + 1) / (col("n") + 2))
    )
    for parent, child in pairwise(["web", "suffix", "domain", "site"]):
        groups = hosts.groupBy(child).agg(F.min(parent).alias(parent), *totals)
        priors = LookupTable(
            level_rates.select(parent, col("bad_rate").alias("prior")), parent
        )
        level_rates = _with_posterior_rate(materialize(priors.join(groups), child))

    @arrow_udf("double")
    def posterior_bound(rates: pa.Array, concentration: pa.Array) -> pa.Array:
        alpha = rates.to_numpy() * concentration.to_numpy()
        return pa.array(
            beta_quantiles(alpha, concentration.to_numpy() - alpha, 1 - confidence)
        )

    lower_bound = posterior_bound("bad_rate", "evidence")
    sites = level_rates.select(
        "site", "n", "n_bad", "bad_rate", lower_bound.alias("lower_bound")
    )
    return LookupTable(sites, "site").join(hosts.select("host", "site")).drop("site")


def beta_quantiles(a: np.ndarray, b: np.ndarray, probability: float) -> np.ndarray:
    """Approximate the ``probability`` quantile of each Beta(a, b) distribution to about three decimal places.

    The log-odds density is smooth and unimodal, so it is integrated on a grid whose cells widen away from the mode.
    """
    a = a.clip(1e-9)[:, None]
    b = b.clip(1e-9)[:, None]
    approx_std = np.sqrt(1 / a + 1 / b)
    scale = np.minimum(approx_std, 1)
    grid_radius = 6 * approx_std + 12 / np.minimum(a, b)
    edges = np.log(a / b) + scale * np.sinh(
        np.linspace(-1, 1, _QUANTILE_CELLS + 1) * np.arcsinh(grid_radius / scale)
    )
    widths = np.diff(edges)
    log_density = a * (midpoints := edges[:, 1:] - widths / 2) - (a + b) * np.logaddexp(
        0, midpoints
    )
    masses = np.exp(log_density - log_density.max(axis=1, keepdims=True)) * widths
    excess_mass = masses.cumsum(axis=1) - probability * masses.sum(
        axis=1, keepdims=True
    )
    cell = np.arange(len(a)), (excess_mass > 0).argmax(axis=1)
    return np.exp(
        -np.logaddexp(
            0, widths[cell] * excess_mass[cell] / masses[cell] - edges[:, 1:][cell]
        )
    )


def filter_urls(
    pages: DataFrame,
    is_bad: Column,
    rules: DataFrame,
    key_col: str = "page_id",
    url_col: str = "url",
    max_bad_rate: float = 0.5,
    long_suffixes: Sequence[str] = MULTI_LABEL_SUFFIXES,
) -> DataFrame:
    """Return ``(key, host, path, rule, verdict, bad_rate, lower_bound)`` for every row, including duplicates.

    ``is_bad`` labels each page, e.g. from a label column or a classifier, and is null for unlabeled pages. A rule
    (see ``RULE_SCHEMA``) matches its host and all subdomains by path prefix. The longest rule takes precedence, with
    ties going to the longer host and then to ``block``. If no rule matches, a URL is blocked when its host's
    ``lower_bound`` exceeds ``max_bad_rate``.

    Null and malformed URLs are grouped under the empty host. Rules containing nulls and other columns are ignored.
    """
    columns = [
        col(key_col).alias("key"),
        url_host(url_col).alias("host"),
        url_path(url_col).alias("path"),
        is_bad.alias("bad"),
    ]
    urls = materialize(pages.select(*columns), "urls")
    reputation = materialize(
        host_reputation(urls, long_suffixes=long_suffixes), "reputation"
    )
    hosts = materialize(
        reputation.join(_rules_by_host(reputation, rules.dropna()), "host", "left"),
        "verdicts",
    )
    best_rule = array_max(
        F.filter("rules", lambda candidate: col("path").startswith(candidate["path"]))
    )
    reputation_verdict = when(col("lower_bound") > max_bad_rate, "block").otherwise(
        "allow"
    )
    return (
        LookupTable(hosts, "host")
        .join(urls.drop("bad"))
        .withColumn("rule", best_rule)
        .select(
            col("key").alias(key_col),
            "host",
            "path",
            concat("rule.host", "rule.path").alias("rule"),
            coalesce("rule.verdict", reputation_verdict).alias("verdict"),
            "bad_rate",
            "lower_bound",
        )
    )


def _extract_url_part(url: Column | str, group: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), "://([^/?#]*)([^?#]*)", group)


def _host_suffix(host: Column, n_labels: Column) -> Column:
    return call_function("substring_index", host, lit("."), -n_labels)


def _with_posterior_rate(groups: DataFrame) -> DataFrame:
    """Add the posterior ``bad_rate`` and ``evidence`` (effective page count) from ``n``, ``n_bad`` and a ``prior`` mean.

    The prior strength is the beta-binomial method-of-moments estimate: overdispersion around the prior, relative to
    binomial sampling, measures the intraclass correlation ``1 / (strength + 1)`` between pages in the same group.
    """
    n = col("n").cast("double")
    prior = col("prior")
    excess_variance = (col("n_bad") - n * prior) ** 2 / n - prior * (1 - prior)
    moments = groups.filter("n > 1").agg(
        count("*"), F.sum(excess_variance), F.sum((n - 1) * prior * (1 - prior))
    )
    n_groups, observed_excess, max_excess = moments.first()
    strength = DEFAULT_STRENGTH
    if n_groups > 1:
        strength = (
            min(max(max_excess / observed_excess - 1, MIN_STRENGTH), MAX_STRENGTH)
            if observed_excess > 0
            else MAX_STRENGTH
        )
    concentration = n + strength
    return groups.withColumns(
        {
            "bad_rate": (col("n_bad") + strength * prior) / concentration,
            "evidence": concentration,
        }
    )


def _rules_by_host(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """Return ``(host, rules)`` with the rules for each host and its parent domains, as structs that sort by precedence."""
    max_labels = rules.agg(F.max(size(split("host", r"\.")))).first()[0] or 1
    host_suffixes = array_distinct(
        array(*(substring_index("host", ".", -n) for n in range(1, max_labels + 1)))
    )
    precedence = [
        length(concat("host", "path")).alias("length"),
        length("host").alias("host_length"),
    ]
    ranked_rules = rules.select(
        col("host").alias("ending"),
        struct(*precedence, "verdict", "host", "path").alias("rule"),
    )
    matching_rules = LookupTable(ranked_rules.distinct(), "ending").join(
        hosts.select("host", explode(host_suffixes).alias("ending"))
    )
    return matching_rules.groupBy("host").agg(collect_list("rule").alias("rules"))
