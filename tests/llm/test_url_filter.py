"""Test URL rules against hand-computed results and reputation scoring on simulated hosts."""

import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col

from corpusmill.core.rows import create_local_dataframe
from corpusmill.llm.queries import url_verdicts
from corpusmill.llm.url_filter import (
    RULE_SCHEMA,
    beta_quantiles,
    filter_urls,
    host_reputation,
    looks_like_spam,
)
from tests.support import evaluate, collect_sorted_rows, write_table


def test_longest_matching_rule_takes_precedence(spark, tmp_path):
    cases = {
        "http://A.Example.NET/en/x?q=/de/#f": (
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        "https://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "https://notexample.net/en/": ("notexample.net", "/en/", "net/", "block"),
        "https://example.net?x=/": ("example.net", "", None, "allow"),
        "https://example.net:80/": ("example.net:80", "/", None, "allow"),
        "https://internet/": ("internet", "/", None, "allow"),
        "x://example.com/de/a://b\nc#d": (
            "example.com",
            "/de/a://b\nc",
            "example.com/de/",
            "block",
        ),
        "://É.org/fr/": ("É.org", "/fr/", "org/fr/", "allow"),
        "example.net/": ("", "", None, "allow"),
        "http://"
        + "a." * 20_000
        + "net/": ("a." * 20_000 + "net", "/", "net/", "block"),
        None: ("", "", None, "allow"),
    }
    write_table(tmp_path, "pages", [(i, url, None) for i, url in enumerate(cases)])
    assert [
        row[1:5]
        for row in sorted(collect_sorted_rows(url_verdicts(spark, str(tmp_path))))
    ] == list(cases.values())


def test_hosts_with_few_observations_inherit_domain_reputation(spark, as_if_huge):
    outcomes = {f"h{i}.spam.co.uk": [True] * 19 + [False] for i in range(8)}
    outcomes |= {
        f"h{i}.site{j}.co.uk": [False] * 19 + [True] for i in range(8) for j in range(4)
    }
    outcomes |= {
        "new.spam.co.uk": [None],
        "unlucky.site0.co.uk": [True],
        "me@h0.spam.co.uk:8080": [False],
    }
    outcomes |= {
        "honest.spam.co.uk": [False] * 60,
        "allowed.spam.co.uk": [True] * 20,
        "10.0.0.1": [None],
    }
    rows = [
        (None, f"http://{host}/", is_bad, "extra")
        for host, labels in outcomes.items()
        for is_bad in labels
    ]
    pages_df = create_local_dataframe(
        spark, rows, "page_id long, url string, bad boolean, host string"
    )
    rules = [
        ("allowed.spam.co.uk", "/", "allow"),
        ("10.0.0.1", "", "allow"),
        ("10.0.0.1", "", "block"),
        (None, "/", "block"),
    ]
    result = filter_urls(
        pages_df, col("bad"), create_local_dataframe(spark, rules, RULE_SCHEMA)
    ).collect()
    assert len(result) == len(rows)
    blocked_hosts = {row.host for row in result if row.verdict == "block"}
    assert blocked_hosts == {f"h{i}.spam.co.uk" for i in range(8)} | {
        "me@h0.spam.co.uk:8080",
        "10.0.0.1",
    }
    rates = {row.host: row.bad_rate for row in result}
    assert (
        rates["honest.spam.co.uk"] < 0.1
        and rates["unlucky.site0.co.uk"] < 0.4
        and rates["new.spam.co.uk"] > 0.6
    )


def test_shrinkage_has_lower_mse_than_empirical_rates(spark):
    rng = np.random.default_rng(0)
    true_rates = {
        f"h{h}.d{d}.org": rate
        for d, mean in enumerate(rng.beta(2, 3, 40))
        for h, rate in enumerate(rng.beta(20 * mean, 20 * (1 - mean), 15))
    }
    rows = [
        (host, bool(is_bad))
        for host, rate in true_rates.items()
        for is_bad in rng.random(6) < rate
    ]
    estimates = host_reputation(
        create_local_dataframe(spark, rows, "host string, bad boolean")
    ).collect()
    shrinkage_mse = np.mean(
        [(row.bad_rate - true_rates[row.host]) ** 2 for row in estimates]
    )
    empirical_mse = np.mean(
        [(row.n_bad / row.n - true_rates[row.host]) ** 2 for row in estimates]
    )
    assert shrinkage_mse < 0.4 * empirical_mse
    assert np.mean(
        [row.lower_bound <= true_rates[row.host] for row in estimates]
    ) == pytest.approx(0.95, abs=0.07)


def reference_posteriors(pages, suffixes):
    """Return the Beta posterior parameters for each host, given ``(host, is_bad)`` page observations."""

    def get_hierarchy(host):
        suffix = max(
            (s for s in (*suffixes, host.rpartition(".")[2]) if host.endswith(f".{s}")),
            key=len,
        )
        return suffix, ".".join(host.split(".")[-suffix.count(".") - 2 :]), host

    observed = [is_bad for _, is_bad in pages if is_bad is not None]
    posteriors = {(): (sum(observed) + 1, len(observed) - sum(observed) + 1)}
    for depth in (1, 2, 3):
        groups = defaultdict(list)
        for host, is_bad in pages:
            groups[get_hierarchy(host)[:depth]] += [] if is_bad is None else [is_bad]
        prior_means = {
            key: posteriors[key[:-1]][0] / sum(posteriors[key[:-1]]) for key in groups
        }
        stats = [
            (len(labels), sum(labels), prior_means[key])
            for key, labels in groups.items()
            if len(labels) > 1
        ]
        excess_variance = sum((k - n * p) ** 2 / n - p * (1 - p) for n, k, p in stats)
        strength = np.clip(
            sum((n - 1) * p * (1 - p) for n, _, p in stats)
            / max(excess_variance, 1e-12)
            - 1,
            2,
            1_000,
        )
        for key, labels in groups.items():
            posteriors[key] = sum(labels) + strength * prior_means[key], len(
                labels
            ) - sum(labels) + strength * (1 - prior_means[key])
    return {
        key[2]: parameters for key, parameters in posteriors.items() if len(key) == 3
    }


def test_random_host_verdicts_match_python_reference(spark):
    rng = random.Random(0)
    suffixes = ["co.uk", "sites.host.io"]
    domains = [
        f"d{d}.{suffix}" for d in range(6) for suffix in (*suffixes, "uk", "io", "org")
    ]
    rates = {domain: rng.betavariate(0.5, 0.5) for domain in domains}
    pages = [
        (
            f"h{rng.randrange(5)}.{domain}",
            rng.choice([None, *[rng.random() < rates[domain]] * 4]),
        )
        for domain in rng.choices(domains, k=1_000)
    ]
    paths = ["/", "/a/", "/a/b/", "/c"]
    rules = [
        (
            rng.choice([*domains, "io"]),
            rng.choice(paths),
            rng.choice(["allow", "block"]),
        )
        for _ in range(30)
    ]
    rows = [
        (i, f"https://{host}{rng.choice(paths)}?q", is_bad)
        for i, (host, is_bad) in enumerate(pages)
    ]
    pages_df = create_local_dataframe(
        spark, rows, "page_id long, url string, bad boolean"
    )
    rules_df = create_local_dataframe(spark, rules, RULE_SCHEMA)
    posteriors = reference_posteriors(pages, suffixes)
    bounds = {
        host: np.quantile(np.random.default_rng(0).beta(*ab, 100_000), 0.05)
        for host, ab in posteriors.items()
    }
    for row in filter_urls(
        pages_df, col("bad"), rules_df, long_suffixes=suffixes
    ).collect():
        assert row.bad_rate == pytest.approx(
            posteriors[row.host][0] / sum(posteriors[row.host])
        )
        assert row.lower_bound == pytest.approx(bounds[row.host], abs=0.005)
        matches = [
            rule
            for rule in rules
            if f".{row.host}".endswith(f".{rule[0]}") and row.path.startswith(rule[1])
        ]
        best_rule = max(
            matches,
            key=lambda rule: (len(rule[0] + rule[1]), len(rule[0]), rule[2]),
            default=None,
        )
        fallback = (None, "block" if row.lower_bound > 0.5 else "allow")
        assert (row.rule, row.verdict) == (
            (best_rule[0] + best_rule[1], best_rule[2]) if best_rule else fallback
        )


def test_beta_quantiles_match_closed_form():
    shapes = np.logspace(-3, 10, 40)
    ones = np.ones(40)
    assert beta_quantiles(shapes, ones, 0.05) == pytest.approx(
        0.05 ** (1 / shapes), abs=0.002
    )
    assert beta_quantiles(ones, shapes, 0.05) == pytest.approx(
        1 - 0.95 ** (1 / shapes), abs=0.002
    )


def test_spam_detection_and_empty_table(spark, tmp_path):
    pages = [
        "<p>A plain page.</p><script>casino</script>",
        "<p>Online CASINO</p>",
        "<p>" + "buy " * 9,
        "a$$$ b###",
        "<br>",
        None,
    ]
    assert evaluate(spark, looks_like_spam, pages) == [
        False,
        True,
        True,
        True,
        None,
        None,
    ]
    write_table(tmp_path, "pages", [])
    assert url_verdicts(spark, str(tmp_path)).isEmpty()
