import random

import numpy as np
from pyspark.sql import functions as F

from caseloom.llm.host_reputation import (
    ALLOW,
    BLOCK,
    UrlRule,
    beta_lower_bound,
    compute_host_reputations,
    classify_urls,
    looks_like_junk,
)
from caseloom.llm.jobs import URL_RULES, url_verdicts
from tests.llm.support import (
    assert_matches_reference_sql,
    assert_no_python_udfs,
    prose,
    with_conflicting_columns,
)
from tests.support import records, rows

PAGES_SCHEMA = "url string, bad boolean"


def make_host_pages(host, n_bad, n_good):
    return [(f"https://{host}/{i}", i < n_bad) for i in range(n_bad + n_good)]


def test_longest_matching_rule_takes_precedence(table):
    expected = {
        "HTTP://WWW.Example.com/en/A?x=/": (
            "www.example.com",
            "/en/A",
            "www.example.com/en/",
            ALLOW,
        ),
        "https://a.example.com/en/#top": (
            "a.example.com",
            "/en/",
            "example.com/en/",
            BLOCK,
        ),
        "https://myexample.com/en/": ("myexample.com", "/en/", "com/", ALLOW),
        "https://example.com?to=http://b.net/es/": ("example.com", "", None, ALLOW),
        "ftp://É.NET/fr/x": ("É.net", "/fr/x", "net/fr/", BLOCK),
        "https://a.net/FR/": ("a.net", "/FR/", None, ALLOW),
        "a.net/fr/": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    pages = with_conflicting_columns(
        table(PAGES_SCHEMA, *((url, None) for url in [*expected, None])),
        "site",
        "host",
        "n_bad",
    )
    classified = classify_urls(pages, F.col("bad"), URL_RULES)
    assert_no_python_udfs(classified)
    actual = rows(classified, "url", "host", "path", "rule", "verdict", "site")
    assert len(actual) == len(expected) + 1
    assert all(row[1:] == (*expected[row[0]], "mine") for row in actual)


def test_host_reputation_shrinks_toward_domain_prior(table):
    labelled = [
        page
        for n in range(12)
        for page in make_host_pages(f"h{n % 3}.good{n // 3}.co.uk", 1, 19)
    ]
    labelled += [
        page for n in range(4) for page in make_host_pages(f"h{n}.spam.co.uk", 19, 1)
    ]
    labelled += make_host_pages("unlucky.good0.co.uk", 1, 0) + make_host_pages(
        "hacked.good1.co.uk", 3000, 30
    )
    unlabelled = [
        (f"https://{host}/", None)
        for host in ("me@new.spam.co.uk:8080", "new.good1.co.uk", "10.0.0.1")
    ]
    rules = [
        UrlRule(ALLOW, "h0.spam.co.uk", "/"),
        UrlRule(ALLOW, "h0.good2.co.uk", "/"),
        UrlRule(BLOCK, "h0.good2.co.uk", "/"),
    ]
    classified = classify_urls(
        table(PAGES_SCHEMA, *labelled, *unlabelled), F.col("bad"), rules
    )
    actual = set(rows(classified, "host", "domain", "verdict"))
    assert {host for host, _, verdict in actual if verdict == BLOCK} == {
        *("h1.spam.co.uk", "h2.spam.co.uk", "h3.spam.co.uk", "me@new.spam.co.uk:8080"),
        *("hacked.good1.co.uk", "h0.good2.co.uk"),
    }
    assert {
        ("10.0.0.1", "10.0.0.1", ALLOW),
        ("new.good1.co.uk", "good1.co.uk", ALLOW),
    } <= actual


def test_shrinkage_reduces_mse_and_lower_bounds_are_calibrated(table):
    rng = random.Random(1)
    true_rates = {}
    labelled = []
    for domain in range(60):
        domain_rate = rng.betavariate(2, 4)
        for host in (f"h{i}.d{domain}.test" for i in range(10)):
            true_rates[host] = rng.betavariate(20 * domain_rate, 20 * (1 - domain_rate))
            labelled += [
                (f"http://{host}/", rng.random() < true_rates[host])
                for _ in range(rng.choice([1, 3, 20]))
            ]
    reputations = records(compute_host_reputations(table(PAGES_SCHEMA, *labelled)))
    shrinkage_mse = np.mean(
        [(row["bad_rate"] - true_rates[row["site"]]) ** 2 for row in reputations]
    )
    raw_mse = np.mean(
        [
            (row["n_bad"] / row["n_labelled"] - true_rates[row["site"]]) ** 2
            for row in reputations
        ]
    )
    assert shrinkage_mse < raw_mse / 5
    assert (
        0.9
        < np.mean(
            [row["bad_rate_low"] <= true_rates[row["site"]] for row in reputations]
        )
        < 0.99
    )


def test_beta_lower_bound_approximates_monte_carlo_quantile(table):
    shape_params = table(
        "a double, b double",
        *((a, b) for a in (0.05, 0.5, 2.0, 40.0) for b in (0.17, 0.5, 3.0, 200.0)),
    )
    for a, b, lower_bound in rows(
        shape_params.withColumn("low", beta_lower_bound(F.col("a"), F.col("b"), 0.95))
    ):
        empirical_quantile = np.quantile(
            np.random.default_rng(0).beta(a, b, 100_000), 0.05
        )
        assert abs(lower_bound - empirical_quantile) < (0.02 if b >= 0.5 else 0.04)


def test_flags_junk_pages(table):
    bodies = [
        prose(1),
        "a few words",
        "buy now " * 200,
        prose(2).replace(" ", "!! "),
        f"<script>{prose(3)}</script>",
    ]
    pages = table(
        "id int, html string",
        *enumerate([*(f"<p>{body}</p>" for body in bodies), None]),
    )
    actual = rows(pages.select("id", looks_like_junk(F.col("html")).alias("bad")))
    assert [is_junk for _, is_junk in sorted(actual)] == [
        False,
        True,
        True,
        True,
        True,
        None,
    ]


def test_matches_reference_sql_and_handles_empty_input(spark, sample_folder, table):
    assert_matches_reference_sql(
        url_verdicts(spark, sample_folder), "fitting_url_rules", sample_folder
    )
    assert classify_urls(table(PAGES_SCHEMA), F.col("bad")).count() == 0
