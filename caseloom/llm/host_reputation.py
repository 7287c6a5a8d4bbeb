"""Filtering URLs by curated rules and by what is known about their hosts, with built-in functions only.

A host's share of bad pages has a beta prior that is centred on the other hosts of its registered domain. The
domain's prior is centred on the other domains of its public suffix, and the suffix's on all others. How
strongly each level shrinks is estimated from how much its members really differ. A host is blocked only when
even the low end of its posterior is too bad, so one unlucky page blocks nobody, while a new subdomain of a
spam domain is blocked before any of its pages is labelled.
"""

import string
from collections.abc import Sequence
from statistics import NormalDist
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseloom.llm.frames import ColumnIsolator, let, null_to_empty, with_fields
from caseloom.operators.joins import inner_join, left_join
from caseloom.sources.workspace import checkpoint_to_parquet

ALLOW, BLOCK = "allow", "block"

# Common public suffixes of more than one label. Any last label is a suffix too.
PUBLIC_SUFFIXES = (
    *(
        "ac.uk",
        "co.uk",
        "gov.uk",
        "org.uk",
        "com.au",
        "edu.au",
        "org.au",
        "co.nz",
        "co.za",
        "co.in",
        "co.jp",
        "ac.jp",
    ),
    *(
        "co.kr",
        "com.ar",
        "com.br",
        "com.cn",
        "com.mx",
        "com.tr",
        "blogspot.com",
        "github.io",
        "wordpress.com",
    ),
)

# A member tells its parent at most this many pages' worth, so that one huge host does not speak for its domain.
MAX_EVIDENCE_WEIGHT = 50.0
# The beta-binomial's overdispersion: at least, at most, and where no member of a level has two labelled pages.
MIN_CORRELATION = 0.005
MAX_CORRELATION = 1 / 3
DEFAULT_CORRELATION = 0.1

_LEVELS = ("everything", "suffix", "domain", "site")


class UrlRule(NamedTuple):
    """A verdict for a host and all its subdomains, on the paths that start with ``path``."""

    verdict: str
    host: str
    path: str


def url_host(url: Column) -> Column:
    """Give what stands between the first '://' and the next '/', '?' or '#', with A to Z in lower case."""
    host = F.regexp_extract(null_to_empty(url), "://([^/?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """Give what follows the host, up to '?' or '#'."""
    return F.regexp_extract(null_to_empty(url), "://[^/?#]*([^?#]*)", 1)


def looks_like_junk(html: Column, min_words: int = 50) -> Column:
    """Label a page bad if its visible text is thin, repetitive or full of symbols; null if it has no content.

    This is a weak label for crawls that nobody has rated.
    """
    visible = F.regexp_replace(
        html, r"(?is)<(script|style)\b.*?(?:</\1\s*>|\z)|<[^<>]*+>|&#?\w{1,10};", " "
    )

    def judged(text: Column) -> Column:
        n_symbols = F.regexp_count(text, F.lit("[#*$%&|!]"))
        return let(
            F.array_remove(F.split(text, r"\s+"), ""),
            lambda words: (F.size(words) < min_words)
            | (
                3 * F.size(F.array_distinct(words))
                < F.least(F.size(words), F.lit(6 * min_words))
            )
            | (4 * n_symbols > F.size(words)),
        )

    return F.when(html.isNotNull(), let(visible, judged))


def _normalize_host(host: Column) -> Column:
    """A host without user, port and final dot."""
    return F.regexp_replace(F.substring_index(host, "@", -1), r"\.?(:\d*)?\z", "")


def _with_domain_and_suffix(
    sites: DataFrame, public_suffixes: Sequence[str]
) -> DataFrame:
    """Add the registered domain and the suffix. An IP address is its own domain, under an empty suffix."""
    site, n_labels = F.col("site"), F.lit(1)
    for length in sorted({suffix.count(".") + 1 for suffix in public_suffixes}):
        listed = [
            suffix for suffix in public_suffixes if suffix.count(".") + 1 == length
        ]
        n_labels = F.when(
            F.substring_index(site, ".", -length).isin(listed), length
        ).otherwise(n_labels)
    is_address = site.rlike(r"^(\[.*\]|[\d.]+)\z")

    def last_labels(count: Column) -> Column:
        return F.call_function("substring_index", site, F.lit("."), -count)

    return sites.withColumns(
        {
            "domain": F.when(is_address, site).otherwise(last_labels(n_labels + 1)),
            "suffix": F.when(is_address, "").otherwise(last_labels(n_labels)),
            "everything": F.lit(""),
        }
    )


def _evidence_fraction() -> Column:
    """The share of a member's evidence that reaches its parent."""
    return MAX_EVIDENCE_WEIGHT / F.greatest("n_labelled", F.lit(MAX_EVIDENCE_WEIGHT))


def _estimate_intraclass_correlation(members: DataFrame) -> float:
    """Estimate by moments how far the members' true rates stray from their parents', as a share of the possible.

    What chance and the doubt about the parents' rates explain is taken off.
    """
    n, mean = F.col("n_labelled"), F.col("prior_mean")
    rate = F.col("n_bad") / n
    weight = n * _evidence_fraction()
    possible = mean * (1 - mean)
    spread = (
        (rate - mean) ** 2 - rate * (1 - rate) / (n - 1) - possible * F.col("doubt")
    )
    unexplained = possible * (1 - F.col("doubt"))
    (found,) = (
        members.filter(n >= 2)
        .agg(F.sum(weight * spread) / F.sum(weight * unexplained))
        .first()
    )
    return (
        DEFAULT_CORRELATION
        if found is None
        else min(max(found, MIN_CORRELATION), MAX_CORRELATION)
    )


def beta_lower_bound(alpha: Column, beta: Column, confidence: float) -> Column:
    """Give the value that a beta variable exceeds with the given confidence, by Paulson's approximation (1942).

    That needs ``beta`` to be a sixth at least; raising it to that only lowers the bound.
    """
    z = NormalDist().inv_cdf(confidence)
    beta = F.greatest(beta, F.lit(1 / 6))
    a, b = 1 / (9 * alpha), 1 / (9 * beta)
    room = (1 - a) ** 2 - z * z * a
    odds = (
        alpha
        / beta
        * (room / ((1 - a) * (1 - b) + z * F.sqrt(room * b + (1 - b) ** 2 * a))) ** 3
    )
    return F.when((a < 1) & (room > 0), odds / (1 + odds)).otherwise(0.0)


def compute_host_reputations(
    outcomes: DataFrame,
    confidence: float = 0.95,
    public_suffixes: Sequence[str] = PUBLIC_SUFFIXES,
) -> DataFrame:
    """Rate every host of (``url``, ``bad``) rows, in which a null ``bad`` marks an unlabelled page.

    One row per ``site`` has its ``domain``, ``n_labelled``, ``n_bad``, the posterior mean ``bad_rate`` and
    ``bad_rate_low``, which the true rate exceeds with the given confidence. Repeated rows count each time.
    """
    counts = outcomes.groupBy(
        _normalize_host(url_host(F.col("url"))).alias("site")
    ).agg(F.count("bad").alias("n_labelled"), F.count_if("bad").alias("n_bad"))
    told = {
        name: F.col(name) * _evidence_fraction() for name in ("n_labelled", "n_bad")
    }
    levels = [checkpoint_to_parquet(_with_domain_and_suffix(counts, public_suffixes))]
    for depth in reversed(range(1, len(_LEVELS))):
        parents = (
            levels[0]
            .groupBy(*_LEVELS[:depth])
            .agg(*(F.sum(value).alias(name) for name, value in told.items()))
        )
        levels.insert(0, checkpoint_to_parquet(parents))

    rated = levels[0].withColumns(
        {"alpha": F.col("n_bad") + 1, "weight": F.col("n_labelled") + 2}
    )
    for parent, members in zip(_LEVELS, levels[1:]):
        # A member's own pages are taken out of its prior, so that they do not count twice.
        others = F.col("weight") - told["n_labelled"]
        mean = F.least(
            F.greatest((F.col("alpha") - told["n_bad"]) / others, F.lit(1e-9)),
            F.lit(1 - 1e-9),
        )
        members = inner_join(members, rated.select(parent, "alpha", "weight"), parent)
        members = checkpoint_to_parquet(
            members.withColumns({"prior_mean": mean, "doubt": 1 / (others + 1)})
        )
        strength = (
            1
            / (
                1
                - (1 - _estimate_intraclass_correlation(members)) * (1 - F.col("doubt"))
            )
            - 1
        )
        rated = members.withColumns(
            {
                "alpha": strength * F.col("prior_mean") + F.col("n_bad"),
                "weight": strength + F.col("n_labelled"),
            }
        )
    mean = F.col("alpha") / F.col("weight")
    low = beta_lower_bound(F.col("alpha"), F.col("weight") - F.col("alpha"), confidence)
    rates = (F.round(mean, 9).alias("bad_rate"), F.round(low, 9).alias("bad_rate_low"))
    return rated.select("site", "domain", "n_labelled", "n_bad", *rates)


def _match_longest_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    def decided(text: str | None, verdict: str | None) -> Column:
        return F.struct(
            F.lit(text).cast("string").alias("rule"),
            F.lit(verdict).cast("string").alias("ruled"),
        )

    def fits(rule: UrlRule) -> Column:
        return ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(
            rule.path
        )

    in_order = sorted(
        rules,
        key=lambda rule: (-len(rule.host + rule.path), rule.verdict != BLOCK, rule),
    )
    fitting = (
        F.when(fits(rule), decided(rule.host + rule.path, rule.verdict))
        for rule in in_order
    )
    return F.coalesce(*fitting, decided(None, None))


def classify_urls(
    pages: DataFrame,
    is_bad: Column,
    rules: Sequence[UrlRule] = (),
    max_bad_rate: float = 0.5,
    confidence: float = 0.95,
    public_suffixes: Sequence[str] = PUBLIC_SUFFIXES,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``domain``, ``bad_rate`` and ``bad_rate_low`` to each ``url``.

    ``is_bad`` is a page's labelled outcome, null where it has none. The longest fitting rule decides, and of
    equally long ones a blocking one. Without a rule, a page is blocked if ``bad_rate_low`` is above
    ``max_bad_rate``; so without any labels all such pages are allowed.

    Every row stays, repeats too. URLs that are null or lack '://' have an empty host and path, and are rated
    together as one host. An empty table gives an empty result.
    """
    own = ColumnIsolator(pages)
    urls = own.hide(url="url", bad=is_bad)
    reputations = compute_host_reputations(urls, confidence, public_suffixes)
    parsed = with_fields(
        urls,
        F.struct(
            url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path")
        ),
    )
    ruled = with_fields(
        parsed, _match_longest_rule(F.col("host"), F.col("path"), rules)
    )
    rated = left_join(
        ruled.withColumn("site", _normalize_host(F.col("host"))), reputations, "site"
    )
    by_reputation = F.when(F.col("bad_rate_low") > max_bad_rate, BLOCK).otherwise(ALLOW)
    judged = rated.withColumn("verdict", F.coalesce("ruled", by_reputation))
    return own.restore(
        judged, "host", "path", "rule", "verdict", "domain", "bad_rate", "bad_rate_low"
    )
