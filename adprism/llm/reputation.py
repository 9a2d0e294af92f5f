"""Filtering URLs by rules and by empirical-Bayes host reputation, with built-in functions only.

A site's share of bad pages has a beta prior centred on its registered domain's, which is shrunk towards its
public suffix's, which is shrunk towards the overall share. How strongly each level is shrunk is estimated
from how much its members differ from their siblings. So a few bad pages do not condemn a site, and a new
subdomain of a bad domain starts out bad.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adprism.functions.sql import columns, literal, aliased_columns
from adprism.llm.expressions import bind
from adprism.llm.urls import (
    COMPOUND_SUFFIXES,
    Rule,
    matching_rule,
    public_suffix,
    registered_domain,
    normalize_host,
    url_host,
    url_path,
)
from adprism.operators.keys import salted_join
from adprism.workspace import materialize

_OUTPUT_COLUMNS = ("host", "path", "rule", "verdict", "bad_rate", "bad_rate_bound")


@dataclass(frozen=True)
class ReputationSettings:
    """A site is blocked if, with probability `confidence`, more than `max_bad_rate` of its pages are bad.

    A prior weighs as much as `min_strength` to `max_strength` pages, and the least where nothing can be estimated.
    """

    max_bad_rate: float = 0.5
    confidence: float = 0.95
    min_strength: float = 2.0
    max_strength: float = 200.0
    compound_suffixes: Collection[str] = COMPOUND_SUFFIXES


def classify_urls(
    pages: DataFrame,
    outcomes: DataFrame,
    rules: Sequence[Rule] = (),
    settings: ReputationSettings = ReputationSettings(),
) -> DataFrame:
    """Every row of `pages` with a `verdict` on its `url`: that of the `rule` that fits, else of its reputation.

    `outcomes` are labelled pages (url, bad); those with a null label or no host are ignored, and repeated ones
    count again. Also added are `host`, `path`, and the posterior mean `bad_rate` with its lower
    `bad_rate_bound`; they replace columns of those names. A URL that is null or has no host gets empty parts,
    no reputation and is allowed, as is everything without a rule when there are no outcomes.
    """
    located = pages.drop(*_OUTPUT_COLUMNS).select(
        F.struct("*").alias("page"),
        url_host("url").alias("host"),
        url_path("url").alias("path"),
    )
    located = located.withColumn("site", F.nullif(normalize_host("host"), F.lit("")))
    sites = site_reputation(outcomes, located.select("site"), settings)
    rated = salted_join(
        located, sites, ["site"], spread_by="to_json(page)", table_rows=sites.count()
    )

    rule = matching_rule(F.col("host"), F.col("path"), rules)
    by_reputation = F.when(
        F.col("bad_rate_bound") > settings.max_bad_rate, "block"
    ).otherwise("allow")
    verdict = F.coalesce(rule["verdict"], by_reputation)
    return rated.withColumns({"rule": rule["rule"], "verdict": verdict}).select(
        "page.*", *_OUTPUT_COLUMNS
    )


def site_reputation(
    outcomes: DataFrame,
    other_sites: DataFrame,
    settings: ReputationSettings = ReputationSettings(),
) -> DataFrame:
    """A row for each `site` of `outcomes` (url, bad) or `other_sites` (site), with its counts and posterior."""
    counted = aliased_columns(
        pages="bigint(bad IS NOT NULL)", bad="bigint(boolean(bad) IS TRUE)"
    )
    labelled = outcomes.select(normalize_host(url_host("url")).alias("site"), *counted)
    seen = labelled.union(
        other_sites.select("site", *aliased_columns(pages="0L", bad="0L"))
    ).filter("site != ''")
    domain = registered_domain(F.col("name"), settings.compound_suffixes)
    sites = materialize(_sum_page_counts(seen, "site").withColumn("parent", domain))
    domains = _sum_page_counts(sites, "parent").withColumn(
        "parent", public_suffix(F.col("name"))
    )
    suffixes = _sum_page_counts(domains, "parent").withColumn("parent", F.lit(""))

    posterior = _sum_page_counts(suffixes, "parent").withColumns(
        columns(alpha="bad + 1D", beta="pages - bad + 1D")
    )
    for level in (suffixes, domains, sites):
        posterior = _shrink_to_parent(level, posterior, settings)
    bound = beta_lower_bound(F.col("alpha"), F.col("beta"), settings.confidence).alias(
        "bad_rate_bound"
    )
    return posterior.select(
        *aliased_columns(site="name"),
        "pages",
        "bad",
        *aliased_columns(bad_rate="alpha / (alpha + beta)"),
        bound,
    )


def _sum_page_counts(rows: DataFrame, by: str) -> DataFrame:
    return rows.groupBy(F.col(by).alias("name")).agg(
        *aliased_columns(pages="sum(pages)", bad="sum(bad)")
    )


def _shrink_to_parent(
    level: DataFrame, parents: DataFrame, settings: ReputationSettings
) -> DataFrame:
    """Each member's beta posterior, from its own counts and a prior around its parent's posterior."""
    inherited = aliased_columns(
        parent="name",
        all_pages="pages",
        all_bad="bad",
        mean="alpha / (alpha + beta)",
        certainty="alpha + beta",
    )
    members = materialize(
        salted_join(level, parents.select(*inherited), ["parent"], "name")
    )
    spread = literal(_estimate_overdispersion(members, settings))
    # The prior's variance is the spread among siblings plus what is still unknown about the parent.
    strength = f"1 / ({spread} + (1 - {spread}) / (certainty + 1)) - 1"
    posterior = aliased_columns(
        alpha=f"({strength}) * mean + bad",
        beta=f"({strength}) * (1 - mean) + pages - bad",
    )
    return members.select("name", "pages", "bad", *posterior)


def _estimate_overdispersion(members: DataFrame, settings: ReputationSettings) -> float:
    """The beta-binomial correlation 1 / (strength + 1) among siblings, by analysis of variance within parents."""
    sums = aliased_columns(
        between="sum(pages * pow(bad / pages - all_bad / all_pages, 2))",
        within="sum(bad * (1 - bad / pages))",
        between_freedom="sum(1 - pages / all_pages)",
        within_freedom="sum(pages - 1)",
        weight="sum(pages * (1 - pages / all_pages))",
    )
    found = members.filter("pages > 0 AND pages < all_pages").agg(*sums).first()
    least = 1 / (settings.max_strength + 1)
    most = 1 / (settings.min_strength + 1)
    if not found.within_freedom:
        return most
    noise = found.within / found.within_freedom
    signal = (found.between - found.between_freedom * noise) / found.weight
    return min(max(signal / (signal + noise), least), most) if signal > 0 else least


def beta_lower_bound(alpha: Column, beta: Column, confidence: float) -> Column:
    """What a beta variable exceeds with a probability over one half, by Paulson's cube-root approximation.

    It is good to about 0.01. A `beta` below 1 is taken as 1, which can only lower the bound.
    """
    z = NormalDist().inv_cdf(confidence)
    beta = F.greatest(beta, F.lit(1.0))
    a = F.least(1 / (9 * alpha), F.lit(1.0))
    b = 1 / (9 * beta)
    margin = F.pow(1 - a, 2) - z * z * a
    odds = (
        alpha
        / beta
        * F.pow(
            margin / ((1 - a) * (1 - b) + z * F.sqrt(margin * b + F.pow(1 - b, 2) * a)),
            3,
        )
    )
    # The approximation is at its worst near alpha = 1, where the bound has a closed form that holds above it too.
    closed_form = F.when(alpha >= 1, 1 - F.pow(confidence, 1 / beta))
    return F.greatest(F.when(margin > 0, odds / (1 + odds)), closed_form, F.lit(0.0))


def is_junk_page(html: Column | str, max_symbol_share: float = 0.1) -> Column:
    """A weak label for pages that have no other: whether over that share of the visible characters are symbols.

    Null for a page that is null or shows no text.
    """
    hidden = r"(?is)<(script|style)\b.*?(?:</\1|\z)[^>]*+>?|<!--.*?(?:-->|\z)|<[^<>]*+>|&#?\w++;|\s++"

    def is_junk(visible: Column) -> Column:
        symbols = F.length(
            F.regexp_replace(visible, r"""[\p{L}\p{M}\p{N}.,'"-]++""", "")
        )
        return F.try_divide(symbols, F.length(visible)) > max_symbol_share

    return bind(F.regexp_replace(html, hidden, ""), is_junk)
