"""Parts of a URL, and allow and block rules over them, with built-in functions only."""

import string
from collections.abc import Collection, Iterable
from typing import Literal, NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

# Hosting services whose subdomains have different owners. Pass the whole public suffix list to cover the rest.
COMPOUND_SUFFIXES = (
    "blogspot.com",
    "github.io",
    "herokuapp.com",
    "netlify.app",
    "pages.dev",
    "vercel.app",
)
# Labels that make a public suffix in front of any country code, as in co.uk and com.tw.
_SECOND_LEVEL_LABELS = (
    "ac",
    "co",
    "com",
    "edu",
    "go",
    "gob",
    "gov",
    "mil",
    "ne",
    "net",
    "or",
    "org",
)

_HOST_AND_PATH_PATTERN = r"://([^/?#]*+)([^?#]*+)"


class Rule(NamedTuple):
    """A verdict on the URLs of a host and all its subdomains whose path starts with `path`."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"


def url_host(url: Column | str) -> Column:
    """What follows the first `://` up to `/`, `?` or `#`, with A-Z lower-cased; empty if there is none."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH_PATTERN, 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column | str) -> Column:
    """What follows the host up to `?` or `#`; empty if there is none."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH_PATTERN, 2)


def normalize_host(host: Column | str) -> Column:
    """A host without its user, port and closing dot."""
    return F.regexp_replace(host, r"(?s)\A.*@|\.?(?::\d*+)?\z", "")


def registered_domain(
    site: Column, compound_suffixes: Collection[str] = COMPOUND_SUFFIXES
) -> Column:
    """A site's public suffix and the label before it. An IP address or a single label is its own domain."""
    labels = range(
        max((suffix.count(".") + 1 for suffix in compound_suffixes), default=1), 1, -1
    )
    compound = (
        F.when(
            F.substring_index(site, ".", -count).isin(*compound_suffixes),
            F.substring_index(site, ".", -count - 1),
        )
        for count in labels
    )
    in_country_sector = F.substring_index(site, ".", -2).rlike(
        rf"\A(?:{'|'.join(_SECOND_LEVEL_LABELS)})\.[a-z]{{2}}\z"
    )
    by_rule = F.when(in_country_sector, F.substring_index(site, ".", -3)).otherwise(
        F.substring_index(site, ".", -2)
    )
    return F.coalesce(F.when(_is_ip_address(site), site), *compound, by_rule)


def public_suffix(domain: Column) -> Column:
    """A registered domain without its first label; empty for an IP address or a single label."""
    return F.when(_is_ip_address(domain), "").otherwise(
        F.regexp_extract(domain, r"(?s)\.(.*)", 1)
    )


def matching_rule(host: Column, path: Column, rules: Iterable[Rule]) -> Column:
    """A struct of the `rule` that fits, as its host and path, and its `verdict`; null if none does.

    Of several the longest wins, and of equally long ones a block.
    """
    ordered = sorted(
        rules,
        key=lambda rule: (-len(rule.host + rule.path), rule.verdict != "block", rule),
    )
    fits = (
        F.when(
            F.concat(F.lit("."), host).endswith(f".{rule.host}")
            & path.startswith(rule.path),
            F.struct(
                F.lit(rule.host + rule.path).alias("rule"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in ordered
    )
    return F.coalesce(*fits, F.lit(None).cast("struct<rule: string, verdict: string>"))


def _is_ip_address(site: Column) -> Column:
    return site.rlike(r"\A(?:\[|[\d.]++\z)")
