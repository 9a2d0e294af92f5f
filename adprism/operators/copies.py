"""Aggregate ads by ad copy. A copy is a distinct ad text, with metrics aggregated over all ads that used it."""

import bisect
import datetime
import itertools
import math
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame

from adprism.functions.aggregates import first_non_null, total
from adprism.functions.kpis import is_reliable
from adprism.functions.money import sum_money
from adprism.functions.numbers import ratio
from adprism.functions.sql import columns, case_when, literal, aliased_columns
from adprism.functions.text import has_text, strip
from adprism.operators.harvest import deduplicate_log
from adprism.operators.keys import salted_join
from adprism.operators.ordering import value_ranks
from adprism.settings import EXPOSURE_THRESHOLD, ExposureThreshold
from adprism.sources.logs import AD_MAP, CREATIVES
from adprism.sources.schemas import COPIES_SCHEMA

TARGETS = ("ctr", "roas")

# Maps each creative column added to an ad to its source column in the creative log.
_CREATIVE_COLUMNS = {
    "copy_body": "body",
    "copy_title": "title",
    "call_to_action_type": "call_to_action_type",
    "object_type": "object_type",
    "creative_name": "name",
    "creative_status": "status",
}
# Maps each categorical copy column to its source column in the ad table. A copy gets the mode across its ads.
CATEGORIES = {
    "offering_type": "offering_type",
    "language": "language",
    "fmt": "format",
    "cta": "call_to_action_type",
}


def attach_copy(ads: DataFrame, ad_map: DataFrame, creatives: DataFrame) -> DataFrame:
    """Join each ad to its creative and text. Ads are never dropped or duplicated, even if the logs have duplicates."""
    ad_to_creative = deduplicate_log(ad_map, AD_MAP).select(
        "ad_id", "creative_id", "created_time"
    )
    creative_texts = deduplicate_log(creatives, CREATIVES).select(
        *aliased_columns(creative_id="id", **_CREATIVE_COLUMNS)
    )
    mapped_ads = ads.join(ad_to_creative, "ad_id", "left")
    joined = salted_join(
        mapped_ads, creative_texts, ["creative_id"], spread_by="ad_id", keys_like=ad_map
    )
    copy_cols = columns(
        has_copy=has_text("copy_body"), copy_len="bigint(length(copy_body))"
    )
    return joined.selectExpr(
        *ads.columns, "creative_id", "created_time", *_CREATIVE_COLUMNS
    ).withColumns(copy_cols)


def with_recovered_flag(
    ads_with_copy: DataFrame, ad_map_lines: DataFrame, creative_lines: DataFrame
) -> DataFrame:
    """Add `recovered`, which is true if the ad's mapping or its creative came from an export file."""
    is_from_export = "export_id IS NOT NULL"
    new_ads = ad_map_lines.filter(is_from_export).select(
        "ad_id", *aliased_columns(new_ad="true")
    )
    new_creatives = creative_lines.filter(is_from_export).select(
        *aliased_columns(creative_id="id", new_creative="true")
    )
    joined = salted_join(
        ads_with_copy, new_creatives, ["creative_id"], spread_by="ad_id"
    ).join(new_ads, "ad_id", "left")
    return joined.select(
        *ads_with_copy.columns,
        *aliased_columns(recovered="coalesce(new_ad, new_creative, false)"),
    )


def ads_by_copy(ads_with_copy: DataFrame) -> DataFrame:
    """Filter to ads with text and add `copy_key`, the text with leading and trailing whitespace trimmed."""
    return ads_with_copy.filter("has_copy").withColumns(
        columns(copy_key=strip("copy_body"))
    )


def rollup_copies(
    ads_with_copy: DataFrame,
    threshold: ExposureThreshold = EXPOSURE_THRESHOLD,
    **extra_measures: str,
) -> DataFrame:
    """Aggregate ads to one row per copy that meets the exposure threshold, using the minimum ad id as `copy_id`."""
    aggregates = aliased_columns(
        copy_id="min(ad_id)",
        first_seen="min(first_date)",
        n_ads="count(*)",
        spend=sum_money("spend"),
        impressions=total("impressions"),
        clicks=total("link_clicks"),
        orders=total("orders"),
        revenue=sum_money("revenue"),
        title=first_non_null("copy_title", order="ad_id"),
        # `mode` keeps one counter per distinct value, so its state does not grow with the number of ads per copy.
        **{name: f"mode({source}, true)" for name, source in CATEGORIES.items()},
        **extra_measures,
    )
    copy_totals = (
        ads_by_copy(ads_with_copy)
        .groupBy("copy_key")
        .agg(*aggregates)
        .filter(is_reliable(threshold))
    )
    rates = columns(ctr=ratio("clicks", "impressions"), roas=ratio("revenue", "spend"))
    return copy_totals.withColumns(rates).selectExpr(*COPIES_SCHEMA, *extra_measures)


@dataclass(frozen=True)
class TemporalSplit:
    """A train/test split of copies at a cutoff date, so that no text appears in both sets.

    `copies` contains every copy, with `cutoff` and `split` columns added. Undated copies are in neither set.
    """

    copies: DataFrame
    cutoff: datetime.date | None
    n_train: int
    n_test: int

    @property
    def n_dated(self) -> int:
        return self.n_train + self.n_test

    @property
    def dated(self) -> DataFrame:
        return self.copies.filter("split IS NOT NULL")

    @property
    def train(self) -> DataFrame:
        return self.copies.filter("split = 'train'")

    @property
    def test(self) -> DataFrame:
        return self.copies.filter("split = 'test'")


def temporal_split(copies: DataFrame, train_fraction: float = 0.6) -> TemporalSplit:
    """Split at the `train_fraction` quantile of `first_seen`, interpolated and then floored to a day."""
    # Collects only one row per calendar day, regardless of the number of copies.
    daily_counts = dict(
        sorted(
            copies.filter("first_seen IS NOT NULL")
            .groupBy("first_seen")
            .count()
            .collect()
        )
    )
    cutoff = (
        _quantile_day(daily_counts, Fraction(str(train_fraction)))
        if daily_counts
        else None
    )
    n_train = sum(count for day, count in daily_counts.items() if day < cutoff)

    cutoff_expr = f"date({literal(cutoff)})"
    split_expr = case_when(
        [
            (f"first_seen < {cutoff_expr}", "train"),
            (f"first_seen >= {cutoff_expr}", "test"),
        ]
    )
    with_split = copies.withColumns(columns(cutoff=cutoff_expr, split=split_expr))
    return TemporalSplit(
        with_split, cutoff, n_train, sum(daily_counts.values()) - n_train
    )


def _quantile_day(
    daily_counts: dict[datetime.date, int], fraction: Fraction
) -> datetime.date:
    days = list(daily_counts)
    cumulative_counts = list(itertools.accumulate(daily_counts.values()))
    position = fraction * (cumulative_counts[-1] - 1)
    lower, upper = (
        days[bisect.bisect_right(cumulative_counts, rank)]
        for rank in (math.floor(position), math.ceil(position))
    )
    return lower + datetime.timedelta(
        days=math.floor((upper - lower).days * (position % 1))
    )


def with_percentile_labels(copies: DataFrame, *targets: str) -> DataFrame:
    """Add `<target>_label` for each target: the copy's rank (ties averaged) divided by the number of copies.

    Models train on this percentile rank instead of the raw rate so that outliers do not dominate the fit.
    """
    ranks = value_ranks(
        copies.unpivot([], list(targets), "target", "value"), ["target"], "value"
    )
    labelled = copies
    for target in targets:
        label_cols = aliased_columns(
            **{target: "value", f"{target}_label": "mean_rank / group_size"}
        )
        labels = ranks.filter(f"target = {literal(target)}").select(*label_cols)
        labelled = salted_join(
            labelled, labels, [target], spread_by="copy_id", keys_like=copies
        )
    return labelled
