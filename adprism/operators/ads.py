"""One row per ad: lifetime totals, KPIs and attributes parsed from the ad name."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from adprism.functions.ad_names import parse_name_attributes
from adprism.functions.aggregates import last_non_null, total
from adprism.functions.kpis import KPIS, is_reliable, spend_tier
from adprism.functions.money import sum_money
from adprism.functions.sql import columns, case_when, aliased_columns
from adprism.functions.text import matches
from adprism.operators.extraction import HAS_AD_ID
from adprism.settings import (
    EXPOSURE_THRESHOLD,
    FORMATS,
    LANGUAGES,
    SPEND_TIERS,
    THEMES,
    ExposureThreshold,
)
from adprism.sources.schemas import ADS_MASTER_SCHEMA, RANKING_COLUMNS

# Rows can arrive late and out of order, so the latest row is determined by reporting date, then by row key.
REPORTING_ORDER = "struct(date, id)"

_AD_COLUMN_RENAMES = {
    "type": "offering_type",
    "ad_copy_link": "creative_link",
    "link_click": "link_clicks",
    "unique_link_click": "unique_link_clicks",
    "landing_page_view": "landing_page_views",
}
_LABEL_COLUMNS = (
    "ad_name",
    "campaign",
    "ad_set",
    "offering_type",
    "objective",
    "account_id",
    "creative_link",
    *RANKING_COLUMNS,
)
_FUNNEL_COUNTS = (
    "impressions",
    "link_clicks",
    "unique_link_clicks",
    "landing_page_views",
    "add_to_cart",
    "orders",
)
_VIDEO_COUNTS = (
    "video_plays",
    "video_30s",
    "video_p25",
    "video_p50",
    "video_p75",
    "video_p100",
)


def rollup_ads(ad_days: DataFrame) -> DataFrame:
    """Compute lifetime totals and latest labels per ad, with a single shuffle of partial aggregates."""
    aggregates = aliased_columns(
        **{label: last_non_null(label, REPORTING_ORDER) for label in _LABEL_COLUMNS},
        **{count: total(count) for count in _FUNNEL_COUNTS + _VIDEO_COUNTS},
        spend=sum_money("spend"),
        revenue=sum_money("revenue"),
        # Daily reach is not additive, because the same people are reached on multiple days.
        reach="max(coalesce(reach, 0))",
        frequency_mean="avg(frequency)",
        first_date="min(date)",
        last_date="max(date)",
        # collect_set avoids the second shuffle of a distinct count, and its size is bounded by the date range.
        active_days="bigint(size(collect_set(date)))",
    )
    return (
        ad_days.filter(HAS_AD_ID)
        .withColumnsRenamed(_AD_COLUMN_RENAMES)
        .groupBy("ad_id")
        .agg(*aggregates)
    )


def with_kpis(
    ads: DataFrame,
    threshold: ExposureThreshold = EXPOSURE_THRESHOLD,
    tiers: Mapping[str, float] = SPEND_TIERS,
) -> DataFrame:
    """Add the nine KPIs, the spend tier and a `reliable` flag for ads that meet the exposure threshold."""
    return ads.withColumns(
        columns(**KPIS, spend_tier=spend_tier(tiers), reliable=is_reliable(threshold))
    )


def with_name_attributes(
    ads: DataFrame,
    languages: Sequence[str] = LANGUAGES,
    formats: Sequence[str] = FORMATS,
) -> DataFrame:
    """Add the theme, language, format, version, copy variant and creator parsed from `ad_name`."""
    return ads.withColumns(
        columns(**parse_name_attributes("ad_name", languages, formats))
    )


def ads_master(
    ad_days: DataFrame, threshold: ExposureThreshold = EXPOSURE_THRESHOLD
) -> DataFrame:
    """Build the master ad table used by downstream reports and models."""
    return with_name_attributes(with_kpis(rollup_ads(ad_days), threshold)).selectExpr(
        *ADS_MASTER_SCHEMA
    )


def with_theme(ads: DataFrame, themes: Mapping[str, str] = THEMES) -> DataFrame:
    """Add `theme`: the first customer need in `themes` whose keywords match the ad name or campaign, else 'other'."""
    theme = case_when(
        ((matches("_names", pattern), name) for name, pattern in themes.items()),
        otherwise="'other'",
    )
    with_search_text = ads.withColumns(
        columns(
            _names="lower(concat(coalesce(ad_name, ''), ' ', coalesce(campaign, '')))"
        )
    )
    return with_search_text.withColumns(columns(theme=theme)).drop("_names")
