"""Advertising KPIs, as expressions over the lifetime totals of an ad or a copy."""

from collections.abc import Mapping

from adprism.functions.numbers import ratio
from adprism.functions.sql import case_when, literal
from adprism.settings import ExposureThreshold

KPIS = {
    "ctr": ratio("link_clicks", "impressions"),
    "cpm": ratio("1000 * spend", "impressions"),
    "cpc": ratio("spend", "link_clicks"),
    "cvr_click_to_order": ratio("orders", "link_clicks"),
    "cpa": ratio("spend", "orders"),
    "roas": ratio("revenue", "spend"),
    "hook_rate": ratio("video_p25", "video_plays"),
    "hold_rate": ratio("video_p75", "video_plays"),
    "completion_rate": ratio("video_p100", "video_plays"),
}


def is_reliable(threshold: ExposureThreshold) -> str:
    """Check whether the row's impressions and spend meet the exposure threshold."""
    return f"(impressions >= {literal(threshold.impressions)} AND spend >= {literal(threshold.spend)})"


def spend_tier(tiers: Mapping[str, float]) -> str:
    """Return the highest tier whose lower bound spend exceeds, or null if there is none."""
    tiers_descending = sorted(tiers, key=tiers.get, reverse=True)
    return case_when(
        (f"spend > {literal(tiers[tier])}", tier) for tier in tiers_descending
    )
