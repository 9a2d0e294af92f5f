"""Reconcile the orders tracked in the ad history with the orders the shop attributes to ads.

The only join key is the ad name, which is not unique. Each side is therefore aggregated to one row per name and month
before the join, which prevents both fan-out and skew from names that dominate either table.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame

from adprism.functions.aggregates import total
from adprism.functions.dates import month_label
from adprism.functions.money import sum_money
from adprism.functions.numbers import ratio
from adprism.functions.sql import columns, case_when, aliased_columns
from adprism.operators.extraction import HAS_AD_ID
from adprism.operators.keys import salted_join
from adprism.operators.orders import IS_SOCIAL
from adprism.workspace import materialize

_TRACKED_AGGS = {
    "spend": sum_money("spend"),
    "tracked_orders": total("tracked_orders"),
    "tracked_revenue": sum_money("tracked_revenue"),
    "platform_purchases": sum_money("platform_purchases"),
}
_TRACKED_COLUMN_ALIASES = {
    "orders": "tracked_orders",
    "revenue": "tracked_revenue",
    "purchases_meta": "platform_purchases",
}
_SHOP_AGGS = {"shop_orders": "count(*)", "shop_revenue": sum_money("total_amount")}


class ReconciliationResult(NamedTuple):
    """`months` has one row per ad name and month in either source. The other fields hold the rows without an ad name."""

    months: DataFrame
    unnamed_ad_days: DataFrame
    unnamed_orders: DataFrame


def reconcile(
    ad_days: DataFrame, ads: DataFrame, orders: DataFrame
) -> ReconciliationResult:
    """Compare ad days with tagged social orders by ad name and month, looking up each ad's name in `ads`."""
    valid_ad_days = ad_days.filter(HAS_AD_ID)
    ad_months = valid_ad_days.withColumnsRenamed(_TRACKED_COLUMN_ALIASES).groupBy(
        "ad_id", *aliased_columns(month=month_label("date"))
    )
    ad_names = ads.filter("ad_name <> ''").select("ad_id", "ad_name")
    per_ad = materialize(
        ad_months.agg(*aliased_columns(**_TRACKED_AGGS)).join(ad_names, "ad_id", "left")
    )
    tracked_totals = (
        per_ad.filter("ad_name IS NOT NULL")
        .groupBy("ad_name", "month")
        .agg(*aliased_columns(**_TRACKED_AGGS))
    )

    social_orders = orders.filter(IS_SOCIAL)
    group_cols = aliased_columns(
        ad_name="adname", month=month_label("date(created_date)")
    )
    shop_totals = (
        social_orders.filter("adname <> ''")
        .groupBy(*group_cols)
        .agg(*aliased_columns(**_SHOP_AGGS))
    )

    unnamed_ads = per_ad.filter("ad_name IS NULL").select("ad_id").distinct()
    unnamed_ad_days = salted_join(
        valid_ad_days,
        unnamed_ads,
        ["ad_id"],
        spread_by="id",
        how="left_semi",
        table_rows=unnamed_ads.count(),
    )
    return ReconciliationResult(
        _join_tracked_and_shop_totals(tracked_totals, shop_totals),
        ad_days.filter(f"({HAS_AD_ID}) IS NOT TRUE").unionByName(unnamed_ad_days),
        social_orders.filter("coalesce(adname, '') = ''"),
    )


def _join_tracked_and_shop_totals(
    tracked_totals: DataFrame, shop_totals: DataFrame
) -> DataFrame:
    status = case_when(
        [("shop_orders IS NULL", "ads_only"), ("spend IS NULL", "shop_only")],
        otherwise="'both'",
    )
    joined = tracked_totals.join(shop_totals, ["ad_name", "month"], "full").withColumns(
        columns(status=status)
    )
    metric_cols = aliased_columns(
        order_gap="shop_orders - tracked_orders",
        tracked_roas=ratio("tracked_revenue", "spend"),
        shop_roas=ratio("shop_revenue", "spend"),
    )
    return joined.fillna(0, [*_TRACKED_AGGS, *_SHOP_AGGS]).select(
        "ad_name", "month", "status", *_TRACKED_AGGS, *_SHOP_AGGS, *metric_cols
    )
