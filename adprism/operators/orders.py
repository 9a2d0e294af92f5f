"""Normalize order tracking tags and attribute orders to ads."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from adprism.functions.aggregates import fraction_where, total
from adprism.functions.dates import month_label
from adprism.functions.money import sum_money
from adprism.functions.sql import columns, literal, aliased_columns, map_aliases
from adprism.operators.keys import null_safe_left_join, keep_first, salted_join
from adprism.operators.ordering import quantiles
from adprism.settings import ORDER_TYPE_ALIASES, PLACEMENTS, SOCIAL_PLATFORMS
from adprism.workspace import materialize

IS_SOCIAL = "plat IS NOT NULL"

_SHORT_NAME_BYTES = 100


def tag_orders(
    orders: DataFrame,
    platforms: Mapping[str, str] = SOCIAL_PLATFORMS,
    type_aliases: Mapping[str, str] = ORDER_TYPE_ALIASES,
    placements: Sequence[str] = PLACEMENTS,
) -> DataFrame:
    """Add the normalized tracking tags `plat` (null for non-social platforms), `otype` and `place`.

    All other order operators expect tagged orders.
    """
    placement = "replace(lower(placement), 'mobile_', '')"
    return orders.withColumns(
        columns(
            plat=map_aliases("lower(ad_platform)", platforms, otherwise="NULL"),
            otype=map_aliases("order_type", type_aliases, otherwise="order_type"),
            place=f"if(array_contains({literal(placements)}, {placement}), {placement}, 'unknown')",
        )
    )


def with_attributed_ad(orders: DataFrame, ads: DataFrame) -> DataFrame:
    """Add the columns of `ads`, using the ad with the lowest id whose name matches the order's `adname`.

    The name is the only join key and is not unique, so ads are deduplicated by name to avoid join fan-out.
    The lookup size is estimated first, counting long names as several rows. If it can be broadcast, orders are read once.
    """
    ads_by_name = materialize(
        keep_first(ads.filter("ad_name IS NOT NULL"), "ad_name", order="ad_id")
    )
    (weighted_row_count,) = ads_by_name.selectExpr(
        total(f"1 + octet_length(ad_name) div {_SHORT_NAME_BYTES}")
    ).first()
    return salted_join(
        orders,
        ads_by_name.withColumnRenamed("ad_name", "adname"),
        ["adname"],
        spread_by="id",
        table_rows=weighted_row_count,
    )


def with_social_attribution(orders: DataFrame, ads: DataFrame) -> DataFrame:
    """Return all orders, populating the `with_attributed_ad` columns for social orders only."""
    return with_attributed_ad(
        orders.withColumns(columns(adname=f"if({IS_SOCIAL}, adname, NULL)")), ads
    )


def attribute_orders(orders: DataFrame, ads_with_copy: DataFrame) -> DataFrame:
    """Return the social orders with their attributed ad and creative."""
    order_cols = [
        "id",
        "user_id",
        "created_date",
        "total_amount",
        "plat",
        "otype",
        "place",
    ]
    social_orders = orders.filter(IS_SOCIAL).select(*order_cols, "adname")
    ads = ads_with_copy.select(
        "ad_name", "ad_id", "format", "creative_id", "copy_len", "has_copy"
    )
    return (
        with_attributed_ad(social_orders, ads)
        .drop("adname")
        .fillna(False, ["has_copy"])
    )


def order_mix(orders: DataFrame) -> DataFrame:
    """Aggregate social orders by product line, platform and placement, with median value and repeat share."""
    group_cols = ["otype", "plat", "place"]
    social_orders = orders.filter(IS_SOCIAL).fillna("unknown", ["otype"])
    totals = social_orders.groupBy(*group_cols).agg(
        *aliased_columns(
            orders="count(*)",
            buyers="count(DISTINCT user_id)",
            revenue=sum_money("total_amount"),
            repeat_share=fraction_where("is_repeat_order"),
        )
    )
    medians = quantiles(social_orders, group_cols, "total_amount", median_amount=0.5)
    return null_safe_left_join(totals, medians, group_cols).select(
        *group_cols, "orders", "buyers", "revenue", "median_amount", "repeat_share"
    )


def attribution_coverage(attributed_orders: DataFrame) -> DataFrame:
    """Count the `attribute_orders` rows matched to an ad and to copy, per month. Topics and lifts depend on the latter."""
    return attributed_orders.groupBy(
        *aliased_columns(month=month_label("date(created_date)"))
    ).agg(
        *aliased_columns(
            orders="count(*)",
            with_ad="count(ad_id)",
            with_copy="count_if(has_copy)",
            copy_share=fraction_where("has_copy"),
        )
    )
