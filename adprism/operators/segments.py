"""Profile buyer segments. Operators take buyers with a `segment` column from any segmentation method.

There are only a few segments, so window functions here run over aggregated report rows, never over buyers.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adprism.functions.aggregates import mean_vector, fraction_where
from adprism.functions.arrays import array_argmax
from adprism.functions.money import sum_money
from adprism.functions.numbers import ratio, round_ratio
from adprism.functions.sql import columns, literal, aliased_columns
from adprism.operators.buyers import SHARE_CONDITIONS, buyer_totals
from adprism.operators.copy_text import ATTRIBUTES, with_cue_flags
from adprism.operators.ordering import quantiles, with_report_rank
from adprism.operators.orders import IS_SOCIAL, with_attributed_ad
from adprism.settings import TOPIC_COUNT


def with_habit_segment(buyers: DataFrame) -> DataFrame:
    """Add a rule-based `segment` bitmask: 4 for mostly puja, 2 for mostly Instagram, 1 for mostly reels."""
    return buyers.withColumns(
        columns(
            segment="4 * int(puja_share > 0.5) + 2 * int(ig_share > 0.5) + int(reels_share > 0.5)"
        )
    )


def _aggregate_segment_totals(buyers: DataFrame, **extra_aggs: str) -> DataFrame:
    totals = buyers.groupBy("segment").agg(
        *aliased_columns(
            users="count(*)", revenue=sum_money("total_amount"), **extra_aggs
        )
    )
    with_grand_totals = totals.withColumns(
        columns(all_users="sum(users) OVER ()", all_revenue="sum(revenue) OVER ()")
    )
    share_cols = columns(
        user_share=ratio("users", "all_users"),
        rev_share=ratio("revenue", "all_revenue"),
    )
    return with_grand_totals.withColumns(share_cols)


def compute_segment_value(buyers: DataFrame) -> DataFrame:
    """Compute lifetime value, loyalty and revenue share per segment, ranked by revenue share."""
    loyalty_aggs = {
        "repeat_2plus": fraction_where("n_orders >= 2"),
        "heavy_5plus": fraction_where("n_orders >= 5"),
    }
    totals = _aggregate_segment_totals(buyers, **loyalty_aggs)
    report = totals.join(
        quantiles(buyers, ["segment"], "total_amount", p90_ltv=0.9), "segment", "left"
    )
    return with_report_rank(
        report, "value_rank", F.desc_nulls_last("rev_share"), "segment"
    ).select(
        "segment",
        "users",
        *aliased_columns(ltv="revenue / users"),
        "p90_ltv",
        *loyalty_aggs,
        "rev_share",
        "value_rank",
        "all_users",
        "all_revenue",
    )


def _aggregate_order_habits(
    buyers: DataFrame, by: Sequence[str], n_topics: int
) -> DataFrame:
    habit_aggs = aliased_columns(
        users="count(*)",
        ltv=f"{sum_money('total_amount')} / count(*)",
        mean_orders="avg(n_orders)",
        **{name: f"avg({name})" for name in SHARE_CONDITIONS},
        topics=mean_vector("topics", n_topics),
        topic_coverage=fraction_where("topics IS NOT NULL"),
    )
    medians = quantiles(buyers, by, "med_amount", median_order=0.5)
    return buyers.groupBy(*by).agg(*habit_aggs).join(medians, list(by), "left")


def top_states(buyers: DataFrame, count: int = 3) -> DataFrame:
    """Return each segment's most common home states as a comma-separated string."""
    counts = (
        buyers.filter("state IS NOT NULL")
        .groupBy("segment", "state")
        .agg(*aliased_columns(users="count(*)"))
    )
    state_rank = columns(
        place="row_number() OVER (PARTITION BY segment ORDER BY users DESC, state)"
    )
    top_states = counts.withColumns(state_rank).filter(f"place <= {count}")
    return top_states.groupBy("segment").agg(
        *aliased_columns(
            top_states="array_join(sort_array(collect_list(struct(place, state))).state, ', ')"
        )
    )


def build_segment_profile(buyers: DataFrame, n_topics: int = TOPIC_COUNT) -> DataFrame:
    """Profile each segment's size, ordering habits, home states and dominant topic among buyers who have topics."""
    habits = _aggregate_order_habits(buyers, ["segment"], n_topics).join(
        top_states(buyers), "segment", "left"
    )
    return habits.select(
        "segment",
        "users",
        *aliased_columns(user_share=ratio("users", "sum(users) OVER ()")),
        "mean_orders",
        "median_order",
        *SHARE_CONDITIONS,
        *aliased_columns(
            dominant_topic=array_argmax("topics"), top_states="coalesce(top_states, '')"
        ),
    )


def build_cluster_profile(
    buyers: DataFrame, by: Sequence[str], n_topics: int = TOPIC_COUNT
) -> DataFrame:
    """Profile the value and habits of finer groups. Buyers without topics count as zeros, lowering `dominant_weight`."""
    topic_cols = aliased_columns(
        dominant_topic=f"if(array_max(topics) > 0, {array_argmax('topics')}, NULL)",
        dominant_weight="coalesce(array_max(topics) * topic_coverage, 0)",
    )
    return _aggregate_order_habits(buyers, by, n_topics).select(
        *by,
        "users",
        "ltv",
        "mean_orders",
        "median_order",
        *SHARE_CONDITIONS,
        *topic_cols,
    )


def compute_creative_lift(
    orders: DataFrame, ads_with_copy: DataFrame, buyers: DataFrame | None = None
) -> DataFrame:
    """Compute the lift in each segment's share of orders from copy with each attribute, relative to all orders.

    Segments come from `buyers` if given; otherwise habit segments are derived from the same per-buyer aggregate.
    Attributes are extracted once per ad, before the join, so orders carry seven flags instead of the text.
    """
    ads = with_cue_flags(ads_with_copy, "copy_body").select(
        "ad_id", "ad_name", "has_copy", *ATTRIBUTES
    )
    attributed_orders = with_attributed_ad(
        orders.filter(f"{IS_SOCIAL} AND user_id IS NOT NULL"), ads
    )
    count_aggs = {
        "orders": "count_if(has_copy)",
        **{flag: f"count_if({flag})" for flag in ATTRIBUTES},
    }
    per_buyer = buyer_totals(attributed_orders, **count_aggs).filter("orders > 0")
    if buyers is None:
        segmented = with_habit_segment(per_buyer)
    else:
        segmented = per_buyer.join(buyers.select("user_id", "segment"), "user_id")
    counts = segmented.groupBy("segment").agg(
        *aliased_columns(**{name: f"sum({name})" for name in count_aggs})
    )

    grand_total_cols = columns(
        all_orders="CAST(sum(orders) OVER (PARTITION BY attribute) AS decimal(16, 0))",
        all_flagged="CAST(sum(flagged) OVER (PARTITION BY attribute) AS decimal(16, 0))",
    )
    rate_cols = aliased_columns(
        share=ratio("flagged", "orders"),
        baseline=ratio("all_flagged", "all_orders"),
        lift_pct=round_ratio(
            "100 * (flagged * all_orders - orders * all_flagged)",
            "orders * all_flagged",
        ),
    )
    per_attribute = counts.unpivot(
        ["segment", "orders"], list(ATTRIBUTES), "attribute", "flagged"
    )
    return per_attribute.withColumns(grand_total_cols).select(
        "segment", "attribute", "orders", "flagged", *rate_cols
    )


def pivot_attribute_shares(lift: DataFrame) -> DataFrame:
    """Pivot the shares from `compute_creative_lift` to one row per segment and one column per attribute."""
    return lift.groupBy("segment").pivot("attribute", list(ATTRIBUTES)).max("share")


def compute_acquisition_mix(
    buyers: DataFrame, quarter: str = "first_social_quarter"
) -> DataFrame:
    """Compute each segment's share of the buyers acquired in each quarter, with 0 where it acquired none."""
    dated_buyers = buyers.filter(f"{quarter} IS NOT NULL")
    counts = dated_buyers.groupBy(*aliased_columns(quarter=quarter), "segment").agg(
        *aliased_columns(users="count(*)")
    )
    per_quarter = counts.groupBy("quarter").agg(
        *aliased_columns(
            won="map_from_entries(collect_list(struct(segment, users)))",
            all_users="sum(users)",
        )
    )
    all_segments = columns(
        segments="array_distinct(flatten(collect_list(map_keys(won)) OVER ()))"
    )
    quarter_segments = per_quarter.withColumns(all_segments).selectExpr(
        "*", "explode(segments) AS segment"
    )
    user_count = "coalesce(won[segment], 0)"
    return quarter_segments.select(
        "quarter",
        "segment",
        *aliased_columns(users=user_count, share_pct=f"100 * {user_count} / all_users"),
    )


def compute_growth_trend(buyers: DataFrame, quarters: int = 3) -> DataFrame:
    """Compute the change in each segment's share of new buyers over the latest quarters, in percentage points per quarter."""
    recency_rank = columns(
        age="row_number() OVER (PARTITION BY segment ORDER BY quarter DESC)"
    )
    recent_mix = (
        compute_acquisition_mix(buyers, quarter="first_quarter")
        .withColumns(recency_rank)
        .filter(f"age <= {quarters}")
    )
    endpoints = recent_mix.groupBy("segment").agg(
        *aliased_columns(
            from_quarter="min(quarter)",
            to_quarter="max(quarter)",
            from_pct="min_by(share_pct, quarter)",
            to_pct="max_by(share_pct, quarter)",
        )
    )
    return endpoints.withColumns(columns(trend=f"(to_pct - from_pct) / {quarters - 1}"))


def build_measured_personas(buyers: DataFrame, lift: DataFrame) -> DataFrame:
    """Build one persona per segment, weighted by its share of buyers and of revenue, with its measured lifts."""
    map_entry = f"struct(attribute, int(least(lift_pct, {2**31 - 1})))"
    lift_maps = (
        lift.filter("lift_pct IS NOT NULL")
        .groupBy("segment")
        .agg(
            *aliased_columns(
                creative_lifts=f"map_from_entries(sort_array(collect_list({map_entry})))"
            )
        )
    )
    personas = _aggregate_segment_totals(buyers).join(lift_maps, "segment", "left")
    return personas.select(
        *aliased_columns(
            id="format_string('segment_%03d', segment)",
            name="concat('Segment ', segment)",
        ),
        *aliased_columns(segment="string(segment)"),
        *aliased_columns(weight_users="user_share", weight_revenue="rev_share"),
        "creative_lifts",
    )


def compute_persona_metrics(buyers: DataFrame, lift: DataFrame) -> DataFrame:
    """Return the metrics behind `build_measured_personas` per segment and attribute, even if no orders matched copy."""
    segment_attributes = _aggregate_segment_totals(buyers).selectExpr(
        "*", f"explode({literal(ATTRIBUTES)}) AS attribute"
    )
    metrics = segment_attributes.join(lift, ["segment", "attribute"], "left").fillna(
        0, ["orders", "flagged"]
    )
    weight_cols = aliased_columns(weight_users="user_share", weight_revenue="rev_share")
    baseline = aliased_columns(baseline="max(baseline) OVER (PARTITION BY attribute)")
    return metrics.select(
        "segment",
        "attribute",
        "users",
        *weight_cols,
        "orders",
        "flagged",
        *baseline,
        "lift_pct",
    )
