"""Reports on the ad table."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adprism.functions.ad_names import NAME_ATTRIBUTES
from adprism.functions.aggregates import total
from adprism.functions.dates import month_label
from adprism.functions.kpis import KPIS
from adprism.functions.money import sum_money
from adprism.functions.numbers import ratio
from adprism.functions.sql import array, columns, literal, aliased_columns
from adprism.operators.ads import with_theme
from adprism.operators.keys import null_safe_left_join, fill_missing_groups
from adprism.operators.ordering import quantiles, with_report_rank
from adprism.settings import THEMES
from adprism.workspace import materialize

DESCRIBED_KPIS = ("ctr", "cpm", "cvr_click_to_order", "roas", "hook_rate", "hold_rate")
PERCENTILES = (25, 50, 75, 90)


def name_parse_coverage(ads: DataFrame) -> DataFrame:
    """Return the share of ads for which each attribute was parsed from the ad name."""
    counts = ads.agg(
        *aliased_columns(
            ads="count(*)", **{name: f"count({name})" for name in NAME_ATTRIBUTES}
        )
    )
    per_attribute = counts.unpivot("ads", list(NAME_ATTRIBUTES), "attribute", "parsed")
    return per_attribute.select(
        "attribute", "ads", "parsed", *aliased_columns(share=ratio("parsed", "ads"))
    )


def _reliable_kpi_values(ads: DataFrame, kpis: Sequence[str]) -> DataFrame:
    return ads.filter("reliable").unpivot([], list(kpis), "kpi", "value")


def kpi_distribution(ads: DataFrame, kpis: Sequence[str] = DESCRIBED_KPIS) -> DataFrame:
    """Compute the count, mean, sample standard deviation, range and exact quantiles of each KPI over reliable ads."""
    values = materialize(_reliable_kpi_values(ads, kpis))
    stats = values.groupBy("kpi").agg(
        *aliased_columns(n="count(value)", mean="avg(value)", std="stddev_samp(value)"),
        *aliased_columns(min_value="min(value)", max_value="max(value)"),
    )
    probabilities = {f"p{percent}": percent / 100 for percent in PERCENTILES}
    summary = stats.join(
        quantiles(values, ["kpi"], "value", **probabilities), "kpi", "left"
    )
    report = fill_missing_groups(summary, zeros=["n"], kpi=kpis)
    return report.select(
        "kpi", "n", "mean", "std", "min_value", *probabilities, "max_value"
    )


def approx_kpi_distribution(
    ads: DataFrame, kpis: Sequence[str] = DESCRIBED_KPIS, accuracy: int = 2000
) -> DataFrame:
    """Estimate KPI percentiles of reliable ads with mergeable sketches; relative rank error is at most 1/`accuracy`."""
    probabilities = literal([percent / 100 for percent in PERCENTILES])
    sketches = array(
        f"struct({literal(kpi)} AS kpi, count({kpi}) AS n, approx_percentile({kpi}, {probabilities}, {accuracy}) AS found)"
        for kpi in kpis
    )
    per_kpi = (
        ads.filter("reliable")
        .agg(*aliased_columns(sketches=sketches))
        .selectExpr("inline(sketches)")
    )
    per_percentile = per_kpi.selectExpr(
        "*", f"posexplode({literal(PERCENTILES)}) AS (place, pct)"
    )
    return per_percentile.select(
        "kpi", "pct", "n", *aliased_columns(estimate="found[place]")
    )


def offering_breakdown(ads: DataFrame, top_n: int = 10) -> DataFrame:
    """The offering types with the most spend. Ads without one are a group of their own."""
    aggregates = aliased_columns(
        ads="count(*)", spend=sum_money("spend"), orders=total("orders")
    )
    totals = ads.groupBy("offering_type").agg(*aggregates)
    ranked = with_report_rank(
        totals,
        "spend_rank",
        F.desc("spend"),
        F.asc_nulls_last("offering_type"),
        top=top_n,
    )
    return ranked.select("spend_rank", *totals.columns)


def language_breakdown(ads: DataFrame) -> DataFrame:
    """Return the count and median ROAS of reliable ads per language, ranked by descending count."""
    reliable_ads = materialize(ads.filter("reliable").select("language", "roas"))
    counts = reliable_ads.groupBy("language").agg(*aliased_columns(ads="count(*)"))
    report = null_safe_left_join(
        counts,
        quantiles(reliable_ads, ["language"], "roas", median_roas=0.5),
        ["language"],
    )
    return with_report_rank(
        report, "size_rank", F.desc("ads"), F.asc_nulls_last("language")
    ).select("size_rank", *report.columns)


def top_reliable_ads(ads: DataFrame, top_n: int = 20) -> DataFrame:
    """Return the reliable ads with the highest ROAS.

    The top ad IDs are selected from the metrics alone, then used to look up the remaining columns. If `ads` is an
    unmaterialized plan over the daily rows, this avoids sorting all of them to find their latest labels.
    """
    sort_keys = F.desc("roas"), "ad_id"
    top_ad_ids = [
        row.ad_id
        for row in ads.filter("reliable")
        .select("ad_id", "roas")
        .orderBy(*sort_keys)
        .take(top_n)
    ]
    output_cols = [
        "ad_id",
        "ad_name",
        "offering_type",
        "spend",
        "revenue",
        "impressions",
        "orders",
        "ctr",
        "roas",
    ]
    ranked = with_report_rank(
        ads.filter(F.col("ad_id").isin(top_ad_ids)).select(*output_cols),
        "roas_rank",
        *sort_keys,
        top=top_n,
    )
    return ranked.select("roas_rank", *output_cols)


def theme_whitespace(ads: DataFrame, themes: Mapping[str, str] = THEMES) -> DataFrame:
    """Compare spend share with CPA and ROAS per theme, to identify themes that convert well on a small budget."""
    totals = (
        with_theme(ads, themes)
        .groupBy("theme")
        .agg(
            *aliased_columns(
                ads="count(*)",
                spend=sum_money("spend"),
                orders=total("orders"),
                revenue=sum_money("revenue"),
            )
        )
    )
    rates = columns(
        spend_share=ratio("spend", "sum(spend) OVER ()"),
        cpa=KPIS["cpa"],
        roas=KPIS["roas"],
    )
    return with_report_rank(
        totals.withColumns(rates), "spend_rank", F.desc("spend"), "theme"
    )


def offering_seasonality(ad_days: DataFrame) -> DataFrame:
    """Compute conversion rate and ROAS per offering type and month. `roas_index` is relative to the type's overall ROAS.

    Offer and festival timing affect these metrics more than wording does, so use this as the baseline for copy scores.
    """
    monthly_totals = ad_days.groupBy(
        *aliased_columns(offering_type="type", month=month_label("date"))
    ).agg(
        *aliased_columns(
            spend=sum_money("spend"),
            link_clicks=total("link_click"),
            orders=total("orders"),
            revenue=sum_money("revenue"),
        )
    )
    baseline_roas = ratio(
        "sum(revenue) OVER (PARTITION BY offering_type)",
        "sum(spend) OVER (PARTITION BY offering_type)",
    )
    rates = {name: KPIS[name] for name in ("cvr_click_to_order", "roas")}
    return monthly_totals.withColumns(
        columns(**rates, roas_index=ratio(KPIS["roas"], baseline_roas))
    )
