"""Forecast an ad's ROAS using only data available before its launch.

The text mostly drives clicks, while the offering and the season drive cost and revenue per click. The forecast
therefore takes CTR from the text's history and the other rates from the offering's last few weeks.

History is pre-aggregated to one row per key and day, so window size is bounded by the date range even for hot keys.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from adprism.functions.aggregates import total
from adprism.functions.kpis import KPIS, is_reliable
from adprism.functions.money import sum_money
from adprism.functions.numbers import ratio
from adprism.functions.sql import columns, case_when, aliased_columns, struct
from adprism.functions.text import digest, strip
from adprism.operators.keys import salted_join
from adprism.settings import EXPOSURE_THRESHOLD, PRIOR_DAYS, ExposureThreshold
from adprism.workspace import materialize

_COUNTS = ("impressions", "link_clicks", "orders")
_MONEY = ("spend", "revenue")
_SUM_AGGREGATES = {
    **{name: total(name) for name in _COUNTS},
    **{name: sum_money(name) for name in _MONEY},
}
_RATES = {
    "ctr": KPIS["ctr"],
    "cpm": KPIS["cpm"],
    "cvr": KPIS["cvr_click_to_order"],
    "click_value": ratio("revenue", "link_clicks"),
}


def forecast_launches(
    ad_days: DataFrame,
    ads_with_copy: DataFrame,
    prior_days: int = PRIOR_DAYS,
    threshold: ExposureThreshold = EXPOSURE_THRESHOLD,
) -> DataFrame:
    """Return `expected_ctr` and `expected_roas` for each dated ad, alongside its actual `roas` and `reliable` flag.

    The prior covers the `prior_days` before launch. It uses the ad's offering if that meets the exposure threshold and
    has at least one click, then falls back to all offerings, then to null. A text whose full history fails the same
    check gets the prior's CTR.
    """
    if prior_days < 1:
        raise ValueError("the prior needs at least one day")
    join_keys = aliased_columns(
        offering="struct(offering_type)",
        text=f"if(has_copy, {digest(strip('copy_body'))}, NULL)",
        day="bigint(unix_date(first_date))",
    )
    dated_ads = ads_with_copy.filter("first_date IS NOT NULL")
    launches = materialize(
        dated_ads.select("ad_id", "first_date", "roas", "reliable", *join_keys)
    )
    history = materialize(_daily_history(ad_days, launches))

    def compute_rates(
        by: Sequence[str], lookback_days: int | str, name: str
    ) -> DataFrame:
        return _trailing_rates(history, by, lookback_days, threshold).withColumnRenamed(
            "rates", name
        )

    priors = compute_rates(["offering"], prior_days, "own").join(
        compute_rates([], prior_days, "overall"), "day"
    )
    with_priors = salted_join(launches, priors, ["offering", "day"], spread_by="ad_id")
    copy_rates = compute_rates(["text"], "UNBOUNDED", "past").filter("past IS NOT NULL")
    with_copy_rates = salted_join(
        with_priors, copy_rates, ["text", "day"], spread_by="ad_id", keys_like=launches
    )

    expected_ctr = "coalesce(past.ctr, prior.ctr)"
    forecast_cols = aliased_columns(
        prior_level=case_when(
            [("own IS NOT NULL", "offering"), ("overall IS NOT NULL", "all")],
            otherwise="'none'",
        ),
        prior_cpm="prior.cpm",
        prior_cvr="prior.cvr",
        prior_click_value="prior.click_value",
        known_copy="past IS NOT NULL",
        expected_ctr=expected_ctr,
        expected_roas=ratio(f"1000 * {expected_ctr} * prior.click_value", "prior.cpm"),
    )
    with_resolved_prior = with_copy_rates.withColumns(
        columns(prior="coalesce(own, overall)")
    )
    return with_resolved_prior.select(
        "ad_id",
        "first_date",
        "offering.offering_type",
        *forecast_cols,
        "roas",
        "reliable",
    )


def _daily_history(ad_days: DataFrame, launches: DataFrame) -> DataFrame:
    """Aggregate totals by offering, text and day. Every launch day gets a row, even if it had no ad delivery."""
    dated_rows = ad_days.filter("date IS NOT NULL").withColumnRenamed(
        "link_click", "link_clicks"
    )
    daily_totals = dated_rows.groupBy(
        "ad_id", *aliased_columns(day="bigint(unix_date(date))")
    ).agg(*aliased_columns(**_SUM_AGGREGATES))
    keyed_totals = daily_totals.join(
        launches.select("ad_id", "offering", "text"), "ad_id"
    )
    with_launch_days = keyed_totals.unionByName(
        launches.select("offering", "text", "day"), allowMissingColumns=True
    )
    return with_launch_days.groupBy("offering", "text", "day").agg(
        *aliased_columns(**_SUM_AGGREGATES)
    )


def _trailing_rates(
    history: DataFrame,
    by: Sequence[str],
    lookback_days: int | str,
    threshold: ExposureThreshold,
) -> DataFrame:
    """Compute `rates` per key and day over the preceding `lookback_days`; null if under `threshold` or without clicks."""
    partition_clause = f"PARTITION BY {', '.join(by)}" if by else ""
    window = f"OVER ({partition_clause} ORDER BY day RANGE BETWEEN {lookback_days} PRECEDING AND 1 PRECEDING)"
    sums = {name: f"sum({name}) {window}" for name in _COUNTS} | {
        name: sum_money(name, window) for name in _MONEY
    }
    totals = (
        history.groupBy(*by, "day")
        .agg(*aliased_columns(**_SUM_AGGREGATES))
        .select(*by, "day", *aliased_columns(**sums))
    )
    rates = struct(f"{rate} AS {name}" for name, rate in _RATES.items())
    return totals.select(
        *by,
        "day",
        *aliased_columns(
            rates=f"if({is_reliable(threshold)} AND link_clicks >= 1, {rates}, NULL)"
        ),
    )
