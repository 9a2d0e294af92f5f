"""Additive lifetime totals per ad, which can be updated incrementally without rescanning the history."""

import datetime

from pyspark.sql import DataFrame

from adprism.functions.aggregates import last_non_null, total
from adprism.functions.kpis import KPIS, is_reliable
from adprism.functions.money import add_money, sum_money
from adprism.functions.sql import columns, case_when, literal, aliased_columns, struct
from adprism.operators.ads import REPORTING_ORDER
from adprism.operators.extraction import HAS_AD_ID, NOT_DELETED, parse_money
from adprism.settings import EXPOSURE_THRESHOLD, ExposureThreshold

_TOTAL_AGGREGATES = {
    "n_rows": total("n_rows"),
    "spend": sum_money("spend"),
    "impressions": total("impressions"),
    "link_clicks": total("link_clicks"),
    "orders": total("orders"),
    "revenue": sum_money("revenue"),
}


def _prepare_insight_rows(raw_insights: DataFrame) -> DataFrame:
    return parse_money(raw_insights.filter(HAS_AD_ID)).withColumns(
        columns(n_rows="1L", link_clicks="link_click")
    )


def running_ad_totals(
    raw_insights: DataFrame, threshold: ExposureThreshold = EXPOSURE_THRESHOLD
) -> DataFrame:
    """Compute the totals, latest name and reliability flag per ad from batch or streaming raw rows in any order."""
    attributes = aliased_columns(
        ad_name=last_non_null("ad_name", REPORTING_ORDER),
        first_date="min(date)",
        last_date="max(date)",
    )
    totals = (
        _prepare_insight_rows(raw_insights.filter(NOT_DELETED))
        .groupBy("ad_id")
        .agg(*attributes, *aliased_columns(**_TOTAL_AGGREGATES))
    )
    return totals.withColumns(
        columns(ctr=KPIS["ctr"], roas=KPIS["roas"], reliable=is_reliable(threshold))
    )


def _active_on_expr(day: datetime.date) -> str:
    return f"(date < {literal(day)} AND ({NOT_DELETED} OR date(deleted_at) >= {literal(day)}))"


def snapshot_as_of(raw_insights: DataFrame, day: datetime.date) -> DataFrame:
    """Return the raw rows that were active at the start of `day`, as a change set with `sign` set to 1."""
    return raw_insights.filter(_active_on_expr(day)).withColumns(columns(sign="1"))


def changes_since(raw_insights: DataFrame, day: datetime.date) -> DataFrame:
    """Return the rows changed since the start of `day`, with `sign` 1 for an insert and -1 for a retraction."""
    sign = f"int({NOT_DELETED}) - int({_active_on_expr(day)} IS TRUE)"
    return raw_insights.withColumns(columns(sign=sign)).filter("sign <> 0")


def merge_changes(
    stored_totals: DataFrame,
    changes: DataFrame,
    threshold: ExposureThreshold = EXPOSURE_THRESHOLD,
) -> DataFrame:
    """Return the new totals of the ads affected by `changes`, each marked 'inserted', 'updated' or 'deleted'."""
    signed_rows = _prepare_insight_rows(changes).select(
        "ad_id",
        *aliased_columns(**{name: f"sign * {name}" for name in _TOTAL_AGGREGATES}),
    )
    deltas = signed_rows.groupBy("ad_id").agg(*aliased_columns(**_TOTAL_AGGREGATES))
    previous_totals = stored_totals.filter("n_rows > 0").select(
        "ad_id", *aliased_columns(before=struct(_TOTAL_AGGREGATES))
    )

    is_deleted = "n_rows + coalesce(before.n_rows, 0) = 0"
    new_totals = {
        name: f"{name} + coalesce(before.{name}, 0)" for name in _TOTAL_AGGREGATES
    }
    new_totals.update(
        {
            name: add_money(name, f"coalesce(before.{name}, 0)")
            for name in ("spend", "revenue")
        }
    )
    merged = deltas.join(previous_totals, "ad_id", "left").select(
        "ad_id",
        *aliased_columns(
            change=case_when(
                [(is_deleted, "deleted"), ("before IS NULL", "inserted")],
                otherwise="'updated'",
            )
        ),
        *aliased_columns(
            **{
                name: f"if({is_deleted}, 0, {value})"
                for name, value in new_totals.items()
            }
        ),
    )
    return merged.withColumns(columns(ctr=KPIS["ctr"], reliable=is_reliable(threshold)))
