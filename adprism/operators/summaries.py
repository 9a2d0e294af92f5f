"""Row counts, date ranges and totals in a common schema, for reconciling pipeline stages."""

from pyspark.sql import DataFrame

from adprism.functions.aggregates import MetricRows, collect_report_rows, total
from adprism.functions.money import sum_money
from adprism.functions.sql import literal, aliased_columns


def _build_summary_aggs(
    dataset: str,
    ad_count_expr: str,
    first_date_expr: str,
    last_date_expr: str,
    among: str = "true",
) -> dict[str, str]:
    def apply_filter(expr: str) -> str:
        return f"if({among}, {expr}, NULL)"

    return {
        "dataset": literal(dataset),
        "n_rows": f"count_if({among})",
        "n_ads": ad_count_expr,
        "first_date": f"min({apply_filter(first_date_expr)})",
        "last_date": f"max({apply_filter(last_date_expr)})",
        "spend": sum_money(apply_filter("spend")),
        "orders": total(apply_filter("orders")),
        "revenue": sum_money(apply_filter("revenue")),
    }


# None of these aggregates shuffles rows, so they can be collected while a table is written.
AD_DAY_SUMMARY_AGGS = [_build_summary_aggs("ad_daily", "bigint(NULL)", "date", "date")]
ORDER_SUMMARY_AGGS = [
    _build_summary_aggs(
        "orders", "bigint(NULL)", "date(created_date)", "date(created_date)"
    )
    | {
        "spend": "double(NULL)",
        "orders": "count(*)",
        "revenue": sum_money("total_amount"),
    }
]
AD_SUMMARY_AGGS = [
    _build_summary_aggs("ads", "count(*)", "first_date", "last_date"),
    _build_summary_aggs(
        "reliable_ads",
        "count_if(reliable)",
        "first_date",
        "last_date",
        among="reliable",
    ),
]
COPY_SUMMARY_AGGS = [
    _build_summary_aggs("copies", total("n_ads"), "first_seen", "first_seen")
]

DISTINCT_AD_COUNT_EXPR = "count(DISTINCT ad_id)"


def summarize(df: DataFrame, metric_rows: MetricRows) -> DataFrame:
    """Compute all metric rows in a single pass."""
    return df.agg(*aliased_columns(report=collect_report_rows(metric_rows))).selectExpr(
        "inline(report)"
    )
