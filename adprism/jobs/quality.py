"""Data quality jobs that repair the staged ad history and reconcile it against the shop's orders."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from adprism.concurrency import run_concurrently
from adprism.functions.aggregates import total
from adprism.functions.money import sum_money
from adprism.functions.sql import literal, aliased_columns
from adprism.operators import repair
from adprism.operators.extraction import HAS_AD_ID
from adprism.operators.orders import tag_orders
from adprism.operators.reconciliation import reconcile
from adprism.sources.logs import AD_MAP
from adprism.sources.metered import ObservedFrame
from adprism.sources.schemas import AD_DAILY_SCHEMA, ORDERS_SCHEMA
from adprism.sources.tables import read_staged, stage_table, write_report

REPAIRED_TABLE = "ad_daily_repaired"

_TOTAL_AGGREGATES = {
    "spend": sum_money("spend"),
    "orders": total("orders"),
    "revenue": sum_money("revenue"),
}


def repair_ad_days(
    spark: SparkSession, input_dir: str, output_dir: str, days_table: str = "ad_daily"
) -> DataFrame:
    """Deduplicate ad days, normalize type spellings and fill in missing accounts from the ad map.

    Writes `ad_daily_repaired`, a valid input for `build_ads_master`. Dropped rows are written to `rejected/`, where
    each duplicate has the id of the retained row. The `ad_day_repair` report contains the totals before and after.
    """
    result = repair.repair_ad_days(
        read_staged(spark, input_dir, days_table, AD_DAILY_SCHEMA),
        AD_MAP.read(spark, input_dir),
    )
    repaired, duplicates, missing_ad_id = (
        ObservedFrame(
            df, [{"rows_of": literal(label), "n_rows": "count(*)", **_TOTAL_AGGREGATES}]
        )
        for df, label in zip(result, ("after", "repeats", "without an ad"), strict=True)
    )
    staged_df, *_ = run_concurrently(
        spark,
        partial(stage_table, repaired.frame, output_dir, REPAIRED_TABLE),
        partial(
            stage_table, duplicates.frame, f"{output_dir}/rejected", "repeated_ad_days"
        ),
        partial(
            stage_table,
            missing_ad_id.frame,
            f"{output_dir}/rejected",
            "ad_days_without_ad",
        ),
    )
    output_totals_df = reduce(
        DataFrame.union,
        (observed.report() for observed in (missing_ad_id, duplicates, repaired)),
    )
    input_totals_df = output_totals_df.agg(
        *aliased_columns(rows_of="'before'", n_rows="sum(n_rows)", **_TOTAL_AGGREGATES)
    )
    write_report(
        input_totals_df.union(output_totals_df).coalesce(1), output_dir, "ad_day_repair"
    )
    return staged_df


def reconcile_ad_orders(
    spark: SparkSession, input_dir: str, output_dir: str
) -> DataFrame:
    """Reconcile ad-tracked orders and revenue against the shop's attributed orders, by ad name and month.

    Reads `ad_daily`, `ads_master` and `orders_attributed`, and writes `ad_order_reconciliation`. Rows missing an ad id
    or name are written to `rejected/` and counted in the `unreconciled_rows` report.
    """
    read_table = partial(read_staged, spark, input_dir)
    result = reconcile(
        read_table("ad_daily"),
        read_table("ads_master"),
        tag_orders(read_table("orders_attributed")),
    )

    def reject_metric(side: str, reason: str, condition: str) -> dict[str, str]:
        return {
            "side": literal(side),
            "problem": literal(reason),
            "n_rows": f"count_if({condition})",
        }

    ad_metrics = [
        reject_metric("ads", "no ad", f"({HAS_AD_ID}) IS NOT TRUE"),
        reject_metric("ads", "no name", HAS_AD_ID),
    ]
    rejected_ad_days = ObservedFrame(result.unnamed_ad_days, ad_metrics)
    rejected_orders = ObservedFrame(
        result.unnamed_orders.select(*ORDERS_SCHEMA),
        [reject_metric("shop", "no name", "true")],
    )
    staged_df, *_ = run_concurrently(
        spark,
        partial(stage_table, result.months, output_dir, "ad_order_reconciliation"),
        partial(
            stage_table,
            rejected_ad_days.frame,
            f"{output_dir}/rejected",
            "unnamed_ad_days",
        ),
        partial(
            stage_table,
            rejected_orders.frame,
            f"{output_dir}/rejected",
            "unnamed_orders",
        ),
    )
    write_report(
        rejected_ad_days.report().union(rejected_orders.report()).coalesce(1),
        output_dir,
        "unreconciled_rows",
    )
    return staged_df
