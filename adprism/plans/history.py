"""Queries that build and reconcile the ad, order and copy tables."""

import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from adprism.jobs import forecasting, publishing, quality, sync
from adprism.jobs import history as jobs
from adprism.operators import ad_totals, extraction, summaries
from adprism.operators.copies import attach_copy, rollup_copies
from adprism.plans.dataset import AUDIENCE_ORDER_COLUMNS, Dataset
from adprism.sources.logs import AD_MAP, CREATIVES
from adprism.workspace import materialize, new_run_folder

FIRST_LOAD_DAY = datetime.date(2026, 6, 1)
SNAPSHOT_DAY = datetime.date(2026, 7, 4)

_DAY_METRICS = ("spend", "impressions", "link_click", "orders", "revenue")


def extract_ad_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage and return the non-deleted ad-day rows with their JSON payload flattened."""
    return jobs.extract_ad_daily(spark, data_dir, new_run_folder(spark))


def extract_attributed_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage and return the non-deleted orders with their ad attribution."""
    return jobs.extract_attributed_orders(spark, data_dir, new_run_folder(spark))


def build_ads_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one row per ad, with lifetime totals, KPIs, name attributes, spend tier and reliability."""
    dataset = Dataset(spark, data_dir)
    run_dir = dataset.stage(ad_daily=dataset.ad_daily)
    return jobs.build_ads_master(spark, run_dir, run_dir)


def build_ads_with_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each ad with its creative's text, where that has been harvested."""
    dataset = Dataset(spark, data_dir)
    run_dir = dataset.stage(AD_MAP, CREATIVES, ads_master=dataset.ads_master)
    return jobs.build_ads_with_copy(spark, run_dir, run_dir)


def build_copy_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ad performance by copy, keeping only copies with enough delivery to evaluate."""
    return Dataset(spark, data_dir).copies


def rebuild_copy_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full history pipeline, ingesting pending export files, and return the copy table."""
    return jobs.rebuild_copy_history(spark, data_dir, new_run_folder(spark))


def refresh_ad_totals(
    spark: SparkSession, data_dir: str, first_load_day: datetime.date = FIRST_LOAD_DAY
) -> DataFrame:
    """Load ad totals as of `first_load_day`, then incrementally merge in the later changes."""
    raw_insights = Dataset(spark, data_dir).raw("ad_insights_raw")
    run_dir = new_run_folder(spark)
    jobs.refresh_ad_totals(
        ad_totals.snapshot_as_of(raw_insights, first_load_day), run_dir, load_number=0
    )
    return jobs.refresh_ad_totals(
        ad_totals.changes_since(raw_insights, first_load_day), run_dir, load_number=1
    )


def history_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the row counts, date ranges and totals of each pipeline stage for reconciliation."""
    dataset = Dataset(spark, data_dir)
    summary_columns = [
        "first_date",
        "last_date",
        "spend",
        "impressions",
        "link_clicks",
        "orders",
        "revenue",
        "reliable",
    ]
    ads = materialize(
        dataset.ads_master.select(
            "ad_id", "offering_type", "language", "format", *summary_columns
        )
    )
    copies = rollup_copies(
        attach_copy(ads, dataset.raw("ad_creative_map"), dataset.raw("creatives"))
    )
    ad_day_aggs = [
        aggs | {"n_ads": summaries.DISTINCT_AD_COUNT_EXPR}
        for aggs in summaries.AD_DAY_SUMMARY_AGGS
    ]
    stage_summaries = [
        summaries.summarize(dataset.ad_daily, ad_day_aggs),
        summaries.summarize(dataset.orders_attributed, summaries.ORDER_SUMMARY_AGGS),
        summaries.summarize(ads, summaries.AD_SUMMARY_AGGS),
        summaries.summarize(copies, summaries.COPY_SUMMARY_AGGS),
    ]
    return reduce(DataFrame.unionByName, stage_summaries)


def insight_quality_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw ad rows per month that are deleted, invalid, duplicated or missing an account."""
    return extraction.insight_quality_by_month(
        Dataset(spark, data_dir).raw("ad_insights_raw")
    )


def repair_ad_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate ad days to one row per delivery, normalize type spellings and fill in missing accounts."""
    dataset = Dataset(spark, data_dir)
    run_dir = dataset.stage(AD_MAP, ad_daily=dataset.ad_daily)
    dimension_columns = ("id", "ad_id", "date", "offering_id", "type", "account_id")
    return quality.repair_ad_days(spark, run_dir, run_dir).select(
        *dimension_columns, *_DAY_METRICS, "merged_rows", "account_filled"
    )


def reconcile_ad_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare ad-tracked with shop-attributed orders and revenue, by ad name and month."""
    dataset = Dataset(spark, data_dir)
    run_dir = dataset.stage(
        ad_daily=dataset.ad_daily.select(
            "id", "ad_id", "date", *_DAY_METRICS, "purchases_meta"
        ),
        ads_master=dataset.ads_master.select("ad_id", "ad_name"),
        orders_attributed=dataset.orders_attributed.select(*AUDIENCE_ORDER_COLUMNS),
    )
    return quality.reconcile_ad_orders(spark, run_dir, run_dir)


def publish_history_versions(
    spark: SparkSession, data_dir: str, first_day: datetime.date = SNAPSHOT_DAY
) -> DataFrame:
    """Publish the history as of `first_day` and as of now, and return the differences for each copy."""
    run_dir = new_run_folder(spark)
    publishing.publish_history(spark, data_dir, run_dir, as_of=first_day)
    publishing.publish_history(spark, data_dir, run_dir)
    return publishing.compare_history_versions(spark, run_dir)


def sync_monthly_facts(
    spark: SparkSession, data_dir: str, first_day: datetime.date = SNAPSHOT_DAY
) -> DataFrame:
    """Sync ad days and orders as of `first_day`, then sync again and report the changes to each month."""
    run_dir = new_run_folder(spark)
    sync.sync_monthly_facts(spark, data_dir, data_dir, run_dir, as_of=first_day)
    return sync.sync_monthly_facts(spark, data_dir, data_dir, run_dir)


def forecast_launch_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each ad's ROAS from its offering's last four weeks and its copy's history, alongside the actual ROAS."""
    dataset = Dataset(spark, data_dir)
    launch_columns = (
        "ad_id",
        "first_date",
        "offering_type",
        "copy_body",
        "has_copy",
        "roas",
        "reliable",
    )
    run_dir = dataset.stage(
        ad_daily=dataset.ad_daily.select("ad_id", "date", *_DAY_METRICS),
        ads_with_copy=dataset.ads_with_copy.select(*launch_columns),
    )
    return forecasting.forecast_launch_returns(spark, run_dir, run_dir).drop("reliable")
