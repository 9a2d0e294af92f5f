"""Queries that backfill a stream from a stored table and return the stream's final output."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from adprism.plans.dataset import AUDIENCE_ORDER_COLUMNS, Dataset
from adprism.sources.files import write_personas
from adprism.sources.logs import AD_MAP, CREATIVES
from adprism.streaming import harvest, panel, totals
from adprism.streaming.runner import backfill
from adprism.workspace import new_run_folder


def stream_ad_map_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the ad exports in download order to build the ad-to-creative map from scratch."""
    landing_dir = new_run_folder(spark)
    run_dir = new_run_folder(spark)
    export_files = Dataset(spark, data_dir).raw(AD_MAP.export_table)
    # Files within a delivery arrive in arbitrary order, so a delivery must not be split across micro-batches.
    backfill(
        export_files,
        "export_id",
        landing_dir,
        [partial(harvest.start_ad_map, spark, landing_dir, run_dir, batch_bytes=0)],
    )
    return AD_MAP.read(spark, run_dir).select(*AD_MAP.fields, "export_id")


def stream_creative_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the creative exports and return each account's harvest progress."""
    dataset = Dataset(spark, data_dir)
    landing_dir = new_run_folder(spark)
    run_dir = dataset.stage(AD_MAP, CREATIVES)
    export_files = dataset.raw(CREATIVES.export_table)
    backfill(
        export_files,
        "export_id",
        landing_dir,
        [partial(harvest.start_creative_backlog, spark, landing_dir, run_dir)],
    )
    return harvest.progress_table(run_dir).read(spark)


def stream_ad_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all daily ad rows and return each ad's lifetime totals, latest name and reliability."""
    landing_dir = new_run_folder(spark)
    run_dir = new_run_folder(spark)
    raw_insights = Dataset(spark, data_dir).raw("ad_insights_raw").drop("json")
    backfill(
        raw_insights,
        "id",
        landing_dir,
        [partial(totals.start_ad_totals, spark, landing_dir, run_dir)],
    )
    return totals.ad_totals_table(run_dir).read(spark)


def stream_buyer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all orders and return each buyer's order count, spend, shares and acquisition quarter."""
    landing_dir = new_run_folder(spark)
    run_dir = new_run_folder(spark)
    raw_orders = (
        Dataset(spark, data_dir)
        .raw("orders_raw")
        .select("deleted_at", *AUDIENCE_ORDER_COLUMNS)
    )
    backfill(
        raw_orders,
        "id",
        landing_dir,
        [partial(totals.start_buyer_totals, spark, landing_dir, run_dir)],
    )
    return totals.buyer_totals_table(run_dir).read(spark)


def stream_panel_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all vote files in arbitrary order and return each pair's tally."""
    dataset = Dataset(spark, data_dir)
    landing_dir = new_run_folder(spark)
    run_dir = new_run_folder(spark)
    personas_path = write_personas(dataset.raw("personas"), run_dir)
    start_tallies = partial(
        panel.start_vote_tallies, spark, landing_dir, personas_path, run_dir
    )
    backfill(
        dataset.raw("panel_vote_files"), "hash(file_name)", landing_dir, [start_tallies]
    )
    return panel.tallies_table(run_dir).read(spark)


def stream_draft_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all drafts and return the top-scoring draft in each group."""
    dataset = Dataset(spark, data_dir)
    landing_dir = new_run_folder(spark)
    run_dir = new_run_folder(spark)
    personas_path = write_personas(dataset.raw("personas"), run_dir)
    start_scoring = partial(
        panel.start_draft_scores, spark, landing_dir, personas_path, run_dir
    )
    backfill(
        dataset.raw("copy_drafts"),
        "draft_id",
        landing_dir,
        [start_scoring, partial(panel.start_group_leaders, spark, run_dir)],
    )
    return panel.leaders_table(run_dir).read(spark)
