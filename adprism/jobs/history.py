"""Jobs that build the ad and copy tables from raw data and exports. Each overwrites its table and writes a report."""

import json
import logging
from collections.abc import Callable, Sequence
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from adprism.concurrency import run_concurrently
from adprism.functions.aggregates import MetricRows
from adprism.functions.sql import columns
from adprism.jobs.harvest import append_ad_map, append_creatives
from adprism.operators import ad_totals, ads, copies, copy_reports, summaries
from adprism.sources.database import read_database_table, read_source
from adprism.sources.folders import compute_files_fingerprint, read_text, write_text
from adprism.sources.keyed_table import KeyedTable
from adprism.sources.logs import AD_MAP, CREATIVES, HarvestLog
from adprism.sources.metered import ObservedFrame
from adprism.sources.monthly import AD_DAY_FACTS, ORDER_FACTS
from adprism.sources.schemas import AD_DAILY_SCHEMA, REFRESHED_AD_TOTALS_SCHEMA
from adprism.sources.tables import (
    check_raw_schema,
    is_staged,
    read_raw,
    read_staged,
    stage_table,
    staged_path,
    table_path,
    write_report,
)

logger = logging.getLogger(__name__)


def _stage_and_report(
    table: DataFrame, output_dir: str, name: str, figures: MetricRows
) -> DataFrame:
    observed = ObservedFrame(table, figures)
    staged_df = stage_table(observed.frame, output_dir, name)
    write_report(observed.report(), output_dir, name)
    return staged_df


def extract_ad_daily(
    spark: SparkSession, source: str | DataFrame, output_dir: str
) -> DataFrame:
    """Flatten the JSON payload of non-deleted ad-day rows and stage them as `ad_daily`, partitioned by month."""
    ad_days = ObservedFrame(
        AD_DAY_FACTS.extract(read_source(spark, source, "ad_insights_raw")),
        summaries.AD_DAY_SUMMARY_AGGS,
    )
    staged_df = AD_DAY_FACTS.stage(ad_days.frame, output_dir)
    (n_ads,) = staged_df.selectExpr(summaries.DISTINCT_AD_COUNT_EXPR).first()
    write_report(
        ad_days.report().withColumns(columns(n_ads=f"{n_ads}L")), output_dir, "ad_daily"
    )
    return staged_df


def extract_attributed_orders(
    spark: SparkSession, source: str | DataFrame, output_dir: str
) -> DataFrame:
    """Stage non-deleted orders and their ad attribution as `orders_attributed`, partitioned by month."""
    orders = ObservedFrame(
        ORDER_FACTS.extract(read_source(spark, source, "orders_raw")),
        summaries.ORDER_SUMMARY_AGGS,
    )
    staged_df = ORDER_FACTS.stage(orders.frame, output_dir)
    write_report(orders.report(), output_dir, "orders_attributed")
    return staged_df


def extract_from_database(
    spark: SparkSession,
    url: str,
    insights_table: str,
    orders_table: str,
    output_dir: str,
    connections: int = 16,
    options_file: str | None = None,
) -> None:
    """Stage `ad_daily` and `orders_attributed` directly from a JDBC source.

    `options_file` is a local JSON file of extra JDBC options, which keeps credentials off the command line.
    """
    options = {
        "url": url,
        **(json.loads(Path(options_file).read_text("utf-8")) if options_file else {}),
    }
    for extract, table in (
        (extract_ad_daily, insights_table),
        (extract_attributed_orders, orders_table),
    ):
        extract(
            spark,
            read_database_table(spark, {**options, "dbtable": table}, connections),
            output_dir,
        )


def build_ads_master(
    spark: SparkSession, input_dir: str, output_dir: str, days_table: str = "ad_daily"
) -> DataFrame:
    """Aggregate `ad_daily`, or a compatible table such as `ad_daily_repaired`, into `ads_master` (one row per ad)."""
    master_df = ads.ads_master(
        read_staged(spark, input_dir, days_table, AD_DAILY_SCHEMA)
    )
    return _stage_and_report(
        master_df, output_dir, "ads_master", summaries.AD_SUMMARY_AGGS
    )


def build_ads_with_copy(
    spark: SparkSession, input_dir: str, output_dir: str
) -> DataFrame:
    """Build `ads_with_copy` by joining `ads_master` to the copy text from the ad map and creatives logs."""
    master_df = read_staged(spark, input_dir, "ads_master")
    joined_df = copies.attach_copy(
        master_df, AD_MAP.read(spark, input_dir), CREATIVES.read(spark, input_dir)
    )
    return _stage_and_report(
        joined_df, output_dir, "ads_with_copy", copy_reports.COVERAGE_AGGREGATES
    )


def build_copy_table(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Aggregate `ads_with_copy` by text into `copies`, counting the ads whose text came from an export file."""
    flagged_df = copies.with_recovered_flag(
        read_staged(spark, input_dir, "ads_with_copy"),
        AD_MAP.read(spark, input_dir),
        CREATIVES.read(spark, input_dir),
    )
    copies_df = copies.rollup_copies(flagged_df, recovered_ads="count_if(recovered)")
    return _stage_and_report(
        copies_df, output_dir, "copies", summaries.COPY_SUMMARY_AGGS
    )


def rebuild_copy_history(
    spark: SparkSession, data_dir: str, output_dir: str, resume: bool = True
) -> DataFrame:
    """Run the full pipeline from the raw tables and export files to the `copies` table.

    With `resume`, a stage is skipped if a previous run completed it with the same input files. New exports are
    appended to the logs. If a log's initial harvest has changed, a new log is started alongside the old one.
    """
    raw_tables = [
        "ad_insights_raw",
        AD_MAP.name,
        AD_MAP.export_table,
        CREATIVES.name,
        CREATIVES.export_table,
    ]
    run_concurrently(
        spark,
        *(partial(check_raw_schema, spark, data_dir, name) for name in raw_tables),
    )

    def checkpoint_path(stage: str) -> str:
        return f"{output_dir}/stages/{stage}"

    def run_stage(
        stage: str,
        input_paths: Sequence[str],
        job: Callable[[], object],
        has_output: bool = True,
    ) -> None:
        fingerprint = " ".join(
            compute_files_fingerprint(spark, path) for path in input_paths
        )
        if (
            resume
            and has_output
            and read_text(spark, checkpoint_path(stage)) == fingerprint
        ):
            logger.info("%s is up to date", stage)
            return
        write_text(spark, checkpoint_path(stage), "running")
        job()
        write_text(spark, checkpoint_path(stage), fingerprint)

    def build_table(
        table: str,
        job: Callable[..., DataFrame],
        input_dir: str,
        source: str,
        *logs: HarvestLog,
    ) -> None:
        source_path = (
            table_path(input_dir, source)
            if source in raw_tables
            else staged_path(spark, input_dir, source)
        )
        paths = [source_path, *(log.path(spark, input_dir) for log in logs)]
        run_stage(
            table,
            paths,
            partial(job, spark, input_dir, output_dir),
            is_staged(spark, output_dir, table),
        )

    def build_ads() -> None:
        build_table("ad_daily", extract_ad_daily, data_dir, "ad_insights_raw")
        build_table("ads_master", build_ads_master, output_dir, "ad_daily")

    def update_log(
        log: HarvestLog, append: Callable[[DataFrame, str], DataFrame]
    ) -> None:
        harvest_fingerprint = compute_files_fingerprint(
            spark, table_path(data_dir, log.name)
        )
        if (
            imported_fingerprint := read_text(spark, checkpoint_path(log.name))
        ) != harvest_fingerprint:
            if imported_fingerprint is not None:
                log.start_over(spark, output_dir)
            write_text(spark, checkpoint_path(log.name), harvest_fingerprint)
        log.import_once(read_raw(spark, data_dir, log.name), output_dir)
        paths = [
            table_path(data_dir, log.export_table),
            f"{log.path(spark, output_dir)}/imported",
        ]
        run_stage(
            log.export_table,
            paths,
            lambda: append(read_raw(spark, data_dir, log.export_table), output_dir),
        )

    run_concurrently(
        spark,
        build_ads,
        partial(update_log, AD_MAP, append_ad_map),
        partial(update_log, CREATIVES, append_creatives),
    )
    build_table(
        "ads_with_copy",
        build_ads_with_copy,
        output_dir,
        "ads_master",
        AD_MAP,
        CREATIVES,
    )
    build_table("copies", build_copy_table, output_dir, "ads_with_copy")
    return read_staged(spark, output_dir, "copies")


def refresh_ad_totals(load: DataFrame, table_dir: str, load_number: int) -> DataFrame:
    """Merge an incremental load of inserted and deleted raw rows into the lifetime totals, and return all ads.

    Load numbers increase from 0, and a load that was already merged is skipped. The `change` column records
    how this load affected each ad. Ads deleted by this load are returned one last time, with zero totals.
    """
    spark = load.sparkSession
    table = KeyedTable(f"{table_dir}/ad_totals", "ad_id", REFRESHED_AD_TOTALS_SCHEMA)
    if not table.has_batch(spark, load_number):
        table.upsert(
            ad_totals.merge_changes(
                table.read_versions(spark, before=load_number), load
            ),
            load_number,
        )
    merged_df = table.read_versions(spark, before=load_number + 1).filter(
        f"n_rows > 0 OR batch = {load_number}"
    )
    return merged_df.withColumns(
        columns(change=f"if(batch = {load_number}, change, 'unchanged')")
    ).drop("batch")
