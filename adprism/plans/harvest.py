"""Queries that ingest creative exports and plan the remaining harvest."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from adprism.concurrency import run_concurrently
from adprism.functions.sql import literal, aliased_columns
from adprism.jobs import harvest as jobs
from adprism.operators.harvest import parse_export_records, ingest_stats
from adprism.plans.dataset import Dataset
from adprism.sources.logs import AD_MAP, CREATIVES, HarvestLog


def append_ad_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the downloaded ad exports and return the updated ad-to-creative map."""
    dataset = Dataset(spark, data_dir)
    return jobs.append_ad_map(dataset.raw(AD_MAP.export_table), dataset.stage(AD_MAP))


def append_creatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the downloaded creative exports and return the updated creative log."""
    dataset = Dataset(spark, data_dir)
    return jobs.append_creatives(
        dataset.raw(CREATIVES.export_table), dataset.stage(CREATIVES)
    )


def pending_creative_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's mapped but unfetched creatives, in batches of 100."""
    return jobs.pending_creative_batches(
        spark, Dataset(spark, data_dir).stage(AD_MAP, CREATIVES)
    )


def export_ingest_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each export file's input, rejected and new record counts, cumulative log size and date range."""
    dataset = Dataset(spark, data_dir)

    def compute_log_stats(log_name: str, log: HarvestLog) -> DataFrame:
        stats = ingest_stats(
            parse_export_records(dataset.raw(log.export_table), log),
            dataset.raw(log.name),
            log,
        )
        return stats.select(*aliased_columns(log_name=literal(log_name)), "*")

    ad_map_stats, creative_stats = run_concurrently(
        spark,
        partial(compute_log_stats, "ad_map", AD_MAP),
        partial(compute_log_stats, "creatives", CREATIVES),
    )
    return ad_map_stats.unionByName(creative_stats)


def plan_creative_harvest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all downloaded exports and return each account's batches of creative IDs left to fetch."""
    return jobs.plan_creative_harvest(
        spark, data_dir, Dataset(spark, data_dir).stage(AD_MAP, CREATIVES)
    )
