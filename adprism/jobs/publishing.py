"""Jobs that publish the ad and copy tables as numbered versions and diff the ranker's input between versions."""

import datetime
import logging
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from adprism.functions.aggregates import MetricRows
from adprism.operators import summaries
from adprism.operators.ads import ads_master
from adprism.operators.copies import attach_copy, rollup_copies
from adprism.operators.copy_changes import diff_copies
from adprism.operators.extraction import snapshot_by_event_time, extract_ad_days
from adprism.sources.folders import compute_files_fingerprint
from adprism.sources.metered import ObservedFrame
from adprism.sources.publications import (
    new_staging_folder,
    open_publication,
    iter_publications,
    publish,
)
from adprism.sources.schemas import COPIES_SCHEMA
from adprism.sources.tables import read_raw, read_staged, stage_table, table_path

logger = logging.getLogger(__name__)

_INPUT_TABLES = ("ad_insights_raw", "ad_creative_map", "creatives")


def publish_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    as_of: datetime.date | None = None,
) -> dict[str, object]:
    """Build `ads_master`, `ads_with_copy` and `copies` from the raw tables and publish them atomically.

    With `as_of`, only earlier days are included, along with their rows that have since been deleted. Readers see the
    previous version until all three tables are complete. The same input files and `as_of` are never published twice.
    Returns the version's metadata, including the metrics observed while its tables were written.
    """
    fingerprint = " ".join(
        [
            f"as of {as_of}",
            *(
                compute_files_fingerprint(spark, table_path(data_dir, name))
                for name in _INPUT_TABLES
            ),
        ]
    )
    for publication in iter_publications(spark, output_dir):
        if publication.source == fingerprint:
            logger.info(
                "these inputs are already published as version %d", publication.number
            )
            return asdict(publication)

    staging_dir = new_staging_folder(output_dir)
    metrics = {}

    def stage_with_metrics(
        name: str, df: DataFrame, metric_exprs: MetricRows
    ) -> DataFrame:
        observed = ObservedFrame(df, metric_exprs)
        staged_df = stage_table(observed.frame, staging_dir, name)
        metrics[name] = observed.figures()[0]
        return staged_df

    insights_df, ad_map_df, creatives_df = (
        read_raw(spark, data_dir, name) for name in _INPUT_TABLES
    )
    ad_days_df = extract_ad_days(
        insights_df
        if as_of is None
        else snapshot_by_event_time(insights_df, "date", as_of)
    )
    ads_df = stage_with_metrics(
        "ads_master", ads_master(ad_days_df), summaries.AD_SUMMARY_AGGS
    )
    ads_with_copy_df = stage_with_metrics(
        "ads_with_copy",
        attach_copy(ads_df, ad_map_df, creatives_df),
        summaries.AD_SUMMARY_AGGS,
    )
    stage_with_metrics(
        "copies", rollup_copies(ads_with_copy_df), summaries.COPY_SUMMARY_AGGS
    )
    return asdict(publish(spark, output_dir, staging_dir, fingerprint, metrics))


def history_version(
    spark: SparkSession, published_dir: str, number: int | None = None
) -> dict[str, object]:
    """Return the metadata of a published version, by default the current one. Its `folder` can be used as job input."""
    return asdict(open_publication(spark, published_dir, number))


def compare_history_versions(
    spark: SparkSession,
    published_dir: str,
    old: int | None = None,
    new: int | None = None,
) -> DataFrame:
    """Diff the `copies` table between two published versions, by default the current and previous ones."""
    new_version = open_publication(spark, published_dir, new)
    old_version = open_publication(
        spark, published_dir, new_version.number - 1 if old is None else old
    )
    return diff_copies(
        *(
            read_staged(spark, version.folder, "copies", COPIES_SCHEMA)
            for version in (old_version, new_version)
        )
    )
