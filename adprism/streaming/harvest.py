"""Streaming ingestion of export files into the harvest logs.

The log is the only state. Each batch is deduplicated against it, so replaying a batch after a restart,
or redelivering a file even months later, adds no rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from adprism.jobs.harvest import append_exports
from adprism.operators.harvest import (
    harvest_progress,
    mapped_creatives,
    update_harvest_progress,
)
from adprism.operators.keys import semi_join_batch
from adprism.sources.keyed_table import KeyedTable
from adprism.sources.logs import AD_MAP, CREATIVES
from adprism.sources.schemas import RAW_SCHEMAS, columns_of_type
from adprism.streaming.runner import BATCH_BYTES, read_landing_stream, start
from adprism.workspace import materialize, materialize_as_parquet

_PROGRESS_SCHEMA = {
    "account_id": "string",
    **columns_of_type("bigint", "mapped", "held_before", "fetched", "remaining"),
    "done": "boolean",
}


def progress_table(log_dir: str) -> KeyedTable:
    """Return the per-account progress table written by `start_creative_backlog`."""
    return KeyedTable(f"{log_dir}/harvest_progress", "account_id", _PROGRESS_SCHEMA)


def start_ad_map(
    spark: SparkSession,
    landing_dir: str,
    log_dir: str,
    interval: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> StreamingQuery:
    """Stream `ad_entity_exports` into the ad-to-creative log, keeping only the first record for each ad."""

    def process_batch(files: DataFrame, _batch_id: int) -> None:
        append_exports(files, AD_MAP, log_dir)

    export_stream = read_landing_stream(
        spark, landing_dir, RAW_SCHEMAS[AD_MAP.export_table], batch_bytes
    )
    return start(
        spark,
        export_stream.writeStream.foreachBatch(process_batch),
        log_dir,
        AD_MAP.name,
        interval,
    )


def start_creative_backlog(
    spark: SparkSession,
    landing_dir: str,
    log_dir: str,
    interval: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> StreamingQuery:
    """Stream `creative_exports` into the creative log and update each account's progress.

    Progress is initialized from a snapshot of both logs at stream start, then updated incrementally by each batch.
    """
    mapped = materialize_as_parquet(
        mapped_creatives(AD_MAP.read(spark, log_dir)).sortWithinPartitions(
            "creative_id"
        )
    )
    progress = materialize(harvest_progress(mapped, CREATIVES.read(spark, log_dir)))

    def process_batch(files: DataFrame, batch_id: int) -> None:
        nonlocal progress
        new_creatives, _ = append_exports(files, CREATIVES, log_dir)
        fetched = semi_join_batch(
            mapped, new_creatives.withColumnRenamed("id", "creative_id"), "creative_id"
        )
        progress = materialize(update_harvest_progress(progress, fetched))
        progress_table(log_dir).upsert(progress, batch_id)

    export_stream = read_landing_stream(
        spark, landing_dir, RAW_SCHEMAS[CREATIVES.export_table], batch_bytes
    )
    return start(
        spark,
        export_stream.writeStream.foreachBatch(process_batch),
        log_dir,
        CREATIVES.name,
        interval,
    )
