"""Streaming ingestion of raw ad, creative and vote downloads.

Each batch is deduplicated against the target stores, so replaying a batch after a restart or redelivering a file is a
no-op. Exports must arrive in download order, because logged records are never updated. Votes may arrive in any order.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from adprism.concurrency import run_concurrently
from adprism.functions.sql import aliased_columns
from adprism.jobs.harvest import append_exports
from adprism.operators.records import get_rejected_records
from adprism.operators.votes import (
    LATEST_VOTE_RECORD_SCHEMA,
    filter_newer_records,
    parse_vote_records,
    extract_votes,
    get_latest_records,
)
from adprism.sources import downloads
from adprism.sources.keyed_table import KeyedTable
from adprism.sources.logs import AD_MAP, CREATIVES, HarvestLog
from adprism.sources.tables import write_json_lines
from adprism.streaming.runner import BATCH_BYTES, checkpoint_path, start
from adprism.workspace import materialize, materialize_as_parquet

_STREAM_NAME = "downloads"


def latest_votes_table(store_dir: str) -> KeyedTable:
    """Return the table of each pair's latest record, written by `start_downloads`. Use `extract_votes` to list votes."""
    return KeyedTable(
        f"{store_dir}/winning_votes", "pair_id", LATEST_VOTE_RECORD_SCHEMA
    )


def start_downloads(
    spark: SparkSession,
    download_dir: str,
    store_dir: str,
    interval: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> StreamingQuery:
    """Stream raw JSON downloads, appending exports to the two logs and upserting each pair's latest vote record.

    Ad exports belong in `ads/account=ID/`, the others in `creatives/` and `votes/`. Input that is unreadable, empty,
    missing an id or in the wrong folder is logged under `rejected/` with its file name.
    """

    def process_batch(batch_df: DataFrame, batch: int) -> None:
        # Compact the many small files into a few large ones so that each is opened only once.
        files = materialize_as_parquet(batch_df)
        handlers = {
            AD_MAP.download_kind: partial(
                append_exports, log=AD_MAP, log_dir=store_dir
            ),
            CREATIVES.download_kind: partial(
                append_exports, log=CREATIVES, log_dir=store_dir
            ),
            downloads.VOTES: partial(
                _upsert_latest_votes, store_dir=store_dir, batch=batch
            ),
            None: partial(_log_unrecognized_files, store_dir=store_dir, batch=batch),
        }
        kinds = [row.kind for row in files.select("kind").distinct().collect()]
        ingest_tasks = (
            partial(handlers[kind], files.filter(files.kind.eqNullSafe(kind)))
            for kind in kinds
        )
        run_concurrently(
            batch_df.sparkSession,
            partial(_log_empty_files, files, store_dir, batch),
            *ingest_tasks,
        )

    writer = downloads.stream_downloads(
        spark, download_dir, batch_bytes
    ).writeStream.foreachBatch(process_batch)
    return start(spark, writer, store_dir, _STREAM_NAME, interval)


def _upsert_latest_votes(files: DataFrame, store_dir: str, batch: int) -> None:
    table = latest_votes_table(store_dir)
    records = materialize(parse_vote_records(files.select("file_name", "content")))
    write_json_lines(
        get_rejected_records(records).distinct(),
        f"{store_dir}/rejected/vote_records",
        f"downloads-{batch}",
    )
    incoming = materialize(get_latest_records(records))
    table.upsert(
        filter_newer_records(
            incoming,
            table.read_versions(files.sparkSession, before=batch, among=incoming),
        ),
        batch,
    )


def _log_unrecognized_files(files: DataFrame, store_dir: str, batch: int) -> None:
    write_json_lines(
        files.select("path"), f"{store_dir}/rejected/stray_files", f"downloads-{batch}"
    )


def _log_empty_files(files: DataFrame, store_dir: str, batch: int) -> None:
    empty_files = downloads.read_empty_downloads(
        files, checkpoint_path(store_dir, _STREAM_NAME), batch
    )
    rejected_files = empty_files.select("kind", "file_name", "path")
    write_json_lines(
        rejected_files, f"{store_dir}/rejected/empty_files", f"downloads-{batch}"
    )


def trace_downloads(spark: SparkSession, store_dir: str) -> DataFrame:
    """Return the source file and record position of every ad, creative and pair ingested from a download."""

    def read_lineage(log: HarvestLog, kind: str, detail_col: str) -> DataFrame:
        records = log.read(spark, store_dir).filter("export_id IS NOT NULL")
        return records.select(
            *aliased_columns(kind=f"'{kind}'", record_id=log.key),
            "file_name",
            "position",
            detail_col,
        )

    latest_records = latest_votes_table(store_dir).read(spark)
    vote_counts = (
        extract_votes(latest_records)
        .groupBy("pair_id")
        .agg(*aliased_columns(voters="count(*)"))
    )
    pairs = latest_records.join(vote_counts, "pair_id", "left").select(
        *aliased_columns(kind="'pair'", record_id="pair_id"),
        "file_name",
        "position",
        *aliased_columns(votes="coalesce(voters, 0)"),
    )
    exports = read_lineage(AD_MAP, "ad", "creative_id").unionByName(
        read_lineage(CREATIVES, "creative", "body"), True
    )
    return exports.unionByName(pairs, allowMissingColumns=True)
