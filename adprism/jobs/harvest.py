"""Ingest downloaded export files into the harvest logs and list pending downloads."""

import json
import logging
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from adprism.concurrency import run_concurrently
from adprism.functions.aggregates import total
from adprism.functions.sql import aliased_columns
from adprism.operators import harvest
from adprism.operators.keys import semi_join_batch
from adprism.operators.records import get_rejected_records
from adprism.sources.downloads import read_downloads
from adprism.sources.files import read_export_files
from adprism.sources.folders import exists, write_text
from adprism.sources.logs import AD_MAP, CREATIVES, HarvestLog
from adprism.sources.tables import (
    read_raw,
    stage_table,
    table_path,
    write_figures,
    write_json_lines,
    write_report,
)
from adprism.workspace import materialize

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class AppendCounts:
    """Counts of input records, appended records, and distinct ids in the log after the append."""

    offered: int
    new: int
    total: int


def append_exports(
    files: DataFrame, log: HarvestLog, log_dir: str
) -> tuple[DataFrame, int]:
    """Append the first record for each id not already in the log, and quarantine invalid records.

    Returns the new log lines and the input record count. Records are deduplicated against the log itself, so
    replaying a file or rerunning after an interruption is idempotent.
    """
    spark = files.sparkSession
    parse_records = partial(materialize, harvest.parse_export_records(files, log))
    records, existing_ids = run_concurrently(
        spark, parse_records, partial(log.read_ids, spark, log_dir)
    )

    def append_new_lines() -> DataFrame:
        last_seq = _get_max_id(existing_ids, "seq")
        lines = materialize(
            harvest.build_new_log_lines(
                records, semi_join_batch(existing_ids, records, log.key), last_seq, log
            )
        )
        if not lines.isEmpty():
            log.append(lines, log.path(spark, log_dir), last_seq + 1)
        return lines

    new_lines, input_count = run_concurrently(
        spark,
        append_new_lines,
        partial(_quarantine_rejects, records, f"{log_dir}/rejected/{log.name}"),
    )
    return new_lines, input_count


def _get_max_id(ids: DataFrame, column: str) -> int:
    return ids.selectExpr(f"greatest(max({column}), 0)").first()[0]


def _quarantine_rejects(records: DataFrame, folder: str) -> int:
    """Write rejected records under a content hash, so that reruns are idempotent, and return the input record count."""
    reject_key = "if(problem IS NULL, NULL, struct(file_name, position, rejected_text))"
    file_stats = records.groupBy("export_id", "file_name").agg(
        *aliased_columns(
            records="max(position) + 1",
            rejects=f"sum(DISTINCT CAST(xxhash64({reject_key}) AS decimal(19, 0)))",
        )
    )
    batch_stats = file_stats.agg(
        *aliased_columns(offered=total("records"), name="hex(xxhash64(sum(rejects)))")
    ).first()
    write_json_lines(get_rejected_records(records).distinct(), folder, batch_stats.name)
    return batch_stats.offered


def append_and_report(files: DataFrame, log: HarvestLog, log_dir: str) -> AppendCounts:
    """Run `append_exports` and write its counts to a report named after the log."""
    spark = files.sparkSession
    new_lines, input_count = append_exports(files, log, log_dir)
    counts = AppendCounts(
        input_count,
        new_lines.count(),
        log.read_ids(spark, log_dir).select(log.key).distinct().count(),
    )
    logger.info("%s: %s", log.name, counts)
    write_figures(spark, log_dir, log.name, **asdict(counts))
    return counts


def _build_appended_log(files: DataFrame, log: HarvestLog, log_dir: str) -> DataFrame:
    append_and_report(files, log, log_dir)
    lines = harvest.deduplicate_log(log.read(files.sparkSession, log_dir), log)
    return lines.select(*log.fields, *aliased_columns(is_new="export_id IS NOT NULL"))


def append_ad_map(files: DataFrame, log_dir: str) -> DataFrame:
    """Append ad export files to the ad-to-creative log and return the mapping, flagging ads sourced from exports."""
    return _build_appended_log(files, AD_MAP, log_dir)


def append_creatives(files: DataFrame, log_dir: str) -> DataFrame:
    """Append creative export files to the creative log and return all creatives, flagging those from exports."""
    return _build_appended_log(files, CREATIVES, log_dir)


def append_ad_files(
    spark: SparkSession, files_path: str, account_id: str, log_dir: str
) -> DataFrame:
    """Append a directory or glob of one account's downloaded ad exports to the ad-to-creative log."""
    last_export_id = _get_max_id(AD_MAP.read_ids(spark, log_dir), "export_id")
    return append_ad_map(
        read_export_files(spark, files_path, last_export_id, account_id), log_dir
    )


def append_creative_files(
    spark: SparkSession, files_path: str, log_dir: str
) -> DataFrame:
    """Append a directory or glob of downloaded creative exports to the creative log."""
    last_export_id = _get_max_id(CREATIVES.read_ids(spark, log_dir), "export_id")
    return append_creatives(
        read_export_files(spark, files_path, last_export_id), log_dir
    )


def pending_creative_batches(
    spark: SparkSession,
    log_dir: str,
    batch_size: int = 100,
    account_id: str | None = None,
) -> DataFrame:
    """List mapped but unfetched creatives in batches, for one or all accounts, so that a harvest can resume."""
    ad_map = AD_MAP.read(spark, log_dir)
    if account_id is not None:
        ad_map = ad_map.filter(ad_map.account_id == account_id)
    return harvest.pending_batches(ad_map, CREATIVES.read(spark, log_dir), batch_size)


def next_creative_batch(
    spark: SparkSession, log_dir: str, account_id: str, batch_size: int = 100
) -> dict[str, object]:
    """Return an account's next batch of creative ids in fetch order, with its remaining and total mapped counts."""
    queue = pending_creative_batches(spark, log_dir, batch_size, account_id)
    batch_rows = queue.filter("batch_no <= 1").orderBy("queue_position").collect()
    return {
        "creative_ids": [row.creative_id for row in batch_rows if row.batch_no == 1],
        "remaining": batch_rows[0].remaining if batch_rows else 0,
        "mapped": batch_rows[0].mapped if batch_rows else 0,
    }


def plan_creative_harvest(
    spark: SparkSession,
    exports_dir: str,
    log_dir: str,
    batch_size: int = 100,
    account_id: str | None = None,
) -> DataFrame:
    """Ingest all downloaded exports into the logs, then list the pending batches of creative ids.

    `exports_dir` contains either the two export tables or raw files in the layout `start_downloads` expects. Batches are
    written to `harvest_plan`, and per-account progress to the report of the same name. If `account_id` is set, only
    that account's batches are listed, and its next batch is written to `next_batch.json` as a JSON array.
    """

    def ingest_exports(log: HarvestLog) -> None:
        if exists(spark, table_path(exports_dir, log.export_table)):
            files = read_raw(spark, exports_dir, log.export_table)
        else:
            files = read_downloads(spark, exports_dir).filter(
                f"kind = '{log.download_kind}'"
            )
        append_and_report(files, log, log_dir)

    run_concurrently(
        spark, partial(ingest_exports, AD_MAP), partial(ingest_exports, CREATIVES)
    )
    queue = pending_creative_batches(spark, log_dir, batch_size, account_id)
    plan = stage_table(harvest.collect_batch_ids(queue), log_dir, "harvest_plan")
    next_batches = plan.filter("batch_no <= 1")
    progress = next_batches.select(
        "account_id", "remaining", "mapped", *aliased_columns(done="remaining = 0")
    )
    write_report(progress, log_dir, "harvest_plan")
    if account_id is not None:
        batch = next_batches.first()
        write_text(
            spark,
            f"{log_dir}/next_batch.json",
            json.dumps(batch.creative_ids if batch else []),
        )
    return plan
