"""Incrementally ingest creatives from the platform's export files and track which are still to be fetched."""

from pyspark.sql import DataFrame

from adprism.functions.payloads import parse_object
from adprism.functions.sql import columns, aliased_columns, struct
from adprism.operators.keys import null_safe_left_join, keep_first
from adprism.operators.ordering import with_row_numbers, running_totals
from adprism.operators.records import get_valid_records, explode_records
from adprism.sources.logs import HarvestLog
from adprism.sources.schemas import columns_of_type
from adprism.workspace import materialize

# File name breaks ties between files with the same download time.
_DOWNLOAD_ORDER = ("export_id", "file_name", "position")


def parse_export_records(files: DataFrame, log: HarvestLog) -> DataFrame:
    """Parse export files into records with the fields of `log`, in the format described by `explode_records`.

    A file contains its array either inline or encoded as a JSON string. Reading the field as a string
    yields the array's JSON text in both cases.
    """
    array_json = (
        parse_object("content", f"{log.array_key} string") + f".{log.array_key}"
    )
    records = explode_records(
        files,
        array_json,
        columns_of_type("string", *log.record_keys),
        has_id="record.id <> ''",
    )
    return records.select(
        "export_id",
        "file_name",
        "position",
        "problem",
        "rejected_text",
        *aliased_columns(**log.field_values),
    )


def deduplicate_log(log_lines: DataFrame, log: HarvestLog) -> DataFrame:
    """Deduplicate the log by id, keeping the earliest line."""
    return keep_first(log_lines, log.key, order="seq")


def find_new_records(
    records: DataFrame, log_lines: DataFrame, log: HarvestLog
) -> DataFrame:
    """Return the first valid record, by file and then position, for each id not already in the log."""
    deduplicated = keep_first(
        get_valid_records(records), log.key, order=struct(_DOWNLOAD_ORDER)
    )
    return deduplicated.join(log_lines.select(log.key).distinct(), log.key, "left_anti")


def build_new_log_lines(
    records: DataFrame, existing: DataFrame, last_seq: int, log: HarvestLog
) -> DataFrame:
    """Build the log lines to append for ids not in `existing`, with sequence numbers starting after `last_seq`."""
    numbered = with_row_numbers(
        find_new_records(records, existing, log),
        by=[],
        order=_DOWNLOAD_ORDER,
        name="arrival",
    )
    return numbered.withColumns(columns(seq=f"{last_seq} + arrival")).select(
        *log.schema
    )


def ingest_stats(
    records: DataFrame, log_lines: DataFrame, log: HarvestLog
) -> DataFrame:
    """Report each file's effect on the log if ingested in download order, and its date range for pagination."""
    created_expr = "created_time" if "created_time" in log.fields else "date(NULL)"
    distinct_records = materialize(
        records.select(
            *_DOWNLOAD_ORDER, "problem", log.key, *aliased_columns(created=created_expr)
        ).distinct()
    )
    per_file = distinct_records.groupBy("export_id").agg(
        *aliased_columns(
            readable="bool_and(position IS NOT NULL OR problem IS NULL)",
            offered="count(position)",
            rejected="count_if(position IS NOT NULL AND problem IS NOT NULL)",
            min_created="min(created)",
            max_created="max(created)",
        )
    )
    added_counts = (
        find_new_records(distinct_records, log_lines, log)
        .groupBy("export_id")
        .agg(*aliased_columns(added="count(*)"))
    )
    stats = per_file.join(added_counts, "export_id", "left").fillna(0, ["added"])
    existing_count = log_lines.select(log.key).distinct().count()
    return running_totals(
        stats, by=[], order=["export_id"], weights={"added_so_far": "added"}
    ).select(
        *("export_id", "readable", "offered", "rejected", "added"),
        *aliased_columns(total_held=f"{existing_count} + added_so_far"),
        *("min_created", "max_created"),
    )


def mapped_creatives(ad_map: DataFrame) -> DataFrame:
    """Return each account's distinct creatives with the `seq` at which they were first logged.

    An account's ads without a creative collapse to one row with a null id, so no account is dropped.
    """
    normalized = ad_map.withColumns(columns(creative_id="nullif(creative_id, '')"))
    return normalized.groupBy("account_id", "creative_id").agg(
        *aliased_columns(seq="min(seq)")
    )


def pending_batches(
    ad_map: DataFrame, creatives: DataFrame, batch_size: int = 100
) -> DataFrame:
    """Build each account's queue of mapped but unfetched creatives, split into batches for the platform's API.

    An account with nothing left to fetch gets one placeholder row at position 0 with a null creative id.
    """
    if batch_size < 1:
        raise ValueError("the batch size must be at least 1")
    fetched = creatives.select(
        *aliased_columns(creative_id="id", fetched="true")
    ).distinct()
    is_pending = columns(pending="creative_id IS NOT NULL AND fetched IS NULL")
    mapped = (
        mapped_creatives(ad_map)
        .join(fetched, "creative_id", "left")
        .withColumns(is_pending)
    )
    counters = {
        "queued": "int(pending)",
        "known": "int(creative_id IS NOT NULL)",
        "listed": "1",
    }
    queue = running_totals(mapped, by=["account_id"], order=["seq"], weights=counters)
    return queue.filter("pending OR (queued_overall = 0 AND listed = 1)").select(
        "account_id",
        *aliased_columns(
            queue_position="queued",
            batch_no=f"(queued + {batch_size - 1}) div {batch_size}",
        ),
        *aliased_columns(
            creative_id="if(pending, creative_id, NULL)",
            remaining="queued_overall",
            mapped="known_overall",
        ),
    )


def collect_batch_ids(queue: DataFrame) -> DataFrame:
    """Aggregate the output of `pending_batches` to one row per batch, with `creative_ids` in queue order."""
    ordered_ids = "array_compact(sort_array(collect_list(struct(queue_position, creative_id))).creative_id)"
    batches = queue.groupBy("account_id", "batch_no")
    return batches.agg(
        *aliased_columns(
            creative_ids=ordered_ids, remaining="max(remaining)", mapped="max(mapped)"
        )
    )


def harvest_progress(mapped: DataFrame, creative_lines: DataFrame) -> DataFrame:
    """Count each account's `mapped_creatives` that were imported initially, fetched via exports, or are remaining."""
    existing = creative_lines.groupBy(*aliased_columns(creative_id="id")).agg(
        *aliased_columns(imported="bool_or(export_id IS NULL)")
    )
    progress = (
        mapped.join(existing, "creative_id", "left")
        .groupBy("account_id")
        .agg(
            *aliased_columns(
                mapped="count(creative_id)",
                held_before="count_if(imported)",
                fetched="count_if(NOT imported)",
                remaining="count(creative_id) - count(imported)",
            )
        )
    )
    return progress.withColumns(columns(done="remaining = 0"))


def update_harvest_progress(progress: DataFrame, newly_fetched: DataFrame) -> DataFrame:
    """Incrementally update `harvest_progress` with the rows of `mapped_creatives` newly fetched via exports."""
    fetched_counts = newly_fetched.groupBy("account_id").agg(
        *aliased_columns(gain="count(*)")
    )
    updates = columns(
        fetched="fetched + gain", remaining="remaining - gain", done="remaining = gain"
    )
    return (
        null_safe_left_join(progress, fetched_counts, ["account_id"])
        .fillna(0, ["gain"])
        .withColumns(updates)
        .drop("gain")
    )
