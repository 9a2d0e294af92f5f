"""Streaming panel jobs that tally votes, score submitted drafts and track the top draft per group."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from adprism.operators.panel import get_top_draft_per_group, score_drafts
from adprism.operators.records import get_rejected_records
from adprism.operators.votes import (
    get_latest_records_with_count,
    merge_tallies,
    tally_votes,
    parse_vote_records,
)
from adprism.sources.files import read_personas
from adprism.sources.keyed_table import KeyedTable
from adprism.sources.schemas import RAW_SCHEMAS, columns_of_type
from adprism.sources.tables import table_path, write_json_lines
from adprism.streaming.runner import (
    BATCH_BYTES,
    read_landing_stream,
    start,
    build_upsert_writer,
)
from adprism.workspace import materialize

_TALLIES_SCHEMA = {
    **columns_of_type("string", "pair_id", "file_name"),
    **columns_of_type("bigint", "n_records", "votes_a", "votes_b"),
    "panel_majority": "string",
}
_SCORES_SCHEMA = {
    "draft_id": "bigint",
    "group_id": "string",
    "position": "int",
    "combined": "double",
}
_LEADERS_SCHEMA = {
    "group_id": "string",
    **columns_of_type("bigint", "drafts", "best_draft_id"),
    "best_score": "double",
}


def tallies_table(output_dir: str) -> KeyedTable:
    """Return the output table of `start_vote_tallies`."""
    return KeyedTable(f"{output_dir}/pair_tallies", "pair_id", _TALLIES_SCHEMA)


def leaders_table(output_dir: str) -> KeyedTable:
    """Return the output table of `start_group_leaders`."""
    return KeyedTable(f"{output_dir}/group_leaders", "group_id", _LEADERS_SCHEMA)


def start_vote_tallies(
    spark: SparkSession,
    landing_dir: str,
    personas_path: str,
    output_dir: str,
    interval: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> StreamingQuery:
    """Upsert each pair's vote tally as `panel_vote_files` arrive, in any order.

    Each batch is merged with the table state from before that batch, so a replay does not double-count.
    """
    table = tallies_table(output_dir)

    def process_batch(files: DataFrame, batch_id: int) -> None:
        records = materialize(parse_vote_records(files))
        write_json_lines(
            get_rejected_records(records),
            f"{output_dir}/rejected/vote_records",
            f"batch-{batch_id}",
        )
        batch_tallies = materialize(
            tally_votes(
                get_latest_records_with_count(records),
                read_personas(spark, personas_path),
            )
        )
        table.upsert(
            merge_tallies(
                table.read_versions(spark, before=batch_id, among=batch_tallies),
                batch_tallies,
            ),
            batch_id,
        )

    writer = read_landing_stream(
        spark, landing_dir, RAW_SCHEMAS["panel_vote_files"], batch_bytes
    ).writeStream.foreachBatch(process_batch)
    return start(spark, writer, output_dir, "pair_tallies", interval)


def start_draft_scores(
    spark: SparkSession,
    landing_dir: str,
    personas_path: str,
    output_dir: str,
    interval: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> StreamingQuery:
    """Score incoming `copy_drafts` with the panel, appending each draft to `draft_scores` exactly once."""
    drafts = read_landing_stream(
        spark, landing_dir, RAW_SCHEMAS["copy_drafts"], batch_bytes
    )
    scores = score_drafts(drafts, read_personas(spark, personas_path)).select(
        *_SCORES_SCHEMA
    )
    writer = scores.writeStream.format("parquet").option(
        "path", table_path(output_dir, "draft_scores")
    )
    return start(spark, writer, output_dir, "draft_scores", interval)


def start_group_leaders(
    spark: SparkSession,
    output_dir: str,
    interval: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> StreamingQuery:
    """Upsert each group's top-scoring draft as rows are appended to `draft_scores`."""
    scores = read_landing_stream(
        spark, table_path(output_dir, "draft_scores"), _SCORES_SCHEMA, batch_bytes
    )
    writer = build_upsert_writer(
        get_top_draft_per_group(scores), leaders_table(output_dir)
    )
    return start(spark, writer, output_dir, "group_leaders", interval)
