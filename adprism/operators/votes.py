"""Parse and deduplicate panel votes on blind pairs, and aggregate them into predictions."""

from pyspark.sql import DataFrame

from adprism.functions.aggregates import weighted_mean
from adprism.functions.money import sum_money
from adprism.functions.numbers import to_number
from adprism.functions.payloads import (
    is_object,
    parse_object,
    escape_object_like_strings,
)
from adprism.functions.sql import columns, aliased_columns, struct
from adprism.operators.keys import salted_join
from adprism.operators.records import get_valid_records, explode_records
from adprism.sources.schemas import to_ddl

PANEL_METHODS = ("panel_majority", "panel_users", "panel_rev", "panel_conf")

LATEST_VOTE_RECORD_SCHEMA = {
    "pair_id": "string",
    "file_name": "string",
    "position": "int",
    "votes": "array<struct<persona_id: string, vote: string>>",
}

_VOTE_RECORD_SCHEMA = {"pair_id": "string", "votes": "map<string,string>"}
_RECORD_ORDER_KEY = "struct(file_name, position)"
_IS_VOTE_FOR_A = "choice <=> 'A'"


def winning_side_expr(a_wins: str) -> str:
    """Return a SQL expression that is 'A' when the condition holds and 'B' otherwise, including ties and nulls."""
    return f"if({a_wins}, 'A', 'B')"


def parse_vote_records(files: DataFrame) -> DataFrame:
    """Parse vote files into records, in the format described by `explode_records`.

    A record's `votes` array holds each `persona_id` with its raw `vote` text, which is null unless it is a JSON object.
    """
    records = explode_records(
        files, "content", _VOTE_RECORD_SCHEMA, has_id="record.pair_id IS NOT NULL"
    )
    escaped_votes = f"map_values({parse_object(escape_object_like_strings('record_text'), to_ddl(_VOTE_RECORD_SCHEMA))}.votes)"
    vote = f"struct(entry.key AS persona_id, if({is_object('told')}, entry.value, NULL) AS vote)"
    votes = (
        f"zip_with(map_entries(record.votes), {escaped_votes}, (entry, told) -> {vote})"
    )
    return records.withColumns(
        columns(record=f"struct(record.pair_id, {votes} AS votes)")
    ).drop("record_text")


def get_latest_records_with_count(records: DataFrame) -> DataFrame:
    """Return each pair's record count and latest record (by file name, then position), which fully replaces earlier ones."""
    return (
        get_valid_records(records)
        .groupBy(*aliased_columns(pair_id="record.pair_id"))
        .agg(
            *aliased_columns(
                file_name="max(file_name)",
                position=f"max({_RECORD_ORDER_KEY}).position",
                n_records="count(*)",
                votes=f"max_by(record.votes, {_RECORD_ORDER_KEY})",
            )
        )
    )


def get_latest_records(records: DataFrame) -> DataFrame:
    """Return each pair's latest record without the record count, so that reprocessing a file is idempotent."""
    return get_latest_records_with_count(records).select(*LATEST_VOTE_RECORD_SCHEMA)


def filter_newer_records(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Keep the incoming `get_latest_records` rows that are newer than the stored record or belong to a new pair."""
    stored_order_keys = stored.select(
        "pair_id", *aliased_columns(earlier=_RECORD_ORDER_KEY)
    )
    return (
        incoming.join(stored_order_keys, "pair_id", "left")
        .filter(f"({_RECORD_ORDER_KEY} <= earlier) IS NOT TRUE")
        .drop("earlier")
    )


def _explode_votes_by_persona(latest_records: DataFrame) -> DataFrame:
    """Explode votes, keeping the last entry per persona. A record without votes yields one row with a null persona."""
    entries = latest_records.selectExpr(
        "*", "posexplode_outer(votes) AS (entry, voter)"
    ).select("*", "voter.*")
    is_last = (
        "entry = size(votes) - array_position(reverse(votes.persona_id), persona_id)"
    )
    parsed = entries.filter(f"entry IS NULL OR {is_last}").withColumns(
        columns(vote=parse_object("vote", "choice string, conf string"))
    )
    vote_columns = aliased_columns(choice="vote.choice", conf=to_number("vote.conf"))
    return parsed.select(
        "pair_id",
        "persona_id",
        *vote_columns,
        *latest_records.drop("pair_id", "votes").columns,
    )


def get_current_votes(records: DataFrame) -> DataFrame:
    """Return one row per pair and persona from the latest records, including unknown personas."""
    return extract_votes(get_latest_records(records))


def extract_votes(latest_records: DataFrame) -> DataFrame:
    """Flatten the output of `get_latest_records` into one row per pair and persona."""
    return (
        _explode_votes_by_persona(latest_records)
        .filter("persona_id IS NOT NULL")
        .drop("position")
    )


def _join_personas(votes: DataFrame, personas: DataFrame, how: str) -> DataFrame:
    persona_weights = personas.select(
        *aliased_columns(persona_id="id", known="true"),
        "weight_users",
        "weight_revenue",
    )
    return salted_join(
        votes,
        persona_weights,
        ["persona_id"],
        spread_by="pair_id",
        how=how,
        table_rows=personas.count(),
    )


def get_unknown_persona_votes(votes: DataFrame, personas: DataFrame) -> DataFrame:
    """Return the votes from personas that are not on the panel."""
    return _join_personas(votes, personas, "left_anti")


def compute_panel_predictions(votes: DataFrame, personas: DataFrame) -> DataFrame:
    """Aggregate known personas' votes into four predictions per pair. Any choice other than exactly 'A' counts as B.

    Weights are summed as exact decimals, so the result of a tie never depends on summation order.
    """
    share_users = weighted_mean(f"int({_IS_VOTE_FOR_A})", "weight_users")
    share_rev = weighted_mean(f"int({_IS_VOTE_FOR_A})", "weight_revenue")
    net_confidence = sum_money(f"if({_IS_VOTE_FOR_A}, conf, -conf)")
    return (
        _join_personas(votes, personas, "inner")
        .groupBy("pair_id")
        .agg(
            *aliased_columns(
                n_votes="count(*)",
                share_users=share_users,
                share_rev=share_rev,
                conf_sum=net_confidence,
                panel_majority=winning_side_expr(
                    f"2 * count_if({_IS_VOTE_FOR_A}) > count(*)"
                ),
                panel_users=winning_side_expr(f"{share_users} > 0.5"),
                panel_rev=winning_side_expr(f"{share_rev} > 0.5"),
                panel_conf=winning_side_expr(f"{net_confidence} > 0"),
            )
        )
    )


def tally_votes(latest_records: DataFrame, personas: DataFrame) -> DataFrame:
    """Count known personas' votes per `get_latest_records_with_count` row. The majority is null if there are none."""
    votes = _join_personas(_explode_votes_by_persona(latest_records), personas, "left")
    tallies = votes.groupBy("pair_id", "file_name", "n_records").agg(
        *aliased_columns(
            votes_a=f"count_if(known AND {_IS_VOTE_FOR_A})",
            votes_b=f"count_if(known AND NOT {_IS_VOTE_FOR_A})",
        )
    )
    return tallies.withColumns(
        columns(
            panel_majority=f"if(votes_a + votes_b > 0, {winning_side_expr('votes_a > votes_b')}, NULL)"
        )
    )


def merge_tallies(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return updated tallies for the pairs in `incoming`. The greater file name takes precedence, regardless of arrival order."""
    tally_columns = ["file_name", "votes_a", "votes_b", "panel_majority"]
    previous_tallies = stored.select(
        "pair_id",
        *aliased_columns(earlier=struct(tally_columns), earlier_records="n_records"),
    )
    merged = incoming.join(previous_tallies, "pair_id", "left").select(
        "pair_id",
        *aliased_columns(
            n_records="n_records + coalesce(earlier_records, 0)",
            winner=f"greatest({struct(tally_columns)}, earlier)",
        ),
    )
    return merged.select("pair_id", "n_records", "winner.*")
