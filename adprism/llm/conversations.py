"""Group turns into formatted conversations and parse them back for round-trip validation, without UDFs."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adprism.functions.sql import aliased_columns
from adprism.llm.chat_layouts import ROLE_ALIASES, normalize_turns
from adprism.llm.chat_template import format_chat, extract_masked_text, parse_chat


def collect_turns(df: DataFrame) -> DataFrame:
    """Group `df` (conv_id, turn, role, text) by `conv_id`, collecting `turns` as an array of (role, text).

    Turns are sorted by turn (nulls last), role and text. Duplicate rows are kept, null ids form one conversation,
    extra columns are ignored and empty input returns no rows. Texts are never truncated, so each conversation
    must fit in a single row.
    """
    sorted_turns = (
        "sort_array(collect_list(struct(turn IS NULL AS unplaced, turn, role, text)))"
    )
    return df.groupBy("conv_id").agg(
        *aliased_columns(
            turns=f"transform({sorted_turns}, one -> struct(one.role, one.text))"
        )
    )


def format_records(
    records: DataFrame, role_aliases: Mapping[str, str] = ROLE_ALIASES
) -> DataFrame:
    """Return (conv_id, text, loss_mask) for each `record`, a variant of at most 128 MB in any supported layout."""
    turns = normalize_turns(F.col("record"), role_aliases=role_aliases)["turns"]
    return records.select("conv_id", format_chat(turns).alias("chat")).select(
        "conv_id", "chat.text", "chat.loss_mask"
    )


def compute_round_trip_digests(formatted: DataFrame) -> DataFrame:
    """Parse `format_records` output and compute counts and digests of the turns and the text the loss mask selects."""
    parsed = formatted.select(
        "conv_id",
        parse_chat("text").alias("turns"),
        extract_masked_text("text", "loss_mask").alias("trained"),
        F.length("text").cast("long").alias("formatted_chars"),
    )
    digests = aliased_columns(
        n_turns="bigint(size(turns))",
        turns_sha256=r"sha2(array_join(transform(turns, t -> concat(t.role, '\n', t.text, '\n')), ''), 256)",
        loss_chars="bigint(length(trained))",
        loss_sha256="sha2(trained, 256)",
    )
    return parsed.select("conv_id", *digests, "formatted_chars")
