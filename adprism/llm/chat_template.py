"""Format canonical turns as ChatML text with a loss mask, and parse both back, without UDFs.

Every control token starts with `<|`. Turn text is escaped by adding one backslash wherever `<` and `|` are
separated by zero or more backslashes. The escaping is reversible and prevents text from injecting a turn.
"""

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F

from adprism.llm.expressions import bind

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"

_TURN_END_PATTERN = rf"\Q{TURN_END}\E"
_TEXT_CHUNK_PATTERN = r"(?s).{1,2048}+"


def format_chat(
    turns: Column | str, trained_roles: Collection[str] = ("assistant",)
) -> Column:
    """Format an array of (role, text) as a struct of ChatML `text` and its `loss_mask`.

    The mask has one digit per code point: 1 within the texts of `trained_roles`, otherwise 0. Roles are URL-encoded,
    and null roles and texts are treated as empty. An empty array yields empty strings, and a null array yields nulls.
    """

    def to_segment(turn: Column) -> Column:
        role, text = (
            F.make_valid_utf8(F.coalesce(turn[field], F.lit("")))
            for field in ("role", "text")
        )
        return F.struct(
            F.concat(F.lit(TURN_START), F.url_encode(role), F.lit("\n")).alias("head"),
            F.regexp_replace(text, r"<(\\*+\|)", r"<\\$1").alias("body"),
            F.when(role.isin(*trained_roles), "1").otherwise("0").alias("digit"),
        )

    def render_text(segment: Column) -> Column:
        return F.concat(segment["head"], segment["body"], F.lit(TURN_END))

    def render_mask(segment: Column) -> Column:
        head_mask = F.repeat(F.lit("0"), F.length(segment["head"]))
        body_mask = F.repeat(segment["digit"], F.length(segment["body"]))
        return F.concat(head_mask, body_mask, F.lit("0" * len(TURN_END)))

    def concat_segments(segments: Column) -> Column:
        text, mask = (
            F.array_join(F.transform(segments, render), "")
            for render in (render_text, render_mask)
        )
        return F.struct(text.alias("text"), mask.alias("loss_mask"))

    return bind(F.transform(turns, to_segment), concat_segments)


def parse_chat(text: Column | str) -> Column:
    """Parse text produced by `format_chat` back into an array of (role, text)."""

    def parse_turn(head_and_body: Column) -> Column:
        role = F.url_decode(F.substr(head_and_body[0], F.lit(len(TURN_START) + 1)))
        return F.struct(role.alias("role"), _unescape(head_and_body[1]).alias("text"))

    blocks = F.array_remove(F.split(text, _TURN_END_PATTERN), "")
    return F.transform(blocks, lambda block: bind(F.split(block, "\n", 2), parse_turn))


def extract_masked_text(text: Column | str, loss_mask: Column | str) -> Column:
    """Extract the spans of formatted text whose loss mask is 1, unescaped and concatenated without a separator."""

    def apply_mask(chunk: Column, mask: Column) -> Column:
        """Replace each span of the chunk whose mask is 0 with a delimiter that cannot occur in escaped text."""

        def append_run(acc: Column, run: Column) -> Column:
            start, length = acc["next"], F.length(run)
            span = F.when(
                run.startswith("1"), F.substr(chunk, start, length)
            ).otherwise(TURN_END)
            return F.struct(
                (start + length).alias("next"),
                F.concat(acc["kept"], span).alias("kept"),
            )

        runs = F.regexp_extract_all(mask, F.lit("0++|1++"), 0)
        return F.aggregate(
            runs, F.struct(F.lit(1).alias("next"), F.lit("").alias("kept")), append_run
        )["kept"]

    # Indexing by code point requires a linear scan, so split both strings into short chunks first.
    chunks = (
        F.regexp_extract_all(string, F.lit(_TEXT_CHUNK_PATTERN), 0)
        for string in (text, loss_mask)
    )
    delimited_text = F.array_join(F.zip_with(*chunks, apply_mask), "")
    return F.array_join(
        F.transform(F.split(delimited_text, _TURN_END_PATTERN), _unescape), ""
    )


def _unescape(body: Column) -> Column:
    return F.regexp_replace(body, r"<\\(\\*+\|)", "<$1")
