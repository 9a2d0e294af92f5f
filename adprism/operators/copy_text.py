"""Numeric features and flags extracted from the full text of a copy. Keyword patterns must be lowercase."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from adprism.functions.sql import columns, literal, aliased_columns
from adprism.functions.text import count_characters, fold_case, has_text, matches
from adprism.settings import (
    BULLET_CHARS,
    DEVANAGARI_RANGE,
    EMOJI_RANGES,
    HINDI_SCRIPT_SHARE,
    LONG_COPY_CHARS,
    MODEL_CUES,
    PROFILE_CUES,
    SCORING_CUES,
)

_DEVANAGARI_SHARE = (
    f"{count_characters('_text', DEVANAGARI_RANGE)} / greatest(length(_text), 1)"
)
_SHAPE_MEASURES = {
    "len_chars": "bigint(length(_text))",
    "n_lines": count_characters("_text", r"\n") + " + 1",
    "n_emoji": count_characters("_text", EMOJI_RANGES),
    "n_bullets": count_characters("_text", BULLET_CHARS),
    "n_questions": count_characters("_text", "?"),
    "n_exclaim": count_characters("_text", "!"),
    "pct_devanagari": _DEVANAGARI_SHARE,
}
_SHAPE_FLAGS = {
    "hindi_script": f"{_DEVANAGARI_SHARE} > {literal(HINDI_SCRIPT_SHARE)}",
    "long_copy": f"length(_text) > {LONG_COPY_CHARS}",
}

STRUCTURE_FEATURES = (*_SHAPE_MEASURES, *MODEL_CUES)
ATTRIBUTES = (*PROFILE_CUES, *_SHAPE_FLAGS)


def _with_text_features(
    df: DataFrame, text_col: str, features: Mapping[str, str]
) -> DataFrame:
    """Add feature expressions over `_text` (null replaced by '') and `_folded` (the text, case-folded only once)."""
    non_null_text = f"coalesce({text_col}, '')"
    prepared = df.withColumns(
        columns(_text=non_null_text, _folded=fold_case(non_null_text))
    )
    return prepared.select(*df.columns, *aliased_columns(**features))


def _flag_expressions(cues: Mapping[str, str]) -> dict[str, str]:
    return {
        **{name: matches("_folded", pattern) for name, pattern in cues.items()},
        **_SHAPE_FLAGS,
    }


def with_structure_features(
    df: DataFrame, text_col: str, cues: Mapping[str, str] = MODEL_CUES
) -> DataFrame:
    """Add the ranker's text features: length, emoji, punctuation, script, and 0/1 indicators for selling cues."""
    indicators = {
        name: f"int({matches('_folded', pattern)})" for name, pattern in cues.items()
    }
    return _with_text_features(df, text_col, {**_SHAPE_MEASURES, **indicators})


def with_cue_flags(
    df: DataFrame, text_col: str, cues: Mapping[str, str] = PROFILE_CUES
) -> DataFrame:
    """Add the persuasion flags used for profiling. Blank text carries no signal, so its flags are null."""
    flags = {
        name: f"if({has_text('_text')}, {flag}, NULL)"
        for name, flag in _flag_expressions(cues).items()
    }
    return _with_text_features(df, text_col, flags)


def with_scoring_attributes(
    df: DataFrame, text_col: str, cues: Mapping[str, str] = SCORING_CUES
) -> DataFrame:
    """Add the non-null flags used for persona scoring, plus `fired`, a comma-separated list of the true flags."""
    flags = _flag_expressions(cues)
    true_flag_names = ", ".join(f"if({name}, {literal(name)}, NULL)" for name in flags)
    fired_col = columns(
        fired=f"coalesce(nullif(concat_ws(',', {true_flag_names}), ''), 'none')"
    )
    return _with_text_features(df, text_col, flags).withColumns(fired_col)
