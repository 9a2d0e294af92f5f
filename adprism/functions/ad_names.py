"""Parse attributes from ad names, which loosely follow "theme | format | creator | language | version"."""

from collections.abc import Sequence

from adprism.functions.numbers import digits_to_integer
from adprism.functions.sql import literal
from adprism.functions.text import WHITESPACE_CLASS, WORD_CLASS

NAME_ATTRIBUTES = (
    "hook_theme",
    "language",
    "format",
    "version",
    "copy_variant",
    "creator",
)

_MAX_THEME_LENGTH = 80
_SEPARATORS = r"|_\-"
_TRIMMED_PART_PATTERN = f"[^{_SEPARATORS}{WHITESPACE_CLASS}](?:[^{_SEPARATORS}]*[^{_SEPARATORS}{WHITESPACE_CLASS}])?"
_VERSION_PATTERN = rf"(?<![{WORD_CLASS}])v(?:ersion)?[{WHITESPACE_CLASS}_\-]?(\p{{Nd}}+)(?![{WORD_CLASS}])"
_COPY_VARIANT_PATTERN = rf"copy[{WHITESPACE_CLASS}]*(\p{{Nd}}+)"
_FIRST_NAME_PATTERN = r"\A[A-Z][a-z]{2,15}\z"


def parse_name_attributes(
    name: str, languages: Sequence[str], formats: Sequence[str]
) -> dict[str, str]:
    """Return an expression for each of `NAME_ATTRIBUTES`; attributes missing from the name are null.

    The theme is the name's first part. The creator is the last remaining part that looks like a first
    name and is not a language or format.
    """
    parts = f"regexp_extract_all({name}, {literal(_TRIMMED_PART_PATTERN)}, 0)"
    tokens = f"split(lower({name}), {literal(f'[^{WORD_CLASS}]+')})"
    is_keyword = f"array_contains({literal([*languages, *formats])}, lower(part))"
    creator_candidates = f"filter({parts}, (part, place) -> place > 0 AND part RLIKE {literal(_FIRST_NAME_PATTERN)} AND NOT {is_keyword})"

    def find_first_keyword(keywords: Sequence[str]) -> str:
        return f"get(array_intersect({literal(keywords)}, {tokens}), 0)"

    def extract_number(pattern: str) -> str:
        return digits_to_integer(
            f"regexp_extract(lower({name}), {literal(pattern)}, 1)"
        )

    return {
        "hook_theme": f"left(get({parts}, 0), {_MAX_THEME_LENGTH})",
        "language": find_first_keyword(languages),
        "format": find_first_keyword(formats),
        "version": extract_number(_VERSION_PATTERN),
        "copy_variant": extract_number(_COPY_VARIANT_PATTERN),
        "creator": f"try_element_at({creator_candidates}, -1)",
    }
