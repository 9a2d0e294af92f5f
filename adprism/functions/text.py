"""Unicode-aware text expressions. Lengths and counts are in code points."""

import re

from adprism.functions.sql import literal
from adprism.settings import DEVANAGARI_RANGE

# Unicode whitespace plus the four ASCII separators, as literal characters and as a regex character class.
WHITESPACE_CHARACTERS = "".join(filter(str.isspace, map(chr, range(0x3001))))
WHITESPACE_CLASS = (
    r"\t-\r\x1c-\x20\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
)
# Java's \w would also match combining marks.
WORD_CLASS = r"\p{L}\p{N}_"

_REGEX_TOKEN_PATTERN = re.compile(r"\\.|\[(?:\\.|[^]])*]|.", re.DOTALL)
_REGEX_METACHARACTERS = frozenset(r"\.^$*+?()[]{}")


def strip(text: str) -> str:
    """Remove leading and trailing whitespace; Spark's `trim` removes only plain spaces."""
    return f"btrim({text}, {literal(WHITESPACE_CHARACTERS)})"


def has_text(text: str) -> str:
    """Check whether the text contains a non-whitespace character; false for null."""
    return f"coalesce(trim(LEADING {literal(WHITESPACE_CHARACTERS)} FROM {text}) <> '', false)"


def digest(text: str) -> str:
    """Return the 32-byte SHA-256 digest, for use as a join key that avoids shuffling long text."""
    return f"unhex(sha2({text}, 256))"


def count_characters(text: str, character_class: str) -> str:
    """Count the characters that match a regex character class, given without its brackets."""
    return f"bigint(length(regexp_replace({text}, {literal(f'[^{character_class}]+')}, '')))"


def lower_case(text: str) -> str:
    """Lowercase the text, leaving whitespace unchanged."""
    return f"lower({text})"


def fold_case(text: str) -> str:
    """Lowercase the text, also folding the three letters that match ASCII case-insensitively but `lower` misses."""
    return f"lower(replace(replace(replace({text}, 'İ', 'i'), 'ı', 'i'), 'ſ', 's'))"


def matches(text: str, pattern: str) -> str:
    """Check whether `pattern` occurs in `text`, with Unicode classes and a dot that excludes only line feeds.

    Keyword lists are mostly literal words. These use substring search, which is many times
    faster than trying every regex alternative at every position.
    """
    conditions = []
    for branch in _split_alternatives(pattern):
        if _REGEX_METACHARACTERS.isdisjoint(branch):
            conditions.insert(0, f"contains({text}, {literal(branch)})")
        else:
            unicode_branch = "(?Ud)" + branch.replace(r"\s", f"[{WHITESPACE_CLASS}]")
            conditions.append(f"{text} RLIKE {literal(unicode_branch)}")
    return f"({' OR '.join(conditions)})"


def _split_alternatives(pattern: str) -> list[str]:
    """Split a regex on each `|` that is outside any group or character class."""
    branches, depth = [""], 0
    for token in _REGEX_TOKEN_PATTERN.findall(pattern):
        depth += (token == "(") - (token == ")")
        if token == "|" and depth == 0:
            branches.append("")
        else:
            branches[-1] += token
    return branches


def words(text: str) -> str:
    """Tokenize into lowercase words of three or more characters, including Devanagari vowel signs."""
    return f"regexp_extract_all(lower({text}), {literal(f'[{WORD_CLASS}{DEVANAGARI_RANGE}]{{3,}}')}, 0)"


def normalize_and_pad_words(text: str) -> str:
    """Lowercase the text and leave exactly one space before, between and after its words."""
    return f"regexp_replace(concat(' ', lower({text}), ' '), {literal(f'[{WHITESPACE_CLASS}]+')}, ' ')"


def character_ngrams(text: str, sizes: tuple[int, ...] = (3, 4, 5)) -> str:
    """Extract character n-grams of the given sizes from each lowercased, space-padded word.

    These are exactly the n-grams with no interior space, so one regex pass per size finds them all.
    """
    ngrams_by_size = (
        f"regexp_extract_all({normalize_and_pad_words(text)}, '(?s)(?=(.[^ ]{{{size - 2}}}.)).', 1)"
        for size in sizes
    )
    return f"concat({', '.join(ngrams_by_size)})"
