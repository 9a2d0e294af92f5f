"""Calendar labels and date parsing, independent of the session time zone."""

from adprism.functions.sql import literal

_ISO_DATE_PREFIX_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"


def month_label(day: str) -> str:
    """Format a date as a month label such as '2026-01', or 'unknown' for null."""
    return f"coalesce(date_format({day}, 'yyyy-MM'), 'unknown')"


def quarter_label(timestamp: str) -> str:
    """Return a quarter label such as '2026Q1', which sorts chronologically; null for null input."""
    return f"concat(lpad(year({timestamp}), 4, '0'), 'Q', quarter({timestamp}))"


def parse_date_prefix(text: str) -> str:
    """Parse the date prefix of an ISO timestamp without time zone conversion; null if missing or invalid."""
    return f"try_cast(regexp_extract({text}, {literal(_ISO_DATE_PREFIX_PATTERN)}, 0) AS date)"
