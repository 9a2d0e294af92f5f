"""Small helpers for building column expressions."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind(value: Column | str, body: Callable[[Column], Column]) -> Column:
    """Apply `body` to `value`, evaluating `value` only once regardless of how often `body` references it."""
    return F.transform(F.array(value), body)[0]


def literal_map(entries: Mapping[str, str]) -> Column:
    return F.create_map(
        *(F.lit(part) for entry in entries.items() for part in entry)
    ).cast("map<string, string>")
