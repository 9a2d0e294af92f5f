"""Conversions between Python values, SQL expression strings and columns."""

import datetime
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# The dollar sign is escaped because the SQL parser would otherwise substitute `${...}` in a string.
_ESCAPES = str.maketrans({"\\": "\\\\", "'": "\\'", "$": "\\u0024"})


def literal(value: object) -> str:
    """Render a Python scalar, or a sequence of scalars, as a SQL literal."""
    match value:
        case None:
            return "NULL"
        case str():
            return f"'{value.translate(_ESCAPES)}'"
        case int():
            return str(value)
        case float():
            return f"double('{float(value)!r}')"
        case datetime.date():
            return f"DATE '{value.isoformat()}'"
        case Iterable():
            return array(literal(item) for item in value)
    raise TypeError(f"no SQL literal for {type(value).__name__}")


def array(items: Iterable[str]) -> str:
    return f"array({', '.join(items)})"


def struct(fields: Iterable[str]) -> str:
    return f"struct({', '.join(fields)})"


def case_when(branches: Iterable[tuple[str, object]], otherwise: str = "NULL") -> str:
    """Build a CASE expression from (condition, value) branches; the first match takes precedence."""
    cases = " ".join(
        f"WHEN {condition} THEN {literal(value)}" for condition, value in branches
    )
    return f"CASE {cases} ELSE {otherwise} END" if cases else otherwise


def map_aliases(tag: str, aliases: Mapping[str, str], otherwise: str) -> str:
    """Map a tag to its canonical value by exact match on `aliases`, falling back to `otherwise`."""
    return case_when(
        (
            (f"{tag} = {literal(alias)}", canonical)
            for alias, canonical in aliases.items()
        ),
        otherwise,
    )


def let(name: str, value: str, body: str) -> str:
    """Bind `value` to `name` within `body`, so that it is evaluated once however often it is referenced."""
    return f"transform(array({value}), {name} -> {body})[0]"


def aliased_columns(**expressions: str) -> list[Column]:
    """Build aliased columns for `select` and `agg`."""
    return [
        F.expr(f"{expression} AS `{name}`") for name, expression in expressions.items()
    ]


def columns(**expressions: str) -> dict[str, Column]:
    """Build a name-to-column mapping for `withColumns`."""
    return {name: F.expr(expression) for name, expression in expressions.items()}
