"""Registry of all named queries, keyed by function name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from adprism.plans import (
    ads,
    audience,
    copies,
    drafts,
    harvest,
    history,
    ranking,
    streams,
    validation,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (
        history,
        harvest,
        ads,
        copies,
        ranking,
        drafts,
        validation,
        audience,
        streams,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
